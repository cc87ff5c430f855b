"""Tests for substring deduplication."""

import random

import numpy as np
import pytest

from stockwire.llm.queries import repeated_passages
from stockwire.llm.substring_dedup import (
    remove_duplicate_spans,
    find_duplicate_spans,
    winnow,
)
from stockwire.llm.words import mix64
from tests.llm.corpus import (
    collect_by_id,
    create_documents,
    random_text,
    run_reference_sql,
)
from tests.support import assert_same_rows, collect_sorted


def brute_force_substring_dedup(texts: list[str], window_size: int) -> dict[int, str]:
    seen, deduplicated = set(), {}
    for doc_id, words in enumerate(map(str.split, texts)):
        windows = [
            tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        ]
        starts = [i for i, window in enumerate(windows) if window in seen]
        removed = {start + offset for start in starts for offset in range(window_size)}
        deduplicated[doc_id] = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        seen.update(windows)
    return deduplicated


def test_matches_reference_sql(spark, sample):
    assert_same_rows(
        repeated_passages(spark, sample), run_reference_sql("repeated_passages", sample)
    )


def test_winnowing_selects_first_minimum_in_each_window():
    hashes = mix64(np.random.default_rng(1).integers(0, 9, 200))
    assert winnow(hashes, 11).tolist() == [
        i + hashes[i : i + 11].argmin() for i in range(190)
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_brute_force_with_repeated_anchors_and_few_duplicate_windows(spark):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("ab", k=rng.choice((5, 14, 90, 1300)))) for _ in range(24)
    ]
    texts += ["a " * 700, "b a " * 400, "a " * 1500]
    actual = remove_duplicate_spans(
        create_documents(spark, enumerate(texts)), min_words=14
    )
    assert collect_by_id(actual, "text") == brute_force_substring_dedup(texts, 14)


def test_duplicate_span_is_fully_extended_across_chunks(spark):
    passage = random_text(1, 3000)
    texts = {
        5: f"{random_text(2, 77)} {passage} end",
        9: f"start {passage} {random_text(3, 600)}",
    }
    assert collect_sorted(find_duplicate_spans(create_documents(spark, texts))) == [
        (9, 1, 3001, 5, 77)
    ]


def test_edge_case_rows_and_min_words_threshold(spark):
    at_threshold = random_text(1, 50)
    below_threshold = random_text(2, 49)
    long_text = random_text(3, 100_000)
    rows = [
        (1, f"{at_threshold} a {below_threshold} b {at_threshold}"),
        *[(2, f"x\t{at_threshold}\ny {below_threshold}")] * 2,
        *[
            (3, at_threshold.upper()),
            (4, None),
            (5, " "),
            (6, long_text),
            (7, f"{long_text} é"),
            (None, at_threshold),
        ],
    ]
    actual = remove_duplicate_spans(create_documents(spark, rows)).collect()
    assert sorted((row.doc_id or 0, row.n_words, row.n_removed) for row in actual) == [
        *[
            (0, 50, 0),
            (1, 151, 0),
            (2, 101, 50),
            (2, 101, 50),
            (3, 50, 0),
            (4, 0, 0),
            (5, 0, 0),
        ],
        *[(6, 100_000, 0), (7, 100_001, 100_000)],
    ]
    assert {row.text for row in actual if row.doc_id in (2, 4, 7)} == {
        f"x y {below_threshold}",
        "",
        "é",
    }


def test_empty_input(spark):
    assert remove_duplicate_spans(create_documents(spark, {})).isEmpty()
