"""Tests for sliding-window SimHash, the Hamming index and benchmark decontamination."""

import math
import re

import numpy as np
import pytest

from stockwire.llm.decontamination import (
    ContaminationConfig,
    contamination,
    drop_contaminated,
    leaks,
)
from stockwire.llm.queries import benchmark_contamination, read_table
from stockwire.llm.simhash import (
    HammingIndex,
    cumulative_bit_counts,
    compute_fingerprints,
)
from stockwire.llm.words import mix64
from tests.llm.corpus import collect_by_id, create_documents, random_text, table
from tests.support import collect_sorted

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("window", [1, 13, 255, 300])
def test_fingerprints_match_bitwise_majority_vote(window):
    features = mix64(np.arange(2000) % 700)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    votes = [
        bits[i : i + window].sum(axis=0) * 2 > window for i in range(2001 - window)
    ]
    expected = np.packbits(votes).view(np.uint64)
    assert (
        compute_fingerprints(cumulative_bit_counts(features, window), window).tolist()
        == expected.tolist()
    )


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    indexed = mix64(np.arange(50))
    noise = np.packbits(
        np.random.default_rng(1).random(20_000 * 64) < (radius + 1) / 64
    )
    probes = np.tile(indexed, 400) ^ noise.view(np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius)
    assert np.array_equal(HammingIndex(indexed, radius).near(probes), expected)


def test_sample_contamination_matches_substring_search(spark, sample):
    def read_normalized_texts(table_name):
        texts = collect_by_id(read_table(spark, sample, table_name), "text")
        return {
            key: re.sub(r"\W+", " ", f" {text.lower()} ") for key, text in texts.items()
        }

    docs = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    expected = {
        key: sum(item in text for item in items.values()) for key, text in docs.items()
    }
    assert any(expected.values())
    assert collect_by_id(benchmark_contamination(spark, sample), "n_items") == expected


def test_detects_items_of_any_length_across_blocks(spark):
    items = {
        size: random_text(size, size, 10**9) for size in (1, 2, 4, 5, 9, 31, 63, 400)
    }
    texts = {
        size: f"{random_text(0, 16_380)} {items[size]}".upper().replace(" ", ", ")
        for size in items
    }
    benchmark_df = table(spark, items.items(), ITEM_SCHEMA)
    leaks_df = leaks(
        create_documents(spark, texts),
        benchmark_df,
        ContaminationConfig(block_words=200),
    )
    assert collect_sorted(leaks_df) == [
        (size, size, 16_380, 16_380 + size, 1.0) for size in items
    ]


def test_scores_edited_items_by_weighted_shingle_similarity(spark):
    template = random_text(1, 20)
    item_words = random_text(2, 40).split()
    items = [
        (1, " ".join([template, *item_words])),
        (2, f"{template} {random_text(3, 40)}"),
    ]
    edited = " ".join([template, *item_words[:20], "other", *item_words[21:]])
    texts = {1: f"before {edited} after", 2: f"{template} {random_text(4, 40)}"}
    actual = collect_by_id(
        leaks(create_documents(spark, texts), table(spark, items, ITEM_SCHEMA)),
        "similarity",
    )
    template_weight = 16 / (1 + math.log(2))
    assert actual == {1: pytest.approx((template_weight + 35) / (template_weight + 45))}


def test_leaks_near_threshold_match_brute_force_window_search(spark):
    def build_shingles(words):
        return set(zip(*(words[offset:] for offset in range(5))))

    items = {i: random_text(i, 20 + i % 50).split() for i in range(500)}
    texts = {}
    expected = []
    for item_id, words in items.items():
        # Synthetic edits: a shortened copy, a truncated ending and three replaced words.
        padding, item_shingles = random_text(
            -1 - item_id, 30, 10**9
        ).split(), build_shingles(words)
        replaced = [*words[:9], "x", "y", "z", *words[12:]]
        for text in (
            words[:-1],
            padding + words[:-4] + padding,
            padding + replaced + padding,
        ):
            size = min(len(words), len(text))
            windows = [
                build_shingles(text[i : i + size]) for i in range(len(text) - size + 1)
            ]
            scores = [
                len(item_shingles & window) / len(item_shingles | window)
                for window in windows
            ]
            if (best_score := max(scores)) >= 0.75:
                expected.append(
                    (
                        len(texts),
                        item_id,
                        start := scores.index(best_score),
                        start + size,
                        best_score,
                    )
                )
            texts[len(texts)] = " ".join(text)
    benchmark_df = table(
        spark,
        [(item_id, " ".join(words)) for item_id, words in items.items()],
        ITEM_SCHEMA,
    )
    actual = collect_sorted(leaks(create_documents(spark, texts), benchmark_df))
    assert len(actual) == len(expected)
    assert actual == expected


def test_handles_edge_case_rows(spark):
    words = random_text(1, 30).split()
    item = " ".join(words)
    halves = (" ".join(words[:15]), " ".join(words[15:]))
    items = [
        (1, item),
        (1, item),
        (1, "same id"),
        (2, None),
        (3, "?!"),
        (None, "no id"),
    ]
    rows = [
        *enumerate([*halves, None, "", "no id, same id"]),
        (7, item),
        (7, item),
        (None, item),
    ]
    result_df = contamination(
        create_documents(spark, rows).coalesce(1), table(spark, items, ITEM_SCHEMA)
    )
    expected = [(0, 0), (1, 0), (2, 0), (3, 0), (4, 2), (7, 1), (7, 1), (None, 0)]
    assert collect_sorted(result_df, "doc_id", "n_items") == expected


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            create_documents(spark, {1: "a b"}), table(spark, [], ITEM_SCHEMA)
        ).count()
        == 1
    )
    assert contamination(
        create_documents(spark, {}), table(spark, [(1, "a b")], ITEM_SCHEMA)
    ).isEmpty()
