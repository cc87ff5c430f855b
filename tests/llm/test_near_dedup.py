"""Tests for near-duplicate detection."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stockwire.llm import near_dedup
from stockwire.llm.minhash import hash_shingles, compute_signatures
from stockwire.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from stockwire.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    collect_by_id,
    create_documents,
    random_text,
    run_reference_sql,
)
from tests.support import assert_same_rows


def brute_force_components(texts: list[str]) -> dict[int, int]:
    tokenized = (text.split() for text in texts)
    shingles = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in tokenized
    ]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if 4 * len(shingles[left] & shingles[right]) >= 3 * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))


def test_matches_reference_sql(spark, sample):
    assert_same_rows(
        near_duplicate_groups(spark, sample),
        run_reference_sql("near_duplicate_groups", sample),
    )


@pytest.mark.parametrize("size", [8, 40, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    texts = [random_text(seed, size, 10**9).split() for seed in range(200)]
    pairs = [" ".join(words[:end]) for words in texts for end in (size, size * 3 // 4)]
    signatures = compute_signatures(*hash_shingles(pa.array(pairs), 1), len(pairs), 200)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        0.75, abs=0.015
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = random_text(1, 44).split()
    long_text = random_text(2, 100_000)
    rows = [
        *enumerate(
            [
                None,
                "",
                " ",
                "Tiny TEXT",
                "tiny\ntext",
                "É",
                "é",
                long_text,
                f"{long_text} more",
            ]
        ),
        *((doc_id, " ".join(words[:doc_id])) for doc_id in (26, 34, 44, 44)),
        (None, long_text),
    ]
    actual = collect_by_id(
        find_near_duplicates(create_documents(spark, rows)),
        "n_shingles",
        "component_id",
    )
    assert actual == {
        **{doc_id: (0, doc_id) for doc_id in range(3)},
        **{3: (1, 3), 4: (1, 3), 5: (1, 5), 6: (1, 6), 7: (99_996, 7), 8: (99_997, 7)},
        **{26: (22, 26), 34: (30, 34), 44: (40, 34)},
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_finds_duplicate_pairs_not_involving_initial_bucket_centers(spark):
    rng, texts = random.Random(3), []
    for group_id in range(45):
        words = random_text(0, 80).split() + random_text(100 + group_id, 25).split()
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(80, len(words))] = f"changed{len(texts)}"
            texts.append(" ".join(words))
    config = NearDedupConfig(bands=6, band_rows=1)
    result_df = find_near_duplicates(create_documents(spark, enumerate(texts)), config)
    assert collect_by_id(result_df, "component_id") == brute_force_components(texts)


def test_limits_comparisons_for_large_groups_and_shared_passages(spark, monkeypatch):
    pair_counts = []
    original_links = near_dedup._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    near_duplicates = [f"{random_text(1, 100)} own{i}" for i in range(500)]
    overlapping_texts = [
        f"{random_text(2, 60)} {random_text(seed, 30)}" for seed in range(10, 510)
    ]
    docs_df = create_documents(
        spark,
        enumerate(near_duplicates + overlapping_texts + [random_text(3, 50)] * 500),
    )
    assert drop_near_duplicates(docs_df).count() == 502
    assert sum(pair_counts) < 10 * 1000


def test_handles_empty_input(spark):
    assert find_near_duplicates(create_documents(spark, {})).isEmpty()
