"""Tests for exact deduplication."""

import random
from hashlib import sha256

import pytest

from stockwire.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    assign_content_ids,
)
from stockwire.llm.queries import exact_duplicate_groups
from stockwire.session import override_conf
from tests.llm.corpus import collect_by_id, create_documents, run_reference_sql
from tests.support import assert_same_rows, collect_sorted


def test_matches_reference_sql(spark, sample):
    assert_same_rows(
        exact_duplicate_groups(spark, sample),
        run_reference_sql("exact_duplicate_groups", sample),
    )


def test_keeps_longest_original_and_breaks_ties_by_smallest_id(spark):
    texts = {
        1: "ab",
        2: "a\tb",
        3: "a b",
        4: "a\xa0b",
        5: "Ab",
        6: None,
        7: "",
        8: " \x0b",
    }
    result_df = find_exact_duplicates(create_documents(spark, texts))
    groups = collect_by_id(result_df, "keep_id", "group_size", "text_sha256")
    assert [groups[doc_id][0] for doc_id in texts] == [2, 2, 2, 4, 5, 8, 8, 8]
    assert groups[1][1:] == (3, sha256(b"ab").hexdigest())
    assert groups[6][1:] == (3, sha256(b"").hexdigest())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_content_ids_are_exact_when_frequent_blocks_span_tasks_and_batches(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaaaé", k=rng.randrange(9))) for _ in range(300)]
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        content_ids = collect_by_id(
            assign_content_ids(create_documents(spark, enumerate(texts)), 3),
            "level",
            "name",
        )
    pairs = {(content_ids[doc_id], text) for doc_id, text in enumerate(texts)}
    assert len(pairs) == len(set(texts)) == len(set(content_ids.values()))


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, long_text + "a"),
        (2, long_text + "b"),
        (3, long_text + "a"),
        (4, "q"),
        (4, "q"),
        (None, "q"),
    ]
    docs_df = create_documents(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df, block_bytes=300_000)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [(1,), (2,), (4,), (None,)]


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(create_documents(spark, {})).isEmpty()
