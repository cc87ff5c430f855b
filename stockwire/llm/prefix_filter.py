"""Bucket documents by rare shingles so that every pair of similar sets shares a bucket.

Implements the prefix and positional filters of Xiao, Wang, Lin and Yu (2008). With shingles sorted
by ascending frequency, the overlap of two sets is bounded by the number of shingles remaining in
either set, counting from their first shared shingle. Only a short prefix of each set therefore needs
bucketing, and shingles unique to one set are skipped. As a result, documents that share only a
passage or a template are not bucketed at all.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from stockwire.llm.minhash import hash_shingles
from stockwire.llm.parcels import (
    PAYLOAD_SCHEMA,
    group_by_shard,
    pack_by_shard,
    unpack_payloads,
    get_shard_count,
    assign_shards,
    sum_by_key,
)
from stockwire.llm.words import index_of_sorted, split_text_batches


def build_prefix_buckets(
    docs_df: DataFrame, shingle_size: int, is_similar: Callable
) -> DataFrame:
    """Return rows of `bucket`, `doc_id`, set `size` and shingles remaining at that position (`left`).

    `is_similar` takes an overlap and two set sizes and returns whether the sets are similar. Each
    shard requests a shingle's document frequency once, however many of its documents contain it.
    """
    num_shards = get_shard_count(docs_df)

    def count_shingles(shard_key: tuple, texts: pa.Table) -> pa.Table:
        batches = split_text_batches(texts.to_batches())
        batch_hashes = [
            hash_shingles(batch["text"], shingle_size)[1] for batch in batches
        ]
        hashes, doc_counts = np.unique(
            np.concatenate(batch_hashes).view(np.int64), return_counts=True
        )
        source_shards = np.full(len(hashes), shard_key[0].as_py())
        return pa.table(
            pack_by_shard(
                assign_shards(hashes, num_shards), hashes, doc_counts, source_shards
            )
        )

    def aggregate_frequencies(payloads: pa.Table) -> pa.Table:
        hashes, doc_counts, source_shards = unpack_payloads(payloads, 3)
        distinct_hashes, frequencies = sum_by_key(hashes, doc_counts)
        frequencies = frequencies[np.searchsorted(distinct_hashes, hashes)]
        is_shared = frequencies > 1
        return pa.table(
            pack_by_shard(
                source_shards[is_shared], hashes[is_shared], frequencies[is_shared]
            )
        )

    def select_prefixes(texts: pa.Table, frequency_payloads: pa.Table) -> pa.Table:
        shared_hashes, frequencies = sum_by_key(*unpack_payloads(frequency_payloads, 2))
        frequencies = np.r_[frequencies, 1]
        buckets = [np.empty((4, 0), np.int64)]
        for batch in split_text_batches(texts.to_batches()):
            row_indices, hashes = hash_shingles(batch["text"], shingle_size)
            doc_counts = frequencies[
                index_of_sorted(shared_hashes, hashes := hashes.view(np.int64))
            ]
            order = np.lexsort([doc_counts, row_indices])
            sizes = np.bincount(row_indices)
            remaining = np.cumsum(sizes)[row_indices] - np.arange(len(row_indices))
            members = np.array(
                [
                    hashes[order],
                    batch["doc_id"].take(row_indices),
                    sizes[row_indices],
                    remaining,
                ]
            )
            buckets.append(
                members[
                    :,
                    (doc_counts[order] > 1)
                    & is_similar(remaining, sizes[row_indices], remaining),
                ]
            )
        return pa.table(
            list(np.concatenate(buckets, axis=1)), ["bucket", "doc_id", "size", "left"]
        )

    def shard_docs() -> GroupedData:
        return group_by_shard(
            docs_df.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
        )

    frequencies_df = group_by_shard(
        shard_docs().applyInArrow(count_shingles, PAYLOAD_SCHEMA)
    ).applyInArrow(aggregate_frequencies, PAYLOAD_SCHEMA)
    schema = "bucket long, doc_id long, size long, left long"
    return (
        shard_docs()
        .cogroup(group_by_shard(frequencies_df))
        .applyInArrow(select_prefixes, schema)
    )
