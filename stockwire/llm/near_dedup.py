"""Near-duplicate detection using MinHash LSH buckets and star-shaped candidate edges.

Documents with identical shingle sets are reduced to one representative. In each bucket, one *centre*
is compared with the other members, so a bucket of size n needs n - 1 comparisons. This resolves most
buckets. A bucket that still spans several components may have undetected links between non-centre
members. Its members are re-bucketed with an exact prefix filter and compared with additional
centres until no undetected link can remain.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stockwire.llm.documents import among, select_texts_with_id, without
from stockwire.llm.minhash import shingle_set, compute_sketches
from stockwire.llm.prefix_filter import build_prefix_buckets
from stockwire.operators.components import connected_components
from stockwire.operators.lookups import broadcast_if_small, stage_and_broadcast_if_small
from stockwire.operators.staging import stage, stage_result

_FIRST_STARS, _STAR_GROWTH = 4, 32
# Up to this many new links, recomputing the components costs more than it saves in the next round.
_SMALL_EDGE_COUNT = 200


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity, in percent, for two shingle sets to be linked.
        bands, band_rows: Number of LSH bands and rows per band. With the defaults, the chance that
            a pair shares no bucket is 1 in 50,000 at 75% similarity and 1 in 8 million at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_rows: int = 5

    def reached(self, overlap, size, other_size):
        """Check whether the overlap and set sizes meet the Jaccard threshold. Also accepts columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def find_near_duplicates(
    docs_df: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Group near-duplicates into connected components, verifying each link on full shingle sets.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the component's minimum id) and
    `kept`. A text with fewer words than the shingle size forms a single shingle. A text with no
    words has no shingles and never matches. Duplicate rows count as one document, rows with a null
    id are omitted, and empty input produces empty output.
    """

    def compute() -> DataFrame:
        sketches_df = stage(
            compute_sketches(
                select_texts_with_id(docs_df),
                rule.shingle_words,
                rule.bands,
                rule.band_rows,
            )
        )
        duplicates_df = _find_identical_shingle_sets(sketches_df)
        labels_df = _find_components(
            docs_df, without(sketches_df, duplicates_df).where("n_shingles > 0"), rule
        )
        component_id = coalesce("component", "first")
        return (
            sketches_df.groupBy("doc_id")
            .agg(F.max("n_shingles").alias("n_shingles"))
            .join(broadcast_if_small(duplicates_df), "doc_id", "left")
            .withColumn("first", coalesce("first", "doc_id"))
            .join(
                broadcast_if_small(labels_df.withColumnRenamed("doc_id", "first")),
                "first",
                "left",
            )
            .select("doc_id", "n_shingles", component_id.alias("component_id"))
            .withColumn("kept", col("doc_id") == col("component_id"))
        )

    return stage_result(docs_df.sparkSession, compute)


def drop_near_duplicates(
    docs_df: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Drop the rows that `find_near_duplicates` flags as duplicates, preserving all columns."""
    return without(docs_df, find_near_duplicates(docs_df, rule).where("NOT kept"))


def _find_identical_shingle_sets(sketches_df: DataFrame) -> DataFrame:
    """Map each duplicate `doc_id` to the minimum id (`first`) with an identical shingle set."""
    keys_df = sketches_df.where("n_shingles > 0").select("doc_id", "set_key")
    min_ids_df = keys_df.groupBy("set_key").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    duplicates_df = keys_df.join(
        stage_and_broadcast_if_small(min_ids_df.where("n > 1")), "set_key"
    ).where("doc_id > first")
    return stage(duplicates_df.select("doc_id", "first").dropDuplicates(["doc_id"]))


def _get_bucket_members(sketches_df: DataFrame) -> DataFrame:
    """Return the non-centre members of shared buckets. A bucket's `centre` is its minimum id."""
    members_df = sketches_df.select(explode("buckets").alias("bucket"), "doc_id")
    shared_buckets_df = (
        members_df.groupBy("bucket")
        .agg(F.min("doc_id").alias("centre"), count("*").alias("members"))
        .where("members > 1")
    )
    return stage(
        members_df.join(broadcast_if_small(stage(shared_buckets_df)), "bucket").where(
            "doc_id != centre"
        )
    )


def _find_components(
    docs_df: DataFrame, sketches_df: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return the `component` of each `doc_id` that has a link within a bucket."""
    members_df = _get_bucket_members(sketches_df)
    pairs = stage(members_df.select("centre", "doc_id").distinct())
    candidate_ids_df = pairs.select(explode(array("centre", "doc_id")).alias("doc_id"))
    candidates = stage(
        among(select_texts_with_id(docs_df), candidate_ids_df).dropDuplicates(
            ["doc_id"]
        )
    )
    labels_df = _label_components(_links(pairs, candidates, rule))

    members_df = _find_unresolved_members(
        members_df.where("members > 2").select("bucket", "doc_id"), labels_df
    )
    if members_df.isEmpty():
        return labels_df
    unresolved_df = among(candidates, members_df)
    members_df = stage(
        build_prefix_buckets(unresolved_df, rule.shingle_words, rule.reached)
    )
    members_df = _prune_candidates(members_df, rule)
    num_centres = _FIRST_STARS
    pending_links_df = labels_df.limit(0)
    while not (members_df := _find_unresolved_members(members_df, labels_df)).isEmpty():
        is_centre = _is_centre(num_centres)
        links_df = stage(
            _links(_build_star_edges(members_df, is_centre, rule), candidates, rule)
        )
        if (
            pending_links_df := pending_links_df.union(links_df)
        ).count() > _SMALL_EDGE_COUNT:
            labels_df, pending_links_df = _label_components(
                pending_links_df.union(labels_df)
            ), labels_df.limit(0)
        members_df = members_df.where(~is_centre)
        num_centres = num_centres * _STAR_GROWTH
    return (
        labels_df
        if pending_links_df.isEmpty()
        else _label_components(pending_links_df.union(labels_df))
    )


def _links(pairs: DataFrame, candidates: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return the (`centre`, `doc_id`) pairs whose unhashed shingle sets meet the threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(4)(lambda text: shingle_set(text, rule.shingle_words))
        for batch in batches:
            is_match = []
            for text_pair in zip(batch["centre_text"], batch["text"]):
                centre_set, member_set = (
                    get_shingles(text.as_py()) for text in text_pair
                )
                is_match.append(
                    rule.reached(
                        len(centre_set & member_set), len(centre_set), len(member_set)
                    )
                )
            yield batch.select(["centre", "doc_id"]).filter(is_match)

    texts_df = candidates.select("doc_id", col("text").cast("binary"))
    text_pairs_df = pairs.join(texts_df, "doc_id").join(
        texts_df.toDF("centre", "centre_text"), "centre"
    )
    return text_pairs_df.mapInArrow(verify_pairs, "centre long, doc_id long")


def _label_components(links_df: DataFrame) -> DataFrame:
    """Label each linked document with the minimum id in its connected component, as `component`."""
    nodes_df = stage(connected_components(links_df.toDF("node", "other")))
    min_ids_df = stage_and_broadcast_if_small(
        nodes_df.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    labels_df = nodes_df.join(min_ids_df, "component").select("node", "smallest")
    return stage(labels_df.toDF("doc_id", "component"))


def _find_unresolved_members(members_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, with their `component`.

    Each row also has its bucket's `largest` component and the number of members outside that
    component (`outsiders`).
    """
    members_df = (
        members_df.drop("component", "largest", "outsiders")
        .join(broadcast_if_small(labels_df), "doc_id", "left")
        .withColumn("component", coalesce("component", "doc_id"))
    )
    largest_component = F.max(struct("count", "component"))["component"].alias(
        "largest"
    )
    unresolved_buckets_df = (
        members_df.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(largest_component, (F.sum("count") - F.max("count")).alias("outsiders"))
        .where("outsiders > 0")
    )
    return stage(
        members_df.join(stage_and_broadcast_if_small(unresolved_buckets_df), "bucket")
    )


def _prune_candidates(members_df: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Keep members with enough remaining shingles to match the smallest set in their bucket."""
    min_sizes_df = stage_and_broadcast_if_small(
        members_df.groupBy("bucket").agg(F.min("size").alias("smallest"))
    )
    can_match = rule.reached(col("left"), col("size"), col("smallest"))
    return members_df.join(min_sizes_df, "bucket").where(can_match).drop("smallest")


def _is_centre(num_centres: int) -> Column:
    """Sample about `num_centres` members per bucket from outside its largest component.

    Every undetected link has at least one endpoint outside that component.
    """
    sample_key = pmod(
        xxhash64("doc_id", lit(num_centres)), ceil(col("outsiders") / num_centres)
    )
    return (col("component") != col("largest")) & (sample_key == 0)


def _build_star_edges(
    members_df: DataFrame, is_centre: Column, rule: NearDedupConfig
) -> DataFrame:
    """Pair each centre with bucket members in other components, unless their sizes rule out a match."""
    centre = struct("doc_id", "component", "size", "left").alias("centre")
    centres_df = members_df.where(is_centre).select("bucket", centre)
    max_overlap = least("left", "centre.left")
    return (
        members_df.join(broadcast_if_small(centres_df), "bucket")
        .where(col("component") != col("centre.component"))
        .where(~is_centre | (col("centre.doc_id") < col("doc_id")))
        .where(rule.reached(max_overlap, col("size"), col("centre.size")))
        .select(col("centre.doc_id").alias("centre"), "doc_id")
        .distinct()
    )
