"""Document quality filtering by perplexity under a language model trained on trusted text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, ceil, col, exp, expr, floor, log

from stockwire.llm.documents import sanitize_text, without
from stockwire.llm.language_model import PARTS, KneserNey, limit_arrow_batch_size
from stockwire.llm.minhash import min_shingle_hashes
from stockwire.llm.words import split_text_batches
from stockwire.operators.lookups import stage_and_broadcast_if_small
from stockwire.operators.staging import stage, stage_result

_BINS_PER_NAT = 1000
_CLUSTER_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class QualityConfig:
    """Perplexity threshold settings for quality scoring.

    Attributes:
        percentile: The perplexity percentile that each language's threshold is based on. It should
            be below the percentage of good documents.
        tolerance: The threshold as a multiple of that percentile. At 1, a fixed fraction of every
            language is rejected; higher values let a clean corpus pass in full.
        slack: How far a document may exceed the threshold, in total nats. This protects very short
            texts, whose perplexity can be dominated by a single unusual token.
    """

    percentile: int = 70
    tolerance: float = 4.0
    slack: float = 15.0


def score_quality(
    docs_df: DataFrame,
    trusted_df: DataFrame,
    config: QualityConfig = QualityConfig(),
    parts: int = PARTS,
) -> DataFrame:
    """Score documents with a `lang` column using a Kneser-Ney model trained on all trusted `text`.

    Returns one row per `doc_id` with `lang`, `n_tokens`, `perplexity`, the language's
    `perplexity_limit` and `kept`. Percentiles cover all documents and are accurate to 0.1%. Exact
    and near-duplicates of a text count once, so heavy duplication cannot skew the threshold.

    Documents without a language get their own threshold. Texts with no tokens are rejected and do
    not affect thresholds. If there is no trusted text, all other documents are kept. Duplicate rows
    count as one document, rows with a null id are omitted, and empty input produces empty output.

    A large corpus is processed in `parts` chunks. Using fewer is faster but needs more disk space;
    the result is the same.
    """

    def compute() -> DataFrame:
        model = KneserNey.train(trusted_df, parts)
        scores_df = model.perplexities(docs_df, parts).join(
            _assign_duplicate_clusters(docs_df), "doc_id"
        )
        scores_df = stage(
            scores_df.withColumn("n_tokens", expr("n_tokens div n_rows - 1"))
        )
        has_tokens = col("n_tokens") > 0
        thresholds_df = stage_and_broadcast_if_small(
            _compute_perplexity_thresholds(scores_df.where(has_tokens), config)
        )
        excess_nats = expr("(n_tokens + 1) * ln(perplexity / perplexity_limit)")
        passes_filter = has_tokens & (excess_nats <= config.slack)
        return scores_df.join(
            thresholds_df, sanitize_text("lang") == col("language"), "left"
        ).select(
            "doc_id",
            "lang",
            "n_tokens",
            "perplexity",
            "perplexity_limit",
            passes_filter.alias("kept"),
        )

    with limit_arrow_batch_size(docs_df.sparkSession):
        return stage_result(docs_df.sparkSession, compute)


def drop_low_quality(
    docs_df: DataFrame,
    trusted_df: DataFrame,
    config: QualityConfig = QualityConfig(),
    parts: int = PARTS,
) -> DataFrame:
    """Drop the rows that `score_quality` rejects, preserving all columns."""
    return without(
        docs_df, score_quality(docs_df, trusted_df, config, parts).where("NOT kept")
    )


def _assign_duplicate_clusters(docs_df: DataFrame) -> DataFrame:
    """Return each `doc_id` with `lang`, `n_rows` and a cluster key (`family`) most near-duplicates share."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            cluster_keys = min_shingle_hashes(
                batch["text"], _CLUSTER_SHINGLE_WORDS
            ).view(np.int64)
            yield batch.drop_columns("text").append_column(
                "family", pa.array(cluster_keys)
            )

    return (
        docs_df.select(
            col("doc_id").cast("long"), "lang", sanitize_text().alias("text")
        )
        .mapInArrow(fingerprint_batches, "doc_id long, lang string, family long")
        .groupBy("doc_id")
        .agg(
            *(F.min(name).alias(name) for name in ("lang", "family")),
            expr("count(*) n_rows"),
        )
    )


def _compute_perplexity_thresholds(
    scores_df: DataFrame, config: QualityConfig
) -> DataFrame:
    """Compute each language's threshold from a histogram with a few thousand bins at any corpus size."""
    perplexity_bin = floor(log("perplexity") * _BINS_PER_NAT) + 1
    percentile_bin = expr(
        f"percentile_disc({config.percentile:d} / 100) WITHIN GROUP (ORDER BY step)"
    )
    threshold = (exp(percentile_bin / _BINS_PER_NAT) * config.tolerance).alias(
        "perplexity_limit"
    )
    clusters = scores_df.groupBy(sanitize_text("lang").alias("language"), "family")
    return (
        clusters.agg(ceil(avg(perplexity_bin)).alias("step"))
        .groupBy("language")
        .agg(threshold)
    )
