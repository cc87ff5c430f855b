"""Corpus pipeline: quality filtering, exact and near deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Stages preserve all input columns. See each operator's docstring for how it handles nulls,
duplicate rows and empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from stockwire.llm.decontamination import drop_contaminated
from stockwire.llm.exact_dedup import drop_exact_duplicates
from stockwire.llm.near_dedup import drop_near_duplicates
from stockwire.llm.pieces import load_model
from stockwire.llm.quality import drop_low_quality
from stockwire.llm.queries import read_table, trusted_documents
from stockwire.llm.tokenization import encode
from stockwire.operators.staging import stage_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a language model trained on the trusted documents."""
    # Near deduplication uses about as much disk as two parts, so more parts would only add runtime.
    return drop_low_quality(docs, trusted_documents(spark, sf_dir), parts=2)


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece `token_ids` and `n_tokens`."""
    return encode(docs, load_model()).withColumn("n_tokens", size("token_ids"))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs
