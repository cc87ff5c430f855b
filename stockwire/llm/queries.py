"""Queries that run the LLM operators on a directory of tables stored as `<name>.parquet`.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `conversations` (conv_id, turn, role, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, nvl, sha2, size

from stockwire.llm.chat import rotate_perspectives
from stockwire.llm.decontamination import contamination
from stockwire.llm.documents import among
from stockwire.llm.exact_dedup import find_exact_duplicates
from stockwire.llm.html_extraction import extract_main_text
from stockwire.llm.near_dedup import find_near_duplicates
from stockwire.llm.pieces import load_model
from stockwire.llm.quality import score_quality
from stockwire.llm.substring_dedup import remove_duplicate_spans
from stockwire.llm.tokenization import decode, encode
from stockwire.llm.toxicity import ToxicityModel
from stockwire.llm.url_filter import UrlClassifier, classify_urls, generate_weak_labels
from stockwire.llm.urls import ALLOW, BLOCK, UrlRule

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents labelled as high quality."""
    high_quality_labels = read_table(spark, data_dir, "labels").where("quality = 1")
    return among(read_table(spark, data_dir, "documents"), high_quality_labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag, using a model of the trusted documents."""
    return score_quality(
        read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by `URL_RULES`, falling back to a model trained on weak labels."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, URL_RULES, UrlClassifier.train(generate_weak_labels(pages, URL_RULES))
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with its loss mask."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def document_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    model = load_model(model_file)
    round_trip = decode(col("token_ids"), model) == nvl(col("text"), lit(""))
    return encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), model
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").alias("n_tokens"),
        round_trip.alias("round_trip"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for contamination with benchmark items."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return contamination(*tables)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third, flagged `held_out`, is excluded from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores = ToxicityModel.train(docs, labels.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a hash of its deduplicated text."""
    deduped = remove_duplicate_spans(read_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
