"""Suggest programme codes for goods based on the codes of goods with similar descriptions.

Each goods row gets several signatures, from exact to fuzzy. Goods with a known code vote for it
under each of their signatures, and each row takes the top-scoring code across its own signatures.
Aggregating votes avoids any pairwise comparison of goods.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    desc,
    inline_outer,
    length,
    lit,
    overlay,
    regexp_replace,
    regexp_substr,
    row_number,
    sequence,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from stockwire.functions.amounts import zero_if_null
from stockwire.functions.predicates import all_not_null
from stockwire.operators.lookups import broadcast_if_small, stage_and_broadcast_if_small
from stockwire.plans.master import GOODS_KEY, get_programme_codes
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sources.tables import Source, open_tables

# The fields that must match for goods to share a signature, and the confidence in such a match.
_SIGNATURE_WEIGHTS = {
    ("name", "spec"): 1.0,
    ("stem", "spec", "form"): 1.0,
    ("stem", "spec"): 0.9,
    ("stem", "form"): 0.3,
    ("stem",): 0.2,
}
_MISTYPED_STEM_WEIGHT = 0.6


def code_suggestion(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest a code for every goods row, with a `score` from 0 to 1.

    A row's own vote is always excluded (leave-one-out). A suggestion therefore fills in a null
    `known_code`, and flags a possible mapping error where the two differ.
    """
    tables = open_tables(spark, source)
    known_codes_df = get_programme_codes(tables, settings).withColumnRenamed(
        "goods_code", "known_code"
    )
    goods_df = tables.goods.withColumnRenamed("id", "goods_id")
    # The goods table is small but costly to process, so its file splits would give too few tasks.
    repartitioned_df = goods_df.repartition(
        spark.sparkContext.defaultParallelism, *GOODS_KEY
    )
    signatures_df = _with_signatures(
        repartitioned_df.join(broadcast_if_small(known_codes_df), GOODS_KEY, "left")
    )

    own_vote = col("code").eqNullSafe(col("known_code")).cast("int")
    votes = col("votes") - own_vote
    voters = col("voters") - all_not_null("known_code").cast("int")
    # Smooth the denominator by 1 so that many agreeing goods score higher than a single match.
    score = col("weight") * votes / (voters + 1)
    candidate = when(
        votes > 0, struct((-score).alias("rank"), "code", score.alias("score"))
    )
    return (
        signatures_df.join(
            stage_and_broadcast_if_small(_get_top_two_codes(signatures_df)),
            "signature",
            "left",
        )
        .groupBy(*GOODS_KEY, "known_code")
        .agg(F.min(candidate).alias("best"))
        .selectExpr(
            *GOODS_KEY,
            "known_code",
            "best.code AS suggested_code",
            "best.score AS score",
        )
    )


def _with_signatures(goods_df: DataFrame) -> DataFrame:
    """Explode goods to one row per signature. Goods without any text get one null signature."""
    exact_signatures = array(
        *(
            _build_signature(weight, **{field: col(field) for field in fields})
            for fields, weight in _SIGNATURE_WEIGHTS.items()
        )
    )
    # Two words that are one edit apart match after deleting at most one character from each.
    delete_positions = sequence(lit(1), zero_if_null(length("stem")) + 1)
    fuzzy_signatures = transform(delete_positions, _build_deletion_signature)
    signatures = inline_outer(
        array_distinct(array_compact(concat(exact_signatures, fuzzy_signatures)))
    )
    return goods_df.withColumns(_normalize_text_columns()).select(
        *GOODS_KEY, "known_code", signatures
    )


def _build_deletion_signature(at: Column) -> Column:
    shortened = overlay("stem", lit(""), at, lit(1))
    return _build_signature(
        _MISTYPED_STEM_WEIGHT, shortened=shortened, spec=col("spec")
    )


def _normalize_text_columns() -> dict[str, Column]:
    """Return the normalized text columns used in signatures.

    `stem` is the name's first single-script word: the substance, without form or manufacturer.
    """
    name = trim(regexp_replace(_lower_ascii("goods_name"), r"\s+", " "))
    stem = regexp_substr(name, lit(r"\p{IsLatin}+|[\p{L}&&\P{IsLatin}]+"))
    spec = regexp_replace(_lower_ascii("goods_spec"), r"\s", "")
    return {
        "name": name,
        "stem": stem,
        "spec": regexp_replace(spec, r"[x×](?=\d)", "*"),
        "form": trim(_lower_ascii("goods_type")),
    }


def _lower_ascii(column: str) -> Column:
    """Lowercase A-Z only, as `F.lower` takes seconds per JVM to load its Unicode tables."""
    return translate(column, ascii_uppercase, ascii_lowercase)


def _build_signature(weight: float, **parts: Column) -> Column:
    """Hash field names and values into a (signature, weight) struct; null if any value is null."""
    text = concat(*(concat(lit(f"\n{name}="), value) for name, value in parts.items()))
    signature = struct(xxhash64(text).alias("signature"), lit(weight).alias("weight"))
    return when(text.isNotNull(), signature)


def _get_top_two_codes(signatures_df: DataFrame) -> DataFrame:
    """Return the top two codes per signature, which is enough for leave-one-out voting."""
    signature_window = Window.partitionBy("signature")
    return (
        signatures_df.where(all_not_null("signature", "known_code"))
        .groupBy("signature", col("known_code").alias("code"))
        .agg(count("*").alias("votes"))
        .withColumn("voters", F.sum("votes").over(signature_window))
        .withColumn(
            "place", row_number().over(signature_window.orderBy(desc("votes"), "code"))
        )
        .where(col("place") <= 2)
    )
