"""Anomaly scoring of each insurance claim relative to all claims.

Each feature is coarsely binned, and the bin frequencies form the model. A feature's score is -ln of
the fraction of claims that are at least as extreme, so a score of 7 means about one in a thousand.
The method follows Goldstein and Dengel, "Histogram-based outlier score" (2012).
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    greatest,
    hour,
    lit,
    log,
    log2,
    when,
)

from stockwire.functions.amounts import abs_or_zero, zero_if_null
from stockwire.functions.dates import truncate_to_day
from stockwire.functions.predicates import (
    is_claim,
    all_not_null,
    has_family,
    null_if_empty,
)
from stockwire.operators.lookups import broadcast_if_small, stage_and_broadcast_if_small
from stockwire.operators.staging import stage
from stockwire.plans.bills import BILL_KEY, get_bills
from stockwire.plans.master import GOODS_KEY, get_goods_descriptions
from stockwire.sources.tables import Source, Tables, open_tables
from stockwire.vocabulary import Family

# The features of each subscore. Features in a group overlap, so only the highest score counts.
FEATURE_GROUPS = {
    "amount_score": ("billed_money", "account_money"),
    "goods_score": (
        "lines",
        "prescription_lines",
        "relative_quantity",
        "price_deviation",
    ),
    "timing_score": ("hour",),
    "card_score": ("card_bills_that_day", "card_stores_that_day", "card_users"),
}
_FEATURES = [feature for features in FEATURE_GROUPS.values() for feature in features]
_BINS_PER_DOUBLING = 4
_LOG_DECIMAL_TYPE = "decimal(12,8)"


def claim_anomaly_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every insured sale by its amounts, goods, timing and card use.

    `anomaly_score` is the sum of these four subscores. `main_reason` names the top-scoring feature.
    """
    features_df = _build_claim_features(open_tables(spark, source))
    binned_df = stage(
        features_df.select(
            "tenant", "doc_id", *(_bin_feature(name).alias(name) for name in _FEATURES)
        )
    )
    model = _compute_surprisal(binned_df).collect()
    scores = {feature: _score_feature(feature, model) for feature in _FEATURES}
    subscores = {
        name: array_max(array(*features)) for name, features in FEATURE_GROUPS.items()
    }
    top_feature = greatest(
        *(expr(f"({name} AS score, '{name}' AS trait)") for name in _FEATURES)
    )
    return binned_df.withColumns(scores).select(
        "tenant",
        "doc_id",
        sum(subscores.values()).alias("anomaly_score"),
        *(score.alias(name) for name, score in subscores.items()),
        top_feature["trait"].alias("main_reason"),
    )


def _build_claim_features(tables: Tables) -> DataFrame:
    card = null_if_empty("medical_insurance_no")
    person_id = null_if_empty("yb_id_card")
    claims_df = (
        get_bills(tables)
        .where(is_claim())
        .withColumns({"card": card, "day": truncate_to_day("busi_date")})
    )
    card_claims_df = claims_df.where(all_not_null("card"))
    daily_card_usage_df = card_claims_df.groupBy("card", "day").agg(
        count("*").alias("card_bills_that_day"),
        count_distinct("tenant", "retail_id").alias("card_stores_that_day"),
    )
    card_users_df = card_claims_df.groupBy("card").agg(
        count_distinct(person_id).alias("card_users")
    )
    return (
        claims_df.join(_build_basket_features(tables), BILL_KEY, "left")
        .join(
            stage_and_broadcast_if_small(daily_card_usage_df), ["card", "day"], "left"
        )
        .join(stage_and_broadcast_if_small(card_users_df), "card", "left")
        .withColumns(
            {"account_money": abs_or_zero("yb_pay_money"), "hour": hour("busi_date")}
        )
    )


def _build_basket_features(tables: Tables) -> DataFrame:
    """Compute each bill's size and its largest deviations from its goods' mean quantity and price."""
    lines_df = tables.bill_lines.where(has_family(Family.SALE)).withColumns(
        {
            "log_quantity": log(F.abs("goods_qty")).cast(_LOG_DECIMAL_TYPE),
            "log_price": log(F.abs("unit_price")).cast(_LOG_DECIMAL_TYPE),
        }
    )
    goods_means_df = lines_df.groupBy(*GOODS_KEY).agg(
        avg("log_quantity").alias("usual_quantity"),
        avg("log_price").alias("usual_price"),
    )
    return (
        lines_df.join(stage_and_broadcast_if_small(goods_means_df), GOODS_KEY, "left")
        .join(broadcast_if_small(get_goods_descriptions(tables)), GOODS_KEY, "left")
        .groupBy(*BILL_KEY)
        .agg(
            count("*").alias("lines"),
            count_if(col("goods_rx_flag") == "1").alias("prescription_lines"),
            F.sum(F.abs("real_money")).alias("billed_money"),
            expr("exp(max(log_quantity - usual_quantity)) AS relative_quantity"),
            expr("exp(max(abs(log_price - usual_price))) AS price_deviation"),
        )
    )


def _bin_feature(feature: str) -> Column:
    """Bin a feature on a log scale, into at most a few hundred bins. Hours are used as is."""
    if feature == "hour":
        return col(feature)
    return (log2(col(feature) + 1) * _BINS_PER_DOUBLING).cast("int")


def _compute_surprisal(binned_df: DataFrame) -> DataFrame:
    """Compute each bin's surprisal, treating larger values and rarer hours as more extreme."""
    extremeness = when(col("trait") == "hour", -col("count")).otherwise(col("bin"))
    feature_window = Window.partitionBy("trait")
    tail_count = F.sum("count").over(feature_window.orderBy(extremeness.desc()))
    return (
        binned_df.unpivot([], _FEATURES, "trait", "bin")
        .where(all_not_null("bin"))
        .groupBy("trait", "bin")
        .count()
        .withColumn("surprise", log(F.sum("count").over(feature_window) / tail_count))
    )


def _score_feature(feature: str, model: list[Row]) -> Column:
    """Look up the surprisal of a claim's bin, defaulting to 0 if the feature is missing."""
    surprisal_by_bin = {row.bin: row.surprise for row in model if row.trait == feature}
    bin_scores = np.array(
        [
            surprisal_by_bin.get(i, 0.0)
            for i in range(max(surprisal_by_bin, default=0) + 1)
        ]
    )
    return zero_if_null(get(lit(bin_scores), feature))
