"""Audits of the movements that the next upload will report, exclude or overcount."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    grouping,
    lit,
    when,
)

from stockwire.functions.amounts import TOTAL_TYPE, zero_if_null, total
from stockwire.functions.dates import date_literal, truncate_to_month
from stockwire.functions.predicates import (
    has_opening_marker,
    is_posted,
    is_unreported,
    all_not_null,
)
from stockwire.operators.lookups import broadcast_if_small
from stockwire.operators.unions import union_all
from stockwire.plans.eligibility import (
    get_eligible_movements,
    first_failed_rule,
    join_eligibility_attributes,
)
from stockwire.plans.master import STORE_KEY, get_store_descriptions
from stockwire.plans.routing import compute_movement_outcomes, get_reportable_movements
from stockwire.plans.tenants import tenant_settings
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sources.tables import Source, open_tables
from stockwire.vocabulary import CLUSTERS


def cluster_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count tenants and native tenants' posted, unreported movements per source cluster.

    Clusters with no tenants are included.
    """
    tables = open_tables(spark, source)
    pending_counts = (
        tables.movements.where(is_posted() & is_unreported()).groupBy("tenant").count()
    )
    tenants = tenant_settings(spark, tables).join(pending_counts, "tenant", "left")
    clusters = spark.range(1).select(explode(lit(list(CLUSTERS))).alias("cluster"))
    return (
        union_all([tenants, clusters])
        .groupBy("cluster")
        .agg(
            count("tenant").alias("tenants"),
            count_if("third_party").alias("third_party_tenants"),
            zero_if_null(F.sum(when(~col("third_party"), col("count")))).alias(
                "open_movements"
            ),
        )
    )


def exclusion_funnel(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count all movements by tenant and outcome: reported, or the first exclusion reason."""
    tables = open_tables(spark, source)
    excluded = join_eligibility_attributes(tables, settings).select(
        "tenant", first_failed_rule().alias("outcome")
    )
    return (
        excluded.where(all_not_null("outcome"))
        .unionByName(
            compute_movement_outcomes(tables, settings).select("tenant", "outcome")
        )
        .groupBy("tenant", "outcome")
        .agg(count("*").alias("movements"))
    )


def backlog_aging(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each store's pending movements, bucketed by age in days as of the run time.

    Opening stock is excluded from the backlog because it always remains open for reporting.
    """
    age_days = datediff(date_literal(settings.run_time), "busi_date")
    age_buckets = {
        "within_7": age_days <= 7,
        "within_30": age_days.between(8, 30),
        "within_90": age_days.between(31, 90),
        "older": age_days > 90,
        "undated": age_days.isNull(),
    }
    return (
        get_eligible_movements(open_tables(spark, source), settings)
        .where(~has_opening_marker())
        .groupBy(*STORE_KEY)
        .agg(
            count("*").alias("movements"),
            *(
                count_if(condition).alias(name)
                for name, condition in age_buckets.items()
            ),
            F.min("busi_date").alias("oldest_date"),
        )
    )


def fan_out_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return movements duplicated by multiple codes or enrollments, with the overcounted totals."""
    extra_rows = col("report_rows") - 1
    return (
        get_reportable_movements(open_tables(spark, source), settings)
        .where(extra_rows > 0)
        .select(
            "tenant",
            "movement_id",
            "bill_type",
            "report_rows",
            "code_rows",
            col("enrollments").cast("bigint"),
            "codes",
            (col("goods_qty") * extra_rows).cast(TOTAL_TYPE).alias("surplus_qty"),
            (col("money") * extra_rows).cast(TOTAL_TYPE).alias("surplus_money"),
        )
    )


def report_totals_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute movement report control totals, from bill type (level 0) to store and month (3).

    Weighting each movement by its row count avoids generating or deduplicating the report rows.
    """
    tables = open_tables(spark, source)
    dimensions = ("tenant", "retail_code", "month")
    row_count = col("report_rows")
    base_totals = (
        get_reportable_movements(tables, settings)
        .join(broadcast_if_small(get_store_descriptions(tables)), STORE_KEY)
        .withColumn("month", truncate_to_month("busi_date"))
        .groupBy("bill_type", *dimensions)
        .agg(
            F.sum(row_count).alias("report_rows"),
            count("*").alias("movements"),
            *(
                total(col(name) * row_count).alias(name)
                for name in ("goods_qty", "money")
            ),
        )
    )
    level = len(dimensions) - sum(grouping(name) for name in dimensions)
    grouping_sets = [
        ["bill_type", *dimensions[:depth]] for depth in range(len(dimensions) + 1)
    ]
    totals = base_totals.groupingSets(grouping_sets, "bill_type", *dimensions).agg(
        level.cast("int").alias("level"),
        *(F.sum(name).alias(name) for name in ("report_rows", "movements")),
        *(total(name).alias(name) for name in ("goods_qty", "money")),
    )
    return totals.select("level", *base_totals.columns)
