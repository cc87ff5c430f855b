"""Top products by sales and movement frequency, and insured sales that lack a programme code."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    when,
)

from stockwire.functions.amounts import total
from stockwire.functions.dates import truncate_to_month
from stockwire.functions.predicates import (
    is_claim,
    is_programme_code,
    is_sale,
    is_true,
    all_not_null,
)
from stockwire.operators.lookups import broadcast_if_small
from stockwire.plans.bills import (
    BILL_KEY,
    get_bills,
    get_bill_lines,
    with_programme_code,
)
from stockwire.plans.master import GOODS_KEY, get_goods_descriptions
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sources.tables import Source, open_tables


def top_insured_goods(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    places: int = 10,
) -> DataFrame:
    """Return each month's top `places` insured products by revenue, across all tenants."""
    tables = open_tables(spark, source)
    rank_window = Window.partitionBy("month").orderBy(desc("money"), "goods_code")
    return (
        with_programme_code(get_bill_lines(tables), tables, settings)
        .join(get_bills(tables).where(is_sale() & all_not_null("busi_date")), BILL_KEY)
        .groupBy(truncate_to_month("busi_date").alias("month"), "goods_code")
        .agg(
            total(F.abs("real_money")).alias("money"),
            total(F.abs("goods_qty")).alias("goods_qty"),
            count_distinct("tenant").alias("tenants"),
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select("month", "place", "goods_code", "money", "goods_qty", "tenants")
    )


def unmapped_goods_sales(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate insurance-paid sales of goods that lack a programme code and so go unreported."""
    tables = open_tables(spark, source)
    mapping_flags = tables.code_map.groupBy(*GOODS_KEY).agg(
        lit(True).alias("is_mapped"),
        bool_or(col("yb_type_code").like(settings.programme)).alias("in_programme"),
        bool_or(is_programme_code(settings.programme)).alias("is_insured"),
    )
    reason = (
        when(~all_not_null("is_mapped"), "unmapped")
        .when(col("in_programme"), "blank_code")
        .otherwise("other_programme")
    )
    return (
        get_bill_lines(tables)
        .join(broadcast_if_small(mapping_flags), GOODS_KEY, "left")
        .where(all_not_null("goods_id") & ~is_true("is_insured"))
        .join(get_bills(tables).where(is_claim()), BILL_KEY)
        .groupBy(*GOODS_KEY, reason.alias("reason"))
        .agg(
            count("*").alias("lines"),
            count_distinct("doc_id").alias("bills"),
            total(F.abs("real_money")).alias("money"),
        )
        .join(broadcast_if_small(get_goods_descriptions(tables)), GOODS_KEY, "left")
        .select(*GOODS_KEY, "goods_name", "reason", "lines", "bills", "money")
    )


def approx_frequent_goods(
    spark: SparkSession, source: Source, inverse_support: int = 1000
) -> DataFrame:
    """Return store-product pairs that account for at least `1 / inverse_support` of all movements.

    An approximation would suffice, but with map-side aggregation, exact counts need only one scan
    of three columns and cost no more than a sketch.
    """
    counts = (
        open_tables(spark, source)
        .movements.where(all_not_null("create_dept_id", "goods_id"))
        .groupBy("tenant", col("create_dept_id").alias("store_id"), "goods_id")
        .agg(count("*").alias("movements"))
    )
    return counts.withColumn(
        "total_movements", counts.agg(F.sum("movements")).scalar()
    ).where(col("movements") * inverse_support >= col("total_movements"))
