"""Sale price quantiles and outlier detection for insured products across all tenants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from stockwire.functions.amounts import AMOUNT_TYPE
from stockwire.functions.predicates import all_not_null, has_family
from stockwire.operators.lookups import broadcast_if_small
from stockwire.operators.quantiles import histogram_quantile
from stockwire.operators.running import SkewAwareWindow
from stockwire.plans.bills import get_bill_lines, with_programme_code
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sources.tables import Source, Tables, open_tables
from stockwire.vocabulary import Family

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# This KLL sketch size gives a rank error of about 0.1%.
_SKETCH_SIZE = 2048
# Prices have four decimal places. Scaling them to integers avoids precision loss in the sketch.
_PRICE_SCALE = 10_000


def price_outliers(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    factor: int = 2,
) -> DataFrame:
    """Return sale lines priced over `factor` times above or below their product's exact median."""
    tables = open_tables(spark, source)
    prices = _get_sale_prices(tables, settings)
    price_window = SkewAwareWindow(["goods_code"], ["unit_price"])
    histogram = price_window.slice(prices.groupBy("goods_code", "unit_price").count())
    line_counts = histogram.groupBy("goods_code").agg(F.sum("count").alias("all"))
    medians = (
        price_window.running(histogram, so_far=(F.sum, col("count")))
        .join(broadcast_if_small(line_counts, bounded_by=tables.code_map), "goods_code")
        .groupBy("goods_code")
        .agg(
            histogram_quantile("unit_price", "so_far", "all", 50).alias("median_price")
        )
    )
    price = col("unit_price")
    median = col("median_price")
    outlier_side = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        prices.join(
            broadcast_if_small(medians, bounded_by=tables.code_map), "goods_code"
        )
        .select(
            "tenant", "line_id", "goods_code", price, median, outlier_side.alias("side")
        )
        .where(all_not_null("side"))
    )


def approx_price_quantiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate p10, p50 and p90 prices per insured product in one pass with a mergeable KLL sketch.

    Every estimate is an observed sale price of the product.
    """
    scaled_price = (col("unit_price") * _PRICE_SCALE).cast("bigint")
    quantiles = kll_sketch_get_quantile_bigint("sketch", lit(list(_QUANTILES.values())))
    return (
        _get_sale_prices(open_tables(spark, source), settings)
        .groupBy("goods_code")
        .agg(
            count("*").alias("lines"),
            kll_sketch_agg_bigint(scaled_price, _SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "goods_code",
            "lines",
            *(
                (quantiles[i].cast("decimal(18,0)") / _PRICE_SCALE)
                .cast(AMOUNT_TYPE)
                .alias(name)
                for i, name in enumerate(_QUANTILES)
            ),
        )
    )


def _get_sale_prices(tables: Tables, settings: Settings) -> DataFrame:
    priced_lines = get_bill_lines(tables).where(
        has_family(Family.SALE) & (col("unit_price") != 0)
    )
    abs_prices = priced_lines.withColumn("unit_price", F.abs("unit_price"))
    return with_programme_code(abs_prices, tables, settings)
