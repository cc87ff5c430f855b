"""Forecast daily demand per store as the store's level times a shared seasonal index."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    least,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from stockwire.functions.amounts import zero_if_null, total
from stockwire.functions.dates import date_literal, truncate_to_day
from stockwire.functions.predicates import is_sale, all_not_null
from stockwire.operators.staging import stage
from stockwire.plans.bills import get_bills, with_line_totals
from stockwire.plans.master import STORE_KEY
from stockwire.sources.tables import Source, open_tables

# Daily sales above this multiple of the store's median may be a one-off bulk order.
_BULK_FACTOR = 10
# A store with this many sales days gets half of the seasonal effect.
_DAYS_FOR_HALF_EFFECT = 10
_DAYS_PER_YEAR = 365.25


def demand_forecast(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2023, 12, 3),
    horizon: int = 28,
) -> DataFrame:
    """Forecast each store's daily sales quantity for `horizon` days after the training period.

    Each row also includes the actual quantity and, as a baseline, the store's daily mean.
    Data after `last_day` never leaks into the forecast.
    """
    tables = open_tables(spark, source)
    training_days = (last_day - first_day).days + 1
    day = col("day")
    demand_df = stage(
        get_bills(tables)
        .withColumn(
            "day", datediff(truncate_to_day("busi_date"), date_literal(first_day))
        )
        .where(
            is_sale()
            & all_not_null("retail_id")
            & day.between(0, training_days + horizon - 1)
        )
        .transform(with_line_totals, tables, quantity=F.sum(F.abs("goods_qty")))
        .where(all_not_null("lines"))
        .groupBy("tenant", col("retail_id").alias("store_id"), day)
        .agg(total("quantity").alias("quantity"))
    )
    training_df = _with_expected_demand(
        demand_df.where(day < training_days), training_days
    )
    daily_totals = np.zeros(training_days)
    for day_offset, quantity in (
        training_df.groupBy(day).agg(F.sum("expected")).collect()
    ):
        daily_totals[day_offset] = quantity
    seasonal_index = compute_seasonal_index(daily_totals, first_day, horizon)

    stores_df = training_df.groupBy(*STORE_KEY).agg(
        (F.sum("quantity").cast("double") / training_days).alias("baseline_qty"),
        (F.sum("expected").cast("double") / training_days).alias("level"),
        (count("*") / (count("*") + _DAYS_FOR_HALF_EFFECT)).alias("effect"),
    )
    forecast = col("level") * (1 + col("effect") * (col("index") - 1))
    return (
        stores_df.select(
            "*", posexplode(lit(seasonal_index.tolist())).alias("ahead", "index")
        )
        .withColumn("day", col("ahead") + training_days)
        .join(demand_df, [*STORE_KEY, "day"], "left")
        .select(
            *STORE_KEY,
            date_add(date_literal(first_day), day).alias("sale_date"),
            zero_if_null("quantity").alias("actual_qty"),
            "baseline_qty",
            forecast.alias("forecast_qty"),
        )
    )


def compute_seasonal_index(
    daily_totals: np.ndarray, first_day: date, horizon: int
) -> np.ndarray:
    """Estimate demand relative to the mean for the next `horizon` days.

    Weekly and yearly effects are fitted by least squares, then shrunk by the fraction that noise
    alone would explain, so sparse data gives an index near 1.
    """
    training_days = len(daily_totals)
    days = [
        first_day + timedelta(day_offset)
        for day_offset in range(training_days + horizon)
    ]
    angle = 2 * np.pi * np.arange(len(days)) / _DAYS_PER_YEAR
    weekdays = np.eye(7)[[day.weekday() for day in days]]
    features = np.column_stack([weekdays, np.sin(angle), np.cos(angle)])
    num_params = features.shape[1]
    if training_days <= num_params or not daily_totals.any():
        return np.ones(horizon)

    deviations = daily_totals / daily_totals.mean() - 1
    fitted = features @ np.linalg.lstsq(features[:training_days], deviations)[0]
    explained_ss = np.sum(fitted[:training_days] ** 2)
    noise_ss = (
        np.sum((deviations - fitted[:training_days]) ** 2)
        * num_params
        / (training_days - num_params)
    )
    shrinkage_factor = 1 - noise_ss / explained_ss if explained_ss > noise_ss else 0.0
    return np.maximum(0.0, 1 + shrinkage_factor * fitted[training_days:])


def _with_expected_demand(demand_df: DataFrame, training_days: int) -> DataFrame:
    """Add `expected`, the daily quantity with one-off bulk orders capped.

    Each store is backtested with and without the cap, predicting every training day from the mean
    of the others. Capping has the lower error only where a single order dominates, so recurring
    peaks are kept.
    """
    store_window = Window.partitionBy(*STORE_KEY)
    quantity = col("quantity")
    median_quantity = percentile_approx(when(quantity > 0, quantity), 0.5).over(
        store_window
    )

    def backtest_error(training_quantity: Column) -> Column:
        store_total = F.sum(training_quantity).over(store_window).cast("double")
        other_days = max(training_days - 1, 1)
        sales_day_error = F.sum(
            (quantity - (store_total - training_quantity) / other_days) ** 2
        ).over(store_window)
        return (
            sales_day_error
            + (training_days - count("*").over(store_window))
            * (store_total / other_days) ** 2
        )

    capped_quantity = col("without_bulk")
    is_one_off = backtest_error(capped_quantity) < backtest_error(quantity)
    capped_df = demand_df.withColumn(
        "without_bulk", least(quantity, median_quantity * _BULK_FACTOR)
    )
    return capped_df.withColumn(
        "expected", when(is_one_off, capped_quantity).otherwise(quantity)
    )
