"""Date and local timestamp expressions, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, lit, make_dt_interval, trunc, when

# The year range that the receiver accepts, and its sentinel value for an unknown expiry date.
FIRST_YEAR = 1000
LAST_YEAR = 2099
DEFAULT_EXPIRY_DATE = date(2099, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal from a local datetime."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Create a date literal from a date or local datetime."""
    return lit(value.isoformat()).cast("date")


def truncate_to_day(col_name: str) -> Column:
    """Return the date part of a local timestamp."""
    return expr(f"CAST({col_name} AS DATE)")


def truncate_to_month(col_name: str) -> Column:
    """Truncate a date or local timestamp to the first day of the month."""
    return trunc(truncate_to_day(col_name), "month")


def truncate_to_hour(col_name: str) -> Column:
    """Truncate a local timestamp to the start of the hour."""
    midnight = truncate_to_day(col_name).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(col_name))


def is_plausible_date(col_name: str) -> Column:
    """Check that a date is non-null and within the accepted year range, to catch mistyped years."""
    return expr(
        f"{col_name} IS NOT NULL AND year({col_name}) BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"
    )


def clean_production_date(col_name: str, run_time: datetime) -> Column:
    """Replace null or out-of-range production dates with the run date."""
    return when(is_plausible_date(col_name), col(col_name)).otherwise(
        date_literal(run_time)
    )


def clean_expiry_date(col_name: str) -> Column:
    """Replace null or out-of-range expiry dates with `DEFAULT_EXPIRY_DATE`."""
    return when(is_plausible_date(col_name), col(col_name)).otherwise(
        date_literal(DEFAULT_EXPIRY_DATE)
    )
