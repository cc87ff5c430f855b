"""Column expressions for quantities and monetary amounts.

Point-of-sale (POS) systems record returns with either sign, so most jobs use absolute values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    rlike,
    startswith,
    substr,
    try_divide,
    when,
)

from stockwire.functions.predicates import null_if_empty

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"
PRODUCT_TYPE = "decimal(38,8)"

_NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_AMOUNT_PATTERN = r"\A[+-]?[0-9]{1,14}(\.[0-9]{1,4})?\z"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def abs_or_zero(amount: Column | str) -> Column:
    """Return the absolute value, or 0 if null."""
    return zero_if_null(F.abs(amount))


def receivable(quantity: Column | str, price: Column | str) -> Column:
    """Return the exact product of the absolute quantity and price, treating null as 0."""
    return (abs_or_zero(quantity) * abs_or_zero(price)).cast(PRODUCT_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding; return null on division by zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum `amount`, optionally filtered by `where`; return 0 if there are no values."""
    if where is not None:
        amount = when(where, col(amount) if isinstance(amount, str) else amount)
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def is_number_or_blank(col_name: str) -> Column:
    """Check whether a string is null, empty, or digits with an optional sign and decimal part."""
    return coalesce(rlike(null_if_empty(col_name), lit(_NUMBER_PATTERN)), lit(True))


def abs_numeric_text(col_name: str) -> Column:
    """Return the absolute value of a string that passes `is_number_or_blank`, as a string.

    Null or empty input becomes '0'. The digits are never parsed, which preserves precision and
    leading and trailing zeros.
    """
    is_negative = startswith(col_name, lit("-")) & rlike(col_name, lit("[1-9]"))
    unsigned = when(is_negative, substr(col_name, lit(2)))
    return coalesce(unsigned, null_if_empty(col_name), lit("0"))


def text_to_amount(col_name: str) -> Column:
    """Cast a string to a decimal; return null if it is invalid or does not fit exactly."""
    value = col(col_name)
    return when(value.rlike(_AMOUNT_PATTERN), value.try_cast(AMOUNT_TYPE))
