"""Column expressions for bill families, their price columns and insurance settlements."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from stockwire.functions.amounts import (
    is_number_or_blank,
    abs_or_zero,
    zero_if_null,
    abs_numeric_text,
    total,
)
from stockwire.functions.predicates import (
    first_match,
    is_inward,
    is_sale,
    is_sale_return,
    is_true,
    has_family,
    has_kind,
    translate,
)
from stockwire.vocabulary import Family, Kind

# Maps movement kind to the bill family that `source_id` references. Transfers depend on direction.
_SOURCE_FAMILIES = {
    Kind.SALE: Family.SALE,
    Kind.PURCHASE: Family.PURCHASE,
    Kind.PURCHASE_RETURN: Family.PURCHASE,
    Kind.DEPOT_RETURN: Family.DEPOT_RETURN,
    Kind.OVERAGE: Family.OVERAGE,
    Kind.LOSS: Family.LOSS,
}

# Default source columns for a line's unit price and total, with per-family overrides.
_DEFAULT_PRICE_COLUMNS = {"unit_price": "unit_price", "money": "amount_money"}
_PRICE_COLUMN_OVERRIDES = {
    Family.SALE: {"unit_price": "unit_price", "money": "real_money"},
    Family.LOSS: {"unit_price": "sk_unit_price", "money": "sk_amount_money"},
}

# Insurance amount columns on POS bills, split by storage type: numeric, then string.
SETTLEMENT_AMOUNTS = (
    "yb_pay_money",
    "yb_cash_money",
    "yb_tc_money",
    "yb_gwy_money",
    "yb_own_pay",
    "yb_own_expense",
)
SETTLEMENT_TEXTS = ("yb_sb_money", "yb_db_money")


def source_family() -> Column:
    """Return the bill family that a movement's `source_id` references, or null if there is none."""
    transfer_family = when(is_inward(), Family.TRANSFER).when(
        ~is_inward(), Family.DEPOT_RETURN
    )
    return coalesce(
        translate("come_from", _SOURCE_FAMILIES),
        when(has_kind(Kind.TRANSFER), transfer_family),
    )


def price_columns(family: str) -> dict[str, str]:
    """Return a bill family's source columns for `unit_price` and `money`."""
    return _PRICE_COLUMN_OVERRIDES.get(family, _DEFAULT_PRICE_COLUMNS)


def price_layouts() -> list[tuple[Column, dict[str, str]]]:
    """Return a (family predicate, column mapping) pair per distinct `price_columns` mapping."""
    overrides = [
        (has_family(family), columns)
        for family, columns in _PRICE_COLUMN_OVERRIDES.items()
    ]
    return [*overrides, (~has_family(*_PRICE_COLUMN_OVERRIDES), _DEFAULT_PRICE_COLUMNS)]


def line_price(col_name: str) -> Column:
    """Select a bill line's `unit_price` or `money` from the source column for its family."""
    return first_match(
        (condition, col(columns[col_name])) for condition, columns in price_layouts()
    )


def clean_settlement() -> dict[str, Column]:
    """Normalize a POS bill's insurance fields for the receiver: absolute amounts, nulls as 0.

    String amounts are only meaningful if they are numeric; see `has_valid_settlement`.
    """
    return {
        "yb_pay_flag": is_true("yb_pay_flag").cast("int"),
        "yb_resa_sex": zero_if_null("yb_resa_sex"),
        **{name: abs_or_zero(name) for name in SETTLEMENT_AMOUNTS},
        **{name: abs_numeric_text(name) for name in SETTLEMENT_TEXTS},
    }


def has_valid_settlement() -> Column:
    """Check that each string amount on a POS bill is numeric, null or empty."""
    is_sb_valid, is_db_valid = (is_number_or_blank(name) for name in SETTLEMENT_TEXTS)
    return is_sb_valid & is_db_valid


def net_of_returns(amount_col: str) -> Column:
    """Sum the absolute amounts of sales, minus the absolute amounts of returns."""
    abs_amount = abs_or_zero(amount_col)
    return total(when(is_sale(), abs_amount).when(is_sale_return(), -abs_amount))
