"""Row-level predicates. Nulls are common in the sources, so each defines its own null handling."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import expr, like, lit, nullif, try_element_at, when

from stockwire.vocabulary import INWARD, OPENING_MARKER, POSTED, Family, Subtype


def is_true(col_name: str) -> Column:
    """Check whether a flag is true, treating null as false so the result is safe to negate."""
    return expr(f"{col_name} IS TRUE")


def is_non_empty(col_name: str) -> Column:
    """Check that a string is neither null nor empty. Whitespace counts as non-empty."""
    return expr(f"{col_name} IS NOT NULL AND {col_name} != ''")


def null_if_empty(col_name: str) -> Column:
    """Replace empty strings with null."""
    return nullif(col_name, lit(""))


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions)


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs, defaulting to null."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def translate(code: Column | str, mapping: Mapping[str | int, str | int]) -> Column:
    """Look up a code in a mapping of `vocabulary` constants; return null if it is missing."""
    entries = ", ".join(f"{key!r}, {value!r}" for key, value in mapping.items())
    return try_element_at(expr(f"map({entries})"), code)


def is_posted() -> Column:
    """Match movements that have been posted to the ledger."""
    return expr(f"status = {POSTED}")


def is_unreported() -> Column:
    """Match rows that no upload has flagged as reported; a null flag counts as unreported."""
    return expr("yb_complete_flag IS NOT TRUE")


def is_inward() -> Column:
    """Return true for stock receipts, false for issues and null if the direction is missing."""
    return expr(f"inout_flag = {INWARD}")


def has_opening_marker() -> Column:
    """Match movements recorded as opening stock, regardless of kind."""
    return expr(f"source_entity <=> '{OPENING_MARKER}'")


def is_open() -> Column:
    """Match candidates for the next upload: unreported movements and all opening stock."""
    return is_unreported() | has_opening_marker()


def has_kind(*kinds: str) -> Column:
    """Match movements with any of the given `Kind` values."""
    return expr(f"come_from IN ({_format_sql_list(kinds)})")


def has_family(*families: str) -> Column:
    """Match bills or bill lines with any of the given `Family` values."""
    return expr(f"family IN ({_format_sql_list(families)})")


def is_programme_code(programme_pattern: str) -> Column:
    """Match `code_map` rows with a non-empty goods code and a programme LIKE the given pattern."""
    return like("yb_type_code", lit(programme_pattern)) & is_non_empty("yb_goods_code")


def is_sale() -> Column:
    """Match POS bills for regular sales."""
    return _has_subtype(Family.SALE, "resa_type", Subtype.REGULAR)


def is_sale_return() -> Column:
    """Match POS returns by bill subtype, regardless of the sign of quantities or amounts."""
    return _has_subtype(Family.SALE, "resa_type", Subtype.RETURN)


def is_sale_or_return() -> Column:
    """Match POS bills for regular sales or returns."""
    return _has_subtype(Family.SALE, "resa_type", Subtype.REGULAR, Subtype.RETURN)


def is_purchase() -> Column:
    """Match purchase bills for goods received."""
    return _has_subtype(Family.PURCHASE, "pur_type", Subtype.REGULAR)


def is_purchase_return() -> Column:
    """Match purchase bills for goods returned to the supplier."""
    return _has_subtype(Family.PURCHASE, "pur_type", Subtype.RETURN)


def is_insured_bill() -> Column:
    """Match POS bills of any subtype settled through insurance."""
    return has_family(Family.SALE) & is_true("yb_pay_flag")


def is_claim() -> Column:
    """Match sales settled through insurance."""
    return is_sale() & is_true("yb_pay_flag")


def is_claim_or_refund() -> Column:
    """Match sales or returns settled through insurance."""
    return is_sale_or_return() & is_true("yb_pay_flag")


def _has_subtype(family: str, subtype_col: str, *subtypes: int) -> Column:
    return expr(
        f"family = '{family}' AND {subtype_col} IN ({_format_sql_list(subtypes)})"
    )


def _format_sql_list(values: Iterable[str | int]) -> str:
    return ", ".join(map(repr, sorted(set(values))))
