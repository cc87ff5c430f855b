"""Bill lines joined to their bill headers, the starting point of most analyses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from stockwire.functions.predicates import has_family
from stockwire.operators.lookups import broadcast_if_small
from stockwire.plans.master import GOODS_KEY, get_programme_codes
from stockwire.settings import Settings
from stockwire.sources.tables import Tables
from stockwire.vocabulary import Family

# Spark sorts fastest on the first join key, so the highest-cardinality column comes first.
BILL_KEY = ["doc_id", "tenant", "family"]
LOT_KEY = ["lot_id", "tenant"]


def get_bills(tables: Tables) -> DataFrame:
    """Return the bills with `id` renamed to `doc_id`."""
    return tables.bill_docs.withColumnRenamed("id", "doc_id")


def get_bill_lines(tables: Tables) -> DataFrame:
    """Return the bill lines with `id` renamed to `line_id`."""
    return tables.bill_lines.withColumnRenamed("id", "line_id")


def lots(tables: Tables) -> DataFrame:
    """Return the production lots with `id` renamed to `lot_id`."""
    return tables.lots.withColumnRenamed("id", "lot_id")


def join_lines_to_bills(tables: Tables, *families: str) -> DataFrame:
    """Inner join the lines of the given families to their bills."""
    return (
        get_bill_lines(tables)
        .where(has_family(*families))
        .join(get_bills(tables), BILL_KEY)
    )


def with_line_totals(
    headers: DataFrame,
    tables: Tables,
    families: Sequence[str] = (Family.SALE,),
    **totals: Column
) -> DataFrame:
    """Add a `lines` count and `totals` to bills of the given families; null if a bill has no lines.

    Lines are aggregated before the join to avoid skew from bills with many lines.
    """
    lines_by_bill = tables.bill_lines.where(has_family(*families)).groupBy(*BILL_KEY)
    agg_exprs = (aggregate.alias(name) for name, aggregate in totals.items())
    return headers.join(
        lines_by_bill.agg(count("*").alias("lines"), *agg_exprs), BILL_KEY, "left"
    )


def with_programme_code(df: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    """Filter to insured goods and add `goods_code`, which identifies a product across tenants."""
    return df.join(broadcast_if_small(get_programme_codes(tables, settings)), GOODS_KEY)
