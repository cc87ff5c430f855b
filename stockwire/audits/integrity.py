"""Referential integrity checks for the foreign keys used by the upload."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from stockwire.functions.amounts import zero_if_null
from stockwire.functions.predicates import all_not_null
from stockwire.operators.unions import union_all
from stockwire.sources.tables import Source, Tables, open_tables


class ForeignKey(NamedTuple):
    """A column that references the `id` of `target`, with `scope` as additional join keys."""

    table: str
    column: str
    target: str
    scope: tuple[str, ...] = ("tenant",)


FOREIGN_KEYS = (
    ForeignKey("movements", "goods_id", "goods"),
    ForeignKey("movements", "create_dept_id", "stores"),
    ForeignKey("movement_lines", "doc_id", "movements"),
    ForeignKey("bill_lines", "goods_id", "goods"),
    ForeignKey("bill_lines", "doc_id", "bill_docs", scope=("tenant", "family")),
    ForeignKey("bill_lines", "lot_id", "lots"),
    ForeignKey("code_map", "goods_id", "goods"),
    ForeignKey("goods", "def_supply_id", "supply_firms"),
)


def reference_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null keys, orphaned rows and distinct missing parent ids per tenant and foreign key.

    Bill ids are scoped by family, so the same id in two families counts twice.
    """
    tables = open_tables(spark, source)
    row_count = col("count")
    is_orphan = all_not_null("id") & ~all_not_null("is_found")
    return (
        union_all([_resolve_foreign_key(tables, fk) for fk in FOREIGN_KEYS])
        .groupBy("tenant", "link")
        .agg(
            F.sum(row_count).alias("checked_rows"),
            zero_if_null(F.sum(when(~all_not_null("id"), row_count))).alias(
                "null_rows"
            ),
            zero_if_null(F.sum(when(is_orphan, row_count))).alias("dangling_rows"),
            count_if(is_orphan).alias("missing_ids"),
        )
    )


def _resolve_foreign_key(tables: Tables, fk: ForeignKey) -> DataFrame:
    """Count rows per key before joining to the parent table, so each key is looked up once."""
    key_counts = tables[fk.table].groupBy(*fk.scope, col(fk.column).alias("id")).count()
    parent_keys = tables[fk.target].selectExpr(*fk.scope, "id", "true AS is_found")
    fk_name = lit(f"{fk.table}.{fk.column}").alias("link")
    return key_counts.join(parent_keys, [*fk.scope, "id"], "left").select(
        "tenant", fk_name, "id", "count", "is_found"
    )
