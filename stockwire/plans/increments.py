"""Prefiltering of large tables to the rows that an incremental run references.

Joining one day of movements would otherwise shuffle years of bills; with prefiltering, those bills
are only scanned. Results are unaffected, and small tables are left unfiltered.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, when

from stockwire.functions.bills import source_family
from stockwire.functions.predicates import all_of, has_opening_marker, is_open
from stockwire.operators.lookups import has_small_sources, stage_and_broadcast_if_small
from stockwire.operators.sieve import (
    bit_mask,
    has_bit,
    bloom_filter,
    bloom_filter_by_bitmaps,
    word_index,
)
from stockwire.operators.staging import stage
from stockwire.plans.eligibility import (
    get_eligible_movements,
    get_eligibility_rules,
    join_eligibility_attributes,
)
from stockwire.plans.ledger import apply_flags, reset_reported_flags
from stockwire.settings import Settings
from stockwire.sources.tables import Tables


def apply_flags_for_upload(
    tables: Tables, settings: Settings, bitmaps: DataFrame
) -> Tables:
    """Return an upload's input tables with the flag changes in `bitmaps` applied.

    Bitmaps too large to broadcast are joined to bitmaps built from the ledger, which still avoids
    shuffling the ledger's rows.
    """
    if has_small_sources(bitmaps):
        return tables.replace(movements=apply_flags(tables.movements, bitmaps))
    predicates = {"fit": lit(True), "open": is_open(), "opening": has_opening_marker()}
    mask = bit_mask("movement_id")
    word = word_index("movement_id").alias("word")
    pending_bitmaps = (
        join_eligibility_attributes(tables, settings)
        .where(
            all_of(
                predicate
                for name, predicate in get_eligibility_rules().items()
                if name != "not_open"
            )
        )
        .groupBy(word, "tenant")
        .agg(
            *(
                bit_or(when(predicates[name], mask).otherwise(0)).alias(name)
                for name in predicates
            )
        )
        .join(bitmaps, ["word", "tenant"], "left")
        .withColumn(
            "now_open", expr("open & ~changed | fit & changed & ~reported | opening")
        )
        .selectExpr("word", "tenant", "coalesce(now_open, open) AS bits")
        .where("bits != 0")
    )
    pending_bitmaps = stage_and_broadcast_if_small(pending_bitmaps)
    movements = tables.movements
    if not has_small_sources(pending_bitmaps):
        movements = bloom_filter_by_bitmaps(
            movements, ["id", "tenant"], pending_bitmaps
        )
    movements = movements.withColumn("word", word_index("id")).join(
        pending_bitmaps, ["word", "tenant"]
    )
    movements = movements.where(has_bit("bits", "id")).select(tables.movements.columns)
    return tables.replace(movements=reset_reported_flags(movements))


def filter_to_eligible(tables: Tables, settings: Settings) -> Tables:
    """Prefilter the tables to the eligible movements and their lines, bills and lots.

    Reports take their dates from the bills, so the movements' date columns may be dropped.
    """
    if all(
        has_small_sources(tables[name]) for name in ("bill_lines", "bill_docs", "lots")
    ):
        return tables
    source_column_names = {"movement_id": "id", "store_id": "create_dept_id"}
    eligible = get_eligible_movements(tables, settings).withColumnsRenamed(
        source_column_names
    )
    movements = stage(
        eligible.select(tables.movements.columns).drop("busi_date", "created_at")
    )
    line_keys = movements.select("source_id", "tenant", source_family())
    lines = stage(
        bloom_filter(tables.bill_lines, line_keys.toDF("id", "tenant", "family"))
    )
    filtered_tables = filter_to_referenced_bills(
        tables.replace(movements=movements, bill_lines=lines)
    )
    return filtered_tables.replace(
        lots=prefilter_by_keys(lines.selectExpr("lot_id AS id", "tenant"), tables.lots)
    )


def filter_to_referenced_bills(tables: Tables) -> Tables:
    """Prefilter `bill_docs` to the bills referenced by `bill_lines`."""
    bill_keys = tables.bill_lines.selectExpr("doc_id AS id", "tenant", "family")
    return tables.replace(bill_docs=prefilter_by_keys(bill_keys, tables.bill_docs))


def prefilter_by_keys(keys: DataFrame, df: DataFrame) -> DataFrame:
    """Bloom-filter a table unless it is small. Keeps all matches and possibly false positives."""
    return df if has_small_sources(df) else bloom_filter(df, keys)
