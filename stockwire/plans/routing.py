"""Join eligible movements to their bill line, bill and supplier, and assign a business flow.

All flows are processed in a single pass. The bill family is derived from the movement kind and
included in the join key, so each large table is scanned and shuffled once regardless of how many
flows are requested. Lines and bills are cleaned before the joins, so cleaning runs once per bill
rather than per report row and the post-join generated code is small enough for the JVM to compile.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from stockwire.functions.amounts import abs_or_zero
from stockwire.functions.bills import (
    SETTLEMENT_TEXTS,
    clean_settlement,
    has_valid_settlement,
    line_price,
    source_family,
)
from stockwire.functions.predicates import (
    is_true,
    all_not_null,
    is_non_empty,
    has_family,
    has_kind,
)
from stockwire.operators.lookups import broadcast_if_small
from stockwire.plans.bills import LOT_KEY, lots
from stockwire.plans.eligibility import get_eligible_movements, is_opening_stock
from stockwire.plans.flows import (
    FLOWS,
    OPENING_FLOW,
    Flow,
    resolve_bill_type,
    resolve_flow_name,
)
from stockwire.plans.master import get_report_codes
from stockwire.plans.tenants import get_native_tenants
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sources.tables import Source, Tables, open_tables
from stockwire.vocabulary import Family, Kind, Outcome

CODED_GOODS_KEY = ["tenant", "coded_goods_id"]

# Buyer and claim details of a sale, as a mapping of report column to POS bill column.
_CLAIM_DETAIL_COLUMNS = {
    "yb_id_card": "yb_id_card",
    "yb_user_code": "user_code",
    "yb_user_name": "yb_user_name",
    "yb_invoice_no": "yb_invoice_no",
    "yb_trade_no": "yb_trade_no",
    "yb_cycle_no": "yb_cycle_no",
    "medical_card_number": "medical_insurance_no",
    "yb_person_type": "yb_person_type",
    "yb_area": "yb_area",
}


def movement_routing(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return eligible movements that match a flow, with their line, bill and supplier ids."""
    tables = open_tables(spark, source)
    routed = route_movements(get_eligible_movements(tables, settings), tables).where(
        all_not_null("flow")
    )
    return routed.select(
        "tenant",
        "movement_id",
        "flow",
        "bill_type",
        "family",
        "line_id",
        "doc_id",
        "supply_id",
    )


def route_movements(
    movements: DataFrame, tables: Tables, with_lots: bool = False
) -> DataFrame:
    """Enrich eligible movements with line, bill and supplier columns and `flow` (null if unmatched).

    `coded_goods_id` identifies the product whose codes the movement is reported under.
    `is_withheld` flags sales that cannot be reported because their bill has a non-numeric amount.
    """
    native_tables = tables.among(get_native_tenants(tables))
    family = when(~is_opening_stock() & is_true("retail_flag"), source_family())
    # Use a sort-merge join because bill lines grow with the ledger. The shuffle also spreads the
    # work across all cores when the ledger has few input files.
    enriched = (
        movements.drop("busi_date")
        .withColumn("family", family)
        .join(
            _prepare_lines(native_tables).hint("merge"),
            ["source_id", "tenant", "family"],
            "left",
        )
    )
    if with_lots:
        # Join lots before bills so the wide bill rows are shuffled only once.
        enriched = enriched.join(lots(tables), LOT_KEY, "left")
    supplier_id = (
        when(col("family").isNull(), None)
        .when(has_kind(Kind.PURCHASE), col("bill_supply_id"))
        .otherwise(col("def_supply_id"))
    )
    return (
        enriched.join(
            _prepare_bills(native_tables), ["line_doc_id", "tenant", "family"], "left"
        )
        .withColumn("named_supply_id", supplier_id)
        .join(
            broadcast_if_small(_prepare_suppliers(tables)),
            ["tenant", "named_supply_id"],
            "left",
        )
        .withColumns(
            {
                "flow": when(is_opening_stock(), OPENING_FLOW).otherwise(
                    resolve_flow_name()
                ),
                "coded_goods_id": _resolve_coded_goods_id(),
                "is_withheld": is_true("is_withheld"),
                **{
                    name: abs_or_zero(name)
                    for name in ("goods_qty", "unit_price", "money")
                },
            }
        )
        .withColumn("bill_type", resolve_bill_type("flow"))
    )


def get_flow_movements(
    tables: Tables,
    settings: Settings,
    flows: Sequence[Flow] = FLOWS,
    with_lots: bool = False,
) -> DataFrame:
    """Return routed movements for `flows`, pushing kind and family filters down to the scans."""
    kind_filter = has_kind(*(flow.come_from for flow in flows))
    family_filter = has_family(*(flow.family for flow in flows))
    movements = get_eligible_movements(tables, settings).where(
        kind_filter & is_true("retail_flag") & ~is_opening_stock()
    )
    filtered_tables = tables.replace(
        bill_lines=tables.bill_lines.where(family_filter),
        bill_docs=tables.bill_docs.where(family_filter),
    )
    return route_movements(movements, filtered_tables, with_lots).where(
        col("flow").isin([f.name for f in flows])
    )


def get_usable_codes(tables: Tables, settings: Settings) -> DataFrame:
    """Return non-blank report codes keyed by tenant and `coded_goods_id`, keeping duplicates."""
    codes = get_report_codes(tables, settings).where(is_non_empty("goods_code"))
    return codes.withColumnRenamed("goods_id", "coded_goods_id")


def with_outcome(routed: DataFrame, tables: Tables, settings: Settings) -> DataFrame:
    """Add `outcome` and the `report_rows` count to routed movements without building the report."""
    code_counts = (
        get_usable_codes(tables, settings)
        .groupBy(*CODED_GOODS_KEY)
        .agg(count("*").alias("code_rows"), count_distinct("goods_code").alias("codes"))
    )
    outcome = (
        when(col("flow").isNull(), Outcome.NO_FLOW)
        .when(col("is_withheld"), Outcome.BAD_AMOUNT)
        .when(is_opening_stock() | all_not_null("code_rows"), Outcome.REPORTED)
        .otherwise(Outcome.NO_CODE)
    )
    return routed.join(
        broadcast_if_small(code_counts), CODED_GOODS_KEY, "left"
    ).withColumns(
        {"outcome": outcome, "report_rows": col("code_rows") * col("enrollments")}
    )


def compute_movement_outcomes(tables: Tables, settings: Settings) -> DataFrame:
    """Route all eligible movements, including opening stock, and compute their outcomes."""
    return with_outcome(
        route_movements(get_eligible_movements(tables, settings), tables),
        tables,
        settings,
    )


def get_reportable_movements(tables: Tables, settings: Settings) -> DataFrame:
    """Return one row, with its outcome, per movement that appears in the movement report."""
    outcomes = with_outcome(get_flow_movements(tables, settings), tables, settings)
    return outcomes.where(col("outcome") == Outcome.REPORTED)


def _prepare_lines(tables: Tables) -> DataFrame:
    pos_columns = {
        "resa_price": abs_or_zero("resa_price"),
        "pack_qty": abs_or_zero("pack_qty"),
        "pack_name": col("pack_name"),
    }
    price_columns = {name: line_price(name) for name in ("unit_price", "money")}
    return tables.bill_lines.withColumns(
        price_columns | _null_unless_pos_bill(pos_columns)
    ).selectExpr(
        "tenant",
        "family",
        "id AS source_id",
        "id AS line_id",
        "doc_id AS line_doc_id",
        "goods_id AS line_goods_id",
        "lot_id",
        "goods_qty",
        *price_columns,
        *pos_columns,
    )


def _prepare_bills(tables: Tables) -> DataFrame:
    """Clean bills for joining. Withheld bills keep their raw amount strings for the quarantine."""
    detail_columns = clean_settlement() | {
        name: col(source_col) for name, source_col in _CLAIM_DETAIL_COLUMNS.items()
    }
    for name in SETTLEMENT_TEXTS:
        detail_columns[name] = when(is_true("is_withheld"), col(name)).otherwise(
            detail_columns[name]
        )
    is_withheld = has_family(Family.SALE) & ~has_valid_settlement()
    flagged_bills = tables.bill_docs.withColumn("is_withheld", is_withheld)
    return flagged_bills.withColumns(_null_unless_pos_bill(detail_columns)).selectExpr(
        "tenant",
        "family",
        "id AS line_doc_id",
        "id AS doc_id",
        "supply_id AS bill_supply_id",
        "busi_date",
        "document_code",
        "resa_type",
        "is_withheld",
        *detail_columns,
    )


def _null_unless_pos_bill(columns: dict[str, Column]) -> dict[str, Column]:
    is_pos_bill = has_family(Family.SALE)
    return {name: when(is_pos_bill, value) for name, value in columns.items()}


def _prepare_suppliers(tables: Tables) -> DataFrame:
    return tables.supply_firms.selectExpr(
        "tenant", "id AS named_supply_id", "id AS supply_id", "supply_name", "self_flag"
    )


def _resolve_coded_goods_id() -> Column:
    """Return the goods id used to look up report codes.

    Kinds that use the movement's own goods id are reported even if their bill line is missing.
    """
    movement_goods_id = when(is_true("has_goods_row"), col("goods_id"))
    return when(has_kind(*Kind.CODED_BY_GOODS_ROW), movement_goods_id).otherwise(
        col("line_goods_id")
    )
