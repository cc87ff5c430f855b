"""Ledger movements derived from third-party tenants' raw bills and stock history.

Each posting becomes one movement with a single line. Source rows without a quantity are emitted
once with a different `outcome`, so that they can be quarantined in the same pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bool_or, col, count_if, lit, when

from stockwire.functions.amounts import zero_if_null
from stockwire.functions.predicates import (
    is_programme_code,
    is_purchase,
    is_purchase_return,
    is_sale,
    is_sale_return,
    is_true,
    is_unreported,
    all_not_null,
    is_non_empty,
    has_family,
    translate,
)
from stockwire.operators.lookups import broadcast_if_small
from stockwire.operators.numbering import with_row_number
from stockwire.operators.repeating import repeat_rows
from stockwire.plans.bills import BILL_KEY, get_bills, get_bill_lines
from stockwire.plans.master import (
    GOODS_KEY,
    STORE_KEY,
    get_coded_stores,
    get_goods_attributes,
)
from stockwire.plans.tenants import get_third_party_tenants
from stockwire.settings import Settings
from stockwire.sources.tables import Tables
from stockwire.vocabulary import BillType, Family, Kind, Outcome

# Movement kind for each bill type. The entry order determines the order of id assignment.
_KIND_BY_BILL_TYPE = {
    BillType.OPENING: Kind.OPENING,
    BillType.DELIVERY: Kind.TRANSFER,
    BillType.PURCHASE_RETURN: Kind.PURCHASE_RETURN,
    BillType.SALE_RETURN: Kind.SALE,
    BillType.SALE: Kind.SALE,
    BillType.PURCHASE: Kind.PURCHASE,
    BillType.DELIVERY_RETURN: Kind.DEPOT_RETURN,
    BillType.OVERAGE: Kind.OVERAGE,
    BillType.LOSS: Kind.LOSS,
}

DISTRIBUTION_FAMILIES = (Family.DEPOT_DELIVERY, Family.DEPOT_RETURN)
STOCK_COUNT_FAMILIES = (Family.OVERAGE, Family.LOSS)
# Bill families that a single-store tenant books to its only store, regardless of department.
BACK_OFFICE_FAMILIES = (Family.PURCHASE, *STOCK_COUNT_FAMILIES)


def build_all_postings(tables: Tables, settings: Settings) -> DataFrame:
    """Build the postings for a full ledger in a single pass over the bills."""
    bill_postings = build_bill_postings(
        tables, settings, (Family.SALE, *DISTRIBUTION_FAMILIES, *BACK_OFFICE_FAMILIES)
    )
    return build_opening_postings(tables, settings).unionByName(bill_postings)


def build_opening_postings(tables: Tables, settings: Settings) -> DataFrame:
    """Build postings from opening stock history entries, summed by entry, store, goods and day.

    The sum is multiplied by the product's `code_map` row count, regardless of code or programme.
    """
    stores = get_coded_stores(tables).where("has_dept")
    return (
        tables.stock_history.where(
            (col("memo") == settings.opening_memo) & is_unreported()
        )
        .withColumnsRenamed({"id": "source_id", "dept_id": "store_id"})
        .join(get_third_party_tenants(tables), "tenant", "semi")
        .join(broadcast_if_small(stores), STORE_KEY, "semi")
        .join(
            broadcast_if_small(get_goods_attributes(tables).where("is_hidden")),
            GOODS_KEY,
            "anti",
        )
        .join(broadcast_if_small(_get_insured_goods(tables, settings)), GOODS_KEY)
        .groupBy(*STORE_KEY, "source_id", "goods_id", "busi_date", "mappings")
        .agg((F.sum("goods_qty") * col("mappings")).alias("goods_qty"))
        .withColumns({"bill_type": lit(BillType.OPENING), "single_store": lit(False)})
        .transform(_to_postings, copies=lit(1))
    )


def build_bill_postings(
    tables: Tables, settings: Settings, families: Sequence[str]
) -> DataFrame:
    """Build postings for the lines of the given bill families.

    A line is posted once per code if its goods are insured and its bill references a coded store.
    A `single_store` line skips these checks: it is posted once to the tenant's only store,
    regardless of the goods. Purchases from the tenant's own depot are excluded because deliveries
    already cover them.
    """
    is_single_store = col("single_store")
    bill_type = col("bill_type")
    uses_retail_id = has_family(Family.SALE, Family.DEPOT_DELIVERY)
    bill_store = when(uses_retail_id, col("retail_id")).otherwise(col("create_dept_id"))
    bill_supplier = when(
        (bill_type == BillType.PURCHASE) & ~is_single_store, col("supply_id")
    )
    stores = get_coded_stores(tables).select(
        *STORE_KEY, lit(True).alias("in_coded_store")
    )
    suppliers = tables.supply_firms.selectExpr("tenant", "id AS supply_id", "self_flag")

    needs_goods_row = translate("bill_type", _KIND_BY_BILL_TYPE).isin(
        *Kind.CODED_BY_GOODS_ROW
    )
    is_reportable = (
        all_not_null("in_coded_store", "code_rows")
        & ~is_true("is_hidden")
        & (all_not_null("has_goods_row") | ~needs_goods_row)
    )
    is_depot_trade = has_family(Family.PURCHASE) & is_true("self_flag")
    posting_store = (
        when(is_single_store, col("only_store_id"))
        .when(bill_type == BillType.PURCHASE_RETURN, zero_if_null("dept_id"))
        .otherwise(col("store_id"))
    )
    return (
        _get_lines_with_bill_type(tables, settings, families)
        .join(broadcast_if_small(get_goods_attributes(tables)), GOODS_KEY, "left")
        .join(
            broadcast_if_small(_get_insured_goods(tables, settings)), GOODS_KEY, "left"
        )
        .withColumns(
            {
                "store_id": bill_store,
                "supply_id": bill_supplier.otherwise(col("def_supply_id")),
            }
        )
        .join(broadcast_if_small(stores), STORE_KEY, "left")
        .join(broadcast_if_small(suppliers), ["tenant", "supply_id"], "left")
        .where((is_single_store | is_reportable) & ~is_depot_trade)
        .withColumns({"store_id": posting_store, "goods_id": zero_if_null("goods_id")})
        .transform(
            _to_postings, copies=when(is_single_store, 1).otherwise(col("code_rows"))
        )
    )


def get_max_ledger_ids(movements: DataFrame, movement_lines: DataFrame) -> DataFrame:
    """Return each tenant's maximum ledger ids as `last_movement_id` and `last_line_id`."""
    ids = movements.selectExpr("tenant", "id AS last_movement_id").unionByName(
        movement_lines.selectExpr("tenant", "id AS last_line_id"),
        allowMissingColumns=True,
    )
    return aggregate_max_ids(ids)


def aggregate_max_ids(ids: DataFrame) -> DataFrame:
    """Return the maximum `last_movement_id` and `last_line_id` per tenant."""
    id_cols = ("last_movement_id", "last_line_id")
    return ids.groupBy("tenant").agg(*(F.max(name).alias(name) for name in id_cols))


def assign_ids(postings: DataFrame, max_ids: DataFrame, tables: Tables) -> DataFrame:
    """Assign consecutive `movement_id` and `line_id` values after those from `get_max_ledger_ids`.

    Ids are ordered by bill type and business time, so the assignment is deterministic.
    """
    order_by = [
        translate(
            "bill_type",
            {bill_type: i for i, bill_type in enumerate(_KIND_BY_BILL_TYPE)},
        ),
        asc_nulls_last("busi_time"),
        "source_id",
        "store_id",
        "goods_id",
    ]
    last_ids = aggregate_max_ids(
        max_ids.join(get_third_party_tenants(tables), "tenant", "semi")
    )
    row_number = when(col("outcome") == Outcome.POSTED, col("place"))
    return (
        with_row_number(postings, ["outcome", "tenant"], order_by, "place")
        .join(
            broadcast_if_small(last_ids, bounded_by=tables.tenant_registry),
            "tenant",
            "left",
        )
        .withColumns(
            {
                name: row_number + zero_if_null(f"last_{name}")
                for name in ("movement_id", "line_id")
            }
        )
    )


def rebuild_enrollments(tables: Tables, settings: Settings) -> DataFrame:
    """Return all enrollments, replacing those of third-party tenants with one per coded store."""
    third_party = get_third_party_tenants(tables)
    unchanged = explode_store_enrollments(tables).join(third_party, "tenant", "anti")
    rebuilt = (
        get_coded_stores(tables)
        .join(third_party, "tenant", "semi")
        .select(*STORE_KEY)
        .withColumns({"yb_type_code": lit(settings.enrollment), "rebuilt": lit(True)})
    )
    return unchanged.unionByName(rebuilt)


def explode_store_enrollments(tables: Tables) -> DataFrame:
    """Explode each store's enrollments into one row per element."""
    return tables.stores.selectExpr(
        "tenant",
        "id AS store_id",
        "explode(enrollments) AS yb_type_code",
        "false AS rebuilt",
    )


def _get_lines_with_bill_type(
    tables: Tables, settings: Settings, families: Sequence[str]
) -> DataFrame:
    """Join third-party lines to their bills and add `bill_type`.

    Other tenants are filtered out before the shuffle.
    """
    tenants = broadcast_if_small(_get_tenants_to_rebuild(tables, settings))
    family_filter = has_family(*families)
    tenant_lines = get_bill_lines(tables).where(family_filter).join(tenants, "tenant")
    tenant_bills = (
        get_bills(tables).where(family_filter).join(tenants, "tenant", "semi")
    )
    bill_type_by_family = {
        Family.DEPOT_DELIVERY: BillType.DELIVERY,
        Family.DEPOT_RETURN: BillType.DELIVERY_RETURN,
        Family.OVERAGE: BillType.OVERAGE,
        Family.LOSS: BillType.LOSS,
    }
    bill_type = (
        when(is_sale(), BillType.SALE)
        .when(is_sale_return(), BillType.SALE_RETURN)
        .when(is_purchase(), BillType.PURCHASE)
        .when(is_purchase_return(), BillType.PURCHASE_RETURN)
        .otherwise(translate("family", bill_type_by_family))
    )
    is_single_store = all_not_null("only_store_id") & has_family(*BACK_OFFICE_FAMILIES)
    return (
        tenant_lines.withColumnRenamed("line_id", "source_id")
        .join(tenant_bills, BILL_KEY, "left")
        .withColumns({"bill_type": bill_type, "single_store": is_single_store})
        .where(all_not_null("bill_type"))
    )


def _get_tenants_to_rebuild(tables: Tables, settings: Settings) -> DataFrame:
    """Return third-party tenants with a coded store; `only_store_id` is null for store chains."""
    is_single_store = lit(settings.force_single_store) | (F.count("*") == 1)
    return (
        get_coded_stores(tables)
        .groupBy("tenant")
        .agg(when(is_single_store, F.max("store_id")).alias("only_store_id"))
        .join(get_third_party_tenants(tables), "tenant")
    )


def _get_insured_goods(tables: Tables, settings: Settings) -> DataFrame:
    """Return goods with a programme code, counting all `mappings` and non-empty `code_rows`."""
    counts = {
        "mappings": F.count("*"),
        "code_rows": count_if(is_non_empty("yb_goods_code")),
    }
    if settings.programme_codes_only:
        counts = dict.fromkeys(counts, lit(1))
    is_insured = bool_or(is_programme_code(settings.programme)).alias("is_insured")
    return (
        tables.code_map.groupBy(*GOODS_KEY)
        .agg(is_insured, *(count.alias(name) for name, count in counts.items()))
        .where("is_insured")
    )


def _to_postings(rows: DataFrame, copies: Column) -> DataFrame:
    is_posted = all_not_null("goods_qty")
    return repeat_rows(rows, when(is_posted, copies).otherwise(1)).select(
        when(is_posted, Outcome.POSTED).otherwise(Outcome.NO_QUANTITY).alias("outcome"),
        "tenant",
        "bill_type",
        translate("bill_type", _KIND_BY_BILL_TYPE).alias("come_from"),
        "source_id",
        "store_id",
        "goods_id",
        col("busi_date").cast("timestamp_ntz").alias("busi_time"),
        F.abs("goods_qty").alias("goods_qty"),
        "single_store",
    )
