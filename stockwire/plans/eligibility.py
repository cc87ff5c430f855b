"""Upload eligibility rules: posted, open movements of insured goods in enrolled stores."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwire.functions.predicates import (
    all_of,
    first_match,
    has_opening_marker,
    is_open,
    is_posted,
    is_true,
    all_not_null,
)
from stockwire.operators.lookups import broadcast_if_small
from stockwire.plans.master import (
    GOODS_KEY,
    STORE_KEY,
    get_enrolled_stores,
    get_goods_attributes,
    get_programme_codes,
)
from stockwire.plans.tenants import tenant_settings
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sources.tables import Source, Tables, open_tables


def eligible_movements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row for each native tenant movement that is due to be reported."""
    movements = get_eligible_movements(open_tables(spark, source), settings)
    return movements.select(
        "tenant", "movement_id", "store_id", "goods_id", "come_from"
    )


def get_eligible_movements(tables: Tables, settings: Settings) -> DataFrame:
    """Return the rows of `join_eligibility_attributes` that pass all eligibility rules.

    Catalyst pushes each predicate down to its table and converts the outer joins to inner joins,
    so with broadcast master data this is a single filtered scan of the ledger with no shuffle.
    """
    return join_eligibility_attributes(tables, settings).where(
        all_of(get_eligibility_rules().values())
    )


def join_eligibility_attributes(tables: Tables, settings: Settings) -> DataFrame:
    """Return one row per movement with the tenant, goods and store attributes the rules need."""
    tenants = tenant_settings(tables.spark, tables).select("tenant", "third_party")
    insured_goods = (
        get_programme_codes(tables, settings)
        .selectExpr(*GOODS_KEY, "true AS is_insured")
        .join(broadcast_if_small(get_goods_attributes(tables)), GOODS_KEY, "left")
    )
    return (
        tables.movements.withColumnsRenamed(
            {"id": "movement_id", "create_dept_id": "store_id"}
        )
        .join(broadcast_if_small(tenants), "tenant", "left")
        .join(
            broadcast_if_small(get_enrolled_stores(tables, settings)), STORE_KEY, "left"
        )
        .join(broadcast_if_small(insured_goods), GOODS_KEY, "left")
    )


def get_eligibility_rules() -> dict[str, Column]:
    """Return ordered predicates on `join_eligibility_attributes` rows, keyed by failure reason."""
    return {
        "unlisted": all_not_null("third_party"),
        "third_party": ~col("third_party"),
        "not_posted": is_posted(),
        "not_open": is_open(),
        "not_insured": col("is_insured"),
        "not_visible": ~is_true("is_hidden"),
        "not_enrolled": all_not_null("enrollments"),
    }


def first_failed_rule(ignoring: Collection[str] = ()) -> Column:
    """Return the name of the first eligibility rule a row fails, or null if it passes them all."""
    rules = {
        name: predicate
        for name, predicate in get_eligibility_rules().items()
        if name not in ignoring
    }
    return first_match(
        (~predicate.eqNullSafe(True), name) for name, predicate in rules.items()
    )


def is_opening_stock() -> Column:
    """Check whether an eligible movement is opening stock, which excludes it from other flows."""
    return has_opening_marker() & is_true("has_dept")
