"""Master data views, with columns renamed to match the ledger and bill join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, size

from stockwire.functions.predicates import is_programme_code, is_non_empty
from stockwire.settings import Settings
from stockwire.sources.tables import Tables

GOODS_KEY = ["tenant", "goods_id"]
STORE_KEY = ["tenant", "store_id"]


def get_programme_codes(tables: Tables, settings: Settings) -> DataFrame:
    """Return each insured product with its smallest programme code as `goods_code`."""
    return (
        tables.code_map.where(is_programme_code(settings.programme))
        .groupBy(*GOODS_KEY)
        .agg(F.min("yb_goods_code").alias("goods_code"))
    )


def get_report_codes(tables: Tables, settings: Settings) -> DataFrame:
    """Return the `goods_code` values used to report goods, including blanks and duplicates."""
    if settings.programme_codes_only:
        return get_programme_codes(tables, settings)
    return tables.code_map.select(*GOODS_KEY, col("yb_goods_code").alias("goods_code"))


def get_goods_attributes(tables: Tables) -> DataFrame:
    """Return the goods attributes used by the rules. After an outer join, null means deleted."""
    return tables.goods.selectExpr(
        "tenant",
        "id AS goods_id",
        "true AS has_goods_row",
        "is_hidden",
        "def_supply_id",
    )


def get_goods_descriptions(tables: Tables) -> DataFrame:
    """Return the descriptive goods columns used in reports."""
    return tables.goods.selectExpr(
        "tenant",
        "id AS goods_id",
        "goods_code AS erp_goods_code",
        "goods_name",
        "goods_spec",
        "goods_type",
        "goods_unit",
        "rx_flag AS goods_rx_flag",
    )


def get_coded_stores(tables: Tables) -> DataFrame:
    """Return the stores that have an insurer shop code, which is reported as `retail_code`."""
    return tables.stores.where(is_non_empty("shop_code")).selectExpr(
        "tenant",
        "id AS store_id",
        "shop_code AS retail_code",
        "retail_name",
        "has_dept",
        "enrollments",
    )


def get_store_descriptions(tables: Tables) -> DataFrame:
    """Return the descriptive store columns used in reports."""
    return get_coded_stores(tables).select(*STORE_KEY, "retail_code", "retail_name")


def get_enrolled_stores(tables: Tables, settings: Settings) -> DataFrame:
    """Return the programme's coded stores, with the number of `enrollments` each reports for."""
    in_programme = exists(
        "enrollments", lambda enrollment: enrollment.like(settings.programme)
    )
    enrollment_count = lit(1) if settings.programme_codes_only else size("enrollments")
    return (
        get_coded_stores(tables)
        .where(in_programme)
        .select(*STORE_KEY, "has_dept", enrollment_count.alias("enrollments"))
    )
