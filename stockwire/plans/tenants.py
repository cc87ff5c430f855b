"""Resolve registered tenants and whether each has a native ledger or needs a rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    lit,
    min_by,
    nullif,
    when,
)

from stockwire.functions.predicates import all_not_null, is_non_empty
from stockwire.operators.lookups import broadcast_if_small
from stockwire.operators.unions import union_all
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sources.registry import first_line_aggregates, parse_lines
from stockwire.sources.tables import Source, Tables, open_tables


def tenant_settings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each registered tenant's cluster, software name and third-party flag.

    If a tenant has multiple config rows, the one with the lowest id is used. Tenants with no config
    row are treated as native and get the default software name.
    """
    tables = open_tables(spark, source)
    software_name = nullif(min_by("software_name", "id"), lit(""))
    return (
        union_all([parse_lines(tables.tenant_registry), tables.tenant_config])
        .groupBy("tenant")
        .agg(
            *first_line_aggregates(),
            equal_null(min_by("third_party", "id"), lit(1)).alias("third_party"),
            coalesce(software_name, lit(settings.default_software)).alias(
                "software_name"
            ),
        )
        .where(all_not_null("cluster"))
    )


def get_native_tenants(tables: Tables) -> DataFrame:
    """Return a lookup of registered tenants whose native ledger is uploaded."""
    tenants = tenant_settings(tables.spark, tables)
    return broadcast_if_small(tenants.where("NOT third_party").select("tenant"))


def get_third_party_tenants(tables: Tables) -> DataFrame:
    """Return a lookup of registered tenants whose software provides bills but no usable ledger."""
    return broadcast_if_small(
        tenant_settings(tables.spark, tables).where("third_party").select("tenant")
    )


def single_store_probe(spark: SparkSession, source: Source) -> DataFrame:
    """Flag tenants where exactly one store has a shop code, and return that store's id.

    These tenants post everything to that store, regardless of the department on the bill.
    """
    has_shop_code = is_non_empty("shop_code")
    is_single_store = count_if(has_shop_code) == 1
    return (
        open_tables(spark, source)
        .stores.groupBy("tenant")
        .agg(
            count("*").alias("stores"),
            count_if(has_shop_code).alias("coded_stores"),
            is_single_store.alias("single_store"),
            when(is_single_store, F.max(when(has_shop_code, col("id")))).alias(
                "store_id"
            ),
        )
    )
