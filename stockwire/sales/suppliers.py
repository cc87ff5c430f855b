"""Purchase metrics by tenant and supplier."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from stockwire.functions.amounts import safe_divide, total
from stockwire.functions.predicates import is_purchase, is_purchase_return, is_true
from stockwire.operators.lookups import broadcast_if_small
from stockwire.plans.bills import join_lines_to_bills
from stockwire.sources.tables import Source, open_tables
from stockwire.vocabulary import Family


def supplier_purchase_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate purchases and returns per supplier, with its share of the tenant's purchases.

    Bills with no supplier are grouped together. `own_depot` flags trade within the tenant.
    """
    tables = open_tables(spark, source)
    supplier_key = ["tenant", "supply_id"]
    amount = F.abs("amount_money")
    tenant_total = F.sum("purchase_money").over(Window.partitionBy("tenant"))
    return (
        join_lines_to_bills(tables, Family.PURCHASE)
        .where(is_purchase() | is_purchase_return())
        .groupBy(*supplier_key)
        .agg(
            count_distinct("doc_id").alias("bills"),
            count_distinct("goods_id").alias("products"),
            total(amount, where=is_purchase()).alias("purchase_money"),
            total(amount, where=is_purchase_return()).alias("return_money"),
        )
        .join(
            broadcast_if_small(
                tables.supply_firms.withColumnRenamed("id", "supply_id")
            ),
            supplier_key,
            "left",
        )
        .select(
            *supplier_key,
            "supply_name",
            is_true("self_flag").alias("own_depot"),
            "bills",
            "products",
            "purchase_money",
            "return_money",
            safe_divide(col("purchase_money"), tenant_total).alias("purchase_share"),
        )
    )
