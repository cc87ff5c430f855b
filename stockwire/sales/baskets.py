"""Market basket analysis of products frequently bought together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, inline, struct

from stockwire.functions.predicates import is_sale, all_not_null
from stockwire.operators.cooccurrence import find_frequent_pairs
from stockwire.operators.lookups import stage_and_broadcast_if_small
from stockwire.operators.staging import stage
from stockwire.plans.bills import join_lines_to_bills
from stockwire.sources.tables import Source, open_tables
from stockwire.vocabulary import Family


def basket_rules(
    spark: SparkSession, source: Source, min_baskets: int = 3
) -> DataFrame:
    """Compute pairwise association rules per tenant, in both directions.

    `confidence` is the fraction of baskets with `goods_id` that also contain `other_goods_id`.
    `lift` is the confidence divided by the support of `other_goods_id` in all the tenant's baskets.
    """
    basket_items = stage(
        join_lines_to_bills(open_tables(spark, source), Family.SALE)
        .where(is_sale() & all_not_null("goods_id"))
        .selectExpr("tenant", "doc_id AS basket", "goods_id AS item")
        .distinct()
    )
    item_counts = stage_and_broadcast_if_small(
        basket_items.groupBy("tenant", "item").count()
    )
    tenant_totals = basket_items.groupBy("tenant").agg(
        count_distinct("basket").alias("all_baskets")
    )
    directed_pairs = array(
        struct("item", "other"),
        struct(col("other").alias("item"), col("item").alias("other")),
    )
    confidence = col("baskets") / col("item_baskets")
    return (
        find_frequent_pairs(basket_items, ["tenant"], min_baskets)
        .select("tenant", "baskets", inline(directed_pairs))
        .join(item_counts.toDF("tenant", "item", "item_baskets"), ["tenant", "item"])
        .join(item_counts.toDF("tenant", "other", "other_baskets"), ["tenant", "other"])
        .join(stage_and_broadcast_if_small(tenant_totals), "tenant")
        .select(
            "tenant",
            col("item").alias("goods_id"),
            col("other").alias("other_goods_id"),
            "baskets",
            confidence.alias("confidence"),
            (confidence * col("all_baskets") / col("other_baskets")).alias("lift"),
        )
    )
