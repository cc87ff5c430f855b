"""Groups of insured persons linked by shared insurance cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from stockwire.functions.amounts import zero_if_null
from stockwire.functions.predicates import (
    all_not_null,
    is_non_empty,
    has_family,
    null_if_empty,
)
from stockwire.operators.components import connected_components
from stockwire.operators.lookups import stage_and_broadcast_if_small
from stockwire.operators.staging import stage
from stockwire.operators.unions import union_all
from stockwire.sources.tables import Source, open_tables
from stockwire.vocabulary import Family


def insured_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each person to a connected component of the shared-card graph, across all tenants.

    Each card is attributed to its `holder`, the user with the lowest id, and every other user gets
    an edge to the holder. This keeps a card's edge count linear rather than quadratic in its
    users, and keeps the many persons who share no card out of the graph.
    """
    card = null_if_empty("medical_insurance_no")
    card_usage = stage(
        open_tables(spark, source)
        .bill_docs.where(has_family(Family.SALE) & is_non_empty("yb_id_card"))
        .groupBy(col("yb_id_card").alias("node"), card.alias("card"))
        .agg(count("*").alias("bills"))
    )
    cards = stage(
        card_usage.where(all_not_null("card"))
        .groupBy("card")
        .agg(F.min("node").alias("holder"))
    )
    edges = (
        card_usage.join(cards, "card")
        .where("node != holder")
        .selectExpr("node", "holder AS other")
    )
    persons = stage(
        union_all(
            [card_usage.drop("card"), cards.selectExpr("holder AS node", "1 AS cards")]
        )
        .groupBy("node")
        .agg(F.sum("bills").alias("bills"), F.sum("cards").alias("cards"))
        .join(connected_components(edges), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    groups = persons.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("persons"),
        zero_if_null(F.sum("cards")).alias("cards"),
        F.sum("bills").alias("bills"),
    )
    members = persons.selectExpr("node AS yb_id_card", "component")
    return members.join(stage_and_broadcast_if_small(groups), "component").drop(
        "component"
    )
