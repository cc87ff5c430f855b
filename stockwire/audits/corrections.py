"""Audits for rows that need manual correction in the source system."""

from pyspark.sql import DataFrame, SparkSession

from stockwire.functions.bills import SETTLEMENT_TEXTS
from stockwire.functions.predicates import all_not_null
from stockwire.plans.eligibility import first_failed_rule, join_eligibility_attributes
from stockwire.plans.flows import get_flows_by_name
from stockwire.plans.routing import get_flow_movements
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sources.tables import Source, open_tables


def withheld_movements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List sales and returns the next upload will quarantine, with their bills and raw amounts."""
    pos_flows = get_flows_by_name("sale", "sale_return")
    return (
        get_flow_movements(open_tables(spark, source), settings, pos_flows)
        .where("is_withheld")
        .select(
            "tenant",
            "movement_id",
            "doc_id",
            "document_code",
            *SETTLEMENT_TEXTS,
            "money"
        )
    )


def outdated_marks(
    spark: SparkSession, source: Source, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return native tenants' reported movements that now fail the eligibility rules.

    Uploads never retract rows. If a movement is cancelled, its goods are hidden or lose their
    code, or its store leaves the programme, the receiver must be notified separately.
    """
    return (
        join_eligibility_attributes(open_tables(spark, source), settings)
        .where("yb_complete_flag AND NOT third_party")
        .withColumn("reason", first_failed_rule(ignoring=["not_open"]))
        .where(all_not_null("reason"))
        .select("tenant", "movement_id", "store_id", "goods_id", "busi_date", "reason")
    )
