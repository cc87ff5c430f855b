"""The business flows that the receiver distinguishes, other than opening stock."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when

from stockwire.functions.predicates import is_true, has_family, translate
from stockwire.vocabulary import BillType, Family, Kind, Subtype


class Flow(NamedTuple):
    """A flow's name and bill type, and the kind, bill family and variant of its movements."""

    name: str
    bill_type: int
    come_from: str
    family: str
    variant: str = ""


OPENING_FLOW = "opening"

# Trade with the tenant's own depot is booked on purchase bills but reported as a delivery.
FLOWS = (
    Flow("sale", BillType.SALE, Kind.SALE, Family.SALE, "regular"),
    Flow("sale_return", BillType.SALE_RETURN, Kind.SALE, Family.SALE, "return"),
    Flow("transfer_in", BillType.DELIVERY, Kind.TRANSFER, Family.TRANSFER),
    Flow("own_purchase", BillType.DELIVERY, Kind.PURCHASE, Family.PURCHASE, "depot"),
    Flow("transfer_back", BillType.DELIVERY_RETURN, Kind.TRANSFER, Family.DEPOT_RETURN),
    Flow(
        "dist_return", BillType.DELIVERY_RETURN, Kind.DEPOT_RETURN, Family.DEPOT_RETURN
    ),
    Flow(
        "own_return",
        BillType.DELIVERY_RETURN,
        Kind.PURCHASE_RETURN,
        Family.PURCHASE,
        "depot",
    ),
    Flow("overage", BillType.OVERAGE, Kind.OVERAGE, Family.OVERAGE),
    Flow("loss", BillType.LOSS, Kind.LOSS, Family.LOSS),
    Flow("purchase", BillType.PURCHASE, Kind.PURCHASE, Family.PURCHASE),
    Flow(
        "purchase_return",
        BillType.PURCHASE_RETURN,
        Kind.PURCHASE_RETURN,
        Family.PURCHASE,
    ),
)


def get_flows_by_name(*names: str) -> tuple[Flow, ...]:
    """Return the flows with the given names."""
    flows_by_name = {flow.name: flow for flow in FLOWS}
    return tuple(flows_by_name[name] for name in names)


def resolve_flow_name() -> Column:
    """Return the flow name of a movement joined to its bill and supplier; null if none matches."""
    sale_variants = {Subtype.REGULAR: "regular", Subtype.RETURN: "return"}
    variant = (
        when(has_family(Family.SALE), translate("resa_type", sale_variants))
        .when(has_family(Family.PURCHASE) & is_true("self_flag"), "depot")
        .otherwise("")
    )
    names_by_key = {
        "/".join((flow.come_from, flow.family, flow.variant)): flow.name
        for flow in FLOWS
    }
    return translate(concat_ws("/", "come_from", "family", variant), names_by_key)


def resolve_bill_type(flow_col: str) -> Column:
    """Map a column of flow names to bill types."""
    bill_types = {flow.name: flow.bill_type for flow in FLOWS}
    return translate(flow_col, {OPENING_FLOW: BillType.OPENING, **bill_types})
