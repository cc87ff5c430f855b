"""Code values shared by the tenants' systems and the downstream system that receives reports."""


class BillType:
    """Transaction type codes used by the downstream system."""

    OPENING = 0
    SALE = 1
    SALE_RETURN = 2
    DELIVERY = 3
    DELIVERY_RETURN = 4
    OVERAGE = 7
    LOSS = 8
    PURCHASE = 9
    PURCHASE_RETURN = 10

    RECEIPTS = (OPENING, SALE_RETURN, DELIVERY, OVERAGE, PURCHASE)


class Kind:
    """Values of `movements.come_from`: the type of transaction that caused a movement."""

    OPENING = "Stini"
    SALE = "ResaDoc"
    TRANSFER = "StTransfer"
    DEPOT_RETURN = "GpcsBack"
    OVERAGE = "StOf"
    LOSS = "StLs"
    PURCHASE = "SuPur"
    PURCHASE_RETURN = "SuBack"

    # These kinds look up insurance codes via a goods row, which must exist; others use the line.
    CODED_BY_GOODS_ROW = (TRANSFER, DEPOT_RETURN, PURCHASE_RETURN)


class Family:
    """Values of `family`: the source table of a bill or bill line."""

    SALE = "sale"
    PURCHASE = "purchase"
    TRANSFER = "transfer"
    DEPOT_DELIVERY = "dist_delivery"
    DEPOT_RETURN = "dist_back"
    OVERAGE = "overage"
    LOSS = "loss"

    ALL = (SALE, PURCHASE, TRANSFER, DEPOT_DELIVERY, DEPOT_RETURN, OVERAGE, LOSS)


class Subtype:
    """Values of `resa_type` on sale bills and of `pur_type` on purchase bills."""

    REGULAR = 1
    RETURN = 2


class Outcome:
    """Processing result for an eligible movement in an upload, or a source row in a rebuild."""

    REPORTED = "reported"
    NO_FLOW = "no_flow"
    BAD_AMOUNT = "bad_amount"
    NO_CODE = "no_code"
    POSTED = "posted"
    NO_QUANTITY = "no_quantity"


class TenantOutcome:
    """Final upload status for a tenant. Third-party tenants are skipped."""

    DONE = "done"
    SKIPPED = "skipped"
    FAILED = "failed"


# Ledger values: `source_entity` of opening stock, `status` once posted, `inout_flag` directions.
OPENING_MARKER = "InitStqtyLst"
POSTED = 1
INWARD = 1
OUTWARD = -1

# Database clusters that host tenants. Any non-dedicated name maps to the shared cluster.
DEDICATED_CLUSTERS = ("db1", "db2")
SHARED_CLUSTER = "cloud"
CLUSTERS = (*DEDICATED_CLUSTERS, SHARED_CLUSTER)
