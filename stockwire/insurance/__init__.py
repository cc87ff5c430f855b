"""Insurance analytics on bills: settlements, identity resolution and fraud indicators."""

from stockwire.insurance.claims import (
    audit_sample,
    repeated_trade_numbers,
    return_to_sale_matching,
    split_bill_bursts,
)
from stockwire.insurance.identities import insured_identity_groups
from stockwire.insurance.settlements import (
    approx_insured_buyers,
    insurance_settlement_summary,
    settlement_mismatches,
)

__all__ = [
    "approx_insured_buyers",
    "audit_sample",
    "insurance_settlement_summary",
    "insured_identity_groups",
    "repeated_trade_numbers",
    "return_to_sale_matching",
    "settlement_mismatches",
    "split_bill_bursts",
]
