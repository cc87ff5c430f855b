"""Data quality audits for the source tables and upload output."""

from stockwire.audits.cleaning import lot_date_cleaning, settlement_cleaning
from stockwire.audits.corrections import outdated_marks, withheld_movements
from stockwire.audits.integrity import reference_integrity_audit
from stockwire.audits.ledger import (
    ledger_bill_reconciliation,
    posting_delays,
    rebuild_ledger_diff,
    single_store_impact,
)
from stockwire.audits.receiver import receiver_reconciliation
from stockwire.audits.reporting import (
    backlog_aging,
    cluster_summary,
    exclusion_funnel,
    fan_out_audit,
    report_totals_rollup,
)

__all__ = [
    "backlog_aging",
    "cluster_summary",
    "exclusion_funnel",
    "fan_out_audit",
    "ledger_bill_reconciliation",
    "lot_date_cleaning",
    "outdated_marks",
    "posting_delays",
    "rebuild_ledger_diff",
    "receiver_reconciliation",
    "reference_integrity_audit",
    "report_totals_rollup",
    "settlement_cleaning",
    "single_store_impact",
    "withheld_movements",
]
