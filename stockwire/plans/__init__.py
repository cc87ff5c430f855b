"""The reporting rules as DataFrame plans: which rows are reported, and how."""

from stockwire.plans.eligibility import eligible_movements
from stockwire.plans.report import programme_only_report
from stockwire.plans.routing import movement_routing
from stockwire.plans.tenants import single_store_probe, tenant_settings

__all__ = [
    "eligible_movements",
    "movement_routing",
    "programme_only_report",
    "single_store_probe",
    "tenant_settings",
]
