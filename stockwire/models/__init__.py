"""Models that are trained on the source tables and applied to them in a single job."""

from stockwire.models.anomalies import claim_anomaly_scores
from stockwire.models.codes import code_suggestion
from stockwire.models.demand import demand_forecast
from stockwire.models.segments import store_segments

__all__ = [
    "claim_anomaly_scores",
    "code_suggestion",
    "demand_forecast",
    "store_segments",
]
