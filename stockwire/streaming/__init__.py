"""Structured Streaming jobs. Each takes streaming DataFrames, e.g. from `sources.streams`."""

from stockwire.streaming.balances import STOCK_BALANCES, start_stock_balances
from stockwire.streaming.batches import StreamOptions
from stockwire.streaming.monitors import (
    CARD_ALERTS,
    DOUBLE_POSTINGS,
    HOURLY_SETTLEMENTS,
    start_card_alerts,
    start_double_postings,
    start_hourly_settlements,
)
from stockwire.streaming.replica import replicated_movements, start_ledger_replica
from stockwire.streaming.reporting import start_ledger_posting, start_upload

__all__ = [
    "CARD_ALERTS",
    "DOUBLE_POSTINGS",
    "HOURLY_SETTLEMENTS",
    "STOCK_BALANCES",
    "StreamOptions",
    "replicated_movements",
    "start_card_alerts",
    "start_double_postings",
    "start_hourly_settlements",
    "start_ledger_posting",
    "start_ledger_replica",
    "start_stock_balances",
    "start_upload",
]
