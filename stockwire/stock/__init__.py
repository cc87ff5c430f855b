"""Stock balances, ageing and valuation."""

from stockwire.stock.balances import (
    monthly_stock_rollforward,
    negative_stock_episodes,
    reported_stock_balance,
    stock_balance,
)
from stockwire.stock.costing import moving_average_cost
from stockwire.stock.fifo import fifo_issue_allocation
from stockwire.stock.lots import expired_lot_sales, lot_trace, near_expiry_stock

__all__ = [
    "expired_lot_sales",
    "fifo_issue_allocation",
    "lot_trace",
    "monthly_stock_rollforward",
    "moving_average_cost",
    "near_expiry_stock",
    "negative_stock_episodes",
    "reported_stock_balance",
    "stock_balance",
]
