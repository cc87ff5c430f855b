"""Sales, purchasing and pricing analytics."""

from stockwire.sales.baskets import basket_rules
from stockwire.sales.prices import approx_price_quantiles, price_outliers
from stockwire.sales.products import (
    approx_frequent_goods,
    top_insured_goods,
    unmapped_goods_sales,
)
from stockwire.sales.stores import daily_store_sales, shrinkage_rates
from stockwire.sales.suppliers import supplier_purchase_summary

__all__ = [
    "approx_frequent_goods",
    "approx_price_quantiles",
    "basket_rules",
    "daily_store_sales",
    "price_outliers",
    "shrinkage_rates",
    "supplier_purchase_summary",
    "top_insured_goods",
    "unmapped_goods_sales",
]
