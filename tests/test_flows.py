"""Tests that each upload flow selects its own movements from a shared, hand-computed ledger."""

import pytest

from stockwire import stock
from stockwire.vocabulary import Family, Kind
from tests.builders import PharmacyBuilder
from tests.support import collect_sorted, write_tables


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    """Write a ledger whose bill lines each have a unique quantity and all three amount columns."""
    shop = PharmacyBuilder()
    depot_id = shop.add("supply_firms", self_flag=True)
    depot_goods_id = shop.goods(def_supply_id=depot_id)

    def post_movement(kind, family, quantity, goods_id=1, inout_flag=1, **bill_fields):
        line_fields = {
            "goods_qty": -quantity,
            "real_money": 1,
            "amount_money": 2,
            "sk_amount_money": -3,
        }
        line_id = shop.line(
            family,
            doc_id=shop.bill(family, **bill_fields),
            goods_id=goods_id,
            **line_fields
        )
        shop.movement(kind, source_id=line_id, goods_id=goods_id, inout_flag=inout_flag)

    shop.opening(-100, yb_complete_flag=True, retail_flag=False)
    post_movement(Kind.SALE, Family.SALE, 1)
    post_movement(Kind.SALE, Family.SALE, 2, resa_type=2)
    post_movement(Kind.TRANSFER, Family.TRANSFER, 3)
    post_movement(Kind.TRANSFER, Family.DEPOT_RETURN, 4, inout_flag=0)
    post_movement(Kind.PURCHASE, Family.PURCHASE, 5, supply_id=depot_id)
    post_movement(Kind.PURCHASE, Family.PURCHASE, 6, depot_goods_id)
    post_movement(Kind.PURCHASE_RETURN, Family.PURCHASE, 7, depot_goods_id)
    post_movement(Kind.PURCHASE_RETURN, Family.PURCHASE, 8, supply_id=depot_id)
    post_movement(Kind.DEPOT_RETURN, Family.DEPOT_RETURN, 9)
    post_movement(Kind.OVERAGE, Family.OVERAGE, 10)
    post_movement(Kind.LOSS, Family.LOSS, 11)
    post_movement(Kind.TRANSFER, Family.TRANSFER, 99, inout_flag=None)
    for kind in (Kind.TRANSFER, Kind.DEPOT_RETURN, Kind.OVERAGE, Kind.PURCHASE):
        shop.movement(kind, source_id=404)
    return write_tables(tmp_path_factory.mktemp("ledger"), shop)


def test_reported_stock_balance_nets_all_flows(spark, ledger):
    balance_df = stock.reported_stock_balance(spark, ledger)
    assert collect_sorted(balance_df) == [("north", "S1", "C1", -100, 26, 40, -114)]
