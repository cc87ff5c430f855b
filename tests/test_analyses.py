"""Tests for order-dependent analyses, using small cases with hand-computed results."""

from datetime import date, timedelta

import pytest

from stockwire import insurance, stock
from stockwire.stock.balances import STOCK_KEY
from stockwire.vocabulary import Family
from tests.builders import NOON, PharmacyBuilder
from tests.support import collect_sorted


@pytest.fixture
def shop():
    return PharmacyBuilder()


def add_movement(shop, day, quantity):
    return shop.movement(
        quantity=abs(quantity), inout_flag=int(quantity > 0), busi_date=day
    )


def test_fifo_allocates_issues_to_oldest_receipts(spark, source, shop):
    days = [date(2023, 1, day) for day in range(1, 6)]
    receipt_1, issue_1, receipt_2, issue_2, issue_3 = (
        add_movement(shop, *args) for args in zip(days, [5, -3, 4, -6, -2])
    )
    allocation = stock.fifo_issue_allocation(spark, source(shop))
    assert collect_sorted(
        allocation, "issue_id", "receipt_id", "goods_qty", "days_held"
    ) == [
        (issue_1, receipt_1, 3, 1),
        (issue_2, receipt_1, 2, 3),
        (issue_2, receipt_2, 4, 1),
        (issue_3, None, 2, None),
    ]


def test_monthly_rollforward_and_negative_stock_episodes(spark, source, shop):
    for month_day, quantity in [((1, 5), -2), ((1, 9), -1), ((3, 1), 3), ((3, 2), -4)]:
        add_movement(shop, date(2023, *month_day), quantity)
    data_dir = source(shop)
    monthly_rows = collect_sorted(
        stock.monthly_stock_rollforward(spark, data_dir).drop(*STOCK_KEY)
    )
    assert [row[1:] for row in monthly_rows] == [
        (0, 0, 3, -3),
        (-3, 0, 0, -3),
        (-3, 3, 4, -4),
    ]
    assert collect_sorted(
        stock.negative_stock_episodes(spark, data_dir).drop(*STOCK_KEY)
    ) == [
        (date(2023, 1, 5), date(2023, 3, 1), -3, 2),
        (date(2023, 3, 2), None, -4, 1),
    ]


def test_moving_average_cost_resets_after_stockout(spark, source, shop):
    for hours, (quantity, price) in enumerate(
        [(10, 2), (-5, 0), (5, 4), (-12, 0), (1, 7)]
    ):
        family = Family.PURCHASE if quantity > 0 else Family.SALE
        bill_id = shop.bill(family, busi_date=NOON + timedelta(hours=hours))
        shop.line(family, doc_id=bill_id, goods_qty=quantity, unit_price=price)
    costs = stock.moving_average_cost(spark, source(shop))
    assert collect_sorted(costs) == [("north", 1, 1, 7.0, 5 * 2 + 12 * 3, 2)]


def test_burst_ends_when_gap_exceeds_limit_by_one_microsecond(spark, source, shop):
    timestamps = [
        NOON + timedelta(seconds=offset) for offset in (0, 600, 600, 1200.000001)
    ]
    for timestamp in timestamps:
        shop.claim(busi_date=timestamp, yb_pay_money=-1)
    bursts = insurance.split_bill_bursts(spark, source(shop))
    assert collect_sorted(bursts) == [
        ("north", 1, "card", timestamps[0], timestamps[1], 3, 3)
    ]


def test_person_and_card_with_same_id_are_not_linked(spark, source, shop):
    # Person and card IDs are synthetic test data.
    for person, card in [
        ("c", "1"),
        ("b", "1"),
        ("b", "2"),
        ("a", "2"),
        ("1", "a"),
        ("z", ""),
    ]:
        shop.claim(yb_id_card=person, medical_insurance_no=card)
    assert collect_sorted(insurance.insured_identity_groups(spark, source(shop))) == [
        ("1", "1", 1, 1, 1),
        *((person, "a", 3, 2, 4) for person in "abc"),
        ("z", "z", 1, 0, 1),
    ]
