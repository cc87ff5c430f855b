"""Tests for the sales, claim and lot queries, using hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stockwire import insurance, sales, stock
from stockwire.vocabulary import Family
from tests.builders import NOON, PharmacyBuilder
from tests.support import collect_sorted

MAY = date(2023, 5, 1)


@pytest.fixture
def shop():
    return PharmacyBuilder()


@pytest.fixture
def result(spark, source, shop):
    return lambda query: collect_sorted(query(spark, source(shop)).drop("tenant"))


def test_unmapped_insured_sales_are_classified_by_reason(shop, result):
    unmapped_id, blank_code_id, other_programme_id = (
        shop.goods(None) for _ in range(3)
    )
    shop.code("", goods_id=blank_code_id)
    for goods_id in (blank_code_id, other_programme_id):
        shop.code("X", "prog_a", goods_id)
    bill_id = shop.claim()
    for goods_id in (
        1,
        unmapped_id,
        blank_code_id,
        blank_code_id,
        other_programme_id,
        None,
    ):
        shop.line(doc_id=bill_id, goods_id=goods_id, real_money=-2)
    shop.line(goods_id=unmapped_id)
    assert result(sales.unmapped_goods_sales) == [
        (unmapped_id, None, "unmapped", 1, 1, 2),
        (blank_code_id, None, "blank_code", 2, 1, 4),
        (other_programme_id, None, "other_programme", 1, 1, 2),
    ]


def test_daily_sales_count_bills_without_lines_and_use_absolute_values(shop, result):
    shop.line(
        doc_id=shop.claim(), real_money=-10, goods_qty="0.5", unit_price="-0.0001"
    )
    shop.line(real_money=5)
    shop.line(doc_id=shop.claim(resa_type=2), real_money=4, unit_price=4)
    shop.bill()
    shop.bill(resa_type=3)
    expected_row = (1, NOON.date(), 3, 1, 15, 4, 11, 10, Decimal("0.00005"))
    assert result(sales.daily_store_sales) == [expected_row]


def test_shrinkage_rate_can_be_negative_and_is_null_without_sales(shop, result):
    shop.line(real_money=-8)
    shop.line(doc_id=shop.bill(resa_type=2), real_money=99)
    shop.line(Family.OVERAGE, amount_money=3)
    for store_id in (1, 2):
        bill_id = shop.bill(Family.LOSS, create_dept_id=store_id)
        shop.line(Family.LOSS, doc_id=bill_id, sk_amount_money=-1, amount_money=99)
    assert result(sales.shrinkage_rates) == [
        (1, MAY, 1, 3, 8, -0.25),
        (2, MAY, 1, 0, 0, None),
    ]


def test_purchases_with_null_supplier_are_grouped_separately(shop, result):
    depot_id = shop.add("supply_firms", supply_name="Depot", self_flag=True)
    lines = [(depot_id, 1, 3, 1), (depot_id, 2, -5, 2), (None, 1, 1, None)]
    for supplier_id, purchase_type, amount, goods_id in lines:
        bill_id = shop.bill(
            Family.PURCHASE, supply_id=supplier_id, pur_type=purchase_type
        )
        shop.line(
            Family.PURCHASE, doc_id=bill_id, amount_money=amount, goods_id=goods_id
        )
    assert result(sales.supplier_purchase_summary) == [
        (depot_id, "Depot", True, 2, 2, 3, 5, 0.75),
        (None, None, False, 1, 0, 1, 0, 0.25),
    ]


def test_top_ten_goods_break_ties_by_code(shop, result):
    for code in "abcdefghijK":
        shop.line(goods_id=shop.goods(code), real_money=-2 if code == "j" else 1)
    shop.code("z", goods_id=2)
    tied_rows = [(rank, code, 1) for rank, code in enumerate("Kabcdefgh", start=2)]
    assert [row[1:4] for row in result(sales.top_insured_goods)] == [
        (1, "j", 2),
        *tied_rows,
    ]


def test_price_outliers_are_above_twice_or_below_half_the_lower_median(shop, result):
    prices = ["4.9999", 5, 10, 11, 20, "-20.0001", 0, None]
    line_ids = [shop.line(unit_price=price) for price in prices]
    assert result(sales.price_outliers) == [
        (line_ids[0], "C1", Decimal("4.9999"), 10, "low"),
        (line_ids[5], "C1", Decimal("20.0001"), 10, "high"),
    ]


def test_association_rules_require_at_least_three_baskets(shop, result):
    for basket in ([1, 2, 2], [1, 2, 3], [1, 2, 3], [1], [4], [4], [None]):
        bill_id = shop.bill()
        for goods_id in basket:
            shop.line(doc_id=bill_id, goods_id=goods_id)
    assert result(sales.basket_rules) == [(1, 2, 3, 0.75, 1.5), (2, 1, 3, 1.0, 1.5)]


def test_settlement_summary_subtracts_returns_regardless_of_sign(shop, result):
    shop.claim(yb_id_card="p", yb_pay_money=-10, yb_tc_money=1)
    shop.claim(yb_id_card="p", yb_pay_money=-3, resa_type=2)
    shop.claim(yb_id_card="", yb_cash_money=2, yb_sb_money="99")
    shop.bill(yb_pay_money=99)
    expected_row = (MAY, None, None, 2, 1, 1, 7, 2, 1, 0)
    assert result(insurance.insurance_settlement_summary) == [expected_row]


def test_mismatch_check_tolerates_one_cent_and_treats_malformed_amounts_as_zero(
    shop, result
):
    shop.line(doc_id=shop.claim(yb_pay_money=4, yb_sb_money="-1.01"), real_money=-5)
    underpaid_claim_id = shop.claim(yb_pay_money=4, yb_db_money="1.00000")
    empty_claim_id = shop.claim(yb_tc_money=2)
    shop.line(doc_id=underpaid_claim_id, real_money=5)
    assert result(insurance.settlement_mismatches) == [
        (underpaid_claim_id, 4, 5, -1),
        (empty_claim_id, 2, 0, 2),
    ]


def test_duplicate_trade_numbers_are_detected_across_tenants(shop, result):
    undated_id = shop.claim(yb_trade_no="T", busi_date=None)
    second_id = shop.claim(yb_trade_no="T", yb_pay_money=-3)
    first_id = shop.claim(yb_trade_no="T", tenant="a")
    for overrides in (
        {"yb_trade_no": "t"},
        {"yb_trade_no": "T", "resa_type": 2},
        {},
        {},
    ):
        shop.claim(**overrides)
    assert result(insurance.repeated_trade_numbers) == [
        (undated_id, "T", 3, "a", first_id, 0),
        (second_id, "T", 2, "a", first_id, 3),
    ]


def test_return_matches_latest_sale_as_of_return_time(shop, result):
    before_noon = NOON - timedelta(microseconds=1)
    early_return_id = shop.line(doc_id=shop.claim(resa_type=2, busi_date=before_noon))
    return_id = shop.line(doc_id=shop.claim(resa_type=2), goods_qty=-2)
    _, sale_id = (
        shop.line(doc_id=shop.claim(), goods_qty=quantity) for quantity in (5, 1)
    )
    shop.line(doc_id=shop.claim(medical_insurance_no="Card"))
    assert result(insurance.return_to_sale_matching) == [
        (early_return_id, 1, before_noon, None, None, None),
        (return_id, 1, NOON, sale_id, NOON, True),
    ]


def test_stock_balance_sums_signed_lines_of_posted_movements_with_direction(
    shop, result
):
    shop.add("movement_lines", doc_id=shop.movement(quantity=5), goods_qty=-1)
    shop.movement(quantity=7, inout_flag=0, busi_date=None)
    shop.movement()
    shop.movement(quantity=99, inout_flag=None)
    shop.movement(quantity=99, status=2)
    assert result(stock.stock_balance) == [(1, 1, 3, 4, 7, -3, NOON.date())]


def test_lots_are_expired_after_expiry_date_and_near_expiry_within_90_days(
    shop, result
):
    expiry_dates = [
        MAY,
        NOON.date(),
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(999, 1, 1),
    ]
    for expiry_date in expiry_dates:
        lot_id = shop.add("lots", invalid_date=expiry_date)
        shop.line(
            Family.TRANSFER, lot_id=lot_id, goods_qty=1 if expiry_date == MAY else 3
        )
        shop.line(
            doc_id=shop.bill(busi_date=datetime(2023, 5, 2)),
            lot_id=lot_id,
            goods_qty=-1,
        )
    assert result(stock.expired_lot_sales) == [(2, 1, 1, None, NOON.date(), MAY, 1, 1)]
    assert result(stock.near_expiry_stock) == [
        (1, 1, 2, None, expiry_dates[1], -244, 2),
        (1, 1, 3, None, expiry_dates[2], 90, 2),
    ]
