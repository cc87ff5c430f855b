"""Tests for the audit queries, using hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from stockwire import audits
from stockwire.vocabulary import Family, Kind
from tests.builders import PharmacyBuilder, merge_tenant_tables
from tests.support import collect_sorted

RUN_DAY = date(2024, 1, 1)


@pytest.fixture
def shop():
    return PharmacyBuilder()


def test_funnel_reports_first_exclusion_reason(spark, source, shop):
    third_party_shop = PharmacyBuilder("south", third_party=1)
    third_party_shop.movement(status=0)
    shop.movement(tenant="stranger")
    shop.movement(status=None, yb_complete_flag=True)
    shop.movement(yb_complete_flag=True, goods_id=None)
    shop.movement(goods_id=None, create_dept_id=None)
    shop.movement(goods_id=shop.goods(is_hidden=True), create_dept_id=None)
    shop.movement(create_dept_id=shop.store(enrollments=["prog_a"]))
    shop.sale(resa_type=3, yb_sb_money="n/a")
    withheld_id = shop.sale(yb_sb_money="1,5")
    shop.movement(source_id=shop.line(goods_id=None))
    shop.sale()
    source_dir = source(merge_tenant_tables(shop, third_party_shop))
    reasons = (
        "unlisted third_party not_posted not_open not_insured not_visible not_enrolled no_flow "
        "bad_amount no_code reported"
    )
    funnel = collect_sorted(
        audits.exclusion_funnel(spark, source_dir), "outcome", "movements"
    )
    assert funnel == sorted((reason, 1) for reason in reasons.split())
    withheld_rows = collect_sorted(
        audits.withheld_movements(spark, source_dir), "movement_id", "yb_sb_money"
    )
    assert withheld_rows == [(withheld_id, "1,5")]
    clusters = collect_sorted(audits.cluster_summary(spark, source_dir))
    assert clusters == [("cloud", 0, 0, 0), ("db1", 2, 1, 7), ("db2", 0, 0, 0)]


def test_outdated_marks_finds_flagged_movements_no_longer_eligible(spark, source, shop):
    cancelled_id = shop.movement(yb_complete_flag=True, status=2)
    hidden_id = shop.movement(
        yb_complete_flag=True, goods_id=shop.goods(is_hidden=True)
    )
    shop.movement(yb_complete_flag=True)
    shop.movement(status=2)
    outdated_rows = collect_sorted(
        audits.outdated_marks(spark, source(shop)), "movement_id", "reason"
    )
    assert outdated_rows == [(cancelled_id, "not_posted"), (hidden_id, "not_visible")]


def test_backlog_age_buckets_have_inclusive_upper_bounds(spark, source, shop):
    for age_days in (-1, 7, 8, 30, 31, 90, 91):
        shop.movement(busi_date=RUN_DAY - timedelta(age_days))
    shop.movement(busi_date=None)
    shop.opening(1)
    backlog = collect_sorted(audits.backlog_aging(spark, source(shop)))
    assert backlog == [("north", 1, 8, 2, 2, 2, 1, 1, date(2023, 10, 2))]


def test_posting_delays_use_calendar_days_and_lower_median(spark, source, shop):
    for created_at in ("05-01T23:59", "05-03T00:00", "05-31T23:59", "06-01T00:00"):
        shop.movement(created_at=datetime.fromisoformat(f"2023-{created_at}"))
    shop.movement()
    shop.movement(created_at=datetime(2024, 1, 1), status=0)
    delays = collect_sorted(audits.posting_delays(spark, source(shop)))
    assert delays == [("north", date(2023, 5, 1), 4, 1, 1, 30, 30)]


def test_fan_out_and_control_totals_include_duplicates(spark, source, shop):
    shop["stores"][0]["enrollments"] = ["PROG_A", None]
    for code in ("C1", "c1", ""):
        shop.code(code, programme="OTHER")
    for busi_date in (datetime(2023, 5, 31), None):
        line_id = shop.line(
            doc_id=shop.bill(busi_date=busi_date), goods_qty=-2, real_money=3
        )
        shop.movement(source_id=line_id)
    fan_out = collect_sorted(audits.fan_out_audit(spark, source(shop)))
    assert fan_out == [
        ("north", movement_id, 1, 6, 3, 2, 2, 10, 15) for movement_id in (1, 2)
    ]
    assert collect_sorted(audits.report_totals_rollup(spark, source(shop))) == [
        (0, 1, None, None, None, 12, 2, 24, 36),
        (1, 1, "north", None, None, 12, 2, 24, 36),
        (2, 1, "north", "S1", None, 12, 2, 24, 36),
        (3, 1, "north", "S1", date(2023, 5, 1), 6, 1, 12, 18),
        (3, 1, "north", "S1", None, 6, 1, 12, 18),
    ]


def test_ledger_bill_reconciliation_reports_each_finding_type(spark, source, shop):
    unposted, double_posted, goods_mismatch, qty_mismatch = (
        shop.line(goods_qty=-2) for _ in range(4)
    )
    shop.movement(source_id=unposted, status=0)
    for quantity in (2, None):
        shop.movement(source_id=double_posted, quantity=quantity)
    shop.movement(source_id=goods_mismatch, goods_id=None)
    shop.movement(source_id=qty_mismatch, quantity=-2)
    shop.movement(source_id=shop.line(goods_id=None, goods_qty=None), goods_id=None)
    shop.movement(Kind.TRANSFER, source_id=1, inout_flag=2)
    assert collect_sorted(
        audits.ledger_bill_reconciliation(spark, source(shop)).drop("tenant")
    ) == [
        ("dist_back", 1, "no_line", 1, 0, 0),
        ("sale", unposted, "unposted", 0, 2, 0),
        ("sale", double_posted, "double_posted", 2, 2, 2),
        ("sale", goods_mismatch, "goods_differ", 1, 2, 0),
        ("sale", qty_mismatch, "quantity_differs", 1, 2, -2),
    ]


def test_missing_bill_ids_are_counted_per_family(spark, source, shop):
    bill_id = shop.bill(Family.PURCHASE)
    for family in (Family.SALE, Family.SALE, Family.LOSS, Family.PURCHASE):
        shop.line(family, doc_id=bill_id, lot_id=7)
    shop.line(doc_id=None)
    dangling_df = audits.reference_integrity_audit(spark, source(shop)).where(
        "dangling_rows > 0"
    )
    assert collect_sorted(dangling_df.drop("tenant")) == [
        ("bill_lines.doc_id", 5, 1, 3, 2),
        ("bill_lines.lot_id", 5, 1, 4, 1),
    ]


def test_lot_dates_are_validated_independently_by_year(spark, source, shop):
    shop.add("lots", prod_date=date(2099, 12, 31), invalid_date=date(1000, 1, 1))
    shop.add("lots", prod_date=date(999, 12, 31), invalid_date=date(2100, 1, 1))
    shop.add("lots", invalid_date=date(2099, 1, 1))
    assert collect_sorted(
        audits.lot_date_cleaning(spark, source(shop)).drop("tenant", "lot_no")
    ) == [
        (1, date(2099, 12, 31), date(1000, 1, 1), False, False),
        (2, RUN_DAY, date(2099, 1, 1), True, True),
        (3, RUN_DAY, date(2099, 1, 1), True, False),
    ]
