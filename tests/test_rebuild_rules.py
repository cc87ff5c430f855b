"""Tests for the rebuild's row selection and store assignment, using hand-computed results."""

from datetime import date, timedelta

import pytest

from stockwire import audits, jobs, plans
from stockwire.vocabulary import Family, Kind
from tests.builders import NOON, PharmacyBuilder, merge_tenant_tables
from tests.support import collect_sorted

POSTING_COLUMNS = ("source_id", "bill_type", "store_id", "goods_qty")
DEPOT, OUTSIDER = 1, 2


@pytest.fixture
def single():
    shop = PharmacyBuilder(third_party=1)
    shop.add("supply_firms", self_flag=True)
    shop.add("supply_firms")
    shop.code("GONE", goods_id=99)
    return shop


@pytest.fixture
def chain(single):
    single.store(enrollments=None)
    single.store(shop_code="")
    return single


def add_bill_with_line(shop, family, line_fields=None, **bill_fields):
    return shop.line(
        family, doc_id=shop.bill(family, **bill_fields), **line_fields or {}
    )


def test_opening_sums_signed_entries_once_per_mapping(spark, source, chain):
    def add_history_entry(**overrides):
        defaults = {"dept_id": 1, "goods_id": 1, "goods_qty": 1, "memo": "期初"}
        return chain.add("stock_history", **defaults | overrides)

    chain.code("", programme="OTHER")
    for quantity in (-5, -5, 3, None):
        add_history_entry(id=1, goods_qty=quantity)
    add_history_entry(id=1, busi_date=date(2023, 1, 1))
    orphan_entry_id = add_history_entry(goods_id=99, dept_id=2)
    for ineligible_fields in (
        {"memo": "期初 "},
        {"yb_complete_flag": True},
        {"goods_qty": None},
    ):
        add_history_entry(**ineligible_fields)
    add_history_entry(dept_id=3)
    add_history_entry(dept_id=chain.store(has_dept=False))
    postings = collect_sorted(
        jobs.rebuild_opening(spark, source(chain)), *POSTING_COLUMNS
    )
    assert postings == [(1, 0, 1, 2), (1, 0, 1, 14), (orphan_entry_id, 0, 2, 1)]


def test_sales_post_to_selling_store_once_per_code(spark, source, chain):
    chain.code("C9", programme="OTHER")
    chain.code(None)
    sale_id = add_bill_with_line(chain, Family.SALE, retail_id=2, create_dept_id=3)
    refund_id = add_bill_with_line(
        chain, Family.SALE, {"goods_id": 99, "goods_qty": -4}, resa_type=2
    )
    add_bill_with_line(chain, Family.SALE, resa_type=3)
    add_bill_with_line(chain, Family.SALE, retail_id=3)
    chain.line(goods_id=chain.goods(is_hidden=True))
    chain.line(doc_id=None)
    postings = collect_sorted(
        jobs.rebuild_sales(spark, source(chain)), *POSTING_COLUMNS
    )
    assert postings == [(sale_id, 1, 2, 1), (sale_id, 1, 2, 1), (refund_id, 2, 1, 4)]


def test_deliveries_post_to_receiver_and_returns_post_to_sender(spark, source, chain):
    delivery_id = add_bill_with_line(chain, Family.DEPOT_DELIVERY, retail_id=2)
    return_id = add_bill_with_line(chain, Family.DEPOT_RETURN, retail_id=2)
    chain.line(Family.DEPOT_DELIVERY, goods_id=99)
    chain.line(Family.TRANSFER)
    postings = collect_sorted(
        jobs.rebuild_distribution(spark, source(chain)), *POSTING_COLUMNS
    )
    assert postings == [(delivery_id, 3, 2, 1), (return_id, 4, 1, 1)]


def test_purchases_filter_on_bill_supplier_and_returns_on_default_supplier(
    spark, source, chain
):
    depot_line_fields = {"goods_id": chain.goods(def_supply_id=DEPOT)}
    purchase_id = add_bill_with_line(
        chain, Family.PURCHASE, depot_line_fields, supply_id=OUTSIDER, dept_id=2
    )
    return_id = add_bill_with_line(
        chain, Family.PURCHASE, pur_type=2, supply_id=DEPOT, dept_id=3
    )
    no_dept_return_id = add_bill_with_line(chain, Family.PURCHASE, pur_type=2)
    add_bill_with_line(chain, Family.PURCHASE, supply_id=DEPOT)
    add_bill_with_line(chain, Family.PURCHASE, depot_line_fields, pur_type=2)
    add_bill_with_line(chain, Family.PURCHASE, {"goods_id": 99}, pur_type=2)
    postings = collect_sorted(
        jobs.rebuild_purchases(spark, source(chain)), *POSTING_COLUMNS
    )
    assert postings == [
        (purchase_id, 9, 1, 1),
        (return_id, 10, 3, 1),
        (no_dept_return_id, 10, 0, 1),
    ]


def test_chain_stock_count_postings_and_single_store_impact(spark, source, chain):
    overage_id = add_bill_with_line(
        chain, Family.OVERAGE, {"goods_id": 99}, create_dept_id=2
    )
    loss_id = chain.line(Family.LOSS, goods_qty=-2)
    chain.line(Family.LOSS, doc_id=None, goods_qty=5)
    source_dir = source(chain)
    postings = collect_sorted(
        jobs.rebuild_stock_counts(spark, source_dir), *POSTING_COLUMNS
    )
    assert postings == [(overage_id, 7, 2, 1), (loss_id, 8, 1, 2)]
    impact = collect_sorted(audits.single_store_impact(spark, source_dir))
    assert impact == [("north", 1, 8, 1, 0, 2, 0), ("north", 2, 8, 0, 2, 0, 7)]


def test_single_store_posts_each_line_once_regardless_of_goods_mapping(
    spark, source, single
):
    single.code("C2")
    purchase_id = add_bill_with_line(
        single, Family.PURCHASE, supply_id=DEPOT, create_dept_id=77
    )
    loss_id = single.line(Family.LOSS, doc_id=None, goods_id=None)
    single.line(Family.PURCHASE, goods_id=single.goods(def_supply_id=DEPOT))
    single.line(Family.PURCHASE, doc_id=None)
    postings = collect_sorted(
        jobs.rebuild_single_store(spark, source(single)), *POSTING_COLUMNS, "goods_id"
    )
    assert postings == [(purchase_id, 9, 1, 1, 1), (loss_id, 8, 1, 1, 0)]


def test_ids_are_ordered_by_bill_type_and_time_with_nulls_last(spark, source, chain):
    chain.movement(id=40, quantity=1)
    undated_id, late_id, early_id = (
        add_bill_with_line(chain, Family.SALE, busi_date=timestamp)
        for timestamp in (None, NOON, NOON - timedelta(seconds=1))
    )
    loss_id = chain.line(Family.LOSS)
    refund_id = add_bill_with_line(chain, Family.SALE, resa_type=2)
    keys_df = jobs.ledger_key_assignment(spark, source(chain))
    ranked_ids = enumerate((refund_id, early_id, late_id, undated_id, loss_id), start=1)
    expected = [(40 + rank, 1 + rank, source_id) for rank, source_id in ranked_ids]
    assert collect_sorted(keys_df, "movement_id", "line_id", "source_id") == expected


def test_stores_with_shop_code_are_enrolled_and_counted(spark, source, chain):
    native = PharmacyBuilder("native")
    native.store(shop_code=None, enrollments=[None, "X", "X"])
    source_dir = source(merge_tenant_tables(chain, native))
    assert collect_sorted(jobs.enroll_stores(spark, source_dir)) == [
        *(
            ("native", *row, False)
            for row in [(1, "PROG_A"), (2, "X"), (2, "X"), (2, None)]
        ),
        *(("north", store_id, "PROG_A", True) for store_id in (1, 2)),
    ]
    probe_rows = collect_sorted(plans.single_store_probe(spark, source_dir))
    assert probe_rows == [("native", 2, 1, True, 1), ("north", 3, 2, False, None)]


def test_rebuild_diff_reports_changed_added_and_removed_rows(spark, source, chain):
    unchanged_id, changed_id, added_id = (chain.line(goods_qty=2) for _ in range(3))
    chain.movement(source_id=unchanged_id, quantity=2, status=0)
    chain.movement(source_id=changed_id, quantity=3)
    chain.movement(Kind.LOSS)
    diff_df = audits.rebuild_ledger_diff(spark, source(chain))
    assert collect_sorted(diff_df, "source_id", "change", "old_qty", "new_qty") == [
        (changed_id, "changed", 3, 2),
        (added_id, "added", 0, 2),
        (None, "removed", 0, 0),
    ]
