"""Tests for ledger rebuild options and the output written to the target."""

import pytest

from stockwire import jobs
from stockwire.jobs.rebuild import rebuild
from stockwire.settings import Settings
from stockwire.sinks.ledger import (
    LEDGER_LOG,
    MOVEMENT_LINES,
    MOVEMENTS,
    read_current_enrollments,
    read_current_rows,
    read_posted_movements,
    read_quarantined_postings,
)
from stockwire.sinks.runs import Run, Target
from stockwire.sources.tables import open_tables
from stockwire.vocabulary import Family
from tests.builders import PharmacyBuilder, merge_tenant_tables
from tests.support import collect_sorted, fail_before_commit


@pytest.fixture
def shop():
    return PharmacyBuilder(third_party=1)


@pytest.fixture
def ledger(spark, target):
    return Target(spark, target)


def test_replaces_only_third_party_ledgers_and_continues_id_sequence(
    spark, source, shop, ledger
):
    native = PharmacyBuilder("native")
    uncoded = PharmacyBuilder("uncoded", third_party=1)
    uncoded["stores"][0]["shop_code"] = ""
    for pharmacy in (shop, native, uncoded):
        pharmacy.movement(id=40, quantity=9)
    shop.line(goods_qty=-3)
    null_qty_line_id = shop.line(goods_qty=None)
    source_dir = source(merge_tenant_tables(shop, native, uncoded))

    for rebuild_count in (1, 2):
        jobs.ledger_rebuild(spark, source_dir, ledger.folder)
        movements = collect_sorted(read_current_rows(ledger, MOVEMENTS), "tenant", "id")
        assert movements == [("native", 40), ("north", 40 + rebuild_count)]
        lines = collect_sorted(
            read_current_rows(ledger, MOVEMENT_LINES),
            "tenant",
            "id",
            "doc_id",
            "goods_qty",
        )
        assert lines == [
            ("native", 1, 40, 9),
            ("north", 1 + rebuild_count, 40 + rebuild_count, 3),
        ]

    latest_run = Run(ledger, ledger.runs_of(LEDGER_LOG)[-1])
    enrollments = collect_sorted(
        read_current_enrollments(ledger), "tenant", "id", "rebuilt"
    )
    assert enrollments == [("native", 1, False), ("north", 1, True)]
    quarantined_rows = collect_sorted(
        read_quarantined_postings(latest_run), "source_id", "reason"
    )
    assert quarantined_rows == [(null_qty_line_id, "no_quantity")]
    log_df = latest_run.read(LEDGER_LOG)
    assert collect_sorted(log_df.where("replaced"), "tenant") == [
        ("north",),
        ("uncoded",),
    ]
    count_columns = ("tenant", "bill_type", "rows_written", "rows_withheld")
    assert collect_sorted(log_df.where("NOT replaced"), *count_columns) == [
        ("north", 1, 1, 1)
    ]


def test_lines_stay_linked_when_bills_change_before_restart(
    spark, source, shop, ledger
):
    sale_line_id = shop.line(goods_qty=3)
    with fail_before_commit("movement_lines"):
        rebuild(open_tables(spark, source(shop)), ledger)
    assert read_current_rows(ledger, MOVEMENTS).isEmpty()
    shop.line(Family.DEPOT_DELIVERY, goods_qty=50)
    rebuild(open_tables(spark, source(shop)), ledger)
    assert collect_sorted(read_posted_movements(ledger), "source_id", "goods_qty") == [
        (sale_line_id, 3)
    ]


def test_options_set_direction_and_post_one_movement_per_line(spark, source, shop):
    shop.code("C2", programme="OTHER")
    shop.line(Family.DEPOT_DELIVERY, goods_qty=10)
    shop.line(goods_qty=4)
    shop.add("stock_history", dept_id=1, goods_id=1, goods_qty=7, memo="start")
    settings = Settings(
        set_direction=True, programme_codes_only=True, opening_memo="start"
    )
    movements_df = jobs.ledger_rebuild(spark, source(shop), settings=settings)
    assert collect_sorted(movements_df, "goods_qty", "inout_flag") == [
        (4, -1),
        (7, 1),
        (10, 1),
    ]


def test_deliveries_with_direction_are_reported_from_delivery_bills(
    spark, source, shop
):
    for quantity in (10, 20):
        line_id = shop.line(Family.DEPOT_DELIVERY, goods_qty=quantity)
        shop.line(Family.TRANSFER, id=line_id, goods_qty=777)
    totals_df = jobs.rebuild_then_upload(
        spark, source(shop), settings=Settings(set_direction=True)
    )
    assert collect_sorted(totals_df, "bill_type", "goods_qty") == [(3, 30)]


@pytest.mark.parametrize("earlier", [jobs.rebuild_then_upload, jobs.rebuild_sales])
def test_native_rows_are_copied_regardless_of_previous_job(
    spark, source, shop, ledger, earlier
):
    native = PharmacyBuilder("native")
    native.movement(quantity=9)
    shop.line()
    source_dir = source(merge_tenant_tables(shop, native))
    earlier(spark, source_dir, ledger.folder)
    jobs.ledger_rebuild(spark, source_dir, ledger.folder)
    with pytest.raises(ValueError, match="holds another ledger"):
        jobs.rebuild_sales(spark, source_dir, ledger.folder)
    assert collect_sorted(read_current_rows(ledger, MOVEMENTS), "tenant", "id") == [
        ("native", 1),
        ("north", 2),
    ]
