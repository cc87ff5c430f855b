"""Tests for upload rules and the tables written to the target. Invalid amounts are synthetic."""

from datetime import date

import pytest

from stockwire import jobs
from stockwire.audits.cleaning import BILL_QUARANTINE, settlement_cleaning
from stockwire.functions.bills import SETTLEMENT_TEXTS
from stockwire.operators.staging import stage
from stockwire.sinks.reports import (
    MARKED_LEDGER,
    OPENING_ROWS,
    read_report_entries,
    read_reported_rows,
    read_quarantined_rows,
)
from stockwire.sinks.runs import Target
from stockwire.vocabulary import Family, Kind
from tests.builders import PharmacyBuilder
from tests.support import assert_same_rows, run_reference_sql, collect_sorted


@pytest.fixture
def shop():
    return PharmacyBuilder()


@pytest.fixture
def reports(spark, target):
    return Target(spark, target)


def test_codes_and_enrollments_fan_out_movement_with_unique_ids(
    spark, source, shop, reports
):
    store_id = shop.store(enrollments=["PROG_A", None])
    for code in ("C1", "B9", ""):
        shop.code(code, programme="OTHER")
    shop.movement(Kind.TRANSFER, create_dept_id=store_id)
    shop.opening(-5, create_dept_id=store_id)
    jobs.upload_run(spark, source(shop), reports.folder)

    assert (
        collect_sorted(read_reported_rows(reports), "goods_code")
        == [("B9",)] * 2 + [("C1",)] * 4
    )
    assert len(set(collect_sorted(read_reported_rows(reports), "id"))) == 6
    opening_rows = collect_sorted(reports.read(OPENING_ROWS), "goods_code", "goods_qty")
    assert opening_rows == [("", -5), ("B9", -5), ("C1", -10)]


def test_cleaning_quarantines_only_invalid_pos_bills(spark, source, shop, reports):
    valid_id = shop.bill(yb_sb_money="-1.50")
    invalid_id = shop.bill(yb_sb_money="-1", yb_db_money="1,204.50")
    shop.bill(Family.PURCHASE, yb_sb_money="n/a")
    cleaned_df = settlement_cleaning(spark, source(shop), reports.folder)
    cleaned_rows = collect_sorted(cleaned_df, "doc_id", "valid", *SETTLEMENT_TEXTS)
    assert cleaned_rows == [
        (valid_id, True, "1.50", "0"),
        (invalid_id, False, "1", None),
    ]
    quarantined_rows = collect_sorted(
        reports.read(BILL_QUARANTINE), "doc_id", *SETTLEMENT_TEXTS
    )
    assert quarantined_rows == [(invalid_id, "-1", "1,204.50")]


def test_opening_stock_is_reset_and_reported_by_every_run(spark, source, shop, reports):
    goods_id_to_hide = shop.goods()
    visible_opening_id = shop.opening(1)
    hidden_opening_id = shop.opening(1, goods_id=goods_id_to_hide)
    sale_id = shop.sale()
    jobs.upload_run(spark, source(shop), reports.folder, copy_ledger=False)
    shop["goods"][-1]["is_hidden"] = True
    jobs.upload_run(spark, source(shop), reports.folder)

    entries = collect_sorted(read_report_entries(reports), "run_no", "movement_id")
    assert entries == [
        (1, visible_opening_id),
        (1, hidden_opening_id),
        (1, sale_id),
        (2, visible_opening_id),
    ]
    assert len(set(collect_sorted(reports.read(OPENING_ROWS), "id"))) == 3
    flags = collect_sorted(reports.read(MARKED_LEDGER), "id", "yb_complete_flag")
    assert flags == [
        (visible_opening_id, True),
        (hidden_opening_id, False),
        (sale_id, True),
    ]


def test_paged_sale_upload_writes_to_shared_movement_and_quarantine_tables(
    spark, source, shop, reports
):
    valid_id = shop.sale()
    invalid_id = shop.sale(yb_db_money="n/a")
    jobs.paged_sale_upload(spark, source(shop), reports.folder)
    assert collect_sorted(read_reported_rows(reports), "busi_doc_id") == [(valid_id,)]
    assert collect_sorted(read_quarantined_rows(reports), "movement_id") == [
        (invalid_id,)
    ]


def test_flags_are_unchanged_when_no_movements_are_reported(spark, source, shop):
    movement_ids = [
        shop.movement(status=0, yb_complete_flag=flag) for flag in (None, False, True)
    ]
    flags = collect_sorted(
        jobs.mark_reported(spark, source(shop)), "movement_id", "flag_after"
    )
    assert flags == list(zip(movement_ids, (None, False, True)))


def test_export_fails_if_output_path_exists(spark, source, shop, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        jobs.ordered_report_export(spark, source(shop), str(tmp_path))


def test_unpacked_id_batches_match_report_rows(spark, messy):
    batches_df = stage(jobs.reported_id_batches(spark, messy, batch_size=4))
    reference_report = run_reference_sql("movement_rows", messy)
    expected_entries = reference_report.select(
        "tenant, trace.flow, busi_doc_id AS movement_id"
    )
    assert_same_rows(
        jobs.unpack_id_batches(batches_df).drop("batch_no"), expected_entries
    )
    assert max(collect_sorted(batches_df, "id_count")) == (4,)
