"""Tests that streaming results match batch results despite restarts and micro-batch replays."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stockwire import streaming
from stockwire.jobs.partial_rebuilds import POSTING_COLUMNS
from stockwire.operators.lookups import has_small_sources
from stockwire.sinks.ledger import (
    MOVEMENTS,
    read_current_rows,
    read_posted_movements,
    read_quarantined_postings,
)
from stockwire.sinks.runs import Table, Target
from stockwire.sources.schemas import SOURCE_TABLES
from stockwire.sources.streams import read_stream
from stockwire.streaming.batches import StreamOptions, start_run_stream
from stockwire.vocabulary import Kind
from tests.builders import NOON, PharmacyBuilder
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted,
    fail_before_commit,
    write_rows,
)


@pytest.fixture
def rough_ride(spark, tmp_path, target):
    """Run a stream over two micro-batches with injected failures and return its target.

    The first batch fails just before its run commits. After the second, its checkpoint commit file
    is deleted to simulate a crash before Spark wrote it, which forces a replay.
    """

    def run_with_failures(start_stream, **batches_by_table):
        def process_available():
            streams = (
                read_stream(spark, name, str(tmp_path / name))
                for name in batches_by_table
            )
            start_stream(
                *streams, target=target, options=StreamOptions(partitions=2)
            ).awaitTermination()

        def write_input_batch(batch_id):
            for name, batches in batches_by_table.items():
                path = tmp_path / name / f"{batch_id}.parquet"
                write_rows(path, SOURCE_TABLES[name], batches[batch_id])

        original_conf = spark.conf.getAll
        write_input_batch(0)
        with fail_before_commit("finished"):
            process_available()
        process_available()
        write_input_batch(1)
        process_available()
        (commits_dir,) = Path(target).glob("_streams/*/commits")
        for name in ("1", ".1.crc"):
            (commits_dir / name).unlink()
        process_available()
        assert (commits_dir / "1").exists()
        assert spark.conf.getAll == original_conf
        return Target(spark, target)

    return run_with_failures


def split_alternating(rows):
    return rows[0::2], rows[1::2]


def test_missing_flag_column_fails_upload_instead_of_resending(
    spark, source, tmp_path, target
):
    shop = PharmacyBuilder()
    shop.sale()
    columns = SOURCE_TABLES["movements"]
    columns_without_flag = {
        name: dtype for name, dtype in columns.items() if name != "yb_complete_flag"
    }
    write_rows(tmp_path / "new" / "a.parquet", columns, shop["movements"])
    write_rows(
        tmp_path / "new" / "odd one.parquet", columns_without_flag, shop["movements"]
    )
    movements_stream = read_stream(spark, "movements", str(tmp_path / "new"))
    with pytest.raises(
        StreamingQueryException, match="one.parquet lacks .* yb_complete_flag"
    ):
        streaming.start_upload(
            movements_stream, source(shop), target
        ).awaitTermination()
    assert Target(spark, target).finished_runs() == []


def test_ledger_replica_matches_reference_sql(rough_ride, messy):
    replica = rough_ride(
        partial(streaming.start_ledger_replica, source=messy),
        movement_changes=split_alternating(
            generate_messy_tables(seed=1)["movement_changes"]
        ),
    )
    assert_same_rows(
        streaming.replicated_movements(replica),
        run_reference_sql("replicated_movements", messy),
    )


def test_ledger_posting_matches_reference_sql(rough_ride, messy):
    ledger = rough_ride(
        partial(streaming.start_ledger_posting, source=messy),
        bill_lines=split_alternating(generate_messy_tables(seed=1)["bill_lines"]),
    )
    assert_same_rows(
        read_posted_movements(ledger).select(*POSTING_COLUMNS),
        run_reference_sql("rebuild_sales", messy),
    )
    ids = collect_sorted(read_current_rows(ledger, MOVEMENTS), "tenant", "id")
    assert len(set(ids)) == len(ids) == len(run_reference_sql("rebuild_sales", messy))
    assert not read_quarantined_postings(ledger).isEmpty()


def test_balances_include_lines_arriving_before_or_after_their_movement(rough_ride):
    shop = PharmacyBuilder()
    early_id = shop.movement()
    late_id = shop.movement(inout_flag=2)
    unposted_id = shop.movement(status=0)
    shop.movement(goods_id=2)
    lines = [
        (late_id, 3),
        (early_id, 10),
        (early_id, None),
        (late_id, "0.5"),
        (early_id, -1),
    ]
    for movement_id, quantity in [*lines, (unposted_id, 9), (99, 9)]:
        shop.add("movement_lines", doc_id=movement_id, goods_qty=quantity)
    target = rough_ride(
        streaming.start_stock_balances,
        movements=split_alternating(shop["movements"]),
        movement_lines=split_alternating(shop["movement_lines"]),
    )
    assert collect_sorted(streaming.STOCK_BALANCES.read(target)) == [
        ("north", 1, 1, 5, 9, 3.5, 5.5)
    ]


def test_balances_join_late_rows_without_stateful_operators(spark, tmp_path, target):
    shop = PharmacyBuilder()
    table_names = ("movements", "movement_lines")
    early_id, late_id = (shop.movement(inout_flag=flag) for flag in (1, 2))
    for movement_id, quantity in [
        (late_id, 1),
        (early_id, 20),
        (late_id, 300),
        (early_id, 4000),
    ]:
        shop.add("movement_lines", doc_id=movement_id, goods_qty=quantity)
    movements, lines = (shop[name] for name in table_names)
    for batch_id, batch_inputs in enumerate(
        [(movements[:1], lines[:2]), (movements[1:], lines[2:])]
    ):
        for name, rows in zip(table_names, batch_inputs):
            write_rows(
                tmp_path / name / f"{batch_id}.parquet", SOURCE_TABLES[name], rows
            )
        streams = (
            read_stream(spark, name, str(tmp_path / name)) for name in table_names
        )
        query = streaming.start_stock_balances(*streams, target)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    balances_df = streaming.STOCK_BALANCES.read(Target(spark, target))
    assert collect_sorted(balances_df) == [("north", 1, 1, 4, 4020, 301, 3719)]


def test_balances_reject_target_with_legacy_layout(spark, tmp_path, target):
    with Target(spark, target).run() as run:
        run.note(streaming.STOCK_BALANCES.changes.name, "earlier")
    streams = [
        read_stream(spark, name, str(tmp_path))
        for name in ("movements", "movement_lines")
    ]
    with pytest.raises(ValueError, match="older layout"):
        streaming.start_stock_balances(*streams, target)


def test_late_refund_updates_its_hourly_window(rough_ride):
    shop = PharmacyBuilder()
    next_year = NOON + timedelta(days=365)
    shop.claim(yb_pay_money=10, yb_tc_money=1)
    shop.claim(busi_date=NOON + timedelta(minutes=59), resa_type=2, yb_pay_money=-4)
    shop.claim(busi_date=next_year)
    shop.bill(yb_pay_money=99)
    target = rough_ride(
        streaming.start_hourly_settlements,
        bill_docs=split_alternating(shop["bill_docs"]),
    )
    assert collect_sorted(streaming.HOURLY_SETTLEMENTS.read(target)) == [
        ("north", NOON, 1, 1, 6, 1),
        ("north", next_year, 1, 0, 0, 0),
    ]


def test_replayed_batch_is_not_counted_as_duplicate_posting(rough_ride):
    shop = PharmacyBuilder()
    first_id = shop.movement(source_id=5)
    second_id = shop.movement(source_id=5, yb_complete_flag=True)
    shop.movement(source_id=5, inout_flag=-1)
    shop.movement(source_id=6)
    target = rough_ride(
        streaming.start_double_postings, movements=split_alternating(shop["movements"])
    )
    assert collect_sorted(streaming.DOUBLE_POSTINGS.read(target)) == [
        ("north", Kind.SALE, True, 5, 2, first_id, second_id, 1)
    ]


def test_card_alerts_span_batches_and_tenants(rough_ride):
    shop = PharmacyBuilder()
    shop.claim(medical_insurance_no="roaming", yb_pay_money=1)
    shop.claim(medical_insurance_no="roaming", yb_pay_money=-2, tenant="south")
    for store_id in (1, None):
        shop.claim(medical_insurance_no="quiet", retail_id=store_id)
    for _ in range(3):
        shop.claim(medical_insurance_no="busy")
    target = rough_ride(
        streaming.start_card_alerts, bill_docs=split_alternating(shop["bill_docs"])
    )
    assert collect_sorted(streaming.CARD_ALERTS.read(target)) == [
        ("busy", NOON.date(), 3, 1, 0),
        ("roaming", NOON.date(), 2, 2, 3),
    ]


def test_running_stream_batches_have_size_estimates_and_aqe_enabled(
    spark, tmp_path, target
):
    def write_batch(run, batch_df):
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        assert has_small_sources(batch_df)
        run.write(output_table, batch_df)

    output_table = Table("copies", SOURCE_TABLES["lots"])
    input_dir = tmp_path / "lots"
    input_dir.mkdir()
    lots_stream = read_stream(spark, "lots", str(input_dir))
    query = start_run_stream(
        "copy",
        lots_stream,
        target,
        write_batch,
        StreamOptions(every="100 milliseconds"),
    )
    try:
        for lot_id in (1, 2):
            staged_file = tmp_path / f"{lot_id}.parquet"
            write_rows(staged_file, output_table.columns, [{"id": lot_id}])
            (input_dir / staged_file.name).hardlink_to(staged_file)
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(Target(spark, target).read(output_table), "id", "run_no") == [
        (1, 1),
        (2, 2),
    ]
