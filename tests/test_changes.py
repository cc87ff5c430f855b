"""Tests for the change log and receiver reconciliation jobs, using hand-computed results."""

from datetime import datetime

import pytest

from stockwire import audits, jobs
from stockwire.jobs.changes import CURRENT_TABLES
from stockwire.jobs.corrections import CORRECTIONS, WITHHELD_CORRECTIONS
from stockwire.sinks.runs import Target
from stockwire.sources.tables import open_tables
from tests.builders import NOON, PharmacyBuilder
from tests.support import collect_sorted, measure_shuffle_bytes


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


class ChangeLogPharmacyBuilder(PharmacyBuilder):
    def change(
        self, table: str, row_id: int, on: int, deleted: bool = False, **overrides
    ) -> None:
        log_table = f"{table.removesuffix('s')}_changes"
        row = (
            self[table][min(row_id, len(self[table])) - 1] | {"id": row_id} | overrides
        )
        self.add(
            log_table,
            **row,
            change_id=len(self[log_table]) + 1,
            changed_at=day(on),
            deleted=deleted,
        )

    def received(self, movement_id: int | None, **overrides) -> int:
        defaults = {
            "bill_type": 1,
            "busi_date": NOON,
            "retail_code": "S1",
            "goods_code": "C1",
        }
        defaults |= {"goods_qty": 1, "money": 0, "received_at": NOON}
        return self.add(
            "received_rows", busi_doc_id=movement_id, **defaults | overrides
        )

    def reported_sale(self, **overrides) -> int:
        return self.movement(
            source_id=self.line(), **{"yb_complete_flag": True} | overrides
        )


@pytest.fixture
def shop():
    return ChangeLogPharmacyBuilder()


def test_merge_applies_latest_change_and_is_idempotent(spark, source, shop):
    updated, reverted, deleted, untouched = (shop.movement() for _ in range(4))
    shop.change("movements", updated, on=9, status=None)
    shop.change("movements", updated, on=2, deleted=True)
    shop.change("movements", reverted, on=3, status=2)
    shop.change("movements", reverted, on=3)
    shop.change("movements", deleted, on=1, deleted=True)
    shop.change("movements", 8, on=1)
    shop.change("movements", 9, on=1, deleted=True)
    shop["movement_changes"] *= 2
    merge_target = Target(spark)
    outcomes_df = jobs.source_change_merge(spark, source(shop), merge_target.folder)
    assert collect_sorted(outcomes_df, "id", "changes", "change_id", "outcome") == [
        *[
            (updated, 2, 1, "updated"),
            (reverted, 2, 4, "unchanged"),
            (deleted, 1, 5, "deleted"),
        ],
        *[(8, 1, 6, "inserted"), (9, 1, 7, "absent")],
    ]
    current_df = merge_target.read(CURRENT_TABLES["movements"]).drop("run_no")
    assert dict(collect_sorted(current_df, "id", "status")) == {
        updated: None,
        reverted: 1,
        untouched: 1,
        8: 1,
    }
    shop["movements"] = current_df.toArrow().to_pylist()
    jobs.source_change_merge(spark, source(shop), merge_target.folder)
    assert collect_sorted(
        merge_target.read(CURRENT_TABLES["movements"], [2]).drop("run_no")
    ) == collect_sorted(current_df)


def test_history_skips_noop_and_superseded_changes_and_has_gap_while_deleted(
    spark, source, shop
):
    line_id, untouched_id = shop.line(), shop.line()
    shop.change("bill_lines", line_id, on=8, goods_qty=5)
    shop.change("bill_lines", line_id, on=2)
    shop.change("bill_lines", line_id, on=4, goods_qty=99)
    shop.change("bill_lines", line_id, on=4, goods_qty=5)
    shop.change("bill_lines", line_id, on=6, deleted=True)
    shop.change("bill_lines", line_id, on=7, deleted=True)
    history_df = jobs.bill_line_history(spark, source(shop))
    assert collect_sorted(
        history_df, "line_id", "version_no", "valid_from", "valid_to", "goods_qty"
    ) == [
        *[
            (line_id, 1, None, day(4), 1),
            (line_id, 2, day(4), day(6), 5),
            (line_id, 3, day(8), None, 5),
        ],
        (untouched_id, 1, None, None, 1),
    ]


def test_corrections_are_incremental_and_sent_once(spark, source, shop, target):
    def run_corrections():
        corrections_df = jobs.report_corrections(spark, source(shop), target)
        return collect_sorted(
            corrections_df, "busi_doc_id", "action", "reverses_id", "goods_qty"
        )

    edited, cancelled, malformed, reverted = (
        shop.received(shop.reported_sale()) for _ in range(4)
    )
    shop.change("bill_lines", edited, on=1, goods_qty=3)
    shop.change("movements", cancelled, on=1, status=2)
    shop.change("bill_docs", malformed, on=1, yb_sb_money="n/a")
    shop.change("bill_lines", reverted, on=1, goods_qty=7)
    shop.change("bill_lines", reverted, on=2)
    shop.change("movements", shop.sale(), on=1, status=2)
    assert run_corrections() == [
        (edited, "replacement", None, 3),
        *(
            (movement_id, "reversal", movement_id, -1)
            for movement_id in (edited, cancelled, malformed)
        ),
    ]
    withheld_df = Target(spark, target).read(WITHHELD_CORRECTIONS)
    assert collect_sorted(withheld_df, "busi_doc_id", "yb_sb_money") == [
        (malformed, "n/a")
    ]

    shop.change("bill_lines", edited, on=5)
    assert run_corrections() == [
        (edited, "replacement", None, 1),
        (edited, "reversal", None, -3),
    ]
    assert run_corrections() == []
    assert len(set(collect_sorted(Target(spark, target).read(CORRECTIONS), "id"))) == 6


def test_receiver_reconciliation_reports_each_finding_type(spark, source, shop):
    lost, sent_twice, mismatched, duplicated, matched = (
        shop.reported_sale() for _ in range(5)
    )
    unmarked = shop.sale()
    not_due = shop.reported_sale(status=2)
    _ = shop.sale()
    for movement_id in (
        sent_twice,
        duplicated,
        duplicated,
        matched,
        unmarked,
        not_due,
        99,
        None,
        None,
    ):
        shop.received(movement_id)
    shop.received(sent_twice, received_at=day(1))
    shop.received(mismatched, money=None)
    findings_df = audits.receiver_reconciliation(spark, source(shop))
    assert collect_sorted(
        findings_df, "movement_id", "finding", "due_rows", "held_rows"
    ) == [
        *[
            (lost, "lost", 1, 0),
            (sent_twice, "sent_twice", 1, 2),
            (mismatched, "differs", 1, 1),
        ],
        *[
            (duplicated, "differs", 1, 2),
            (unmarked, "unmarked", 1, 1),
            (not_due, "not_due", 0, 1),
        ],
        *[(99, "no_movement", 0, 1), (None, "no_movement", 0, 2)],
    ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_change_log_merge_does_not_shuffle_untouched_rows(spark, source, shop):
    for _ in range(50_000):
        shop.movement()
    shop.change("movements", 7, on=1, status=2)
    shop.change("movements", 70, on=1, deleted=True)
    tables = open_tables(spark, source(shop))
    merge_target = Target(spark)
    outcomes = []

    def run_merge():
        outcomes_df = jobs.source_change_merge(spark, tables, merge_target.folder)
        outcomes.extend(collect_sorted(outcomes_df, "id", "outcome"))

    full_shuffle_bytes = measure_shuffle_bytes(
        spark, tables.movements.repartition("id").toArrow
    )
    assert measure_shuffle_bytes(spark, run_merge) < full_shuffle_bytes / 10
    assert outcomes == [(7, "updated"), (70, "deleted")]
    expected = [
        (row_id, 2 if row_id == 7 else 1) for row_id in range(1, 50_001) if row_id != 70
    ]
    assert (
        collect_sorted(merge_target.read(CURRENT_TABLES["movements"]), "id", "status")
        == expected
    )
