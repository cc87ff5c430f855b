"""Tests that runs commit atomically and upserts keep one row per key."""

from dataclasses import replace
from pathlib import Path

import pytest
from stockwire.operators.lookups import BROADCAST_LIMIT_KEY
from stockwire.plans.ledger import apply_flags
from stockwire.session import override_conf
from stockwire.sinks.ledger import LAST_IDS
from stockwire.sinks.reports import FLAGS
from stockwire.sinks.runs import Table, Target
from stockwire.sinks.upserts import KeyedTable
from stockwire.sources import files
from tests.support import collect_sorted, fail_before_commit

FIRST_TABLE = Table("first", {"id": "bigint"})
SECOND_TABLE = Table("second", {"id": "bigint"})


@pytest.fixture
def folder(spark, target):
    return Target(spark, target)


def write_both_tables(target, task, value):
    with target.run(task) as run:
        for table in (FIRST_TABLE, SECOND_TABLE):
            run.write(table, target.spark.range(value, value + 1))


@pytest.mark.parametrize("step", ["first", "second", "finished"])
def test_uncommitted_run_is_not_visible_to_readers(folder, step):
    with fail_before_commit(step):
        write_both_tables(folder, "task", 10)
    assert folder.read(FIRST_TABLE).isEmpty() and folder.read(SECOND_TABLE).isEmpty()
    assert not folder.has_finished("task")


def test_restart_keeps_completed_tables_and_rewrites_incomplete_tables(folder):
    with fail_before_commit("second"):
        write_both_tables(folder, "task", 10)
    paths_before_restart = set(Path(folder.folder).rglob("*"))
    write_both_tables(folder, "task", 20)
    assert (
        collect_sorted(folder.read(FIRST_TABLE)),
        collect_sorted(folder.read(SECOND_TABLE)),
    ) == ([(10, 1)], [(20, 1)])
    assert folder.has_finished("task")
    assert paths_before_restart <= set(Path(folder.folder).rglob("*"))


def test_different_task_abandons_uncommitted_run(folder):
    with fail_before_commit("finished"):
        write_both_tables(folder, "task", 10)
    write_both_tables(folder, "other task", 20)
    write_both_tables(folder, "task", 30)
    assert collect_sorted(folder.read(FIRST_TABLE)) == [(20, 2), (30, 3)]


def test_upserts_replace_rows_across_snapshots(spark, folder):
    table = KeyedTable(
        "prices", {"key": "int"}, {"value": "int"}, upserts_per_snapshot=2
    )
    expected = {}
    for changes in [{1: 1, 2: 2}, {2: None}, {3: 3}, {}, {1: 5}, {1: 6, 4: 4}, {3: 7}]:
        with folder.run() as run:
            table.upsert(
                run, spark.createDataFrame(list(changes.items()), "key int, value int")
            )
        expected |= changes
        assert collect_sorted(table.read(folder)) == sorted(expected.items())
    scanned_partitions = {
        Path(path).parent.parent.name for path in table.read(folder).inputFiles()
    }
    assert scanned_partitions == {"run_no=6", "run_no=7"}


def test_small_upsert_does_not_shuffle_large_snapshot(spark, folder):
    table = KeyedTable("prices", {"key": "bigint"}, {"value": "bigint"})
    snapshot_df = spark.range(50_000).selectExpr("nullif(id, 0) AS key", "1 AS value")
    with folder.run() as run:
        run.write(table.snapshots, snapshot_df)
    with folder.run() as run:
        table.upsert(
            run, spark.sql("VALUES (NULL, 11), (5, 101), (-1, 1000) AS t (key, value)")
        )
    with override_conf(spark, {BROADCAST_LIMIT_KEY: "20000"}):
        merged_df = table.read(folder)
    assert "LeftAnti" in merged_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted(merged_df.selectExpr("count(*)", "sum(value)")) == [
        (50_001, 51_110)
    ]


def test_file_lookups_do_not_grow_with_run_history(spark, tmp_path, monkeypatch):
    prices = KeyedTable("prices", {"key": "int"}, {"value": "int"})
    logs = (FLAGS.source, LAST_IDS.source, prices.changes)
    snapshots = (FLAGS.snapshots, LAST_IDS.snapshots, prices.snapshots)
    original_list_names = files.list_names
    original_path = Target.path
    calls = []
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: calls.append(args) or original_list_names(*args),
    )
    monkeypatch.setattr(
        Target, "path", lambda *args: calls.append(args) or original_path(*args)
    )

    def count_file_lookups(run_count):
        target = Target(spark, str(tmp_path / str(run_count)))
        # Simulate the history of earlier batches with marker files and empty directories.
        for run_no in range(1, run_count):
            page_dir = Path(target.page(run_no // 20))
            page_dir.mkdir(parents=True, exist_ok=True)
            tables = logs + snapshots * (run_no % 20 == 1)
            for marker_name in (
                "started",
                "finished",
                "batch",
                *(table.name for table in tables),
            ):
                (page_dir / f"{run_no}.{marker_name}.a").touch()
            for table in tables:
                Path(target.path(table, run_no, "a")).mkdir(parents=True)
        calls.clear()
        assert target.latest_note("batch") == (run_count - 1, "a")
        with target.run() as run:
            assert run.number == run_count
            for summary in (FLAGS, LAST_IDS, prices):
                summary.read(target)
        return len(calls)

    assert count_file_lookups(2000) <= count_file_lookups(40)


def test_flags_are_consistent_across_snapshots(spark, folder):
    flags = replace(FLAGS, runs_per_snapshot=2)
    expected = dict.fromkeys(range(130))
    ledger_df = spark.range(130).selectExpr(
        "id", "'a' AS tenant", "boolean(NULL) AS yb_complete_flag"
    )
    for changes in [
        {0: True, 63: True},
        {63: False, 64: True},
        {1: False},
        {63: True},
        {0: False},
    ]:
        rows = [("a", *change) for change in changes.items()]
        with folder.run() as run:
            run.write(
                flags.source, spark.createDataFrame(rows, list(flags.source.columns))
            )
            flags.refresh(run)
        expected |= changes
        actual = collect_sorted(
            apply_flags(ledger_df, flags.read(folder)), "id", "yb_complete_flag"
        )
        assert dict(actual) == expected
    assert folder.runs_of(flags.snapshots) == [3, 5]
