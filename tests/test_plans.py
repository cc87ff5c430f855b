"""Tests for physical plan properties that only matter at scale and do not affect results."""

import re

import pytest

from stockwire import insurance, plans, stock
from stockwire.functions.predicates import has_opening_marker
from stockwire.jobs.rebuild import copy_stored_ledger
from stockwire.jobs.upload import upload
from stockwire.operators.lookups import BROADCAST_LIMIT_KEY
from stockwire.operators.sieve import BLOOM_FILTER_WORDS_KEY
from stockwire.operators.staging import stage
from stockwire.plans.eligibility import get_eligible_movements
from stockwire.plans.flows import FLOWS, get_flows_by_name
from stockwire.plans.increments import filter_to_eligible, apply_flags_for_upload
from stockwire.plans.layouts import SALE_COLUMNS
from stockwire.plans.ledger import apply_flags, merge_flag_bitmaps
from stockwire.plans.report import movement_rows
from stockwire.session import override_conf
from stockwire.settings import DEFAULT_SETTINGS
from stockwire.sinks.ledger import MOVEMENTS, read_current_rows
from stockwire.sinks.reports import FLAGS, MOVEMENT_ROWS, OPENING_ROWS
from stockwire.sinks.runs import Run, Target
from stockwire.sources.schemas import conform_to_schema, create_empty_df
from stockwire.sources.tables import open_tables
from tests.builders import PharmacyBuilder
from tests.support import collect_sorted

# Simulate large bill and ledger tables, so that only master data is broadcast.
NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}
# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def tables(spark, sample):
    with override_conf(spark, NO_AUTO_BROADCAST_CONF):
        yield open_tables(spark, sample)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def build_report(tables, flows=FLOWS):
    return conform_to_schema(
        movement_rows(tables, DEFAULT_SETTINGS, flows), SALE_COLUMNS
    )


def find_file_scans(plan, table):
    return re.findall(rf"FileScan.*/{table}\.parquet.*", plan)


def test_report_scans_large_tables_once_and_does_not_shuffle_descriptions(
    tables, plan_of
):
    plan = plan_of(build_report(tables))
    for table in ("movements", "bill_lines", "bill_docs", "lots"):
        assert len(find_file_scans(plan, table)) == 1
    assert plan.count("SortMergeJoin") == 3
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    formatted_plan = plan_of(build_report(tables), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", formatted_plan)
    assert shuffle_inputs and not any(
        "goods_name" in columns for columns in shuffle_inputs
    )


def test_single_flow_pushes_filters_down_to_scans(tables, plan_of):
    plan = plan_of(build_report(tables, get_flows_by_name("loss")))
    (movement_scan,), (line_scan,) = find_file_scans(
        plan, "movements"
    ), find_file_scans(plan, "bill_lines")
    assert (
        "EqualTo(come_from,StLs)" in movement_scan
        and "EqualTo(status,1)" in movement_scan
    )
    assert "created_at" not in movement_scan
    assert "EqualTo(family,loss)" in line_scan


def test_eligibility_does_not_shuffle_the_ledger(spark, tables, plan_of):
    assert not re.search(
        "SortMerge|ShuffledHash", plan_of(plans.eligible_movements(spark, tables))
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_report_codegen_stays_below_jit_limit(spark, tables, plan_of, broadcast_bytes):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
    }
    with override_conf(spark, conf):
        code = plan_of(build_report(tables), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_JIT_METHOD_BYTES
    )


def measure_shuffle_rows(df):
    """Execute the DataFrame and return the column names and row count of each shuffle."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    shuffles = []
    for node in nodes:
        if node.nodeName() == "Exchange":
            row_count = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append((set(node.schema().fieldNames()), row_count))
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else []
    return shuffles


def test_small_increment_prefilters_bill_tables(spark, tables):
    increment = tables.replace(
        movements=stage(tables.movements.where("created_at >= '2023-12-29'"))
    )
    assert filter_to_eligible(increment, DEFAULT_SETTINGS) is increment
    with override_conf(spark, {BROADCAST_LIMIT_KEY: "100000"}):
        filtered_tables = filter_to_eligible(increment, DEFAULT_SETTINGS)
    for name in ("bill_lines", "bill_docs"):
        assert filtered_tables[name].count() < tables[name].count() / 10
    assert (
        collect_sorted(build_report(filtered_tables))
        == collect_sorted(build_report(increment))
        != []
    )


def test_undersized_bloom_filter_does_not_change_results(spark, tables):
    with override_conf(
        spark, {BROADCAST_LIMIT_KEY: "100000", BLOOM_FILTER_WORDS_KEY: "50"}
    ):
        filtered_tables = filter_to_eligible(tables, DEFAULT_SETTINGS)
    assert collect_sorted(build_report(filtered_tables)) == collect_sorted(
        build_report(tables)
    )


def test_second_upload_shuffles_only_rows_for_pending_movements(
    spark, tables, monkeypatch
):
    reports = Target(spark)
    shuffles = {}
    original_write = Run.write
    upload(tables, reports)

    def write_with_metrics(run, table, df):
        if table in (MOVEMENT_ROWS, OPENING_ROWS):
            shuffles[table.name] = measure_shuffle_rows(df)
        original_write(run, table, df)

    monkeypatch.setattr(Run, "write", write_with_metrics)
    with override_conf(spark, {BROADCAST_LIMIT_KEY: "10000"}):
        upload(tables, reports)
    flagged_tables = tables.replace(
        movements=apply_flags(tables.movements, FLAGS.read(reports))
    )
    pending_count = get_eligible_movements(flagged_tables, DEFAULT_SETTINGS).count()
    assert 0 < pending_count < tables.movements.count() / 10
    for column in ("pack_qty", "document_code", "lot_no"):
        assert (
            max(
                count
                for columns, count in shuffles["movement_rows"]
                if column in columns
            )
            <= pending_count
        )
    line_sum_count = max(
        count for columns, count in shuffles["opening_rows"] if "sum" in columns
    )
    assert line_sum_count <= tables.movements.where(has_opening_marker()).count()


def test_report_rows_are_written_without_sorting(spark, target):
    outcome_expr = "IF(id % 2 = 0, 'reported', 'bad_amount') AS outcome"
    df = spark.range(6).selectExpr("id AS busi_doc_id", outcome_expr)
    empty_df = create_empty_df(spark, MOVEMENT_ROWS.columns)
    with Target(spark, target).run() as run:
        run.write(MOVEMENT_ROWS, df.unionByName(empty_df, allowMissingColumns=True))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = write_execution.physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    written_rows = collect_sorted(run.read(MOVEMENT_ROWS), "busi_doc_id", "outcome")
    assert written_rows == list(enumerate(["reported", "bad_amount"] * 3))


def test_many_flags_yield_same_pending_movements_without_shuffle(
    spark, tables, plan_of
):
    changes_df = tables.movements.where("id % 3 > 0").selectExpr(
        "tenant", "id AS movement_id", "id % 50 > 0 AS reported", "1 AS run_no"
    )
    bitmaps_df = merge_flag_bitmaps(
        create_empty_df(spark, FLAGS.snapshots.columns), changes_df
    )
    with override_conf(spark, {BROADCAST_LIMIT_KEY: "100000"}):
        pending_tables = apply_flags_for_upload(tables, DEFAULT_SETTINGS, bitmaps_df)
    assert "Exchange hashpartitioning" not in plan_of(pending_tables.movements)
    flagged_tables = tables.replace(movements=apply_flags(tables.movements, bitmaps_df))
    actual, expected = (
        collect_sorted(plans.eligible_movements(spark, t))
        for t in (pending_tables, flagged_tables)
    )
    assert actual == expected != []


def test_only_reopened_movements_are_shuffled_above_broadcast_limit(spark, source):
    shop = PharmacyBuilder()
    for _ in range(2000):
        shop.movement(yb_complete_flag=True)
    tables = open_tables(spark, source(shop))
    reopened_df = tables.movements.where("id % 50 = 0").selectExpr(
        "tenant", "id AS movement_id", "false AS reported", "1 AS run_no"
    )
    bitmaps_df = merge_flag_bitmaps(
        create_empty_df(spark, FLAGS.snapshots.columns), reopened_df
    )
    with override_conf(spark, NO_AUTO_BROADCAST_CONF | {BROADCAST_LIMIT_KEY: "0"}):
        pending_df = apply_flags_for_upload(
            tables, DEFAULT_SETTINGS, bitmaps_df
        ).movements
        assert [
            count
            for columns, count in measure_shuffle_rows(pending_df)
            if "come_from" in columns
        ] == [40]
        with override_conf(spark, {BLOOM_FILTER_WORDS_KEY: "1"}):
            small_filter_df = apply_flags_for_upload(
                tables, DEFAULT_SETTINGS, bitmaps_df
            ).movements
    assert (
        collect_sorted(pending_df, "id")
        == collect_sorted(small_filter_df, "id")
        == collect_sorted(reopened_df, "movement_id")
    )


def test_superseded_ledger_run_partitions_are_pruned(spark, source, plan_of):
    ledger = Target(spark)
    shop = PharmacyBuilder()
    shop.movement(quantity=1)
    copy_stored_ledger(open_tables(spark, source(shop)), ledger)
    plan = plan_of(read_current_rows(ledger, MOVEMENTS))
    assert re.search(r"PartitionFilters: [^]]*dynamicpruningexpression\(run_no", plan)


def test_audit_sample_applies_group_limit_before_shuffle(spark, tables, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(insurance.audit_sample(spark, tables))
    )


@pytest.mark.parametrize(
    "query, joins", [(plans.programme_only_report, 3), (stock.lot_trace, 2)]
)
def test_skewed_line_bill_and_lot_keys_use_skew_joins(
    spark, source, plan_of, query, joins
):
    shop = PharmacyBuilder()
    lot_id = shop.add("lots", lot_no="L")
    bill_id = shop.bill()
    for _ in range(20_000):
        shop.line(doc_id=bill_id, lot_id=lot_id, goods_qty=len(shop["bill_lines"]))
        shop.movement(source_id=1)
    tables = open_tables(spark, source(shop))
    large_table_names = ("movements", "bill_lines")
    repartitioned = {
        name: stage(tables[name].repartition(8, "id")) for name in large_table_names
    }
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with override_conf(spark, NO_AUTO_BROADCAST_CONF | skew_conf):
        result_df = query(spark, tables.replace(**repartitioned))
        result_df.collect()
        assert plan_of(result_df).count("Join(skew=true)") == joins
