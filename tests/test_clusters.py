"""Tests for failure isolation between tenants and between clusters."""

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from stockwire.jobs import ClusterUpload, tenant_outcomes
from stockwire.sinks.reports import FLAG_CHANGES, read_report_entries
from stockwire.sinks.runs import Target
from stockwire.sources.tables import open_tables
from stockwire.vocabulary import CLUSTERS
from tests.builders import PharmacyBuilder, merge_tenant_tables
from tests.support import collect_sorted


@pytest.fixture
def tables(spark, source):
    third_party_shop = PharmacyBuilder("west", "db2", third_party=1)
    shops = [
        PharmacyBuilder("east", "db1"),
        PharmacyBuilder("north", "db2"),
        third_party_shop,
    ]
    for shop in shops:
        shop.sale()
        shop.opening(1)
    return open_tables(spark, source(merge_tenant_tables(*shops)))


def collect_tenant_outcomes(target):
    return collect_sorted(tenant_outcomes(target), "tenant", "outcome", "rows_written")


def test_retry_recovers_tenants_of_unreachable_cluster(spark, tables, tmp_path):
    target = Target(spark)
    ClusterUpload(
        tables.tenant_registry, {"db1": tables, "db2": str(tmp_path)}, target
    ).run()
    assert collect_tenant_outcomes(target) == [
        ("east", "done", 2),
        ("north", "failed", 0),
        ("west", "failed", 0),
    ]

    ClusterUpload(
        tables.tenant_registry, {"db1": tables, "db2": tables}, target
    ).retry_failed()
    assert collect_tenant_outcomes(target) == [
        ("east", "done", 2),
        ("north", "done", 2),
        ("west", "skipped", 0),
    ]
    assert read_report_entries(target).count() == 4


def test_tenant_failing_mid_upload_writes_no_rows_or_flag_changes(spark, tables):
    # Inject a fault: reading one tenant's bill lines fails, but its opening stock stays readable.
    fault = when(col("tenant") == "east", raise_error(lit("bad block")))
    faulty_lines_df = tables.bill_lines.withColumn(
        "goods_qty", fault.otherwise(col("goods_qty"))
    )
    sources = dict.fromkeys(CLUSTERS, tables.replace(bill_lines=faulty_lines_df))
    target = Target(spark)
    ClusterUpload(tables.tenant_registry, sources, target).run()

    assert collect_tenant_outcomes(target) == [
        ("east", "failed", 0),
        ("north", "done", 2),
        ("west", "skipped", 0),
    ]
    assert "bad block" in tenant_outcomes(target).where("tenant = 'east'").first().error
    assert collect_sorted(read_report_entries(target), "tenant") == [("north",)] * 2
    flag_changes = collect_sorted(target.read(FLAG_CHANGES), "tenant", "reported")
    assert flag_changes == [("north", True), ("north", True), ("west", False)]


def test_missing_cluster_source_fails_only_its_tenants(spark, tables):
    target = Target(spark)
    ClusterUpload(tables.tenant_registry, {"db1": tables}, target).run()
    assert collect_tenant_outcomes(target) == [
        ("east", "done", 2),
        ("north", "failed", 0),
        ("west", "failed", 0),
    ]


def test_target_write_error_is_raised_without_retry(spark, tables, tmp_path):
    # Inject a fault: create a file at the path of a table's output directory.
    (tmp_path / "movement_rows").touch()
    target = Target(spark, str(tmp_path))
    with pytest.raises(Exception, match="movement_rows"):
        ClusterUpload(
            tables.tenant_registry, dict.fromkeys(CLUSTERS, tables), target
        ).run()
    assert list(target.notes("started")) == [1]
