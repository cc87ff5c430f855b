"""Tests for the command-line interface."""

import json
from datetime import date, datetime

import pytest

from stockwire.cli import main
from stockwire.sinks.reports import OPENING_ROWS
from stockwire.sinks.runs import Target
from tests.builders import PharmacyBuilder, merge_tenant_tables
from tests.support import collect_sorted


@pytest.fixture
def folder(spark, source):
    native_shop = PharmacyBuilder()
    third_party_shop = PharmacyBuilder("south", third_party=1)
    native_shop.opening(5)
    native_shop.sale()
    native_shop.add("lots", lot_no="L")
    third_party_shop.line()
    return source(merge_tenant_tables(native_shop, third_party_shop))


def test_upload_accepts_registry_file_and_run_time(
    spark, folder, target, tmp_path, capsys
):
    registry_path = tmp_path / "tenants.txt"
    registry_path.write_text("9,north,db2,login\n")
    main(
        [
            "upload",
            folder,
            target,
            "--registry-file",
            str(registry_path),
            "--run-time",
            "2025-03-04",
        ]
    )
    assert "db2" in capsys.readouterr().out
    opening_df = Target(spark, target).read(OPENING_ROWS)
    assert collect_sorted(opening_df, "goods_qty", "upload_date") == [
        (5, datetime(2025, 3, 4))
    ]


@pytest.mark.parametrize(
    ("command", "tenant"), [("rebuild", "south"), ("export", "north")]
)
def test_jobs_print_output_summary(folder, target, capsys, command, tenant):
    main([command, folder, target])
    assert tenant in capsys.readouterr().out


def test_query_prints_results_or_writes_parquet(spark, folder, target, capsys):
    main(["query", "stock_balance", folder])
    assert "5.0000" in capsys.readouterr().out
    main(
        [
            "query",
            "lot_date_cleaning",
            folder,
            "--output",
            target,
            "--run-time",
            "2025-03-04",
        ]
    )
    assert collect_sorted(spark.read.parquet(target), "prod_date") == [
        (date(2025, 3, 4),)
    ]


def test_sync_exits_with_error_when_tenant_fails(spark, target, tmp_path, capsys):
    registry_path = tmp_path / "tenants.txt"
    connections_path = tmp_path / "connections.json"
    registry_path.write_text("9,north,db2,login\n")
    missing_db_config = {"url": "jdbc:derby:memory:never_created"}
    receiver_config = {**missing_db_config, "schema": "intake", "types": "derby"}
    connections_path.write_text(
        json.dumps(
            {"clusters": {"db2": missing_db_config}, "receiver": receiver_config}
        )
    )
    with pytest.raises(SystemExit, match="1 tenant"):
        main(["sync", str(registry_path), str(connections_path), target])
    assert "failed" in capsys.readouterr().out
