"""Tests that a Parquet source is rejected if any of its files lacks a declared column."""

from pathlib import Path

import pytest

from stockwire import jobs
from stockwire.sinks.runs import Target
from stockwire.sources.schemas import SOURCE_TABLES, MissingColumnsError
from stockwire.sources.tables import open_tables
from tests.builders import PharmacyBuilder
from tests.support import collect_sorted, write_rows


def columns_except(table, column):
    return {
        name: dtype for name, dtype in SOURCE_TABLES[table].items() if name != column
    }


def test_upload_raises_on_missing_column_and_commits_nothing(spark, source, target):
    shop = PharmacyBuilder()
    shop.sale()
    source_dir = source(shop)
    columns = columns_except("movements", "yb_complete_flag")
    write_rows(Path(source_dir, "movements.parquet"), columns, shop["movements"])
    with pytest.raises(
        MissingColumnsError, match="movements.parquet lacks .* yb_complete_flag"
    ):
        jobs.upload_run(spark, source_dir, target)
    assert Target(spark, target).finished_runs() == []


@pytest.mark.parametrize(
    "table, column",
    [
        *(
            ("movements", name)
            for name in ("yb_complete_flag", "status", "source_id", "come_from")
        ),
        *(("movements", "busi_date"), ("movements", "created_at")),
        *(("stores", "enrollments"), ("bill_lines", "goods_qty")),
    ],
)
def test_detects_missing_column_in_one_of_many_files(spark, tmp_path, table, column):
    table_dir = tmp_path / f"{table}.parquet"
    for i in range(20):
        write_rows(table_dir / f"{i}.parquet", SOURCE_TABLES[table], [{"id": i}])
    assert open_tables(spark, str(tmp_path))[table].count() == 20
    write_rows(
        table_dir / "odd one.parquet", columns_except(table, column), [{"id": 20}]
    )
    with pytest.raises(MissingColumnsError, match=f"one.parquet lacks .* {column}$"):
        open_tables(spark, str(tmp_path))[table]


def test_declared_column_can_be_a_partition_column(spark, tmp_path):
    path = tmp_path / "lots.parquet" / "tenant=007" / "a.parquet"
    write_rows(path, columns_except("lots", "tenant"), [{"id": 1}])
    assert collect_sorted(open_tables(spark, str(tmp_path)).lots, "tenant", "id") == [
        ("007", 1)
    ]
