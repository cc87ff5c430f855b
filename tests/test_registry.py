"""Tests for loading the tenant registry from a text file. All tenants and URLs are fictional."""

import pytest

from stockwire.jobs import registry_load
from stockwire.sinks.reports import REGISTRY_QUARANTINE
from stockwire.sinks.runs import Target
from tests.support import collect_sorted


@pytest.fixture
def load(spark, source, target, tmp_path):
    def load_registry_text(text):
        path = tmp_path / "tenants.txt"
        path.write_bytes(text.encode())
        return collect_sorted(registry_load(spark, source({}), target, str(path)))

    return load_registry_text


def test_validates_each_line_and_quarantines_malformed_lines(spark, load, target):
    text = "1,north,db1,https://n.example/登录,extra\r\n\nx,south,db2,u\n"
    text += "+02,south,DB2,u\n3,north,db2,v"
    assert load(text) == [
        (1, "listed", 1, "north", "db1", "https://n.example/登录"),
        (2, "malformed", None, None, None, None),
        (3, "malformed", None, None, None, None),
        (4, "listed", 2, "south", "cloud", "u"),
        (5, "repeated", 3, "north", "db2", "v"),
    ]
    quarantine_df = Target(spark, target).read(REGISTRY_QUARANTINE)
    assert collect_sorted(quarantine_df, "line_no", "line") == [
        (2, ""),
        (3, "x,south,db2,u"),
    ]


def test_customer_ids_must_fit_in_int32(load):
    text = "2147483647,a,,u\n2147483648,b,,u\n-2147483648,c,,u\n"
    assert [row[1] for row in load(text)] == ["listed", "malformed", "listed"]


def test_empty_file_returns_no_tenants(load):
    assert load("") == []


def test_missing_file_logs_error_and_returns_no_tenants(
    spark, source, tmp_path, caplog
):
    missing_path = str(tmp_path / "nowhere.txt")
    assert registry_load(spark, source({}), registry_file=missing_path).isEmpty()
    assert [
        record.levelname for record in caplog.records if missing_path in record.message
    ] == ["ERROR"]
