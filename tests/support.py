"""Test helpers for writing source tables and comparing results with reference SQL."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from stockwire.definitions import load_sql_definition
from stockwire.functions.amounts import AMOUNT_TYPE
from stockwire.operators.lookups import BROADCAST_LIMIT_KEY
from stockwire.operators.running import HOT_GROUP_ROWS_KEY
from stockwire.sinks.runs import Run
from stockwire.sources.schemas import SOURCE_TABLES

Rows = list[dict]

# Force small tables onto the large-table code paths: shuffle joins, many tasks and hot-key splitting.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    BROADCAST_LIMIT_KEY: "0",
    HOT_GROUP_ROWS_KEY: "3",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    AMOUNT_TYPE: pa.decimal128(18, 4),
}


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all source tables. Omitted tables are empty and omitted values are null."""
    for name, schema in SOURCE_TABLES.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, schema: Mapping[str, str], rows: Rows) -> None:
    """Write rows to a single Parquet file. Amounts may be numbers or strings."""
    arrays = {}
    for name, data_type in schema.items():
        values = [row.get(name) for row in rows]
        if data_type == AMOUNT_TYPE:
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        arrays[name] = pa.array(values, _ARROW_TYPES[data_type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the source tables loaded from `data_dir`."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create(name)
    return connection


def run_reference_sql(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the named SQL definition in DuckDB against the tables in `data_dir`."""
    return connect_duckdb(data_dir).sql(load_sql_definition(name))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = df.select(*columns or ["*"]).toArrow()
    return sort_rows(list(zip(*(column.to_pylist() for column in table.columns))))


def sort_rows(rows: Sequence[tuple]) -> list[tuple]:
    """Sort rows with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert equal columns and row multisets. Only doubles are compared with a tolerance."""
    assert actual.columns == expected.columns
    actual_rows = collect_sorted(actual)
    expected_rows = sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-11) if isinstance(value, float) else value
            for value in expected_row
        )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by `action`. Requires a local Spark session."""
    context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_shuffle_write_bytes()
    action()
    return get_shuffle_write_bytes() - before


@contextmanager
def fail_before_commit(subject: str) -> Iterator[None]:
    """Inject a job failure after a step writes its files but before it is recorded as complete."""
    original_note = Run.note

    def note_or_fail(run: Run, note_subject: str, value: str) -> None:
        if note_subject == subject:
            raise InterruptedError("made-up stop")
        original_note(run, note_subject, value)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(Run, "note", note_or_fail)
        yield
