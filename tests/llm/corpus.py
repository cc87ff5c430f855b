"""Helpers for testing with small synthetic corpora."""

import random
from collections.abc import Iterable, Mapping

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockwire.definitions import load_sql_definition

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor blocks bucket component count first host kept label listed name place row rule score "
    "segment shard size spans speaker value verdict word"
).split()


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a random word sequence that is unlikely to repeat across seeds."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame of up to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.withColumns(
        {name: lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents(
    spark: SparkSession,
    texts: Mapping[int, str | None] | Iterable[tuple[int | None, str | None]],
) -> DataFrame:
    """Create a documents DataFrame from ids and texts using `table`."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return table(spark, rows, "doc_id long, text string")


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect one or more columns into a dict keyed by the DataFrame's first column."""
    rows = df.select(df.columns[0], *columns).collect()
    return {
        key: values[0] if len(values) == 1 else tuple(values) for key, *values in rows
    }


def run_reference_sql(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the named reference query in DuckDB on the documents and pages in `data_dir`."""
    connection = duckdb.connect()
    for table_name in ("documents", "pages"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create(table_name)
    return connection.sql(load_sql_definition(name))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()
