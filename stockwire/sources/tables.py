"""Lazy access to the source tables that the jobs read."""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwire.sources.parquet import read_with_schema
from stockwire.sources.registry import read_registry_file
from stockwire.sources.schemas import SOURCE_TABLES


class Tables:
    """Expose the tables in `SOURCE_TABLES` as attributes, such as `tables.movements`.

    `read_table` loads a table by name and is called on first access, so a job requires only the
    tables it uses. `Tables(spark, spark.table)` reads them from the session's catalog.
    """

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._read = read_table

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_TABLES:
            raise AttributeError(name)
        df = self._read(name)
        setattr(self, name, df)
        return df

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def open(self, names: Iterable[str]) -> "Tables":
        """Open the given tables eagerly and in order, instead of on first access."""
        return self.replace(**{name: self[name] for name in names})

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def only(self, tenants: Collection[str]) -> "Tables":
        """Filter the tables to the given tenants."""
        tenant_filter = col("tenant").isin(list(tenants))
        return self._filtered(lambda df: df.where(tenant_filter))

    def among(self, tenants_df: DataFrame) -> "Tables":
        """Semi-join the tables with a tenant lookup, so other tenants' rows are never shuffled."""
        return self._filtered(lambda df: df.join(tenants_df, "tenant", "semi"))

    def without(self, tenants_df: DataFrame) -> "Tables":
        """Anti-join the tables with a tenant lookup to exclude those tenants."""
        return self._filtered(lambda df: df.join(tenants_df, "tenant", "anti"))

    def _filtered(self, filter_fn: Callable[[DataFrame], DataFrame]) -> "Tables":
        """Apply `filter_fn` to every table except the registry, which has no tenant column."""
        return Tables(
            self.spark,
            lambda name: (
                self[name] if name == "tenant_registry" else filter_fn(self[name])
            ),
        )


Source = str | Tables


def open_tables(
    spark: SparkSession, source: Source, registry_file: str | None = None
) -> Tables:
    """Open the tables stored in a folder as `<name>.parquet`, or reuse an existing `Tables`.

    If `registry_file` is given, the tenant registry is read from that text file instead of its
    table. A table is rejected on first access if any of its files lacks a declared column.
    """

    def read_table(name: str) -> DataFrame:
        return read_with_schema(spark, f"{source}/{name}.parquet", SOURCE_TABLES[name])

    tables = source if isinstance(source, Tables) else Tables(spark, read_table)
    if registry_file is None:
        return tables
    return tables.replace(tenant_registry=read_registry_file(spark, registry_file))
