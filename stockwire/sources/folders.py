"""Read tenants' raw bill lines from Parquet files partitioned by `tenant=<name>/family=<family>`.

The partition columns are not stored in the files, and each family has its own price columns.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwire.functions.amounts import AMOUNT_TYPE
from stockwire.functions.bills import price_layouts
from stockwire.operators.unions import union_all
from stockwire.sources.parquet import validate_file_columns
from stockwire.sources.schemas import to_ddl

_PARTITION_COLUMNS = {"tenant": "string", "family": "string"}
_FILE_COLUMNS = {
    "line_id": "bigint",
    "doc_id": "bigint",
    "goods_id": "bigint",
    "lot_id": "bigint",
    "goods_qty": AMOUNT_TYPE,
    "unit_price": AMOUNT_TYPE,
    "money": AMOUNT_TYPE,
}
LINE_COLUMNS = {**_PARTITION_COLUMNS, **_FILE_COLUMNS}


def get_source_column_names(price_columns: dict[str, str]) -> dict[str, str]:
    """Map each output column to its source column name, given a family's price columns."""
    return {name: name for name in _FILE_COLUMNS} | {"line_id": "id"} | price_columns


def read_tenant_folders(
    spark: SparkSession, root: str, tenants: Collection[str]
) -> DataFrame:
    """Read the given tenants' lines as `LINE_COLUMNS` plus `source_file`, opening no other files.

    Raises `MissingColumnsError` if any of their files lacks a column required for its family.
    """
    tenant_filter = col("tenant").isin(list(tenants))
    layouts = price_layouts()
    return union_all(
        [
            _read_layout(spark, root, tenant_filter & family_filter, price_columns)
            for family_filter, price_columns in layouts
        ]
    )


def _read_layout(
    spark: SparkSession,
    root: str,
    partition_filter: Column,
    price_columns: dict[str, str],
) -> DataFrame:
    source_names = get_source_column_names(price_columns)
    source_columns = {
        source_names[name]: data_type for name, data_type in _FILE_COLUMNS.items()
    } | _PARTITION_COLUMNS
    validate_file_columns(spark, root, source_columns, partition_filter)
    rename_exprs = (
        f"{source_name} AS {name}" for name, source_name in source_names.items()
    )
    return (
        spark.read.schema(to_ddl(source_columns))
        .parquet(root)
        .where(partition_filter)
        .selectExpr(
            *_PARTITION_COLUMNS, *rename_exprs, "_metadata.file_path AS source_file"
        )
    )
