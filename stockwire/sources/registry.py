"""The tenant registry: a text file with lines `customer id,schema name,cluster name,login url`."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    rlike,
    when,
)

from stockwire.sources import files
from stockwire.sources.schemas import SOURCE_TABLES, conform_to_schema, create_empty_df
from stockwire.vocabulary import DEDICATED_CLUSTERS, SHARED_CLUSTER

log = logging.getLogger(__name__)

LISTED = "listed"
REPEATED = "repeated"
MALFORMED = "malformed"

FIELDS = ("customerid", "tenant", "cluster", "customerurl")

_LINE_PATTERN = r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def read_registry_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a headerless UTF-8 file as the `tenant_registry` table.

    Logs an error and returns an empty DataFrame if the file is missing.
    """
    columns = SOURCE_TABLES["tenant_registry"]
    if not files.exists(spark, path):
        log.error(
            "Tenant registry %s does not exist; no tenant will be processed", path
        )
        return create_empty_df(spark, columns)
    exploded_lines = posexplode(regexp_extract_all("value", lit(_LINE_PATTERN))).alias(
        "index", "line"
    )
    lines_df = spark.read.text(path, wholetext=True).select(exploded_lines)
    return conform_to_schema(lines_df.withColumn("line_no", col("index") + 1), columns)


def parse_lines(registry_df: DataFrame) -> DataFrame:
    """Parse each line into `FIELDS`, all null if malformed. Values are not trimmed or unquoted.

    Tenants that do not specify a dedicated cluster are routed to the shared cluster.
    """
    field_exprs = (
        f"get(split(line, ','), {index}) AS {name}" for index, name in enumerate(FIELDS)
    )
    is_integer = rlike("customerid", lit(_INTEGER_PATTERN))
    customer_id = when(is_integer, expr("try_cast(customerid AS INT)"))
    is_valid = isnotnull(customer_id) & expr("tenant != '' AND customerurl != ''")
    parsed_fields = {
        "customerid": customer_id,
        "tenant": col("tenant"),
        "cluster": expr(
            f"if(cluster IN {DEDICATED_CLUSTERS}, cluster, '{SHARED_CLUSTER}')"
        ),
        "customerurl": col("customerurl"),
    }
    return registry_df.selectExpr("*", *field_exprs).withColumns(
        {name: when(is_valid, value) for name, value in parsed_fields.items()}
    )


def classify_lines(registry_df: DataFrame) -> DataFrame:
    """Assign each parsed line an `outcome`. Only a tenant's first valid line is `LISTED`."""
    first_line_no = F.min("line_no").over(Window.partitionBy("tenant"))
    outcome = (
        when(isnull("tenant"), MALFORMED)
        .when(col("line_no") == first_line_no, LISTED)
        .otherwise(REPEATED)
    )
    return parse_lines(registry_df).select("line_no", outcome.alias("outcome"), *FIELDS)


def get_listed_tenants(registry_df: DataFrame) -> DataFrame:
    """Deduplicate valid lines by `tenant`, keeping the fields of each tenant's first line."""
    valid_df = parse_lines(registry_df).where("tenant IS NOT NULL")
    return valid_df.groupBy("tenant").agg(*first_line_aggregates())


def first_line_aggregates() -> list[Column]:
    """Return aggregate expressions that select the fields of a tenant's first parsed line."""
    return [
        expr(f"min_by({name}, line_no) AS {name}")
        for name in FIELDS
        if name != "tenant"
    ]


def group_tenants_by_cluster(registry_df: DataFrame) -> dict[str, list[str]]:
    """Group listed tenant names by cluster, for jobs that read each tenant's source separately."""
    tenants_by_cluster = {}
    for tenant, cluster in sorted(
        get_listed_tenants(registry_df).select("tenant", "cluster").collect()
    ):
        tenants_by_cluster.setdefault(cluster, []).append(tenant)
    return tenants_by_cluster
