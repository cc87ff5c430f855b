"""Ordered report delivery: paginated uploads, sorted file exports and id batches."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    sort_array,
    split,
    struct,
)

from stockwire.jobs.upload import mark_written, write_movements
from stockwire.operators.numbering import get_block_number, with_row_number
from stockwire.operators.repeating import repeat_rows
from stockwire.operators.staging import create_scratch_folder
from stockwire.plans.flows import get_flows_by_name
from stockwire.plans.layouts import MOVEMENT_COLUMNS, SALE_COLUMNS
from stockwire.plans.report import movement_rows, select_reported_rows
from stockwire.plans.routing import get_reportable_movements
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sinks.export import read_ordered, write_ordered
from stockwire.sinks.reports import read_reported_rows
from stockwire.sinks.runs import Table, Target
from stockwire.sources.tables import Source, open_tables

SALE_PAGES = Table(
    "sale_pages",
    {"id": "string", "row_no": "bigint", "page_no": "int", **SALE_COLUMNS},
    ("tenant", "page_no"),
)

_REPORT_SORT_COLUMNS = ("busi_date", "busi_doc_id", "goods_code")


def paged_sale_upload(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    tenants: Collection[str] | None = None,
    page_rows: int = 20_000,
) -> DataFrame:
    """Report the sales of `tenants` (default: all) in ordered pages, one partition per page.

    Pagination uses the movements that were unreported when the run began, so marking one page as
    reported cannot shift the next. The pages are a copy of the run's rows in the movement table,
    so these sales are quarantined, delivered and skipped by later uploads like any others.
    """
    tables = open_tables(spark, source)
    if tenants is not None:
        tenants = sorted(tenants)
        tables = tables.only(tenants)
    with Target(spark, target).run(
        f"page {page_rows} sales of {tenants} with {settings}"
    ) as run:
        write_movements(run, tables, settings, get_flows_by_name("sale"))
        numbered = with_row_number(
            read_reported_rows(run), ["tenant"], _report_sort_order(), "row_no"
        )
        run.write(
            SALE_PAGES,
            numbered.withColumn("page_no", get_block_number("row_no", page_rows)),
        )
        mark_written(run)
    pages = run.read(SALE_PAGES)
    return pages.select(
        "tenant", "row_no", "page_no", *_REPORT_SORT_COLUMNS, "goods_qty", "money"
    )


def read_sale_page(
    reports: Target, run_no: int, tenant: str, page_no: int
) -> DataFrame:
    """Read one page of a paginated upload in row order, scanning only that page's partition."""
    page_filter = (col("tenant") == tenant) & (col("page_no") == page_no)
    return reports.read(SALE_PAGES, [run_no]).where(page_filter).orderBy("row_no")


def ordered_report_export(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the movement report to the new folder `target`, in business date order.

    Output is partitioned by tenant and bill type. No movements are marked as reported. Returns
    the rows read back from the export, numbered by their position in the files.
    """
    report = select_reported_rows(
        movement_rows(open_tables(spark, source), settings), MOVEMENT_COLUMNS
    )
    folder = target or f"{create_scratch_folder(spark, 'export')}/report"
    partition_columns = ["tenant", "bill_type"]
    write_ordered(report, folder, partition_columns, _report_sort_order())
    return read_ordered(spark, folder, MOVEMENT_COLUMNS, partition_columns).select(
        *partition_columns,
        "row_no",
        *_REPORT_SORT_COLUMNS,
        "goods_name",
        "goods_qty",
        "money",
    )


def reported_id_batches(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULT_SETTINGS,
    batch_size: int = 500,
) -> DataFrame:
    """Batch each report row's movement id into comma-separated lists to mark as reported at source.

    Batches are built per tenant and flow, in business date order.
    """
    flow_key = ["tenant", "flow"]
    movements = get_reportable_movements(open_tables(spark, source), settings)
    entries = repeat_rows(movements, col("report_rows")).select(
        *flow_key, "busi_date", "movement_id"
    )
    ordered_ids = sort_array(collect_list(struct("place", "movement_id")))[
        "movement_id"
    ]
    return (
        with_row_number(
            entries, flow_key, [asc_nulls_last("busi_date"), "movement_id"], "place"
        )
        .groupBy(
            *flow_key,
            get_block_number("place", batch_size).cast("int").alias("batch_no"),
        )
        .agg(
            count("*").cast("int").alias("id_count"),
            array_join(ordered_ids.cast("array<string>"), ",").alias("id_list"),
        )
    )


def unpack_id_batches(batches: DataFrame) -> DataFrame:
    """Explode the lists from `reported_id_batches` into one row per id."""
    ids = explode(split("id_list", ",").cast("array<bigint>")).alias("movement_id")
    return batches.select("tenant", "flow", "batch_no", ids)


def _report_sort_order() -> list[Column]:
    return [asc_nulls_last(name) for name in _REPORT_SORT_COLUMNS]
