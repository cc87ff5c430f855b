"""Live stock balances from movements and their lines, which arrive as separate streams."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stockwire.functions.amounts import TOTAL_TYPE
from stockwire.functions.predicates import all_not_null
from stockwire.operators.lookups import broadcast_if_small
from stockwire.operators.staging import stage
from stockwire.operators.unions import union_all
from stockwire.plans.ledger import MOVEMENT_KEY
from stockwire.sinks.runs import Run, Table, Target
from stockwire.sinks.upserts import KeyedTable
from stockwire.stock.balances import (
    STOCK_KEY,
    sum_in_out_quantities,
    filter_stock_movements,
)
from stockwire.streaming.batches import AVAILABLE_NOW, StreamOptions, start_run_stream

STOCK_BALANCES = KeyedTable(
    "stock_balances",
    keys={"tenant": "string", "store_id": "bigint", "goods_id": "bigint"},
    values={
        "lines": "bigint",
        "qty_in": TOTAL_TYPE,
        "qty_out": TOTAL_TYPE,
        "balance": TOTAL_TYPE,
    },
)
_HEADER_COLUMNS = {"store_id": "bigint", "goods_id": "bigint", "inout_flag": "int"}
_QUANTITY_COLUMNS = {"lines": "bigint", "goods_qty": TOTAL_TYPE}
# Join state: each micro-batch's rows from both streams, retained to match late-arriving records.
STOCK_ARRIVALS = Table(
    "stock_arrivals",
    {
        "tenant": "string",
        "movement_id": "bigint",
        **_HEADER_COLUMNS,
        **_QUANTITY_COLUMNS,
        "kind": "string",
    },
    ("kind",),
    few_partitions=True,
)


def start_stock_balances(
    movements: DataFrame,
    movement_lines: DataFrame,
    target: str,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that maintains `STOCK_BALANCES`. A line counts once it and its movement arrive.

    They may arrive in either order with unbounded delay, so the required columns of both are stored
    in `STOCK_ARRIVALS`. Every micro-batch scans that table, but only a large one shuffles it.
    """
    sink = Target(movements.sparkSession, target)
    if sink.latest_run_of(STOCK_BALANCES.changes) and not sink.latest_run_of(
        STOCK_ARRIVALS
    ):
        raise ValueError(
            f"{target} has balances in an older layout; start in a new folder"
        )
    headers_df = filter_stock_movements(movements).selectExpr(
        *MOVEMENT_KEY, *_HEADER_COLUMNS, "'header' AS kind"
    )
    lines_df = _preaggregate_lines(movement_lines).withColumn("kind", lit("line"))
    arrivals = union_all([headers_df, lines_df])
    return start_run_stream(
        STOCK_BALANCES.name, arrivals, target, _upsert_balances, options
    )


def _preaggregate_lines(lines_df: DataFrame) -> DataFrame:
    """Pre-aggregate each movement's lines before the shuffle to avoid skew from large movements.

    A streaming aggregation would be stateful, so each Arrow batch is aggregated independently.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(MOVEMENT_KEY, use_threads=False)
            sums = groups.aggregate([("lines", "sum"), ("goods_qty", "sum")])
            projected = sums.select([*MOVEMENT_KEY, "lines_sum", "goods_qty_sum"])
            yield from projected.rename_columns(batch.schema.names).cast(
                batch.schema
            ).to_batches()

    projected_df = lines_df.where(all_not_null("doc_id")).selectExpr(
        "doc_id AS movement_id",
        "tenant",
        "1L AS lines",
        f"CAST(goods_qty AS {TOTAL_TYPE}) AS goods_qty",
    )
    return projected_df.mapInArrow(
        aggregate_batches, projected_df.schema.simpleString()
    )


def _join_new_arrivals(new_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Incrementally join movement headers to lines, returning pairs with at least one new side."""

    def split_headers_and_lines(arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
        headers_df = arrivals.where("kind = 'header'").select(
            *MOVEMENT_KEY, *_HEADER_COLUMNS
        )
        return headers_df, arrivals.where("kind = 'line'").select(
            *MOVEMENT_KEY, *_QUANTITY_COLUMNS
        )

    (headers_df, lines_df), (previous_headers_df, previous_lines_df) = (
        split_headers_and_lines(new_df),
        split_headers_and_lines(previous_df),
    )
    new_line_matches_df = previous_headers_df.union(headers_df).join(
        broadcast_if_small(lines_df), MOVEMENT_KEY
    )
    return new_line_matches_df.unionByName(
        previous_lines_df.join(broadcast_if_small(headers_df), MOVEMENT_KEY)
    )


def _upsert_balances(run: Run, arrivals: DataFrame) -> None:
    run.write(STOCK_ARRIVALS, arrivals)
    matched_df = _join_new_arrivals(
        run.read(STOCK_ARRIVALS), run.target.read(STOCK_ARRIVALS)
    )
    deltas_df = stage(
        matched_df.groupBy(*STOCK_KEY).agg(
            F.sum("lines").alias("lines"), *sum_in_out_quantities()
        )
    )
    affected_balances_df = STOCK_BALANCES.read(run.target).join(
        deltas_df, STOCK_KEY, "semi"
    )
    updated_balances_df = (
        affected_balances_df.drop("balance")
        .unionByName(deltas_df)
        .groupBy(*STOCK_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("lines", "qty_in", "qty_out")))
        .withColumn("balance", col("qty_in") - col("qty_out"))
    )
    STOCK_BALANCES.upsert(run, updated_balances_df)
