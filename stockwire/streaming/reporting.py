"""Streaming versions of the nightly upload and sales posting jobs.

Both apply the batch jobs' plans to each micro-batch, reloading the other tables from `source`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockwire.jobs.rebuild import write_ledger, write_postings
from stockwire.jobs.upload import mark_written, write_movements
from stockwire.plans.increments import filter_to_referenced_bills
from stockwire.plans.postings import build_bill_postings
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sinks.runs import Run
from stockwire.sources.tables import Source, open_tables
from stockwire.streaming.batches import AVAILABLE_NOW, StreamOptions, start_run_stream
from stockwire.vocabulary import Family


def start_upload(
    movements: DataFrame,
    source: Source,
    target: str,
    settings: Settings = DEFAULT_SETTINGS,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Report, mark or quarantine each streamed movement, including late and undated ones.

    Movements that any other job has reported to the same target are skipped.
    Opening stock is left to the batch upload, which reports it in full.
    """

    def upload_batch(run: Run, batch_df: DataFrame) -> None:
        tables = open_tables(movements.sparkSession, source).replace(movements=batch_df)
        write_movements(run, tables, settings)
        mark_written(run)

    return start_run_stream("upload", movements, target, upload_batch, options)


def start_ledger_posting(
    bill_lines: DataFrame,
    source: Source,
    target: str,
    settings: Settings = DEFAULT_SETTINGS,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append third-party tenants' sale lines to the ledger in `target` as they arrive.

    The id sequence continues from earlier batches and from any rebuild that populated the target.
    """

    def post_batch(run: Run, batch_df: DataFrame) -> None:
        tables = open_tables(bill_lines.sparkSession, source).replace(
            bill_lines=batch_df
        )
        write_postings(
            run,
            tables,
            build_bill_postings(
                filter_to_referenced_bills(tables), settings, [Family.SALE]
            ),
        )
        write_ledger(run, settings)

    return start_run_stream("ledger_posting", bill_lines, target, post_batch, options)
