"""Append-only Parquet tables with an atomic commit per run.

A run writes each table to a new directory, `<table>/run_no=<n>/attempt=<id>`, and records its
progress with empty marker files in `_runs`. Readers see only the committed attempts of finished
runs. Runs are therefore atomic across tables, including on object stores, and nothing is ever
overwritten, moved or deleted. A target supports only one writer at a time.

Markers are grouped into pages of a few runs each, so looking up recent runs never lists old ones.
"""

import hashlib
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockwire.operators.staging import create_scratch_folder, scratch_scope
from stockwire.session import override_conf
from stockwire.sources import files
from stockwire.sources.schemas import (
    Columns,
    conform_to_schema,
    to_ddl,
    create_empty_df,
)

_STARTED = "started"
_FINISHED = "finished"
_RUNS_PER_PAGE = 20
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


@dataclass(frozen=True)
class Table:
    """A target table's directory name, schema and partition columns.

    With `few_partitions`, each task keeps one file open per partition to avoid sorting its rows.
    """

    name: str
    columns: Columns
    partition_by: tuple[str, ...] = ()
    few_partitions: bool = False


class Target:
    """An output directory containing tables and the commit log of the runs that wrote them.

    If `folder` is omitted, a new scratch directory is used, which makes any job a dry run.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark, "target")
        self._known_page = 0

    @contextmanager
    def run(self, task: str | None = None) -> Iterator["Run"]:
        """Begin a run and commit it unless the block raises. Runs without a `task` never resume."""
        task = task or uuid.uuid4().hex
        run = self.begin(task)
        with scratch_scope():
            yield run
        run.note(_FINISHED, _task_id(task))

    def begin(self, task: str) -> "Run":
        """Resume the latest run if it was interrupted during the same task, or start a new one."""
        pages = (self.notes(_STARTED, runs) for runs in self._pages_backwards())
        latest_run_no, latest_task_id = max(
            next(filter(None, pages), {0: None}).items()
        )
        if latest_task_id == _task_id(task) and not self.notes(
            _FINISHED, [latest_run_no]
        ):
            return Run(self, latest_run_no)
        if not latest_run_no and files.list_names(
            self.spark, f"{self.folder}/_runs", f"*.{_STARTED}.*"
        ):
            raise ValueError(
                f"{self.folder} has its run notes in an older layout; see the README"
            )
        run = Run(self, latest_run_no + 1)
        run.note(_STARTED, _task_id(task))
        return run

    def has_finished(self, task: str) -> bool:
        """Return whether any run has completed this task."""
        return _task_id(task) in self.notes(_FINISHED).values()

    def finished_runs(self) -> list[int]:
        """Return all finished run numbers in ascending order."""
        return sorted(self.notes(_FINISHED))

    def runs_of(self, table: Table, since: int = 0) -> list[int]:
        """Return the finished runs that wrote to `table`, in ascending order starting at `since`."""
        runs = range(since, (self._last_page() + 1) * _RUNS_PER_PAGE)
        return sorted(
            self.notes(table.name, runs).keys() & self.notes(_FINISHED, runs).keys()
        )

    def latest_run_of(self, table: Table) -> int:
        """Return the latest finished run that wrote to `table`, or 0 if there is none."""
        return self.latest_note(table.name)[0]

    def latest_note(self, key: str) -> tuple[int, str | None]:
        """Return (run number, value) for the latest finished run with a `key` marker, or (0, None)."""
        for runs in self._pages_backwards():
            markers = self.notes(key, runs)
            if finished := self.notes(_FINISHED, markers):
                return max(finished), markers[max(finished)]
        return 0, None

    def read(self, table: Table, runs: Collection[int] | None = None) -> DataFrame:
        """Read `table` with its `run_no` column from the given runs (default: all finished runs)."""
        attempts = self.notes(
            table.name, self.notes(_FINISHED) if runs is None else runs
        )
        paths = [
            self.path(table, run_no, attempt)
            for run_no, attempt in sorted(attempts.items())
        ]
        columns = {**table.columns, "run_no": "int"}
        if not paths:
            return create_empty_df(self.spark, columns)
        reader = self.spark.read.schema(to_ddl({**columns, "attempt": "string"}))
        df = reader.option("basePath", f"{self.folder}/{table.name}").parquet(*paths)
        return df.selectExpr(*columns)

    def path(self, table: Table, run_no: int, attempt: str) -> str:
        """Return the output directory for the given table, run and write attempt."""
        return f"{self.folder}/{table.name}/run_no={run_no}/attempt={attempt}"

    def notes(self, key: str, runs: Collection[int] | None = None) -> dict[int, str]:
        """Return marker values by run for `key`, a table name or run state. Defaults to all runs."""
        runs = range((self._last_page() + 1) * _RUNS_PER_PAGE) if runs is None else runs
        markers = {}
        for page_no in {run_no // _RUNS_PER_PAGE for run_no in runs}:
            for name in files.list_names(
                self.spark, self.page(page_no), f"[0-9]*.{key}.*"
            ):
                markers[int(name.partition(".")[0])] = name.rpartition(".")[2]
        return {run_no: value for run_no, value in markers.items() if run_no in runs}

    def page(self, page_no: int) -> str:
        """Return the marker directory for a page of consecutive runs."""
        return f"{self.folder}/_runs/{page_no}"

    def _last_page(self) -> int:
        """Find the last page by exponential search from the cached one. Pages are contiguous."""
        step = 1
        while step:
            if files.exists(
                self.spark, self.page(candidate := self._known_page + step)
            ):
                self._known_page, step = candidate, step * 2
            else:
                step //= 2
        return self._known_page

    def _pages_backwards(self) -> Iterator[range]:
        for page_no in reversed(range(self._last_page() + 1)):
            yield range(page_no * _RUNS_PER_PAGE, (page_no + 1) * _RUNS_PER_PAGE)


@dataclass(frozen=True)
class Run:
    """A single run's writes to a target, visible to other readers only after the run finishes."""

    target: Target
    number: int

    def has(self, table: Table) -> bool:
        """Return whether this run has fully written `table`, possibly before a restart."""
        return bool(self.target.notes(table.name, [self.number]))

    def write(self, table: Table, df: DataFrame) -> None:
        """Write `df` to `table` once per run: skip a completed write, but retry a partial one."""
        if self.has(table):
            return
        attempt = uuid.uuid4().hex
        path = self.target.path(table, self.number, attempt)
        with override_conf(
            df.sparkSession, _CONCURRENT_WRITERS_CONF if table.few_partitions else {}
        ):
            conform_to_schema(df, table.columns).write.partitionBy(
                list(table.partition_by)
            ).parquet(path)
        self.note(table.name, attempt)

    def read(self, table: Table) -> DataFrame:
        """Read the rows this run has written to `table`, if any."""
        return self.target.read(table, [self.number])

    def note(self, key: str, value: str) -> None:
        """Atomically create a marker file recording a step of this run."""
        page_path = self.target.page(self.number // _RUNS_PER_PAGE)
        files.touch(self.target.spark, f"{page_path}/{self.number}.{key}.{value}")


def _task_id(task: str) -> str:
    return hashlib.blake2b(task.encode(), digest_size=12).hexdigest()
