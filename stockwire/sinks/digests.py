"""Incremental table summaries that use snapshots to keep read cost flat as runs accumulate."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockwire.sinks.runs import Run, Table, Target


@dataclass(frozen=True)
class IncrementalSummary:
    """A summary of `source` across all runs, periodically persisted to `snapshots`.

    `merge` combines the latest snapshot with the rows written since. A snapshot covers all runs
    before the one that wrote it.
    """

    source: Table
    snapshots: Table
    merge: Callable[[DataFrame, DataFrame], DataFrame]
    runs_per_snapshot: int = 20

    def read(self, sink: Target | Run) -> DataFrame:
        """Return the summary of all finished runs. For a `Run`, also include its own writes."""
        is_run = isinstance(sink, Run)
        target, extra_runs = (sink.target, [sink.number]) if is_run else (sink, [])
        snapshot_run_no = target.latest_run_of(self.snapshots)
        new_rows = target.read(
            self.source,
            {*target.runs_of(self.source, since=snapshot_run_no), *extra_runs},
        )
        return self.merge(target.read(self.snapshots, [snapshot_run_no]), new_rows)

    def refresh(self, run: Run) -> None:
        """Write a snapshot once `runs_per_snapshot` runs have written to `source` since the last."""
        snapshot_run_no = run.target.latest_run_of(self.snapshots)
        if (
            len(run.target.runs_of(self.source, since=snapshot_run_no))
            >= self.runs_per_snapshot
        ):
            run.write(self.snapshots, self.read(run.target))
