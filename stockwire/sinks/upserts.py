"""Merge-on-read tables with one row per key, maintained by upserts.

An upsert appends only the changed rows, and readers select the latest row per key. Periodically an
upsert writes a full snapshot instead, which bounds the number of changes readers have to merge.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from stockwire.operators.lookups import has_small_sources, broadcast_if_small
from stockwire.sinks.runs import Run, Table, Target
from stockwire.sources.schemas import Columns, conform_to_schema


@dataclass(frozen=True)
class KeyedTable:
    """An upsertable table defined by its name, key and value columns, and snapshot interval.

    Rows are deduplicated by key, keeping the one with the highest `latest_by` values.
    """

    name: str
    keys: Columns
    values: Columns
    upserts_per_snapshot: int = 20
    latest_by: tuple[str, ...] = ("run_no",)

    def read(self, target: Target) -> DataFrame:
        """Return the state of the table after all completed runs."""
        snapshot_run, upsert_runs = self._runs(target)
        snapshot_df = target.read(self.snapshots, [snapshot_run])
        return self._merged(snapshot_df, target.read(self.changes, upsert_runs))

    def upsert(self, run: Run, df: DataFrame) -> None:
        """Insert new keys and replace the rows of existing ones. `df` must have one row per key."""
        snapshot_run, upsert_runs = self._runs(run.target)
        if len(upsert_runs) < self.upserts_per_snapshot:
            run.write(self.changes, df)
            return
        incoming_df = conform_to_schema(df, self.changes.columns).withColumn(
            "run_no", lit(run.number)
        )
        changes_df = run.target.read(self.changes, upsert_runs).unionByName(incoming_df)
        snapshot_df = run.target.read(self.snapshots, [snapshot_run])
        run.write(self.snapshots, self._merged(snapshot_df, changes_df))

    @property
    def snapshots(self) -> Table:
        """The table that stores full snapshots."""
        return Table(self.name, {**self.keys, **self.values})

    @property
    def changes(self) -> Table:
        """The table that stores the upserts between snapshots."""
        return Table(f"{self.name}_changes", {**self.keys, **self.values})

    def _runs(self, target: Target) -> tuple[int, list[int]]:
        snapshot_run = target.latest_run_of(self.snapshots)
        return snapshot_run, target.runs_of(self.changes, since=snapshot_run + 1)

    def _merged(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge in the changes. If they are small, a large snapshot's other rows skip the shuffle."""
        if has_small_sources(snapshot_df) or not has_small_sources(changes_df):
            return self._latest(snapshot_df.unionByName(changes_df))
        changed_keys_df = broadcast_if_small(
            changes_df.select(struct(*self.keys).alias("changed"))
        )
        is_changed = struct(*self.keys) == col("changed")
        latest_df = self._latest(
            snapshot_df.join(changed_keys_df, is_changed, "semi").unionByName(
                changes_df
            )
        )
        return latest_df.unionByName(
            snapshot_df.join(changed_keys_df, is_changed, "anti").drop("run_no")
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_values = max_by(struct(*self.values), struct(*self.latest_by)).alias(
            "latest"
        )
        return (
            versions_df.groupBy(*self.keys)
            .agg(latest_values)
            .select(*self.keys, "latest.*")
        )
