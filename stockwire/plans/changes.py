"""Change data capture: apply logged inserts, updates and deletes to the base tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from stockwire.functions.bills import source_family
from stockwire.operators.lookups import (
    has_small_sources,
    broadcast_if_small,
    stage_and_broadcast_if_small,
)
from stockwire.operators.sieve import bloom_filter, bloom_filter_complement
from stockwire.sources.tables import Tables

CHANGE_ORDER = ("changed_at", "change_id")


class ChangeLog(NamedTuple):
    """A base table, its change log table, and the key columns that identify a row in both."""

    table: str
    log: str
    key: list[str]

    def last_changes(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key, regardless of late arrivals or duplicates."""
        latest = max_by(struct(*changes.drop(*self.key).columns), struct(*CHANGE_ORDER))
        return (
            changes.groupBy(self.key)
            .agg(latest.alias("last"))
            .select(*self.key, "last.*")
        )

    def changed_keys(self, tables: Tables) -> DataFrame:
        """Return the keys in the change log, broadcast if small."""
        return broadcast_if_small(tables[self.log].select(self.key))

    def changed_rows(self, tables: Tables, df: DataFrame) -> DataFrame:
        """Filter to rows whose key is in the change log, shuffling very few other rows."""
        keys = self.changed_keys(tables)
        return (df if has_small_sources(keys) else bloom_filter(df, keys)).join(
            keys, self.key, "semi"
        )

    def current(self, tables: Tables) -> DataFrame:
        """Return the table with all changes applied, shuffling very few unchanged rows."""
        base = tables[self.table]
        keys = self.changed_keys(tables)
        if has_small_sources(keys):
            unchanged = base.join(keys, self.key, "anti")
        else:
            unchanged = bloom_filter(base, keys).join(keys, self.key, "anti")
            unchanged = unchanged.unionByName(bloom_filter_complement(base, keys))
        upserts = self.last_changes(tables[self.log]).where("NOT deleted")
        return unchanged.select(base.columns).union(upserts.select(base.columns))


MOVEMENT_LOG = ChangeLog("movements", "movement_changes", ["id", "tenant"])
BILL_LOG = ChangeLog("bill_docs", "bill_doc_changes", ["id", "tenant", "family"])
LINE_LOG = ChangeLog("bill_lines", "bill_line_changes", ["id", "tenant", "family"])
CHANGE_LOGS = (MOVEMENT_LOG, BILL_LOG, LINE_LOG)


def apply_change_logs(tables: Tables) -> Tables:
    """Return the tables with all change logs applied. Deletes do not cascade."""
    return tables.replace(**{log.table: log.current(tables) for log in CHANGE_LOGS})


def get_affected_movements(tables: Tables) -> DataFrame:
    """Return the `id` and `tenant` of each movement that changed or whose line or bill changed."""
    bill_keys = BILL_LOG.changed_keys(tables).withColumnRenamed("id", "doc_id")
    affected_lines = tables.bill_lines.join(
        bill_keys, bill_keys.columns, "semi"
    ).select(LINE_LOG.key)
    line_keys = stage_and_broadcast_if_small(
        affected_lines.union(tables.bill_line_changes.select(LINE_LOG.key))
    )
    line_keys = line_keys.withColumnRenamed("id", "source_id")
    movements = tables.movements.withColumn("family", source_family())
    affected_movements = movements.join(line_keys, line_keys.columns, "semi").select(
        MOVEMENT_LOG.key
    )
    return affected_movements.union(
        tables.movement_changes.select(MOVEMENT_LOG.key)
    ).distinct()
