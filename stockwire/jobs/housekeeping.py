"""Find obsolete folders in a target that are safe to delete.

The library never deletes stored data, so cleanup is left to the storage owner.
"""

from stockwire.jobs.changes import CURRENT_TABLES, LINE_HISTORY
from stockwire.sinks.ledger import (
    ENROLLMENTS,
    LAST_IDS,
    MOVEMENT_LINES,
    MOVEMENTS,
    get_current_runs,
)
from stockwire.sinks.reports import FLAG_BITMAPS, MARKED_LEDGER
from stockwire.sinks.runs import Table, Target
from stockwire.sources import files

# Tables that a run writes as a full snapshot.
_SNAPSHOT_TABLE_NAMES = {
    table.name
    for table in (
        ENROLLMENTS,
        FLAG_BITMAPS,
        LAST_IDS.snapshots,
        LINE_HISTORY,
        MARKED_LEDGER,
    )
} | {table.name for table in CURRENT_TABLES.values()}


def obsolete_folders(target: Target) -> list[str]:
    """List the folders of failed attempts, abandoned runs, replaced ledgers and stale snapshots.

    They can be deleted in any order without affecting current tables or later runs. Report rows,
    reported flags, quarantined rows, logs and the output of resumable runs are never listed.
    """
    last_finished_run = max(target.finished_runs(), default=0)
    table_names = files.list_names(target.spark, target.folder, "[a-z]*")
    obsolete = []
    for table in (Table(name, {}) for name in table_names):
        live_attempts = target.notes(
            table.name, _get_live_runs(target, table, table_names)
        )
        for folder in files.list_names(
            target.spark, f"{target.folder}/{table.name}", "run_no=*"
        ):
            if (run_no := int(folder.partition("=")[2])) <= last_finished_run:
                path = f"{target.folder}/{table.name}/{folder}"
                attempts = set(files.list_names(target.spark, path, "attempt=*"))
                obsolete += [
                    f"{path}/{attempt}"
                    for attempt in attempts - {f"attempt={live_attempts.get(run_no)}"}
                ]
    return sorted(obsolete)


def _get_live_runs(target: Target, table: Table, table_names: list[str]) -> set[int]:
    """Return the runs whose output for `table` is still in use.

    Upsert tables are identified by name: the snapshot table's name plus a `_changes` suffix.
    """
    if table.name in (MOVEMENTS.name, MOVEMENT_LINES.name):
        return get_current_runs(target)
    if table.name in _SNAPSHOT_TABLE_NAMES or f"{table.name}_changes" in table_names:
        return {target.latest_run_of(table)}
    snapshot_name = table.name.removesuffix("_changes")
    has_snapshots = snapshot_name != table.name and snapshot_name in table_names
    return set(
        target.runs_of(
            table, target.latest_note(snapshot_name)[0] if has_snapshots else 0
        )
    )
