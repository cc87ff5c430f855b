"""Uploads from multiple source clusters, with per-tenant failure isolation.

Tenants that share a source are uploaded together in one run. A failed run publishes nothing. Its
sources are then checked with read-only probes; failing tenants are logged, and the rest are retried
together. If no probe fails, for example because the target is full, the error is raised immediately.
"""

import logging
import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from stockwire.jobs.upload import upload
from stockwire.operators.staging import scratch_scope
from stockwire.plans.report import movement_rows, opening_rows
from stockwire.settings import DEFAULT_SETTINGS, Settings
from stockwire.sinks.reports import RUN_LOG
from stockwire.sinks.runs import Target
from stockwire.sources.registry import get_listed_tenants, group_tenants_by_cluster
from stockwire.sources.schemas import MissingColumnsError
from stockwire.sources.tables import Source, Tables, open_tables
from stockwire.vocabulary import TenantOutcome

log = logging.getLogger(__name__)

_Step = Callable[[Tables], object]

_SPARK_ERRORS = (PySparkException, Py4JJavaError, MissingColumnsError)
# Each table precedes the tables it references, to avoid dangling foreign keys with a live source.
_CLUSTER_TABLES = (
    "movements",
    "movement_lines",
    "bill_lines",
    "bill_docs",
    "lots",
    "code_map",
    "goods",
    "supply_firms",
    "stores",
    "tenant_config",
)


@dataclass(frozen=True)
class ClusterUpload:
    """Upload the tenants in `registry`, each from its cluster's entry in `sources`.

    `flags` holds bitmaps of the target's changes that are not yet applied to the sources. It
    defaults to all of the target's changes.
    """

    registry: DataFrame
    sources: Mapping[str, Source]
    reports: Target
    settings: Settings = DEFAULT_SETTINGS
    flags: DataFrame | None = None

    def run(self, tenants: Collection[str] | None = None) -> None:
        """Upload `tenants` (default: all listed) and record each outcome in the run log."""
        tenants_by_source = {}
        for cluster, cluster_tenants in group_tenants_by_cluster(self.registry).items():
            selected = [
                name for name in cluster_tenants if tenants is None or name in tenants
            ]
            if selected and cluster in self.sources:
                tenants_by_source.setdefault(self.sources[cluster], []).extend(selected)
            elif selected:
                self._log_failure(
                    selected, LookupError(f"No source is given for cluster {cluster}")
                )
        for source, source_tenants in tenants_by_source.items():
            self._upload_source(open_tables(self.reports.spark, source), source_tenants)

    def retry_failed(self) -> None:
        """Upload the tenants whose latest outcome in the run log is a failure."""
        failed = tenant_outcomes(self.reports).where(
            col("outcome") == TenantOutcome.FAILED
        )
        self.run({row.tenant for row in failed.select("tenant").collect()})

    def _upload_source(self, tables: Tables, tenants: list[str]) -> None:
        """Upload one source's tenants, logging them all as failed if it cannot be opened."""
        if error := self._error_of(
            lambda tenant_tables: tenant_tables.open(_CLUSTER_TABLES), tables, []
        ):
            self._log_failure(tenants, error)
            return
        while tenants:
            if not (
                error := self._error_of(partial(self._upload, tenants), tables, tenants)
            ):
                return
            probe_failures = (
                self._isolate(probe, tables, tenants) for probe in self._probes()
            )
            if not (failed := next(filter(None, probe_failures), None)):
                raise error
            tenants = [tenant for tenant in tenants if tenant not in failed]

    def _upload(self, tenants: list[str], tenant_tables: Tables) -> None:
        tables = tenant_tables.open(_CLUSTER_TABLES)
        upload(tables, self.reports, self.settings, tenants=tenants, flags=self.flags)

    def _probes(self) -> list[_Step]:
        """Return read-only probes that scan each table and then evaluate both reports."""
        report_builders = (
            partial(build, settings=self.settings)
            for build in (opening_rows, movement_rows)
        )
        readers = [*map(itemgetter, reversed(_CLUSTER_TABLES)), *report_builders]
        return [partial(_force_evaluation, read) for read in readers]

    def _isolate(self, probe: _Step, tables: Tables, tenants: list[str]) -> list[str]:
        """Bisect `tenants` to find, log and return those for which `probe` fails."""
        if not (error := self._error_of(probe, tables, tenants)):
            return []
        if len(tenants) == 1:
            self._log_failure(tenants, error)
            return tenants
        halves = tenants[: len(tenants) // 2], tenants[len(tenants) // 2 :]
        return [
            tenant for half in halves for tenant in self._isolate(probe, tables, half)
        ]

    def _error_of(
        self, step: _Step, tables: Tables, tenants: list[str]
    ) -> Exception | None:
        try:
            with scratch_scope():
                step(tables.only(tenants).replace(tenant_registry=self.registry))
        except _SPARK_ERRORS as error:
            return error
        return None

    def _log_failure(self, tenants: list[str], error: Exception) -> None:
        """Log a failure without its stack trace, redacting JDBC URLs as they may hold passwords."""
        message = re.sub(r"jdbc:\S+", "<address>", str(error).partition("\n\tat ")[0])
        log.error("Upload failed for %s: %s", ", ".join(tenants), message)
        entry = {
            "outcome": TenantOutcome.FAILED,
            "error": message,
            "rows_written": 0,
            "elapsed_seconds": None,
        }
        failed = get_listed_tenants(self.registry).where(col("tenant").isin(tenants))
        with self.reports.run() as run:
            run.write(
                RUN_LOG,
                failed.withColumns({k: lit(value) for k, value in entry.items()}),
            )


def tenant_outcomes(reports: Target) -> DataFrame:
    """Return the latest run log entry for each tenant."""
    entries = reports.read(RUN_LOG)
    latest = max_by(struct(*entries.columns), "run_no").alias("entry")
    return entries.groupBy("tenant").agg(latest).select("entry.*")


def _force_evaluation(read: Callable[[Tables], DataFrame], tables: Tables) -> None:
    read(tables).write.format("noop").mode("append").save()
