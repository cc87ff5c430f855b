"""Jobs that write data: uploads, ledger rebuilds, ingestion, deliveries and their dry runs.

Most take a `target` folder. Without one they write to scratch space, which makes them a dry run.
"""

from stockwire.jobs.changes import bill_line_history, source_change_merge
from stockwire.jobs.clusters import ClusterUpload, tenant_outcomes
from stockwire.jobs.corrections import report_corrections
from stockwire.jobs.delivery import (
    ordered_report_export,
    paged_sale_upload,
    read_sale_page,
    reported_id_batches,
    unpack_id_batches,
)
from stockwire.jobs.housekeeping import obsolete_folders
from stockwire.jobs.partial_rebuilds import (
    rebuild_distribution,
    rebuild_opening,
    rebuild_purchases,
    rebuild_sales,
    rebuild_single_store,
    rebuild_stock_counts,
)
from stockwire.jobs.rebuild import (
    enroll_stores,
    ledger_key_assignment,
    ledger_rebuild,
    rebuild_then_upload,
)
from stockwire.jobs.upload import (
    mark_reported,
    registry_load,
    reopen_movements,
    upload_run,
)

__all__ = [
    "ClusterUpload",
    "bill_line_history",
    "enroll_stores",
    "ledger_key_assignment",
    "ledger_rebuild",
    "mark_reported",
    "obsolete_folders",
    "ordered_report_export",
    "paged_sale_upload",
    "read_sale_page",
    "rebuild_distribution",
    "rebuild_opening",
    "rebuild_purchases",
    "rebuild_sales",
    "rebuild_single_store",
    "rebuild_stock_counts",
    "rebuild_then_upload",
    "registry_load",
    "reopen_movements",
    "report_corrections",
    "reported_id_batches",
    "source_change_merge",
    "tenant_outcomes",
    "unpack_id_batches",
    "upload_run",
]
