"""Registry of streaming jobs, mapping each name to its start function, output tables and result reader."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillstream.sources.datasets import STORED_EVENTS, STORED_METRICS
from tillstream.sources.tables import TableSpec
from tillstream.streaming import (
    activity,
    archive,
    audience,
    carts,
    ingest,
    lateness,
    preview,
    rejects,
    resends,
    windows,
)
from tillstream.streaming.deployment import Deployment, JobStarter
from tillstream.streaming.verdicts import verdict_table

Reader = Callable[[Deployment], DataFrame]


class StreamingJob(NamedTuple):
    """A job's start function and output tables. Its result is read from `view` if set, or else the first table."""

    start: JobStarter
    tables: Sequence[TableSpec]
    view: Reader | None = None

    @property
    def summary(self) -> str:
        return self.start.__doc__.splitlines()[0]

    def read(self, deployment: Deployment) -> DataFrame:
        if self.view:
            return self.view(deployment)
        return (
            deployment.store_table if self.tables[0].key else deployment.append_table
        )(self.tables[0]).read()


JOBS = {
    "events": StreamingJob(
        ingest.start_events_job, [STORED_EVENTS, verdict_table(ingest.EVENTS_JOB)]
    ),
    "metrics": StreamingJob(
        ingest.start_metrics_job, [STORED_METRICS, verdict_table(ingest.METRICS_JOB)]
    ),
    "tail": StreamingJob(preview.start_tail, [preview.MESSAGE_TEXTS]),
    "preview": StreamingJob(preview.start_preview, [preview.PREVIEWED_EVENTS]),
    "archive": StreamingJob(archive.start_archive, [], archive.read_inventory),
    "quarantine": StreamingJob(rejects.start_quarantine, [rejects.QUARANTINE]),
    "reject_counts": StreamingJob(
        rejects.start_reject_counts,
        [verdict_table(rejects.REJECT_COUNTS_JOB)],
        rejects.read_reject_counts,
    ),
    "deduped_totals": StreamingJob(
        resends.start_deduped_totals, [resends.DEDUPED_TOTALS]
    ),
    "corrected_totals": StreamingJob(
        resends.start_corrected_totals,
        [resends.CORRECTED_TOTALS, resends.RESENT_EVENTS],
        resends.read_corrected_totals,
    ),
    "audience_totals": StreamingJob(
        audience.start_audience_totals, [audience.AUDIENCE_TOTALS]
    ),
    "source_reach": StreamingJob(audience.start_source_reach, [audience.SOURCE_REACH]),
    "hourly_totals": StreamingJob(windows.start_hourly_totals, [windows.HOURLY_TOTALS]),
    "error_alerts": StreamingJob(windows.start_error_alerts, [windows.ERROR_WINDOWS]),
    "late_events": StreamingJob(
        lateness.start_late_events, [lateness.LATE_EVENTS, lateness.HIGH_WATERMARKS]
    ),
    "user_sessions": StreamingJob(
        activity.start_user_sessions,
        [activity.USER_SESSIONS],
        activity.read_user_sessions,
    ),
    "source_activity": StreamingJob(
        activity.start_source_activity,
        [activity.SOURCE_ACTIVITY],
        activity.read_source_silences,
    ),
    "cart_purchases": StreamingJob(
        carts.start_cart_purchases, [carts.CART_PURCHASES, carts.CART_ACTIVITY]
    ),
    "open_carts": StreamingJob(
        carts.start_open_carts, [carts.OPEN_CARTS, carts.CART_LINES]
    ),
}
