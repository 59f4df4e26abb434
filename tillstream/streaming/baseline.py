"""Baseline totals from out-of-band repairs, which the metrics job adds to its own running totals."""

from dataclasses import replace
from datetime import UTC, datetime
from typing import Self

from tillstream.sources import files
from tillstream.sources.datasets import STORED_METRICS
from tillstream.sources.topics import INSTANT_FORMAT
from tillstream.streaming.deployment import Deployment


class Baseline:
    """A `table` of totals computed outside the metrics job.

    After a repair, it covers all messages before `until`, and the job resumes from that cutoff with a new checkpoint.
    """

    def __init__(self, deployment: Deployment, until: datetime | None):
        self.until = until
        self._deployment = deployment
        self._stamp = until and until.astimezone(UTC).strftime(INSTANT_FORMAT)
        self.table = deployment.keyed_table(
            replace(STORED_METRICS, name=self.named("metrics_baseline"))
        )

    @classmethod
    def current(cls, deployment: Deployment) -> Self:
        repair_cutoffs = files.list_names(
            deployment.spark, f"{deployment.data_dir}/metrics_repairs"
        )
        return cls(
            deployment,
            datetime.fromisoformat(repair_cutoffs[-1]) if repair_cutoffs else None,
        )

    def named(self, name: str) -> str:
        """Suffix `name` with the cutoff timestamp, if any, for resources that are recreated after each repair."""
        return f"{name}-{self._stamp}" if self._stamp else name

    def make_current(self) -> None:
        files.make_marker(
            self._deployment.spark,
            f"{self._deployment.data_dir}/metrics_repairs/{self._stamp}",
        )
