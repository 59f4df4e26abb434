"""Track the number of valid, invalid and undecided messages in each batch."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstream.functions.numbers import null_to_zero
from tillstream.logs import get_job_logger
from tillstream.operators.rules import INVALID, VERDICTS, ValidationRule
from tillstream.sources.tables import TableSpec
from tillstream.streaming.deployment import Deployment
from tillstream.streaming.runner import Batch

COUNT_COLUMNS = ("messages", *(f"{verdict}_rows" for verdict in VERDICTS))
_COLUMNS = {
    "stream_id": "string",
    "batch_id": "bigint",
    "rule_name": "string",
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
}

VerdictCounts = Mapping[str, int]


def count_by_verdict(rule: ValidationRule) -> list[Column]:
    """Return one event count aggregate per verdict, aliased to the verdict name."""
    return [rule.count(verdict).alias(verdict) for verdict in VERDICTS]


def sum_verdict_counts() -> list[Column]:
    """Return aggregates that sum a verdict log's count columns, defaulting to 0 if there are no rows."""
    return [null_to_zero(F.sum(name)).alias(name) for name in COUNT_COLUMNS]


def verdict_table(job_name: str) -> TableSpec:
    return TableSpec(f"{job_name}_verdicts", _COLUMNS)


class VerdictLog:
    """A job's `<job_name>_verdicts` table, with one row per batch and rule."""

    def __init__(self, deployment: Deployment, job_name: str):
        self.table = deployment.append_table(verdict_table(job_name))
        self._job_name = job_name

    def record(self, batch: Batch, counts_by_rule: Mapping[str, VerdictCounts]) -> int:
        """Append a batch's verdict counts for each rule, and log a warning if any messages are invalid."""
        rows = []
        for rule_name, counts in counts_by_rule.items():
            ordered_counts = [counts[verdict] for verdict in VERDICTS]
            rows.append(
                dict(
                    zip(
                        _COLUMNS,
                        [*batch, rule_name, sum(ordered_counts), *ordered_counts],
                        strict=True,
                    )
                )
            )
            if counts[INVALID]:
                logger = get_job_logger(f"{self._job_name}.{rule_name}")
                logger.warning(
                    "batch %d rejected %d rows", batch.number, counts[INVALID]
                )
        return self.table.append(
            self.table.spark.createDataFrame(pa.Table.from_pylist(rows)), batch.label
        )

    def recorded(self, stream_id: str) -> VerdictCounts:
        """Return a stream's cumulative verdict counts. Assumes the job has a single rule."""
        if self.table.is_new():
            return dict.fromkeys(VERDICTS, 0)
        totals = (
            self.table.read(where=col("stream_id") == stream_id)
            .agg(*sum_verdict_counts())
            .first()
        )
        return {verdict: totals[f"{verdict}_rows"] for verdict in VERDICTS}

    def read(self) -> DataFrame:
        return self.table.read()
