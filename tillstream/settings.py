"""Deployment settings and their TOML loader."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from pathlib import Path
from typing import Any, Self

from tillstream.operators.declarations import ColumnConstraints
from tillstream.operators.rules import METRIC_RULE, RAW_RULE, ValidationRule
from tillstream.schema import EVENT_TYPES
from tillstream.sources.connectors import Connector
from tillstream.sources.datasets import (
    STORED_EVENTS,
    STORED_METRICS,
    WAREHOUSE_EVENTS,
    WAREHOUSE_METRICS,
)
from tillstream.sources.topics import (
    EARLIEST,
    LATEST,
    FolderTopic,
    KafkaTopic,
    StartPosition,
    Topic,
)

CONNECTABLE_TABLES = (
    STORED_EVENTS.name,
    STORED_METRICS.name,
    WAREHOUSE_EVENTS.name,
    WAREHOUSE_METRICS.name,
)


class SettingsError(ValueError):
    """Raised when the settings are incomplete or don't support the requested operation."""


@dataclass(frozen=True)
class Settings:
    """The settings of a deployment.

    root: shared folder for tables, checkpoints and the warehouse.
    topic: the message source; defaults to a folder inside the deployment.
    start: starting position for a job without a checkpoint: "latest", "earliest" or a timestamp.
    drain: process the currently available messages and stop, instead of consuming continuously.
    trigger_seconds: minimum interval between micro-batches when consuming continuously.
    event_types: the event types that validation allows.
    reject_undecided: report events that only lack a type as invalid, instead of silently dropping them.
    console_rows: rows shown per batch by jobs with console output. All rows are still written to their tables.
    connectors: external stores for any of CONNECTABLE_TABLES, in place of Parquet under the root.
    declarations: column constraints for each warehouse table; exports exclude the rows that violate them.
    """

    root: str
    topic: Topic | None = None
    start: StartPosition = LATEST
    drain: bool = False
    trigger_seconds: float = 0
    event_types: tuple[str, ...] = EVENT_TYPES
    reject_undecided: bool = False
    console_rows: int = 20
    connectors: Mapping[str, Connector] = field(default_factory=dict)
    declarations: Mapping[str, ColumnConstraints] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unsupported = sorted(set(self.connectors) - set(CONNECTABLE_TABLES))
        if unsupported:
            raise SettingsError(
                f"Only {', '.join(CONNECTABLE_TABLES)} can have a connector, not {unsupported[0]}."
            )

    @classmethod
    def from_file(cls, path: str | None, **overrides: Any) -> Self:
        """Load settings from a TOML file, if one is given. `overrides` take precedence."""
        parsers = {
            "topic": lambda topic: (
                KafkaTopic(**topic) if "servers" in topic else FolderTopic(**topic)
            ),
            "start": lambda start: parse_start(str(start)),
            "event_types": tuple,
            "connectors": lambda tables: {
                name: Connector(**config) for name, config in tables.items()
            },
            "declarations": lambda tables: {
                name: ColumnConstraints(**config) for name, config in tables.items()
            },
        }
        try:
            raw_config = (
                tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
            )
            parsed = {
                key: parsers[key](value) if key in parsers else value
                for key, value in raw_config.items()
            }
            return cls(**{**parsed, **overrides})
        except (OSError, TypeError, ValueError) as error:
            raise SettingsError(
                f"The deployment's settings can't be used: {error}"
            ) from error

    @property
    def raw_rule(self) -> ValidationRule:
        return replace(
            RAW_RULE,
            event_types=self.event_types,
            reject_undecided=self.reject_undecided,
        )

    @property
    def metric_rule(self) -> ValidationRule:
        return replace(
            METRIC_RULE,
            event_types=self.event_types,
            reject_undecided=self.reject_undecided,
        )


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def parse_start(text: str) -> StartPosition:
    return text if text in (EARLIEST, LATEST) else parse_instant(text)
