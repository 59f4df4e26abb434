"""Generate small synthetic tables with a high rate of edge cases.

Timestamps fall on coarse intervals with a microsecond of jitter, so ties and exact boundary values are frequent.
User, source, product and ID each have one hot key. Nulls, empty strings, NaN and malformed payloads and log lines
are intentional.
"""

import json
import math
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

from tests.building import Record, message, write_table
from tillstream.sources import datasets

USERS = ["guest"] * 5 + ["ann", "bob", "cy", "", "Ann", "ü", None]
PRODUCTS = ["hit"] * 4 + ["p1", "p2", "p3", "", "～", "\U0001f6d2", None]
SOURCES = ["web"] * 6 + [
    "mobile",
    "mobile",
    "Web",
    "web ",
    " WEB",
    "",
    "All",
    "É",
    "é",
    "～",
    "\U0001f6d2",
    None,
]
TYPES = ["view"] * 6 + ["add_to_cart"] * 6 + ["purchase"] * 5 + ["VIEW", "", None]
JOBS = ["events", "events", "metrics"]
PRICE_TEXTS = ["10", "10.0", "12.5", " 7.25 ", "1e2", "-3", "0", ".5"] * 4 + [
    "",
    "$5",
    "1,000",
    None,
]
PRICES = [10.0, 10.0, 12.5, 7.25, 100.0, 100.25, 1.0, 0.75, -3.0, 0.0] * 3 + [
    None,
    math.nan,
    math.inf,
]
MALFORMED_BODIES = [
    None,
    b"",
    b" \n",
    b"{}",
    b"null",
    b"17",
    b"[{}]",
    b'{"event_id":"cut',
    b"\xff\xfe",
    b"hello",
]
OUT_OF_RANGE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    datetime(2035, 1, 1, tzinfo=UTC),
]


def _random_timestamp(
    rng: Random, month: int, days: list[int], quarter_hours: int
) -> datetime:
    """Return a random timestamp around midnight UTC on one of the given days."""
    offset = timedelta(
        minutes=15 * rng.randint(-quarter_hours, quarter_hours),
        microseconds=rng.choice([0, 0, 0, 0, 1, -1]),
    )
    return (
        datetime(2025, month, 1, tzinfo=UTC)
        + timedelta(days=rng.choice(days) - 1)
        + offset
    )


def _random_event(rng: Random, arrived_at: datetime) -> dict[str, str | None]:
    event_time = arrived_at - timedelta(
        minutes=rng.choice([0, 0, 0, 10, 15, 25, 30, 60, 75, 3000, -5, -15, -60])
    )
    timestamp_strings = [
        event_time.replace(tzinfo=None).isoformat(),
        f" {event_time.replace(tzinfo=None).isoformat(' ')}Z",
        event_time.astimezone(timezone(timedelta(hours=-3, minutes=-30))).isoformat(),
    ]
    source = rng.choice(SOURCES)
    return {
        "event_id": rng.choice(
            ["", None, *(f"e{rng.randrange(300)}" for _ in range(10))]
        ),
        "user_id": rng.choice(USERS),
        "event_type": rng.choice(TYPES),
        "product_id": rng.choice(PRODUCTS),
        "price": rng.choice(
            ["NaN", "Infinity", "-inf", "1", "2"]
            if source in ("É", "é")
            else PRICE_TEXTS
        ),
        "event_time": rng.choice(
            [
                *timestamp_strings * 8,
                None,
                "",
                "2025-02-30T10:00:00",
                "2035-01-01T00:00:00",
            ]
        ),
        "source": source,
    }


def generate_topic_rows(rng: Random) -> list[Record]:
    rows, payloads, offset = [], [], 2**33
    for _ in range(700):
        arrived_at = _random_timestamp(rng, 3, [9, 17, 24], 14)
        payload = {
            **_random_event(rng, arrived_at),
            **rng.choice([{}, {}, {"Source": "x", "extra": {"price": 1}}]),
        }
        payloads.append(
            rng.choice(payloads) if payloads and rng.random() < 0.1 else payload
        )
        payload_json = json.dumps(
            payloads[-1], indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        body = rng.choice(MALFORMED_BODIES) if rng.random() < 0.05 else payload_json
        offset += rng.choice([0, 0, 0, 4]) + 1
        key = rng.choice(["gateway", "gateway", "ann", "d1", "", None])
        rows.append(
            message(
                offset,
                body,
                arrived_at,
                partition_no=rng.choice([0, 0, 0, 1]),
                msg_key=key,
            )
        )
    return [*rows, message(0, None, rows[0]["arrived_at"], partition_no=7)]


def _random_stored_values(rng: Random) -> Record:
    days = [10, 17, 18, 24, 30, 31]
    return {
        "user_id": rng.choice(USERS),
        "event_type": rng.choice(TYPES),
        "product_id": rng.choice(PRODUCTS),
        "price": rng.choice(PRICES),
        "event_time": rng.choice(
            [
                *(_random_timestamp(rng, 2, days, 3) for _ in range(40)),
                None,
                *OUT_OF_RANGE_TIMESTAMPS,
            ]
        ),
        "source": rng.choice(SOURCES),
    }


def _generate_exported_rows(
    rng: Random, key_column: str, versions_by_key: dict[str, list[Record]]
) -> list[Record]:
    """Generate several exports per key, each with a randomly chosen version. Some rows are duplicated."""
    rows = []
    for key, versions in versions_by_key.items():
        for loaded_at in sorted(
            {
                _random_timestamp(rng, 2, [12, 15], 12)
                for _ in range(60 if key == "" else 3)
            }
        ):
            if loaded_at.hour != 1:
                rows += [
                    {**rng.choice(versions), key_column: key, "loaded_at": loaded_at}
                ] * rng.choice([1, 1, 2])
    return rows


def _random_log_line(rng: Random) -> str:
    timestamp = _random_timestamp(rng, 2, [10], 40).strftime("%Y-%m-%d %H:%M:%S,%f")[
        :-3
    ]
    batch_id = rng.choice([0, 0, 1, 2, 3])
    row_count = rng.choice([0, 1, 4, 20])
    text = rng.choice(
        [f"batch {batch_id} wrote {row_count} rows"] * 4
        + [f"batch {batch_id} rejected {row_count} rows"] * 2
        + [
            f"batch {batch_id} failed: no\nluck",
            f"batch {batch_id} failed: ",
            "job started",
            "job started",
        ]
        + ["Job started", f"batch {batch_id} wrote {row_count} rows "]
        + [f"batch {10**18} wrote 1 rows", "batch 1 wrote 2 rows\n"]
    )
    invalid_date_line = f"2025-02-30{timestamp[10:]} INFO j x"
    malformed_lines = [
        "",
        "    at batch 1 wrote 2 rows",
        timestamp[:7],
        f"{timestamp} info job {text}",
        invalid_date_line,
    ]
    return rng.choice([f"{timestamp} INFO some-job {text}"] * 12 + malformed_lines)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = Random(seed)
    source_names = sorted(
        {source for source in SOURCES if source is not None} - {"All"}
    ) + ["gone"]
    events = [
        {"event_id": f"e{i}" if i else "", **_random_stored_values(rng)}
        for i in range(0, 1000, 2)
    ]
    totals = [
        (
            name,
            rng.choice([None, 2, 25, 30]),
            rng.choice([None, math.nan, 39.980000001, 12.5]),
        )
        for name in source_names
    ]
    event_versions = {
        row["event_id"]: [row, row, _random_stored_values(rng)] for row in events[:80]
    }
    snapshots = [
        {"event_count": n, "total_revenue": revenue}
        for n in (0, 5, 9)
        for revenue in (1.1, 7.3, math.nan)
    ]
    metric_strings = [*PRICE_TEXTS, "NaN", "-Infinity", "12.0"]
    tables = [
        (datasets.TOPIC_MESSAGES, generate_topic_rows(rng)),
        (
            datasets.REPLAY_EVENTS,
            [
                {
                    "line_no": 500 - 3 * n,
                    **_random_event(rng, OUT_OF_RANGE_TIMESTAMPS[1]),
                }
                for n in range(200)
            ],
        ),
        (datasets.STORED_EVENTS, events),
        (datasets.STORED_METRICS, totals),
        (
            datasets.EXPECTED_TOTALS,
            [
                (name, 2, rng.choice([39.98, 39.99, 12.5]))
                for name in [*source_names[1:], "never"]
            ],
        ),
        (
            datasets.METRICS_DUMP,
            [
                (
                    rng.choice(SOURCES),
                    rng.choice(metric_strings),
                    rng.choice(metric_strings),
                )
                for _ in range(80)
            ]
            * 2,
        ),
        (
            datasets.WAREHOUSE_EVENTS,
            _generate_exported_rows(
                rng, "event_id", {**event_versions, "left": [events[0]]}
            ),
        ),
        (
            datasets.WAREHOUSE_METRICS,
            _generate_exported_rows(
                rng, "source", dict.fromkeys(source_names, snapshots)
            ),
        ),
        (
            datasets.JOB_LOG_LINES,
            [
                (7 * n, rng.choice("aab"), rng.choice(JOBS), _random_log_line(rng))
                for n in range(500)
            ],
        ),
    ]
    for spec, rows in tables:
        write_table(output_dir, spec, rng.sample(rows, len(rows)))
    return str(output_dir)
