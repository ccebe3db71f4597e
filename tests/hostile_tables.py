"""Edge-case input tables that respect only the lake's key constraints. All data, valid or corrupt, is synthetic.

A third of each table shares one hot key, timestamps are coarse-grained so that ties and exact window
boundaries are common, and every nullable column includes nulls, NaNs and unusual strings.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from fraudlake.sources.tables import SCHEMAS, table_path
from tests.support import make_arrow_table, make_event

# 30 minutes before midnight on the night DST starts in the test session's time zone.
BASE_TIME = datetime(2026, 3, 7, 23, 30)

MODEL_VERSIONS = [
    (
        "v1",
        "fraud_model",
        BASE_TIME + timedelta(minutes=5),
        ["device_risk_score", "amount"],
        [1.75, 0.0078125],
        -2.0,
    ),
    (
        "v2",
        "fraud_model",
        BASE_TIME + timedelta(hours=1),
        ["velocity_10min", "is_high_value"],
        [0.5, 2.0],
        -1.0,
    ),
    (
        "v10",
        "fraud_model",
        BASE_TIME + timedelta(hours=1),
        ["country_risk_flag"],
        [3.0],
        -1.0,
    ),
    ("v3", "fraud_model", BASE_TIME + timedelta(hours=2), ["amount"], [math.nan], 0.0),
    (
        "v4",
        "fraud_model",
        BASE_TIME + timedelta(hours=2),
        ["amount", "age"],
        [1.0, 1.0],
        0.0,
    ),
    ("v5", "fraud_model", BASE_TIME + timedelta(hours=2), ["amount"], [1.0, 1.0], 0.0),
    (
        "v6",
        "fraud_model",
        BASE_TIME + timedelta(hours=2),
        ["amount", None],
        [1.0, None],
        0.0,
    ),
    ("v7", "fraud_model", BASE_TIME + timedelta(hours=3), [], [], 2.0),
]

_EDGE_CASE_VALUES = {
    "event_id": [None, "", " e1", "E1", "é", "a/b"],
    "user_id": [None, "", "HOT", "hot ", "￿", "😀"],
    "amount": [None, 0.0, -0.0, -5.0, math.nan, math.inf, -math.inf, 299.99, 1e9],
    "device_type": [None, "", "desktop", "WEB", " web ", 'we"b,\n'],
    "country": [
        None,
        "",
        "U",
        "NA",
        "India",
        " Germany",
        "Nigeria",
        "Russia",
        "🇩🇪",
        "usa",
    ],
}
_EDGE_CASE_JSON_VALUES = [..., None, True, 7, "7", "-12.5", "1e3", [1], {"amount": 1}]
_TIMESTAMP_STRINGS = [
    "2026-03-08T02:30:00",
    "2026-03-08 23:59:59.999999Z",
    "2026-03-08T00:10:00.5+05:30",
    "2026-03-07T23:50:00-01:00",
    "2024-02-29",
    "1969-12-31T23:59:59",
    "2026-02-29",
    "2026-03-08T24:00:00",
    "2026-03-08T10:00",
    "2026-03-08T10:00:00.1234567",
    "2026-03-08T10:00:00+25:00",
    " 2026-03-08",
    "2026-03-08\n",
    "yesterday",
    None,
]


def build(seed: int = 7, num_cases: int = 300) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = _DataGenerator(seed)
    bronze_rows = _generate_bronze_objects(rng)
    object_keys = [row["object_key"] for row in bronze_rows]
    return {
        "card_events": _generate_card_events(rng),
        "topic_messages": _generate_topic_messages(rng),
        "bronze_objects": bronze_rows,
        "processed_files": [
            (key,) for key in [*object_keys[::5], *["bronze/enriched/gone.json"] * 30]
        ],
        "silver_events": _generate_silver_events(rng),
        "score_requests": _generate_score_requests(rng),
        "labelled_events": _generate_labelled_events(rng, num_cases),
        "metric_samples": _generate_metric_samples(rng),
        "offset_snapshots": _generate_offset_snapshots(rng),
        "model_versions": MODEL_VERSIONS,
        "risk_lookups": _generate_risk_lookups(rng),
        "ingest_traces": _generate_ingest_traces(rng),
    }


def write(output_dir: Path, tables: dict[str, list]) -> str:
    """Write the tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


class _DataGenerator(random.Random):
    def one_in(self, n: int) -> bool:
        return self.randrange(n) == 0

    def time(self, within_minutes: int) -> datetime:
        jitter = self.choice([0, 0, 0, 0, 1, -1])
        return BASE_TIME + timedelta(
            minutes=self.randrange(within_minutes), microseconds=jitter
        )

    def payment(self) -> dict:
        fields = {
            "event_id": "hot" if self.one_in(3) else f"e{self.randrange(150)}",
            "user_id": "hot" if self.one_in(2) else f"u{self.randrange(12)}",
            "amount": self.choice(
                [500.0, 500.0, 500.0, 300.0, 100.0, self.randrange(1, 2000) / 4]
            ),
            "device_type": self.choice(["mobile", "web", "tablet"]),
            "country": self.choice(["USA", "USA", "IN", "DEU"]),
        }
        return {
            name: self.choice(_EDGE_CASE_VALUES[name]) if self.one_in(14) else value
            for name, value in fields.items()
        }

    def time_of(self, payment: dict) -> datetime:
        """Generate a timestamp: most hot-user payments fall in one burst, and the rest are spread over hours."""
        return self.time(
            15 if payment["user_id"] == "hot" and not self.one_in(5) else 240
        )

    def json_text(self, record: dict) -> str:
        if self.one_in(5):
            record = {
                **record,
                self.choice([*record, "Amount", "note"]): self.choice(
                    _EDGE_CASE_JSON_VALUES
                ),
            }
        text = json.dumps(
            make_event(**record),
            ensure_ascii=self.one_in(2),
            indent=1 if self.one_in(9) else None,
        )
        malformed = [
            text[:-1],
            text + text,
            f"{text} x",
            f'{text[:-1]}, "amount": 1}}',
            f"[{text}]",
            "",
            " ",
            "null",
        ]
        return self.choice(malformed) if self.one_in(9) else text

    def with_copies(self, rows: list) -> list:
        """Add duplicates and shuffle. Some rows are duplicated once, and one makes up about a quarter of the result."""
        rows = [
            *rows,
            *self.sample(rows, len(rows) // 10),
            *[rows[len(rows) // 2]] * (len(rows) // 3),
        ]
        return self.sample(rows, len(rows))


def _generate_card_events(rng: _DataGenerator) -> list[dict]:
    rows = []
    for ingest_id in rng.sample(range(10_000), 400):
        payment = rng.payment()
        sent_at = rng.time_of(payment)
        delay = timedelta(
            minutes=rng.choice(
                [0, 0, 0, 0, 1, 2, 3, 10, 11, 53, 57, 60, 61, -1, -64, -70, 1500]
            )
        )
        timestamps = {
            "event_ts": None if rng.one_in(30) else sent_at,
            "received_at": sent_at + delay,
        }
        rows.append({"ingest_id": ingest_id, **payment, **timestamps})
    return rows


def _generate_topic_messages(rng: _DataGenerator) -> list[tuple]:
    rows = []
    for offset in range(2**31 - 150, 2**31 + 150):
        payment = rng.payment()
        payload = (
            rng.choice([None, b"\xff\xfe{}"])
            if rng.one_in(30)
            else rng.json_text(payment).encode()
        )
        rows.append(
            (
                rng.randrange(3),
                offset,
                payment["user_id"],
                payload,
                rng.time_of(payment),
            )
        )
    return rows


def _generate_bronze_objects(rng: _DataGenerator) -> list[dict]:
    partitions = ["year=2026/month=03/day=07/", "year=2026/month=03/day=08/"]
    malformed_partitions = [
        "year=2026/month=02/day=30/",
        "year=2026/month=3/day=7/",
        "",
    ]
    rows = []
    for _ in range(260):
        payment = rng.payment()
        score = rng.choice([0.1, 0.5, 0.8, 0.9])
        risk_fields = {
            "risk_score": score,
            "risk_label": "LOW",
            "is_high_value": rng.one_in(2),
        }
        body = rng.json_text(
            {
                **payment,
                **(
                    risk_fields
                    if rng.one_in(3)
                    else {"fraud_score": score, "velocity": 1}
                ),
            }
        )
        suffix = rng.choice([".JSON", ".json.tmp"]) if rng.one_in(20) else ".json"
        path = f"{rng.choice(malformed_partitions if rng.one_in(15) else partitions)}{payment['event_id']}{suffix}"
        for lane in rng.choice(
            [
                *[["enriched"]] * 5,
                ["enriched", "fraud_alerts"],
                ["fraud_alerts"],
                ["dlq", "old"],
            ]
        ):
            key = f"bronze/{lane}/{path}"
            rows.append(
                {
                    "object_key": key,
                    "written_at": rng.time(60),
                    "body": None if rng.one_in(15) else body,
                }
            )
    return [
        {**row, "version_id": version_id}
        for row, version_id in zip(rows, rng.sample(range(9_999), len(rows)))
    ]


def _generate_silver_events(rng: _DataGenerator) -> list[dict]:
    rows = [
        {
            **rng.payment(),
            "event_time": rng.choice(_TIMESTAMP_STRINGS),
            "risk_score": (
                rng.choice([None, math.nan])
                if rng.one_in(25)
                else rng.randrange(11) / 10
            ),
            "is_high_value": rng.choice([True, False, False, None]),
            "loaded_at": BASE_TIME
            + timedelta(hours=rng.choice([0, 0, 1, 3, 24, 27, 100, 330, 331, 354])),
        }
        for _ in range(250)
    ]
    return rng.with_copies([*rows, {"country": "no measures", "loaded_at": BASE_TIME}])


def _generate_score_requests(rng: _DataGenerator) -> list[dict]:
    rows = []
    for request_id in range(200):
        payment = rng.payment()
        reported_velocity = rng.choice([None, 0, 1, 5, 6, -1, 9999])
        rows.append(
            {
                **payment,
                "request_id": request_id,
                "velocity_10min": reported_velocity,
                "requested_at": rng.time_of(payment),
            }
        )
    return rng.with_copies(rows)


def _generate_labelled_events(rng: _DataGenerator, num_cases: int) -> list[dict]:
    """Generate events whose fraud label is determined by velocity, with 2.5% label noise."""
    rows = []
    for case_id in range(num_cases):
        velocity = rng.choice([None, 0, 0, 1, 1, 5, 6, 20])
        is_fraud = None if rng.one_in(15) else (velocity in (6, 20)) != rng.one_in(40)
        case = {
            "case_id": case_id,
            "velocity_10min": velocity,
            "occurred_at": rng.time(30_000),
            "is_fraud": is_fraud,
        }
        rows.append({**rng.payment(), **case})
    return rows


def _generate_metric_samples(rng: _DataGenerator) -> list[tuple]:
    rows = []
    series = [
        ("events_processed_total", "success"),
        ("events_failed_total", "unknown"),
        ("consumer_lag", ""),
    ]
    for consumer, num_scrapes in (("hot", 200), ("Hot", 40), ("", 1)):
        for metric, label in series:
            scraped_at = BASE_TIME + timedelta(hours=2)
            count = 0.0
            lag = 20_000.0
            for _ in range(num_scrapes):
                scraped_at += timedelta(
                    seconds=rng.choice(
                        [300, 330, 600] if rng.one_in(20) else [10, 30, 30, 45.5]
                    )
                )
                count = float(rng.randrange(9)) + (0 if rng.one_in(15) else count)
                lag = (
                    rng.choice([0.0, 10_000.0, 10_001.0, 50_000.0])
                    if rng.one_in(10)
                    else lag
                )
                value = lag if metric == "consumer_lag" else count
                invalid_value = rng.choice([None, math.nan, math.inf])
                rows.append(
                    (
                        consumer,
                        metric,
                        label,
                        scraped_at,
                        invalid_value if rng.one_in(20) else value,
                    )
                )
    return rng.with_copies(rows)


def _generate_offset_snapshots(rng: _DataGenerator) -> list[tuple]:
    rows = []
    for group, partition, num_polls in (
        ("hot", 0, 200),
        ("hot", 1, 50),
        ("hot ", 0, 50),
    ):
        committed, lag = 0, 20_000
        for minute in range(num_polls):
            committed = (
                max(0, committed + rng.choice([2**31, 500, -100]))
                if rng.one_in(6)
                else committed
            )
            lag = rng.choice([-5, 0, 10_000, 10_001, 90_000]) if rng.one_in(8) else lag
            offsets = [
                None if rng.one_in(20) else offset
                for offset in (committed, committed + lag)
            ]
            if not rng.one_in(10):
                rows.append(
                    (group, partition, BASE_TIME + timedelta(minutes=minute), *offsets)
                )
    return rng.with_copies(rows)


def _generate_risk_lookups(rng: _DataGenerator) -> list[tuple]:
    return [
        (
            rng.choice(["device_type", "country", "channel"]),
            rng.choice(["web", "mobile", "USA", "IN", "", None]),
            rng.choice([0.1, 0.4, 0.9, None, math.nan, math.inf]),
            BASE_TIME + timedelta(days=rng.randrange(2)),
        )
        for _ in range(80)
    ]


def _generate_ingest_traces(rng: _DataGenerator) -> list[dict]:
    def generate_upload_attempt() -> dict | None:
        lane = rng.choice(["enriched", "enriched", "dlq", "", None])
        error = rng.choice([None, None, "Timeout", ""])
        return (
            None
            if rng.one_in(12)
            else {"lane": lane, "started_at": rng.time(90), "error_type": error}
        )

    rows = [
        {
            "trace_id": trace_id,
            "consumer_name": "hot",
            "outcome": rng.choice(["success", "success", "unknown", None]),
            "received_at": rng.time(90),
            "uploads": (
                None
                if rng.one_in(12)
                else [generate_upload_attempt() for _ in range(rng.randrange(6))]
            ),
        }
        for trace_id in range(200)
    ]
    return rng.with_copies(rows)
