"""Small edge-case versions of the standard tables with nulls, ties, duplicates, boundary values and hot keys.

All values are synthetic, including the corrupted lines.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from tallystream.queries.tables import SCHEMAS
from tallystream.schemas import build_schema
from tests.support import make_event_line, append_parquet_file

# Two minutes before daylight saving time starts in the test session's time zone.
_BEFORE_DST_CHANGE = datetime(2024, 3, 10, 1, 58)
_CATEGORY_CODES = ["A", "B", "C", "C", "C", "D", "a", "", " A", "Ｃ", None]
_EVENT_TYPES = [
    "purchase",
    "purchase",
    "purchase",
    "refund",
    "view",
    "Purchase",
    "",
    None,
]
_LATENCIES = [
    0,
    0.001,
    0.001,
    0.05,
    -0.2,
    5,
    10,
    -10,
    10.000001,
    60,
    -60,
    60.000001,
    600,
    -600,
    600.000001,
]
_SKEWED_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 58, 500),
    datetime(1970, 1, 1),
    datetime(2100, 1, 1),
]
_LOAD_LEVELS = [
    ("low", 100, 50.0),
    ("high", 10_000, 5_000.0),
    ("unpaced", 0, None),
    ("unused", 5, 1.0),
]
_INVALID_EVENT_LINES = [
    None,
    "",
    " \t\u3000",
    "{oops",
    "[1]",
    "{}",
    '{"timestamp": 5}',
    '{"timestamp": 5, "type": "purchase"}',
]
_PROPS = [
    '{"k": 0}',
    '{"k": 86400000}',
    '{"k": 86400001}',
    '{"k": -1}',
    '{"k": "7"}',
    '{"k": 7.0}',
    "{",
    None,
]
_OTHER_SCHEMAS = {
    "nano_transactions": build_schema(
        user_id=LongType(),
        transaction_amount=DoubleType(),
        event_nanos=LongType(),
        category_code=StringType(),
    ),
    "orders": build_schema(
        o_orderkey=LongType(),
        o_custkey=LongType(),
        o_totalprice=DoubleType(),
        o_orderdate=TimestampNTZType(),
    ),
    "events": build_schema(
        ts=TimestampNTZType(),
        event_type=StringType(),
        value=DoubleType(),
        props=StringType(),
    ),
}


def write_tables(folder: Path, size: int, seed: int = 7) -> str:
    """Write each table with about ``size`` rows, randomly split across two Parquet files."""
    rng = random.Random(seed)
    tables = {
        **_generate_transaction_tables(rng, size),
        **_generate_event_tables(rng, size),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for file_rows in (rows[::2], rows[1::2]):
            append_parquet_file(
                folder / f"{name}.parquet",
                file_rows,
                {**SCHEMAS, **_OTHER_SCHEMAS}[name],
            )
    return str(folder)


def _generate_transaction_tables(
    rng: random.Random, size: int
) -> dict[str, list[tuple]]:
    def generate_transaction() -> tuple:
        user_id = rng.choice([1, 1, 1, 2, 3, None, rng.randrange(4, 60)])
        amount = rng.choice(
            [
                None,
                0.0,
                -1.0,
                -7.5,
                12.5,
                *(round(rng.expovariate(0.02), 2) for _ in range(9)),
            ]
        )
        week_boundary_ts = _BEFORE_DST_CHANGE - timedelta(
            weeks=rng.randrange(4), microseconds=rng.choice([0, 0, 1])
        )
        random_ts = _BEFORE_DST_CHANGE + timedelta(
            minutes=rng.choice([30, -rng.randrange(80_000)])
        )
        timestamps = [None, week_boundary_ts, *[random_ts] * 6] * 4 + [
            rng.choice(_SKEWED_TIMESTAMPS)
        ]
        return user_id, amount, rng.choice(timestamps), rng.choice(_CATEGORY_CODES)

    history = [generate_transaction() for _ in range(size)]
    history += history[: size // 20] + [(1, 12.5, _BEFORE_DST_CHANGE, "C")] * (
        size // 8
    )
    history += [
        (99, 0.1, _BEFORE_DST_CHANGE - timedelta(hours=hour), "B")
        for hour in range(size // 12)
    ]
    nanos = [None, 0, -1, 1_999, -1_000, 1_710_037_800_123_456_789]
    return {
        "user_transactions": history,
        "new_transactions": [
            (*generate_transaction(), rng.choice([0, 2, 5])) for _ in range(size // 3)
        ],
        "nano_transactions": [
            (user_id, amount, rng.choice(nanos), code)
            for user_id, amount, _, code in history
        ],
        "transaction_reviews": [
            (n, *generate_transaction(), rng.choice([True, False, None]))
            for n in range(size // 3)
        ],
        "orders": [(n, *generate_transaction()[:3]) for n in range(size)],
    }


def _generate_event_tables(rng: random.Random, size: int) -> dict[str, list[tuple]]:
    def generate_timestamp() -> datetime:
        seconds = rng.choice(
            [rng.randrange(0, 240, 5), rng.randrange(240), rng.uniform(0, 240)]
        )
        return _BEFORE_DST_CHANGE + timedelta(
            seconds=seconds + rng.choice([0] * 9 + [90_000])
        )

    def generate_connection_id() -> int:
        return rng.choice([1, 1, 1, 2, 3, rng.randrange(4, 12), 500])

    sent, received = [], []
    for send_id in range(size):
        connection_id, arrival_ts = generate_connection_id(), generate_timestamp()
        event_ts = arrival_ts - timedelta(
            seconds=rng.choice([*_LATENCIES, *(rng.expovariate(20) for _ in range(30))])
        )
        event_ts = rng.choice(_SKEWED_TIMESTAMPS) if rng.random() < 0.03 else event_ts
        amount = rng.choice([None, *(round(rng.uniform(5, 500), 2) for _ in range(9))])
        event = (
            rng.choice([None, 1, 2, rng.randrange(3, 99)]),
            event_ts,
            amount,
            rng.choice(_EVENT_TYPES),
        )
        sent += [
            (send_id, connection_id, *event, rng.choice([True, False, None]))
        ] * rng.choice([0, 1, 1, 1, 2])
        received += [(connection_id, arrival_ts, *event)] * rng.choice(
            [0, *[1] * 8, 2, size // 10 if send_id < 20 else 1]
        )
        if rng.random() < 0.15:
            retry_ts = arrival_ts + timedelta(seconds=rng.choice([0, 3, 200]))
            received.append(
                (
                    generate_connection_id(),
                    retry_ts,
                    event[0],
                    rng.choice([event_ts, event_ts, None]),
                    1.25,
                    "purchase",
                )
            )
    rng.shuffle(received)

    def generate_line(
        event_id: int | None,
        event_ts: datetime | None,
        amount: float | None,
        event_type: str | None,
    ) -> str | None:
        is_well_formed = event_ts is not None and rng.random() < 0.95
        return (
            make_event_line(event_id, event_ts, amount, event_type)
            if is_well_formed
            else rng.choice(_INVALID_EVENT_LINES)
        )

    def generate_connection_row(connection_id: int) -> tuple:
        previous_id = {1: None, 2: 999, 3: 3, 4: 5, 5: 4, 6: 5, 7: 1, 8: 1}.get(
            connection_id, connection_id - 1
        )
        load_level = rng.choice(["low", "low", "high", "unpaced", "Low", None])
        reason = rng.choice(["crash", "crash", "Crash", "interrupt", None])
        return (
            connection_id,
            previous_id,
            load_level,
            rng.choice([None, _BEFORE_DST_CHANGE, generate_timestamp()]),
            reason,
        )

    def generate_props() -> str | None:
        return rng.choice(
            [
                rng.choice(_PROPS),
                f'{{"k": {rng.randrange(99)}}}',
                '{"a": {"k": 1}, "k": 3}',
            ]
        )

    return {
        "sent_events": sent,
        "received_events": [(i, *row) for i, row in enumerate(received)],
        "event_lines": [
            (i, *row[:2], generate_line(*row[2:])) for i, row in enumerate(received)
        ],
        "stream_connections": [
            generate_connection_row(i) for i in range(1, size // 10)
        ],
        "load_levels": list(_LOAD_LEVELS) if size else [],
        "events": [
            (event_ts, event_type, amount, generate_props())
            for *_, event_ts, amount, event_type in received
        ],
    }
