"""Synthetic test data and helpers. Malformed and implausible rows are intentional."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tagtide.sources import tables

START_TIME = datetime(2024, 3, 10, 2, 0)

TABLE_NAMES = (
    "statuses",
    "archived_statuses",
    "feed_messages",
    "connection_messages",
    "deletion_notices",
    "account_labels",
    "track_keywords",
)

_ARROW_TYPES = {
    "bigint": "int64",
    "timestamp_ntz": "timestamp[us]",
    "string": "string",
    "boolean": "bool",
}


class Status(NamedTuple):
    status_id: int
    created_at: datetime | None
    received_at: datetime
    screen_name: str | None
    text: str | None


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def tags_in(text: str | None) -> list[str]:
    return [token for token in (text or "").split(" ") if token.startswith("#")]


def make_statuses(*entries: tuple[float, str | None, str | None]) -> list[Status]:
    """Build statuses from (offset_seconds, screen_name, text), with IDs from 1 and no delivery lag."""
    return [
        Status(
            status_id,
            timestamp_at(offset_seconds),
            timestamp_at(offset_seconds),
            screen_name,
            text,
        )
        for status_id, (offset_seconds, screen_name, text) in enumerate(entries, 1)
    ]


def _to_arrow_table(rows: list[tuple], table_name: str) -> pa.Table:
    fields = map(str.split, getattr(tables, table_name.upper()).split(","))
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, rows: list[tuple], table_name: str = "statuses"
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(rows, table_name), getattr(tables, table_name.upper())
    )


def write_parquet_file(
    path: Path, rows: list[tuple], table_name: str = "statuses"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, table_name), path)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write one Parquet file per table to ``folder``. Omitted tables are written empty."""
    for table_name in TABLE_NAMES:
        write_parquet_file(
            folder / f"{table_name}.parquet", rows.get(table_name, []), table_name
        )
    return str(folder)


def read_statuses(data_dir: str) -> list[Status]:
    return [
        Status(**row)
        for row in pq.read_table(f"{data_dir}/statuses.parquet").to_pylist()
    ]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


_TEXT_FRAGMENTS = [
    *["#hot"] * 8,
    *["#a", "#b", "#c #d #e", "Quelzorn", "QUELZORN", "word"] * 2,
    *[
        "#A",
        "#a,",
        "#",
        "##a",
        "x#y",
        "＃wide",
        "#a\n#b",
        "#t\tu",
        "#no\xa0break",
        "",
        "100%",
        "a.c",
        "abc",
    ],
    *["#VoteX", "#votex", "#VoteY!"],
    *["#café", "#cafe\N{COMBINING ACUTE ACCENT}", "#ЖУК", "#жук", "#～", "#\U0001f525"],
]
_ACCOUNTS = [
    *["busy"] * 5,
    "Busy",
    "ann",
    "bo",
    "cy",
    "spammer",
    "",
    "～",
    "\U0001f525",
    None,
]
_NOTICE_DELAYS = [-600.000001, -600, -3, 45, 600, 600.000001]
_FOLDERS = [
    *["capture-1710036000000", "capture-1710036600000", "capture-b-1710036000000"] * 3,
    *["capture-", "capture-007", "capture-12345678901234", "capture-a:b/c=%20 d"],
    *["Capture-1", "capture_old-1"],
    *["trial", ""],
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small tables with ties, boundary values, duplicates, nulls, hot keys and extreme timestamps."""
    rng = random.Random(seed)

    def make_text(fragments: list[str]) -> str | None:
        return (
            None
            if rng.random() < 0.05
            else " ".join(rng.choices(fragments, k=rng.randrange(7)))
        )

    statuses, elapsed_seconds = [], 0.0
    for i in range(400):
        step_weights = {0: 25, 0.000001: 3, 0.25: 20, 1: 30, 2: 10}
        step_weights |= {29.999999: 1, 30: 2, 60: 2, 60.000001: 1, 600: 1, 1500: 1}
        elapsed_seconds += rng.choices(list(step_weights), list(step_weights.values()))[
            0
        ]
        elapsed_seconds = (
            elapsed_seconds if rng.random() < 0.8 else -(-elapsed_seconds // 2) * 2
        )
        lag = rng.choice([0, 0, 0, 0.5, 1, 2, 4, 10, 31, 32, 700, 4000, -5, None])
        status_id = rng.choice([i, i, i, 2**62 + i, -i, 1])
        created_at = None if lag is None else timestamp_at(elapsed_seconds - lag)
        row = Status(
            status_id,
            created_at,
            timestamp_at(elapsed_seconds),
            rng.choice(_ACCOUNTS),
            make_text(_TEXT_FRAGMENTS),
        )
        row = next(
            (
                existing
                for existing in statuses
                if existing[0] == row[0] and existing[2] == row[2]
            ),
            row,
        )
        statuses += [row] * rng.choice([1, 1, 1, 1, 2])
    statuses += [
        Status(
            900,
            datetime(1969, 12, 31, 23, 59, 59, 500000),
            timestamp_at(5),
            "ann",
            "#old #hot",
        ),
        Status(
            901,
            datetime(2200, 1, 1),
            timestamp_at(elapsed_seconds - 1),
            "bo",
            "#future #hot",
        ),
        Status(906, datetime(1901, 2, 3, 4, 5, 6), timestamp_at(6), "cy", "#ancient"),
        Status(907, datetime(9000, 1, 1), timestamp_at(6), "cy", "#remote"),
        Status(903, timestamp_at(7), timestamp_at(7), "ann", "RT @bo: #hot #a #a"),
        Status(904, timestamp_at(8), timestamp_at(8), None, "RT @Bo: #hot RT @cy: #b"),
        Status(905, timestamp_at(8), timestamp_at(8), "cy", "no repost\nRT @bo: #c"),
        Status(
            902,
            timestamp_at(9),
            timestamp_at(9),
            "cy",
            " ".join(f"#many{index}" for index in range(140)) + " #hot",
        ),
    ]

    archived = [
        (
            rng.randrange(300, 500),
            rng.choice(_FOLDERS),
            rng.choice(
                [
                    None,
                    datetime(1969, 12, 31, 23, 59, 59, 1),
                    *[timestamp_at(rng.randrange(90) ** 4 / 4)] * 8,
                ]
            ),
            rng.choice(_ACCOUNTS),
            make_text(_TEXT_FRAGMENTS[:24]),
        )
        for _ in range(300)
    ]
    notices = [
        (row.status_id, row.received_at + timedelta(seconds=rng.choice(_NOTICE_DELAYS)))
        for row in rng.choices(statuses, k=150)
    ]

    def make_payload(row: Status) -> str | None:
        utc_offset = row.created_at and rng.choice(["+0000", "-0530"])
        created_at_str = row.created_at and row.created_at.strftime(
            f"%a %b %d %H:%M:%S {utc_offset} %Y"
        )
        user = {"screen_name": row.screen_name}
        message = {
            "created_at": created_at_str,
            "id": row.status_id,
            "text": row.text,
            "user": user,
        }
        valid_json = json.dumps(message, ensure_ascii=rng.random() < 0.5)
        non_status_payloads = [
            None,
            " \r\n",
            valid_json[:-9],
            f"{valid_json} x",
            f"[{valid_json}]",
            '{"limit":{"track":7}}',
        ]
        mutated_payloads = [
            json.dumps(message | override)
            for override in ({"delete": None}, {"id": 2**63}, {"text": 5})
        ]
        return rng.choice([*[valid_json] * 20, *non_status_payloads, *mutated_payloads])

    def make_limit_notice() -> str:
        return json.dumps(
            {
                "limit": rng.choice(
                    [{"track": rng.choice([*range(-1, 30), 2**63, 1.5, "7"])}, 7]
                )
            }
        )

    repost_cases = [
        Status(908, timestamp_at(6), timestamp_at(6), "bo", "#hot #a #a"),
        Status(909, None, timestamp_at(9), None, "RT @bo: #h…"),
    ]
    return {
        "statuses": statuses + repost_cases,
        "archived_statuses": archived + archived[:20],
        "feed_messages": [
            (index * 3, row.received_at, make_payload(row))
            for index, row in enumerate(statuses)
        ],
        "connection_messages": [
            (
                index,
                index % 7,
                row.received_at,
                rng.choice([make_payload(row), make_limit_notice()]),
            )
            for index, row in enumerate(statuses)
        ],
        "deletion_notices": notices + notices[:10],
        "account_labels": [
            ("spammer", True),
            ("", True),
            ("ann", False),
            ("absent", True),
        ],
        "track_keywords": [
            *[("show", keyword) for keyword in ("quelZORN", "#Vote", "#vote", None)],
            *[
                ("signs", keyword)
                for keyword in ("100%", "a.c", "\\", " word ", "ЖУК", "\n")
            ],
            *[
                ("everything", None),
                ("everything", ""),
                ("nothing", "no such phrase"),
                ("nothing", ""),
            ],
        ],
    }
