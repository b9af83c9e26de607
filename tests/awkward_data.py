"""Generate a small test dataset made up mostly of edge cases. All values are synthetic."""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

IDS = [-7, 0, 2, 3, 5, 10, 11, 15, 2**40, 2**63 - 1]
LOAD_TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 10, 1, 2),
    datetime(2025, 10, 1, 2, 0, 0, 250),
    datetime(2025, 10, 7, 23, 59, 59),
]

_BASE_TIMESTAMPS = [
    datetime(1899, 12, 31),
    datetime(1900, 1, 1),
    datetime(2024, 1, 16),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 10, 1, 2),
    datetime(2025, 10, 8),
    datetime(2025, 10, 9),
    datetime(2025, 10, 9, 2),
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(minutes=30),
    timedelta(seconds=3600.5),
]
TIME = pa.timestamp("us"), [
    base + offset for base in _BASE_TIMESTAMPS for offset in _TIME_OFFSETS
]
DAY = pa.date32(), [
    date(2024, 2, 29),
    date(2025, 3, 9),
    date(2025, 10, 1),
    date(2025, 10, 8),
]
TEXT = pa.string(), [
    "",
    " ",
    "a~",
    "~b",
    "straße",
    "STRASSE",
    "x-y",
    "x y",
    "x–y",
    'q"\\',
    "🎵",
]
ID = pa.int64(), IDS
SECONDS = pa.int32(), [-30, 0, 150, 151, 299, 300, 2**31 - 1]
FEED_TEXT = (
    pa.string(),
    [
        " +012 ",
        "2147483648",
        "12\n",
        "",
        "٣",
        "0000-01-01",
        "0001-01-01",
        "2025-02-30",
        "2025",
    ]
    + ["2025-03-09T02:30:00.5", "2025-03-09 24:00:00", "2025-03-09 02:30:00Z"],
)

USER = {
    "user_id": ID,
    "user_name": TEXT,
    "country": TEXT,
    "subscription_type": (
        pa.string(),
        ["Free", "Free ", "Premium", "premium", "Family", ""],
    ),
    "start_date": DAY,
    "end_date": (pa.date32(), [*DAY[1], None, None, None]),
    "updated_at": TIME,
}
ARTIST = {
    "artist_id": ID,
    "artist_name": TEXT,
    "genre": TEXT,
    "country": TEXT,
    "updated_at": TIME,
}
TRACK = {
    "track_id": ID,
    "track_name": TEXT,
    "artist_id": ID,
    "album_name": TEXT,
    "duration_sec": SECONDS,
    "release_date": DAY,
    "updated_at": TIME,
}
DATE = {
    "date_key": ID,
    "cal_date": DAY,
    **dict.fromkeys(["cal_day", "cal_month", "cal_year"], (pa.int32(), [1, 12])),
    "weekday": TEXT,
}
PLAY = {
    "stream_id": (pa.int64(), [*IDS, *range(100, 220)]),
    "user_id": ID,
    "track_id": ID,
    "date_key": ID,
    "listen_duration": SECONDS,
    "device_type": (pa.string(), ["Mobile", "mobile", ""]),
    "stream_timestamp": TIME,
}
EDIT = {
    "edit_id": (pa.int64(), list(range(-5, 90))),
    "edit_kind": (pa.string(), ["insert", "update", "update", "UPDATE"]),
    "set_columns": (
        pa.list_(pa.string()),
        [
            [],
            ["country", "country"],
            ["Country", None],
            ["user_id", "end_date"],
            list(USER),
        ],
    ),
    **USER,
}
FEED = {
    **TRACK,
    **dict.fromkeys(["duration_sec", "release_date", "updated_at"], FEED_TEXT),
    "record_label": (pa.string(), ["", *[None] * 9]),
    "liner_notes": (pa.string(), [None]),
}
EVENT = {
    "event_id": (pa.int64(), list(range(60))),
    "ts": TIME,
    "user_id": ID,
    "event_type": TEXT,
}
ORDER = {
    "o_orderkey": (pa.int64(), list(range(90))),
    "o_custkey": (pa.int64(), IDS[:3]),
    "o_orderstatus": TEXT,
    "o_totalprice": (pa.float64(), [0.0, -1.5, 1e300]),
    "o_orderdate": TIME,
    "o_orderpriority": (pa.string(), ["high", "HIGH", ""]),
}

UNIQUE_KEY_TABLES = {
    "dim_user": USER,
    "dim_artist": ARTIST,
    "dim_track": TRACK,
    "dim_date": DATE,
    "fact_stream": PLAY,
    "user_edits": EDIT,
    "events": EVENT,
    "orders": ORDER,
}
ARCHIVES = {
    "bronze_user": ("dim_user", "updated_at"),
    "bronze_artist": ("dim_artist", "updated_at"),
    "bronze_track": ("dim_track", "updated_at"),
    "bronze_date": ("dim_date", "cal_date"),
    "bronze_stream": ("fact_stream", "stream_timestamp"),
}


def write_tables(folder: Path, seed: int, empty: bool = False) -> str:
    """Write all test tables to ``folder`` as Parquet files and return its path."""
    rng = Random(seed)

    def write_parquet(name: str, columns: dict, rows: list[dict]) -> None:
        schema = pa.schema(
            [(column, data_type) for column, (data_type, _) in columns.items()]
        )
        table = pa.Table.from_pylist(
            [] if empty else rng.sample(rows, len(rows)), schema
        )
        pq.write_table(table, folder / f"{name}.parquet")

    tables = {
        name: _generate_unique_rows(rng, columns)
        for name, columns in UNIQUE_KEY_TABLES.items()
    }
    tables["user_edits"] = [edit for edit in tables["user_edits"] if edit["edit_kind"]]
    tables["events"] += _generate_unique_rows(rng, EVENT) * 2
    for name, rows in tables.items():
        write_parquet(name, UNIQUE_KEY_TABLES[name], rows)
    for name, (source, watermark_column) in ARCHIVES.items():
        columns = UNIQUE_KEY_TABLES[source]
        watermarks = columns[watermark_column][1]
        rows = _generate_loads(
            rng, columns, tables[source] + _generate_unique_rows(rng, columns)
        )
        loaded_rows = [
            row
            for row in rows
            if row[watermark_column] in watermarks[: len(watermarks) * 7 // 8]
        ]
        write_parquet(name, columns | {"loaded_at": TIME}, loaded_rows)
    feed = _generate_loads(rng, FEED, _generate_unique_rows(rng, FEED))
    write_parquet("track_feed", FEED | {"loaded_at": TIME}, feed)
    return str(folder)


def _random_value(rng: Random, columns: dict, name: str):
    return None if rng.random() < 0.15 else rng.choice(columns[name][1])


def _generate_unique_rows(rng: Random, columns: dict) -> list[dict]:
    key, *value_columns = columns
    ids = rng.sample(columns[key][1], len(columns[key][1]) * 4 // 5)
    return [
        {key: id_} | {name: _random_value(rng, columns, name) for name in value_columns}
        for id_ in ids
    ]


def _generate_loads(rng: Random, columns: dict, rows: list[dict]) -> list[dict]:
    """Generate three loads where each key is absent, unchanged or updated, and may appear twice."""
    key, *value_columns = columns
    rows_by_key = {row[key]: row for row in reversed(rows)}
    loaded_rows = []
    for loaded_at in sorted(rng.sample(LOAD_TIMES, 3)):
        for id_, row in rows_by_key.items():
            if rng.random() < 0.5:
                name = rng.choice(value_columns)
                rows_by_key[id_] = row | {name: _random_value(rng, columns, name)}
            loaded_rows += [rows_by_key[id_] | {"loaded_at": loaded_at}] * rng.choice(
                [0, 1, 1, 2]
            )
    return loaded_rows
