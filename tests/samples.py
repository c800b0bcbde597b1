"""Builders for small test datasets. All names, records and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from playmart.jobs.etl import DEFAULT_LOG_PATHS
from playmart.operators.literals import create_literal_df
from playmart.schema import STAGING_EVENTS, STAGING_SONGS, Table
from playmart.sources.dataset import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(18,5)": pa.decimal128(18, 5),
    "decimal(18,0)": pa.decimal128(18, 0),
    "decimal(9,5)": pa.decimal128(9, 5),
}


def millis(timestamp: str) -> int:
    """Convert an ISO-formatted UTC timestamp to epoch milliseconds."""
    return (datetime.fromisoformat(timestamp) - datetime(1970, 1, 1)) // timedelta(
        milliseconds=1
    )


SATURDAY = millis("2024-12-28")


def make_play(**overrides) -> dict:
    """Build a song play event that matches :func:`record` by default."""
    song = {"artist": "Ann", "song": "Alpha", "length": Decimal(200)}
    return {
        "page": "NextSong",
        "ts": SATURDAY,
        "userid": 1,
        "sessionid": 1,
        "level": "free",
        **song,
        **overrides,
    }


def record(**overrides) -> dict:
    """Build a song catalog row."""
    song = {"song_id": "S1", "title": "Alpha", "duration": Decimal(200), "year": 2001}
    return {"artist_id": "A1", "artist_name": "Ann", **song, **overrides}


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return create_literal_df(
        spark, [[row.get(name) for name in table.columns] for row in rows], table.ddl
    )


def log(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Build a staging events DataFrame, defaulting each event ID to the row's index."""
    return make_df(spark, STAGING_EVENTS, with_event_ids(rows))


def catalog(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return make_df(spark, STAGING_SONGS, rows)


def with_event_ids(rows: Iterable[Mapping]) -> list[dict]:
    return [{"event_id": event_id, **row} for event_id, row in enumerate(rows)]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    columns = (
        column.replace("`", "").split(" ") for column in TABLE_SCHEMAS[name].split(", ")
    )
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset with the default JSONPath mapping. Other omitted tables are written empty."""
    paths = [
        {"column_no": position, "json_path": path}
        for position, path in enumerate(DEFAULT_LOG_PATHS.values(), 1)
    ]
    for name in TABLE_SCHEMAS:
        write_table(
            folder / f"{name}.parquet",
            name,
            {"log_paths": paths, **tables}.get(name, []),
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, Iterable[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def make_archive_rows(files: Mapping[str, Iterable[str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def log_line(row: Mapping) -> str:
    """Serialize an event as a JSON line using the source service's field names."""
    return song_line(
        {
            DEFAULT_LOG_PATHS[name][2:]: value
            for name, value in row.items()
            if name != "event_id"
        }
    )


def song_line(row: Mapping) -> str:
    return json.dumps(row, default=float)


def make_edge_case_tables(seed: int, num_events: int = 700) -> dict[str, list[dict]]:
    """Generate low-cardinality tables that cover ties, duplicates, nulls and boundary values."""
    rng = random.Random(seed)
    songs = [_edge_case_record(rng) for _ in range(60)]
    songs += [
        {**rng.choice(songs), "song_id": f"S{rng.randrange(30)}"} for _ in range(8)
    ] + songs[:5]
    rng.shuffle(songs)
    events = [_edge_case_event(rng, rng.choice(songs)) for _ in range(num_events)]
    events += rng.choices(events, k=num_events // 10)
    rng.shuffle(events)
    event_ids = rng.sample(range(-(10**6), 10**15), len(events))
    events = [
        {"event_id": event_id, **event}
        for event_id, event in zip(event_ids, events, strict=True)
    ]

    valid_log_lines = [
        log_line(row) for row in events[:150] if None not in (row["userid"], row["ts"])
    ]
    required_columns = ("title", "artist_id", "duration")
    valid_song_lines = [
        song_line(row) for row in songs if None not in map(row.get, required_columns)
    ]
    # Staged rows may exceed the string length limits, which only some jobs enforce.
    oversized_songs = [
        record(song_id="S98", title="t" * 501),
        record(artist_id="A98", artist_location="l" * 501),
    ]
    songs = [
        *oversized_songs,
        *songs,
        record(song_id="S99", title="t" * 501),
        record(artist_name="n" * 501),
        record(),
    ]
    events = [
        {"event_id": 7, **make_play(level="premium")},
        *events,
        {"event_id": 8, **make_play(gender="FX", level="trial")},
    ]
    bad_lines = [
        "",
        "  ",
        "upload failed",
        "[1, 2]",
        '{"ts": 1}{"ts": 2}',
        '{"page": "Ho',
        "null",
    ]
    return {
        "activity_log": events[100:],
        "activity_delta": events[:130]
        + [{"event_id": -(10**7), **make_play(userid=77)}],
        "song_catalog": songs[15:],
        "catalog_delta": songs[:25],
        "log_lines": make_archive_rows(
            {
                "log_data/a b/1+1%.json": valid_log_lines[:60] + [" "],
                "2.json": valid_log_lines[50:],
            }
        ),
        "song_lines": make_archive_rows(
            {
                "song_data/_x/.é:1.gz": valid_song_lines[:9],
                "k=v/[2]": valid_song_lines[9:],
            }
        ),
        "salvaged_lines": make_archive_rows(
            {
                "2.json": [log_line(row) for row in events[150:200]],
                "log_data/_blank 100%.json": ["", " "],
                "log_data/cut.json": [
                    *bad_lines,
                    log_line(make_play(level="premium", status=1.5)),
                    log_line(make_play(ts="noon")),
                ],
                "song_data/A/sound.json": [song_line(row) for row in songs[:30]],
                "song_data/A/cut.json": [
                    *bad_lines,
                    song_line(record(title="x" * 501)),
                    song_line(record(year=2**31)),
                ],
            }
        ),
    }


def _with_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.05 else value for name, value in row.items()}


def _edge_case_record(rng: random.Random) -> dict:
    row = {
        "num_songs": 1,
        "artist_id": rng.choice(
            [f"A{i}" for i in range(12)] + ["", "a1", "\U0001f600", "Ａ"]
        ),
        "artist_latitude": rng.choice(
            [None, Decimal("-0.5"), Decimal("0.5"), Decimal("59.99999")]
        ),
        "artist_longitude": rng.choice(
            [Decimal("-1"), Decimal("10.75"), Decimal("999.1")]
        ),
        "artist_location": rng.choice(["", "Oslo", "oslo"]),
        "artist_name": rng.choice(
            ["Ann", "ANN ", "Dié", "", " ", *(f"Band {i}" for i in range(40))]
        ),
        "song_id": f"S{rng.randrange(30)}",
        "title": rng.choice(
            ["Alpha", "alpha", "B'ta \\", "", "\U0001f3b5", "Ａ", *"CDEFGHIJK"]
        ),
        "duration": rng.choice(
            [
                Decimal(200),
                Decimal("200.00001"),
                Decimal(201),
                Decimal("0.0005"),
                Decimal(3600),
            ]
        ),
        "year": rng.choice([0, -5, 7, 1999, 2000, 2009]),
    }
    return _with_nulls(rng, row)


def _edge_case_event(rng: random.Random, song: dict) -> dict:
    artist = song["artist_name"]
    length = song["duration"]
    if artist and rng.random() < 0.15:
        artist = rng.choice(
            [artist.upper(), f" {artist} ", artist.replace("é", "é"), "Nobody"]
        )
    if length and rng.random() < 0.2:
        length += rng.choice(
            [
                Decimal("0.00001"),
                Decimal("0.5"),
                Decimal(-1),
                Decimal("1.00001"),
                Decimal(-200),
            ]
        )
    day_offset = rng.choice(
        [-56, -55, -33, -28, -27, -7, -6, -1, 0, 0, 0, 1, 2, 3, 4, 9, 17, 25, 71]
    )
    time_of_day_ms = rng.choice([0, 2 * HOUR_MS, 10 * HOUR_MS]) + rng.choice(
        [0, 30 * MINUTE_MS, 100_000]
    )
    row = {
        "artist": artist,
        "auth": "Logged In",
        "firstname": rng.choice(["Kim", "Kim", ""]),
        "gender": rng.choice("FMX"),
        "iteminsession": rng.choice([-1, 0, 1, 2, 5, 2**31 - 1]),
        "lastname": "Lee",
        "length": length,
        "level": rng.choice(["free", "free", "free", "free", "paid", "Paid", ""]),
        "location": rng.choice(["", "Here, There", "here, there"]),
        "method": "PUT",
        "page": rng.choice(
            ["NextSong"] * 12 + ["Home", "Plans", "nextsong", "NextSong "]
        ),
        "registration": Decimal(1_700_000_000_000),
        "sessionid": rng.choice([0, 1, 2**40]),
        "song": song["title"] if rng.random() < 0.95 else "Unlisted",
        "status": rng.choice([200, 399, 400]),
        "ts": SATURDAY
        + day_offset * DAY_MS
        + time_of_day_ms
        + rng.choice([-1, 0, 0, 1, 999]),
        "useragent": rng.choice(
            ["App/1 ( Sys 9 ; phone)", '"App (Sys) (b)"', "App", "App ( ;", "App (open"]
        ),
        "userid": rng.choice([417] * 8 + [-3, 0, 2**62, *range(1, 14)]),
    }
    return _with_nulls(rng, row)
