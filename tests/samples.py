"""Builders for small test inputs. All users, songs and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.sources.dataset import DATED_CATALOG_SCHEMA, DATED_EVENTS_SCHEMA
from playmart.tables import TableSpec

NAN = float("nan")
NOON = datetime(2025, 1, 6, 12)

LOG_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page"
    " registration sessionId song status ts userAgent userId"
).split()
LOG_PATHS = [f"$['{key}']" for key in LOG_KEYS]

Files = Mapping[str, Sequence[str]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def timestamp_at_minute(offset_minutes: float) -> datetime:
    return NOON + timedelta(minutes=offset_minutes)


def event(**changes: object) -> dict:
    """Build a staging event row. By default, user 1 plays Ada's song Alpha."""
    return {
        "artist": "Ada",
        "auth": "Logged In",
        "firstname": "Kim",
        "gender": "F",
        "iteminsession": 0,
        "lastname": "Lee",
        "length": 200.5,
        "level": "free",
        "location": "Town",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1540000000000.0,
        "session_id": 1,
        "song": "Alpha",
        "status": 200,
        "ts": NOON,
        "useragent": "agent/1",
        "userid": 1,
        "file_date": NOON.date(),
    } | changes


def song(**changes: object) -> dict:
    """Build a staging catalog row. Defaults to Ada's song Alpha."""
    return {
        "artist_id": "A1",
        "artist_latitude": 10.5,
        "artist_location": "Oslo",
        "artist_longitude": 20.25,
        "artist_name": "Ada",
        "duration": 200.5,
        "num_songs": 1,
        "song_id": "S1",
        "title": "Alpha",
        "year": 2001,
        "file_date": NOON.date(),
    } | changes


def log_line(staged: dict | None = None, **raw: object) -> str:
    """Serialize a staging event as a JSON log line, overriding the keys given in `raw`."""
    staged = staged or event()
    record = {
        key: staged[column] for key, column in zip(LOG_KEYS, STAGING_EVENTS.columns)
    }
    if staged["ts"]:
        record["ts"] = (staged["ts"] - datetime(1970, 1, 1)) // timedelta(
            milliseconds=1
        )
    record["userId"] = "" if staged["userid"] is None else str(staged["userid"])
    return json.dumps(record | raw)


def song_line(**changes: object) -> str:
    record = {
        key: value for key, value in song(**changes).items() if key != "file_date"
    }
    return json.dumps(record, ensure_ascii=False)


def _build_staging_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    columns = [(field.name, _ARROW_TYPES[field.data_type]) for field in spec.fields]
    return pa.Table.from_pylist(
        list(rows), pa.schema([*columns, ("file_date", pa.date32())])
    )


def events_frame(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        _build_staging_table(STAGING_EVENTS, rows), DATED_EVENTS_SCHEMA
    )


def catalog_frame(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        _build_staging_table(STAGING_SONGS, rows), DATED_CATALOG_SCHEMA
    )


def write_files(root: Path, files: Files) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(root)


def line_table(files: Files) -> pa.Table:
    rows = [
        {"file_path": path, "line_no": line_no, "line": line}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    schema = pa.schema(
        [("file_path", pa.string()), ("line_no", pa.int64()), ("line", pa.string())]
    )
    return pa.Table.from_pylist(rows[::-1], schema)


def write_dataset(
    data_dir: Path,
    events: Iterable[dict] = (),
    songs: Iterable[dict] = (),
    log_files: Files | None = None,
    song_files: Files | None = None,
    repairs: Sequence[tuple[str, str, int, str]] = (),
) -> str:
    """Write the input tables as Parquet and return the directory path.

    `repairs` holds (source, file path, line number, line) tuples in repair ID order.
    """
    repair_schema = pa.schema([("repair_id", pa.int64()), ("source", pa.string())])
    repair_schema = pa.unify_schemas([repair_schema, line_table({}).schema])
    repair_rows = [
        dict(zip(repair_schema.names, (2**40 + n, *row)))
        for n, row in enumerate(repairs)
    ]
    tables = {
        "staging_events": _build_staging_table(STAGING_EVENTS, events),
        "staging_songs": _build_staging_table(STAGING_SONGS, songs),
        "log_lines": line_table(log_files or {}),
        "song_lines": line_table(song_files or {}),
        "log_paths": pa.table(
            {"column_no": range(18, 0, -1), "json_path": LOG_PATHS[::-1]}
        ),
        "repaired_lines": pa.Table.from_pylist(repair_rows[::-1], repair_schema),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_edge_case_dataset(data_dir: Path, seed: int = 1) -> str:
    """Write a low-cardinality dataset with many ties, duplicates, nulls and boundary values."""
    rng = random.Random(seed)
    songs = [_edge_case_song(rng) for _ in range(90)]
    events = [_edge_case_event(rng, songs) for _ in range(1500)]
    events += [
        row | {"file_date": row["file_date"] + timedelta(days=rng.choice([0, 1, 70]))}
        for row in rng.choices(events, k=150)
    ]
    malformed_lines = [
        "",
        "  ",
        "null",
        "[1]",
        "cut off",
        '{"a": 1',
        '{"a": 1} {"a": 2}',
        "{}",
    ]
    raw_overrides = [
        {"userId": " 7 "},
        {"userId": "guest"},
        {"status": 200.0},
        {"status": "+404"},
        {"length": "1e2"},
        {"length": "NaN"},
        {"ts": 10**15},
        {"song": 1979},
        {"sessionId": 2**63},
        {"Page": "Home", "extra": {"nested": [1]}},
    ]
    log_lines = [
        log_line(_edge_case_event(rng, songs), length=rng.choice([1.5, ""]))
        for _ in range(200)
    ]
    log_lines += [
        log_line(**overrides) for overrides in raw_overrides
    ] + malformed_lines
    catalog_lines = [song_line(**row) for row in songs[50:] if "nan" not in repr(row)]
    catalog_lines += [
        song_line(year="1999", tags=["a"]),
        song_line(year=1.5),
        *malformed_lines,
    ]
    rng.shuffle(log_lines)
    repaired_song_lines = [song_line(song_id=f"R{n}") for n in range(3)]
    repairs = [
        (source, path, rng.randint(1, 100), rng.choice(lines))
        for source, path, lines in (
            ("log", "log/a.json", log_lines[:9] + malformed_lines),
            ("catalog", "x/year=1/é:[1].json", repaired_song_lines + malformed_lines),
            ("catalog", "log/a.json", repaired_song_lines),
        )
        for _ in range(200)
    ]
    return write_dataset(
        data_dir,
        events,
        songs[:70],
        {
            "log/a.json": log_lines[:100],
            "log/_late/.b+c 100%.json": log_lines[100:],
            "log/clean.json": [log_line(userId="99")],
            "log/blank.json": [" "],
            "log/a.json.tmp": log_lines[:5],
            "log/A.JSON": log_lines[:5],
        },
        {
            "top.json": catalog_lines[:9],
            "x/year=1/é:[1].json": catalog_lines[9:],
            "x/notes.txt": catalog_lines[:3],
        },
        repairs,
    )


def _with_nulls(rng: random.Random, row: dict) -> dict:
    return {
        name: None if name != "file_date" and rng.random() < 0.04 else value
        for name, value in row.items()
    }


def _edge_case_song(rng: random.Random) -> dict:
    artist_index = rng.randrange(9)
    song_index = rng.randrange(40)
    names = ["Ada", "Bo", "", "Zoë", "Cy", "Ada & Bo", "😀", "～", "Dee", "E" * 300]
    titles = ["Alpha", "Beta", "", "Café Noir", "ab", "Alphas", "音楽", "T" * 300]
    row = song(
        artist_id=f"A{artist_index}" + "x" * 30 * (artist_index == 4),
        artist_name=names[artist_index + (rng.random() < 0.1)],
        song_id=f"S{song_index}" + "x" * 30 * (song_index == 7),
        title=titles[(song_index + (rng.random() < 0.1)) % len(titles)],
        artist_latitude=rng.choice([10.5, -90.0, 90.5, NAN]),
        artist_longitude=rng.choice([20.25, 180.0, -200.0]),
        artist_location=rng.choice(["Oslo", "", "Rome"]),
        duration=rng.choice([100.0, 200.0, 200.0, 300.0, NAN]),
        year=rng.choice([0, -5, 1989, 1990, 2001]),
        file_date=date(2025, 1, rng.choice([6, 13, 20])),
    )
    return _with_nulls(rng, row)


def _edge_case_event(rng: random.Random, songs: Sequence[dict]) -> dict:
    catalog_song = songs[0] if rng.random() < 0.33 else rng.choice(songs)
    title = catalog_song["title"] or ""
    misspelled = [
        title.upper(),
        f" {title}  ",
        title.replace("é", "é"),
        title[1:] + "x",
        "?!?",
    ]
    # Cover a year boundary and New York's March 2025 daylight saving time gap.
    start = rng.choice([datetime(2024, 12, 29, 23, 30), datetime(2025, 3, 9, 2)])
    ts = start + timedelta(
        days=rng.choice([0, 0, 1, 2, 4, 7, 27, 28]),
        minutes=rng.choice([0, 30, 60, 90]),
        seconds=rng.choice([0, 0, 29.999999, 30, 100]),
    )
    pages = ["Upgrade", "ConfirmUpgrade"] * 3 + ["Home", "", "nextsong", "NextSong "]
    user_id = 2**33 if rng.random() < 0.33 else rng.randrange(14)
    row = event(
        artist=rng.choice([catalog_song["artist_name"]] * 20 + ["Nobody", "ADA"]),
        song=title if rng.random() < 0.8 else rng.choice(misspelled),
        userid=user_id,
        session_id=rng.choice([1, 2, 2**32 + user_id]),
        page=rng.choice(
            ["NextSong"] * 25 + pages + ["CloseAccount"] * 4 * (user_id == 3)
        ),
        ts=ts,
        iteminsession=rng.randrange(3),
        level=rng.choice(["free"] * 6 + ["paid"] * 5 + ["", "premium"]),
        gender=rng.choice(["FM"[user_id % 2]] * 9 + ["n/a"]) if user_id != 5 else None,
        lastname=rng.choice(["Lee"] * 9 + ["L" * 26]),
        location=rng.choice(["Town", "Town", "", "a-b", "é" * 50, "é" * 51]),
        length=rng.choice([100.0, 150.0, 200.5, 30.9, 1800.0, 86400.0, 0.5, -1.0, NAN]),
        status=rng.choice([200, 399, 400]),
        file_date=ts.date() + timedelta(days=rng.choice([0, 0, 0, 0, -1, 3, 4, 40])),
    )
    return _with_nulls(rng, row)
