"""Build small input tables for tests. All IDs, names and payloads are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from playledger import tables

INPUT_TABLES = {
    table.name: table
    for table in (
        tables.PLAY_PAGES,
        tables.TOP_TRACK_PAGES,
        tables.TOP_ARTIST_PAGES,
        tables.STG_RECENTLY_PLAYED,
        tables.STG_TOP_TRACKS,
        *tables.STAR_TABLES,
        *tables.EXTERNAL_TABLES,
    )
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_utc(text):
    """Parse an ISO-8601 string without a time zone as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


OLD_TIMESTAMP = parse_utc("2025-01-01T00:00")


def write_table_file(folder, name, rows):
    """Append one Parquet file to a table. Columns missing from a row are written as null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in INPUT_TABLES[name].columns.items()
        }
    )
    path = Path(folder) / f"{name}.parquet" / f"{uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder, **rows):
    """Write all input tables and return their folder. Tables are empty unless rows are provided."""
    for name in INPUT_TABLES | rows:
        write_table_file(folder, name, rows.get(name, []))
    return str(folder)


def track(track_id="t1", name="Song", **fields):
    return {"id": track_id, "name": name, **fields}


def item(played_at="2025-03-01T10:00:00Z", played=None, **fields):
    return {
        "played_at": played_at,
        "track": track() if played is None else played,
        **fields,
    }


def make_page(items, batch_id="b1", **columns):
    """Build a raw API page row for either the recently played feed or a top items feed."""
    return {
        "batch_id": batch_id,
        "page_no": 0,
        "time_range": "short_term",
        "listener_id": 1,
        "fetched_at": parse_utc("2025-03-02T00:00"),
        "status_code": 200,
        "body": json.dumps({"items": items}),
        **columns,
    }


def make_staged_play(payload, played_at="2025-03-01T10:00", track_id="t1", **columns):
    """Build a staged play row. String payloads are stored as is; others are serialized to JSON."""
    return {
        "listener_id": 1,
        "batch_id": "staged",
        "ingested_at": OLD_TIMESTAMP,
        "played_at": parse_utc(played_at),
        "track_id": track_id,
        "payload_json": payload if isinstance(payload, str) else json.dumps(payload),
        **columns,
    }


def play(played_at, track_id="t1", listener_id=1, **columns):
    timestamp = parse_utc(played_at) if isinstance(played_at, str) else played_at
    key = {"listener_id": listener_id, "played_at": timestamp, "track_id": track_id}
    return {**key, "ingested_at": OLD_TIMESTAMP, **columns}


def make_track_artist_link(track_id, artist_id, artist_order=0):
    return {"track_id": track_id, "artist_id": artist_id, "artist_order": artist_order}


def dim_track(track_id, name="Song", **columns):
    return {
        "track_id": track_id,
        "track_name": name,
        "last_seen_at": OLD_TIMESTAMP,
        **columns,
    }


def dim_artist(artist_id, name):
    return {"artist_id": artist_id, "artist_name": name, "last_seen_at": OLD_TIMESTAMP}
