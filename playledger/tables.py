"""Table definitions for the landing layer, the staging layer and the star schema.

Schemas are never inferred from files. Reads, writes and audits all use these definitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

LANDING = "landing"
STAGING = "stg"
WAREHOUSE = "dwh"
MART = "mart"
QUARANTINE = "quarantine"

# Time ranges for which the service provides top lists: four weeks, six months and all time.
SHORT_TERM = "short_term"
MEDIUM_TERM = "medium_term"
LONG_TERM = "long_term"
TIME_RANGES = (SHORT_TERM, MEDIUM_TERM, LONG_TERM)


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and storage layout of a table.

    Attributes:
        columns: Spark SQL type of each column, in schema order.
        key: Primary key columns.
        optional: Nullable columns; all others are required.
        bookkeeping: Internal metadata columns stored by jobs and hidden from readers.
        partition_by: Column to partition the table by.
        day_of: Timestamp column whose UTC date is used to partition the table.
        sort_by: Sort order within files, which enables Parquet row group skipping.
        newest_by: Ordering columns used to select the latest record per key when merging
            appended changes with existing rows.
        totals: Aggregate function per column, used to merge rows with the same key as an
            alternative to ``newest_by``.
    """

    name: str
    area: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    optional: tuple[str, ...] = ()
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    day_of: str | None = None
    sort_by: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    totals: Mapping[str, str] = field(default_factory=dict)

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if name not in self.optional)

    @property
    def schema(self) -> str:
        return to_schema_ddl(self.columns)


@dataclass(frozen=True)
class ForeignKey:
    """A column of ``child`` that references the primary key of ``parent``."""

    name: str
    child: Table
    column: str
    parent: Table


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


PLAY_KEY = ("listener_id", "played_at", "track_id")
CONTEXT_COLUMNS = ("context_type", "context_uri")

PLAY_PAGES = Table(
    name="play_pages",
    area=LANDING,
    columns={
        "batch_id": "string",
        "page_no": "int",
        "listener_id": "bigint",
        "fetched_at": "timestamp",
        "before_cursor": "string",
        "status_code": "int",
        "body": "string",
    },
    key=("batch_id", "page_no"),
    optional=("before_cursor", "body"),
)


def _define_top_list_page_table(name: str) -> Table:
    return Table(
        name=name,
        area=LANDING,
        columns={
            "batch_id": "string",
            "time_range": "string",
            "listener_id": "bigint",
            "fetched_at": "timestamp",
            "status_code": "int",
            "body": "string",
        },
        key=("batch_id", "time_range"),
        optional=("body",),
    )


TOP_TRACK_PAGES = _define_top_list_page_table("top_track_pages")
TOP_ARTIST_PAGES = _define_top_list_page_table("top_artist_pages")

# Sort key that gives an item's position in fetch order.
_FETCH_TYPE = (
    "struct<fetched_at: timestamp, batch_id: string, page_no: int, item_pos: int>"
)

STG_RECENTLY_PLAYED = Table(
    name="stg_recently_played",
    area=STAGING,
    columns={
        "listener_id": "bigint",
        "batch_id": "string",
        "ingested_at": "timestamp",
        "played_at": "timestamp",
        "track_id": "string",
        "context_type": "string",
        "context_uri": "string",
        "payload_json": "string",
    },
    key=PLAY_KEY,
    optional=CONTEXT_COLUMNS,
    bookkeeping={"first_fetch": _FETCH_TYPE, "last_fetch": _FETCH_TYPE},
    day_of="played_at",
)


def _define_top_list_snapshot_table(name: str, id_column: str) -> Table:
    return Table(
        name=name,
        area=STAGING,
        columns={
            "listener_id": "bigint",
            "batch_id": "string",
            "ingested_at": "timestamp",
            "time_range": "string",
            "rank": "int",
            id_column: "string",
            "payload_json": "string",
        },
        key=("batch_id", "time_range", "rank"),
    )


STG_TOP_TRACKS = _define_top_list_snapshot_table("stg_top_tracks", "track_id")
STG_TOP_ARTISTS = _define_top_list_snapshot_table("stg_top_artists", "artist_id")

# The source play of a catalog row, with its fetch metadata if known. The latest observation wins.
_OBSERVATION_COLUMNS = {
    "sighting": "struct<played_at: timestamp, track_id: string, listener_id: bigint, "
    f"fetch: {_FETCH_TYPE}>"
}

DIM_ALBUM = Table(
    name="dim_album",
    area=WAREHOUSE,
    columns={
        "album_id": "string",
        "album_name": "string",
        "release_date": "date",
        "release_date_precision": "string",
        "last_seen_at": "timestamp",
    },
    key=("album_id",),
    optional=("release_date", "release_date_precision"),
    bookkeeping=_OBSERVATION_COLUMNS,
    newest_by=("sighting",),
)

DIM_TRACK = Table(
    name="dim_track",
    area=WAREHOUSE,
    columns={
        "track_id": "string",
        "track_name": "string",
        "album_id": "string",
        "duration_ms": "int",
        "explicit": "boolean",
        "track_number": "int",
        "disc_number": "int",
        "is_local": "boolean",
        "last_seen_at": "timestamp",
    },
    key=("track_id",),
    optional=(
        "album_id",
        "duration_ms",
        "explicit",
        "track_number",
        "disc_number",
        "is_local",
    ),
    bookkeeping=_OBSERVATION_COLUMNS,
    newest_by=("sighting",),
)

DIM_ARTIST = Table(
    name="dim_artist",
    area=WAREHOUSE,
    columns={
        "artist_id": "string",
        "artist_name": "string",
        "last_seen_at": "timestamp",
    },
    key=("artist_id",),
    bookkeeping=_OBSERVATION_COLUMNS,
    newest_by=("sighting",),
)

BRIDGE_TRACK_ARTIST = Table(
    name="bridge_track_artist",
    area=WAREHOUSE,
    columns={"track_id": "string", "artist_id": "string", "artist_order": "int"},
    key=("track_id", "artist_id"),
    optional=("artist_order",),
    bookkeeping=_OBSERVATION_COLUMNS,
    newest_by=("sighting",),
)

FACT_PLAY = Table(
    name="fact_play",
    area=WAREHOUSE,
    columns={
        "listener_id": "bigint",
        "played_at": "timestamp",
        "track_id": "string",
        "context_type": "string",
        "context_uri": "string",
        "ingested_at": "timestamp",
    },
    key=PLAY_KEY,
    optional=CONTEXT_COLUMNS,
    bookkeeping={"fetch": _FETCH_TYPE},
    day_of="played_at",
    sort_by=("track_id",),
)

LISTENERS = Table(
    name="listeners",
    area=WAREHOUSE,
    columns={"listener_id": "bigint", "state_code": "string", "time_zone": "string"},
    key=("listener_id",),
    optional=("state_code", "time_zone"),
)

CONCERTS = Table(
    name="concerts",
    area=WAREHOUSE,
    columns={
        "concert_id": "bigint",
        "artist_id": "string",
        "state_code": "string",
        "concert_date": "date",
        "cancelled": "boolean",
    },
    key=("concert_id",),
    optional=("state_code", "cancelled"),
)

# These tables are supplied externally; no job maintains them.
EXTERNAL_TABLES = (LISTENERS, CONCERTS)
LANDING_TABLES = (PLAY_PAGES, TOP_TRACK_PAGES, TOP_ARTIST_PAGES)
STAGING_TABLES = (STG_RECENTLY_PLAYED, STG_TOP_TRACKS, STG_TOP_ARTISTS)
CATALOG_TABLES = (DIM_ALBUM, DIM_TRACK, DIM_ARTIST, BRIDGE_TRACK_ARTIST)
STAR_TABLES = (*CATALOG_TABLES, FACT_PLAY)
DECLARED_TABLES = (*STAGING_TABLES, *STAR_TABLES)

FOREIGN_KEYS = (
    ForeignKey("track_album", DIM_TRACK, "album_id", DIM_ALBUM),
    ForeignKey("bridge_track", BRIDGE_TRACK_ARTIST, "track_id", DIM_TRACK),
    ForeignKey("bridge_artist", BRIDGE_TRACK_ARTIST, "artist_id", DIM_ARTIST),
    ForeignKey("fact_track", FACT_PLAY, "track_id", DIM_TRACK),
)
