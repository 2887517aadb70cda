"""Schemas and parsing helpers for the JSON feed payloads.

All parsing is permissive: missing or malformed fields become null, and duplicate keys resolve to
the last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALBUM_SCHEMA = "struct<id: string, name: string, release_date: string, release_date_precision: string>"
ARTIST_CREDITS_SCHEMA = "array<struct<id: string, name: string>>"
PLAY_CONTEXT_SCHEMA = "struct<type: string, uri: string>"
TRACK_SCHEMA = f"""struct<
    id: string, name: string, duration_ms: int, explicit: boolean, track_number: int,
    disc_number: int, is_local: boolean, album: {ALBUM_SCHEMA}, artists: {ARTIST_CREDITS_SCHEMA}
>"""
ARTIST_SCHEMA = """struct<
    id: string, name: string, popularity: int, followers: struct<total: bigint>,
    genres: array<string>
>"""
PLAY_ITEM_SCHEMA = (
    f"struct<played_at: string, track: {TRACK_SCHEMA}, context: {PLAY_CONTEXT_SCHEMA}>"
)

# Only the identifying fields of a play item; the parser skips the rest without materializing it.
PLAY_ITEM_HEADER_SCHEMA = f"struct<played_at: string, track: struct<id: string>, context: {PLAY_CONTEXT_SCHEMA}>"

# Declaring an object as a string yields its raw JSON, including all fields.
RAW_JSON_SCHEMA = "string"

# Parse the track as a map to distinguish an explicit JSON null from a missing field.
TRACK_FIELDS_SCHEMA = "struct<track: map<string, string>>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# ISO-8601 timestamps with Z or an offset, and full dates. Year 0 is rejected as a placeholder.
_DATE_PREFIX_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PREFIX_PATTERN + r"T\d{2}:\d{2}(:\d{2}([.,]\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"
)
_DATE_PATTERN = _DATE_PREFIX_PATTERN + r"\z"


def parse(text: Column | str, schema: str) -> Column:
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_filled(text: Column) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def is_json_object(text: Column) -> Column:
    """Check that the entire text is a single JSON object. Never returns null.

    The parser stops after the first value and ignores trailing content. To detect it, the text is
    parsed in an array followed by a sentinel element, which must come back unchanged. The sentinel
    is derived from the text's hash so that the input cannot spoof it.
    """
    sentinel = F.xxhash64(text).cast("string")
    json_array = F.concat(F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    trailing_values = F.slice(
        parse(json_array, "array<struct<seal: string>>")["seal"], 2, 2
    )
    return trailing_values.eqNullSafe(F.array(sentinel)) & text.rlike(r"\A\s*\{")


def unwrapped(payload: Column) -> Column:
    """Unwrap a double-encoded JSON payload; return other payloads unchanged."""
    inner = F.get(parse(F.concat(F.lit("["), payload, F.lit("]")), "array<string>"), 0)
    return F.when(payload.rlike(r'\A\s*"'), inner).otherwise(payload)


def instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, returning null for other formats and invalid times."""
    # Spark's cast accepts neither a decimal comma nor a time zone directly after the minutes.
    normalized = F.regexp_replace(
        F.translate(text, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    parsed_ts = F.coalesce(text.try_cast("timestamp"), normalized.try_cast("timestamp"))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), parsed_ts)


def release_date(album: Column) -> Column:
    """Parse an album's day-precision release date; a year alone yields null, not January 1st."""
    text = album["release_date"]
    has_day_precision = (album["release_date_precision"] == "day") & text.rlike(
        _DATE_PATTERN
    )
    return F.when(has_day_precision, text.try_cast("date"))


def has_id_and_name(entity: Column) -> Column:
    """Check that a track, album or artist has the id and name its dimension table requires."""
    return is_filled(entity["id"]) & entity["name"].isNotNull()


def credited_artist_ids(track: Column) -> Column:
    """Return a track's non-empty artist ids in credit order, defaulting to an empty array."""
    return F.coalesce(F.filter(track["artists"]["id"], is_filled), F.array())


def null_field_names(fields: Column) -> Column:
    """Return the keys of a parsed JSON object whose last value is null."""
    keys = F.reverse(F.map_keys(fields))
    values = F.reverse(F.map_values(fields))
    return F.filter(
        keys,
        lambda key, i: F.get(values, i).isNull()
        & (F.array_position(keys, key) == i + 1),
    )
