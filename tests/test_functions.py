"""Tests for time, date and JSON functions. Documents are synthetic, some deliberately malformed."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from playledger.functions import calendar, documents
from playledger.functions.calendar import DateRange
from playledger.functions.zones import is_iana_zone
from tests.support.compare import collect_records
from tests.support.tables import parse_utc


def assert_maps(spark, column_fn, expected):
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    rows = collect_records(
        input_df.select("text", column_fn(F.col("text")).alias("value"))
    )
    assert {row["text"]: row["value"] for row in rows} == expected


def test_instant_requires_valid_timestamp_with_utc_offset(spark):
    midnight = parse_utc("2025-03-01T00:00")
    valid = {
        "2025-03-01T00:00:00Z": midnight,
        "2025-03-01T00:00:00.000Z": midnight,
        "2025-02-28T21:00:00-03:00": midnight,
        "2025-03-01T05:45:00+0545": midnight,
        "2025-03-01T00:00Z": midnight,
        "2025-03-01T01:00+01:00": midnight,
        "2025-03-01T00:00:00,5Z": parse_utc("2025-03-01T00:00:00.5"),
        "2025-03-01T00:00:00.1234567Z": parse_utc("2025-03-01T00:00:00.123456"),
    }
    invalid = [
        "2025-02-30T00:00:00Z",
        "2025-03-01T25:00:00Z",
        "2025-03-01T00:00:00",
        "2025-03-01",
    ]
    invalid += ["2025-03-01T00:00:00Z\n", "now", "epoch", "", None]
    assert_maps(spark, documents.instant, valid | dict.fromkeys(invalid))


def test_is_json_object_accepts_only_single_well_formed_object(spark):
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"items": "no list"}',
    ]
    valid += ['{"__end": 1}', '{"seal": {"a": 1}}']
    invalid = ['{},{"seal": "1"}]', "null,{}"]
    invalid += [
        "[]",
        "[{}]",
        "null",
        '"{}"',
        "1",
        "{} x",
        "{}{}",
        "{},{}",
        '{"a": [1',
        "{'a': 1}",
    ]
    invalid += ['{"a": NaN}', '{"a": 1,}', "<html>", " ", "", None]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert_maps(spark, documents.is_json_object, expected)


def test_unwrapping_removes_one_level_of_json_encoding(spark):
    text = json.dumps({"name": 'Ça "va"\\'}, ensure_ascii=False)
    double_encoded = json.dumps(text)
    expected = {
        text: text,
        double_encoded: text,
        f"\n {double_encoded}": text,
        json.dumps(double_encoded): double_encoded,
    }
    assert_maps(spark, documents.unwrapped, expected)


def test_duplicate_json_keys_resolve_to_last_value(spark):
    expected_ids = {
        '{"track": {"id": "a", "id": "b"}}': "b",
        '{"track": {"id": "a", "id": null}}': None,
        '{"track": {"id": "a"}, "track": {"name": "x"}}': None,
        '{"track": {"ID": "a"}}': None,
    }
    assert_maps(
        spark,
        lambda text: documents.parse(text, documents.PLAY_ITEM_SCHEMA).track.id,
        expected_ids,
    )


def test_type_mismatch_does_not_affect_later_fields(spark):
    invalid_fields = [
        '"explicit": "no"',
        '"duration_ms": 3e9',
        '"album": [1]',
        '"artists": [{}, 5, {}]',
    ]
    expected_ids = {
        '{"track": {' + field + ', "id": "a"}}': "a" for field in invalid_fields
    }
    assert_maps(
        spark,
        lambda text: documents.parse(text, documents.PLAY_ITEM_SCHEMA).track.id,
        expected_ids,
    )


def test_distinguishes_null_fields_from_missing_fields(spark):
    def get_null_fields(text):
        return documents.null_field_names(
            documents.parse(text, documents.TRACK_FIELDS_SCHEMA).track
        )

    expected = {
        '{"track": {"a": null, "b": "null"}}': ["a"],
        '{"track": {"a": null, "a": 1}}': [],
        '{"track": {"a": 1, "a": null}}': ["a"],
        '{"track": {}}': [],
    }
    assert_maps(spark, get_null_fields, expected)


def test_release_date_requires_valid_date_with_day_precision(spark):
    def make_album_json(text, precision):
        return json.dumps({"release_date": text, "release_date_precision": precision})

    def parse_release_date(text):
        return documents.release_date(documents.parse(text, documents.ALBUM_SCHEMA))

    invalid = [
        ("1999", "year"),
        ("1999", "day"),
        ("1999-02-30", "day"),
        ("1999-02-28", None),
    ]
    invalid += [("0000-01-01", "day"), ("", "day")]
    expected = {make_album_json("1999-02-28", "day"): date(1999, 2, 28)} | {
        make_album_json(*v): None for v in invalid
    }
    assert_maps(spark, parse_release_date, expected)


def test_calendar_functions_use_utc_regardless_of_session_time_zone(spark):
    def format_date_parts(text):
        extractors = (
            calendar.utc_date,
            calendar.utc_week,
            calendar.utc_month,
            calendar.hour_of_week,
        )
        return F.concat_ws(
            " ", *[extract(documents.instant(text)) for extract in extractors]
        )

    expected = {
        "2025-03-31T00:00:00Z": "2025-03-31 2025-03-31 2025-03-01 0",
        "2025-03-30T23:59:59.999999Z": "2025-03-30 2025-03-24 2025-03-01 167",
        "1969-12-31T23:59:59.5Z": "1969-12-31 1969-12-29 1969-12-01 71",
    }
    assert_maps(spark, format_date_parts, expected)


@pytest.mark.parametrize(
    ("last", "first"),
    [
        ("2025-07-27", "2025-01-28"),
        ("2025-08-31", "2025-03-01"),
        ("2025-03-15", "2024-09-16"),
    ],
)
def test_six_month_range_starts_after_same_day_clamped_to_month_end(last, first):
    assert DateRange.of_months(6, date.fromisoformat(last)).first == date.fromisoformat(
        first
    )


def test_is_iana_zone_accepts_only_iana_names(spark):
    invalid = ["asia/kathmandu", "+03:00", "IST", "Mars/Base", "", None]
    expected = {"Asia/Kathmandu": True, "UTC": True} | dict.fromkeys(invalid, False)
    assert_maps(spark, lambda _: is_iana_zone("text"), expected)
