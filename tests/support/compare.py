"""Read results into plain Python and compare them with DuckDB's."""

import json
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest


def collect_records(frame):
    """A DataFrame's rows as dicts, with timestamps as aware instants."""
    return frame.toArrow().to_pylist()


def values(frame, *columns):
    """Some columns of a DataFrame as tuples, in a fixed order."""
    rows = collect_records(frame.select(*columns) if columns else frame)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def run_sql(folder, statement):
    """Run a DuckDB statement over the tables in a folder and return an Arrow table."""
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            database.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return database.sql(statement).to_arrow_table()


def fetch_sql_rows(folder, statement):
    return [tuple(row.values()) for row in run_sql(folder, statement).to_pylist()]


def assert_matches_sql(frame, folder, statement):
    """The same column names, types and rows, in any order; JSON payloads compare as JSON."""
    actual = frame.toArrow()
    expected = run_sql(folder, statement)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_get_sorted_rows(actual), _get_sorted_rows(expected)):
        assert got == approx_row(wanted)


def approx_row(row, rel=1e-9):
    """A row that equals those whose floats differ from its own by rounding only."""
    return tuple(pytest.approx(v, rel=rel) if isinstance(v, float) else v for v in row)


def _get_column_types(table):
    def kind(arrow_type):
        if pa.types.is_list(arrow_type):
            return f"list of {kind(arrow_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, kind(field.type)) for field in table.schema]


def _get_sorted_rows(table):
    rows = table.to_pylist()
    if "payload_json" in table.column_names:
        for row in rows:
            row["payload_json"] = json.dumps(
                json.loads(row["payload_json"]), sort_keys=True
            )
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def _sort_key(row):
    return [(value is not None, value) for value in row if not isinstance(value, float)]
