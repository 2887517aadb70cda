"""Tests that no file in the new store contains closed-account rows. All rows are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playledger.plans.erasure import erase_closed_accounts
from playledger.plans.refresh import daily_refresh
from playledger.quality.constraints import DataQualityError
from playledger.reports.charts import top_tracks
from tests.support.compare import values
from tests.support.tables import item, make_page

PAGES = [
    make_page([item()], f"run of {listener}", listener_id=listener)
    for listener in (1, 1, 2, 2, 3)
]


def read_stored_listener_ids(folder):
    files = filter(Path.is_file, Path(folder).rglob("*.parquet"))
    tables = [pq.ParquetFile(path).read() for path in files]
    listener_tables = [table for table in tables if "listener_id" in table.column_names]
    return {
        listener
        for table in listener_tables
        for listener in table["listener_id"].to_pylist()
    }


def test_erasure_removes_unlisted_accounts_and_is_idempotent(spark, given, store_dir):
    source = given(play_pages=PAGES, listeners=[{"listener_id": 1}])
    assert ("play_pages", 5, 3, 2, 2) in values(
        erase_closed_accounts(spark, source, store_dir)
    )
    assert (read_stored_listener_ids(store_dir), read_stored_listener_ids(source)) == (
        {1},
        {1, 2, 3},
    )
    assert ("play_pages", 2, 0, 0, 2) in values(
        erase_closed_accounts(spark, source, store_dir)
    )


def test_erasure_writes_new_store_and_rejects_in_place_run(
    spark, given, store_dir, tmp_path
):
    daily_refresh(
        spark, given(play_pages=PAGES, listeners=[{"listener_id": 2}]), store_dir
    )
    with pytest.raises(DataQualityError, match="new store"):
        erase_closed_accounts(spark, store_dir, store_dir, accounts=[2])
    erase_closed_accounts(spark, store_dir, f"{tmp_path}/new", accounts=[2])
    assert read_stored_listener_ids(tmp_path / "new") == {1, 3}
    assert values(top_tracks(spark, f"{tmp_path}/new")) == [("Song", 2)]
