"""Tests that every job can be run from the command line. All rows are synthetic."""

import subprocess
import sys
from pathlib import Path

import pytest

from playledger.cli import build_parser, main
from playledger.jobs import JOBS
from playledger.sources.store import Store
from playledger.tables import FACT_PLAY
from tests.support.compare import values
from tests.support.tables import parse_utc, item, make_page, play

ROOT = Path(__file__).parents[1]


@pytest.mark.parametrize("name", JOBS)
def test_job_has_subcommand_and_readme_entry(name):
    assert build_parser().parse_args([name, "tables"]).source == "tables"
    assert f"`{name}`" in (ROOT / "README.md").read_text()


def test_module_entry_point_help_lists_all_jobs():
    command = [sys.executable, "-m", "playledger", "--help"]
    usage = subprocess.run(
        command, cwd=ROOT, check=True, capture_output=True, text=True
    ).stdout
    assert all(name in usage for name in JOBS)


def test_sql_command_queries_refreshed_store(spark, given, store_dir, tmp_path):
    source = given(play_pages=[make_page([item()])])
    output_dir = str(tmp_path / "answer")
    options = ["--store-dir", store_dir, "--run-time", "2030-01-02"]
    assert main(["daily_refresh", source, *options]) == 0
    facts_df = Store(spark, store_dir).read(FACT_PLAY)
    assert values(facts_df, "ingested_at") == [(parse_utc("2030-01-02T00:00"),)]

    query = """
        SELECT tracks.track_name, count(*) AS plays
        FROM dwh.fact_play AS plays JOIN dim_track AS tracks USING (track_id) GROUP BY ALL;
    """
    assert main(["sql", store_dir, query, "--output", output_dir]) == 0
    assert values(spark.read.parquet(output_dir)) == [("Song", 1)]


def test_failed_validation_prints_counts_and_exits_nonzero(
    spark, empty, capsys, caplog
):
    assert main(["validate_warehouse", empty]) == 1
    assert "fact_play_count" in capsys.readouterr().out
    assert "fact_play is empty" in caplog.text


@pytest.mark.parametrize(
    "name", ["top_tracks", "validate_warehouse", "stream_preference_base"]
)
def test_missing_source_dir_logs_clear_error_and_exits_nonzero(
    spark, tmp_path, caplog, name
):
    assert main([name, str(tmp_path / "misspelled")]) == 1
    assert "table fact_play" in caplog.text


def test_files_per_batch_option_sets_micro_batch_size(spark, given, store_dir):
    for day in (1, 2):
        source = given(fact_play=[play(f"2025-03-0{day}T10:00")])
    main(
        [
            "stream_listening_sessions",
            source,
            "--store-dir",
            store_dir,
            "--files-per-batch",
            "1",
        ]
    )
    assert Store(spark, store_dir).snapshot().progress["sessions"] == 1
