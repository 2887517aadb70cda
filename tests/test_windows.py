"""Tests that sliced windows match native Spark windows and spread skewed groups across tasks."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playledger.operators import windows
from playledger.operators.windows import OrderedGroups, with_row_number, top_per_group
from tests.support.compare import values
from tests.support.plans import get_max_partition_share, get_executed_plan


@pytest.fixture
def rows(spark):
    """A DataFrame with skewed groups, a null group key, and ties and nulls in the sort column."""
    rng = Random(0)
    groups = rng.choices(["hot", None, "", "a", "z"], [40, 20, 3, 1, 1], k=400)
    data = [
        (g, rng.choice([None, 0, 1, 2]), n, rng.randint(-5, 5))
        for n, g in enumerate(groups)
    ]
    return spark.createDataFrame(data, "group string, score int, id int, amount int")


@pytest.mark.parametrize("within", [[], ["group"]])
@pytest.mark.parametrize("max_cuts", [10, windows.MAX_CUTS])
def test_with_row_number_matches_native_window(
    rows, at_scale, monkeypatch, within, max_cuts
):
    monkeypatch.setattr(windows, "MAX_CUTS", max_cuts)
    native_row_number = F.row_number().over(
        Window.partitionBy(within).orderBy("score", "id")
    )
    actual_df = with_row_number(rows, "position", ["score", "id"], within)
    assert "_slice" in get_executed_plan(actual_df)
    assert values(actual_df) == values(rows.withColumn("position", native_row_number))


def test_lag_and_running_aggregates_match_native_window_across_slices(rows, at_scale):
    window = Window.partitionBy("group").orderBy("score", "id")
    increase_flag = F.coalesce(F.col("amount") > F.col("before"), F.lit(False)).cast(
        "int"
    )
    sparse_id = F.when(F.col("amount") == 5, F.col("id"))
    expected_df = rows.withColumn("before", F.lag("amount").over(window)).withColumns(
        {
            "rises": F.sum(increase_flag).over(window),
            "peak": F.max(sparse_id).over(window),
        }
    )
    sliced_groups = (
        OrderedGroups.of(rows, ["group"], ["score", "id"])
        .lag(before="amount")
        .running(sums={"rises": increase_flag}, maxima={"peak": sparse_id})
    )
    assert values(sliced_groups.rows, *expected_df.columns) == values(expected_df)


@pytest.mark.parametrize("within", [[], ["key"]])
def test_with_row_number_spreads_skewed_group_across_partitions(hot_rows, within):
    ranked_df = with_row_number(hot_rows, "position", ["id"], within)
    assert get_max_partition_share(ranked_df.filter(F.col("position") > 0)) < 0.15


def test_top_per_group_applies_limit_before_shuffle(rows):
    plan = get_executed_plan(top_per_group(rows, "position", ["id"], ["group"], 3))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
