"""Check graph algorithms against brute-force results on chains, hubs, cycles and isolated nodes."""

from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest

from playledger.operators import graphs
from playledger.operators import page_rank as page_rank_module
from playledger.operators.graphs import connected_components, bfs_through_groups
from playledger.operators.page_rank import page_rank
from playledger.operators.skew import ROWS_PER_TASK_SETTING
from playledger.reports.sessions import track_flow_rank
from playledger.sources.scratch import new_scratch_path, scratch_scope
from tests.support.compare import fetch_sql_rows, values
from tests.support.sessions import LARGE_SCALE_SETTINGS, make_isolated_session
from tests.support.tables import play
from tests.support.work import watched_work


def test_connected_components_on_long_chain_hub_and_isolated_nodes(spark):
    chain = Random(0).sample(range(2000), 2000)
    hub = [(2500, spoke) for spoke in range(2000, 2500)]
    edges = [*pairwise(chain), *hub, *hub[:5], (2501, 2501)]
    nodes_df = spark.range(2503).toDF("node")
    components_df = connected_components(
        nodes_df, spark.createDataFrame(edges, "node long, target long")
    )
    assert values(components_df, "node", "component", "size") == [
        *((node, 0, 2000) for node in range(2000)),
        *((node, 2000, 501) for node in range(2000, 2501)),
        (2501, 2501, 1),
        (2502, 2502, 1),
    ]


def test_bfs_traverses_ring_in_both_directions_and_picks_smallest_predecessor(spark):
    ring = [((group + offset) % 24, group) for group in range(24) for offset in (0, 1)]
    members_df = spark.createDataFrame(
        [*ring, (50, 99), (51, 99)], "node long, group long"
    )
    visited_df = bfs_through_groups(members_df, spark.range(1).toDF("node"))
    assert values(visited_df, "node", "hops", "via") == [
        (0, 0, None),
        *((node, node, node - 1) for node in range(1, 13)),
        *((node, 24 - node, (node + 1) % 24) for node in range(13, 24)),
    ]


def test_bfs_reads_fewer_members_on_each_hop(spark, monkeypatch):
    member_counts, original_hop = [], graphs._hop

    def spy_hop(members_df, *args):
        member_counts.append(members_df.count())
        return original_hop(members_df, *args)

    monkeypatch.setattr(graphs, "_hop", spy_hop)
    chain = [(group + offset, group) for group in range(3) for offset in (0, 1)]
    members_df = spark.createDataFrame(chain, "node long, group long")
    bfs_through_groups(members_df, spark.range(1).toDF("node"))
    assert member_counts == [6, 4, 2, 0]


def test_page_rank_preserves_session_config_and_deletes_intermediate_files(
    spark, monkeypatch
):
    original_settle = page_rank_module._settle
    aqe_settings = []

    def spy_settle(*args):
        aqe_settings.append(spark.conf.get("spark.sql.adaptive.enabled"))
        return original_settle(*args)

    monkeypatch.setattr(page_rank_module, "_settle", spy_settle)
    with scratch_scope(spark):
        page_rank(
            spark.createDataFrame([(1, 2, 1)], "node int, target int, weight long")
        )
        assert len(list(Path(new_scratch_path(spark, "any")).parent.iterdir())) == 1
    assert aqe_settings == ["true"]


def solve_exact_page_rank(nodes, edges):
    """Compute exact PageRank scores by solving the random walk's linear system."""
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for node, target, weight in edges:
        transitions[node_index[node], node_index[target]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["whole hubs", "sharded hubs"]
)
def test_page_rank_matches_exact_scores_on_slowly_converging_graph(spark, settings):
    chain = [(node, node + 1, 1) for node in range(40)]
    cycle = [(40, 41, 1), (41, 40, 1000)]
    hub = [(50, spoke, spoke) for spoke in range(51, 90)] + [(51, 50, 3), (52, 0, 1)]
    edges = chain + cycle + hub
    edges_df = make_isolated_session(spark, settings).createDataFrame(
        [*edges, (None, 99, 1)], "node int, target int, weight long"
    )
    expected = solve_exact_page_rank([*range(42), *range(50, 90), 99], edges)
    assert dict(values(page_rank(edges_df))) == pytest.approx(expected, rel=0.01)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_track_flow_rank_is_within_one_percent_of_exact_scores(spark, request, tables):
    folder = request.getfixturevalue(tables)
    transitions_sql = """
        SELECT lag(track_id) OVER history AS origin, track_id, 1 FROM fact_play
        WINDOW history AS (PARTITION BY listener_id ORDER BY played_at, track_id)
        QUALIFY origin <> track_id AND played_at - lag(played_at) OVER history <= INTERVAL 30 MINUTE
    """
    tracks = [
        track
        for (track,) in fetch_sql_rows(
            folder, "SELECT DISTINCT track_id FROM fact_play"
        )
    ]
    scores = dict(values(track_flow_rank(spark, folder), "track_id", "score"))
    assert scores == pytest.approx(
        solve_exact_page_rank(tracks, fetch_sql_rows(folder, transitions_sql)), rel=0.01
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_tracks_have_equal_scores_without_transitions(spark, given):
    plays = [
        play("2025-03-01T10:00", "t1"),
        play("2025-03-01T10:01", "t2", listener_id=2),
    ]
    assert values(track_flow_rank(spark, given(fact_play=plays))) == [
        ("t1", 0.5),
        ("t2", 0.5),
    ]


def test_page_rank_driver_traffic_is_bounded_when_edges_fit_one_task_wave(spark):
    settings = {ROWS_PER_TASK_SETTING: "1000", "spark.sql.shuffle.partitions": "64"}

    def measure_driver_traffic(num_nodes):
        nodes_df = make_isolated_session(spark, settings).range(num_nodes)
        edges_df = nodes_df.selectExpr(
            "id AS node", f"(id + 1) % {num_nodes} AS target", "1 AS weight"
        )
        with watched_work(spark) as metrics:
            scores_df = page_rank(edges_df)
        assert (
            values(scores_df, "score") == [(pytest.approx(1 / num_nodes),)] * num_nodes
        )
        return metrics.sent_to_driver

    assert measure_driver_traffic(3000) < 1.5 * measure_driver_traffic(300)
