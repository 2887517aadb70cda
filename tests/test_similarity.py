"""Tests that filtered similarity searches exactly match a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from playledger.operators.similarity import find_nearest_sets, find_similar_set_pairs
from tests.support.compare import values
from tests.support.work import watched_work


def generate_random_sets(seed):
    """Generate sets with varied sizes, skewed member frequencies, and exact and near duplicates."""
    rng = Random(seed)
    weights = [1 / (member + 1) for member in range(60)]
    sets = [
        set(rng.choices(range(60), weights, k=rng.randint(1, 40))) for _ in range(60)
    ]
    sets += [
        {member for member in s if rng.random() < 0.8} | {rng.randrange(60)}
        for s in sets
    ]
    return [*sets, *[{0, 1, 2}] * 9, set(range(60)), {1000}]


def members(spark, sets):
    rows = [
        (owner, member)
        for owner, member_set in enumerate(sets)
        for member in member_set
    ]
    return spark.createDataFrame(rows, "owner int, member int")


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(1, 2), 5), (Fraction(1, 3), 1), (Fraction(1), 1)],
)
def test_pairs_meeting_jaccard_threshold_match_brute_force(spark, threshold, min_size):
    sets = generate_random_sets(min_size)
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if min(len(set_a), len(set_b)) >= min_size
        and Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    ]
    assert len(expected) > 30
    assert (
        values(find_similar_set_pairs(members(spark, sets), threshold, min_size))
        == expected
    )


@pytest.mark.parametrize("common_above", [0, 8, 30, 1000])
def test_nearest_sets_match_brute_force_for_any_frequency_cutoff(spark, common_above):
    sets = generate_random_sets(common_above)
    expected = []
    for a, set_a in enumerate(sets):
        scored_pairs = [
            (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
            for b, set_b in enumerate(sets)
            if a != b and len(set_a & set_b) >= 2
        ]
        top_pairs = sorted(scored_pairs, key=lambda pair: (-pair[3], pair[1]))[:3]
        expected += [(*pair, rank) for rank, pair in enumerate(top_pairs, start=1)]
    actual_df = find_nearest_sets(
        members(spark, sets), limit=3, min_shared=2, common_above=common_above
    )
    assert values(actual_df) == sorted(expected)


def test_members_shared_by_all_sets_do_not_cause_quadratic_shuffle(spark):
    def count_shuffled_rows(n_sets):
        sets = [{-1, -2, 3 * n, 3 * n + 1, 3 * n + 2} for n in range(n_sets)]
        members_df = members(spark, [*sets, sets[0] | {-3}])
        with watched_work(spark) as metrics:
            assert values(find_similar_set_pairs(members_df, Fraction(1, 2))) == [
                (0, n_sets, 5, 5 / 6)
            ]
        return metrics.shuffled_rows

    assert count_shuffled_rows(800) < 5 * count_shuffled_rows(200)
