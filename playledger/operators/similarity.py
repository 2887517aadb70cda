"""Jaccard similarity between sets, without an all-pairs comparison.

Sets are represented as distinct (``owner``, ``member``) rows and are never collected into arrays,
so neither a very large set nor a very frequent member has to fit in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.digests import set_digest
from playledger.operators.skew import (
    lookup_join,
    materialize_if_costly,
    rows_per_task,
    estimate_num_tasks,
    tiled_join,
)
from playledger.operators.windows import with_row_number, top_per_group
from playledger.sources.scratch import materialize, materialize_with_metrics

# A member in more sets than this is "common" and is never used for all-pairs candidate generation.
COMMON_MEMBER_THRESHOLD = 200

# Probability of missing a pair exactly at the threshold; it is lower for more similar pairs.
FALSE_NEGATIVE_RATE = 0.001

# The 64-bit words of a set's bitmap sketch. Each member sets one bit.
_SKETCH_COLUMNS = [f"outline{word}" for word in range(4)]

_PAIR_COLUMNS = ["owner_a", "size_a", "owner_b", "size_b"]


def find_similar_set_pairs(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least ``threshold``.

    Returns both owners, ``shared`` and ``similarity``. Identical sets are deduplicated and always
    found. Other candidates come from MinHash LSH, which misses a pair with probability at most
    ``FALSE_NEGATIVE_RATE``, and their overlaps are counted exactly.
    """
    members = materialize(members)
    set_summaries = materialize(
        members.groupBy("owner")
        .agg(F.count("*").alias("size"), set_digest("member").alias("digest"))
        .filter(F.col("size") >= min_size)
    )
    distinct_sets, metrics = materialize_with_metrics(
        set_summaries.groupBy("size", "digest").agg(F.min("owner").alias("kind")),
        kinds=F.count("*"),
    )
    canonical_owners = distinct_sets.select(F.col("kind").alias("owner"), "size")
    canonical_members = materialize(
        lookup_join(members, canonical_owners, "owner", spread_by=["member"])
    )
    candidates = materialize(
        _find_lsh_candidates(canonical_members, metrics["kinds"], threshold)
    )
    overlap = F.col("shared")
    size_sum = F.col("size_a") + F.col("size_b")
    similar_pairs = materialize(
        _count_shared(candidates, canonical_members, F.col("owner_a"), F.col("owner_b"))
        .filter(
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )
        .select("owner_a", "owner_b", "shared", _jaccard(overlap))
        .union(distinct_sets.select("kind", "kind", "size", F.lit(1.0)))
        .toDF("kind_a", "kind_b", "shared", "similarity")
    )

    # Expand deduplicated sets back to their owners only now, when the output requires it.
    owners = lookup_join(
        set_summaries, distinct_sets, ["size", "digest"], spread_by=["owner"]
    )
    owners = materialize(owners.select("kind", "owner"))
    pairs_with_owner_a = lookup_join(
        _suffix_columns(owners, "a"), similar_pairs, "kind_a", spread_by=["owner_a"]
    )
    return (
        tiled_join(
            materialize_if_costly(pairs_with_owner_a),
            _suffix_columns(owners, "b"),
            "kind_b",
            spread_by="owner_a",
        )
        .filter("kind_a != kind_b OR owner_a < owner_b")
        .select(
            F.least("owner_a", "owner_b").alias("owner_a"),
            F.greatest("owner_a", "owner_b").alias("owner_b"),
            "shared",
            "similarity",
        )
    )


def _find_lsh_candidates(
    members: DataFrame, num_sets: int, threshold: Fraction
) -> DataFrame:
    """Find pairs of sets that share an LSH bucket and could meet ``threshold``.

    Bands gain one hash per tenfold increase in sets, so random collisions grow far more slowly
    than the number of pairs. The band count follows from the false negative rate. Frequent members
    still produce large buckets, so an upper bound on the overlap prunes pairs within the join,
    before they are shuffled. This pruning never drops a similar pair.
    """
    hashes_per_band = max(3, math.ceil(math.log10(max(num_sets, 1))))
    num_bands = math.ceil(-math.log(FALSE_NEGATIVE_RATE) / threshold**hashes_per_band)
    buckets = materialize(
        _compute_lsh_buckets(members, num_sets, num_bands, hashes_per_band)
    )
    shared_buckets = buckets.groupBy("member").count().filter("count > 1")
    collisions = materialize(
        lookup_join(buckets, shared_buckets, "member", "left_semi", spread_by=["owner"])
    )
    sketches = materialize(collisions.join(_build_sketches(members), "owner"))
    # Each bit that differs between two sketches implies a member in the symmetric difference.
    hamming_distance = sum(
        F.expr(f"bit_count({word}_a ^ {word}_b)") for word in _SKETCH_COLUMNS
    )
    size_sum = F.col("size_a") + F.col("size_b")
    max_overlap = F.least(
        "size_a", "size_b", F.shiftright(size_sum - hamming_distance, 1)
    )
    return (
        tiled_join(
            _suffix_columns(sketches, "a"),
            _suffix_columns(sketches, "b"),
            "member",
            spread_by="owner_a",
        )
        .filter(F.col("owner_a") < F.col("owner_b"))
        .filter(
            max_overlap * threshold.denominator
            >= (size_sum - max_overlap) * threshold.numerator
        )
        .select(_PAIR_COLUMNS)
        .distinct()
    )


def _compute_lsh_buckets(
    members: DataFrame, num_sets: int, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Hash the MinHash values of each ``owner`` and band to a bucket ID, returned as ``member``.

    Rows are repartitioned by owner before being exploded per band, so the copies are never
    shuffled. Sets too large for one task are hashed in their existing partitions instead.
    """
    spark = members.sparkSession
    min_hashes = [
        F.min(F.xxhash64("band", F.lit(seed), "member"))
        for seed in range(hashes_per_band)
    ]

    def hash_bands(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
            .groupBy("owner", "band")
            .agg(F.xxhash64(*min_hashes).alias("member"))
            .drop("band")
        )

    is_oversized = F.col("size") > rows_per_task(spark)
    repartitioned = members.filter(~is_oversized).repartition(
        estimate_num_tasks(spark, num_sets * num_bands), "owner"
    )
    return hash_bands(repartitioned).union(hash_bands(members.filter(is_oversized)))


def _build_sketches(members: DataFrame) -> DataFrame:
    """Return each ``owner`` with the ``size`` and bitmap sketch of its set."""
    bit_mask = F.expr("shiftleft(1L, int(bit % 64))")
    word_exprs = [
        F.bit_or(F.when(F.shiftright("bit", 6) == word, bit_mask).otherwise(0)).alias(
            name
        )
        for word, name in enumerate(_SKETCH_COLUMNS)
    ]
    bit_index = F.pmod(F.xxhash64("member"), F.lit(64 * len(_SKETCH_COLUMNS)))
    return (
        members.withColumn("bit", bit_index).groupBy("owner", "size").agg(*word_exprs)
    )


def find_nearest_sets(
    members: DataFrame,
    limit: int,
    min_shared: int = 1,
    common_above: int = COMMON_MEMBER_THRESHOLD,
) -> DataFrame:
    """Find each set's ``limit`` nearest neighbours that share at least ``min_shared`` members.

    Returns both owners, ``shared``, ``similarity`` and ``position``; ties go to the smaller owner.
    Overlaps in rare members are counted directly, at a bounded cost per row. Common members are
    added afterwards, only for pairs whose ranking they could affect.
    """
    # Pairs far outnumber sets, so encode owners as order-preserving integer IDs.
    members = materialize(members.withColumnRenamed("owner", "name"))
    sizes = members.groupBy("name").agg(F.count("*").alias("size"))
    owners = materialize(
        with_row_number(sizes.filter(F.col("size") >= min_shared), "owner", ["name"])
    )
    encoded = materialize_if_costly(
        lookup_join(members, owners, "name", spread_by=["member"]).drop("name")
    )
    member_counts = encoded.groupBy("member").agg(F.count("*").alias("sets"))
    members_with_counts, metrics = materialize_with_metrics(
        lookup_join(encoded, member_counts, "member", spread_by=["owner"]),
        most_sets=F.max("sets"),
    )
    is_common = F.col("sets") > common_above
    overlaps = _count_rare_overlaps(members_with_counts.filter(~is_common))
    if (metrics["most_sets"] or 0) > common_above:
        overlaps = _add_common_overlaps(
            materialize(overlaps),
            members_with_counts.filter(is_common),
            limit,
            min_shared,
        )
    top_matches = _select_top_matches(overlaps, limit, min_shared)
    matches_with_name_a = materialize(
        top_matches.join(_suffix_columns(owners, "a").drop("size_a"), "owner_a")
    )
    names_b = _suffix_columns(owners, "b").drop("size_b")
    return lookup_join(
        matches_with_name_a, names_b, "owner_b", spread_by=["owner_a"]
    ).selectExpr(
        "name_a AS owner_a", "name_b AS owner_b", "shared", "similarity", "position"
    )


def _count_rare_overlaps(rare_members: DataFrame) -> DataFrame:
    """Count the rare members shared by each pair of sets, emitting both (a, b) and (b, a).

    A rare member has a bounded number of owners, which bounds the collected list and its pairs.
    """
    owner_list = F.sort_array(F.collect_list(F.struct("owner", "size"))).alias(
        "holders"
    )
    subsequent_owners = F.slice("holders", F.col("at") + 2, F.size("holders"))
    pair_counts = (
        rare_members.groupBy("member")
        .agg(owner_list)
        .select("holders", F.posexplode("holders").alias("at", "a"))
        .select("a", F.explode(subsequent_owners).alias("b"))
        .select("a.*", "b.*")
        .toDF(*_PAIR_COLUMNS)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )
    swapped_cols = [
        F.col(old).alias(new)
        for old, new in zip(_PAIR_COLUMNS[2:] + _PAIR_COLUMNS[:2], _PAIR_COLUMNS)
    ]
    return pair_counts.select(
        F.inline(F.array(F.struct(_PAIR_COLUMNS), F.struct(swapped_cols))), "shared"
    )


def _add_common_overlaps(
    overlaps: DataFrame, common_members: DataFrame, limit: int, min_shared: int
) -> DataFrame:
    """Add common members to the overlap of every pair that could rank in the top ``limit``.

    Common members can only increase similarity, so a set's ``limit``-th best similarity on rare
    members alone is a lower bound (``floor``) for its final matches. A pair is counted in full
    only if its maximum possible overlap would reach that bound.
    """
    lower_bounds = _select_top_matches(overlaps, limit, min_shared).filter(
        F.col("position") == limit
    )
    lower_bounds = materialize(
        lower_bounds.select("owner_a", F.col("similarity").alias("floor"))
    )
    common_summaries = materialize(
        common_members.groupBy("owner", "size").agg(
            F.count("*").alias("commons"), set_digest("member").alias("digest")
        )
    )
    common_candidates = _find_common_member_candidates(
        common_members, common_summaries, lower_bounds, limit, min_shared
    )
    pairs = materialize_if_costly(
        overlaps.unionByName(common_candidates.withColumn("shared", F.lit(0)))
        .groupBy(_PAIR_COLUMNS)
        .agg(F.max("shared").alias("rare"))
    )
    common_counts = common_summaries.select("owner", "commons")
    max_overlap = F.col("rare") + F.least("commons_a", "commons_b")
    stats_a = _suffix_columns(common_counts, "a").join(
        lower_bounds, "owner_a", "full_outer"
    )
    pairs_with_counts_b = lookup_join(
        pairs,
        _suffix_columns(common_counts, "b"),
        "owner_b",
        "left",
        spread_by=["owner_a"],
    )
    candidates = materialize(
        lookup_join(
            pairs_with_counts_b,
            stats_a,
            "owner_a",
            "left",
            spread_by=["owner_b"],
            skewed_like=pairs,
        )
        .fillna(0, ["commons_a", "commons_b", "floor"])
        .filter((max_overlap >= min_shared) & (_jaccard(max_overlap) >= F.col("floor")))
    )
    a, b = F.col("owner_a"), F.col("owner_b")
    a_has_fewer = F.col("commons_a") <= F.col("commons_b")
    probe_owner = F.when(a_has_fewer, a).otherwise(b)
    lookup_owner = F.when(a_has_fewer, b).otherwise(a)
    common_overlaps = _count_shared(
        candidates, common_members, probe_owner, lookup_owner
    ).select(*_PAIR_COLUMNS, "shared")
    rare_overlaps = candidates.select(*_PAIR_COLUMNS, F.col("rare").alias("shared"))
    return (
        rare_overlaps.unionByName(common_overlaps)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )


def _find_common_member_candidates(
    common_members: DataFrame,
    common_summaries: DataFrame,
    lower_bounds: DataFrame,
    limit: int,
    min_shared: int,
) -> DataFrame:
    """Find candidate pairs that may overlap only in common members.

    Among sets with identical common members, only the smallest few can rank on those alone. Prefix
    filtering also applies: a set that needs ``n`` shared members to reach its lower bound can skip
    its ``n - 1`` most frequent ones.
    """
    eligible_sets = common_summaries.filter(F.col("commons") >= min_shared)
    smallest_sets = top_per_group(
        eligible_sets, "position", ["size", "owner"], ["digest"], limit + 1
    )
    candidate_members = common_members.join(smallest_sets, "owner", "left_semi").drop(
        "sets"
    )
    required_overlap = F.greatest(
        F.lit(min_shared), F.floor(F.col("floor") * F.col("size_a"))
    )
    probe_members = materialize(
        _suffix_columns(
            with_row_number(
                common_members, "place", [-F.col("sets"), "member"], ["owner"]
            ),
            "a",
        )
        .join(lower_bounds, "owner_a", "left")
        .filter(F.col("place_a") >= required_overlap)
    )
    max_overlap = F.least("size_a", "size_b")
    return (
        tiled_join(
            probe_members,
            _suffix_columns(candidate_members, "b"),
            "member",
            spread_by="owner_a",
        )
        .filter(F.col("owner_a") != F.col("owner_b"))
        .filter(_jaccard(max_overlap) >= F.coalesce("floor", F.lit(0.0)))
        .select(_PAIR_COLUMNS)
    )


def _select_top_matches(overlaps: DataFrame, limit: int, min_shared: int) -> DataFrame:
    eligible_pairs = overlaps.filter(F.col("shared") >= min_shared)
    scored = eligible_pairs.withColumn("similarity", _jaccard(F.col("shared")))
    return top_per_group(
        scored, "position", [F.desc("similarity"), "owner_b"], ["owner_a"], limit
    )


def _count_shared(
    pairs: DataFrame, members: DataFrame, probe_owner: Column, lookup_owner: Column
) -> DataFrame:
    """For each pair, count the members of ``probe_owner`` that also belong to ``lookup_owner``."""
    memberships = members.select("owner", "member")
    expanded_pairs = lookup_join(
        pairs.withColumn("owner", probe_owner),
        memberships,
        "owner",
        spread_by=_PAIR_COLUMNS,
    )
    probes = materialize_if_costly(expanded_pairs.withColumn("owner", lookup_owner))
    return (
        lookup_join(
            probes,
            memberships,
            ["owner", "member"],
            "left_semi",
            spread_by=_PAIR_COLUMNS,
        )
        .groupBy(pairs.columns)
        .agg(F.count("*").alias("shared"))
    )


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    """Append ``suffix`` to every column name except ``member`` to mark one side of a pair."""
    return df.toDF(
        *[name if name == "member" else f"{name}_{suffix}" for name in df.columns]
    )


def _jaccard(overlap: Column) -> Column:
    return overlap / (F.col("size_a") + F.col("size_b") - overlap)
