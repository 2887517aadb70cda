"""Exact Jaccard self-join on word n-grams using vertical partitioning (Rong et al., 2017).

All n-grams are ordered globally, rarest first, and range-partitioned into fragments. This splits
each document's set into segments. The overlap of two documents is computed separately in each
fragment, and the partial overlaps are summed per pair.

Three lossless filters prune the candidate pairs. Identical sets are deduplicated before the join.
Prefix filtering pairs two sets only if their first shared n-gram occurs early enough in both.
When only connected components are needed, sets are first linked to a few pivots, and pairs
within an already connected component are then skipped.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.documents import DOC_KEY, Documents
from playledger.llm.shingles import build_shingle_sets
from playledger.operators.graphs import connected_components
from playledger.operators.skew import lookup_join, materialize_if_costly, tiled_join
from playledger.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

# An n-gram's global sort key (``place``) is its log frequency followed by this many hash bits.
_HASH_BITS = 57


def mark_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    fragments: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and a ``kept`` flag to every row.

    Each document becomes a set of ``width``-word shingles, with ASCII letters lowercased; shorter
    texts produce one shingle. Two documents are linked if their Jaccard similarity is at least
    ``threshold``. Each connected component is identified by its smallest id, and that row is kept.

    Text that is null or has no words has an empty set and matches nothing. Long texts are not
    truncated. Only one copy of a duplicated row is kept. See :class:`Documents` for the handling
    of null ids, column name collisions and empty input.
    """
    documents = Documents(docs, id_column, text_column)
    return documents.result(
        documents.rows_with(_find_components(documents, threshold, width, fragments)),
        n_shingles="size",
        component_id=documents.id_of(F.col("component.doc")),
        kept=(F.col("component") == F.struct(*DOC_KEY)) & F.col("first_copy"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    fragments: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`mark_near_duplicates` keeps, with only the input columns."""
    documents = Documents(docs, id_column, text_column)
    components = _find_components(documents, threshold, width, fragments)
    duplicates = components.filter(F.col("component") != F.struct(*DOC_KEY))
    return documents.result(
        documents.distinct_rows.join(duplicates, DOC_KEY, "left_anti")
    )


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    fragments: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all links defined by :func:`mark_near_duplicates`, as class pairs and class members.

    Documents with identical sets form an equivalence class, identified by its smallest id. Pairs
    have ``class_id``, a greater ``other_id`` and ``similarity``. Members have ``doc_id``,
    ``class_id`` and ``n_links``, the number of other documents they link to. The link count is
    quadratic in the size of a near-duplicate cluster, so prefer components when they are enough.
    """
    documents = Documents(docs, id_column, text_column)
    join = _FragmentJoin(documents, _threshold_to_fraction(threshold), width, fragments)
    links = materialize(join.all_links())
    members = materialize(join.per_document())
    members_with_counts = lookup_join(
        members, _count_links(links, members), "node", "left", spread_by=DOC_KEY
    )
    pairs = links.select(
        documents.id_of(F.col("node.doc")).alias("class_id"),
        documents.id_of(F.col("target.doc")).alias("other_id"),
        "similarity",
    )
    return pairs, members_with_counts.select(
        documents.id_of(F.col("doc")).alias("doc_id"),
        documents.id_of(F.coalesce("node.doc", "doc")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _count_links(links: DataFrame, members: DataFrame) -> DataFrame:
    """For each node, count the other documents in its class plus all those in linked classes."""
    class_sizes = members.dropna().groupBy(F.col("node").alias("target")).count()
    edges = links.select("node", "target")
    adjacency = edges.union(edges.select("target", "node")).union(
        class_sizes.select("target", "target")
    )
    with_sizes = lookup_join(adjacency, class_sizes, "target", spread_by=["node"])
    return with_sizes.groupBy("node").agg((F.sum("count") - 1).alias("n_links"))


def _find_components(
    documents: Documents, threshold: float, width: int, fragments: int
) -> DataFrame:
    """Return each document's key, set ``size`` and ``component`` (its cluster's smallest key)."""

    def compute() -> DataFrame:
        join = _FragmentJoin(
            documents, _threshold_to_fraction(threshold), width, fragments
        )
        component_key = F.coalesce("component", "node", F.struct(*DOC_KEY)).alias(
            "component"
        )
        return join.per_document(join.components()).select(
            *DOC_KEY, "size", component_key
        )

    return materialize_with_cleanup(documents.spark, compute)


def _threshold_to_fraction(threshold: float) -> Fraction:
    """Convert the threshold to a fraction so rounding cannot drop pairs exactly on the boundary."""
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return ratio


class _FragmentJoin:
    """A self-join of distinct shingle sets, each a ``node`` keyed by its smallest document key."""

    def __init__(
        self, documents: Documents, ratio: Fraction, width: int, fragments: int
    ) -> None:
        self._share, self._whole = ratio.as_integer_ratio()
        self._documents = materialize_with_cleanup(
            documents.spark, lambda: build_shingle_sets(documents, width, ratio)
        )
        self._sets = materialize(
            self._documents.filter(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.min(F.struct(*DOC_KEY)).alias("node"),
                F.any_value("size").alias("size"),
                F.any_value("shared").alias("shared"),
            )
        )
        self._segmented = materialize_with_cleanup(
            documents.spark, lambda: self._in_segments(fragments)
        )

    def per_document(self, node_results: DataFrame | None = None) -> DataFrame:
        """Return each document's key and set ``size``, plus node and node results for candidates."""
        sets = self._sets.select("digest", "node")
        sets = (
            sets
            if node_results is None
            else materialize_if_costly(sets.join(node_results, "node", "left"))
        )
        documents = self._documents.drop("shared")
        is_isolated = F.col("digest").isNull()
        candidates = lookup_join(
            documents.filter(~is_isolated), sets, "digest", spread_by=DOC_KEY
        )
        return candidates.unionByName(
            documents.filter(is_isolated), allowMissingColumns=True
        ).drop("digest")

    def all_links(self) -> DataFrame:
        postings = self._postings().withColumn("component", F.col("node"))
        return self._links(_pair_across_components(postings))

    def components(self) -> DataFrame:
        """Label each candidate node with the smallest node in its connected component."""
        postings = self._postings()
        nodes = self._segmented.select("node")
        pivot_components = connected_components(
            nodes, self._links(_pair_with_pivots(postings))
        ).drop("size")
        labelled = materialize(postings.drop("pivots").join(pivot_components, "node"))
        cross_links, metrics = materialize_with_metrics(
            self._links(_pair_across_components(labelled)), links=F.count("*")
        )
        if not metrics["links"]:
            return pivot_components
        component_links = pivot_components.select(
            "node", F.col("component").alias("target")
        )
        return connected_components(
            nodes, component_links.union(cross_links.drop("similarity"))
        ).drop("size")

    def _in_segments(self, fragments: int) -> DataFrame:
        """Encode each set's shared n-grams as sort keys, in one sorted array per fragment."""
        shingles = self._sets.select(
            "node.*", "size", F.explode("shared").alias("shingle")
        )
        counts = shingles.groupBy("shingle").count().filter("count > 1")
        log_counts = materialize(
            counts.select("shingle", F.floor(F.log2("count")).alias("level"))
        )
        sort_key = F.shiftleft("level", _HASH_BITS) + F.shiftrightunsigned(
            "shingle", 64 - _HASH_BITS
        )
        quantiles = [i / fragments for i in range(fragments)]
        boundaries = (
            log_counts.agg(F.percentile_approx(sort_key, quantiles, 100)).first()[0]
            or []
        )

        def build_segment(low: int, high: int) -> Column:
            return F.filter("places", lambda key: (key >= low) & (key < high))

        segments = [
            build_segment(*bounds)
            for bounds in pairwise([0, *boundaries[1:], 2**63 - 1])
        ]
        return (
            lookup_join(shingles, log_counts, "shingle", spread_by=DOC_KEY)
            .groupBy(*DOC_KEY, "size")
            .agg(
                F.sort_array(F.collect_list(sort_key)).alias("places"),
                F.sum("level").alias("sum"),
            )
            .filter(
                F.size("places").cast("bigint") * self._whole
                >= F.col("size") * self._share
            )
            .select(
                F.struct(*DOC_KEY).alias("node"),
                "size",
                (F.col("sum") / F.col("size")).alias("commonness"),
                F.array(*segments).alias("segments"),
            )
        )

    def _postings(self) -> DataFrame:
        """Build an inverted index of each set's prefix n-grams, with ``pivots`` per posting list.

        If a posting is a pair's first shared n-gram, the overlap is at most the remaining suffix,
        which gives ``reach``, an upper bound on the other set's size. The pivots are the set with
        the most frequent n-grams (usually the source of near duplicates) and one sampled by hash.
        """
        sort_keys = F.flatten("segments")
        size = F.col("size")
        min_overlap = F.floor((size * self._share + self._whole - 1) / self._whole)
        prefix = F.slice(
            sort_keys, 1, (F.col("n_places") - min_overlap + 1).cast("int")
        )
        suffix_length = F.col("n_places") - F.col("at")
        postings = (
            self._segmented.withColumn("n_places", F.size(sort_keys).cast("bigint"))
            .select("*", F.posexplode(prefix).alias("at", "place"))
            .withColumn(
                "reach",
                F.floor(suffix_length * (self._share + self._whole) / self._share)
                - size,
            )
            .select("place", "node", "size", "reach", "commonness")
        )

        posting = F.struct("node", "size", "reach").alias("posting")
        pivot_scores = F.col("commonness"), F.xxhash64("node")
        posting_stats = postings.groupBy("place").agg(
            F.count("*").alias("count"),
            F.min("size").alias("least_size"),
            F.array(
                *[
                    F.max(F.struct(score.cast("double").alias("merit"), posting))
                    for score in pivot_scores
                ]
            ).alias("pivots"),
        )
        joined = lookup_join(
            postings,
            materialize(posting_stats.filter("count > 1")),
            "place",
            spread_by=["node"],
        )
        candidates = joined.filter("reach >= least_size")
        return materialize(
            candidates.select("place", "node", "size", "reach", "pivots")
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Sum the partial overlaps of candidate pairs and keep those that meet the threshold."""
        pairs = materialize(pairs)
        segments = self._segmented.select(
            "node", "size", F.posexplode("segments").alias("fragment", "segment")
        ).filter(F.size("segment") > 0)
        target_segments = segments.toDF(
            "target", "target_size", "fragment", "target_segment"
        )
        pair_fragments = pairs.join(segments.select("node", "fragment"), "node")
        with_node_segments = lookup_join(pairs, segments, "node", spread_by=["target"])
        segment_pairs = lookup_join(
            with_node_segments,
            target_segments,
            ["target", "fragment"],
            spread_by=["node"],
            skewed_like=pair_fragments,
        )
        partial_overlap = F.size(F.array_intersect("segment", "target_segment"))
        overlap = F.col("overlap")
        union_size = F.col("size") + F.col("target_size") - overlap
        return (
            segment_pairs.groupBy("node", "target", "size", "target_size")
            .agg(F.sum(partial_overlap).alias("overlap"))
            .filter(overlap * self._whole >= union_size * self._share)
            .select("node", "target", (overlap / union_size).alias("similarity"))
        )


def _pair_with_pivots(postings: DataFrame) -> DataFrame:
    """Pair each set with its highest-scoring candidate pivot of each kind."""
    pivot_candidates = postings.select(
        "node", "size", "reach", F.posexplode("pivots").alias("kind", "pivot")
    )
    best_pivots = (
        pivot_candidates.filter(_is_candidate_pair(F.col("pivot.posting")))
        .groupBy("node", "kind")
        .agg(F.max("pivot")["posting"].alias("other"))
    )
    return _distinct_pairs(best_pivots)


def _pair_across_components(postings: DataFrame) -> DataFrame:
    """Generate candidate pairs that share a posting list but belong to different components.

    One side of the join excludes each posting list's largest component, so that component's
    postings are never joined with each other.
    """
    largest_components = (
        postings.groupBy("place", "component")
        .count()
        .groupBy("place")
        .agg(
            F.max(F.struct("count", "component")).alias("top"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
        .select("place", F.col("top.component").alias("largest"))
    )
    columns = ["node", "size", "reach", "component"]
    multi_component_postings = materialize(
        lookup_join(
            postings.select("place", *columns),
            materialize(largest_components),
            "place",
            spread_by=["node"],
        )
    )
    outside_largest = multi_component_postings.filter("component != largest").select(
        "place", F.struct(*columns).alias("other")
    )
    joined = tiled_join(
        multi_component_postings.drop("largest"),
        outside_largest,
        "place",
        spread_by="node",
    )
    is_cross_component = F.col("component") != F.col("other.component")
    return _distinct_pairs(
        joined.filter(is_cross_component & _is_candidate_pair(F.col("other")))
    )


def _is_candidate_pair(other: Column) -> Column:
    within_size_bounds = (other["size"] <= F.col("reach")) & (
        F.col("size") <= other["reach"]
    )
    return within_size_bounds & (other["node"] != F.col("node"))


def _distinct_pairs(df: DataFrame) -> DataFrame:
    endpoints = "node", "other.node"
    return df.select(
        F.least(*endpoints).alias("node"), F.greatest(*endpoints).alias("target")
    ).distinct()
