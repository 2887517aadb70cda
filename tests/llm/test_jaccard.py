import random
from itertools import combinations

import pytest

from playledger.llm import jaccard
from playledger.llm.jaccard import (
    drop_near_duplicates,
    mark_near_duplicates,
    find_similar_pairs,
)
from playledger.llm.jobs import near_duplicates
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    generate_overlapping_texts,
    generate_words,
    read_sample_column,
)
from tests.support.compare import values


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_components(texts, threshold_percent=80, width=5):
    """Return each document's shingle count and connected component, and each edge's Jaccard similarity."""
    shingles = {
        doc_id: make_shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    edges, components = {}, {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        union_size = len(shingles[left_id]) + len(shingles[right_id]) - overlap
        if overlap and 100 * overlap >= threshold_percent * union_size:
            edges[left_id, right_id] = overlap / union_size
            low, high = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in shingles
    }, edges


def collect_components(spark, texts, **options):
    marked_df = mark_near_duplicates(make_documents_df(spark, texts), **options)
    return collect_by_doc_id(marked_df, "n_shingles", "component_id")


@pytest.mark.parametrize(
    ("percent", "width", "fragments"), [(80, 5, 4), (35, 2, 7), (100, 1, 1)]
)
def test_components_match_brute_force(spark, percent, width, fragments):
    texts = generate_overlapping_texts(seed=percent, count=300)
    result = collect_components(
        spark, texts, threshold=percent / 100, width=width, fragments=fragments
    )
    assert result == brute_force_components(texts, percent, width)[0]


def test_small_vocabulary_matches_brute_force_with_large_scale_plans(spark, at_scale):
    rng = random.Random(6)
    texts = {
        doc_id: " ".join(rng.choices("abcdefghijklMN", k=9)) for doc_id in range(150)
    }
    assert (
        collect_components(spark, texts, width=1)
        == brute_force_components(texts, width=1)[0]
    )


def test_pairs_and_members_cover_all_edges(spark):
    texts = generate_overlapping_texts(seed=7, count=200)
    pairs, members = find_similar_pairs(make_documents_df(spark, texts))
    edges = brute_force_components(texts)[1]
    class_ids = dict(values(members, "doc_id", "class_id"))
    assert collect_by_doc_id(members, "n_links") == {
        doc_id: (sum(doc_id in pair for pair in edges),) for doc_id in texts
    }
    duplicate_pairs = {
        (class_ids[doc_id], doc_id) for doc_id in texts if class_ids[doc_id] != doc_id
    }
    assert all(edges[pair] == 1 for pair in duplicate_pairs)
    cross_class_edges = {
        (*sorted(map(class_ids.get, pair)), similarity)
        for pair, similarity in edges.items()
        if similarity < 1
    }
    assert values(pairs) == sorted(cross_class_edges)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(8)
    words_a = generate_words(rng, 104)
    words_b = generate_words(rng, 104)
    long_doc = generate_words(rng, 60_000)
    word_lists = [
        words_a,
        words_a[:84],
        words_b,
        words_b[:83],
        long_doc,
        apply_random_edits(rng, long_doc, 50),
    ]
    word_lists += [
        long_doc[:30_000] + generate_words(rng, 30_000),
        ["ÀB", "c"],
        ["Àb", "C"],
        ["àb", "c"],
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, word_lists)))
    assert [row[0] for row in values(drop_near_duplicates(docs), "doc_id")] == [
        0,
        2,
        3,
        4,
        6,
        7,
        9,
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(9)
    pair_counts = []
    original_links = jaccard._FragmentJoin._links
    base_words = generate_words(rng, 300)
    texts = {
        doc_id: " ".join(apply_random_edits(rng, base_words, 1))
        for doc_id in range(600)
    }

    def spy_on_links(join, pairs):
        pair_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard._FragmentJoin, "_links", spy_on_links)
    assert {
        component for _, component in collect_components(spark, texts).values()
    } == {0}
    assert sum(pair_counts) <= 2 * len(texts)


def test_job_matches_brute_force(spark, sample):
    expected = brute_force_components(read_sample_column(sample, "documents", "text"))[
        0
    ]
    assert (
        collect_by_doc_id(near_duplicates(spark, sample), "n_shingles", "component_id")
        == expected
    )
