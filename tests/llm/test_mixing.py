import random
from collections import Counter

import pytest

from playledger.llm import mixing
from playledger.llm.jobs import source_mix
from playledger.llm.mixing import SourceMixer
from tests.support.compare import collect_records, values
from tests.support.work import watched_work

SCHEMA = "doc_id bigint, source string, text string"


def make_corpus_df(spark, doc_counts):
    rng = random.Random(1)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(i, source, "w " * rng.randrange(20)) for i, source in enumerate(sources)]
    return spark.createDataFrame(rows, SCHEMA)


def compute_reference_targets(sizes, weights, budget, epochs):
    capped = {}
    while len(capped) < len(sizes):
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source for source in shares if shares[source] > epochs * sizes[source]
        ]
        if not over_cap:
            return capped | shares
        capped |= {source: epochs * sizes[source] for source in over_cap}
    return capped


def assert_follows_targets(usage_df):
    rows = collect_records(usage_df)
    sizes = Counter()
    sampled = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled[row["source"]] += row["taken"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = compute_reference_targets(sizes, weights, 1.5, 2)
    max_doc_size = max(row["size"] for row in rows)
    for row in rows:
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    for source, target in targets.items():
        assert target - max_doc_size <= sampled[source] <= 1.05 * target
    assert 0 <= 1.5 * sizes.total() - sampled.total() <= max_doc_size


def test_caps_small_sources_and_redistributes_remaining_budget(spark, at_scale):
    docs = make_corpus_df(
        spark, {"a": 20, "B": 900, "": 150, "é": 200, "😀": 5, "￿": 90, None: 300}
    )
    assert_follows_targets(SourceMixer(docs, (3, 1, 2), 1.5, 2).usage())


def test_source_mix_job_meets_targets(spark, sample):
    assert_follows_targets(source_mix(spark, sample))


def test_mix_is_evenly_interleaved_and_deterministic(spark):
    docs = make_corpus_df(spark, {"a": 600, None: 600, "unlisted": 50})
    weights = {"a": 3, None: 1}
    rows = collect_records(SourceMixer(docs, weights, epochs=2).rows("position"))
    assert [row["position"] for row in rows] == list(range(1, len(rows) + 1))
    for start in range(0, len(rows) - 200, 200):
        word_counts = Counter()
        for row in rows[start : start + 200]:
            word_counts[row["source"]] += len(row["text"].split())
        assert word_counts["a"] / word_counts.total() == pytest.approx(0.75, abs=0.02)
        assert "unlisted" not in word_counts
    assert (
        collect_records(
            SourceMixer(docs.repartition(5), weights, epochs=2).rows("position")
        )
        == rows
    )


def test_counts_words_in_edge_case_texts_and_skips_duplicate_rows(spark):
    rows = [
        (1, "a", None),
        (2, "b", "w " * 400_000),
        (3, "b", " x\ty\n"),
        (3, "b", " x\ty\n"),
    ]
    usage_df = SourceMixer(
        spark.createDataFrame(rows, SCHEMA), [1], budget=5, epochs=2
    ).usage()
    assert values(usage_df, "doc_id", "size", "taken") == [
        (1, 0, 0),
        (2, 400_000, 800_000),
        (3, 2, 0),
        (3, 2, 4),
    ]


@pytest.mark.parametrize("budget", [0.25, 1.5])
def test_shuffles_text_only_once_per_output_row(spark, at_scale, budget):
    # Use random hex strings so that shuffle compression cannot shrink them.
    rng = random.Random(1)
    input_rows = [(i, "aab"[i % 3], rng.randbytes(4_000).hex()) for i in range(300)]
    mixer = SourceMixer(
        spark.createDataFrame(input_rows, SCHEMA), (3, 1), budget, epochs=2
    )
    with watched_work(spark) as metrics:
        rows = collect_records(mixer.rows())
    assert len(rows) == budget * len(input_rows)
    assert metrics.shuffled_bytes < 1.2 * sum(len(row["text"]) for row in rows)


def test_mix_is_independent_of_number_of_sources_joined_by_key(
    spark, at_scale, monkeypatch
):
    docs = make_corpus_df(
        spark, {"a": 300, None: 200, "": 50} | {f"small {i}": 2 for i in range(20)}
    )
    edge_case_rows = [(1, "b", "same id"), (None, None, "no id"), (None, "a", None)] * 2
    mixer = SourceMixer(
        docs.union(spark.createDataFrame(edge_case_rows, SCHEMA)),
        (3, 1, 2, 0),
        2.5,
        4,
        seed=7,
    )
    rows = collect_records(mixer.rows("position"))
    word_counts = Counter()
    assert [row["position"] for row in rows] == list(range(1, len(rows) + 1))
    for row in rows:
        word_counts[row["doc_id"], row["text"]] += len((row["text"] or "").split())
    usage = values(mixer.usage().filter("taken > 0"), "doc_id", "text", "taken")
    assert +word_counts == {(doc_id, text): n_words for doc_id, text, n_words in usage}
    for max_runs in (100, 0):
        monkeypatch.setattr(mixing, "_MAX_RUNS", max_runs)
        assert collect_records(mixer.rows("position")) == rows
