import random

import pytest

from playledger.llm.jobs import repeated_passages
from playledger.llm.substrings import remove_repeated_passages
from playledger.plain_sql import get_job_sql
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    generate_overlapping_texts,
    generate_words,
    query_documents,
)
from tests.support.compare import values


def brute_force_dedup(texts, window):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, removed_indices = (texts[doc_id] or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_indices.update(range(start, start + window))
            seen.add(passage)
        kept_words = [word for i, word in enumerate(words) if i not in removed_indices]
        result[doc_id] = len(words), len(removed_indices), kept_words
    return result


def collect_dedup_results(spark, texts, window=20):
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts, partitions=7), window
    )
    rows = collect_by_doc_id(result_df, "n_words", "n_removed", "kept_text")
    return {
        doc_id: (*counts, text.encode().split())
        for doc_id, (*counts, text) in rows.items()
    }


@pytest.mark.parametrize("window", [1, 7, 20])
def test_matches_brute_force(spark, window):
    texts = generate_overlapping_texts(seed=window)
    assert collect_dedup_results(spark, texts, window) == brute_force_dedup(
        texts, window
    )


def test_detects_window_length_duplicate_at_every_alignment(spark):
    words = generate_words(random.Random(1), 2000)
    texts = {0: " ".join(words)}
    texts |= {1 + i: " ".join(words[41 * i : 41 * i + 20]) for i in range(20)}
    texts |= {1 + i: " ".join(words[41 * i : 41 * i + 19]) for i in range(20, 40)}
    removed_counts = [
        counts[1] for _, counts in sorted(collect_dedup_results(spark, texts).items())
    ]
    assert removed_counts == [0] + [20] * 20 + [0] * 20


def test_detects_duplicates_at_end_of_long_text(spark):
    words = generate_words(random.Random(2), 150_000)
    texts = {1: " ".join(words + words[5:30]), 2: " ".join(words[-40:])}
    assert collect_dedup_results(spark, texts) == brute_force_dedup(texts, 20)


def test_preserves_whitespace_in_kept_text(spark):
    docs = make_documents_df(spark, {1: "a b c", 2: " x\n\na  b\tc y\nz a b c "})
    result = collect_by_doc_id(
        remove_repeated_passages(docs, window=3), "kept_text", "removed_spans"
    )
    assert result[2] == (
        " x\n\ny\nz ",
        [{"start": 1, "end": 4}, {"start": 6, "end": 9}],
    )


def test_job_matches_reference_sql(spark, sample):
    expected = query_documents(sample, get_job_sql(repeated_passages))
    assert values(repeated_passages(spark, sample)) == expected
