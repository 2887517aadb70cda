import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from playledger.llm.jobs import repeated_bytes
from playledger.llm.prefix_doubling import run_prefix_doubling
from playledger.llm.suffixes import remove_repeated_bytes
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    generate_overlapping_texts,
    generate_words,
    read_sample_column,
)
from tests.support.compare import values
from tests.support.sessions import make_isolated_session

# Force identical pairs to span multiple Arrow batches and partitions.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def brute_force_dedup(texts, length):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    starts = {doc_id: range(len(data) - length + 1) for doc_id, data in encoded.items()}
    counts = Counter(
        data[i : i + length] for doc_id, data in encoded.items() for i in starts[doc_id]
    )
    result = {}
    for doc_id, data in encoded.items():
        mask = bytearray(len(data))
        for i in starts[doc_id]:
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        result[doc_id] = len(data), len(data) - len(kept_bytes), spans, kept_bytes
    return result


def collect_dedup_results(spark, texts, length):
    result_df = remove_repeated_bytes(make_documents_df(spark, texts), length)
    return collect_by_doc_id(result_df, "n_bytes", "n_removed", "removed_spans", "kept")


@pytest.mark.parametrize("length", [8, 50, 200])
def test_matches_brute_force(spark, length):
    texts = generate_overlapping_texts(seed=length, count=200)
    assert collect_dedup_results(spark, texts, length) == brute_force_dedup(
        texts, length
    )


def test_matches_brute_force_on_two_letter_alphabet(spark):
    rng = random.Random(3)
    texts = {i: "".join(rng.choices("ab", [5, 1], k=150)) for i in range(200)}
    assert collect_dedup_results(spark, texts, 30) == brute_force_dedup(texts, 30)


def test_detects_window_length_match_inside_longer_duplicate(spark):
    text = (
        " ".join(generate_words(random.Random(4), 2000))
        .encode("ascii", "ignore")
        .decode()
    )
    texts = {-2: text, -1: text}
    texts |= {i: text[211 * i : 211 * i + 199 + i % 2] for i in range(50)}
    result = collect_dedup_results(
        make_isolated_session(spark, SMALL_BATCH_SETTINGS), texts, 200
    )
    assert [result[i][1] for i in range(50)] == [0, 200] * 25


def test_detects_duplicates_at_end_of_long_text(spark):
    text = " ".join(generate_words(random.Random(5), 50_000))
    texts = {1: text + text[10:400], 2: text[-300:], 3: "z" * 100_000}
    assert collect_dedup_results(spark, texts, 200) == brute_force_dedup(texts, 200)


def test_prefix_doubling_ranks_frequent_pair_consistently_across_partitions(spark):
    boundaries = list(range(0, 90, 10))
    rows = [
        (doc_id, 0, boundaries, [1, 2, 3, 4, 5, 6, 7, 8 + doc_id // 2, None])
        for doc_id in range(41)
    ]
    sequences_df = make_isolated_session(spark, SMALL_BATCH_SETTINGS).createDataFrame(
        rows, "doc bigint, variant bigint, cuts array<int>, symbols array<bigint>"
    )
    expected = [(doc_id, 0, 80, True) for doc_id in range(40)] + [(40, 40, 80, False)]
    assert (
        values(run_prefix_doubling(sequences_df, 80), "doc", "start", "end", "repeated")
        == expected
    )


def test_job_matches_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    expected = brute_force_dedup(read_sample_column(folder, "documents", "text"), 200)
    assert values(repeated_bytes(spark, folder)) == [
        (doc_id, n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, (n_bytes, n_removed, spans, kept_bytes) in sorted(expected.items())
    ]
