from hashlib import sha512

import numpy as np
import pytest
from pyspark.sql import functions as F

from playledger.llm.fingerprints import (
    aggregate_fingerprints,
    compare_texts,
    fingerprint,
    add_paragraphs,
    remove_paragraphs,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from tests.support.compare import values
from tests.support.plans import get_executed_plan


def compute_reference_fingerprint(text):
    total = np.zeros(64, np.int64)
    for paragraph in filter(None, (text or "").split("\n")):
        digest = b"".join(
            sha512(f"{block}{paragraph}".encode()).digest() for block in range(2)
        )
        total += 2 * np.frombuffer(digest, ">u2").astype(np.int64) - 65535
    return total.astype(">u4").tobytes().hex()


def make_lines(start, count):
    return "\n".join(f"line {number}" for number in range(start, start + count))


def test_fingerprint_matches_reference_implementation(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, make_lines(0, 20_000), "a\n\na\nb"]))
    result = make_documents_df(spark, texts).select("doc_id", fingerprint("text"))
    assert dict(values(result)) == {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in texts.items()
    }
    assert "Python" not in get_executed_plan(result)


def test_fingerprint_ignores_paragraph_order_but_not_duplicates():
    assert (
        compute_reference_fingerprint("a\nb\nc")
        == compute_reference_fingerprint("c\na\n\nb\n")
        != compute_reference_fingerprint("a\nb\nc\nc")
    )


def test_adds_and_removes_paragraphs_without_original_text(spark):
    fingerprints_df = spark.createDataFrame(
        [(compute_reference_fingerprint("a\nb\nb"),), (None,)], "known string"
    )
    updated = remove_paragraphs(add_paragraphs("known", F.lit("c\nd")), F.lit("b\na"))
    assert values(fingerprints_df.select(updated)) == [
        (None,),
        (compute_reference_fingerprint("b\nc\nd"),),
    ]


def test_aggregated_fingerprint_covers_all_paragraphs_in_group(spark):
    docs = make_documents_df(
        spark, [(1, "a\nb"), (1, "c"), (1, None), (None, "b\nc"), (None, "a")]
    )
    aggregated_df = aggregate_fingerprints(
        docs.withColumn("own", fingerprint("text")), ["doc_id"], "own"
    )
    assert values(aggregated_df) == [
        (None, compute_reference_fingerprint("a\nb\nc")),
        (1, compute_reference_fingerprint("a\nb\nc")),
    ]


def test_similarity_approximates_paragraph_overlap(spark):
    pairs = [
        (shift, make_lines(100 * i, 20), make_lines(100 * i + shift, 20), "clash")
        for shift in (0, 10, 20)
        for i in range(50)
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (0, None, "", "")], ["shift", "a", "b", "fingerprint"]
    )
    similarity_df = compare_texts(pairs_df, "a", other="b")
    means = dict(values(similarity_df.groupBy("shift").avg("near_other")))
    assert means == {
        0: 1.0,
        10: pytest.approx(0.5, abs=0.05),
        20: pytest.approx(0.05, abs=0.05),
    }
    assert all(
        0 <= similarity <= 1 for (similarity,) in values(similarity_df, "near_other")
    )
