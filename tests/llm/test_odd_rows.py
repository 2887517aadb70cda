"""Test all operators on duplicate rows, null IDs, column name collisions and empty tables."""

import random

import pytest
from pyspark.sql import functions as F

from playledger.llm.bpe import BytePairCodec, tokenize
from playledger.llm.chat import format_chats
from playledger.llm.exact_dedup import mark_exact_duplicates
from playledger.llm.fingerprints import compare_texts
from playledger.llm.jaccard import mark_near_duplicates
from playledger.llm.mixing import SourceMixer
from playledger.llm.quality import fit_quality_model, quality_score
from playledger.llm.substrings import remove_repeated_passages
from playledger.llm.suffixes import remove_repeated_bytes
from playledger.llm.toxicity import fit_toxicity_model, toxicity_score
from tests.llm.corpora import make_documents_df, generate_words
from tests.support.ahead import running_ahead
from tests.support.compare import values

ONE, OTHER = (" ".join(generate_words(random.Random(seed), 60)) for seed in (1, 2))
ROWS = [(1, ONE), (1, ONE), (1, OTHER), (None, OTHER), (None, None)]
INTERNAL_COLUMN_NAMES = [
    "doc",
    "variant",
    "_0",
    "_1",
    "positions",
    "cut",
    "count",
    "hash",
    "a.b",
    "label",
]


def make_scoring_operator(fit_fn, score_fn):
    def operator(docs):
        model = fit_fn(docs, docs.select("doc_id", F.lit(1).alias("label")), "label")
        return docs.withColumn("score", score_fn("text", model).between(0, 1))

    return operator


def tokenized(docs):
    return tokenize(docs, BytePairCodec([bytes([byte]) for byte in range(256)]))


BYTES_OF_ONE = len(ONE.encode())
BYTES_OF_OTHER = len(OTHER.encode())

# Case name -> (operator, output column to check, expected values for ROWS).
CASES = {
    "passages": (remove_repeated_passages, "n_removed", [0, 0, 0, 60, 0]),
    "bytes": (
        remove_repeated_bytes,
        "n_removed",
        [0, 0, BYTES_OF_OTHER, BYTES_OF_OTHER, 0],
    ),
    "exact": (mark_exact_duplicates, "kept", [True, False, True, False, True]),
    "near": (mark_near_duplicates, "kept", [True, False, True, False, True]),
    "mix": (lambda docs: SourceMixer(docs, [1]).usage(), "taken", [60, 0, 60, 60, 0]),
    "tokens": (tokenized, "n_tokens", [BYTES_OF_ONE] * 2 + [BYTES_OF_OTHER] * 2 + [0]),
    "prints": (
        lambda docs: compare_texts(docs, "text", own="text"),
        "near_own",
        [1.0] * 5,
    ),
    "chats": (lambda docs: format_chats(docs, "text"), "n_turns", [0] * 5),
    "quality": (
        make_scoring_operator(fit_quality_model, quality_score),
        "score",
        [True] * 5,
    ),
    "toxicity": (
        make_scoring_operator(fit_toxicity_model, toxicity_score),
        "score",
        [True] * 5,
    ),
}


def with_extra_columns(docs, output_column):
    extra_columns = dict.fromkeys(
        [*INTERNAL_COLUMN_NAMES, output_column.upper()], F.lit("given")
    )
    return docs.withColumns(extra_columns | {"source": F.lit(None).cast("string")})


@pytest.fixture(scope="module")
def checked(request, spark):
    def check_case(case, size):
        operator, output_column, expected_values = CASES[case]
        docs = with_extra_columns(
            make_documents_df(spark.newSession(), ROWS[:size]), output_column
        )
        passthrough = F.array_distinct(
            F.array(*[f"`{name}`" for name in INTERNAL_COLUMN_NAMES])
        )
        actual = values(operator(docs), "doc_id", "text", output_column, passthrough)
        expected = [
            (*row, value, ["given"]) for row, value in zip(ROWS[:size], expected_values)
        ]
        assert sorted(actual, key=repr) == sorted(expected, key=repr)

    with running_ahead(request, check_case) as wait_for:
        yield wait_for


@pytest.mark.parametrize("size", [len(ROWS), 0], ids=["odd rows", "empty table"])
@pytest.mark.parametrize("case", CASES)
def test_returns_result_per_row_and_preserves_other_columns(checked, case, size):
    checked(case=case, size=size)
