from pyspark.sql import functions as F

from playledger.llm.exact_dedup import mark_exact_duplicates
from playledger.llm.jobs import exact_duplicates
from playledger.plain_sql import get_job_sql
from tests.llm.corpora import collect_by_doc_id, make_documents_df, query_documents
from tests.support.compare import values
from tests.support.plans import get_executed_plan

LONG_TEXT = "long text " * 200_000
TEXTS = {
    1: "a b",
    2: "a\t\x0b\x0cb",
    3: "a\r\n b",
    4: "a b",
    5: "A b",
    6: None,
    7: "",
    8: " ",
    9: LONG_TEXT + "x",
    10: LONG_TEXT + "y",
    11: LONG_TEXT + "x",
}
CANONICAL_IDS = {1: 2, 2: 2, 3: 2, 4: 4, 5: 5, 6: 8, 7: 8, 8: 8, 9: 9, 10: 10, 11: 9}
EXPECTED = {
    doc_id: (
        canonical_id,
        list(CANONICAL_IDS.values()).count(canonical_id),
        doc_id == canonical_id,
    )
    for doc_id, canonical_id in CANONICAL_IDS.items()
}


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    marked_df = mark_exact_duplicates(make_documents_df(spark, TEXTS))
    assert collect_by_doc_id(marked_df, "keep_id", "group_size", "kept") == EXPECTED


def test_distinguishes_texts_with_hash_collisions(spark, at_scale):
    marked_df = mark_exact_duplicates(
        make_documents_df(spark, TEXTS), content_hash=lambda _: F.lit(0)
    )
    assert collect_by_doc_id(marked_df, "keep_id", "group_size", "kept") == EXPECTED


def test_counts_all_duplicate_rows_and_keeps_one(spark):
    rows = [(2, "a"), (2, "a"), (2, "b"), (None, "a"), (None, "c"), (None, "c")]
    assert values(mark_exact_duplicates(make_documents_df(spark, rows))) == [
        (None, "a", 2, 3, False),
        (None, "c", None, 2, False),
        (None, "c", None, 2, True),
        (2, "a", 2, 3, False),
        (2, "a", 2, 3, True),
        (2, "b", 2, 1, True),
    ]


def test_job_matches_reference_sql_and_uses_no_python_udfs(spark, sample):
    result = exact_duplicates(spark, sample)
    assert values(result) == query_documents(sample, get_job_sql(exact_duplicates))
    assert "Python" not in get_executed_plan(result)
