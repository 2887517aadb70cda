"""Tests that batch merges produce the same result as applying rows sequentially."""

from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.operators.merge import (
    INSERTED,
    KEPT,
    UPDATED,
    first_per_key,
    last_per_key,
    upsert,
)
from tests.support.compare import values

keys = st.sampled_from(["a", "A", "a ", "", "b"])
contents = st.tuples(
    st.none() | st.integers(0, 2), st.none() | st.sampled_from(["", "x"])
)
writes = st.lists(st.tuples(keys, contents), max_size=12)
few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)


def make_df(spark, pairs):
    rows = [(key, *content, seq_num) for seq_num, (key, content) in enumerate(pairs)]
    return spark.createDataFrame(
        rows[::-1], "key string, number int, text string, turn int"
    )


@few_examples
@given(stored=st.dictionaries(keys, contents), incoming=writes)
def test_upsert_matches_sequential_upserts(spark, stored, incoming):
    expected = {key: (*content, KEPT) for key, content in stored.items()}
    for key, content in incoming:
        expected[key] = (*content, UPDATED if key in stored else INSERTED)
    latest_df = last_per_key(make_df(spark, incoming), ["key"], ["turn"]).drop("turn")
    merged_df = upsert(make_df(spark, stored.items()).drop("turn"), latest_df, ["key"])
    assert values(merged_df) == [(key, *expected[key]) for key in sorted(expected)]


def test_insert_only_columns_keep_their_first_value_even_if_null(spark):
    stored_df = make_df(spark, [("a", (None, "old")), ("b", (1, "old"))])
    incoming_df = make_df(spark, [("a", (2, None)), ("c", (3, "new"))])
    merged_df = upsert(stored_df, incoming_df, ["key"], insert_only=["number"])
    assert values(merged_df, "key", "number", "text") == [
        ("a", None, None),
        ("b", 1, "old"),
        ("c", 3, "new"),
    ]


@few_examples
@given(incoming=writes)
def test_first_per_key_matches_sequential_insert_if_absent(spark, incoming):
    expected = {}
    for key, content in incoming:
        expected.setdefault(key, content)
    earliest_df = first_per_key(make_df(spark, incoming), ["key"], ["turn"]).drop(
        "turn"
    )
    assert values(earliest_df) == [(key, *expected[key]) for key in sorted(expected)]
