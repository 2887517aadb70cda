"""Tests for chat formatting. All conversations are synthetic."""

import json

from hypothesis import given
from hypothesis import strategies as st

from playledger.llm.chat import (
    END,
    START,
    format_chats,
    parse_turns,
    records_from_turns,
    render_turns,
    unescape_control_tokens,
)
from playledger.llm.chat_layouts import FieldTurnSpec, ChatLayout
from tests.support.compare import collect_records, values

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([START, END, "<", "|", "\\", "\n", "%", "é😀"])
).map("".join)


def collect_formatted_chats(spark, records, **options):
    df = spark.createDataFrame(enumerate(records), "at int, record string")
    return sorted(
        collect_records(format_chats(df, **options)), key=lambda row: row["at"]
    )


def test_layouts_yield_same_turns_and_distinct_fingerprints(spark):
    records = [
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
        {
            "messages": [
                {"role": role, "content": [{"text": text}]} for role, text in EXCHANGE
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        {
            "contents": [
                {"role": "user", "parts": ["Q"]},
                {"role": "model", "parts": ["A"]},
            ]
        },
        {"instruction": "Q", "input": "", "output": "A"},
        {"prompt": "Q", "completion": "A"},
        {"prompt": "Q", "completion": "A", "meta": {"stars": 5}},
        {"question": "Q", "answer": "A", "system": None},
    ]
    rows = collect_formatted_chats(spark, map(json.dumps, records))
    assert [parse_turns(row["formatted"]) for row in rows] == [EXCHANGE] * len(records)
    assert len({row["fingerprint"] for row in rows}) == len(records)


def test_fingerprint_ignores_values_and_field_order(spark):
    first, second = collect_formatted_chats(
        spark,
        [
            '{"system": "S", "instruction": "Do", "input": "this", "output": 42}',
            '{"output": null, "input": null, "instruction": "\\ud800", "system": ""}',
        ],
    )
    assert first["fingerprint"] == second["fingerprint"]
    expected_turns = [("system", "S"), ("user", "Do\n\nthis"), ("assistant", "42")]
    assert parse_turns(first["formatted"]) == expected_turns
    assert parse_turns(second["formatted"]) == [("user", "?"), ("assistant", "")]


def test_custom_layout_reads_nested_fields(spark):
    layout = ChatLayout(
        "ticket",
        [
            FieldTurnSpec("user", ["case.asked"]),
            FieldTurnSpec("assistant", ["case.told"]),
        ],
    )
    (row,) = collect_formatted_chats(
        spark, ['{"case": {"asked": "Q", "told": "A"}}'], layouts=[layout]
    )
    assert (row["layout"], parse_turns(row["formatted"])) == ("ticket", EXCHANGE)


def test_invalid_records_are_retained_with_no_turns(spark):
    rows = collect_formatted_chats(
        spark, [None, "", "{torn", "[1]", '{"other": 1}', "[" * 100_000]
    )
    assert {(row["layout"], row["n_turns"], row["formatted"]) for row in rows} == {
        (None, 0, "")
    }


@given(st.lists(st.tuples(st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS)))
def test_turns_round_trip_and_mask_covers_only_assistant_content(turns):
    text, spans = render_turns(turns, ["assistant"])
    assert parse_turns(text) == turns
    assert text.count(START) == text.count(END) == len(turns)
    responses = [content for role, content in turns if role == "assistant"]
    assert [
        unescape_control_tokens(text[start:end]) for start, end in spans
    ] == responses


def test_turns_with_nulls_ties_and_duplicates_are_split_into_ordered_parts(spark):
    long_text = "long " * 300_000
    ordered_turns = [
        (None, "system", "S"),
        (0, None, None),
        (1, "user", "a"),
        (1, "user", "a"),
    ]
    ordered_turns += [(1, "user", "b"), (2, "assistant", long_text), (7, "user", "")]
    turns_df = spark.createDataFrame(
        [(None, *row) for row in reversed(ordered_turns)], TURNS_SCHEMA
    )
    name_collision_df = turns_df.selectExpr("*", "1 AS part", "2 AS record")
    parts = values(
        format_chats(records_from_turns(name_collision_df, 2)), "part", "formatted"
    )
    assert [part for part, _ in parts] == [None, 0, 1, 3]
    full_text = "".join(text for _, text in parts)
    assert parse_turns(full_text) == [
        (role or "", text or "") for _, role, text in ordered_turns
    ]


def test_empty_input_yields_no_rows(spark):
    assert (
        values(
            format_chats(records_from_turns(spark.createDataFrame([], TURNS_SCHEMA)))
        )
        == []
    )
