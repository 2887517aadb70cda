"""Tests that run each pipeline step through the CLI. All texts and chat turns are synthetic."""

import json
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playledger.llm.bpe import read_ranks
from playledger.llm.cli import main
from tests.llm.corpora import read_sample_column


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a step on a list of rows or a table path and returns the output rows."""
    paths = (str(tmp_path / f"table{i}") for i in count())

    def run_step(step, table, *options):
        if isinstance(table, list):
            pq.write_table(pa.Table.from_pylist(table), table := next(paths))
        output_path = next(paths)
        assert main([step, table, output_path, *options]) == 0
        return pq.read_table(output_path).to_pylist()

    return run_step


def make_document_rows(*texts):
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def get_texts_by_doc_id(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def test_steps_can_be_chained(run):
    rows = run(
        "drop_copies",
        make_document_rows("a b c d e", "ab cde", "a b c d e f", "x b c d y", None),
    )
    assert set(get_texts_by_doc_id(rows)) == {0, 2, 3, 4}
    rows = run("drop_near_copies", rows, "--width", "2")
    rows = run("trim_passages", rows, "--window", "3")
    assert get_texts_by_doc_id(rows) == {0: "a b c d e", 3: "x y", 4: ""}
    vocab = read_ranks()
    decoded = {
        b"".join(vocab[token_id] for token_id in row["token_ids"])
        for row in run("encode", rows)
    }
    assert decoded == {b"a b c d e", b"x y", b""}


def test_trimming_inside_multibyte_character_yields_valid_utf8(run):
    rows = run(
        "trim_bytes",
        make_document_rows("a0123456789é", "b0123456789è"),
        "--length",
        "10",
    )
    assert get_texts_by_doc_id(rows) == {0: "a�", 1: "b�"}


@pytest.mark.parametrize(
    ("step", "label", "wanted"),
    [("keep_good", "quality", 1), ("drop_toxic", "toxic", 0)],
)
def test_filter_output_agrees_with_labels(run, sample, step, label, wanted):
    rows = run(
        step, f"{sample}/documents.parquet", "--labels", f"{sample}/labels.parquet"
    )
    retained_ids = set(get_texts_by_doc_id(rows))
    labels = read_sample_column(sample, "labels", label)
    good_ids = {doc_id for doc_id, value in labels.items() if value == wanted}
    bad_ids = set(labels) - good_ids
    assert len(good_ids & retained_ids) >= 0.95 * len(good_ids)
    assert len(bad_ids & retained_ids) <= 0.1 * len(bad_ids)


def test_mix_applies_weights_by_source_name(run):
    rows = [{"doc_id": i, "text": "word", "source": "abc"[i % 3]} for i in range(24)]
    mixed = run("mix", rows, "--weights", '{"a": 2, "b": 1}', "--budget", "0.5")
    assert sorted(row["source"] for row in mixed) == ["a"] * 8 + ["b"] * 4
    assert [row["position"] for row in mixed] == list(range(1, 13))


def test_fingerprints_ignore_paragraph_order(run):
    original, reordered, different = run(
        "add_fingerprints", make_document_rows("a\nb", "b\na", "a\nc")
    )
    assert (
        original["fingerprint"] == reordered["fingerprint"] != different["fingerprint"]
    )


def test_turn_rows_and_json_records_are_formatted_identically(run):
    turns = [{"conv_id": 1, "turn": 0, "role": "user", "text": "Hello"}]
    records = [
        {"chat": json.dumps({"messages": [{"role": "user", "content": "Hello"}]})}
    ]
    rows = run("format_conversations", turns)
    rows += run("format_conversations", records, "--record-column", "chat")
    assert [row["formatted"] for row in rows] == [
        "<|im_start|>user\nHello<|im_end|>\n"
    ] * 2


def test_fails_fast_when_output_path_exists(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["drop_copies", str(tmp_path / "absent"), str(tmp_path)])
    assert "exists already" in capsys.readouterr().err
