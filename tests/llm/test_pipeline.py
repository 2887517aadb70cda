import pytest

from corpus_pipeline import STAGES, run
from playledger.llm.bpe import read_ranks
from playledger.llm.jobs import read_corpus_table
from playledger.sources.scratch import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, read_sample_column
from tests.llm.test_jaccard import brute_force_components
from tests.support.compare import collect_records, values


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    folder, outputs = str(data_dir / "sf0.001"), {}
    docs = input_df = read_corpus_table(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        outputs[name] = values(docs, "doc_id", "text")

    accepted = dict(outputs["quality"])
    labels = read_sample_column(folder, "labels", "quality")
    assert sum(
        (doc_id in accepted) == label for doc_id, label in labels.items()
    ) >= 0.95 * len(labels)
    normalized_texts = sorted(
        "".join(text.split()) for _, text in outputs["exact_dedup"]
    )
    assert normalized_texts == sorted(
        {"".join(text.split()) for text in accepted.values()}
    )
    components = {
        root_id
        for _, root_id in brute_force_components(dict(outputs["exact_dedup"]))[
            0
        ].values()
    }
    assert [doc_id for doc_id, _ in outputs["near_dedup"]] == sorted(components)
    word_counts = {
        name: sum(len(text.split()) for _, text in rows)
        for name, rows in outputs.items()
    }
    assert word_counts["mix"] == pytest.approx(
        1.5 * word_counts["near_dedup"], rel=0.05
    )

    vocab = read_ranks()
    encoded = values(run(spark, folder), "doc_id", "token_ids")
    decoded = [
        (doc_id, b"".join(vocab[token_id] for token_id in ids).decode())
        for doc_id, ids in encoded
    ]
    assert decoded == outputs["mix"]


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, "long text " * 50_000]], ids=["empty", "odd"]
)
def test_handles_empty_and_edge_case_tables(spark, tmp_path, texts):
    rows = [
        (i or None, text, None, "given", "given") for i, text in enumerate(texts)
    ] * 2
    schema = "doc_id bigint, text string, source string, kept string, n_tokens string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame([], "doc_id bigint, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    result = collect_records(run(spark, str(tmp_path)))
    assert bool(result) == bool(texts)
    for row in result:
        assert (row["kept"], row["n_tokens"]) == ("given", len(row["token_ids"]))
