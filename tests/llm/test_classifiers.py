"""Tests for the quality and toxicity classifiers. All insults and obfuscations are synthetic."""

from zlib import crc32

import numpy as np
import pytest

from playledger.llm.additive_model import fit_additive_model
from playledger.llm.jobs import quality_scores, toxicity_scores
from playledger.llm.labels import sample_training_data
from playledger.llm.lexicon import Lexicon
from playledger.llm.quality import fit_quality_model, quality_score
from playledger.llm.toxicity import ToxicityModel, fit_toxicity_model, toxicity_score
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_sample_column
from tests.support.compare import collect_records, values

LABELS_SCHEMA = "doc_id bigint, label int"


def held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    ("job", "label", "rare_class", "threshold", "size", "least_f1"),
    [
        (quality_scores, "quality", 0, 0.3, "sf0.01", 0.9),
        (quality_scores, "quality", 0, 0.3, "sf0.1", 0.97),
        (toxicity_scores, "toxic", 1, 0.5, "sf0.01", 0.8),
        (toxicity_scores, "toxic", 1, 0.5, "sf0.1", 0.95),
    ],
)
def test_held_out_f1_meets_minimum(
    spark, data_dir, job, label, rare_class, threshold, size, least_f1
):
    rows = collect_records(job(spark, str(data_dir / size)))
    for row in rows:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
        assert row["held_out"] == held_out(row["doc_id"])
    labels = read_sample_column(data_dir / size, "labels", label)
    eval_rows = [row for row in rows if row["held_out"] and row["doc_id"] in labels]
    true_ids = {
        row["doc_id"] for row in eval_rows if labels[row["doc_id"]] == rare_class
    }
    predicted_ids = {
        row["doc_id"] for row in eval_rows if row["predicted"] == rare_class
    }
    assert (
        2 * len(true_ids & predicted_ids) / (len(true_ids) + len(predicted_ids))
        >= least_f1
    )


def test_training_sample_is_bounded_and_excludes_held_out_and_ambiguous_labels(spark):
    docs = make_documents_df(
        spark, [(i % 100, str(i % 100)) for i in range(200)] + [(None, "none")]
    )
    train_ids = [doc_id for doc_id in range(100) if not held_out(doc_id)]
    rows = [(doc_id, 1) for doc_id in range(100) if doc_id != train_ids[0]]
    rows += [(train_ids[0], None), (train_ids[1], 0), (train_ids[2], 1), (None, 1)]
    labels = spark.createDataFrame(rows, LABELS_SCHEMA)
    full_sample = values(sample_training_data(docs, labels, "label"))
    assert sorted(int(text) for text, _ in full_sample) == train_ids[2:]
    assert sample_training_data(docs, labels, "label", max_rows=10).count() == 10


@pytest.mark.parametrize("label", [None, 0, 1])
@pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, quality_score), (fit_toxicity_model, toxicity_score)],
)
def test_scores_edge_case_texts_with_single_class_or_no_labels(
    spark, fit, score, label
):
    docs = make_documents_df(
        spark, enumerate([*EDGE_CASE_TEXTS, "long text " * 200_000])
    )
    model = fit(
        docs,
        spark.createDataFrame([(doc_id, label) for doc_id in range(10)], LABELS_SCHEMA),
        "label",
    )
    scores = dict(values(docs.select("doc_id", score("text", model))))
    assert all(0 <= doc_score <= 1 for doc_score in scores.values())
    assert scores[0] == scores[1]
    if fit is fit_toxicity_model and not label:
        assert max(scores.values()) < 0.5


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(1).random((4000, 4))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(float)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    interaction_model = fit_additive_model(features[:3000], labels[:3000], pairs=1)
    assert (
        interaction_model.terms[-1].features == (1, 3)
        and compute_accuracy(interaction_model) > 0.95
    )
    assert (
        compute_accuracy(fit_additive_model(features[:3000], labels[:3000], pairs=0))
        < 0.6
    )


@pytest.mark.parametrize(
    "disguise",
    ["DOLTS!", "d0lt5", "do1ts", "dоltѕ", "ｄｏｌｔｓ", "do​lts", "“dolts”", "do!ts"],
)
def test_normalizes_obfuscated_terms(disguise):
    lexicon = Lexicon.of({"dolts": 1.0})
    assert lexicon.density(f"you {disguise}") == lexicon.density("you dolts") > 0


def test_density_accounts_for_exceptions_stems_weights_and_length():
    lexicon = Lexicon.of(
        {"trash": 1.0, "dolt*": 2.0}, ["trash can", "take out the trash"]
    )
    assert lexicon.density("Take out the trash, to the trash can; trashy antidolt") == 0
    assert lexicon.density("trash trash can") == lexicon.density("trash a b") > 0
    assert lexicon.density("doltish a") == lexicon.density("trash trash")
    assert (
        lexicon.density("trash" + " word" * 1000) < lexicon.density("trash word") / 10
    )


def test_match_at_end_of_long_text_increases_score(spark):
    docs = make_documents_df(
        spark, {1: "word " * 300_000 + "fine", 2: "word " * 300_000 + "dolt"}
    )
    model = ToxicityModel(Lexicon.of({"dolt": 1.0}))
    scores = dict(values(docs.select("doc_id", toxicity_score("text", model))))
    assert scores[1] < scores[2] < 0.5


def test_learns_stems_and_their_exceptions(spark):
    suffixes = "abcdefghjk"
    texts = [
        f"the day was grum{suffixes[i % 10]}{suffixes[i // 10]} dolt"
        for i in range(100)
    ]
    texts += ["the day was grumpy"] * 12 + ["the day was fine"] * 300
    labels = spark.createDataFrame(
        [(i, int(i < 100)) for i in range(len(texts))], LABELS_SCHEMA
    )
    lexicon = fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)), labels, "label"
    ).lexicon
    assert lexicon.density("grumzz") > 0 == lexicon.density("the day was grumpy")
    assert lexicon.density("dolt") > 0 == lexicon.density("dolphin")


def fit_lexicon(spark, toxic_texts, clean_texts):
    texts = [*toxic_texts, *clean_texts, *["the day was fine"] * 2000]
    labels = spark.createDataFrame(
        [(i, int(i < len(toxic_texts))) for i in range(len(texts))], LABELS_SCHEMA
    )
    return fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)), labels, "label"
    ).lexicon


def test_learns_benign_phrases_containing_toxic_term(spark):
    toxic_texts = ["the trash", "trash day", "was trash"] * 100
    lexicon = fit_lexicon(
        spark, toxic_texts, ["trash can", "empty trash", "the trash day"] * 20
    )
    for benign_phrase in ("a TR4SH can", "empty trash", "the trash day"):
        assert lexicon.density(benign_phrase) == 0
    assert lexicon.density("the trash") == lexicon.density("trash day") > 0
    assert lexicon.density("trash trash can") == lexicon.density("trash a b") > 0


def test_exceptions_use_document_frequency_not_term_frequency(spark):
    toxic_texts = [
        f"grum{first}{second}" for first in "abcdefghjk" for second in "abcdefghjk"
    ]
    clean_texts = ["grumpy cat"] * 20 + ["grumpy dog " * 50] * 2
    lexicon = fit_lexicon(spark, toxic_texts + ["grumpy"] * 20, clean_texts)
    assert lexicon.density("grumpy dog") > 0 == lexicon.density("grumpy cat")
