"""Holdout split and bounded training data sampling for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.documents import Documents

FOLDS = 5

# Default maximum number of labelled documents used to train a classifier.
MAX_TRAINING_ROWS = 20_000


def is_held_out(doc_id: Column | str) -> Column:
    """Return whether a document is in the fold held out from training; false for a null id."""
    id_string = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return (F.crc32(id_string.cast("binary")) % FOLDS).eqNullSafe(0)


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``text`` and ``label`` (0 or 1) for up to ``max_rows`` documents outside the holdout.

    Sampling by id hash makes reruns deterministic. Null labels and ids with conflicting labels
    are ignored. If an id has multiple texts, the lexicographically smallest is used.
    """
    documents = Documents(docs, id_column, text_column)
    sampled_labels = (
        labels.select(F.col(id_column).cast("bigint"), F.col(label_column).cast("int"))
        .toDF("id", "label")
        .dropna()
        .filter(~is_held_out("id"))
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_rows)
    )
    return (
        documents.renamed.select(documents.id.alias("id"), documents.text.alias("text"))
        .join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", F.col("label").cast("int"))
    )
