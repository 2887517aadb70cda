"""A quality classifier that scores document-level surface statistics with an additive model.

Each of the model's tables can be inspected separately to explain why a document was rejected.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.additive_model import AdditiveModel, fit_additive_model
from playledger.llm.arrays import (
    to_list_array,
    differs_from_previous,
    distinct_per_document,
    bounds_to_doc_indices,
    mask_to_ranges,
    sum_per_document,
    valid_window_mask,
    window_hashes,
)
from playledger.llm.documents import text_or_empty
from playledger.llm.labels import MAX_TRAINING_ROWS, sample_training_data
from playledger.llm.texts import TextBuffer, map_chunks

_PUNCTUATION = ".,;:?'\"()-"

# Each character class yields one feature: its fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": _PUNCTUATION,
    "symbols": "".join(char for char in string.punctuation if char not in _PUNCTUATION),
}

FEATURES = (
    *_CHARACTER_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "short_words",
    "same_as_previous_word",
    "word_concentration",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> AdditiveModel:
    """Fit the model on at most ``max_rows`` labelled documents outside the held-out fold.

    Spark computes the features, and only those are collected. Without usable labels the model
    scores every text 0.5. For invalid labels and duplicate ids, see :func:`sample_training_data`.
    """

    def featurize(rows: pa.StructArray) -> pa.Array:
        features = extract_text_features(TextBuffer.of(rows.field("text")))
        return to_list_array(features.ravel(), np.arange(len(rows) + 1) * len(FEATURES))

    sample = sample_training_data(
        docs, labels, label_column, max_rows, id_column, text_column
    )
    features = map_chunks(featurize, "array<double>", text=F.col("text"))
    rows = sorted(
        sample.select(F.array_append(features, F.col("label").cast("double"))).collect()
    )
    training_data = np.array(rows).reshape(-1, len(FEATURES) + 1)
    return fit_additive_model(training_data[:, :-1], training_data[:, -1])


def quality_score(text: Column | str, model: AdditiveModel) -> Column:
    """Return the probability that a text is high quality, based only on the text itself.

    A null text is scored as an empty string, whose features are all zero. Long texts are not
    truncated. Rows are scored independently, so duplicates get the same score and other columns
    have no effect.
    """

    def score_chunk(rows: pa.StructArray) -> pa.Array:
        return pa.array(
            model.probabilities(
                extract_text_features(TextBuffer.of(rows.field("text")))
            )
        )

    return map_chunks(score_chunk, "double", text=text_or_empty(text))


def extract_text_features(texts: TextBuffer) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per entry in ``FEATURES``."""
    words = texts.words()
    n_bytes = np.diff(texts.bounds)
    hashes = texts.hashes(words.starts, words.ends)
    n_words = np.diff(words.bounds)
    word_lengths = words.ends - words.starts
    _, distinct_bounds, counts = distinct_per_document(hashes, words.bounds)
    trigram_starts = np.flatnonzero(valid_window_mask(words.bounds, 3))
    lines = mask_to_ranges(texts.data != ord("\n"), texts.bounds)
    line_bounds = np.searchsorted(lines[0], texts.bounds)
    byte_counts = np.array(
        [
            np.bincount(doc_bytes, minlength=256)
            for doc_bytes in np.split(texts.data, texts.bounds[1:-1])
        ]
    )

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return _safe_divide(sum_per_document(values, words.bounds), n_words)

    features = {
        char_class: _safe_divide(
            byte_counts[:, list(chars.encode())].sum(axis=1), n_bytes
        )
        for char_class, chars in _CHARACTER_CLASSES.items()
    } | {
        "log_words": np.log1p(n_words),
        "log_word_length": np.log1p(mean_over_words(word_lengths)),
        "log_line_length": np.log1p(_safe_divide(n_bytes, np.diff(line_bounds))),
        "short_words": mean_over_words(word_lengths <= 3),
        "same_as_previous_word": mean_over_words(
            ~differs_from_previous(hashes, bounds_to_doc_indices(words.bounds))
        ),
        "word_concentration": _safe_divide(
            sum_per_document(counts * (counts - 1), distinct_bounds), n_words**2
        ),
        "repeated_words": _safe_divide(n_words - np.diff(distinct_bounds), n_words),
        "repeated_trigrams": _duplicate_ratio(
            window_hashes(hashes, trigram_starts, range(3))[0],
            np.searchsorted(trigram_starts, words.bounds),
        ),
        "repeated_lines": _duplicate_ratio(texts.hashes(*lines), line_bounds),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _duplicate_ratio(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    n_distinct = np.diff(distinct_per_document(values, bounds)[1])
    return _safe_divide(np.diff(bounds) - n_distinct, np.diff(bounds))


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
