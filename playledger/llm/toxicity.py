"""Score toxicity with a weighted lexicon learned from labelled documents.

Spark counts the toxic and clean documents containing each word and each stem (word prefix). Those
strongly associated with toxic documents become terms, weighted by the strength of the association.
Words that start with a term, and two- or three-word phrases containing one, become exceptions if
they clearly lack that association. A text's score is a logistic function of its matched weight per
word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.additive_model import sigmoid
from playledger.llm.documents import text_or_empty
from playledger.llm.labels import MAX_TRAINING_ROWS, sample_training_data
from playledger.llm.lexicon import Lexicon, normalize_words
from playledger.llm.texts import map_chunks
from playledger.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

_STEM_LENGTHS = range(3, 9)
_PHRASE_LENGTHS = (2, 3)

# A stem becomes a term only if no single next letter exceeds this share of its toxic count.
# Otherwise one toxic word would flag every word that shares its prefix.
_MAX_BRANCH_SHARE = 0.6

# A term's weight is the lower Wilson bound of its toxic rate at this z-score, rescaled so that
# the base rate maps to 0 and a 100% toxic rate maps to 1.
_WILSON_Z_SCORE = 2.0
_MIN_TERM_WEIGHT = 0.45


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a logistic regression on the square root of its match density."""

    lexicon: Lexicon
    intercept: float = -5.0
    slope: float = 60.0


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic, based only on the text.

    Null and empty texts score the same as texts with no matches. Long texts are not truncated. Rows
    are scored independently, so duplicates get the same score and other columns have no effect.
    """
    log_odds = model.intercept + model.slope * F.sqrt(
        lexicon_density(text, model.lexicon)
    )
    return 1 / (1 + F.exp(-log_odds))


def lexicon_density(text: Column | str, lexicon: Lexicon) -> Column:
    """Return a text's matched lexicon weight per word."""

    def compute_densities(rows: pa.StructArray) -> pa.Array:
        return pa.array(
            map(lexicon.density, rows.field("text").to_pylist()), pa.float64()
        )

    return map_chunks(compute_densities, "double", text=text_or_empty(text))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    given: Lexicon | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Learn terms and their exceptions from ``max_rows`` labelled documents.

    Keeps up to ``max_terms`` terms, up to ``max_terms`` benign words and all benign phrases.
    Terms and exception phrases from the ``given`` lexicon are merged in and take precedence. The
    held-out fold is never read. Without toxic examples, no text scores as toxic. See
    :func:`sample_training_data` for the handling of invalid labels and duplicate ids.
    """
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            sample_training_data(
                docs, labels, label_column, max_rows, id_column, text_column
            )
        )
        learned_weights = _learn_term_weights(sample, max_terms)
        lexicon = Lexicon(
            {**learned_weights, **given.weights} if given else learned_weights
        )
        rows = sorted(
            sample.select(F.sqrt(lexicon_density("text", lexicon)), "label").collect()
        )
    return ToxicityModel(
        lexicon, *_fit_logistic_regression(*np.array(rows).reshape(-1, 2).T)
    )


def _learn_term_weights(sample: DataFrame, max_terms: int) -> dict[str, float]:
    pattern_counts, base_rate = _count_patterns(sample)
    patterns = materialize(_with_weight_bounds(pattern_counts, base_rate))

    def collect_most_frequent(df: DataFrame, weight: Column) -> dict[str, float]:
        top_patterns = df.orderBy(F.desc("count"), "pattern").limit(max_terms)
        return dict(top_patterns.select("pattern", weight).collect())

    is_word = F.col("pattern").endswith(" ")
    is_benign = F.col("at_most") < _MIN_TERM_WEIGHT
    terms = patterns.filter(
        (F.col("at_least") >= _MIN_TERM_WEIGHT) & (is_word | F.col("branches"))
    )
    exceptions = (
        patterns.filter(is_benign)
        .withColumn("stem", F.explode(_stems(F.col("pattern"))))
        .join(terms.select(F.col("pattern").alias("stem")), "stem", "left_semi")
    )
    weights = collect_most_frequent(terms, F.col("at_least")) | collect_most_frequent(
        exceptions, F.lit(0.0)
    )
    benign_phrases = _with_weight_bounds(
        _count_phrases(sample, Lexicon(weights)), base_rate
    ).filter(is_benign)
    return weights | dict(benign_phrases.select("pattern", F.lit(0.0)).collect())


def _count_patterns(sample: DataFrame) -> tuple[DataFrame, float]:
    """Return words and stems with their ``count`` and ``toxic`` count, plus the toxic base rate."""

    def extract_distinct_words(rows: pa.StructArray) -> pa.Array:
        words = [
            list(set(normalize_words(text))) for text in rows.field("text").to_pylist()
        ]
        return pa.array(words, pa.list_(pa.string()))

    doc_words = map_chunks(extract_distinct_words, "array<string>", text=F.col("text"))
    word_counts, metrics = materialize_with_metrics(
        sample.select("label", F.explode(doc_words).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("count"), F.sum("label").alias("toxic")),
        usual=F.sum("toxic") / (F.sum("count") + 1),
    )
    padded_word = F.concat(F.lit(" "), "word", F.lit(" "))
    sums = [F.sum(name).alias(name) for name in ("count", "toxic")]
    patterns = (
        word_counts.withColumn(
            "pattern", F.explode(F.array_append(_stems(padded_word), padded_word))
        )
        .groupBy("pattern", F.left(padded_word, F.length("pattern") + 1))
        .agg(*sums)
        .groupBy("pattern")
        .agg(
            *sums,
            (F.max("toxic") <= _MAX_BRANCH_SHARE * F.sum("toxic")).alias("branches"),
        )
        .filter("count > 1")
    )
    return patterns, metrics["usual"] or 0.0


def _count_phrases(sample: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the total (``count``) and ``toxic`` documents for each phrase around a lexicon term."""

    def extract_distinct_phrases(rows: pa.StructArray) -> pa.Array:
        texts = rows.field("text").to_pylist()
        phrases = [list(lexicon.contexts(text, _PHRASE_LENGTHS)) for text in texts]
        return pa.array(phrases, pa.list_(pa.string()))

    doc_phrases = map_chunks(
        extract_distinct_phrases, "array<string>", text=F.col("text")
    )
    return (
        sample.select("label", F.explode(doc_phrases).alias("pattern"))
        .groupBy("pattern")
        .agg(F.count("*").alias("count"), F.sum("label").alias("toxic"))
    )


def _with_weight_bounds(patterns: DataFrame, base_rate: float) -> DataFrame:
    """Add the lower (``at_least``) and upper (``at_most``) bounds of each pattern's weight."""
    lower, upper = ((rate - base_rate) / (1 - base_rate) for rate in _wilson_interval())
    return patterns.withColumns({"at_least": lower, "at_most": upper})


def _stems(pattern: Column) -> Column:
    """Return the proper prefixes of a pattern, each including the leading space."""
    stems = F.array(*[F.left(pattern, F.lit(length + 1)) for length in _STEM_LENGTHS])
    return F.array_remove(stems, pattern)


def _wilson_interval() -> tuple[Column, Column]:
    count = F.col("count")
    toxic = F.col("toxic")
    z_squared = _WILSON_Z_SCORE**2
    margin = _WILSON_Z_SCORE * F.sqrt(toxic * (count - toxic) / count + z_squared / 4)
    return tuple(
        (toxic + z_squared / 2 + sign * margin) / (count + z_squared)
        for sign in (-1, 1)
    )


def _fit_logistic_regression(
    values: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method, using Platt's smoothing to keep them finite.

    Appends one clean example with no matches to handle empty input.
    """
    values = np.append(values, 0.0)
    labels = np.append(labels, 0.0)
    n_toxic = labels.sum()
    n_clean = (1 - labels).sum()
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([np.ones(len(values)), values])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = sigmoid(design @ coefficients)
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design
        coefficients += (
            np.linalg.lstsq(hessian, design.T @ (targets - probabilities))[0] / 2
        )
    return float(coefficients[0]), float(coefficients[1])
