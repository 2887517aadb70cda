"""Pipeline steps that run an operator on a DataFrame and apply its result.

Steps that filter or trim documents preserve the ``doc_id`` and ``text`` columns, so they can be
chained in any order. See each step's underlying operator for how edge cases are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.bpe import BytePairCodec, read_ranks, tokenize
from playledger.llm.chat import format_chats, records_from_turns
from playledger.llm.exact_dedup import drop_exact_duplicates
from playledger.llm.fingerprints import compare_texts
from playledger.llm.jaccard import drop_near_duplicates
from playledger.llm.jobs import QUALITY_THRESHOLD, TOXICITY_THRESHOLD
from playledger.llm.mixing import SourceMixer, Weights
from playledger.llm.quality import fit_quality_model, quality_score
from playledger.llm.substrings import remove_repeated_passages
from playledger.llm.suffixes import remove_repeated_bytes
from playledger.llm.toxicity import fit_toxicity_model, toxicity_score


def keep_good(
    docs: DataFrame, labels: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Fit a quality model on the labels and keep documents scoring at or above the threshold."""
    model = fit_quality_model(docs, docs.sparkSession.read.parquet(labels))
    return docs.filter(quality_score("text", model) >= threshold)


def drop_toxic(
    docs: DataFrame, labels: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Fit a toxicity model on the labels and drop documents scoring at or above the threshold."""
    model = fit_toxicity_model(docs, docs.sparkSession.read.parquet(labels))
    return docs.filter(toxicity_score("text", model) < threshold)


def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def drop_near_copies(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop near-duplicates by word shingle similarity, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, threshold, width)


def trim_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and count their words in n_removed."""
    trimmed = remove_repeated_passages(docs, window)
    return trimmed.withColumn("text", F.col("kept_text")).drop(
        "kept_text", "removed_spans"
    )


def trim_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove duplicated byte sequences from each text, and count their bytes in n_removed.

    A partially removed multi-byte character becomes the Unicode replacement character.
    """
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    trimmed = remove_repeated_bytes(docs, length)
    return trimmed.withColumn("text", text).drop("kept", "removed_spans")


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a fingerprint of each text that ignores the order of its paragraphs."""
    return compare_texts(docs, "text")


def mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Interleave the sources by weight, returning one row per document use with its position."""
    return SourceMixer(docs, weights, budget, epochs, seed).rows("position")


def format_conversations(
    docs: DataFrame, record_column: str | None = None
) -> DataFrame:
    """Format conversations as training text with a loss mask.

    The input has either a column of complete records, or conv_id, turn, role and text columns.
    """
    if record_column:
        return format_chats(docs, record_column)
    return format_chats(records_from_turns(docs)).drop("record")


def encode(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Replace each document's text with its token ids."""
    return tokenize(docs, BytePairCodec(read_ranks(rank_file))).drop("text")


STEPS = (
    keep_good,
    drop_toxic,
    drop_copies,
    drop_near_copies,
    trim_passages,
    trim_bytes,
    add_fingerprints,
    mix,
    format_conversations,
    encode,
)
