"""Corpus pipeline from raw documents to token ids: quality filter, deduplicate, mix, tokenize.

Each stage takes the session, the previous stage's output and the input table directory.
All but the last preserve the input schema. See each stage's operator for how it handles null and
empty texts, null ids, duplicate rows, empty tables and extra columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playledger.llm.bpe import BytePairCodec, read_ranks, tokenize
from playledger.llm.exact_dedup import drop_exact_duplicates
from playledger.llm.jaccard import drop_near_duplicates
from playledger.llm.jobs import MIX_SETTINGS, QUALITY_THRESHOLD, read_corpus_table
from playledger.llm.mixing import SourceMixer
from playledger.llm.quality import fit_quality_model, quality_score
from playledger.sources.scratch import materialize_with_cleanup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``; keep all rows if it has no labels."""
    model = fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score("text", model) >= QUALITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and treating null as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster; texts without words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources and return rows in mix order; rows may be repeated or dropped."""
    return SourceMixer(docs, **MIX_SETTINGS).rows()


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and a round-trip check; null text yields no tokens."""
    return tokenize(docs, BytePairCodec(read_ranks())).drop("text")


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
