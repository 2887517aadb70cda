"""Jobs that run the operators with production settings on the tables in a directory.

Each job reports on every row of ``documents``. Large outputs, such as retained text and token ids,
are returned as SHA-256 digests so that two runs or implementations can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.bpe import BytePairCodec, read_ranks
from playledger.llm.documents import text_or_empty
from playledger.llm.exact_dedup import mark_exact_duplicates, without_spaces
from playledger.llm.jaccard import mark_near_duplicates
from playledger.llm.labels import is_held_out
from playledger.llm.mixing import SourceMixer
from playledger.llm.quality import fit_quality_model, quality_score
from playledger.llm.substrings import remove_repeated_passages
from playledger.llm.suffixes import remove_repeated_bytes
from playledger.llm.toxicity import fit_toxicity_model, toxicity_score

# Dropping a good document costs more than keeping a poor one, so the quality threshold is low.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

MIX_SETTINGS = {"weights": (3, 1, 2), "budget": 1.5, "epochs": 2}


def read_corpus_table(
    spark: SparkSession, source: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove previously seen 20-word sequences and summarise each document's remaining text."""
    normalised_text = F.trim(
        F.regexp_replace("kept_text", r"[\x09-\x0D][ \x09-\x0D]*| [ \x09-\x0D]+", " ")
    )
    return remove_repeated_passages(read_corpus_table(spark, source)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, source: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    codec = BytePairCodec(read_ranks(rank_file))
    encoded = read_corpus_table(spark, source).select(
        "doc_id", codec.round_trip("text").alias("own")
    )
    return encoded.select(
        "doc_id",
        F.size("own.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("own.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("own.decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a model trained on labels outside the held-out fold."""
    docs = read_corpus_table(spark, source)
    model = fit_quality_model(docs, read_corpus_table(spark, source, "labels"))
    return _predict_labels(docs, quality_score("text", model), QUALITY_THRESHOLD)


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    digest = F.sha2(without_spaces(text_or_empty("text")), 256)
    docs = read_corpus_table(spark, source).select(
        "doc_id", "text", digest.alias("text_sha256")
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained on labels outside the held-out fold."""
    docs = read_corpus_table(spark, source)
    model = fit_toxicity_model(docs, read_corpus_table(spark, source, "labels"))
    return _predict_labels(docs, toxicity_score("text", model), TOXICITY_THRESHOLD)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near duplicates using a Jaccard similarity threshold of 0.8 on 5-word shingles."""
    marked = mark_near_duplicates(read_corpus_table(spark, source))
    return marked.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's sampled word count in the production mix, with its source's target."""
    usage = SourceMixer(read_corpus_table(spark, source), **MIX_SETTINGS).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_bytes(spark: SparkSession, source: str) -> DataFrame:
    """Remove all copies of repeated 200-byte substrings and summarise the result per document."""
    return remove_repeated_bytes(read_corpus_table(spark, source)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
