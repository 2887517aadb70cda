"""Bloom filters that prune non-matching rows before a join's shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.operators.skew import is_small
from playledger.sources.scratch import materialize_with_metrics

# The filter is broadcast, so its size is capped. Extra keys only raise the false positive rate.
_MAX_WORDS = 2**20
_KEYS_PER_WORD = 8

# Sets three bits in a word, chosen by the high bits of the key's hash. Shifts are modulo 64.
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {offset})))" for offset in (40, 46, 52)
)

_MIGHT_MATCH_COLUMN = "_passes"


def apply_bloom_filter(df: DataFrame, keys: DataFrame, num_keys: int) -> DataFrame:
    """Filter ``df`` with a Bloom filter of ``keys``, sized for about ``num_keys`` entries.

    Keeps all matching rows, plus some false positives that an exact join must remove.
    """
    return (
        _with_bloom_flag(df, keys, num_keys)
        .filter(_MIGHT_MATCH_COLUMN)
        .drop(_MIGHT_MATCH_COLUMN)
    )


def bloom_anti_join(df: DataFrame, keys: DataFrame, num_keys: int) -> DataFrame:
    """Run an exact anti join on a wide, materialized ``df``, shuffling little more than its keys."""
    key_cols = keys.columns
    if is_small(df):
        return df.join(keys, key_cols, "left_anti")
    flagged = _with_bloom_flag(df, keys, num_keys)
    false_positive_keys, metrics = materialize_with_metrics(
        flagged.filter(_MIGHT_MATCH_COLUMN)
        .select(*key_cols)
        .join(keys, key_cols, "left_anti"),
        keys=F.count("*"),
    )
    is_false_positive = F.struct(*key_cols) == F.col("_stray")
    false_positive_rows = apply_bloom_filter(
        df, false_positive_keys, 4 * metrics["keys"]
    ).join(
        false_positive_keys.select(F.struct(*key_cols).alias("_stray")),
        is_false_positive,
        "left_semi",
    )
    return (
        flagged.filter(~F.col(_MIGHT_MATCH_COLUMN))
        .drop(_MIGHT_MATCH_COLUMN)
        .unionByName(false_positive_rows)
    )


def _with_bloom_flag(df: DataFrame, keys: DataFrame, num_keys: int) -> DataFrame:
    """Add a column indicating whether each row passes the Bloom filter built from ``keys``."""
    num_words = min(1 + num_keys // _KEYS_PER_WORD, _MAX_WORDS)

    def with_hash_columns(side: DataFrame) -> DataFrame:
        position_cols = {
            "_word": F.pmod("_hash", F.lit(num_words)),
            "_bits": F.expr(_BIT_MASK_SQL),
        }
        return side.withColumn("_hash", F.xxhash64(*keys.columns)).withColumns(
            position_cols
        )

    bloom_filter = (
        with_hash_columns(keys).groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
    )
    might_match = F.expr("(_set & _bits) <=> _bits").alias(_MIGHT_MATCH_COLUMN)
    return (
        with_hash_columns(df)
        .join(F.broadcast(bloom_filter), "_word", "left")
        .select(*df.columns, might_match)
    )
