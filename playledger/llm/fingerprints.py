"""Homomorphic multiset fingerprints of text, using only built-in Spark SQL functions.

Each paragraph is hashed to a vector of 64 integers, and a text's fingerprint is the sum of its
paragraph vectors modulo 2^32 (lattice hashing; Bellare and Micciancio, 1997). Fingerprints are
therefore order-independent, and a paragraph can be added or removed without reading the others.

The vectors are zero-centred and far smaller than the modulus, so a fingerprint is also a random
projection of the multiset: comparing two estimates how many paragraphs their texts share.
The hash width protects against accidental collisions, not deliberate collision attacks.

A paragraph is a non-empty line. Null or empty text has no paragraphs and hashes to all zeros.
Long texts are not truncated. Rows are processed independently, so duplicate rows get identical
results, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.evaluation import bind_once
from playledger.llm.documents import text_or_empty

NUM_LANES = 64
_MODULUS = 2**32

# Hex digits per fingerprint lane and per paragraph vector entry, respectively.
_LANE_DIGITS, _ENTRY_DIGITS = 8, 4


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of a text's paragraphs as a 512-digit hex string."""
    return _lanes_to_hex(
        _accumulate_paragraph_hashes(
            F.array_repeat(F.lit(0).cast("bigint"), NUM_LANES), text, 1
        )
    )


def add_paragraphs(base_fingerprint: Column | str, text: Column | str) -> Column:
    """Add the paragraphs of ``text`` to a fingerprint. A null fingerprint stays null."""
    return _lanes_to_hex(
        _accumulate_paragraph_hashes(_hex_to_lanes(base_fingerprint), text, 1)
    )


def remove_paragraphs(base_fingerprint: Column | str, text: Column | str) -> Column:
    """Remove the paragraphs of ``text`` from a fingerprint. A null fingerprint stays null."""
    return _lanes_to_hex(
        _accumulate_paragraph_hashes(_hex_to_lanes(base_fingerprint), text, -1)
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of paragraphs that two fingerprints have in common, from 0 to 1.

    Equal fingerprints score exactly 1. Unrelated texts score about 0, with an error around 0.125.
    """

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def dice_coefficient(pair: Column) -> Column:
        squared_distance = array_sum(
            F.zip_with(pair[0], pair[1], lambda a, b: F.pow(a - b, 2))
        )
        sum_of_squares = array_sum(
            F.zip_with(pair[0], pair[1], lambda a, b: F.pow(a, 2) + F.pow(b, 2))
        )
        return F.greatest(
            F.lit(0.0), 1 - squared_distance / F.greatest(sum_of_squares, F.lit(1.0))
        )

    return bind_once(
        F.array(_hex_to_lanes(left), _hex_to_lanes(right)), dice_coefficient
    )


def aggregate_fingerprints(
    df: DataFrame, group_columns: Sequence[str], column: str = "fingerprint"
) -> DataFrame:
    """Combine each group's fingerprints into one, for checking whether two corpora match."""
    lanes = df.select(
        F.struct(*group_columns).alias("group"), _hex_to_lanes(column).alias("lanes")
    )
    sums = [
        F.sum(F.col("lanes")[i].cast("decimal(28)")) % _MODULUS
        for i in range(NUM_LANES)
    ]
    group_fingerprint = _lanes_to_hex(F.array(*sums).cast("array<bigint>")).alias(
        column
    )
    return (
        lanes.dropna().groupBy("group").agg(group_fingerprint).select("group.*", column)
    )


def compare_texts(df: DataFrame, text_column: str, **versions: str) -> DataFrame:
    """Add a text's ``fingerprint`` and compare it with each version given as ``name=column``.

    Each version adds ``<name>_fingerprint`` and the similarity score ``near_<name>``. Existing
    columns with these names are replaced.
    """
    fingerprints = {
        f"{name}_fingerprint": fingerprint(column) for name, column in versions.items()
    }
    return df.withColumns(
        {"fingerprint": fingerprint(text_column), **fingerprints}
    ).withColumns(
        {
            f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
            for name in versions
        }
    )


def _accumulate_paragraph_hashes(
    lanes: Column, text: Column | str, sign: int
) -> Column:
    def add_paragraph_hash(acc: Column, paragraph: Column) -> Column:
        blocks = range(NUM_LANES * _ENTRY_DIGITS // 128)
        digests = [
            F.sha2(F.concat(F.lit(str(block)), paragraph), 512) for block in blocks
        ]
        return bind_once(
            F.concat(*digests),
            lambda digits: F.transform(acc, make_lane_updater(digits)),
        )

    def make_lane_updater(digits: Column):
        # Entries are odd and zero-centred, so a paragraph only wraps to zero after 2^32 repeats.
        centre = 16**_ENTRY_DIGITS - 1
        return lambda lane, i: lane + sign * (
            2 * _parse_hex_at(digits, i, _ENTRY_DIGITS) - centre
        )

    return F.aggregate(
        F.array_remove(F.split(text_or_empty(text), "\n"), ""),
        lanes,
        add_paragraph_hash,
    )


def _parse_hex_at(digits: Column, index: Column, width: int) -> Column:
    """Parse the hex value at ``index``. Slicing as binary avoids a scan from the string's start."""
    chunk = F.substring(digits.cast("binary"), index * width + 1, F.lit(width))
    return F.conv(chunk.cast("string"), 16, 10).cast("bigint")


def _lanes_to_hex(lanes: Column) -> Column:
    digits = F.transform(
        lanes, lambda n: F.lpad(F.hex(F.pmod(n, _MODULUS)), _LANE_DIGITS, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _hex_to_lanes(hex_fingerprint: Column | str) -> Column:
    """Decode a hex fingerprint into an array of signed lane values."""
    half = _MODULUS // 2
    indexes = F.sequence(F.lit(0), F.lit(NUM_LANES - 1))

    def parse_lanes(digits: Column) -> Column:
        def parse_lane(index: Column) -> Column:
            return (_parse_hex_at(digits, index, _LANE_DIGITS) + half) % _MODULUS - half

        return F.when(digits.isNotNull(), F.transform(indexes, parse_lane))

    return bind_once(hex_fingerprint, parse_lanes)
