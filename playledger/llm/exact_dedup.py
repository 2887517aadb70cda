"""Exact deduplication using only built-in Spark SQL functions.

Rows are grouped by a 128-bit hash without shuffling their text. Texts are then compared byte by
byte, but only in groups with multiple rows. A hash collision, which is easy to forge with MD5,
therefore splits the group instead of dropping a document.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.llm.documents import DOC_KEY, Documents
from playledger.operators.skew import lookup_join
from playledger.sources.scratch import materialize, materialize_with_cleanup

_WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def without_spaces(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), _WHITESPACE_CHARS, text
    )


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_spaces,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and a ``kept`` flag to every row.

    Rows whose texts are identical after ``normalise`` form a group. The row with the longest
    original text, in code points, is kept, with ties broken by smallest id.

    Null text is treated as empty, and all empty texts form one group. Long texts are not truncated.
    Duplicate rows all count towards ``group_size``, but only one is kept. See :class:`Documents`
    for the handling of null ids, column name collisions and empty input.
    """
    documents = Documents(docs, id_column, text_column)
    return documents.result(
        documents.rows_with(_find_duplicates(documents, normalise, content_hash)),
        keep_id=documents.id_of(_canonical_doc_key()["doc"]),
        group_size=F.coalesce("group_size", F.lit(1)),
        kept=(_canonical_doc_key() == F.struct(*DOC_KEY)) & F.col("first_copy"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = without_spaces,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with only the input columns."""
    documents = Documents(docs, id_column, text_column)
    joined = documents.distinct_rows.join(
        _find_duplicates(documents, normalise, md5_bytes), DOC_KEY, "left"
    )
    return documents.result(joined.filter(_canonical_doc_key() == F.struct(*DOC_KEY)))


def _canonical_doc_key() -> Column:
    """Return the canonical document's key, or the row's own key if it has no duplicates."""
    return F.coalesce("keeper", F.struct(*DOC_KEY))


def _find_duplicates(
    documents: Documents,
    normalise: Callable[[Column], Column],
    content_hash: Callable[[Column], Column],
) -> DataFrame:
    """Return the canonical key and group size for documents whose hash occurs in multiple rows."""
    content = normalise(documents.text).cast("binary")
    return materialize_with_cleanup(
        documents.spark, lambda: _verify_hash_matches(documents, content, content_hash)
    )


def _verify_hash_matches(
    documents: Documents, content: Column, content_hash: Callable[[Column], Column]
) -> DataFrame:
    hashed = materialize(
        documents.rows.select(*DOC_KEY, content_hash(content).alias("hash"))
    )
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter("count > 1").select("hash")
    )
    row_counts = hashed.groupBy(*DOC_KEY, "hash").agg(F.count("*").alias("rows"))
    candidate_keys = lookup_join(
        row_counts, duplicate_hashes, "hash", spread_by=DOC_KEY, skewed_like=hashed
    )

    columns = [
        *DOC_KEY,
        "hash",
        "rows",
        content.alias("content"),
        F.length(documents.text).alias("length"),
    ]
    candidates = materialize(
        documents.distinct_rows.join(candidate_keys, DOC_KEY).select(*columns)
    )
    sort_key = F.struct(-F.col("length"), F.struct(*DOC_KEY).alias("key"))
    groups = candidates.groupBy("hash", "content").agg(
        F.min(sort_key)["key"].alias("keeper"), F.sum("rows").alias("group_size")
    )
    # Filter on content instead of adding it to the join key, so the hot key list holds only hashes.
    groups = materialize(groups.withColumnRenamed("content", "group_content"))
    return (
        lookup_join(candidates, groups, "hash", spread_by=DOC_KEY)
        .filter(F.col("content") == F.col("group_content"))
        .select(*DOC_KEY, "keeper", "group_size")
    )
