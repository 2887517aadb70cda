"""Wrappers that give this package's operators a uniform view of an input document table."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playledger.operators.skew import lookup_join
from playledger.sources.scratch import materialize

# Composite key that identifies and orders documents in intermediate tables.
DOC_KEY = ["doc", "variant"]

_NULL_ID_SENTINEL = 2**63 - 1

# Average size of a word in prose, including its trailing space. Only affects task sizing.
_BYTES_PER_WORD = 6


class InputRows:
    """An input DataFrame with its columns ``renamed`` by position to avoid name collisions."""

    def __init__(self, df: DataFrame) -> None:
        self._names = {f"_{i}": name for i, name in enumerate(df.columns)}
        self.renamed = df.toDF(*self._names)

    def column(self, name: str) -> Column:
        """Resolve an input column name for use in DataFrames derived from ``renamed``."""
        for alias, original_name in self._names.items():
            if original_name.lower() == name.lower():
                return F.col(alias)
        raise ValueError(f"no column {name} among {list(self._names.values())}")

    def result(self, df: DataFrame, **new_cols: Column | str) -> DataFrame:
        """Restore the input column names and append ``new_cols``, replacing same-named columns."""
        input_cols = [
            (alias, name)
            for alias, name in self._names.items()
            if name.lower() not in new_cols
        ]
        columns = [*input_cols, *((value, name) for name, value in new_cols.items())]
        return df.select(*[_to_column(value).alias(name) for value, name in columns])


class Documents(InputRows):
    """Input rows with an integer id column, a text column and any other columns.

    Null text is treated as empty. Rows with the same id and text are one document and share its
    result. Rows with the same id but different text are separate documents, ordered by text hash.
    Null ids sort last. A column added by an operator replaces any input column of the same name;
    all other columns pass through unchanged. Empty input produces an empty result.
    """

    def __init__(self, docs: DataFrame, id_column: str, text_column: str) -> None:
        super().__init__(docs)
        self.spark = docs.sparkSession
        self.id = self.column(id_column).cast("bigint")
        self.text = text_or_empty(self.column(text_column))

    @cached_property
    def rows(self) -> DataFrame:
        """All input rows with the ``DOC_KEY`` columns added."""
        # A constant adds no shuffle cost, so hash the text only if ids are duplicated or null.
        variant = (
            F.lit(0) if self._ids_suffice else F.xxhash64(self.id.isNull(), self.text)
        )
        return self.renamed.withColumns(
            {
                "doc": F.coalesce(self.id, F.lit(_NULL_ID_SENTINEL)),
                "variant": variant.cast("bigint"),
            }
        )

    @cached_property
    def distinct_rows(self) -> DataFrame:
        """One row per document. Spark deduplicates within each task before the shuffle."""
        if self._ids_suffice:
            return self.rows
        row_num = F.row_number().over(
            Window.partitionBy(*DOC_KEY).orderBy(self._row_hash)
        )
        return self.rows.withColumn("copy", row_num).filter("copy = 1").drop("copy")

    @property
    def texts(self) -> DataFrame:
        """The ``DOC_KEY`` and ``text`` columns, with one row per document."""
        return self.distinct_rows.select(*DOC_KEY, self.text.alias("text"))

    @cached_property
    def n_bytes(self) -> int:
        return self.renamed.agg(F.sum(F.octet_length(self.text))).first()[0] or 0

    @property
    def expected_words(self) -> int:
        return self.n_bytes // _BYTES_PER_WORD

    def rows_with(self, *results: DataFrame) -> DataFrame:
        """Left-join all rows to each DataFrame in ``results`` on ``DOC_KEY``.

        ``first_copy`` is true for exactly one row per document, chosen deterministically.
        Rows of heavily duplicated documents are spread across tasks to avoid skew.
        """

        def join_results(df: DataFrame) -> DataFrame:
            return reduce(
                lambda acc, result_df: acc.join(result_df, DOC_KEY, "left"), results, df
            )

        if self._ids_suffice:
            return join_results(self.rows).withColumn("first_copy", F.lit(True))
        # Identical rows need a generated id as a tiebreaker. Materialize so retries can't change it.
        row_id = F.array(self._row_hash, F.monotonically_increasing_id())
        rows = materialize(self.rows.withColumn("copy", row_id))
        doc_results = join_results(
            rows.groupBy(*DOC_KEY).agg(F.min("copy").alias("least_copy"))
        )
        joined = lookup_join(rows, doc_results, DOC_KEY, spread_by=["copy"])
        return joined.withColumn("first_copy", F.col("copy") == F.col("least_copy"))

    def id_of(self, doc: Column) -> Column:
        """Map a value of the ``doc`` column back to the original input id."""
        return doc if self._ids_suffice else F.nullif(doc, F.lit(_NULL_ID_SENTINEL))

    @property
    def _row_hash(self) -> Column:
        return F.xxhash64(F.struct(*self._names).cast("string"))

    @cached_property
    def _ids_suffice(self) -> bool:
        return self.renamed.agg(F.count("*") == F.count_distinct(self.id)).first()[0]


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(_to_column(text).cast("string"), F.lit(""))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
