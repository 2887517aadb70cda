"""Tests for joining results back to the input rows. All texts are synthetic."""

from pyspark.sql import functions as F

from playledger.llm.documents import DOC_KEY, Documents
from playledger.llm.exact_dedup import mark_exact_duplicates
from tests.support.compare import values


def test_hot_key_is_spread_across_partitions_with_one_row_marked_first(hot_rows):
    documents = Documents(
        hot_rows.selectExpr("key", "string(key) AS text"), "key", "text"
    )
    lengths_df = documents.texts.select(*DOC_KEY, F.length("text").alias("length"))
    partition_stats = values(
        documents.rows_with(lengths_df)
        .withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(
            F.count_if(F.col("length") == F.length(documents.text)).alias("rows"),
            F.count_if("first_copy").alias("firsts"),
        ),
        "rows",
        "firsts",
    )
    row_counts, first_copy_counts = zip(*partition_stats)
    assert (sum(row_counts), sum(first_copy_counts)) == (30_000, 1_001)
    assert max(row_counts) < 4_000


def test_duplicate_rows_preserve_columns_of_any_type(spark):
    docs = spark.range(3).selectExpr(
        "1L AS doc_id", "'same' AS text", "NULL AS nothing", "map('copy', id) AS tags"
    )
    marked_df = mark_exact_duplicates(docs)
    assert marked_df.dtypes[:4] == docs.dtypes
    copy_ids, kept_flags = zip(*values(marked_df.select("tags.copy", "kept")))
    assert (copy_ids, sum(kept_flags)) == ((0, 1, 2), 1)
