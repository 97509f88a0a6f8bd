"""Exact deduplication of texts by skew-safe combining.

Equal texts are combined in three steps, and every step compares the texts
themselves, not only their digests: copies within one task first, then copies
that share a digest and a salt, then the winners of the salts.  However many
copies a text has, a task receives at most one row of it from each other task.
Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SALTS = 16


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def equal_text_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      salts: int = SALTS) -> DataFrame:
    """One row per distinct text: (text_sha256, keep_id, group_size).

    ``keep_id`` is the least id among the rows with that text.
    """
    rows = docs.select(F.col(doc_id).alias("id"), normalised(F.col(text)).alias("body"))
    salted = (rows.withColumn("digest", F.sha2("body", 256))
              .withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(salts)))
              .groupBy("digest", "salt", "body")
              .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")))
    groups = salted.groupBy("digest", "body").agg(F.min("id").alias("keep_id"),
                                                  F.sum("n").alias("group_size"))
    return groups.select(F.col("digest").alias("text_sha256"), "keep_id", "group_size")


def mark_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      salts: int = SALTS) -> DataFrame:
    """One row per document: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when identical after :func:`normalised`; of equal texts
    the row with the least id is kept.  Null and empty texts are equal.  Rows
    that repeat an id share its fate and count towards ``group_size``; rows
    with a null id are kept only where no equal text has an id.  Other columns
    of ``docs`` are ignored, whatever their names.  An empty table gives an
    empty result.
    """
    groups = equal_text_groups(docs, doc_id, text, salts)
    digests = docs.select(F.col(doc_id).alias("doc_id"),
                          F.sha2(normalised(F.col(text)), 256).alias("text_sha256"))
    return digests.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def documents_exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each text stays."""
    return mark_exact_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))


DOCUMENTS_EXACT_COPIES = r"""
WITH texts AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM texts WINDOW same AS (PARTITION BY text_sha256)
"""
