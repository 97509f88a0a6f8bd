"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; all but
the last return the columns of documents, whatever columns there are besides
doc_id, text, lang and source.  An empty table gives an empty result.  ``run`` writes every stage's result
to the shared folder and gives it to the next, so a lost executor costs a
reread and not the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdim.llm.exact_dedup import equal_text_groups, normalised
from sparkdim.llm.language_id import UNKNOWN, identify_languages, train_language_model
from sparkdim.llm.packing import default_tokenizer, pack_documents
from sparkdim.llm.simhash_dedup import near_duplicate_groups
from sparkdim.llm.source_mixing import mix_documents
from sparkdim.session import stored


OWN_COLUMNS = ["doc_id", "text", "lang", "source"]


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with neutral names for columns that no stage uses, so none can clash with those a stage adds."""
    return docs.toDF(*[c if c in OWN_COLUMNS else f"other_{i}" for i, c in enumerate(docs.columns)])


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose language can be told; it fills a missing ``lang``."""
    rows = set_aside(docs)
    found = identify_languages(rows, train_language_model(rows)).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(rows.columns).toDF(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each distinct text: that with the least id, one without an id only if no other has the text.

    Rows meet the ids to keep, and then their own repeats, by the same plain
    columns, so whole rows are shuffled once.
    """
    keys = lambda doc_id, digest: [F.coalesce(doc_id, F.lit(0)).alias("id"), F.isnull(doc_id).alias("no_id"), digest.alias("digest")]
    kept = equal_text_groups(docs).select(*keys(F.col("keep_id"), F.col("text_sha256")))
    rows = set_aside(docs)
    keyed = rows.select("*", *keys(F.col("doc_id"), F.sha2(normalised(F.col("text")), 256)))
    same = ["id", "no_id", "digest"]
    return keyed.join(kept, same, "left_semi").dropDuplicates(same).select(rows.columns).toDF(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the least id.

    Different texts under one id stay together, as do those without an id.
    """
    groups = near_duplicate_groups(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("keep_id"))
    rows = set_aside(docs)
    return rows.join(kept, F.col("doc_id").eqNullSafe(F.col("keep_id")), "left_semi").toDF(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents drawn to the target weights; small sources can repeat."""
    rows = set_aside(docs)
    return mix_documents(rows).select(rows.columns).toDF(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of documents, placed in sequences for training."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
