"""Each stage of the corpus pipeline on made-up documents with odd rows and columns that a stage could take for its own."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = {"en": "the house and with water under over garden people when light", "de": "das haus und mit wasser unter garten leute wenn licht zwischen"}


@pytest.fixture(scope="module")
def docs(spark):
    text = lambda lang, n, k: " ".join((WORDS[lang].split() * 40)[n % 7:n % 7 + k]) + f" {lang} number{n}"
    rows = [(i, text(lang, i, 30 + i % 9), lang if i % 3 else None, "web" if i % 5 else None) for i, lang in enumerate(["en", "de"] * 30)]
    rows += [(100, text("en", 1, 50), "en", "web")] * 2 + [(101, text("en", 1, 50).replace(" ", "\t "), "en", "web"), (None, text("en", 1, 50), "en", "web")]
    rows += [(102, None, None, None), (103, "", "en", "web"), (104, "12 34", None, "web"), (None, "the house with water", None, "web"),
             (105, "the garden and " * 40_000, "en", "web")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    clashing = ["keep_id", "component_id", "score", "lang_pred", "epoch", "digest", "id", "text_sha256", "leaf"]
    return table.select("*", *[F.lit(i).alias(c) for i, c in enumerate(clashing)]).repartition(3)


def test_stages_keep_columns_and_whole_rows(spark, docs):
    given = {tuple(r) for r in docs.drop("lang").collect()}
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, "").cache()
        assert kept.columns == docs.columns, name
        rows = [tuple(r) for r in kept.drop("lang").collect()]
        assert rows and set(rows) <= given, name


def test_what_stages_remove(spark, docs):
    ids = lambda rows: sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in rows.select("doc_id").collect())
    language, exact, near = (stage for _, stage in corpus_pipeline.STAGES[:3])
    known = language(spark, docs, "")
    assert {x for _, x in set(ids(docs)) - set(ids(known))} == {102, 103, 104}
    assert known.where("lang is null").count() == 0
    distinct = exact(spark, docs, "")
    assert [x for x in ids(distinct) if x[1] >= 100] == [(False, 100), (False, 102), (False, 104), (False, 105)]
    assert distinct.count() == distinct.select("text").distinct().count()
    copies = docs.where("doc_id in (1, 100, 105)").union(docs.where("doc_id = 105").withColumn("doc_id", F.lit(7).cast("long")))
    assert 105 not in {x for _, x in ids(near(spark, copies, ""))}


def test_empty_table(spark, docs):
    empty = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        if name != "packing" or "TOKENIZER_DIR" in os.environ:
            assert stage(spark, empty, "").collect() == [], name
