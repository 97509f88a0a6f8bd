"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are read as runs of letters; every other character counts as a space.
Training counts each language's n-grams in parallel and keeps one matrix of
log-probabilities, with a row per hash bucket and a column per language.  The
matrix is broadcast, and texts are scored in numpy, many short ones or one part
of a long one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAMS = (1, 2, 3)
BUCKET_BITS = 16
#: Labelled rows per language, about, on which a model is fitted.
TRAIN_ROWS = 20_000
#: Characters handled at a time.
BLOCK_CHARS = 1 << 18
UNKNOWN = "und"

_SPACE = 32
#: For each code point below its length, the code point itself if a letter, else a space.
_LETTERS = np.array([i if chr(i).isalpha() else _SPACE for i in range(0x3000)], np.uint32)


def ngram_buckets(text: str) -> np.ndarray:
    """Bucket of every n-gram of a text that isn't blank, a word's edges included."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    points = np.where(points < len(_LETTERS), _LETTERS[np.minimum(points, len(_LETTERS) - 1)], points)
    # One space between words, whatever stood there.
    points = points[np.append(True, (points[1:] != _SPACE) | (points[:-1] != _SPACE))]
    out, rolling = [], np.zeros(len(points), np.uint32)
    for n in range(1, max(NGRAMS) + 1):
        rolling = rolling[:len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1:]
        if n in NGRAMS:
            mixed = (rolling + np.uint32(n)) * np.uint32(0x9E3779B1)
            out.append(mixed >> np.uint32(32 - BUCKET_BITS))
    if len(points) < 2:
        return np.zeros(0, np.uint32)
    return np.concatenate(out)


def _parts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """(row, part of its text): parts overlap so that no n-gram is lost."""
    for row, text in enumerate(texts):
        text = text.as_py() or ""
        for at in range(0, len(text), BLOCK_CHARS):
            yield row, text[max(0, at - max(NGRAMS) + 1):at + BLOCK_CHARS]


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs`` has a row per bucket and a column per language, ``priors`` an entry per language."""

    languages: list[str]
    log_probs: np.ndarray
    priors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Log-probability of each text with each language: one row per text."""
        total = np.tile(self.priors, (len(texts), 1))
        rows, found, size = [], [], 0

        def add() -> None:
            buckets = np.concatenate(found)
            starts = np.cumsum([0, *map(len, found[:-1])])
            np.add.at(total, rows, np.add.reduceat(self.log_probs[buckets], starts, axis=0, dtype=np.float64))

        for row, part in _parts(texts):
            buckets = ngram_buckets(part)
            if len(buckets):
                rows.append(row)
                found.append(buckets)
                size += len(part)
            if size >= BLOCK_CHARS:
                add()
                rows, found, size = [], [], 0
        if found:
            add()
        return total


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", by: str = "doc_id",
                         train_rows: int = TRAIN_ROWS, smoothing: float = 0.5) -> LanguageModel:
    """Fit a model on rows that hold a text and its language.

    A language with more than ``train_rows`` rows is sampled by the hash of
    column ``by`` down to about that many.  Rows without a text or language
    are ignored.  Without any labelled row the model knows no language.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(by).alias("by"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    place = {name: i for i, name in enumerate(languages)}
    large = [name for name in languages if sizes[name] > train_rows]
    if large:
        share = F.create_map(*[F.lit(x) for name in large for x in (name, train_rows / sizes[name])])
        drawn = F.pmod(F.xxhash64("by"), F.lit(1 << 30)) / float(1 << 30)
        rows = rows.where(drawn < F.coalesce(F.try_element_at(share, F.col("lang")), F.lit(1.0)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            langs = [place[x] for x in batch["lang"].to_pylist()]
            for row, part in _parts(batch["text"]):
                counts[langs[row]] += np.bincount(ngram_buckets(part), minlength=1 << BUCKET_BITS)
        at, bucket = counts.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bucket), pa.array(counts[at, bucket])],
                                         ["at", "bucket", "n"])

    summed = (rows.select("text", "lang").mapInArrow(count, "at long, bucket long, n long")
              .groupBy("at", "bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.full((1 << BUCKET_BITS, len(languages)), smoothing)
    counts[summed["bucket"].to_numpy(), summed["at"].to_numpy()] += summed["n"].to_numpy()
    known = np.array([sizes[name] for name in languages], float)
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32), np.log(known / known.sum()))


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``score``, the probability of that language by the model.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text if the model knows no language.  Equal scores go to the language that
    sorts first.  Columns of ``docs`` that bear the new names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch[text]
            known = np.array([any(map(str.isalpha, t.as_py() or "")) for t in texts], bool) & bool(model.languages)
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            if model.languages and len(texts):
                logs = model.scores(texts)
                best = logs.argmax(1)
                score = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            names = [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()),
                                              pa.array(np.where(known, score, 0.0))],
                                             [*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def documents_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, by a model fitted on the labelled ones outside the held-out quarter."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
