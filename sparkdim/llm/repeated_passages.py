"""Passages that repeat across a corpus, found by ordering suffixes only as deep as they matter.

A byte goes when a string of ``window`` bytes around it also starts anywhere
else.  Suffixes that agree through ``window`` bytes are such repeats, so
suffixes are split by most significant digits, pass after pass, and only
through that depth: one that is alone in its group drops out, and groups that
last through all passes are exactly the repeated strings.

Neighbouring suffixes share most of their bytes and travel together.  Each is
aligned to the 64 bytes with the least hash in its window, which equal windows
have at equal places.  A run of suffixes with one anchor is a row with two
hashes: of the bytes that all its windows share (the digit of this pass) and of
all bytes that any of them covers.  Rows equal in the latter repeat as a whole,
and one of them goes on for the others.  Runs that share a digit but not
everything are cut into shorter runs, whose shared bytes are longer, until runs
are single suffixes.  Only hashes, counts and positions are shuffled between
passes, and no group of suffixes is ever gathered in a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdim.session import stored

WINDOW_BYTES = 400
ANCHOR_BYTES = 64
#: Suffixes in a run in the passes after the first, whose runs have all suffixes of an anchor.
RUNS = (16, 1)
#: Suffixes of a text that are hashed at a time.
BLOCK = 1 << 20
#: A text is known by a hash and its length, so equal texts are one.
TEXT_KEY = ["doc", "size"]
ODD = np.random.default_rng(7).integers(0, 1 << 63, 4, np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_CODES = np.random.default_rng(8).integers(0, 1 << 63, 256, np.uint64)


@lru_cache(maxsize=8)
def _powers(which: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and those of its inverse."""
    base = int(ODD[which])
    bases = np.repeat(np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64), size, axis=1)
    bases[:, 0] = 1
    return tuple(np.multiply.accumulate(bases, axis=1))


class ByteHashes:
    """Hashes of any stretches of a text, each in constant time."""

    def __init__(self, text: np.ndarray) -> None:
        size = 1 << max(12, int(len(text) + 1).bit_length())
        codes, self.sums, self.inverse = BYTE_CODES[text], [], []
        for which in (0, 1):
            up, down = _powers(which, size)
            sums = np.zeros(len(text) + 1, np.uint64)
            np.cumsum(codes * up[:len(text)], out=sums[1:])
            self.sums.append(sums)
            self.inverse.append(down)

    def of(self, start: np.ndarray, end: np.ndarray, which: int) -> np.ndarray:
        value = (self.sums[which][end] - self.sums[which][start]) * self.inverse[which][start]
        return (value ^ (value >> np.uint64(31))) * ODD[2]


def anchored_runs(hashes: ByteHashes, n: int, window: int) -> np.ndarray:
    """(anchor, first, last): the suffixes first..last have their least anchor hash at ``anchor``.

    Of equal hashes in a window the leftmost counts.
    """
    places = n - ANCHOR_BYTES + 1
    at = np.arange(places, dtype=np.uint64)
    bits = np.uint64(int(places).bit_length())
    least = hashes.of(np.arange(places), np.arange(ANCHOR_BYTES, n + 1), 0) >> bits << bits | at
    span, reach = window - ANCHOR_BYTES + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    return np.stack([anchor[first], first, np.append(first[1:], len(anchor)) - 1])


def cut_runs(runs: np.ndarray, size: int) -> np.ndarray:
    """Runs cut where the distance to the anchor is a multiple of ``size``."""
    anchor, first, last = runs
    low, high = (anchor - last) // size, (anchor - first) // size
    parts = high - low + 1
    row = np.repeat(np.arange(len(anchor)), parts)
    cell = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
    end = anchor[row] - cell * size
    return np.stack([anchor[row], np.maximum(first[row], end - size + 1), np.minimum(last[row], end)])


def run_keys(hashes: ByteHashes, runs: np.ndarray, size: int, window: int) -> list[np.ndarray]:
    """(digit, whole) of runs: hashes of what all windows share and of all they cover."""
    anchor, first, last = runs
    cell = (anchor - first) // size
    end = anchor - cell * size
    digit = hashes.of(end, end - size + 1 + window, 0) + cell.astype(np.uint64) * ODD[3]
    whole = hashes.of(first, last + window, 1) + pack_runs(runs - first).astype(np.uint64) * ODD[3]
    return [digit.view(np.int64), whole.view(np.int64)]


def pack_runs(runs: np.ndarray) -> np.ndarray:
    """Each run as one number: its first suffix, then 12 bits each for the way to the anchor and to the last."""
    anchor, first, last = runs
    return first << 24 | (anchor - first) << 12 | last - first


def unpack_runs(places: np.ndarray) -> np.ndarray:
    """(anchor, first, last) of packed runs."""
    first = places >> 24
    return np.stack([first + (places >> 12 & 4095), first, first + (places & 4095)])


def _hash_runs(texts: DataFrame, size: int, window: int) -> DataFrame:
    """Runs of every text, or of those in its list ``runs``, with their keys."""
    listed = "runs" in texts.columns
    names = [*TEXT_KEY, "place", "digit", "whole"]

    def of_text(doc: int, text: np.ndarray, runs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(text) - window + 1, BLOCK):
            # Anchors lie inside the windows, so a block needs no bytes beyond those of its windows.
            part = text[at:at + BLOCK + window - 1]
            here = runs[:, (runs[1] >= at) & (runs[1] < at + BLOCK)] - at if listed else None
            if listed and not here.shape[1]:
                continue
            hashes = ByteHashes(part)
            here = cut_runs(here if listed else anchored_runs(hashes, len(part), window), size)
            n = here.shape[1]
            columns = np.full(n, doc), np.full(n, len(text)), pack_runs(here + at), *run_keys(hashes, here, size, window)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, rows = [], 0
            for i, doc in enumerate(batch["doc"].to_pylist()):
                runs = unpack_runs(batch["runs"][i].values.to_numpy()) if listed else None
                for found in of_text(doc, np.frombuffer(batch["body"][i].as_buffer(), np.uint8), runs):
                    waiting.append(found)
                    rows += found.num_rows
                    if rows > BLOCK // 8:
                        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                        waiting, rows = [], 0
            if waiting:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()

    return texts.mapInArrow(of_batches, ", ".join(f"{name} long" for name in names))


def _per_text(runs: DataFrame) -> DataFrame:
    """The distinct runs of each text in a list, which is no longer than the text."""
    return runs.distinct().groupBy(TEXT_KEY).agg(F.collect_list("place").alias("runs"))


def repeated_runs(texts: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Runs (doc, size, place) of suffixes whose first ``window`` bytes also start elsewhere.

    ``texts`` has the bytes ``body`` and their hash ``doc`` and length ``size``.
    """
    texts = texts.where(F.col("size") >= window).select(*TEXT_KEY, "body")
    out, source = None, texts
    for size in (window - ANCHOR_BYTES + 1, *RUNS):
        rows = stored(_hash_runs(source, size, window), "passage_runs")
        # One run stands for all that are equal to it.
        groups = stored(rows.groupBy("digit", "whole").agg(
            F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in (*TEXT_KEY, "place"))), "passage_groups")
        again = groups.where("n > 1").select("digit", "whole")
        found = rows.join(again, ["digit", "whole"], "left_semi").select(*TEXT_KEY, "place")
        out = found if out is None else out.union(found)
        if size == 1:
            return out
        split = groups.groupBy("digit").agg(F.count(F.lit(1)).alias("k")).where("k > 1").select("digit")
        open_ = stored(_per_text(groups.join(split, "digit", "left_semi").select(*TEXT_KEY, "place")), "passage_open")
        source = texts.groupBy(TEXT_KEY).agg(F.first("body").alias("body")).join(open_, TEXT_KEY)


def _without(body: bytes, first: np.ndarray, last: np.ndarray, window: int) -> tuple[int, int, bytes]:
    """(removed bytes, removed spans, the rest)."""
    order = np.argsort(first)
    start, end = first[order], np.maximum.accumulate(last[order] + window)
    opens = np.append(True, start[1:] > end[:-1]) if len(start) else np.zeros(0, bool)
    starts, ends = start[opens], end[np.append(opens[1:], True)] if len(start) else end
    view = memoryview(body)
    rest = b"".join(view[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(body)]))
    return int((ends - starts).sum()), len(starts), rest


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             window: int = WINDOW_BYTES) -> DataFrame:
    """One row per document: (doc_id, n_bytes, n_removed, n_spans, kept_sha256, text).

    Each byte covered by a string of ``window`` UTF-8 bytes that also starts
    anywhere else, in the same text or another, is removed; all strings are
    judged on the input.  ``kept_sha256`` is that of the remaining bytes, and
    ``text`` is what they spell, without characters that lost some of their
    bytes.  Null texts count as empty, and texts shorter than
    the window stay whole.  Repeated rows are copies of each other, whatever
    their ids, and each is answered.  Other columns are ignored; an empty
    table gives an empty result.
    """
    if not RUNS[0] + ANCHOR_BYTES <= window <= 4096:
        raise ValueError(f"window must be from {RUNS[0] + ANCHOR_BYTES} to 4096 bytes")
    body = F.coalesce(F.col(text).cast("binary"), F.lit("").cast("binary"))
    texts = docs.select(F.col(doc_id).alias("doc_id"), body.alias("body")).select(
        "doc_id", "body", F.xxhash64("body").alias("doc"), F.length("body").cast("long").alias("size"))
    runs = stored(_per_text(repeated_runs(texts, window)), "passage_repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                here = batch["runs"][i].values
                _, first, last = unpack_runs(np.zeros(0, np.int64) if here is None else here.to_numpy())
                value = batch["body"][i].as_buffer()
                removed, spans, rest = _without(value, first, last, window)
                rows.append((len(value), removed, spans, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()] * 2))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return texts.join(runs, TEXT_KEY, "left").select("doc_id", "body", "runs").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the passages that the corpus repeats."""
    return remove_repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
