"""Ranked lexical search: the best documents for each item by weighted common terms, exactly.

Rare terms weigh more, and a term counts for more in a short document.  One
pass reads the texts and keeps, per document, its number of terms and how
often it holds each term of the items.  Counts over all documents then give the
weights.

The search walks two hierarchies together.  A node over items holds the
greatest weight of each term below it, a node over documents the greatest
value of each term.  The product of both is at least any score below the pair,
so a pair that can't reach the weakest k-th score of its items is dropped with
all it holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkdim.session import stored

TOP = 50
#: Bytes of item texts that are searched for in one pass; more items take further passes.
ITEM_BYTES = 1 << 18
ITEM_LEAF, DOCUMENT_LEAF = 16, 64
#: Documents whose hierarchy is held at a time.
BATCH = 4096
#: Documents that are searched first, for k-th scores to start from.
FIRST_DOCUMENTS = 20_000
#: Whole numbers below this are exact in floating point.
EXACT = 1 << 53

#: Letters and digits of ASCII and all bytes of other characters belong to terms; A-Z count as lower case.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order, repeats included; none for null."""
    return (text or b"").translate(TERM_BYTES).split()


@dataclass
class Rows:
    """Sparse rows: row i has ``terms[start[i]:start[i + 1]]`` with their ``values``."""

    start: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def at(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in ``rows``, term, value) of all entries of some rows."""
        size = self.start[rows + 1] - self.start[rows]
        which = np.repeat(np.arange(len(rows)), size)
        entry = np.arange(size.sum()) + np.repeat(self.start[rows] - np.cumsum(size) + size, size)
        return which, self.terms[entry], self.values[entry]


@dataclass
class Node:
    """Rows of a hierarchy with the greatest value of each term among them."""

    rows: np.ndarray
    most: np.ndarray
    children: list[Node] = field(default_factory=list)


def hierarchy(rows: Rows, n_terms: int, leaf: int) -> Node:
    """Halve the rows again and again, each time along the direction in which they differ most.

    Directions are looked for in a random projection of the rows.
    """
    count = len(rows.start) - 1
    which, term, value = rows.at(np.arange(count))
    directions = np.random.default_rng(0).choice([-1.0, 1.0], (8, n_terms))
    sketch = np.stack([np.bincount(which, value * d[term], count) for d in directions], 1)
    sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-300)

    def build(members: np.ndarray) -> Node:
        if len(members) <= leaf:
            most = np.zeros(n_terms)
            _, term, value = rows.at(members)
            np.maximum.at(most, term, value)
            return Node(members, most)
        held = sketch[members] - sketch[members].mean(0)
        along = held @ np.linalg.eigh(held.T @ held)[1][:, -1]
        order = members[np.argsort(along, kind="stable")]
        parts = [build(order[:len(order) // 2]), build(order[len(order) // 2:])]
        return Node(members, np.maximum(parts[0].most, parts[1].most), parts)

    return build(np.arange(count))


class Search:
    """The best ``k`` documents of each item so far; ``floor`` holds scores that a document must reach."""

    def __init__(self, items: Rows, n_terms: int, k: int, floor: np.ndarray):
        self.n_terms, self.k, self.floor = n_terms, k, floor.copy()
        self.root = hierarchy(items, n_terms, ITEM_LEAF)
        self.scores = np.zeros((len(floor), k), np.int64)
        self.ids = np.full((len(floor), k), np.iinfo(np.int64).max)
        self.leaves: dict[int, tuple] = {}
        open_ = [self.root]
        while open_:
            node = open_.pop()
            used = np.flatnonzero(node.most)
            weights = None
            if not node.children:
                weights = np.zeros((len(node.rows), len(used)))
                which, term, value = items.at(node.rows)
                weights[which, np.searchsorted(used, term)] = value
            self.leaves[id(node)] = used, node.most[used], weights
            open_ += node.children

    def add(self, documents: Rows, ids: np.ndarray) -> None:
        """Search a batch of documents."""
        first = hierarchy(documents, self.n_terms, DOCUMENT_LEAF)
        open_ = [(self.bound(self.root, first), self.root, first)]
        while open_:
            most, a, b = open_.pop()
            if most <= 0 or most < self.floor[a.rows].min():
                continue
            if not a.children and not b.children:
                self.compare(a, b, documents, ids)
                continue
            split_documents = b.children and (not a.children or len(b.rows) >= len(a.rows))
            pairs = [(a, c) for c in b.children] if split_documents else [(c, b) for c in a.children]
            # The most promising pair comes off the stack first and raises the k-th scores for the others.
            open_ += sorted(((self.bound(*p), *p) for p in pairs), key=lambda x: x[0])

    def bound(self, a: Node, b: Node) -> float:
        """No document below ``b`` has a greater score for an item below ``a``; rounding is allowed for."""
        used, most, _ = self.leaves[id(a)]
        return float(most @ b.most[used]) * (1 + 1e-12)

    def compare(self, a: Node, b: Node, documents: Rows, ids: np.ndarray) -> None:
        """Score all items of one leaf against all documents of another."""
        used, most, weights = self.leaves[id(a)]
        which, term, value = documents.at(b.rows)
        at = np.searchsorted(used, term)
        hit = used[np.minimum(at, len(used) - 1)] == term
        exact = float if most.sum() * max(1.0, b.most.max()) < EXACT else np.int64
        held = np.zeros((len(used), len(b.rows)), exact)
        held[at[hit], which[hit]] = value[hit]
        found = (weights.astype(exact, copy=False) @ held).astype(np.int64)
        hopeful = ((found >= self.floor[a.rows][:, None]) & (found > 0)).any(1)
        rows = a.rows[hopeful]
        scores = np.hstack([self.scores[rows], found[hopeful]])
        own = np.hstack([self.ids[rows], np.broadcast_to(ids[b.rows], (len(rows), len(b.rows)))])
        order = np.lexsort((own, -scores), axis=1)[:, :self.k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(own, order, 1)
        self.floor[rows] = np.maximum(self.floor[rows], self.scores[rows, -1])

    def found(self, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, document id, score) of the best documents that reach ``floor``."""
        item, place = np.nonzero((self.scores > 0) & (self.scores >= floor[:, None]))
        return item, self.ids[item, place], self.scores[item, place]


def term_counts(docs: DataFrame, place: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and the known terms it holds with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(place)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.get
        for batch in batches:
            sizes, starts, held, counts = [], [0], [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                found = Counter(map(find, words))
                found.pop(None, None)
                held += found.keys()
                counts += found.values()
                sizes.append(len(words))
                starts.append(len(held))
            starts = pa.array(starts, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(starts, pa.array(held, pa.int32())),
                 pa.ListArray.from_arrays(starts, pa.array(counts, pa.int64()))], ["doc_id", "n", "terms", "counts"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def _search(docs: DataFrame, items: Rows, n_terms: int, k: int, floor: np.ndarray, n_docs: int, n_all: int) -> DataFrame:
    """Each task's best ``k`` documents per item: (item, doc_id, score)."""
    shared = docs.sparkSession.sparkContext.broadcast((items, floor))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, floor = shared.value
        found = Search(items, n_terms, k, floor)
        for large in batches:
            for at in range(0, large.num_rows, BATCH):
                batch = large.slice(at, BATCH)
                counts = batch["counts"].flatten().to_numpy()
                start = np.concatenate([[0], np.cumsum(batch["terms"].value_lengths().to_numpy())])
                length = 100 - 50 + 50 * batch["n"].to_numpy() * n_docs // n_all
                value = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(length, np.diff(start)))
                found.add(Rows(start, batch["terms"].flatten().to_numpy(), value.astype(float)), batch["doc_id"].to_numpy())
        yield pa.RecordBatch.from_arrays([*map(pa.array, found.found(floor))], ["item", "doc_id", "score"])

    return docs.where("doc_id is not null and size(terms) > 0").select("doc_id", "n", "terms", "counts").mapInArrow(
        search, "item long, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _rank_for(docs: DataFrame, texts: list, k: int) -> DataFrame | None:
    """The best documents for items (item_id, texts) that fit one pass; None if no document has a term."""
    own = [sorted(set().union(*map(terms, row["texts"]))) for row in texts]
    place = {term: i for i, term in enumerate(sorted(set().union(*own)))}
    counted = stored(term_counts(docs, place), "lexical_counts")
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms"), F.count("doc_id").alias("ids")).first()
    if not total["docs"] or not place:
        return None
    holders = np.zeros(len(place))
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weight = np.floor(1000 * np.log((2 * total["docs"] + 2) / (2 * holders + 1)))
    # A term that nearly all documents hold can weigh nothing.
    used = [np.array([place[t] for t in words if weight[place[t]] > 0], np.int64) for words in own]
    flat = np.concatenate(used)
    items = Rows(np.concatenate([[0], np.cumsum([len(u) for u in used])]), flat, weight[flat])
    share = max(16, total["ids"] // FIRST_DOCUMENTS)
    arguments = (items, len(place), k)
    first = _search(counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0), *arguments, np.zeros(len(texts), np.int64),
                    total["docs"], total["terms"])
    floor = np.zeros(len(texts), np.int64)
    for row in _ranked(first, k).where(F.col("rank") == k).collect():
        floor[row["item"]] = row["score"]
    found = _ranked(_search(counted, *arguments, floor, total["docs"], total["terms"]), k)
    names = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(texts)], "item long, item_id long")
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The ``k`` best documents for each item: (item_id, rank, doc_id, score), ranks from 1, ties to the smaller id.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  Terms are
    runs of ASCII letters and digits and of all characters beyond ASCII, with
    A-Z as lower case.  A document without a common term is no result, so an
    item can have fewer than ``k`` or none, as has one with a null or empty
    text.  Rows that share an item_id form one item with the terms of all;
    documents that repeat an id count each.  Items with a null id are ignored;
    documents with a null id count in the weights and are never returned.
    Other columns are ignored, and an empty table gives an empty result.
    """
    known = items.where("item_id is not null").select("item_id", "text")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // item_bytes))
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for i in range(passes):
        rows = known.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
        texts = rows.groupBy("item_id").agg(F.collect_list(F.col("text").cast("binary")).alias("texts")).orderBy("item_id").collect()
        found = _rank_for(docs, texts, k) if texts else None
        out = out if found is None else out.union(found)
    return out


def benchmark_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item."""
    return rank_documents(spark.read.parquet(f"{source_dir}/documents.parquet"),
                          spark.read.parquet(f"{source_dir}/benchmark.parquet"))


BENCHMARK_DOCUMENTS = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
total AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term),
weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, total GROUP BY term, docs),
items AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
scored AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
  FROM items JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (doc_id), total
  GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER best AS rank, doc_id, score
FROM scored WHERE score > 0 WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 50
"""
