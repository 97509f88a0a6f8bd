"""Near-duplicates by SimHash, found with BK-trees.

A text's fingerprint has one bit per majority among the hashes of its word
shingles.  Texts are linked when their fingerprints differ in few bits.

Two fingerprints that differ in at most ``r`` bits agree on at least one of
any ``r + 1`` blocks of bits, so distinct fingerprints are dealt to shards by
the values of their blocks.  A shard that is too large is dealt again by the
bits that its members don't share yet, until few enough bits are left to bound
it.  Each shard is searched with a BK-tree in the task that holds it: children
hang on the edge of their distance to the parent, and a search follows only
edges within the radius.  A shard returns at most one link per member, which is
all that connected components need.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sparkdim.operators.graph import components
from sparkdim.session import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Members above which a shard is dealt again by further bits.
SHARD_MEMBERS = 20_000
#: Hashes of a text whose bits are counted at a time.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text as an unsigned number; 0 without words.

    A-Z count as lower case and ASCII white space separates words.  Every
    occurrence of a shingle counts.  Fewer words than a shingle has form one
    shingle.  The text is read in blocks, so its length costs no memory beyond
    its words.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        n = min(BLOCK, total - at)
        shingles = zip(*(words[at + i:at + i + n] for i in range(min(shingle_words, len(words)))))
        hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8", n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total, bitorder="little").tobytes(), "little")


class BKTree:
    """Numbers by Hamming distance: each child hangs on the edge of its distance to its parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        """Insert a number; one that is there already changes nothing."""
        new, node = len(self.values), 0
        while new:
            distance = (self.values[node] ^ value).bit_count()
            if distance == 0:
                return
            child = self.children[node].setdefault(distance, new)
            if child == new:
                break
            node = child
        self.values.append(value)
        self.children.append({})

    def within(self, value: int, radius: int) -> list[int]:
        """All numbers in the tree that differ from ``value`` in at most ``radius`` bits."""
        found, open_ = [], [0] if self.values else []
        while open_:
            node = open_.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(self.values[node])
            edges = self.children[node]
            open_ += [edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges]
        return found


def shard_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links from each member to the least number that chains of steps within the radius lead to.

    A group of members thus comes out as a star, whatever the paths in it.
    """
    tree, root = BKTree(), {}

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for value in members:
        root.setdefault(value, value)
        for other in tree.within(value, radius):
            a, b = top(value), top(other)
            root[max(a, b)] = min(a, b)
        tree.add(value)
    return [(value, top(value)) for value in root if root[value] != value]


def _blocks(bits: list[int], parts: int) -> list[list[int]]:
    return [part.tolist() for part in np.array_split(np.array(bits), parts)]


def _mask(bits: list[int]) -> int:
    """The bits as a signed 64-bit number."""
    return int(np.array(sum(1 << b for b in bits), np.uint64).astype(np.int64))


def near_links(prints: DataFrame, radius: int = MAX_BITS, shard_members: int = SHARD_MEMBERS) -> DataFrame:
    """Links (a, b) between distinct 64-bit numbers of column ``print``.

    Numbers within the radius of each other are connected by the links,
    directly or through others.
    """
    out = None
    # Members of a shard share the bits outside ``free``; ``shard`` tells shards with equal shared bits apart.
    level = [(list(range(64)), prints.select("print"))]
    while level:
        following = []
        for free, rows in level:
            for block in _blocks(free, radius + 1):
                left = [b for b in free if b not in block]
                shared = _mask([b for b in range(64) if b not in left])
                keyed = rows.select("print", F.col("print").bitwiseAND(F.lit(shared)).alias("shard"))
                sizes = keyed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                following.append((left, keyed, sizes, len(left) > 20))
        level = []
        for left, keyed, sizes, can_split in following:
            small = sizes.where(F.col("n") <= shard_members) if can_split else sizes
            found = _search(keyed.join(small, "shard"), radius)
            out = found if out is None else out.union(found)
            if can_split:
                large = sizes.where(F.col("n") > shard_members)
                if large.limit(1).count():
                    level.append((left, stored(keyed.join(large, "shard").select("print"), "simhash_shards")))
    return out


def _search(keyed: DataFrame, radius: int) -> DataFrame:
    shards = keyed.groupBy("shard").agg(F.collect_list("print").alias("members"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for members in batch["members"] for x in shard_links(
                [m & 0xFFFFFFFFFFFFFFFF for m in members.as_py()], radius)]
            pairs = np.array(links, np.uint64).reshape(-1, 2).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return shards.select("members").mapInArrow(search, "a long, b long")


def with_fingerprints(docs: DataFrame, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, print) from columns ``id`` and ``text``; the print is the fingerprint's bits as a signed number."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch[text]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(values.astype(np.int64))], ["id", "print"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", text).mapInArrow(prints, f"id {kind}, print long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: (doc_id, fingerprint, component_id).

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the least id reachable over links, the
    document's own included.  Null, empty and blank texts have fingerprint
    zero and are linked like any other.  Repeated rows are each answered; rows
    with a null id get the least id of their group, if it has one.  Other
    columns are ignored, and an empty table gives an empty result.
    """
    found = stored(with_fingerprints(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")),
                                     "text", shingle_words), "simhash_prints")
    least = stored(found.groupBy("print").agg(F.min("id").alias("least")), "simhash_distinct")
    label = components(near_links(least, max_bits), "a", "b")
    rooted = (least.join(label, least["print"] == label["node"], "left")
              .select("print", "least", F.coalesce("component", "print").alias("root")))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return found.join(groups.select("print", "component_id"), "print").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def documents_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, each named by its least document id."""
    return near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
