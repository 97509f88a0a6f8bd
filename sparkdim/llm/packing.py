"""Pack documents into training sequences of equal length with balanced attention cost.

A document's cost is linear in its tokens plus quadratic, for attention within
it.  Documents are packed in groups: each task fills a buffer of tokens, cuts
off full-length pieces, and gives the rest, longest first, to the sequence
with the lowest cost that has room.  Sequences of a group hold exactly its
tokens: full ones, and powers of two for the remainder, so nothing is padded.
A document that no sequence can take whole is cut.  Texts never leave the task
that reads them, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from struct import pack as pack_ids

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
#: Tokens packed together; at four bytes each, this bounds a task's buffer.
GROUP_TOKENS = 4_000_000
#: Relative cost of a token and of a pair of tokens of one document.
LINEAR_COST, QUADRATIC_COST = 1.0, 1.0 / 2048
#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 600_000

PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_NONE = (float("inf"), -1)
_MARK_AFTER_LETTER = re.compile(r"[.,;:!?*#$%&](?<=[a-z\u00df-\u00f6\u00f8-\u00ff].)")


class WordIds(dict):
    """The ids of words as little-endian 32-bit bytes, each worked out once.

    White space separates words for the tokenizer, so the ids of a text are
    those of its words in turn.  Letters and the marks after them are separate
    pieces too.  A word of plain lower-case letters goes through the
    vocabulary's merges, any other through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model.tokenize
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        self.byte_letters = {b: b for b in printable} | {b: 256 + i for i, b in enumerate(rest)}

    def __missing__(self, word: str) -> bytes:
        plain = word.isalpha() and word == word.lower()
        if plain and word.isascii():
            ids = [t.id for t in self.merges(word)]
        elif plain and max(word) < "\u0180" and unicodedata.is_normalized("NFC", word):
            ids = [t.id for t in self.merges(word.encode().decode("latin-1").translate(self.byte_letters))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        out = pack_ids("<%dI" % len(ids), *ids)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = out
        return out

    def of(self, text: str) -> bytes:
        """The ids of a text.

        The tokenizer lower-cases letter by letter after it has found special
        tokens; lower-casing ahead is the same but for those and for sigma.
        """
        if "<|" not in text and "\u03a3" not in text:
            text = _MARK_AFTER_LETTER.sub(r" \g<0>", text.lower())
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_word_ids: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The worker's ids for a tokenizer file, kept from task to task."""
    if path not in _word_ids:
        _word_ids[path] = WordIds(path)
    return _word_ids[path]


def cost(tokens: int) -> float:
    return LINEAR_COST * tokens + QUADRATIC_COST * tokens * tokens


def room(total: int, size: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths of the sequences for ``total`` tokens: full ones, then falling powers of two."""
    left = total % size
    return [size] * (total // size) + [1 << b for b in reversed(range(left.bit_length())) if left >> b & 1]


class OpenSequences:
    """Sequences by their free tokens, under a tree of least costs that finds the cheapest with enough room."""

    def __init__(self, size: int) -> None:
        self.width = 1 << size.bit_length()
        self.by_free: list[list[tuple[float, int]]] = [[] for _ in range(self.width)]
        self.least = [_NONE] * (2 * self.width)

    def _update(self, free: int) -> None:
        least, at = self.least, free + self.width
        least[at] = self.by_free[free][0] if self.by_free[free] else _NONE
        while at > 1:
            at >>= 1
            best = min(least[2 * at], least[2 * at + 1])
            if best == least[at]:
                break
            least[at] = best

    def add(self, free: int, spent: float, i: int) -> None:
        heapq.heappush(self.by_free[free], (spent, i))
        self._update(free)

    def take(self, tokens: int, free: list[int]) -> tuple[float, int]:
        """Remove and return the cheapest sequence with room for ``tokens``, or else the roomiest."""
        least, at = self.least, tokens + self.width
        found = least[at]
        while at > 1:
            if not at & 1:
                found = min(found, least[at + 1])
            at >>= 1
        if found is _NONE:
            while at < self.width:
                at = 2 * at + (least[2 * at + 1] is not _NONE)
            found = least[at]
        room_left = free[found[1]]
        heapq.heappop(self.by_free[room_left])
        self._update(room_left)
        return found


def pack(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill :func:`room` exactly.

    Longest first, a document goes to the sequence of lowest cost that takes
    it whole.  Where none does, the roomiest takes a part and the rest looks
    on.  A short sequence starts with the cost of the tokens it lacks.  Ties
    go to the earlier document and the earlier sequence.
    """
    pieces, rest = [], []
    full = 0
    for doc, tokens in enumerate(lengths):
        for start in range(0, tokens - size + 1, size):
            pieces.append((doc, start, size, full, 0))
            full += 1
        if tokens % size:
            rest.append((-(tokens % size), doc))
    free = room(-sum(x for x, _ in rest), size)
    used = [0] * len(free)
    open_ = OpenSequences(size)
    for i, n in enumerate(free):
        open_.add(n, cost(size - n), i)
    for tokens, doc in sorted(rest):
        tokens, start = -tokens, lengths[doc] // size * size
        while tokens:
            spent, i = open_.take(tokens, free)
            part = min(free[i], tokens)
            pieces.append((doc, start, part, full + i, used[i]))
            used[i], free[i], start, tokens = used[i] + part, free[i] - part, start + part, tokens - part
            if free[i]:
                open_.add(free[i], spent + cost(part), i)
    return pieces


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE_TOKENS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per piece of a document: (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    ``tokenizer`` is the path of a tokenizer file that the executors can read.
    A document is its text's ids and an end token; a null or empty text is the
    end token alone.  Every id lies in one piece; ``start`` counts the
    document's ids before the piece, ``offset`` those before it in its
    sequence.  ``ids_crc32`` is over the ids as little-endian 32-bit numbers.
    Repeated rows are packed as documents of their own; other columns are
    ignored.  Sequence ids are unique but not consecutive.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    end = END_TOKEN.to_bytes(4, "little")
    schema = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        next_sequence = TaskContext.get().partitionId() << 40
        ids: list[bytes] = []
        held: list[pa.Array] = []

        def flush() -> pa.RecordBatch:
            nonlocal next_sequence
            pieces = pack([len(x) // 4 for x in ids], size)
            rows = [(start, n, zlib.crc32(memoryview(ids[doc])[4 * start:4 * (start + n)]), len(ids[doc]) // 4,
                     next_sequence + seq, at) for doc, start, n, seq, at in pieces]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            keys = pa.concat_arrays(held).take(pa.array([p[0] for p in pieces], pa.int64()))
            next_sequence += max(p[3] for p in pieces) + 1
            ids.clear()
            held.clear()
            return pa.RecordBatch.from_arrays([keys, *columns], ["doc_id", *schema.names])

        tokens = 0
        for batch in batches:
            first = 0
            for i, text_ in enumerate(batch["text"]):
                ids.append(words.of(text_.as_py()) + end)
                tokens += len(ids[-1]) // 4
                if tokens >= group_tokens:
                    held.append(batch["doc_id"][first:i + 1])
                    yield flush()
                    first, tokens = i + 1, 0
            if first < batch.num_rows:
                held.append(batch["doc_id"][first:])
        if ids:
            yield flush()

    return rows.mapInArrow(packed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {PIECE}")


def default_tokenizer() -> str:
    """Path of the tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents_packed(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer or default_tokenizer())
