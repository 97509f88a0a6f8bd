"""Approximate nearest neighbours by cosine, with multi-index hashing.

A rotation learned on a sample turns each vector into a short binary code, so
that near vectors get codes that differ in few bits.  The search radius in bits
is measured: a few queries are compared with all rows, and the radius is that
which reaches nearly all of their true neighbours.

Codes are cut into substrings.  Two codes within the radius agree, up to
radius / substrings bits, on at least one substring, so an index of each
substring finds every code within the radius.  Codes found are checked whole,
and what lies within the radius is ranked by the vectors themselves.

Rows are dealt to cells by the first bits of their codes, and cells to blocks
of bounded size, each indexed in the task that holds it.  A query visits only
cells whose bits are within the radius of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkdim.session import stored

TOP = 5
#: Longest code; shorter vectors have a bit per dimension.
BITS = 64
#: Vectors that the rotation is learned on, and queries that the radius is measured with.
TRAIN_ROWS, RADIUS_QUERIES = 20_000, 256
#: Share of true neighbours that the radius must reach.
REACHED = 0.98
ROTATION_STEPS = 40
#: Rows indexed together.  Every query is copied to each block that it visits, so small blocks cost many copies.
BLOCK_ROWS = 32_768
SUBSTRING_BITS = 8
#: Queries compared with a block at once, and cosines summed at once; they bound a task's memory.
QUERIES_AT_ONCE, SUMS_AT_ONCE = 128, 65_536


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Vectors in double precision at length 1; safe for very small and large entries."""
    v = vectors.astype(np.float64)
    v /= np.abs(v).max(1, keepdims=True)
    return v / np.sqrt((v * v).sum(1, keepdims=True))


def learn_rotation(sample: np.ndarray, bits: int = BITS, steps: int = ROTATION_STEPS) -> np.ndarray:
    """Columns whose signs make the code: principal directions, rotated until vectors lie near the corners of a cube."""
    values, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :bits]
    held = sample @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(held.T @ np.where(held @ turn > 0, 1.0, -1.0))
        turn = left @ right
    return axes @ turn


def codes(unit: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One unsigned 64-bit number per vector, the first bit highest; missing bits are zero."""
    bits = np.zeros((len(unit), 64), bool)
    # Sums along each row, so that equal vectors get equal codes wherever they stand.
    bits[:, :rotation.shape[1]] = np.einsum("ij,jk->ik", unit, rotation, optimize=False) > 0
    return np.packbits(bits, axis=1).view(">u8")[:, 0].astype(np.uint64)


class SubstringIndex:
    """Codes by the value of each of their substrings, as one bitmap of codes per value."""

    def __init__(self, values: np.ndarray, bits: int):
        self.values = values
        self.parts = self._cut(values)[:, :-(-bits // SUBSTRING_BITS)]
        byte = np.arange(256, dtype=np.uint8)
        self.apart = np.bitwise_count(byte[:, None] ^ byte[None, :])
        self.near, self.tables = None, []

    @staticmethod
    def _cut(values: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(values.astype(">u8")).view(np.uint8).reshape(-1, 8)

    def within_each(self, codes: np.ndarray, radius: int) -> np.ndarray:
        """For each of ``codes``, a row that marks all held codes that differ from it in at most ``radius`` bits."""
        near = radius // self.parts.shape[1]
        if near != self.near:
            self.near = near
            self.tables = [np.packbits((self.apart <= near)[:, part], axis=1) for part in self.parts.T]
        found = np.zeros((len(codes), -(-len(self.values) // 8)), np.uint8)
        for table, part in zip(self.tables, self._cut(codes).T):
            found |= table[part]
        marked = np.unpackbits(found, axis=1, count=len(self.values)).view(bool)
        some = np.flatnonzero(marked.any(0))
        marked[:, some] &= np.bitwise_count(self.values[some] ^ codes[:, None]) <= radius
        return marked

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Places of all codes that differ from ``code`` in at most ``radius`` bits."""
        return np.flatnonzero(self.within_each(np.array([code], np.uint64), radius)[0])


def _best(query: np.ndarray, own_id: int, data: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and cosines of the ``k`` nearest of ``data`` to a query, ties to the smaller id, its own id left out."""
    score = np.where(ids == own_id, -np.inf, (data * query).sum(1))
    if len(score) > 4 * k:
        least = np.partition(score, -k)[-k]
        near = np.flatnonzero(score >= least)
    else:
        near = np.arange(len(score))
    near = near[np.lexsort((ids[near], -score[near]))][:k]
    near = near[score[near] > -np.inf]
    return near, score[near]


def _best_within(index: SubstringIndex, radius: int, codes: np.ndarray, queries: np.ndarray, own_ids: np.ndarray,
                 data: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Queries, places and cosines of the ``k`` nearest of ``data`` within the radius of each query, some queries at a time."""
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(start, start + QUERIES_AT_ONCE)
        marked = index.within_each(codes[part], radius)
        some = np.flatnonzero(marked.any(0))
        score = np.where(marked[:, some] & (ids[some] != own_ids[part, None]), queries[part] @ data[some].T, -np.inf)
        if len(some) > k:
            # Products of whole blocks round differently from sums along a row, so what is almost as near is summed too.
            least = np.partition(score, -k, axis=1)[:, -k, None] - 1e-12
            q, place = np.nonzero((score >= least) & (score > -np.inf))
        else:
            q, place = np.nonzero(score > -np.inf)
        place, q = some[place], q + start
        exact = np.concatenate([np.zeros(0)] + [(data[place[i:i + SUMS_AT_ONCE]] * queries[q[i:i + SUMS_AT_ONCE]]).sum(1)
                                                for i in range(0, len(q), SUMS_AT_ONCE)])
        order = np.lexsort((ids[place], -exact, q))
        order = order[np.arange(len(q)) - np.searchsorted(q, q) < k]
        yield q[order], place[order], exact[order]


def _stack(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def measure_radius(rows: DataFrame, queries: DataFrame, rotation: np.ndarray, k: int, reached: float) -> int:
    """Bits by which the codes of ``reached`` of all true neighbours of some queries differ at most."""
    asked = queries.collect()
    if not asked:
        return 0
    ids, unit = np.array([r["vec_id"] for r in asked]), unit_rows(np.array([r["vector"] for r in asked]))
    own = codes(unit, rotation)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data, data_ids = unit_rows(_stack(batch["vector"])), batch["vec_id"].to_numpy()
            data_codes, out = codes(data, rotation), []
            for q in range(len(ids)):
                near, score = _best(unit[q], ids[q], data, data_ids, k)
                out += zip([q] * len(near), score.tolist(), np.bitwise_count(data_codes[near] ^ own[q]).tolist())
            q, score, bits = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(q, pa.int32()), pa.array(score, pa.float64()), pa.array(bits, pa.int32())],
                                             ["q", "score", "bits"])

    best = Window.partitionBy("q").orderBy(F.desc("score"), "bits")
    found = rows.select("vec_id", "vector").mapInArrow(compare, "q int, score double, bits int")
    bits = [r["bits"] for r in found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).collect()]
    return int(np.quantile(bits, reached, method="higher")) if bits else 0


def _search(data: DataFrame, queries: DataFrame, cell_bits: int, bits: int, radius: int, k: int, block_rows: int) -> DataFrame:
    """Each block's best rows within the radius: (query_id, vec_id, score)."""
    cell = F.shiftrightunsigned("code", 64 - cell_bits).cast("int") if cell_bits else F.lit(0)
    data, queries = data.withColumn("cell", cell), queries.withColumn("cell", cell)
    # A cell with many rows, such as copies of one vector, is dealt to several blocks; so are its queries.
    sizes = data.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("blocks"))
    near = F.filter(F.sequence(F.lit(0), F.lit((1 << cell_bits) - 1)), lambda c: F.bit_count(c.bitwiseXOR(F.col("cell"))) <= radius)
    visits = queries.select("query_id", "vector", "code", F.explode(near).alias("cell")).join(sizes, "cell")
    loads = visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_rows)).cast("int").alias("groups"))
    spread = lambda by, n: F.pmod(F.xxhash64(by), F.col(n)).cast("int")
    visits = visits.join(loads, "cell").withColumn("group", spread("query_id", "groups")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    held = data.join(sizes, "cell").join(loads, "cell").withColumn("block", spread("vec_id", "blocks")).withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))

    def search(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(a) and len(b):
            values = lambda t: t["code"].to_numpy().astype(np.uint64)
            own_ids, ids = a["query_id"].to_numpy(), b["vec_id"].to_numpy()
            for q, place, score in _best_within(SubstringIndex(values(b), bits), radius, values(a), unit_rows(np.stack(a["vector"])),
                                                own_ids, unit_rows(np.stack(b["vector"])), ids, k):
                out.append(pd.DataFrame({"query_id": own_ids[q], "vec_id": ids[place], "score": score}))
        return pd.concat(out[1:] or out)

    keys = ["cell", "block", "group"]
    return visits.select(*keys, "query_id", "vector", "code").groupBy(*keys).cogroup(
        held.select(*keys, "vec_id", "vector", "code").groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = TOP, vec_id: str = "vec_id", vector: str = "embedding",
                       reached: float = REACHED, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """About the ``k`` nearest other rows of each query by cosine: (query_id, rank, vec_id, score).

    ``is_query`` tells which rows are queries.  The score is the exact cosine
    in double precision, and ties go to the smaller id.  A query with fewer
    than ``k`` rows within the radius is searched again without one, so only a
    table with too few rows gives fewer.  Rows with a null id, and vectors that
    are null, empty, zero or hold a null or an entry that is not finite, take
    no part.  All vectors must have one length.  Rows that repeat a query's id
    count as its own; a repeated query is answered once, by its greatest
    vector.  Other repeated rows count each.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    usable = F.forall(F.col(vector), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col(vec_id).isNotNull() & usable & F.exists(F.col(vector), lambda x: x != 0)).select(
        F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("most"),
                     F.count_if("query").alias("queries")).first()
    if not sizes["queries"]:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if sizes["least"] != sizes["most"]:
        raise ValueError("vectors must have one length")
    some = lambda t, n, most: t.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, most / n))).limit(2 * most)
    sample = np.array([r["vector"] for r in some(rows.select("vec_id", "vector"), sizes["n"], TRAIN_ROWS).collect()])
    bits = min(BITS, sizes["most"])
    rotation = learn_rotation(unit_rows(sample) if len(sample) else np.eye(sizes["most"]), bits)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = codes(unit_rows(_stack(batch["vector"])), rotation).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "code"])

    kind = rows.schema["vector"].dataType.simpleString()
    data = stored(rows.mapInArrow(encode, f"vec_id long, vector {kind}, query boolean, code long"), "neighbour_codes")
    queries = data.where("query").groupBy("vec_id").agg(F.max(F.struct("vector", "code")).alias("of")).select(
        F.col("vec_id").alias("query_id"), "of.vector", "of.code")
    radius = measure_radius(data, some(queries.withColumnRenamed("query_id", "vec_id"), sizes["queries"], RADIUS_QUERIES), rotation, k, reached)
    cell_bits = min(bits, 20, max(0, int(sizes["n"] // block_rows).bit_length()))
    first = stored(_ranked(_search(data.drop("query"), queries, cell_bits, bits, radius, k, block_rows), k), "neighbours_found")
    full = first.groupBy("query_id").count().where(F.col("count") >= k)
    rest = queries.join(full, "query_id", "left_anti")
    again = _ranked(_search(data.drop("query"), rest, cell_bits, bits, 64, k, block_rows), k)
    columns = ["query_id", "rank", "vec_id", "score"]
    return first.join(full.select("query_id"), "query_id").select(columns).union(again.select(columns))


def embeddings_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    return nearest_neighbours(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
