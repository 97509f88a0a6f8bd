"""URL filtering: host rules first, then exact membership in a block list of hosts.

The block list is held as a cascade of Bloom filters.  The first filter holds
the listed hosts; hosts of the corpus that it wrongly matches go into the
second, listed hosts that the second wrongly matches into the third, and so on
until a level makes no mistake over all hosts of the corpus.  A host of the
corpus is then listed exactly if the first level that misses it has an even
number.  The filters are a few bits per host, so pages are judged without a
join.  Hosts are dealt to shards by hash; a shard's cascade is bounded by
``SHARD_HOSTS``, and pages are judged one shard at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdim.session import stored

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
         ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
#: Hosts per shard at most, about: at some 20 bits a host over all levels, 125 MB of filters.
SHARD_HOSTS = 50_000_000
BITS_PER_KEY = 8
HASHES = 4
#: A host is listed when pages shorter than THIN_CHARS are this many times as common on it as in the corpus.
THIN_EXCESS = 1.2
THIN_CHARS = 1500

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null.

    A rule (verdict, host, path) fits its host and all subdomains of it when
    the url's path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


class BloomCascade:
    """Bloom filters by level, each a bit array of a power-of-two size; keys are 64-bit hashes."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    @staticmethod
    def places(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        """Bit numbers of each key at a level, one row per hash function."""
        with np.errstate(over="ignore"):
            h = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(32)
            h *= np.uint64(0xD6E8FEB86659FD93)
            h ^= h >> np.uint64(32)
            step = (h >> np.uint64(17)) | np.uint64(1)
            return np.stack([(h + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(HASHES)])

    def matches(self, keys: np.ndarray, level: int) -> np.ndarray:
        bits = self.levels[level]
        at = self.places(keys, level, len(bits) * 8)
        return ((bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(0)

    def first_miss(self, keys: np.ndarray) -> np.ndarray:
        """The first level whose filter misses each key; the number of levels if none does."""
        out = np.full(len(keys), len(self.levels), np.int64)
        left = np.arange(len(keys))
        for level in range(len(self.levels)):
            hit = self.matches(keys[left], level)
            out[left[~hit]] = level
            left = left[hit]
        return out

    def listed(self, keys: np.ndarray) -> np.ndarray:
        """Exact for every key of the universe that the cascade was built over."""
        return self.first_miss(keys) % 2 == 1


def _filter_bits(keys: DataFrame, level: int, count: int) -> np.ndarray:
    """The bit array of one level, set in parallel and merged byte by byte."""
    bits = 1 << max(6, (count * BITS_PER_KEY - 1).bit_length())

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = BloomCascade.places(batch["key"].to_numpy(zero_copy_only=False), level, bits).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array((at >> np.uint64(3)).astype(np.int64)),
                 pa.array((1 << (at & np.uint64(7)).astype(np.int32)).astype(np.int32))], ["at", "bit"])

    merged = keys.select("key").mapInArrow(set_bits, "at long, bit int").groupBy("at").agg(
        F.bit_or("bit").alias("bit")).toArrow()
    out = np.zeros(bits // 8, np.uint8)
    out[merged["at"].to_numpy()] = merged["bit"].to_numpy().astype(np.uint8)
    return out


def build_cascade(universe: DataFrame) -> BloomCascade:
    """Cascade over (key long, listed boolean), distinct keys, of a bounded shard.

    Level by level, the keys that the last filter wrongly matches go into the
    next.  Listed keys sit in even levels, the others in odd ones.
    """
    spark, cascade = universe.sparkSession, BloomCascade()
    for level in range(64):
        shared = spark.sparkContext.broadcast(cascade)

        def passed(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for b in batches:
                yield b[shared.value.first_miss(b["key"].to_numpy()) == len(shared.value.levels)]

        left = universe.where(F.col("listed") == F.lit(level % 2 == 0)).mapInPandas(passed, universe.schema)
        count = left.count()
        if count == 0:
            return cascade
        cascade.levels.append(_filter_bits(left, level, count))
    raise ValueError("two hosts share a 64-bit hash; the cascade can't tell them apart")


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]] = RULES,
                page_id: str = "page_id", url: str = "url", shard_hosts: int = SHARD_HOSTS) -> DataFrame:
    """Judge every page: (page_id, host, path, rule, verdict, listed).

    ``listed`` holds the hosts (column ``host``) to block.  The longest fitting
    rule decides; where none fits, a listed host is blocked and any other
    allowed.  A null url, or one without ``://``, has an empty host and path.
    Null and repeated hosts in the list change nothing.
    """
    judged = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"),
                          url_path(F.col(url)).alias("path"))
    keyed = judged.withColumn("key", F.xxhash64("host"))
    hosts = keyed.groupBy("key").agg(F.lit(False).alias("listed"))
    names = listed.where(F.col("host").isNotNull()).select(F.xxhash64("host").alias("key"),
                                                           F.lit(True).alias("listed"))
    universe = stored(hosts.union(names).groupBy("key").agg(F.max("listed").alias("listed")), "url_hosts")
    shards = -(-max(1, universe.count()) // shard_hosts)
    shard = F.pmod(F.shiftright("key", 40), F.lit(shards))
    spark, out = pages.sparkSession, None
    for i in range(shards):
        shared = spark.sparkContext.broadcast(build_cascade(universe.where(shard == i)))

        def look_up(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                yield pa.RecordBatch.from_arrays(
                    [b["page_id"], b["host"], b["path"],
                     pa.array(shared.value.listed(b["key"].to_numpy(zero_copy_only=False)))],
                    ["page_id", "host", "path", "listed"])

        part = keyed.where(shard == i).mapInArrow(
            look_up, judged.select("page_id", "host", "path", F.lit(True).alias("listed")).schema)
        out = part if out is None else out.union(part)
    return (out.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow"))
                    .alias("verdict"), "listed"))


def thin_hosts(pages: DataFrame, excess: float = THIN_EXCESS, chars: int = THIN_CHARS) -> DataFrame:
    """Hosts with clearly more pages that hold little than the corpus has: the list of hosts to block."""
    thin = F.avg(F.when(F.length(F.coalesce("html", F.lit(""))) < chars, 1.0).otherwise(0.0))
    usual = pages.agg(thin).first()[0]
    return (pages.groupBy(url_host(F.col("url")).alias("host")).agg(thin.alias("thin"))
            .where(F.col("thin") > F.lit(usual) * excess).select("host"))


def pages_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every page's url: by rule, else by whether its host serves unusually many thin pages."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return filter_urls(pages, thin_hosts(pages))


PAGES_URL_VERDICTS = r"""
WITH parts AS (
  SELECT page_id, html,
         translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)', 1, 's'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '^.*?://[^/?#]*([^?#]*)', 1, 's') AS path
  FROM pages),
thin AS (
  SELECT host, avg((length(coalesce(html, '')) < 1500)::INT)
               > 1.2::DOUBLE * (SELECT avg((length(coalesce(html, '')) < 1500)::INT) FROM parts) AS listed
  FROM parts GROUP BY host),
rules (rule, host, path, verdict) AS (
  VALUES ('net/', 'net', '/', 'block'), ('example.net/en/', 'example.net', '/en/', 'allow'),
         ('example.com/de/', 'example.com', '/de/', 'block'), ('org/fr/', 'org', '/fr/', 'allow')),
found AS (
  SELECT p.page_id, max_by(struct_pack(rule := r.rule, verdict := r.verdict), length(r.rule)) AS best
  FROM parts p JOIN rules r
    ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
  GROUP BY p.page_id)
SELECT p.page_id, p.host, p.path, f.best.rule AS rule,
       coalesce(f.best.verdict, CASE WHEN t.listed THEN 'block' ELSE 'allow' END) AS verdict, t.listed
FROM parts p JOIN thin t USING (host) LEFT JOIN found f USING (page_id)
"""
