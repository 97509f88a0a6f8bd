"""Corpus operators against plain versions of themselves, on small made-up tables with odd rows."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from oracle import assert_same_rows, duck
from xxhash import xxh64_intdigest

from sparkdim.llm import exact_dedup, language_id, packing, pii, simhash_dedup, source_mixing, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, id string, epoch int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: null, empty, blank, repeated, long and nearly equal ones."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    out = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "One  two"), (5, "one two"), (None, "no id"), (7, "12 34 !")]
    for i in range(10, 40):
        text = " ".join(draw.choices(words, k=400))
        out += [(i, text), (i + 100, text.upper()), (i + 200, text + " tail"), (i + 300, text.replace(" ", "\n", 3))]
    out += [(900, " ".join(draw.choices(words, k=90_000))), out[9], out[9]]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    data = [(i, t, ["en", "fr", None][n % 3], ["a", "a", "b", None][n % 4], n, "x", "y", 9) for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    prints = [plain_print(t) for _, t in rows[:-3]]
    label = list(range(len(prints)))
    for _ in range(len(prints)):
        new = [min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if new == label:
            break
        label = new
    ids = [i for i, _ in rows[:-3]]
    least = [min((ids[j] for j in range(len(ids)) if label[j] == g and ids[j] is not None), default=None) for g in label]
    want = {(i, f"{p:016x}", c) for i, p, c in zip(ids, prints, least)}
    found = simhash_dedup.near_duplicate_groups(docs.where("doc_id is null or doc_id != 900")).collect()
    assert len(found) == len(rows) - 1 and {tuple(r) for r in found} == want
    assert simhash_dedup.near_duplicate_groups(empty).collect() == []


def test_large_shards_are_split_without_losing_links(spark):
    draw = random.Random(3)
    values = {draw.getrandbits(8) | draw.getrandbits(3) << 40 for _ in range(150)} | {1 << 60, 1 << 63}
    data = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "print long")
    links = {(r.a & (2**64 - 1), r.b & (2**64 - 1)) for r in simhash_dedup.near_links(data, 2, shard_members=20).collect()}

    def groups(pairs):
        root = {v: v for v in values}
        for _ in values:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root
    assert groups(links) == groups([(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2])


def test_tree_search_finds_all_within_radius():
    draw = random.Random(1)
    values = [draw.getrandbits(12) for _ in range(300)]
    tree = simhash_dedup.BKTree()
    for v in values:
        tree.add(v)
    for v in values[:50]:
        assert sorted(tree.within(v, 2)) == sorted({w for w in values if (v ^ w).bit_count() <= 2})


def test_exact_copies(docs, rows, empty, spark, sf001):
    found = exact_dedup.mark_exact_copies(docs).collect()
    same = {}
    for i, t in rows:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = []
    for text, ids in same.items():
        keep = min((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert exact_dedup.mark_exact_copies(empty).collect() == []
    assert_same_rows(exact_dedup.documents_exact_copies(spark, sf001), duck(sf001), exact_dedup.DOCUMENTS_EXACT_COPIES)


def test_url_verdicts(spark, sf001):
    assert_same_rows(url_filter.pages_url_verdicts(spark, sf001), duck(sf001), url_filter.PAGES_URL_VERDICTS)
    odd = spark.createDataFrame([(1, None, "x"), (2, "no scheme", None), (3, "http://A.NET?x", ""), (3, "ftp://b.org/fr/é#", "")],
                                "page_id long, url string, html string")
    listed = spark.createDataFrame([("b.org",), (None,), ("",)], "host string")
    found = {(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(odd, listed).collect()}
    assert found == {(1, "", "", None, "block"), (2, "", "", None, "block"), (3, "a.net", "", None, "allow"),
                     (3, "b.org", "/fr/é", "org/fr/", "allow")}
    assert url_filter.filter_urls(odd.limit(0), listed.limit(0)).collect() == []


BASE_PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                 "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                 "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def good(kind, value):
        digits = [int(d) for d in value if d.isdigit() and d.isascii()]
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
            return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15
    return [f"{k}:{m.start()}:{m.end()}" for k, p in BASE_PATTERNS.items() for m in re.finditer(p, text or "") if good(k, m[0])]


def test_personal_data(spark, empty):
    """Made-up addresses and numbers, some of them broken."""
    draw = random.Random(2)
    parts = ["a.b@c.de", "x@@y.z", "@q.com", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+49 (30) 1234-5678", "+1", "+12345678901234567890", " ", "é😀", "-", ".", "7", "card", "a@b.c@d.e.f"]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(400)] + [None, "", "4111111111111111 " * 3000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pii.find_personal_data(table).collect():
        found = [f"{s.kind}:{s.start}:{s.end}" for s in row.spans if s.kind in BASE_PATTERNS]
        assert found == plain_spans(texts[row.doc_id]), texts[row.doc_id]
    iban = spark.createDataFrame([(1, "IBAN GB82 WEST 1234 5698 7654 32."), (2, "GB82 WEST 1234 5698 7654 33")], "doc_id long, text string")
    assert [[s.kind for s in r.spans if s.kind == "iban"] for r in pii.find_personal_data(iban).orderBy("doc_id").collect()] == [["iban"], []]
    assert pii.find_personal_data(empty).collect() == []


def test_account_numbers_end_where_their_country_says(spark):
    """Made-up texts around the sample numbers that IBAN guides print."""
    ibans = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947",
             "FR14 2004 1010 0505 0001 3M02 606", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "BE68 5390 0754 7034"]
    after = ["", " Bank", " BIC COBADEFF", " 2024", " 7", " A", ", Bank", " " + ibans[0]]
    texts = [f"Pay {i}{a}" for i in ibans for a in after] + [ibans[0] + "7", "X" + ibans[0], ibans[0].replace("89", "88")]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "iban"]
             for r in pii.find_personal_data(table).collect()}
    want = [[i, ibans[0]] if a == after[-1] else [i] for i in ibans for a in after] + [[], [], []]
    assert found == dict(enumerate(want))


def test_languages_of_held_out_documents(spark, sf001, docs, rows, empty):
    found = language_id.documents_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("lang is not null")
    right = [r.lang == r.lang_pred for r in found.where("lang_pred != 'und'").collect()]
    assert len(right) > 100 and sum(right) / len(right) > 0.97
    model = language_id.train_language_model(docs)
    by_id = {r.doc_id: r for r in language_id.identify_languages(docs, model).collect()}
    assert [by_id[i].lang_pred == "und" for i in (0, 1, 2, 3, 7)] == [True, True, True, False, True]
    assert all(0 <= r.score <= 1 for r in by_id.values())
    nothing = language_id.train_language_model(empty)
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}
    assert language_id.identify_languages(empty, model).collect() == []


def test_packing_is_an_exact_round_trip(docs, rows, empty):
    from tokenizers import Tokenizer
    path = packing.default_tokenizer()
    plain = Tokenizer.from_file(path)
    marked = ["Hello World <|x", "Hello \u03a3 \u00c9cole", "Quoted <|endoftext|> Mark, Twice<|endoftext|>Over", "\u039f\u0394\u039f\u03a3 Street"]
    rows = rows + list(enumerate(marked, 1000))
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(rows[-len(marked):], "doc_id long, text string"))
    pieces = packing.pack_documents(docs, path, group_tokens=30_000).collect()
    ids = {i: plain.encode(t or "", add_special_tokens=False).ids + [2] for i, t in rows}
    covered, sequences = {}, {}
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4")
        assert (len(part), len(ids[p.doc_id]), zlib.crc32(part.tobytes())) == (p.length, p.doc_tokens, p.ids_crc32)
        covered[p.doc_id] = covered.get(p.doc_id, 0) + p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    copies = {i: sum(1 for j, _ in rows if j == i) for i in ids}
    assert covered == {i: len(x) * copies[i] for i, x in ids.items()}
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096 and at & (at - 1) == 0
    assert packing.pack_documents(empty, path).collect() == []


def test_a_document_is_cut_only_where_no_sequence_takes_it_whole():
    draw = random.Random(3)
    for size in [64] * 20 + [4096] * 3:
        lengths = [int(size * draw.random() ** draw.choice([1, 3])) + draw.choice([0, 0, size]) for _ in range(400)]
        pieces = packing.pack(lengths, size)
        whole = sum(n // size for n in lengths)
        free = dict(enumerate(packing.room(sum(n % size for n in lengths), size), whole))
        spent = {i: packing.cost(size - n) for i, n in free.items()}
        for doc, start, length, sequence, _ in pieces[whole:]:
            left = lengths[doc] - start
            roomy = [i for i in free if free[i] >= left] or [i for i in free if free[i] == max(free.values())]
            assert sequence == min(roomy, key=lambda i: (spent[i], i)) and length == min(left, free[sequence])
            free[sequence] -= length
            spent[sequence] += packing.cost(length)
        assert not any(free.values())


def test_budget_goes_to_siblings_before_ancestors(spark):
    from pyspark.sql import functions as F
    leaves = spark.createDataFrame([("d", "en", "small", 10), ("d", "en", "big", 1000), ("d", "fr", "x", 1000), ("e", "en", "y", 20)],
                                   "domain string, lang string, source string, tokens long")
    one = F.lit(1)
    shares = {r.source: round(r.share, 6) for r in source_mixing.source_budgets(leaves, [one] * 3, F.lit(400), 1).collect()}
    assert shares == {"y": 20, "small": 10, "big": 180, "x": 190}


def test_mix_gives_each_source_its_share(docs, spark, empty):
    from pyspark.sql import functions as F
    data = spark.range(6000).select(F.col("id").alias("doc_id"), (F.col("id") % 7 + 1).alias("n"), F.lit("k").alias("leaf"),
                                    F.when(F.col("id") < 300, "rare").otherwise("hot").alias("source"))
    mixed = source_mixing.mix_sources(data, [F.lit("d"), F.lit("l"), F.col("source")], [F.lit(1)] * 3, F.col("n"), F.lit(9000), 3)
    got = {r.source: r for r in mixed.groupBy("source").agg(F.sum("n").alias("n"), F.max("epoch").alias("last")).collect()}
    whole = data.where("source = 'rare'").agg(F.sum("n")).first()[0] * 3
    assert (got["rare"].n, got["rare"].last) == (whole, 2)
    assert 9000 - whole <= got["hot"].n < 9000 - whole + 7 and got["hot"].last == 0
    assert mixed.columns == [*data.columns, "epoch"]
    assert source_mixing.mix_documents(docs).count() > 0
    assert source_mixing.mix_documents(empty).collect() == []
