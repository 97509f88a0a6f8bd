"""Removal of repeated passages against a plain count of every window, on made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from sparkdim.llm import repeated_passages


def plain_result(texts, window):
    bodies = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + window] for b in bodies for i in range(len(b) - window + 1))
    out = []
    for b in bodies:
        gone = bytearray(len(b))
        for i in range(len(b) - window + 1):
            if seen[b[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        rest = bytes(x for x, g in zip(b, gone) if not g)
        out.append((len(b), sum(gone), spans, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")))
    return out


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)

    def prose(n):
        return "".join(draw.choices("abcdefgh é\n", k=n))
    base, common = prose(3000), prose(390)
    out = [None, "", "short", base, base, base[:1500] + "X" + base[1501:], base[700:1099], base[700:1100], base[300:1200] + prose(300)]
    out += [prose(draw.randint(0, 300)) + common + prose(draw.randint(0, 300)) for _ in range(12)]
    out += [prose(200) + base[k:k + draw.randint(380, 460)] + prose(200) for k in range(0, 2500, 100)]
    twice = prose(450)
    return out + [twice + prose(50) + twice, "a" * 1000, "ab" * 400, "b" * 400, prose(6000)]


@pytest.mark.parametrize("block", [repeated_passages.BLOCK, 512])
def test_removed_bytes_equal_a_count_of_all_windows(spark, texts, monkeypatch, block):
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    rows = [(None if i == 3 else i, t, "x", i) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, body string, doc int").repartition(5)
    found = repeated_passages.remove_repeated_passages(table).collect()
    want = [(None if i == 3 else i, *r) for i, r in enumerate(plain_result(texts, 400))]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages.remove_repeated_passages(empty).collect() == []
