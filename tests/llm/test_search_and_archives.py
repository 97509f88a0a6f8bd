"""Top-k search against all pairs, and archives by exact round trips, on small made-up tables with odd rows."""

import io
import random

import numpy as np
import pytest
from oracle import assert_same_rows, duck
from pyspark.sql import functions as F

from sparkdim.llm import topk_search, warc


@pytest.mark.parametrize("scale", [3, 10**8])
def test_dual_tree_search_equals_all_pairs(scale):
    draw = np.random.default_rng(4)
    data = (draw.normal(size=(1500, 5)) * scale).astype(np.int64)
    data[:300] = data[0]
    ids = draw.permutation(1500)
    row, found, score = topk_search.dual_tree_search(data[::10], ids[::10], data, ids, 7)
    for i in range(150):
        all_scores = sorted((-int(s), int(j)) for s, j in zip(data @ data[i * 10], ids) if j != ids[i * 10])
        assert [(-int(s), int(j)) for s, j in zip(score[row == i], found[row == i])] == all_scores[:7]


def test_top_k_over_blocks(spark, sf001):
    assert_same_rows(topk_search.embeddings_top_k(spark, sf001), duck(sf001), topk_search.EMBEDDINGS_TOP_K)
    vectors = [[1.0, 2.0], [1.0, 2.0], None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0], [], [-1.0, 0.5], [3.0, 3.0]]
    odd = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").select(
        "vec_id", topk_search.whole_numbers(F.col("embedding"), 2).alias("vector"))
    found = topk_search.top_k(odd, F.col("vec_id") <= 6, 2, query_block=1, data_block=2).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 9, 36), (0, 2, 1, 20), (1, 1, 9, 36), (1, 2, 0, 20)]
    assert topk_search.top_k(odd.limit(0), F.lit(True)).collect() == []


def test_archives_round_trip(spark, scratch_dir):
    draw = random.Random(6)
    texts = ["<p>" + "".join(draw.choices("abc é<>\r\n", k=500)) for _ in range(40)]
    pages = [(i, f"http://a.b/{i}\r\nX: y é", texts[i % 40]) for i in range(100)] + [
        (200, None, None), (201, "", ""), (None, "u", texts[0]), (202, "x", "long " * 500_000), (203, "x", "alone")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    found = warc.read_archives(warc.archive_pages(table, scratch_dir)).collect()
    least = {}
    for i, _, html in pages:
        if i is not None:
            least[html or ""] = min(i, least.get(html or "", i))
    want = set()
    for i, _, html in pages:
        data, first = (html or "").encode(), least[html or ""]
        want.add((i, None if i != first else data, len(data), warc.payload_digest(data),
                  "response" if i == first else "revisit", None if i == first else first))
    assert len(found) == len(pages)
    assert {(r.page_id, None if r.payload is None else bytes(r.payload), *r[3:]) for r in found} == want
    assert warc.read_archives(warc.archive_pages(table.limit(0), scratch_dir)).collect() == []


def test_damaged_archives_are_refused():
    records = [warc.encode_record(i, "u", b"payload %d" % i * 50, None) for i in range(20)]
    out = io.BytesIO()
    warc.write_file(out, records, iter(()))
    data = out.getvalue()
    assert [r[0] for r in warc.read_file(io.BytesIO(data))] == list(range(20))
    for broken in (data[:-5], data[4:], data[:6]):
        with pytest.raises(ValueError):
            list(warc.read_file(io.BytesIO(broken)))
    for old, new in ((b"Content-Length: ", b"Content-Length: 1"), (b"payload", b"Payload"), (b"WARC/1.1", b"WARC/9.1")):
        with pytest.raises(ValueError):
            warc.decode_record(records[0].replace(old, new, 1))
