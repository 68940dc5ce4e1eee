"""Importance resampling against a plain version that sorts everything."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from regharvest.llm import resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_features(text, max_run, buckets):
    found = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(found[i : i + n]) for n in range(1, max_run + 1) for i in range(len(found) - n + 1)]
    return [zlib.crc32(r.encode()) % buckets for r in runs], len(found)


def plain(docs, target, percent, min_words, max_run, buckets):
    s, t = (Counter(b for _, x in rows for b in plain_features(x, max_run, buckets)[0]) for rows in (docs, target))
    ns, nt = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (ns + buckets) / ((s[b] + 1) * (nt + buckets))))
    out, enough = {}, []
    for i, x in docs:
        found, n = plain_features(x, max_run, buckets)
        weight = sum(map(gain, found))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = (len(found), weight, score)
        enough += [(-score, i)] if n >= min_words else []
    ranks = {i: k for k, (_, i) in enumerate(sorted(enough)[: percent * len(enough) // 100], 1)}
    return {i: (*v, ranks.get(i)) for i, v in out.items()}


@pytest.mark.parametrize(("max_run", "buckets"), [(1, 10_000), (3, 50)])
def test_equals_a_plain_draw(spark, max_run, buckets):
    rng = random.Random(3)
    some = lambda: "".join(rng.choice(["Ab", "b", "é", "漢", "7", " ", " ", "-", "\n", "CD"]) for _ in range(rng.randrange(200)))
    texts = [None, "", "-", "one", "x" * 1000 + " y", "Long tale " * 50_000, *[some() for _ in range(600)]]
    docs = list(enumerate(texts))
    target = [("a", "ab b cd " * 5), ("b", None), ("c", some())]
    found = resample.resample(
        spark.createDataFrame([(*d, "?") for d in docs], "doc_id long, text string, score string").repartition(4),
        spark.createDataFrame(target, "item_id string, text string"),
        20, 5, max_run, buckets,
    )
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain(docs, target, 20, 5, max_run, buckets)


def test_kth_key_by_narrowing(spark):
    """Few pivots and no final sort: every round has to narrow the keys, many of which share a score."""
    rows = spark.range(3000).select(F.struct((F.col("id") % 7).alias("fall"), F.when(F.col("id") % 5 > 0, F.col("id")).alias("doc_id"), F.col("id").alias("row")).alias("key"))
    order = sorted(((i % 7, i if i % 5 else -1, i) for i in range(3000)))
    for k in (1, 2, 1499, 3000):
        found = resample.kth_key(rows, k, pivots=3, last_keys=1)
        assert (found.fall, -1 if found.doc_id is None else found.doc_id, found.row) == order[k - 1]
    assert resample.kth_key(rows, 3001) is None and resample.kth_key(rows, 0) is None


def test_repeated_rows_and_empty_tables(spark):
    """Copies without an id share a score; exactly as many rows are drawn as asked, with ranks of their own."""
    docs = spark.createDataFrame([(None, "a b c " * 10)] * 50 + [(1, "d e f " * 10)] * 50, "doc_id long, text string")
    found = resample.resample(docs, docs.select("text"), 30).collect()
    assert len(found) == 100 and sorted(r.rank for r in found if r.rank) == list(range(1, 31))
    assert resample.resample(docs.limit(0), docs).collect() == []
    assert all(r.weight is not None for r in resample.resample(docs, docs.limit(0)).collect())


def test_crc_of_spans():
    data = np.frombuffer(bytes(random.Random(1).randrange(256) for _ in range(5000)), np.uint8)
    starts = np.arange(0, 4000, 37)
    ends = starts + np.arange(len(starts)) * 3 % 200
    assert resample.span_crcs(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends, strict=True)]
