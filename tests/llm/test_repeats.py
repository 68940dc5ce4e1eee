import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regharvest.llm import repeats


def plain_removal(texts, span=200):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + span] for t in raw for i in range(len(t) - span + 1))
    out = []
    for t in raw:
        gone = [False] * len(t)
        for i in range(len(t) - span + 1):
            if seen[t[i : i + span]] > 1:
                gone[i : i + span] = [True] * span
        kept = bytes(b for b, g in zip(t, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def sample_texts():
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abcdeé", k=rng.randrange(1, 9))) for _ in range(n))
    passages = [prose(k) for k in (30, 45, 60, 90, 200)] + ["x" * 230, "ab" * 150, "é" * 130]
    texts = [prose(rng.randrange(120)) for _ in range(30)]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            passage = rng.choice(passages)
            low = rng.randrange(40)
            parts += [prose(rng.randrange(30)), passage[low : len(passage) - rng.randrange(40)]]
        texts.append("".join(parts))
    texts += [texts[40], texts[40], texts[41][:-1] + "!", None, None, "", "short", "short", passages[0] * 5, "z" * 3_000]
    return texts


@pytest.mark.parametrize("full", [repeats.FULL_ANCHOR, 3])
def test_removed_bytes_equal_a_plain_search(spark, monkeypatch, full):
    monkeypatch.setattr(repeats, "FULL_ANCHOR", full)
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 10_000)
    texts = sample_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit("x")).repartition(5)
    got = {r.doc_id: r[1:] for r in repeats.removal_digests(docs).collect()}
    wanted = plain_removal(texts)
    assert sum(r[1] > 0 for r in wanted) > 60
    assert [got[i] for i in range(len(texts))] == wanted


def test_texts_lose_repeated_passages_and_keep_other_columns(spark):
    passage = "this passage stands in two texts " * 3 + "".join(chr(200 + i) for i in range(100))
    rows = [(1, f"before {passage} after", "a"), (2, f"beyond {passage} here", "b"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert (got[1].text, got[2].text, got[3].text) == ("beforeafter", "beyondhere", None)
    assert (got[1].spans, got[3].spans) == ("a", None)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
