import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from regharvest.llm.simhash import fingerprint, near_duplicates, near_links
from regharvest.operators.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=4):
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and bin(prints[a] ^ prints[b]).count("1") <= bits:
                    group[a], changed = group[b], True
    return group


def sample_texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(300)]
    texts = {}
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 60, 200]))
        texts[i * 3] = " ".join(words)
        if i % 3 == 0:
            texts[i * 3 + 1] = " ".join(words).upper().replace("É", "é")
            words[len(words) // 2] = "changed"
            texts[i * 3 + 2] = "\n".join(words)
    texts |= {900: None, 901: "", 902: " \t\n", 903: "one\xa0word", 904: "ONE\xa0word", 905: "x " * 50_000}
    return texts


def test_groups_equal_a_plain_comparison_of_all_pairs(spark):
    texts = sample_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {k: plain_fingerprint(t) for k, t in texts.items()}
    assert {k: r.fingerprint for k, r in rows.items()} == {k: f"{p:016x}" for k, p in prints.items()}
    assert {k: r.component_id for k, r in rows.items()} == plain_groups(prints)


def test_links_reach_every_pair_within_four_bits_and_no_other(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = {}
    for i, b in enumerate(base.tolist()):
        for j in range(6):
            for bit in rng.choice(64, j, replace=False).tolist():
                b ^= 1 << bit
            prints[b] = i * 10 + j
    by_node = {n: p for p, n in prints.items()}
    rows = [(n, int(np.uint64(p).view(np.int64))) for n, p in by_node.items()]
    links = near_links(spark.createDataFrame(rows, "node long, fingerprint long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {n: found.get(n, n) for n in by_node} == plain_groups(by_node)


def test_full_grid_cells_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr("regharvest.llm.simhash.BLOCK", 8)
    rng = np.random.default_rng(2)
    prints = {int(i): (1 << int(a)) | (1 << int(b)) | (1 << int(c)) for i, (a, b, c) in enumerate(rng.choice(64, (80, 3)))}
    prints = {n: p for p, n in {p: n for n, p in prints.items()}.items()}
    rows = [(n, int(np.uint64(p).view(np.int64))) for n, p in prints.items()]
    links = near_links(spark.createDataFrame(rows, "node long, fingerprint long"), 2)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {n: found.get(n, n) for n in prints} == plain_groups(prints, 2)


def test_empty_table_and_repeated_ids(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).count() == 0
    docs = spark.createDataFrame([(7, "a b c"), (7, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(docs).collect()] == [7, 7]


def test_chain_of_links_is_one_component(spark):
    links = spark.range(1, 400).select(F.col("id").alias("u"), (F.col("id") - 1).alias("v"))
    assert connected_components(links).agg(F.max("component"), F.count("*")).first()[:] == (0, 400)


def test_fingerprint_of_one_shingle_is_its_hash():
    assert fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)
