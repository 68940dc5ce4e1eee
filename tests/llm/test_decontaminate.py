import random
import re

from pyspark.sql import functions as F

from regharvest.llm.decontaminate import leaks


def plain_words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_leaks(text, items, window=10):
    words = plain_words(text)
    hit, found = set(), set()
    for item, other in items:
        other = plain_words(other)
        size = min(window, len(other))
        grams = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in grams:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None), bool(hit)


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(1)
    vocabulary = ["a", "the", "of", "naïve", "x1", "Über", "東京", "end"]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, prose(rng.choice([3, 9, 10, 11, 25, 40]))) for i in range(40)]
    items += [(40, None), (41, "..."), (42, "the Only-word"), (None, "unnamed item of ten words or so that has no id"), (5, items[5][1])]
    docs = [(i, prose(rng.choice([0, 5, 30, 300]))) for i in range(60)]
    for i in range(60, 120):
        passage = plain_words(rng.choice(items[:40])[1])
        cut = passage[rng.randrange(3) : len(passage) - rng.randrange(3)]
        docs.append((i, f"{prose(rng.randrange(20))}. {' -- '.join(cut).upper()}, {prose(rng.randrange(20))}"))
    docs += [(200, None), (201, ""), (202, "the only word"), (203, "unnamed item of ten words or so that has no id"), (None, items[3][1]), (61, docs[61][1])]
    docs.append((300, prose(60_000)))
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit(1)).withColumn("size", F.lit(1))
    found = leaks(frame, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((str(r.doc_id), r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found.collect())
    assert got == sorted((str(i), *plain_leaks(t, items)) for i, t in docs)
    assert sum(r[4] for r in got) > 40


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r[:] for r in leaks(docs, none).collect()] == [(1, 2, 0, [], False)]
    assert leaks(none.withColumnRenamed("item_id", "doc_id"), none).count() == 0
