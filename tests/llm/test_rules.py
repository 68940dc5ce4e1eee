"""Quality rules against a plain version, and hosts that are rejected as a whole."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from regharvest.llm import rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    found = WORD.findall(text or "")
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(found), sum(map(len, found)), symbols, len(lines), len(lines) - len(set(lines)), len(covered)


def odd_texts():
    rng = random.Random(5)
    pieces = ["a", "b", "é", "漢字", "#", "*|", "\n", "\n\n", " ", "\t", "\r\n", "x y", " ", "\x1f"]
    made = ["".join(rng.choice(pieces) for _ in range(rng.randrange(120))) for _ in range(300)]
    run = "one two three four five six seven eight"
    return [None, "", " ", "\n", "\n\n", "word", run, f"{run} {run}", f"{run}\n{run}\n", f"{run} {run} nine {run}", "la " * 9, "x" * 300_000, "to be or " * 20_000, *made]


def test_measures_equal_a_plain_count(spark):
    texts = odd_texts()
    rows = [(i, t, "h", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long").repartition(3)
    found = {r.doc_id: tuple(r)[2:8] for r in rules.check_documents(docs).select("doc_id", "host", *rules.MEASURES).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}


def text_of(rng, n=30):
    return " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(n))


def test_hosts_that_mostly_fail_are_rejected(spark):
    """A large bad host goes with its good texts; one bad text doesn't reject a small host, nor do texts without a host suffer."""
    rng = random.Random(1)
    rows = [("good", text_of(rng)) for _ in range(200)]
    rows += [("bad", text_of(rng) + " | # | # |") for _ in range(90)] + [("bad", text_of(rng)) for _ in range(10)]
    rows += [(f"small{i}", text_of(rng)) for i in range(30)] + [("once", text_of(rng) + " | # | # |"), (None, text_of(rng)), (None, "short")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    docs = docs.withColumn("rate", F.lit("of its own")).withColumn("a.b", F.lit(1))
    kept = Counter((r.host, r.kept) for r in rules.check_documents(docs).collect())
    assert kept["bad", False] == 100 and kept["good", True] == 200 and kept["once", True] == 1
    assert kept[None, True] == 1 and kept[None, False] == 1
    assert sum(kept.values()) == len(rows)


def test_rates_are_shrunk_towards_all_hosts(spark):
    """Rates from a plain computation of the same moments."""
    counts = {"a": (100, 60), "b": (50, 10), "c": (2, 2), "d": (200, 60)}
    rows = [(h, 30, 150, 0 if i >= f else 99, 1, 0, 0) for h, (n, f) in counts.items() for i in range(n)]
    measured = spark.createDataFrame(rows, "site string, " + ", ".join(f"{m} long" for m in rules.MEASURES))
    found = {r.host: r.rate for r in rules.host_rates(measured, "site").where("rule = 'symbols'").collect()}
    n, f = sum(x[0] for x in counts.values()), sum(x[1] for x in counts.values())
    mean = f / n
    between = sum(a * (b / a - mean) ** 2 for a, b in counts.values()) - 3 * mean * (1 - mean)
    share = between / (mean * (1 - mean) * (n - sum(a * a for a, _ in counts.values()) / n - 3))
    strength = 1 / share - 1
    assert strength > 1
    assert found == pytest.approx({h: (b + mean * strength) / (a + strength) for h, (a, b) in counts.items()})
    assert mean < found["c"] < 1


def test_hosts_alike_have_the_common_rate(spark):
    rows = [(h, 30, 150, 99 * (i < 5), 1, 0, 0) for h in "abc" for i in range(10)]
    measured = spark.createDataFrame(rows, "site string, " + ", ".join(f"{m} long" for m in rules.MEASURES))
    assert {r.rate for r in rules.host_rates(measured, "site").where("rule = 'symbols'").collect()} == {0.5}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert rules.check_documents(docs).collect() == []
