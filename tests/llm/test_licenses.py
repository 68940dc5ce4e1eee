import random
import re

import pytest
from pyspark.sql import functions as F

from regharvest.llm.licenses import COUNTED_NOTICES, evaluate, scan_licenses


def plain_scan(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [
        (i, label)
        for phrase, label in COUNTED_NOTICES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_counts_equal_a_plain_search(spark):
    rng = random.Random(2)
    words = "under the MIT license apache version 2 cc by nc é 2.0 -- \n".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.randrange(400))) for _ in range(150)]
    texts += ["Under the MIT License.", "xcc by nc", "cc-by-nc cc by\xa0nc", "cc by nc cc by nc", None, "", "a " * 60_000 + "cc-by-nc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("labels", F.lit("x"))
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        assert got[i][1:6] == plain_scan(text), text
        assert set(got[i].base_labels.split(",")) - {""} <= set(got[i].labels.split(","))
        assert 0 <= got[i].score <= 1


@pytest.mark.parametrize(
    ("expression", "labels", "score"),
    [
        ("MIT", {"mit"}, 1.0),
        ("MIT OR GPL-3.0-only", {"mit", "gpl-3"}, 1.0),
        ("MIT AND GPL-3.0-only", {"mit", "gpl-3"}, 0.4),
        ("CC-BY-NC-4.0 OR MIT AND GPL-2.0+", {"cc-by-nc", "mit", "gpl-2"}, 0.4),
        ("(CC-BY-NC-4.0 or MIT) and GPL-2.0 WITH Classpath-exception-2.0 */", {"cc-by-nc", "mit", "gpl-2"}, 0.4),
        ("(MIT OR Apache-2.0", {"mit", "apache-2"}, 1.0),
        ("MIT AND", {"mit"}, 1.0),
        ("AND )(", set(), 1.0),
        ("((", set(), 1.0),
        ("", set(), 1.0),
    ],
)
def test_expressions(expression, labels, score):
    assert evaluate(expression) == (labels, score)


def test_tags_add_labels(spark):
    docs = spark.createDataFrame([(1, "# SPDX-License-Identifier: (MIT OR LGPL-2.1+)\ncode")], "doc_id long, text string")
    row = scan_licenses(docs).first()
    assert (row.labels, row.base_labels, row.n_base, row.first_word, row.score) == ("lgpl-2.1,mit", "", 0, None, 1.0)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_many_notices_take_linear_time():
    import time

    from regharvest.llm.licenses import automaton, scan_text

    start = time.process_time()
    found = scan_text(b"cc by nc " * 500_000, automaton())
    assert found[:4] == (1_500_000, 500_000, 0, 1_499_997) and time.process_time() - start < 20
