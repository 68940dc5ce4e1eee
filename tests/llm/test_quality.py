import random

import numpy as np
from pyspark.sql import functions as F

from regharvest.llm import quality


def rated_texts(n, seed):
    """Made-up texts: marked words and shouting each cost a grade."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(rng.randrange(5, 200))]
        grade = 2
        if rng.random() < 0.3:
            words.insert(rng.randrange(len(words)), rng.choice(["zork", "zorkish", "Blim"]))
            grade -= 1
        if rng.random() < 0.3:
            words = [w.upper() + "!!" for w in words]
            grade -= 1
        rows.append((i, " ".join(words), grade))
    return rows


def test_held_out_grades(spark):
    rows = rated_texts(1500, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, top_chance string")
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows if i % 3] + [(None, 1), (5, None), (9999, 0)], "doc_id long, grade int")
    got = {r.doc_id: r for r in quality.grade(docs, quality.train(docs, ratings)).collect()}
    held = [(g, got[i]) for i, _, g in rows if i % 3 == 0]
    assert np.mean([(r.top_chance >= 0.5) == (g == 2) for g, r in held]) > 0.95
    assert np.mean([abs(r.expected_grade - g) for g, r in held]) < 0.2


def test_probabilities_are_ordered(spark):
    rows = rated_texts(300, 2)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, ""), (1001, ""), (None, "a " * 50_000)], "doc_id long, text string")
    grader = quality.train(docs, spark.createDataFrame([(i, g) for i, _, g in rows], "doc_id long, grade int"))
    assert (np.diff(grader.thresholds) > 0).all()
    out = quality.grade(docs, grader)
    assert out.count() == 304
    assert out.where("top_chance < 0 or top_chance > 1 or expected_grade < 2 * top_chance - 1e-9 or expected_grade > 2").count() == 0


def test_without_ratings_or_documents(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert quality.grade(docs, quality.train(docs, none)).select("expected_grade", "top_chance").first()[:] == (0.0, 1.0)
    assert quality.grade(docs.limit(0), quality.train(docs.limit(0), none)).count() == 0
    assert quality.grade(docs.withColumn("value", F.lit(1)), quality.train(docs, none)).columns[:3] == ["doc_id", "text", "value"]
