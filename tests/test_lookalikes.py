"""Look-alike company names, against a comparison of all pairs."""

import random
import unicodedata

from regharvest.operators.lookalikes import lookalike_names

DDL = "company_id STRING, company_name_in_english STRING"


def core(name):
    return "".join(c for c in (name or "").lower() if unicodedata.category(c)[0] in "LMN")


def near(a, b):
    """One code point inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(rows):
    cores = {i: core(name) for i, name in rows if core(name)}
    out = set()
    for i, name in rows:
        if i in cores:
            same = [j for j in cores if j != i and cores[j] == cores[i]]
            close = [j for j in cores if near(cores[i], cores[j])]
            if same or close:
                out.add((i, name, len(same), len(close), min(same or close)))
    return out


def found(spark, rows):
    result = [tuple(r) for r in lookalike_names(spark.createDataFrame(rows, DDL)).collect()]
    assert len(result) == len(set(result))
    return set(result)


def test_short_names_of_few_letters(spark):
    rng = random.Random(5)
    names = ["".join(rng.choices("aabB c-é\U00010400", k=rng.randrange(7))) for _ in range(250)]
    rows = [(f"{rng.randrange(1000)}-{i}", name) for i, name in enumerate(names)]
    assert found(spark, rows) == expected(rows)


def test_odd_names(spark):
    long = "very long name " * 200
    # Made-up names: missing, empty, only marks, repeated letters, composed and decomposed accents.
    names = [None, "", " - ", "a", "b", "aa", "aaa", "a a a a", "Café", "Café", "CAFE", "cafe", long, long + "s", long.replace("name", "nome", 1), "x9", "x8"]
    rows = [(f"{i:02d}", name) for i, name in enumerate(names)]
    assert found(spark, rows) == expected(rows)
    assert found(spark, [("1", None)]) == set()


def test_a_name_shared_by_most_companies(spark):
    rows = [(f"{i:05d}", "Acme Co.") for i in range(3000)] + [("x", "ACMES CO"), ("y", "Other")]
    result = {r[0]: r[2:] for r in found(spark, rows)}
    assert len(result) == 3001
    assert result["00000"] == (2999, 1, "00001") and result["02999"] == (2999, 1, "00000") and result["x"] == (0, 3000, "00000")
