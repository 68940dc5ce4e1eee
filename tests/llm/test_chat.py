import itertools
import random
import re

from pyspark.sql import functions as F

from regharvest.llm import chat


def plain_cost(roles):
    """Least cost over all ways to label, join and fill, tried one by one."""
    best = 1 << 40
    for labels in itertools.product(chat.STATES[1:], repeat=len(roles)):
        label_cost = sum(0 if a == b else chat.RELABEL if b else chat.GUESS for a, b in zip(labels, roles))
        options = []
        for before, after in zip(("", *labels), labels):
            ways = [chat.MERGE] if before == after else []
            ways += [0] if after in chat.NEXT[before] else []
            ways += [chat.INSERT] if any(after in chat.NEXT[x] for x in chat.NEXT[before]) else []
            options.append(min(ways, default=1 << 40))
        end = 0 if labels[-1] == "assistant" else chat.INSERT if labels[-1] == "user" else 2 * chat.INSERT
        best = min(best, label_cost + sum(options) + end)
    return best


def legal(text):
    """Whether a rendered text's roles follow the rules."""
    roles = [line[2:-2] for line in text.split("\n") if line.startswith("<|") and line != "<|end|>"]
    return roles[-1] == "assistant" and all(b in chat.NEXT[a] for a, b in zip(["", *roles], roles))


def test_repairs_cost_least():
    for n in range(1, 6):
        for roles in itertools.product(("system", "user", "assistant", None), repeat=n):
            cost, turns = chat.repair(list(roles))
            assert cost == plain_cost(roles)
            assert legal(chat.render(turns, ["x"] * n, True, True))


def test_rendered_conversations(spark):
    # Turns made up for this test.
    rows = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (2, 1, "Human ", "b"), (2, 0, "system", "a"), (2, 2, "user", None), (3, 0, "assistant", "only"), (None, 0, "user", "lost"), (4, None, None, "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("x"))
    got = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    assert got[1].text == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n"
    assert (got[1].cost, got[1].n_changed) == (0, 0)
    assert got[2].text == "<|system|>\na<|end|>\n<|user|>\nb<|end|>\n<|assistant|>\n<|end|>\n" and got[2].cost == chat.RELABEL
    assert legal(got[3].text) and legal(got[4].text) and len(got) == 4
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_parts_join_to_the_whole(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant", "user", "system", None]), f"{t};") for c in range(30) for t in range(rng.randrange(1, 60))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    monkeypatch.setattr(chat, "PART_TURNS", 7)
    parts = {}
    for r in chat.format_conversations(turns).orderBy("conv_id", "part").collect():
        parts.setdefault(r.conv_id, []).append(r)
    for c, found in parts.items():
        text = "".join(r.text for r in found)
        assert legal(text) and sum(r.cost for r in found) == whole[c].cost
        assert text.count(";") == whole[c].text.count(";") == sum(r.n_turns for r in found)


def test_turns_without_a_number_come_last(spark, monkeypatch):
    # Turns made up for this test: conversation 1 is longer than a part, 2 is not, 3 has no numbers at all.
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"{t};") for t in range(20)] + [(2, 0, "user", "0;")]
    rows += [(c, None, role, text) for c in (1, 2, 3) for role, text in (("user", "y;"), ("assistant", "x;"))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")

    def orders():
        found = {}
        for r in chat.format_conversations(turns).orderBy("conv_id", "part").collect():
            found[r.conv_id] = found.get(r.conv_id, "") + r.text
        return {c: re.findall(r"\w+;", text) for c, text in found.items()}

    whole = orders()
    assert whole == {1: [f"{t};" for t in range(20)] + ["x;", "y;"], 2: ["0;", "x;", "y;"], 3: ["x;", "y;"]}
    monkeypatch.setattr(chat, "PART_TURNS", 7)
    assert orders() == whole
