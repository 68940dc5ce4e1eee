"""Quality rules for texts, and for the hosts they come from.

Every text is measured and checked against simple rules. A host of which most texts fail a rule is rejected as a whole. Few texts say
little about a host, so its failure rates are drawn towards those of all hosts by a beta prior, which is estimated from the hosts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regharvest.llm.textkit import NOT_SPACE, mix, prefix_hashes, span_hashes, text_chunks, words
from regharvest.storage import materialize

WINDOW_WORDS = 8

#: A host is rejected if more than this share of its texts surely fails a rule: its shrunk rate less the rate's standard deviation.
REJECT_RATE = 0.5

#: Characters that are common in markup and tables, not in prose.
SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: When a text fails a rule, by its measures.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "word_length": "word_chars < 3 * n_words or word_chars > 10 * n_words",
}


def measure_texts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """``MEASURES`` of each text. Words and lines are compared by 64-bit hashes within their text."""
    n = len(offsets) - 1
    starts, ends, first = words(data, offsets, NOT_SPACE)
    text = np.repeat(np.arange(n), np.diff(first))
    own = mix(np.arange(1, n + 1, dtype=np.uint64))
    prefix = prefix_hashes(data)

    def per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(marks, dtype=np.int64)][bounds])

    letters = NOT_SPACE[data] & (data & 0xC0 != 0x80)
    symbols = np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8))

    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.r_[offsets[:-1], breaks + 1])
    begins = begins[begins < len(data)]
    stops = np.r_[begins[1:], len(data)]
    stops -= (data[stops - 1] == 10) if len(stops) else 0
    filled = np.searchsorted(starts, begins) < np.searchsorted(starts, stops)
    begins, stops = begins[filled], stops[filled]
    line_text = np.searchsorted(offsets, begins, "right") - 1
    n_lines = np.bincount(line_text, minlength=n)
    different = np.unique(span_hashes(prefix, begins, stops) ^ own[line_text], return_index=True)[1]
    n_dup_lines = n_lines - np.bincount(line_text[different], minlength=n)

    repeated = np.zeros(len(starts) + 1, np.int64)
    if len(starts) >= WINDOW_WORDS:
        word = span_hashes(prefix, starts, ends)
        at = np.flatnonzero(text[: 1 - WINDOW_WORDS] == text[WINDOW_WORDS - 1 :])
        window = own[text[at]]
        for k in range(WINDOW_WORDS):
            window = mix(window + word[at + k])
        order = np.argsort(window)
        same = np.diff(window[order]) == 0
        twice = at[order[np.r_[False, same] | np.r_[same, False]]] if len(at) else at
        repeated[twice] += 1
        repeated[twice + WINDOW_WORDS] -= 1
    return [np.diff(first), per_text(letters, offsets), per_text(symbols, offsets), n_lines, n_dup_lines, per_text(np.cumsum(repeated[:-1]) > 0, first)]


def measure(docs: DataFrame) -> DataFrame:
    """One row per document: all its columns but ``text``, and ``MEASURES``, which replace columns of these names. A null text has no words."""
    names = [c for c in docs.columns if c not in ("text", *MEASURES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column(0)):
                found = [pa.array(x, pa.int64()) for x in measure_texts(data, offsets)]
                yield pa.RecordBatch.from_arrays([*batch.column(1).slice(i, j - i).flatten(), *found], schema)

    rest = docs.select(*[F.col(f"`{c}`") for c in names])
    kinds = rest.schema
    for name in MEASURES:
        kinds = kinds.add(name, "long")
    schema = [f.name for f in kinds]
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")).mapInArrow(run, kinds)


def host_rates(measured: DataFrame, host: str, rules: dict[str, str] = RULES) -> DataFrame:
    """One row per host and rule: ``host``, ``rule``, ``texts``, ``failed``, ``rate``, the failure rate after shrinking, and ``sure_rate``, which is that
    less its standard deviation.

    The prior is a beta distribution whose mean and spread are those of the hosts' own rates (method of moments); it weighs as much as one
    text at least. If hosts differ no more than chance allows, all have the common rate. Texts without a host count for none.
    """
    fails = [F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()]
    per_host = measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(F.count("*").alias("texts"), *fails)
    pairs = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("failed")) for r in rules])).alias("pair")
    counts = materialize(per_host.select("host", "texts", pairs).select("host", "texts", "pair.*"))
    totals = counts.groupBy("rule").agg(
        F.count("*").cast("double").alias("hosts"),
        F.sum("texts").cast("double").alias("n"),
        F.sum("failed").cast("double").alias("f"),
        F.sum(F.col("texts").cast("double") ** 2).alias("n2"),
        F.sum(F.col("failed").cast("double") ** 2 / F.col("texts")).alias("f2"),
    )
    mean = F.col("f") / F.col("n")
    chance = mean * (1 - mean)
    spread = F.col("f2") - F.col("f") * mean - (F.col("hosts") - 1) * chance
    most = chance * (F.col("n") - F.col("n2") / F.col("n") - F.col("hosts") + 1)
    prior = totals.select("rule", mean.alias("mean"), F.when((spread > 0) & (most > 0), F.greatest(most / spread - 1, F.lit(1.0))).alias("strength"))
    weight = F.col("texts") + F.col("strength")
    rated = counts.join(F.broadcast(prior), "rule").withColumn("rate", F.coalesce((F.col("failed") + F.col("mean") * F.col("strength")) / weight, "mean"))
    deviation = F.coalesce(F.sqrt(F.col("rate") * (1 - F.col("rate")) / (weight + 1)), F.lit(0.0))
    return rated.select("host", "rule", "texts", "failed", "rate", (F.col("rate") - deviation).alias("sure_rate"))


def judge(measured: DataFrame, host: str, failed: Column, reject_rate: float = REJECT_RATE) -> DataFrame:
    """Add ``kept`` to measured texts: false where ``failed`` holds or the host is rejected by any rule. Texts without a host are judged alone."""
    rejected = materialize(host_rates(measured, host).where(F.col("sure_rate") > reject_rate).select("host").distinct())
    bad = rejected.select(F.col("host").alias("rejected_host"))
    joined = measured.join(bad, measured[host] == bad["rejected_host"], "left")
    return joined.withColumn("kept", ~failed & F.col("rejected_host").isNull()).drop("rejected_host")


def check_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, ``host``, ``MEASURES``, ``base_failed`` and ``kept``.

    Documents of under 20 words, or with over 30 % of words in repeated windows, fail by themselves. Null and empty texts have no words.
    Repeated rows are judged one by one. Other columns are left out.
    """
    measured = materialize(measure(docs.select("doc_id", F.col(f"`{host}`").alias("host"), "text")))
    failed = F.expr(f"({RULES['few_words']}) or ({RULES['repeated_words']})")
    return judge(measured.withColumn("base_failed", failed), "host", F.col("base_failed"))
