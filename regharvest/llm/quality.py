"""Grade texts with an ordinal regression that learns from rated ones."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regharvest.llm.textkit import LETTERS, NOT_SPACE, lower, mix, prefix_hashes, span_hashes, text_chunks, words
from regharvest.storage import materialize

FEATURE_BITS = 18

#: At most so many rated texts are fetched for the fit.
SAMPLE_ROWS = 15_000

#: Lengths of the word beginnings that count besides whole words.
STEM_BYTES = (4, 6)

#: A feature of fewer rated texts has no weight.
LEAST_TEXTS = 20

#: What bytes look like: capitals, small letters and anything outside ASCII, digits; the rest stands for itself.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:], _SHAPE[48:58] = 65, 97, 97, 48


@dataclass
class Grader:
    """``weights`` are shared by all grades; grade k or less has probability sigmoid(thresholds[k] - weights . features)."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, value: np.ndarray) -> np.ndarray:
        """Probability of each grade but the highest, or less."""
        return 1 / (1 + np.exp(np.clip(value[:, None] - self.thresholds, -50, 50)))


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of each text: the text, the feature, its value.

    They are the words that occur and the stems of longer ones, how common the shapes of words are (capitals, digits, signs), and in steps the text's length, the share of
    its most frequent word and that of different words.
    """
    n, size = len(offsets) - 1, np.uint64((1 << FEATURE_BITS) - 1)
    small = lower(data)
    starts, ends, first = words(small, offsets, LETTERS)
    text = np.repeat(np.arange(n), np.diff(first))
    prefix = prefix_hashes(small)
    bucket = (span_hashes(prefix, starts, ends) & size).astype(np.int64)
    found, count = np.unique(text << FEATURE_BITS | bucket, return_counts=True)
    rows, columns, values = [found >> FEATURE_BITS], [found & int(size)], [np.ones(len(found))]
    for length in STEM_BYTES:
        longer = ends - starts > length
        bucket = (mix(span_hashes(prefix, starts[longer], starts[longer] + length) + np.uint64(length)) & size).astype(np.int64)
        stems = np.unique(text[longer] << FEATURE_BITS | bucket)
        rows.append(stems >> FEATURE_BITS)
        columns.append(stems & int(size))
        values.append(np.ones(len(stems)))
    total = np.maximum(np.diff(first), 1)
    most = np.zeros(n)
    np.maximum.at(most, rows[0], count)
    steps = [np.log2(total + 1), 10 * np.sqrt(most / total), 10 * np.bincount(rows[0], minlength=n) / total]
    for k, step in enumerate(steps):
        rows.append(np.arange(n))
        columns.append((mix(step.astype(np.uint64) + np.uint64(1000 * (k + 1))) & size).astype(np.int64))
        values.append(np.ones(n))

    shape = _SHAPE[data]
    starts, ends, first = words(data, offsets, NOT_SPACE)
    new = np.ones(len(data), bool)
    new[1:] = shape[1:] != shape[:-1]
    new[starts] = True
    place = np.r_[0, np.cumsum(new)]
    bucket = (mix(span_hashes(prefix_hashes(shape[new]), place[starts], place[ends]) + np.uint64(1)) & size).astype(np.int64)
    text = np.repeat(np.arange(n), np.diff(first))
    found, count = np.unique(text << FEATURE_BITS | bucket, return_counts=True)
    rows.append(found >> FEATURE_BITS)
    columns.append(found & int(size))
    values.append(4 * np.sqrt(count / np.maximum(np.diff(first), 1)[rows[-1]]))
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(values)


def fit(row: np.ndarray, column: np.ndarray, value: np.ndarray, grade: np.ndarray, passes: int = 150, rate: float = 0.1, shrink: float = 1e-3) -> Grader:
    """Maximise the cumulative-link likelihood with adaptive steps over all rows. ``grade`` counts from 0; ``shrink`` weighs the penalty
    on the weights' absolute values, which leaves most features out."""
    levels = int(grade.max(initial=0))
    used = np.flatnonzero(np.bincount(column, minlength=1 << FEATURE_BITS))
    place = np.zeros(1 << FEATURE_BITS, np.int32)
    place[used] = np.arange(len(used))
    column = place[column]
    below = np.array([(grade <= k).mean() for k in range(levels)]).clip(1e-3, 1 - 1e-3)
    start = np.log(below / (1 - below))
    # thresholds = start[0] + b0, then steps whose logarithm is free: they stay in order
    free = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    mean, square = np.zeros(len(free)), np.zeros(len(free))
    n = len(used)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for t in range(1, passes + 1):
        thresholds = np.cumsum(np.r_[free[n : n + 1], np.exp(free[n + 1 :])])
        score = np.bincount(row, value * free.astype(np.float32)[column], minlength=len(grade))
        cuts = np.concatenate([[-np.inf], thresholds, [np.inf]])
        upper, under = sigmoid(cuts[grade + 1] - score), sigmoid(cuts[grade] - score)
        chance = np.maximum(upper - under, 1e-12)
        up, down = upper * (1 - upper) / chance, under * (1 - under) / chance
        slope = np.zeros(len(free))
        slope[:n] = np.bincount(column, value * (up - down).astype(np.float32)[row], minlength=n)
        by_cut = np.bincount(grade, -up, minlength=levels + 1)[:levels] + np.bincount(grade, down, minlength=levels + 1)[1:]
        from_here = np.cumsum(by_cut[::-1])[::-1]
        slope[n:] = from_here * np.r_[1.0, np.exp(free[n + 1 :])][:levels]
        slope /= max(len(grade), 1)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        step = rate * min(1, 3 * (1 - t / (passes + 1))) / (np.sqrt(square / (1 - 0.99**t)) + shrink)
        free -= step * mean / (1 - 0.9**t)
        free[:n] = np.sign(free[:n]) * np.maximum(np.abs(free[:n]) - shrink * step[:n], 0)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[used] = free[:n]
    return Grader(weights, np.cumsum(np.r_[free[n : n + 1], np.exp(free[n + 1 :])]))


def learn(row: np.ndarray, column: np.ndarray, value: np.ndarray, grade: np.ndarray) -> Grader:
    """Fit twice: first to choose features, then to weigh the chosen ones almost without a penalty."""
    chosen = fit(row, column, value, grade).weights[column] != 0
    return fit(row[chosen], column[chosen], value[chosen], grade, passes=300, shrink=1e-5)


def train(docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Grader:
    """Fit on the rated documents. ``ratings``: ``doc_id`` and ``grade`` (integer from 0, larger is better).

    At most ``sample_rows`` ratings take part, chosen by a hash of their id; null ids, grades and texts don't. Without any
    ratings, every text gets grade 0.
    """
    chosen = ratings.where("doc_id is not null and grade >= 0").select("doc_id", F.col("grade").cast("int"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column(1)):
                row, column, value = features(data, offsets)
                order = np.argsort(row, kind="stable")
                at = pa.array(np.searchsorted(row[order], np.arange(j - i + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(at, pa.array(x[order])) for x in (column.astype(np.int32), value.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), *lists], ["grade", "column", "value"])

    rated = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
    found = materialize(rated.mapInArrow(run, "grade int, column array<int>, value array<float>"))
    texts = found.count()
    if not texts:
        return Grader(np.zeros(1 << FEATURE_BITS, np.float32), np.zeros(0))
    least = min(LEAST_TEXTS, max(1, texts // 20))
    common = found.select(F.explode("column").alias("column")).groupBy("column").count().where(F.col("count") >= least).select("column").toArrow()
    kept = np.zeros(1 << FEATURE_BITS, bool)
    kept[common.column(0).to_numpy()] = True

    def only_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, value = (batch.column(k).flatten().to_numpy() for k in (1, 2))
            fits = kept[column]
            at = np.r_[0, np.cumsum(fits)][batch.column(1).offsets.to_numpy() - batch.column(1).offsets[0].as_py()]
            lists = [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(x[fits])) for x in (column, value)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["grade", "column", "value"])

    rows = found.mapInArrow(only_common, found.schema).toArrow()
    grades = rows["grade"].to_numpy().astype(np.int64)
    size = np.concatenate([np.diff(c.offsets.to_numpy()) for c in rows["column"].chunks])
    column, value = (np.concatenate([c.flatten().to_numpy() for c in rows[k].chunks]) for k in ("column", "value"))
    del rows
    return learn(np.repeat(np.arange(len(grades), dtype=np.int32), size), column, value, grades)


def grade(docs: DataFrame, grader: Grader) -> DataFrame:
    """Add ``expected_grade`` and ``top_chance``, the probability of the highest grade, to every document.

    Null and empty texts are graded like any other, by their length. Columns that already have these names are replaced.
    """
    names = [c for c in docs.columns if c not in ("expected_grade", "top_chance")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column(0)):
                row, column, value = features(data, offsets)
                below = grader.at_most(np.bincount(row, value * grader.weights[column], minlength=j - i))
                top = 1 - below[:, -1] if below.shape[1] else np.ones(j - i)
                rest = batch.column(1).slice(i, j - i).flatten()
                yield pa.RecordBatch.from_arrays([*rest, pa.array((1 - below).sum(1)), pa.array(top)], schema)

    row = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    kinds = docs.select(*[F.col(f"`{c}`") for c in names]).schema.add("expected_grade", "double").add("top_chance", "double")
    schema = [f.name for f in kinds]
    return docs.select("text", row).mapInArrow(run, kinds)
