"""Draw documents that resemble a target set, by importance resampling.

Word runs are hashed into buckets. A bucket's gain says how much more common its features are in the target texts than in the corpus;
a document's weight is the sum over its features. With Gumbel noise added to the weights, the highest scores are a weighted draw without
replacement. The lowest score that is drawn is found by quickselect, so only the drawn documents are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from regharvest.llm.textkit import LETTERS, lower, text_chunks, words
from regharvest.storage import materialize

BUCKETS = 10_000
MAX_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

#: Random pivots that a round of quickselect compares all open keys with.
PIVOTS = 15

#: Open keys that are sorted at once in the end.
LAST_KEYS = 1_000

_crc = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _crc = np.where(_crc & 1, (_crc >> 1) ^ np.uint32(0xEDB88320), _crc >> 1)

#: Longer features are hashed one by one.
_SHORT = 48


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of bytes."""
    size = ends - starts
    out = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    order = np.argsort(-size, kind="stable")
    longer = len(size) - np.searchsorted(np.sort(size), np.arange(_SHORT), "right")
    for k in range(min(_SHORT, int(size.max(initial=0)))):
        at = order[: longer[k]]
        out[at] = _crc[(out[at] ^ data[starts[at] + k]) & 0xFF] ^ (out[at] >> 8)
    out ^= np.uint32(0xFFFFFFFF)
    for i in np.flatnonzero(size > _SHORT):
        out[i] = zlib.crc32(data[starts[i] : ends[i]])
    return out


def features(data: np.ndarray, offsets: np.ndarray, max_run: int = MAX_RUN, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every run of 1 to ``max_run`` words: its text and its bucket. And the number of words of each text."""
    data = lower(data)
    starts, ends, first = words(data, offsets, LETTERS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    found = [(text, span_crcs(data, starts, ends) % buckets)]
    if max_run > 1:
        # words with one space between, so that a run is one span
        size = ends - starts
        stops = np.cumsum(size + 1) - 1
        joined = np.full(int(stops[-1]) + 1 if len(stops) else 0, 32, np.uint8)
        joined[np.repeat(stops - np.cumsum(size), size) + np.arange(size.sum())] = data[np.repeat(ends - np.cumsum(size), size) + np.arange(size.sum())]
        for k in range(1, max_run):
            at = np.flatnonzero(text[:-k] == text[k:])
            found.append((text[at], span_crcs(joined, stops[at] - size[at], stops[at + k]) % buckets))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found]).astype(np.int64), np.diff(first)


def bucket_counts(texts: DataFrame, max_run: int = MAX_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends one row per bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                total += np.bincount(features(data, offsets, max_run, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "count"])

    found = texts.select("text").mapInArrow(run, "bucket long, count long").groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy()] = found["count"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more common a bucket is in the target, with one count added to each bucket."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, max_run: int = MAX_RUN) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column(1)):
                text, bucket, n_words = features(data, offsets, max_run, len(gains))
                order = np.argsort(text, kind="stable")
                sums = np.r_[0, np.cumsum(gains[bucket[order]])]
                n_features = np.bincount(text, minlength=j - i)
                stops = np.cumsum(n_features)
                found = [pa.array(x.astype(np.int64)) for x in (n_words, n_features, sums[stops] - sums[stops - n_features])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), *found], ["doc_id", "n_words", "n_features", "weight"])

    kinds = docs.select("doc_id").schema.add("n_words", "long").add("n_features", "long").add("weight", "long")
    return docs.select("doc_id", "text").mapInArrow(run, kinds)


def gumbel(doc_id: Column, seed: int = SEED) -> Column:
    """Gumbel noise in thousandths, fixed by the id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _literal(key: Row, kinds: DataFrame) -> Column:
    """A key as a constant of the column's own type."""
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(key, kinds.schema["key"].dataType, strict=True)])


def kth_key(rows: DataFrame, k: int, seed: int = SEED, pivots: int = PIVOTS, last_keys: int = LAST_KEYS) -> Row | None:
    """The ``k``-th smallest ``key`` (a struct, no two equal) of ``rows``, counted from 1, or None if there are fewer.

    Each round draws random pivots among the open keys, counts exactly how many keys lie below and at each, and goes on between the two
    that enclose the k-th. ``rows`` should be a written table, as it is read twice a round.
    """
    open_, count, salt = rows.select("key"), rows.count(), seed
    if not 1 <= k <= count:
        return None
    while count > last_keys:
        drawn = [F.min_by("key", F.xxhash64("key", F.lit(salt + i))).alias(f"p{i}") for i in range(pivots)]
        picked = sorted(set(open_.agg(*drawn).first()), key=lambda key: tuple((v is not None, v) for v in key))
        salt += pivots
        limits = [_literal(p, rows) for p in picked]
        sides = [[F.count_if(F.col("key") < x), F.count_if(F.col("key") == x)] for x in limits]
        counts = open_.agg(*[c.alias(f"c{i}") for i, c in enumerate(sum(sides, []))]).first()
        low, high = 0, count
        bounds = []
        for p, x, below, equal in zip(picked, limits, counts[::2], counts[1::2], strict=True):
            if below < k <= below + equal:
                return p
            if below + equal < k:
                low, bounds = below + equal, [F.col("key") > x]
            else:
                high, bounds = below, [*bounds, F.col("key") < x]
                break
        for bound in bounds:
            open_ = open_.where(bound)
        k, count = k - low, high - low
    return open_.orderBy("key").limit(k).agg(F.max("key")).first()[0]


def draw(scored: DataFrame, count: int, seed: int = SEED) -> DataFrame:
    """Add ``rank`` to the ``count`` smallest keys of a written table (1 for the smallest); the others' is null."""
    last = kth_key(scored, count, seed) if count else None
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    wins = F.col("key") <= _literal(last, scored)
    ordered = scored.where(wins).repartitionByRange("key").sortWithinPartitions("key")
    placed = materialize(ordered.withColumn("place", F.monotonically_increasing_id()))
    # a place holds the partition's number above bit 33 and the position within it below
    part = F.shiftright("place", 33)
    sizes = sorted(tuple(r) for r in placed.groupBy(part).count().collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    starts = scored.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before, strict=False)], "part long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = placed.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("rank", rank)
    return ranked.select(*scored.columns, "rank").unionByName(scored.where(~wins).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, max_run: int = MAX_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those like the ``target`` texts more often.

    One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` (null if not drawn). Equal scores go to the
    smaller id, and ids come after a missing one. Repeated rows are drawn one by one. A null or empty text has no features, so its weight
    is 0. With an empty target, all buckets count as equally common there. Other columns are left out.
    """
    gains = bucket_gains(bucket_counts(docs, max_run, buckets), bucket_counts(target, max_run, buckets))
    weighed = weigh(docs, gains, max_run).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed))
    row = F.monotonically_increasing_id()
    key = F.struct((-F.col("score")).alias("fall"), "doc_id", row.alias("row")).alias("key")
    scored = materialize(weighed.select("doc_id", "n_words", "n_features", "weight", "score", key))
    enough = F.col("n_words") >= min_words
    long_ = scored.where(enough)
    drawn = draw(long_, percent * long_.count() // 100, seed)
    rest = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
