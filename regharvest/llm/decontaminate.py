"""Find benchmark passages in documents by winnowed word fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regharvest.llm.textkit import LETTERS, lower, mix, prefix_hashes, slide, span_hashes, text_chunks, words
from regharvest.storage import materialize

#: So many consecutive words shared with a benchmark item are a leak.
WINDOW_WORDS = 10
GRAM_WORDS = 5

#: Size of the bit map that tells which document fingerprints can be a benchmark's at all. It is
#: bounded; a benchmark that fills it only sends more rows to the join.
FILTER_BITS = 1 << 22

_ROW = "key string, text_hash long, n_words long, fingerprint long, place long, size int, around array<long>"


def gram_hashes(word: np.ndarray, size: int, salt: int) -> np.ndarray:
    """Hash of every run of ``size`` words; runs over a text's end are left to the caller."""
    if len(word) < size:
        return word[:0]
    total = np.full(len(word) - size + 1, salt, np.uint64)
    for k in range(size):
        total = (total + word[k : len(word) - size + 1 + k]) * np.uint64(0xD6E8FEB86659FD93)
    return mix(total)


def winnow(gram: np.ndarray, left: np.ndarray, width: int) -> np.ndarray:
    """Which grams are the smallest of some window of ``width`` grams; ``left`` counts the grams up to a text's end."""
    if len(gram) < width:
        return np.zeros(0, np.int64)
    padding = np.zeros(width - 1, np.uint64)
    least = np.where(left[: len(gram) - width + 1] >= width, slide(gram, width), np.uint64(0))
    return np.flatnonzero((slide(np.concatenate([padding, least, padding]), width, np.maximum) == gram) & (gram > 0))


def _rows(window: int, gram: int, short: list[int] | None, wanted: np.ndarray | None):
    """For each text: a row with its number of words, then one for each fingerprint that ``wanted`` has.

    ``short``: in documents, the lengths of benchmark items of fewer words than a window; for the benchmark, None.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, hashes = batch.column(0), batch.column(1)
            for i, j, data, offsets in text_chunks(batch.column(2)):
                data = lower(data)
                starts, ends, first = words(data, offsets, LETTERS)
                word = span_hashes(prefix_hashes(data), starts, ends)
                counts = np.diff(first)
                text = np.repeat(np.arange(j - i), counts)
                left = np.repeat(first[1:], counts) - np.arange(len(word))
                prints, places, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]

                def keep(at: np.ndarray, hashed: np.ndarray, size: int) -> None:
                    if wanted is not None:
                        bit = hashed & np.uint64(FILTER_BITS - 1)
                        fits = (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                        at, hashed = at[fits], hashed[fits]
                    prints.append(hashed)
                    places.append(at)
                    sizes.append(np.full(len(at), size, np.int32))

                grams = gram_hashes(word, gram, 0)
                at = winnow(grams, left - gram + 1, window - gram + 1)
                at = at[left[at] >= gram]
                keep(at, grams[at], gram)
                for size in range(1, window) if short is None else short:
                    runs = gram_hashes(word, size, size)
                    fits = left[: len(runs)] >= size
                    if short is None:  # an item of so many words is one window
                        fits &= (counts[text] == size)[: len(runs)] & (left[: len(runs)] == size)
                    at = np.flatnonzero(fits)
                    keep(at, runs[at], -size)
                hashed, at, size = map(np.concatenate, (prints, places, sizes))
                row = text[at]
                reach = window - gram
                near = at[:, None] + np.arange(-reach, gram + reach)
                inside = (near >= first[row][:, None]) & (near < first[row + 1][:, None]) & (size > 0)[:, None]
                around = np.where(inside, word[np.where(inside, near, 0)], np.uint64(0)) if len(at) else np.zeros((0, gram + 2 * reach), np.uint64)
                none = j - i
                which = pa.array(np.r_[np.arange(i, j), row + i])
                width = around.shape[1]
                lists = np.r_[np.zeros(none, np.int64), np.arange(len(at) + 1) * width].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(which),
                        hashes.take(which),
                        pa.array(np.r_[counts, np.full(len(at), -1)].astype(np.int64)),
                        pa.array(np.r_[np.zeros(none, np.int64), hashed.view(np.int64)]),
                        pa.array(np.r_[np.zeros(none, np.int64), at - first[row]]),
                        pa.array(np.r_[np.zeros(none, np.int32), size].astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(lists), pa.array(around.reshape(-1).view(np.int64))),
                    ],
                    ["key", "text_hash", "n_words", "fingerprint", "place", "size", "around"],
                )

    return run


def _extend(window: int, gram: int):
    """Keep joined fingerprints whose equal words reach a window's length; ``start`` and ``stop`` bound them in the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = window - gram
        for batch in batches:
            place, size = (batch.column(k).to_numpy(zero_copy_only=False) for k in (2, 3))
            mine, other = (batch.column(k).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) for k in (4, 5))
            same = (mine == other) & (mine != 0)
            before = np.logical_and.accumulate(same[:, :reach][:, ::-1], axis=1).sum(1)
            after = np.logical_and.accumulate(same[:, reach + gram :], axis=1).sum(1)
            long = (size > 0) & same[:, reach : reach + gram].all(1) & (before + gram + after >= window)
            start = np.where(size > 0, place - before, place)
            stop = np.where(size > 0, place + gram + after, place - size)
            kept = pa.array(np.flatnonzero(long | (size < 0)))
            yield pa.RecordBatch.from_arrays(
                [x.take(kept) for x in (batch.column(0), batch.column(1), batch.column(6), pa.array(start), pa.array(stop))],
                ["key", "text_hash", "item", "start", "stop"],
            )

    return run


def leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """How much of each document stands in a benchmark item too.

    A window is ``window`` consecutive words of an item (lower case, letters and digits only), or a whole item of
    fewer words. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``item_ids`` (sorted as
    strings) and ``contaminated``. Of any ``window - gram + 1`` neighbouring grams, the one of smallest hash
    is a fingerprint, so a shared window always shares a fingerprint; hits are then extended word by word.

    Null and empty texts have no words. Items without words match nothing; an item without an id counts as a hit
    but isn't listed. Equal rows give equal results; other columns are ignored.
    """
    if not 0 < gram <= window:
        raise ValueError("gram must lie between 1 and window")
    rows = lambda df, key: df.select(df[key].cast("string").alias("key"), F.xxhash64(df["text"]).alias("text_hash"), df["text"])
    items = materialize(rows(benchmark, "item_id").mapInArrow(_rows(window, gram, None, None), _ROW).where("size != 0").distinct())
    short = sorted(-r.size for r in items.where("size < 0").select("size").distinct().collect())
    bits = items.select(F.col("fingerprint").bitwiseAND(FILTER_BITS - 1).cast("int").alias("bit")).distinct().toArrow()
    present = np.zeros(FILTER_BITS, bool)
    present[bits.column(0).to_numpy()] = True
    wanted = np.packbits(present, bitorder="little")

    read = materialize(rows(docs, "doc_id").mapInArrow(_rows(window, gram, short, wanted), _ROW))
    found = read.where("size != 0").distinct().join(
        items.select("fingerprint", "size", F.col("around").alias("other"), F.col("key").alias("item")), ["fingerprint", "size"]
    )
    hits = materialize(
        found.select("key", "text_hash", "place", F.col("size").cast("long"), "around", "other", "item")
        .mapInArrow(_extend(window, gram), "key string, text_hash long, item string, start long, stop long")
        .distinct()
    )
    spans = F.transform(F.collect_set(F.struct("start", "stop")), lambda s: F.sequence(s["start"], s["stop"] - 1))
    counted = hits.groupBy(F.col("key").alias("hit_key"), F.col("text_hash").alias("hit_hash")).agg(
        F.size(F.array_distinct(F.flatten(spans))).cast("long").alias("n_hit"),
        F.sort_array(F.collect_set("item")).alias("item_ids"),
    )
    return read.where("size = 0").join(
        counted, F.col("key").eqNullSafe(F.col("hit_key")) & (F.col("text_hash") == F.col("hit_hash")), "left"
    ).select(
        F.col("key").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
