"""Remove passages that occur more than once anywhere in the texts.

A passage is a string of ``SPAN`` bytes. Finding all that occur twice takes three steps:

1. Every string has an anchor: the one of smallest hash among the ``GRAM``-byte strings in it. The neighbouring
   strings of a text that share an anchor form a *stretch*. Equal strings have equal anchors at equal places, so only stretches of one anchor need comparing.
2. Stretches that are equal as a whole are counted, which settles most copies without sending their text.
3. The other stretches of shared anchors are compared byte by byte, as Burrows-Wheeler transforms are merged: the strings' ends are interleaved by anchor,
   and each refinement puts one preceding byte of all of them in order with a single stable pass, so that intervals of
   strings with longer and longer common parts remain. Intervals of one string are done; those left after the last byte are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regharvest.llm.textkit import CHUNK_BYTES, mix, prefix_hashes, slide, span_hashes, text_bytes
from regharvest.storage import materialize

SPAN = 200
GRAM = 128

#: Different stretches of one anchor that one task compares; the strings of anchors with more are counted one by one.
FULL_ANCHOR = 1 << 15

#: Stretches that are compared at once.
_GROUP = 200_000

#: Bits that hold a position within a chunk next to the hash that is minimised.
_PLACE = np.uint64((1 << 22) - 1)


def stretches(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each chunk of the texts' bytes: first and last start of every stretch, its anchor, and the hashes of anchor and stretch."""
    width = SPAN - GRAM + 1
    for low in range(0, len(data), CHUNK_BYTES):
        part = data[low : low + CHUNK_BYTES + SPAN - 1]
        if len(part) < SPAN:
            break
        prefix = prefix_hashes(part)
        at = np.arange(len(part) - GRAM + 1)
        gram = span_hashes(prefix, at, at + GRAM)
        anchor = (slide((gram & ~_PLACE) | at.astype(np.uint64), width) & _PLACE).astype(np.int64)
        # A start too near to its text's end has no string.
        ends = offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, low + len(part), "left") + 1] - low
        short = np.zeros(len(part) + 1, np.int32)
        np.add.at(short, np.clip(ends - SPAN + 1, 0, len(part)), 1)
        np.add.at(short, np.clip(ends, 0, len(part)), -1)
        fits = (np.cumsum(short)[: len(anchor)] == 0).astype(np.int8)
        anchor = np.where(fits, anchor, -1)
        edges = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1], True])
        first, last = edges[:-1], edges[1:] - 1
        kept = anchor[first] >= 0
        first, last = first[kept], last[kept]
        at = anchor[first]
        whole = mix(span_hashes(prefix, first, last + SPAN) + (at - first).astype(np.uint64))
        yield first + low, last + low, at + low, gram[at], whole


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per stretch. Of stretches that are equal within the batch, one stands for all; the others get a key of their own."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        parts = list(stretches(data, offsets))
        if not parts:
            continue
        first, last, at, gram, whole = (np.concatenate(x) for x in zip(*parts, strict=True))
        text = np.searchsorted(offsets, first, "right") - 1
        _, one, group, count = np.unique(mix(gram) ^ whole, return_index=True, return_inverse=True, return_counts=True)
        copies = count[group]
        extra = np.ones(len(gram), bool)
        extra[one] = False
        key = batch.column(0).to_numpy(zero_copy_only=False)[text]
        gram[extra] = mix(key[extra].view(np.uint64) ^ mix(first[extra].astype(np.uint64)))
        place = ((first - offsets[text]) << 16) | ((last - first) << 8) | (at - first)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (gram.view(np.int64), whole.view(np.int64), np.minimum(copies, 2).astype(np.int32), key, place)],
            ["anchor", "whole", "copies", "key", "place"],
        )


def _cut(text: np.ndarray, place: np.ndarray) -> list[bytes]:
    """The bytes of stretches without their anchor, which their strings have in common."""
    raw = text.tobytes()
    out = []
    for first, length, to in zip((place >> 16).tolist(), (place >> 8 & 255).tolist(), (place & 255).tolist(), strict=True):
        out.append(raw[first : first + to] + raw[first + to + GRAM : first + length + SPAN])
    return out


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text's listed stretches."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        lists = batch.column(2)
        rows = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        anchor, place, full = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
        found: list[bytes] = []
        for i in range(len(batch)):
            found += _cut(data[offsets[i] : offsets[i + 1]], place[rows[i] : rows[i + 1]])
        key = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), np.diff(rows))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(key), pa.array(place), pa.array(full), pa.array(found, pa.binary())],
            ["anchor", "key", "place", "full", "bytes"],
        )


def repeated_strings(anchor: np.ndarray, place: np.ndarray, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings occur in more than one of the stretches: the stretch, and the string's start within it.

    ``anchor`` is sorted; ``data`` holds the stretches' bytes without anchors, from ``starts`` on.
    """
    count = (place >> 8 & 255) + 1
    stretch = np.repeat(np.arange(len(place)), count)
    step = np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count)
    group = np.cumsum(np.r_[0, anchor[1:] != anchor[:-1]])
    block = group[stretch] * 256 + (place & 255)[stretch] - step  # equal strings hold the anchor at equal places
    order = np.argsort(block, kind="stable")
    block, string, end = block[order], order, (starts[stretch] + step)[order] + SPAN - GRAM
    for _ in range(SPAN - GRAM + 1):
        new = np.ones(len(block) + 1, bool)
        new[1:-1] = block[1:] != block[:-1]
        shared = ~(new[:-1] & new[1:])
        string, end = string[shared], end[shared]
        block = np.cumsum(new[:-1], dtype=np.int64)[shared]
        if not len(block) or _ == SPAN - GRAM:
            break
        end = end - 1
        column = data[end]  # the byte before each suffix, as the transform's column has it
        order = np.argsort(column, kind="stable")
        string, end = string[order], end[order]
        block = block[order] * 256 + column[order]
    return stretch[string], step[string]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of a partition that is sorted by anchor."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        anchor, key, place = (rows.column(k).to_numpy() for k in range(3))
        data, offsets = text_bytes(rows.column(3))
        stretch, step = repeated_strings(anchor, place, data, offsets[:-1])
        order = np.lexsort((step, stretch))
        stretch, start = stretch[order], (place[stretch[order]] >> 16) + step[order]
        edge = np.flatnonzero(np.r_[True, (stretch[1:] != stretch[:-1]) | (start[1:] != start[:-1] + 1)]) if len(start) else np.zeros(0, np.int64)
        last = np.r_[edge[1:], len(start)][: len(edge)] - 1
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (key[stretch[edge]], start[edge], start[last])], ["key", "first", "last"])

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        rows += len(batch)
        if rows >= _GROUP:
            table = pa.Table.from_batches(held)
            anchor = table.column(0).to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if cut:
                yield compare(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                rows -= cut
    if held:
        yield compare(pa.Table.from_batches(held))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Starts of repeated strings as ranges ``first`` to ``last`` for each ``key``. ``texts``: ``key`` (BIGINT) and ``text``."""
    rows = texts.select("key", "text").mapInArrow(_anchor_rows, "anchor long, whole long, copies int, key long, place long")
    by_anchor, by_whole = Window.partitionBy("anchor"), Window.partitionBy("anchor", "whole")
    shared = materialize(
        rows.withColumn("same", F.sum("copies").over(by_whole))
        .withColumn("n", F.row_number().over(by_whole.orderBy("key", "place")))
        .withColumn("all", F.sum("copies").over(by_anchor))
        .where("all > 1")
        .withColumn("different", F.sum(F.when(F.col("n") == 1, 1).otherwise(0)).over(by_anchor))
        .withColumn("open", F.min("same").over(by_anchor) == 1)
        .select("anchor", "key", "place", (F.col("same") > 1).alias("done"), (F.col("open") & (F.col("n") == 1)).alias("open"), (F.col("different") > FULL_ANCHOR).alias("full"))
    )
    first = F.shiftrightunsigned("place", 16)
    done = shared.where("done").select("key", first.alias("first"), (first + F.shiftright("place", 8).bitwiseAND(255)).alias("last"))
    asked = shared.where("open").groupBy("key").agg(F.collect_list(F.struct("anchor", "place", "full")).alias("stretches"))
    strings = materialize(
        texts.join(asked, "key").select("key", "text", "stretches").mapInArrow(_strings, "anchor long, key long, place long, full boolean, bytes binary")
    )
    compared = (
        strings.where("not full").select("anchor", "key", "place", "bytes").repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_compare, "key long, first long, last long")
    )
    # An anchor of very many different stretches: count its strings one by one. A frequent string is a skewed join key, which Spark splits.
    step = F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright("place", 8).bitwiseAND(255)))
    single = strings.where("full").select("anchor", "key", "place", "bytes", step.alias("step")).select(
        "key", (F.shiftrightunsigned("place", 16) + F.col("step")).alias("first"),
        F.sha2(F.concat(F.expr("substring(bytes, int(step) + 1, %d)" % (SPAN - GRAM)), F.encode(F.concat_ws(" ", "anchor", F.col("place").bitwiseAND(255) - F.col("step")), "utf-8")), 256).alias("string"),
    )
    often = single.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    counted = single.join(often, "string").select("key", "first", F.col("first").alias("last"))
    return done.unionByName(compared).unionByName(counted)


def _kept(text: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, int]:
    """The bytes outside all repeated strings, and the number of runs that are removed."""
    edge = np.zeros(len(text) + 1, np.int32)
    np.add.at(edge, first, 1)
    np.add.at(edge, last + SPAN, -1)
    gone = np.cumsum(edge)[: len(text)] > 0
    return text[~gone], int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))


def _with_spans(docs: DataFrame) -> DataFrame:
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(keyed.select("key", "text"))
    listed = spans.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    return keyed.join(listed, "key", "left")


def _each_text(batch: pa.RecordBatch, text: int, spans: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    data, offsets = text_bytes(batch.column(text))
    lists = batch.column(spans)
    rows = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    first, last = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
    for i in range(len(batch)):
        own = data[offsets[i] : offsets[i + 1]]
        yield own, *_kept(own, first[rows[i] : rows[i + 1]], last[rows[i] : rows[i + 1]])


def removal_digests(docs: DataFrame) -> DataFrame:
    """What removing repeated passages leaves of each text.

    Every byte is removed that lies in a ``SPAN``-byte string which also starts anywhere else, in the same text or another; matches don't cross texts.
    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept_sha256``. Null and empty texts have no bytes.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(t), len(t) - len(k), n, hashlib.sha256(k).hexdigest()) for t, k, n in _each_text(batch, 1, 2)]
            columns = [pa.array([r[k] for r in rows], pa.string() if k == 3 else pa.int64()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    rows = _with_spans(docs.select(F.col("doc_id").cast("long"), "text")).select("doc_id", "text", "spans")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; other columns stay. A character that is cut in two goes as a whole."""
    names = docs.columns
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [k.tobytes().decode(errors="ignore") for _, k, _ in _each_text(batch, 0, 2)]
            none = batch.column(0).is_null().to_pylist()
            columns = batch.column(1).flatten()
            columns[at] = pa.array([None if gone else t for t, gone in zip(texts, none, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    row = F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    return _with_spans(docs.select("doc_id", "text", row)).select("text", "row", "spans").mapInArrow(run, docs.schema)
