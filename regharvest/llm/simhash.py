"""Near-duplicate texts by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regharvest.llm.textkit import text_bytes
from regharvest.operators.components import connected_components
from regharvest.storage import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4

#: Fingerprints of one grid cell that a single comparison takes; fuller cells are compared block by block.
BLOCK = 4096

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_PAIRS = np.uint64(0x5555555555555555)
#: A half of a fingerprint has 16 segments of two bits, so 0 to 2 bits are set in each.
_SEGMENTS = 16


def contract(a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """``label`` after joining a[i] with b[i]: the smallest position of each group, for links within one task."""
    while len(a):
        low = np.minimum(label[a], label[b])
        for side in (a, b):
            np.minimum.at(label, label[side], low)
        while not np.array_equal(label, up := label[label]):
            label = up
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if over half of the shingles' 64-bit hashes have it set."""
    parts = text.translate(_LOWER).split()
    if not parts:
        return 0
    line = b" ".join(parts)
    size = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    ends = np.cumsum(size) - 1
    starts = ends - size + 1
    k = min(shingle_words, len(parts))
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts[: len(parts) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    hashes = np.array([digest(line[a:b], 42) for a, b in pairs], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id") -> DataFrame:
    """``key`` and its text's ``fingerprint`` as BIGINT with the same 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            whole = memoryview(np.ascontiguousarray(data))
            found = [fingerprint(bytes(whole[a:b]), shingle_words) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            bits = np.array(found, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["key", "fingerprint"])

    rows = docs.select(F.col(key).cast("long").alias("key"), "text")
    return rows.mapInArrow(run, "key long, fingerprint long")


def grid_cells(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of each fingerprint, and which fingerprint each belongs to.

    Each half is embedded as the vector of its segments' bit counts. The Manhattan distance of two
    such vectors never exceeds the number of differing bits, so of two fingerprints with at most four
    differing bits, one half is within distance two. A fingerprint lies in its own cell and in those
    one step away; two vectors within distance two always have such a cell in common.
    """
    set_ = bits - ((bits >> np.uint64(1)) & _PAIRS)
    cells, owner = [], []
    rows = np.arange(len(bits))
    for half in range(2):
        own = np.full(len(bits), half * 3**_SEGMENTS, np.int64)
        counts = []
        for k in range(_SEGMENTS):
            count = ((set_ >> np.uint64(32 * half + 2 * k)) & np.uint64(3)).astype(np.int64)
            counts.append(count)
            own += count * 3**k
        cells.append(own)
        owner.append(rows)
        for k, count in enumerate(counts):
            for step in (-1, 1):
                fits = (count + step >= 0) & (count + step <= 2)
                cells.append(own[fits] + step * 3**k)
                owner.append(rows[fits])
    return np.concatenate(cells), np.concatenate(owner)


def link_cells(cell: np.ndarray, bits: np.ndarray, node: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the cells' fingerprints join: one for each node but a group's first.

    ``cell`` is sorted. Every pair within a cell is compared exactly; pairs don't leave the task.
    """
    nodes, at = np.unique(node, return_inverse=True)
    label = np.arange(len(nodes))
    edges = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
    run = np.repeat(np.diff(edges), np.diff(edges))
    end = np.repeat(edges[1:], np.diff(edges))
    short = np.flatnonzero(run <= 64)
    for step in range(1, 64):
        short = short[short + step < end[short]]
        if not len(short):
            break
        near = short[np.bitwise_count(bits[short] ^ bits[short + step]) <= max_bits]
        label = contract(at[near], at[near + step], label)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True) if (run > 64).any() else ():
        if b - a > 64:
            for i in range(a, b, 256):
                x, y = np.nonzero(np.bitwise_count(bits[i : min(i + 256, b), None] ^ bits[None, i:b]) <= max_bits)
                label = contract(at[i + x], at[i + y], label)
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``u``, ``v`` that connect the nodes whose fingerprints differ in at most ``max_bits`` (0 to 4) bits.

    ``prints`` has one row per distinct fingerprint: ``node`` and ``fingerprint``.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 20_000):
                part = batch.slice(at, 20_000)
                node, bits = (part.column(k).to_numpy(zero_copy_only=False) for k in range(2))
                cell, owner = grid_cells(bits.view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cell, node[owner], bits[owner])], ["cell", "node", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: list[np.ndarray]) -> pa.RecordBatch:
            cell = np.flatnonzero(np.r_[True, (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])])
            group = np.zeros(len(rows[0]), np.int64)
            group[cell[1:]] = 1
            u, v = link_cells(np.cumsum(group), rows[3].view(np.uint64), rows[2], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

        for batch in batches:
            if not len(batch):
                continue
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = [np.concatenate(x) for x in zip(held, rows, strict=True)] if held else rows
            last = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))
            if len(last) and len(held[0]) > 200_000:  # the last cell may go on in the next batch
                yield links([x[: last[-1] + 1] for x in held])
                held = [x[last[-1] + 1 :] for x in held]
        if held:
            yield links(held)

    cells = prints.select("node", "fingerprint").mapInArrow(spread, "cell long, node long, fingerprint long")
    full = cells.groupBy("cell").count().where(F.col("count") > BLOCK)
    blocks = full.select("cell", F.ceil(F.col("count") / F.lit(BLOCK / 2)).cast("int").alias("blocks"))
    # A full cell's members fall into blocks; each pair of blocks is compared on its own.
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pair = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.least(mine, other) * F.col("blocks") + F.greatest(mine, other),
    )
    dealt = cells.join(blocks, "cell", "left").select(
        "cell", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(pair)).alias("pair"), "node", "fingerprint"
    )
    sorted_ = dealt.repartition("cell", "pair").sortWithinPartitions("cell", "pair")
    return sorted_.mapInArrow(compare, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group texts whose SimHash fingerprints are linked: ``doc_id``, ``fingerprint`` (hex), ``component_id``.

    Two fingerprints link if they differ in at most ``max_bits`` bits; a component holds all documents that a chain of links
    joins, and is named by its smallest ``doc_id``. Texts without words (null, empty, white space)
    have fingerprint zero and link like any other. Shorter texts than a shingle are one shingle.
    Copies share a fingerprint and are compared once. Rows without a ``doc_id`` are dropped;
    a repeated ``doc_id`` gives a row each time. Other columns are ignored.
    """
    prints = materialize(fingerprints(docs.where("doc_id is not null"), shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("key").alias("node"))
    found = connected_components(near_links(materialize(nodes), max_bits))
    groups = nodes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        F.col("key").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

