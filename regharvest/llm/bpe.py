"""Byte-level byte-pair encoding of texts, and decoding of the ids."""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a text falls into words before merging; merges never cross words. ``(?U)`` makes ``\\s`` cover all Unicode white space.
SPLIT_PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words that a task remembers between batches, to bound its memory. Others are merged again.
REMEMBERED_WORDS = 200_000

#: Words put together at once, to bound memory.
_GROUP = 500_000


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: a base64 token and its rank on each line."""
    pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: its bytes, after merging the neighbours of lowest rank (leftmost first) as long as any merge."""
    if (whole := ranks.get(word)) is not None:
        return [whole]
    ends = list(range(1, len(word) + 1))
    if len(word) <= 64:
        starts = list(range(len(word) + 1))
        never = len(ranks) + 1
        costs = [ranks.get(word[i : i + 2], never) for i in range(len(word) - 1)]
        while costs and (low := min(costs)) < never:
            i = costs.index(low)
            del starts[i + 1], costs[i]
            if i < len(costs):
                costs[i] = ranks.get(word[starts[i] : starts[i + 2]], never)
            if i:
                costs[i - 1] = ranks.get(word[starts[i - 1] : starts[i + 1]], never)
        return [ranks[word[a:b]] for a, b in zip(starts, starts[1:])]
    # The same for long words, with a heap of candidates: time stays near to linear.
    before = list(range(-1, len(word) - 1))
    heap = [(r, i, i + 2) for i in range(len(word) - 1) if (r := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = ends[i]
        if middle is None or middle >= len(word) or ends[middle] != end:
            continue  # one of the two was merged meanwhile
        ends[i], ends[middle] = end, None
        if end < len(word):
            before[end] = i
            if (r := ranks.get(word[i : ends[end]])) is not None:
                heapq.heappush(heap, (r, i, ends[end]))
        if i and (r := ranks.get(word[before[i] : end])) is not None:
            heapq.heappush(heap, (r, before[i], end))
    out, i = [], 0
    while i < len(word):
        out.append(ranks[word[i : ends[i]]])
        i = ends[i]
    return out


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start : start + size]`` one after the other."""
    before = np.cumsum(sizes) - sizes
    return flat[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def _table(pieces: list, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    flat = np.frombuffer(b"".join(pieces), np.uint8) if kind is bytes else np.fromiter((x for p in pieces for x in p), np.uint32)
    return flat, np.cumsum(sizes) - sizes, sizes


class Decoder:
    """Joins the bytes of ids."""

    def __init__(self, ranks: dict[bytes, int]):
        pieces = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            pieces[rank] = token
        self._flat, self._starts, self._sizes = _table(pieces, bytes)

    def __call__(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and how many each id gives."""
        return _gather(self._flat, self._starts[ids], self._sizes[ids]), self._sizes[ids]


def split_words(text: Column) -> Column:
    """The words of a text, in order; together they are the whole text. Null gives none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(SPLIT_PATTERN), F.lit(0)), F.array().cast("array<string>"))


def _encoded(words: pa.ListArray, ranks: dict[bytes, int], known: dict[str, list[int]]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For groups of rows: first and last row, the ids of all, and where each row's ids start."""
    coded = words.flatten().dictionary_encode()
    distinct = []
    for word in coded.dictionary.to_pylist():
        ids = known.get(word)
        if ids is None:
            ids = merge_word(word.encode(), ranks)
            if len(known) < REMEMBERED_WORDS:
                known[word] = ids
        distinct.append(ids)
    flat, starts, sizes = _table(distinct, int)
    del distinct
    which = coded.indices.to_numpy(zero_copy_only=False)
    rows = words.offsets.to_numpy().astype(np.int64) - words.offsets[0].as_py()
    i, n = 0, len(words)
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(rows, rows[i] + _GROUP, "right")) - 1))
        part = which[rows[i] : rows[j]]
        count = sizes[part]
        at = np.r_[0, np.cumsum(count)][rows[i : j + 1] - rows[i]]
        yield i, j, _gather(flat, starts[part], count), at
        i = j


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add each text's token ids as ``into`` (array of int), encoded as ordinary text without special tokens.

    Every distinct word of a batch is merged once. Null and empty texts have no ids. A column that is already called ``into`` is replaced.
    """
    names = [c for c in docs.columns if c != into]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        for batch in batches:
            for i, j, ids, at in _encoded(batch.column(len(names)), ranks, known):
                found = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int32)))
                rest = [batch.column(k).slice(i, j - i) for k in range(len(names))]
                yield pa.RecordBatch.from_arrays([*rest, found], [*names, into])

    return docs.select(*[docs[f"`{c}`"] for c in names], split_words(docs[text]).alias("words of the text")).mapInArrow(
        run, f"{fields}{', ' if names else ''}`{into}` array<int>"
    )


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that each row's ids stand for as ``into`` (binary); null ids give null."""
    names = [c for c in docs.columns if c != into]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != into)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(ranks)
        for batch in batches:
            out = []
            for row in batch.column(names.index(ids)):
                out.append(None if not row.is_valid else decoder(row.values.to_numpy(zero_copy_only=False))[0].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*names, into])

    return docs.select(*[docs[f"`{c}`"] for c in names]).mapInArrow(run, f"{fields}, `{into}` binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    Columns: ``doc_id``; ``n_tokens``; ``ids_sha256`` over the ids as little-endian unsigned 32-bit integers;
    ``decoded_sha256`` over the decoded bytes, which equals the digest of the text's UTF-8 bytes. Texts and ids stay in their task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        decoder = Decoder(ranks)
        for batch in batches:
            counts, digests = [], []
            for _, _, ids, at in _encoded(batch.column(1), ranks, known):
                raw = memoryview(ids.astype("<u4")).cast("B")
                data, sizes = decoder(ids)
                ends = np.r_[0, np.cumsum(sizes)][at].tolist()
                data, at = memoryview(data), at.tolist()
                for k in range(len(at) - 1):
                    counts.append(at[k + 1] - at[k])
                    digests.append((hashlib.sha256(raw[4 * at[k] : 4 * at[k + 1]]).hexdigest(), hashlib.sha256(data[ends[k] : ends[k + 1]]).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), *(pa.array([d[k] for d in digests], pa.string()) for k in range(2))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), split_words(F.col("text")).alias("words")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
