"""Score texts with a language model that learns from part of them.

A text is a sequence of words (anything between white space, in lower case) and an end. Two things give a word's probability:
the attention model over its subword ids, and how frequent the word is among all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regharvest.llm import attention
from regharvest.llm.bpe import SPLIT_PATTERN, _gather, _table
from regharvest.llm.textkit import NOT_SPACE, lower, prefix_hashes, span_hashes, text_bytes, text_chunks, words
from regharvest.storage import materialize

#: The training texts are dealt into 64 parts. Each round learns from the parts up to the next of these numbers: a few texts first, so that all tasks soon go on from common weights.
ROUNDS = (0, 1, 4, 16, 64)

#: A task learns from no fewer words than this, unless there are no more.
TASK_WORDS = 250_000

#: At most so many words, the most frequent of all training texts, are looked up in every task; the others' counts are joined.
FREQUENT_WORDS = 150_000

#: How much word frequencies can weigh against the attention model.
SHARES = np.array([0.05, 0.1, 0.2, 0.3, 0.45, 0.6, 0.75, 0.9])

#: Stands for the end of a text among the hashes of words.
END = np.uint64(1)


class Subwords:
    """Spells words in subword ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN.removeprefix("(?U)"), mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]

    def spell(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of the words at these places of ``data``, each after a space: all ids, and each word's first and how many it has."""
        sizes = ends - starts + 1
        edges = np.r_[0, np.cumsum(sizes)]
        joined = _gather(np.r_[np.uint8(32), data], starts, sizes)
        joined[edges[:-1]] = 32
        ids = self.encoding.encode_to_numpy(joined.tobytes().decode(), disallowed_special=())
        at = np.r_[0, np.cumsum(self.sizes[ids])]
        first = np.searchsorted(at, edges)
        if (at[first] == edges).all():
            return ids, first[:-1], np.diff(first)
        # Where words end and begin with white space outside ASCII, an id can hold parts of both.
        raw = joined.tobytes()
        return _table([self.encoding.encode_ordinary(raw[a:b].decode()) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)], int)


def _encoding(ranks: dict[bytes, int]) -> Subwords:
    return Subwords(ranks)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of all words, their start and end, and each text's first word."""
    starts, ends, first = words(data, offsets, NOT_SPACE)
    return span_hashes(prefix_hashes(data), starts, ends), starts, ends, first


class Words:
    """Frequent words by hash: their subword ids (``spelled``), and their counts in all training texts."""

    def __init__(self, hashes: np.ndarray, spelled: tuple[np.ndarray, np.ndarray, np.ndarray], counts: np.ndarray):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.spelled = spelled[0], spelled[1][order], spelled[2][order]
        self.counts = counts[order].astype(float)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's place, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and the end stand in a batch of texts, and how the word is spelled."""
    for batch in batches:
        found = [pa.table({"word": pa.array([int(END)]), "spelled": pa.array([b""]), "n": pa.array([batch.num_rows])})]
        for _, _, data, offsets in text_chunks(batch.column(0)):
            data = lower(data)
            hashes, starts, ends, _ = _word_hashes(data, offsets)
            one, at, n = np.unique(hashes, return_index=True, return_counts=True)
            raw = data.tobytes()
            spelled = [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            found.append(pa.table({"word": one.view(np.int64), "spelled": pa.array(spelled, pa.binary()), "n": n}))
        found = pa.concat_tables(found).group_by("word").aggregate([("spelled", "one"), ("n", "sum")])
        yield from found.select(["word", "spelled_one", "n_sum"]).rename_columns(["word", "spelled", "n"]).to_batches()


def _choose(counted: pa.Table, ranks: dict[bytes, int]) -> Words:
    """The words of a table of ``word``, ``spelled`` and ``n``, and the end."""
    words = counted.filter(pc.not_equal(counted["word"], int(END)))
    data, offsets = text_bytes(words["spelled"])
    ids, start, size = _encoding(ranks).spell(data, offsets[:-1], offsets[1:])
    ends = pc.sum(counted.filter(pc.equal(counted["word"], int(END)))["n"]).as_py() or 0
    spelled = np.r_[ids, max(ranks.values()) + 1], np.r_[start, len(ids)], np.r_[size, 1]
    return Words(np.r_[words["word"].to_numpy().view(np.uint64), END], spelled, np.r_[words["n"].to_numpy(), ends])


def _frequent(counts: DataFrame, ranks: dict[bytes, int]) -> Words:
    """The most frequent words. Words that are equally frequent are taken together or not at all."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toArrow()
    n, words = (c.to_numpy() for c in sizes.columns)
    fit = n[np.cumsum(words) <= FREQUENT_WORDS]
    least = int(fit[-1]) if len(fit) else 1 << 62
    return _choose(counts.where((F.col("n") >= least) | (F.col("word") == int(END))).toArrow(), ranks)


def _subwords(frequent: Words, ranks: dict[bytes, int]):
    """How often each subword id occurs in words that aren't frequent, from a batch of ``word``, ``spelled`` and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        often = np.zeros(len(encoding.sizes))
        for batch in batches:
            rare = np.flatnonzero(frequent.find(batch.column(0).to_numpy().view(np.uint64)) < 0)
            data, offsets = text_bytes(batch.column(1))
            ids, _, size = encoding.spell(data, offsets[rare], offsets[rare + 1])
            often += np.bincount(ids, np.repeat(batch.column(2).to_numpy()[rare], size), len(often))
        used = np.flatnonzero(often)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(often[used])], ["id", "n"])

    return run


def _untrained(often: np.ndarray, ranks: dict[bytes, int]) -> attention.Model:
    """An attention model that has yet to learn. ``often``: how often each subword id occurs."""
    tokens = [b""] * len(often)
    for token, rank in ranks.items():
        tokens[rank] = token
    starts = np.array([t[:1] == b" " for t in tokens])
    starts[-1] = True  # the end takes a word's place
    groups = np.array([(t.strip()[:1] or b"\0")[0] % 16 for t in tokens]) + 16 * ~starts
    return attention.Model(attention.Vocabulary.build(often, groups, own_classes=224, starts=starts)).start()


_SUMS = [f"s{i}" for i in range(2 * attention.WIDTH)]


def _practise(frequent: Words, model: attention.Model, ranks: dict[bytes, int], passes: int, rate: float):
    """Train on a task's texts. Gives the weights, each times the number of ids that it learnt from, and that number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, own, v = _encoding(ranks), model.unpacked(model.packed()), model.vocabulary
        seen = np.zeros(len(v.inputs))
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column(0)):
                _, _, ids, edges, first = _spell(frequent, encoding, lower(data), offsets)
                attention.train(own, ids, edges[first], passes, rate=rate)
                seen += np.bincount(ids, minlength=len(seen))
        if not seen.any():
            return
        weights = own.packed()
        n = np.full(len(weights), seen.sum())
        n[: v.rows - 1] = np.bincount(v.inputs, seen, v.rows - 1)  # an id's weights count where it occurs
        at = np.flatnonzero(n)
        sums = (weights * n[:, None])[at].T.copy()
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at]), *map(pa.array, sums)], ["at", "n", *_SUMS])

    return run


def _learn(training: DataFrame, total: int, frequent: Words, model: attention.Model, ranks: dict[bytes, int], passes: int) -> attention.Model:
    """Fit the attention model to all training texts, in tasks whose weights are averaged after every round.

    ``total``: how many words they have.
    """
    texts = training.where("text is not null").select("text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS[-1])).alias("part"))
    rounds = len(ROUNDS) - 1
    again = passes >= rounds  # every round reads all texts
    for k in range(rounds):
        low, high = (0, ROUNDS[-1]) if again else ROUNDS[k : k + 2]
        tasks = max(1, total * (high - low) // ROUNDS[-1] // TASK_WORDS)
        practise = _practise(frequent, model, ranks, passes // rounds if again else passes, 0.02 / (k + 1))
        part = texts.where(F.col("part").between(low, high - 1)).select("text").coalesce(tasks)
        found = part.mapInArrow(practise, ", ".join(["at long", *(f"{c} double" for c in ("n", *_SUMS))]))
        found = found.groupBy("at").agg(*(F.sum(c).alias(c) for c in ("n", *_SUMS))).toArrow()
        at, n, *sums = (c.to_numpy() for c in found.columns)
        weights = model.packed()
        weights[at] = np.stack(sums, axis=1) / n[:, None]
        model = model.unpacked(weights)
    return model


def _spell(frequent: Words, encoding: Subwords, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For all words and ends: hash and place among the frequent words (or -1); all their subword ids, where each word's start, and each text's first word.

    ``data`` is in lower case.
    """
    hashes, starts, ends, first = _word_hashes(data, offsets)
    hashes = np.insert(hashes, first[1:], END)
    at = frequent.find(hashes)
    rare = np.flatnonzero(at < 0)
    _, one, which = np.unique(hashes[rare], return_index=True, return_inverse=True)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(first) + 1)
    word = (rare - texts[rare])[one]  # ends don't count among the words of the bytes
    more, more_start, more_size = encoding.spell(data, starts[word], ends[word])
    flat, start, size = frequent.spelled
    spelled = at.copy()
    spelled[rare] = len(size) + which
    sizes = np.concatenate([size, more_size])[spelled]
    ids = _gather(np.concatenate([flat, more]), np.concatenate([start, more_start + len(flat)])[spelled], sizes)
    return hashes, at, ids, np.r_[0, np.cumsum(sizes)], first + np.arange(len(offsets))


def _chances(frequent: Words, model: attention.Model, encoding: Subwords, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """For all words and ends: hash, place among the frequent words (or -1), and log probability by the attention model; and each text's first word.

    A word is its subword ids, followed by one that starts the next word or ends the text: otherwise the probability of "sun" would include
    "sunday". Likewise, it is given that a word starts or the text ends where it stands.
    """
    hashes, at, ids, edges, first = _spell(frequent, encoding, lower(data), offsets)
    chance, start = (x.astype(float) for x in attention.log_chances(model, ids, edges[first]))
    start = start[edges[:-1]]
    after = np.r_[start[1:], 0]
    after[first[1:] - 1] = 0  # nothing follows an end
    return hashes, at, np.add.reduceat(chance, edges[:-1]) + after - start, first


_SCORED = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, scores array<double>, fits array<double>, words array<long>, chances array<float>"


def _score(frequent: Words, total: int, model: attention.Model, ranks: dict[bytes, int]):
    """A row for each text: the scores of its frequent words and its end, and its other words with their log probability by the attention model.

    There is a score for each of ``SHARES``. ``fits`` are the same with each word's own occurrence taken out of its count.
    """

    def mix(often: np.ndarray, chance: np.ndarray, first: np.ndarray) -> pa.Array:
        sums = [np.add.reduceat(np.log(often * (share / max(total, 1)) + chance * (1 - share) + 1e-300), first) / np.log(10) for share in SHARES]
        return pa.ListArray.from_arrays(np.arange(len(first) + 1, dtype=np.int32) * len(SHARES), pa.array(np.stack(sums, axis=1).ravel()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, rng = _encoding(ranks), np.random.default_rng()
        plain = np.log10(frequent.counts + 1)
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column(2)):
                hashes, at, chance, first = _chances(frequent, model, encoding, data, offsets)
                usual, rare = at >= 0, np.flatnonzero(at < 0)
                seen = usual & (frequent.counts[at] > 0)
                place = np.r_[0, np.cumsum(usual)][first[:-1]]  # a text's first frequent word; its end is one
                often, likely = frequent.counts[at[usual]], np.exp(chance[usual])
                lists = pa.array(np.searchsorted(rare, first).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rng.integers(1 << 63, size=j - i)),
                        batch.column(0).slice(i, j - i),
                        batch.column(1).slice(i, j - i),
                        pa.array(np.diff(first)),
                        *(pa.array(np.add.reduceat(x, first[:-1])) for x in (seen.astype(np.int64), np.where(usual, plain[at], 0))),
                        mix(often, likely, place),
                        mix(np.maximum(often - 1, 0), likely, place),
                        pa.ListArray.from_arrays(lists, pa.array(hashes[rare].view(np.int64))),
                        pa.ListArray.from_arrays(lists, pa.array(chance[rare].astype(np.float32))),
                    ],
                    [part.split()[0] for part in _SCORED.split(", ")],
                )

    return run


def score_texts(docs: DataFrame, ranks: dict[bytes, int], passes: int = 1) -> DataFrame:
    """Score every text, learning from those whose ``held_out`` is false. The attention model reads them ``passes`` times; a small corpus needs several.

    ``docs``: ``doc_id``, ``text`` and ``held_out``. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those that occur in a
    training text), ``train_tokens`` (words and ends of all training texts), ``base_score`` (log10 probability by word counts alone, one added to each)
    and ``score`` (log10 probability by the model). Null and empty texts are an end. A null ``held_out`` counts as false.

    Word counts, the attention model and the share of word frequencies in a word's probability all come from all training texts. Frequent words are
    looked up within tasks; the counts of the others, which no text has many of, come from a shuffle by word.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)).alias("held_out"), "text")
    training = docs.where("not held_out")
    counts = training.select("text").mapInArrow(_tally, "word long, spelled binary, n long")
    counts = materialize(counts.groupBy("word", "spelled").agg(F.sum("n").alias("n")))
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = _frequent(counts, ranks)
    used = counts.mapInArrow(_subwords(frequent, ranks), "id long, n double").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, start, size = frequent.spelled
    often = np.bincount(_gather(ids, start, size), np.repeat(frequent.counts, size), max(ranks.values()) + 2)
    often[used["id"].to_numpy()] += used["n"].to_numpy()
    model = _learn(training, total, frequent, _untrained(often, ranks), ranks, passes)

    scored = materialize(docs.mapInArrow(_score(frequent, total, model, ranks), _SCORED))
    rare = materialize(
        scored.select("row", "held_out", F.explode(F.arrays_zip("words", "chances")).alias("pair"))
        .select("row", F.col("pair.words").alias("word"), F.exp("pair.chances").alias("chance"), (~F.col("held_out")).cast("int").alias("learnt"))
        .withColumn("count", F.sum("learnt").over(Window.partitionBy("word")))
        .drop("word")
    )

    def mixed(count: Column, share: float) -> Column:
        return F.log10(count * (share / max(total, 1)) + F.col("chance") * (1 - share) + 1e-300)

    # The share under which the training texts are most likely, each word's own occurrence taken out of its count.
    fits = np.zeros(len(SHARES))
    for found in (
        scored.where("not held_out").agg(*(F.sum(F.col("fits")[k]) for k in range(len(SHARES)))),
        rare.where("learnt = 1").agg(*(F.sum(mixed(F.col("count") - 1, share)) for share in SHARES.tolist())),
    ):
        fits += [x or 0 for x in found.first()]
    best = int(np.argmax(fits))
    rest = rare.groupBy("row").agg(
        F.sum(F.log10(F.col("count") + 1)).alias("rare_base"),
        F.sum(mixed(F.col("count"), float(SHARES[best]))).alias("rare_score"),
        F.sum((F.col("count") > 0).cast("int")).alias("rare_known"),
    )
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(total + different + 1))).alias("base_score"),
        (F.col("scores")[best] + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
