"""A small causal self-attention model over token ids, in numpy.

A token attends to itself and to those before it in its window. Windows overlap: each holds a block of tokens to score
and the block before it, so every token is scored once and sees at least a block of context. A token's query, key and value depend on the
token alone, so they are rows of tables. What comes next is predicted in two steps, first a cluster of classes and then a class in it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BLOCK = 16
KEY_SIZE, VALUE_SIZE = 8, 24

#: Classes in a cluster.
CLUSTER = 16

#: Numbers of an input row for each of its two uses: query and direct part for the scored token, key and value for those it looks at.
WIDTH = KEY_SIZE + VALUE_SIZE

#: Blocks that are worked on together, as each is also the context of the next.
RUN = 8


@dataclass
class Vocabulary:
    """How ids enter and leave the model.

    ``inputs``: each id's row in the tables; rare ids share one. ``classes``: what the model predicts of an id, in clusters of ``CLUSTER``;
    frequent ids are classes of their own. ``used``: which places of a cluster hold a class. ``within``: log probability of an id among its class.
    ``starting``: which clusters hold ids that start a word; no cluster holds both kinds.
    """

    inputs: np.ndarray
    classes: np.ndarray
    used: np.ndarray
    within: np.ndarray
    starting: np.ndarray

    @property
    def rows(self) -> int:
        return int(self.inputs.max()) + 2  # the last row pads

    @classmethod
    def build(cls, counts: np.ndarray, groups: np.ndarray, own_rows: int = 4000, own_classes: int = 160, starts: np.ndarray | None = None) -> Vocabulary:
        """From how often each id occurs. ``groups``: a small number for each id; ids of one group share a class unless they are frequent.
        ``starts``: which ids start a word; ids of one group must agree."""
        starts = np.zeros(len(counts), bool) if starts is None else starts
        order = np.argsort(-counts, kind="stable")
        inputs = np.zeros(len(counts), np.int32)
        seen = order[: min(own_rows, int((counts > 0).sum()))]
        inputs[seen] = np.arange(1, len(seen) + 1)
        classes = own_classes + groups
        classes[order[:own_classes]] = np.arange(min(own_classes, len(order)))
        smooth = counts + 0.01
        within = np.log(smooth / np.bincount(classes, smooth)[classes]).astype(np.float32)
        place, starting = np.zeros(classes.max() + 1, np.int32), []
        for kind in (False, True):
            found = np.unique(classes[starts == kind])
            place[found] = len(starting) * CLUSTER + np.arange(len(found))
            starting += [kind] * -(-len(found) // CLUSTER)
        used = np.zeros(len(starting) * CLUSTER, np.float32)
        used[place[np.unique(classes)]] = 1
        return cls(inputs, place[classes], used.reshape(-1, CLUSTER), within, np.array(starting))


@dataclass
class Model:
    """``rows``: what an id brings as the scored token (query, direct part) and as one looked at (key, value); ``near``: a score for each distance;
    ``out``: scores of the clusters, then of the classes, the last row for what holds everywhere."""

    vocabulary: Vocabulary
    parameters: dict[str, np.ndarray] = field(default_factory=dict)

    def start(self, seed: int = 0) -> Model:
        rng, v = np.random.default_rng(seed), self.vocabulary
        sizes = {"rows": (v.rows, 2 * WIDTH), "near": (2 * BLOCK,), "out": (VALUE_SIZE + 1, len(v.used) * (1 + CLUSTER))}
        self.parameters = {k: rng.normal(0, 0.3, size).astype(np.float32) for k, size in sizes.items()}
        self.parameters["out"][-1] = np.r_[np.zeros(len(v.used)), np.where(v.used.ravel() > 0, 0, -1e4)]  # unused places stay without a chance
        self.parameters["near"][:] = -0.1 * np.arange(2 * BLOCK)
        return self

    def packed(self) -> np.ndarray:
        """All parameters as rows of 2 x ``WIDTH`` numbers: one for each input row, then one for each score, then ``near``."""
        p, n = self.parameters, self.vocabulary.rows
        out = np.zeros((n + p["out"].shape[1] + 1, 2 * WIDTH))
        out[:n], out[n:-1, : VALUE_SIZE + 1], out[-1, : 2 * BLOCK] = p["rows"], p["out"].T, p["near"]
        return out

    def unpacked(self, rows: np.ndarray) -> Model:
        """A model of the same vocabulary with the parameters that ``packed`` gave."""
        n, rows = self.vocabulary.rows, rows.astype(np.float32)
        p = {"rows": rows[:n], "near": rows[-1, : 2 * BLOCK], "out": rows[n:-1, : VALUE_SIZE + 1].T}
        return Model(self.vocabulary, {k: np.array(x, order="C") for k, x in p.items()})


#: Distance from each scored token to each token of its window.
_DISTANCE = BLOCK + np.arange(BLOCK)[:, None] - np.arange(2 * BLOCK)


def windows(ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input rows in runs of ``RUN`` blocks, each after the block before it; which blocks begin a text; and each id's place in the scored blocks.

    Each text is a sequence of ids, ``offsets`` tells where; the input of an id is the one before it, and padding at a text's start.
    """
    size = np.diff(offsets)
    blocks = -(-size // BLOCK)
    first = np.cumsum(blocks) - blocks
    n = -(-int(blocks.sum()) // RUN)
    rows = np.full(n * RUN * BLOCK, vocabulary.rows - 1, np.int32)
    place = np.arange(len(ids)) + np.repeat(first * BLOCK - offsets[:-1], size)
    inner = np.ones(len(ids), bool)
    inner[offsets[:-1][size > 0]] = False
    at = np.flatnonzero(inner)
    rows[place[at]] = vocabulary.inputs[ids[at - 1]]
    opens = np.zeros(n * RUN, bool)
    opens[first[size > 0]] = True
    rows = rows.reshape(n, RUN, BLOCK)
    return np.concatenate([np.roll(rows[:, -1:], 1, axis=0), rows], axis=1), opens.reshape(n, RUN), place


def _turned(matrices: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrices.swapaxes(2, 3))


def _attend(p: dict[str, np.ndarray], rows: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, ...]:
    found = p["rows"].take(rows, 0)
    a, b, c, d = found.strides
    seen = np.lib.stride_tricks.as_strided(found, (len(rows), RUN, 2 * BLOCK, 2 * WIDTH), (a, b, c, d), writeable=False)
    query, direct = found[:, 1:, :, :KEY_SIZE], found[:, 1:, :, KEY_SIZE:WIDTH]
    key, value = seen[..., WIDTH : WIDTH + KEY_SIZE], seen[..., WIDTH + KEY_SIZE :]
    weight = key @ _turned(query)  # a row for each token looked at: numpy multiplies small matrices fastest this way round
    np.clip(weight, -40, 40, out=weight)
    np.exp(weight, out=weight)
    weight *= np.where(_DISTANCE >= 0, np.exp(np.clip(p["near"], -40, 40))[np.abs(_DISTANCE)], np.float32(0)).T.copy()
    weight[opens, :BLOCK] = 0  # the block before belongs to another text
    weight /= np.ones((1, 2 * BLOCK), np.float32) @ weight
    hidden = weight.swapaxes(2, 3) @ value
    hidden += direct
    np.maximum(hidden, 0, out=hidden)
    return query, direct, key, value, weight, hidden


def _softmax(score: np.ndarray) -> np.ndarray:
    np.clip(score, -60, 60, out=score)
    np.exp(score, out=score)
    score /= score @ np.ones((score.shape[1], 1), np.float32)
    return score


def _order(small: np.ndarray) -> np.ndarray:
    """A stable order of numbers from 0; numpy sorts short integers fastest."""
    return np.argsort(small.astype(np.uint16) if small.max(initial=0) < 1 << 16 else small, kind="stable")


def _predict(out: np.ndarray, n: int, hidden: np.ndarray, goal: np.ndarray) -> tuple:
    """For the places with a class to predict (``goal`` from 0), in order of their class: place, hidden numbers and a one, chances of the ``n`` clusters
    and of the classes in the right cluster, where in these two the right ones are, and each cluster's columns of ``out`` with its range of places."""
    at = np.flatnonzero(goal >= 0)
    at = at[_order(goal[at])]
    goal = goal[at]
    flat = np.ones((len(at), VALUE_SIZE + 1), np.float32)
    flat[:, :VALUE_SIZE] = hidden.reshape(-1, VALUE_SIZE).take(at, 0)
    edges = np.searchsorted(goal, np.arange(n + 1) * CLUSTER).tolist()
    ranges = [(slice(n + c * CLUSTER, n + (c + 1) * CLUSTER), slice(a, b)) for c, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
    second = np.empty((len(at), CLUSTER), np.float32)
    for columns, part in ranges:
        np.matmul(flat[part], out[:, columns], out=second[part])
    count = np.arange(len(at))
    return at, flat, _softmax(flat @ out[:, :n]), _softmax(second), count * n + goal // CLUSTER, count * CLUSTER + goal % CLUSTER, ranges


def _targets(classes: np.ndarray, place: np.ndarray, opens: np.ndarray) -> np.ndarray:
    target = np.full(opens.size * BLOCK, -1, np.int32)
    target[place] = classes
    return target.reshape(len(opens), RUN * BLOCK)


def log_chances(model: Model, ids: np.ndarray, offsets: np.ndarray, group: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Given the ids before it in its text: natural log probability of each id, and of any id that starts a word in its place."""
    v, p = model.vocabulary, model.parameters
    rows, opens, place = windows(ids, offsets, v)
    target = _targets(v.classes[ids], place, opens)
    chance, start = np.zeros(target.shape, np.float32), np.zeros(target.shape, np.float32)
    starting, group = v.starting.astype(np.float32), max(1, group // RUN)
    for i in range(0, len(rows), group):
        part = slice(i, i + group)
        at, _, first, second, cluster, slot, _ = _predict(p["out"], len(v.used), _attend(p, rows[part], opens[part])[-1], target[part].ravel())
        start[part].reshape(-1)[at] = first @ starting
        chance[part].reshape(-1)[at] = first.ravel()[cluster] * second.ravel()[slot]
    return np.log(chance.ravel()[place] + 1e-30) + v.within[ids], np.log(start.ravel()[place] + 1e-30)


def _sum_rows(at: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in ``at``, all below ``n``, and the sum of each one's rows of ``values``."""
    pairs = values.view(np.complex64)  # two numbers are added at a time
    sums = np.zeros((n, pairs.shape[1]), np.complex64)
    cells = at[:, None] * np.int64(pairs.shape[1]) + np.arange(pairs.shape[1])
    np.add.at(sums.reshape(-1), cells.ravel(), pairs.ravel())
    met = np.flatnonzero(np.bincount(at, minlength=n))
    return met, sums[met].view(np.float32)


def train(model: Model, ids: np.ndarray, offsets: np.ndarray, passes: int = 4, group: int = 512, rate: float = 0.02, seed: int = 0) -> Model:
    """Maximise the ids' log probability with Adam steps over shuffled groups of blocks. A step changes only table rows that occur in it."""
    v, p = model.vocabulary, model.parameters
    rows, opens, place = windows(ids, offsets, v)
    target = _targets(v.classes[ids], place, opens)
    moments = {k: (np.zeros_like(x), np.zeros_like(x)) for k, x in p.items()}
    rng, t, n, n_rows, group = np.random.default_rng(seed), 0, len(v.used), v.rows, max(1, group // RUN)
    steps = passes * -(-len(rows) // group)

    def step(name: str, slope: np.ndarray, at: np.ndarray | slice = slice(None)) -> None:
        mean, square = (m[at] for m in moments[name])
        mean = np.float32(0.9) * mean + np.float32(0.1) * slope
        square = np.float32(0.98) * square + np.float32(0.02) * slope * slope
        moments[name][0][at], moments[name][1][at] = mean, square
        p[name][at] -= np.float32(pace / (1 - 0.9**t)) * mean / (np.sqrt(square * np.float32(1 / (1 - 0.98**t))) + np.float32(1e-6))

    for _ in range(passes):
        order = rng.permutation(len(rows))
        for i in range(0, len(order), group):
            part, t = order[i : i + group], t + 1
            pace = rate * min(1.0, 2 * (1 - t / (steps + 1)))
            query, direct, key, value, weight, hidden = _attend(p, rows[part], opens[part])
            at, flat, first, second, cluster, slot, ranges = _predict(p["out"], n, hidden, target[part].ravel())
            first.reshape(-1)[cluster] -= 1
            second.reshape(-1)[slot] -= 1
            share = np.float32(1 / max(1, len(at)))
            out, slope = p["out"][:VALUE_SIZE] * share, np.zeros_like(p["out"])
            slope[:, :n] = flat.T @ first
            found = first @ out[:, :n].T
            for columns, some in ranges:
                slope[:, columns] = flat[some].T @ second[some]
                found[some] += second[some] @ out[:, columns].T
            found *= flat[:, :VALUE_SIZE] > 0
            slopes = np.zeros((len(part), RUN + 1, BLOCK, 2 * WIDTH), np.float32)
            slopes.reshape(-1, 2 * WIDTH)[:, KEY_SIZE:WIDTH][at + BLOCK * (at // (RUN * BLOCK) + 1)] = found
            back = slopes[:, 1:, :, KEY_SIZE:WIDTH]
            hidden -= direct
            inner = value @ _turned(back)
            inner -= np.einsum("abij,abij->abi", back, hidden)[:, :, None]
            inner *= weight
            np.matmul(inner.swapaxes(2, 3), key, out=slopes[:, 1:, :, :KEY_SIZE])
            seen = np.empty((len(part), RUN, 2 * BLOCK, WIDTH), np.float32)
            np.matmul(inner, query, out=seen[..., :KEY_SIZE])
            np.matmul(weight, back, out=seen[..., KEY_SIZE:])
            slopes[:, :-1, :, WIDTH:] = seen[:, :, :BLOCK]
            slopes[:, 1:, :, WIDTH:] += seen[:, :, BLOCK:]
            step("out", slope * share)
            step("near", np.bincount(np.abs(_DISTANCE).T.ravel(), inner.sum((0, 1)).ravel(), 2 * BLOCK).astype(np.float32))
            met, sums = _sum_rows(rows[part].ravel(), slopes.reshape(-1, 2 * WIDTH), n_rows)
            step("rows", sums, met)
    return model
