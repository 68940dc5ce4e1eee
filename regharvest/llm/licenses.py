"""Find licence notices and licence identifier tags in texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regharvest.llm.textkit import text_bytes

#: Notices whose places are counted, and their labels.
COUNTED_NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Further notices, which only add labels.
OTHER_NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0 1 0": "cc0-1",
}

#: How freely text under a licence may be reused, by the start of its label; the longest start counts.
FREEDOM = {
    "": 0.5,
    "mit": 1.0,
    "apache": 1.0,
    "bsd": 1.0,
    "isc": 1.0,
    "zlib": 1.0,
    "unlicense": 1.0,
    "public-domain": 1.0,
    "cc0": 1.0,
    "cc-by": 0.9,
    "cc-by-sa": 0.6,
    "mpl": 0.6,
    "epl": 0.6,
    "lgpl": 0.5,
    "gpl": 0.4,
    "agpl": 0.3,
    "gfdl": 0.4,
    "cc-by-nd": 0.2,
    "cc-by-nc": 0.1,
    "all-rights-reserved": 0.0,
}

TAG = "spdx license identifier"
_TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"\s*([()]|[a-z0-9][a-z0-9.+-]*)", re.IGNORECASE)
_BINDS = {"or": 1, "and": 2, "with": 3}

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def label_of(identifier: str) -> str:
    """Label of a licence identifier: lower case, without ``.0``, ``-only``, ``-or-later`` and ``+``; Creative Commons without version."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    return re.sub(r"-\d[\d.]*$", "", name) if name.startswith("cc-") else re.sub(r"\.0$", "", name)


def freedom(label: str) -> float:
    """How freely text under the licence may be reused, from 0 to 1."""
    return FREEDOM[max((start for start in FREEDOM if label.startswith(start)), key=len)]


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels of a licence expression, and how freely text under it may be reused.

    ``or`` leaves the choice, so the freer side counts; with ``and`` the stricter one does; ``with`` names an
    exception, which isn't a licence of its own and doesn't make the licence stricter. ``with`` binds before ``and``, and that before ``or``.
    What can't belong to the expression any more, such as the end of a comment, ends it; missing brackets are closed.
    """
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        right, left = values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            values.append((left[0] | right[0], (max if operator == "or" else min)(left[1], right[1])))

    at, operand_next = 0, True
    while token := _TOKEN.match(expression, at):
        word = token[1].lower()
        if word == "(" and operand_next:
            operators.append(word)
        elif word == ")" and not operand_next and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif word in _BINDS and not operand_next:
            while operators and _BINDS.get(operators[-1], 0) >= _BINDS[word]:
                apply()
            operators.append(word)
            operand_next = True
        elif word not in _BINDS and word not in "()" and operand_next:
            values.append(({label_of(word)}, freedom(label_of(word))))
            operand_next = False
        else:
            break
        at = token.end()
    if operand_next and operators and operators[-1] != "(":
        operators.pop()  # an operator without a right side
    while operators:
        if operators[-1] == "(" or len(values) < 2:
            operators.pop()
        else:
            apply()
    return values[-1] if values else (set(), 1.0)


def automaton() -> ahocorasick.Automaton:
    """Finds all notices and tags in a text of words with one blank around each."""
    found = ahocorasick.Automaton()
    for phrase, label in {**OTHER_NOTICES, **COUNTED_NOTICES, TAG: None}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan_text(text: bytes, notices: ahocorasick.Automaton) -> tuple:
    """Counts, labels and score of one text; see ``scan_licenses``."""
    parts = text.translate(_WORD_BYTES).split()
    line = f" {b' '.join(parts).decode()} "
    places, base, labels, scores, tagged = [], set(), set(), [], False
    at = word = 0  # the last counted notice's place in the line, and the number of its first word
    for end, (phrase, label) in notices.iter(line):
        if label is None:
            tagged = True
            continue
        labels.add(label)
        scores.append(freedom(label))
        if phrase in COUNTED_NOTICES:
            start = end - len(phrase)
            word += line.count(" ", at, start) - line.count(" ", start, at)
            at = start
            places.append(word - 1)
            base.add(label)
    if tagged:
        for expression in _TAG_LINE.findall(text.decode()):
            more, score = evaluate(expression)
            labels |= more
            scores += [score] if more else []
    ends = (min(places), max(places)) if places else (None, None)
    return len(parts), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=0.0)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan every text for licence notices and identifier tags.

    Words are runs of letters, digits and anything outside ASCII, in lower case. Columns: ``doc_id``; ``n_words``; ``n_base``, the places where the words
    of a counted notice stand; ``first_word`` and ``last_word``, the smallest and largest of their starts (null without
    any); ``base_labels`` and ``labels``, comma-joined, the latter with other notices and licence expressions after an identifier tag;
    ``score``, how freely the text may be reused by the strictest statement in it (0 if there is none).
    Null and empty texts have no words. Repeated rows give a row each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = automaton()
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            whole = memoryview(data)
            rows = [scan_text(bytes(whole[a:b]), notices) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate([pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = ["long"] * 5 + ["string"] * 2 + ["double"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, ", ".join(f"{n} {k}" for n, k in zip(names, kinds, strict=True))
    )
