"""Searching texts for short license notices, small misspellings included.

Texts are read as words of letters, digits and non-ASCII characters, lower-cased
and set apart by single blanks. A notice that may have k edits is split into k + 1
parts: one of them must stand in the text unchanged. These parts are searched
exactly; only around what they find does the regex library match the notice with
at most k edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerlens.llm.text_blocks import LOWER, Block, blocks

#: Phrases whose exact occurrences are counted, and their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Notices searched with edits, and their labels.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "all rights reserved": "all-rights-reserved",
}
#: One edit is allowed for so many letters of a notice.
LETTERS_PER_EDIT = 12

_BLANK = 0x20
_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_SPELLED = np.where(_WORD, LOWER, _BLANK).astype(np.uint8)

SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


@dataclass(frozen=True)
class Notice:
    text: bytes
    label: str
    edits: int
    parts: tuple[tuple[int, bytes], ...]
    pattern: regex.Pattern


def notice(text: str, label: str) -> Notice:
    edits = max(1, len(text) // LETTERS_PER_EDIT)
    cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
    whole = text.encode()
    parts = tuple((a, whole[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))
    # (?b): the match with the fewest edits; it must begin and end with whole words. A version at the end has to be right.
    free = whole.rstrip(b"0123456789")
    pattern = regex.compile(rb"(?b)(?<![^ ])(?:%s){e<=%d}%s(?![^ ])" % (free, edits, whole[len(free) :]))
    return Notice(whole, label, edits, parts, pattern)


def spelled(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The block's texts as words between single blanks, and where each begins:
    every text has a blank at its start and its end."""
    n = len(block.data)
    text = np.full(n + len(block.offsets), _BLANK, np.uint8)
    # Text i moves up by i + 1 places, so that a blank stands before it.
    begin = block.offsets + np.arange(len(block.offsets))
    inside = np.ones(len(text), bool)
    inside[begin] = False
    text[inside] = _SPELLED[block.data]
    keep = np.ones(len(text), bool)
    keep[1:] = (text[1:] != _BLANK) | (text[:-1] != _BLANK)
    keep[begin] = True
    return text[keep], np.concatenate([[0], np.cumsum(keep)])[begin]


def _places(text: bytes, part: bytes) -> list[int]:
    found, at = [], text.find(part)
    while at >= 0:
        found.append(at)
        at = text.find(part, at + 1)
    return found


def scan_block(block: Block, notices: list[Notice]) -> tuple[dict[str, list], list[tuple[int, str, int, int, int]]]:
    """The columns of SCHEMA for each document of the block, and every notice found:
    document, label, first word, words, edits."""
    docs = block.last - block.first
    text, begin = spelled(block)
    whole = text.tobytes()
    word = np.concatenate([[0], np.cumsum((text[1:] != _BLANK) & (text[:-1] == _BLANK)), [0]])
    # word[i] counts the words that begin at or before position i; the next ones are numbered from there.
    word[-1] = word[-2] if len(word) > 2 else 0
    before = word[begin]
    base: dict[int, list[tuple[int, str]]] = {}
    for phrase, label in PHRASES.items():
        for at in _places(whole, b" " + phrase.encode() + b" "):
            d = int(np.searchsorted(begin, at, side="right")) - 1
            if at + len(phrase) + 1 <= begin[d + 1]:
                base.setdefault(d, []).append((int(word[at + 1] - before[d] - 1), label))
    found: dict[tuple[int, str, int], tuple[int, int, int]] = {}
    for n in notices:
        starts = sorted({at - shift for shift, part in n.parts for at in _places(whole, part)})
        done = None
        for start in starts:
            # The notice begins within `edits` places of where this part puts it.
            if done is not None and start <= done:
                continue
            d = int(np.searchsorted(begin, max(start, 0) + len(n.text) // 2, side="right")) - 1
            low = max(int(begin[d]), start - n.edits - 1)
            high = min(int(begin[d + 1]) + 1 if d < docs else len(whole), start + len(n.text) + 2 * n.edits + 2)
            if high - low < len(n.text) - n.edits:
                continue
            if m := n.pattern.search(whole, low, high):
                edits = sum(m.fuzzy_counts)
                first = int(word[m.start()] - before[d] - (text[m.start()] != _BLANK))
                found.setdefault((d, n.label, first), (m.start(), m.end(), edits))
                done = m.end() - len(n.text) // 2
    spans = [(d, label, first, whole[a:b].count(b" ") + 1, edits) for (d, label, first), (a, b, edits) in found.items()]
    labels = [set() for _ in range(docs)]
    score = [0.0] * docs
    for (d, label, _), (a, b, edits) in found.items():
        labels[d].add(label)
        score[d] = max(score[d], 1 - edits / (b - a))
    own = [sorted(base.get(d, [])) for d in range(docs)]
    own_labels = [{label for _, label in places} for places in own]
    return {
        "n_words": np.diff(before).tolist(), "n_base": list(map(len, own)),
        "first_word": [p[0][0] if p else None for p in own], "last_word": [p[-1][0] if p else None for p in own],
        "base_labels": [",".join(sorted(x)) for x in own_labels],
        "labels": [",".join(sorted(x | y)) for x, y in zip(own_labels, labels, strict=True)],
        "score": [1.0 if p else s for p, s in zip(own, score, strict=True)]}, spans


def scan_licenses(docs: DataFrame, spans: bool = False) -> DataFrame:
    """Every row of `docs` with the columns of SCHEMA: the number of words, the exact
    occurrences of PHRASES and their labels, all labels found, and a score, the share
    of letters that the best match has right (0 without a match).

    With `spans`, also notices: the label, first word, number of words and edits of
    each notice found. NULL and empty texts have no words and no labels; columns of
    `docs` that are named like a result are replaced.
    """
    schema = SCHEMA + ", notices array<struct<label: string, first_word: long, words: long, edits: long>>" * spans
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    kept = docs.drop(*names, "notices")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema)
    types = {"base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = [notice(*n) for n in NOTICES.items()]
        for batch in batches:
            for block in blocks(batch.column("text")):
                own = batch.slice(block.first, block.last - block.first)
                columns, found = scan_block(block, notices)
                arrays = [pa.array(columns[n], types.get(n, pa.int64())) for n in names]
                if spans:
                    each = [[] for _ in range(own.num_rows)]
                    for d, label, first, words, edits in found:
                        each[d].append({"label": label, "first_word": first, "words": words, "edits": edits})
                    kind = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("words", pa.int64()), ("edits", pa.int64())]))
                    arrays.append(pa.array(each, kind))
                yield pa.RecordBatch.from_arrays([*own.columns, *arrays], [*own.schema.names, *names, *["notices"] * spans])

    return kept.mapInArrow(scan, fields + schema)
