"""Quality rules on how much a text repeats itself.

Suffixes of a document's words are sorted by prefix doubling. The longest common
prefix of neighbours in that order is the longest repeat that begins at a word,
so the spans of all maximal repeated passages come from one pass over the order.
A text is rejected if these spans cover too much of it, or if one is too long.

Only passages of at least WINDOW words count. A word whose window of that length
is found once in its text begins none, so it never enters the sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.text_blocks import WORD_SPACE, Block, SpanHashes, blocks, mixed, word_spans

WINDOW = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
FEWEST_WORDS = 20
MOST_REPEATED_WINDOWS = 30  # percent of a text's words
MOST_COVERED = 0.25
LONGEST_REPEAT = 100  # words

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, covered double, longest_repeat long"
)


def window_hashes(words: np.ndarray, document: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the `size` words from each word on, the document among what is
    hashed; words too near their document's end get hashes of their own."""
    n = len(words)
    out = mixed(document.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    for k in range(min(size, n)):
        out[: n - k] = mixed(out[: n - k] * np.uint64(0x100000001B3) + words[k:])
    whole = np.zeros(n, bool)
    if n >= size:
        whole[: n - size + 1] = document[size - 1 :] == document[: n - size + 1]
    short = np.flatnonzero(~whole)
    out[short] = mixed(short.astype(np.uint64) + np.uint64(1 << 40))
    return out


def repeats(words: np.ndarray, document: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where repeated passages of at least `size` words begin, the length of the
    longest one from there, and which words lie in one. Occurrences may overlap;
    documents are apart."""
    n = len(words)
    codes, _ = pd.factorize(window_hashes(words, document, size))
    at = np.flatnonzero(np.bincount(codes)[codes] > 1) if n else np.empty(0, np.int64)
    inside = covered(at, np.full(len(at), size), n)
    if not len(at):
        return at, at, inside
    # Only words within repeated windows can be part of a repeat. They are sorted
    # as one sequence, with a word of its own after each run of them.
    place = np.flatnonzero(inside | np.append(False, inside[:-1]))
    own = inside[place]
    kept, _ = pd.factorize(np.where(own, mixed(words[place] + document[place].astype(np.uint64)), place.astype(np.uint64)))
    m = len(place)
    ranks, length = [kept], 1
    while True:  # the order by the first `length` words gives that by twice as many
        following = np.append(ranks[-1], np.full(length, -1))[length:] + 1
        _, rank = np.unique(ranks[-1] * (m + 1) + following, return_inverse=True)
        length *= 2
        if rank.max() == m - 1:
            break
        ranks.append(rank)
    suffix = np.argsort(rank)
    a, b = suffix[:-1], suffix[1:]
    common = np.zeros(m - 1, np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        x, y = a + common, b + common
        same = (x < m) & (y < m)
        same &= ranks[k][np.minimum(x, m - 1)] == ranks[k][np.minimum(y, m - 1)]
        common += same * (1 << k)
    longest = np.zeros(m, np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)
    found = np.flatnonzero(longest >= size)
    return place[found], longest[found], inside


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of n places the spans cover."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def measures(block: Block) -> dict[str, np.ndarray]:
    """The columns of SCHEMA for each document of a block."""
    data, offsets = block.data, block.offsets
    docs = block.last - block.first
    per_document = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    starts, ends = word_spans(block)
    document = block.documents_of(starts)
    hashes = SpanHashes(data)
    words = hashes.of(starts, ends)
    n_words = np.bincount(document, minlength=docs)

    breaks = np.unique(np.concatenate([np.flatnonzero(data == 0x0A), offsets[1:]]))
    line_start = np.concatenate([[0], breaks[:-1] + (data[np.minimum(breaks[:-1], len(data) - 1)] == 0x0A)]) if len(data) else breaks
    # A document may end without a line break, so its first line starts at its own offset.
    line_doc = block.documents_of(np.minimum(line_start, max(len(data) - 1, 0)))
    filled = np.searchsorted(starts, breaks) > np.searchsorted(starts, line_start)
    line = mixed(hashes.of(line_start, np.maximum(breaks, line_start)) + line_doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    known = pd.Series(line[filled]).duplicated().to_numpy()
    n_dup_lines = np.bincount(line_doc[filled][known], minlength=docs)

    at, longest, inside = repeats(words, document)
    n_repeat = np.bincount(document[inside], minlength=docs)
    share = np.bincount(document[covered(at, longest, len(words))], minlength=docs) / np.maximum(n_words, 1)
    most = np.zeros(docs, np.int64)
    np.maximum.at(most, document[at], longest)
    failed = (n_words < FEWEST_WORDS) | (100 * n_repeat > MOST_REPEATED_WINDOWS * n_words)
    return {
        "n_words": n_words, "word_chars": per_document(~WORD_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_document(SYMBOLS[data]), "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat,
        "base_failed": failed, "kept": ~failed & (share <= MOST_COVERED) & (most <= LONGEST_REPEAT),
        "covered": share, "longest_repeat": most}


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Every row of `docs` with the measures and verdicts of SCHEMA beside it.

    NULL and empty texts have no words and fail; repeated rows are judged each by
    itself. Columns of `docs` that are named like a measure are replaced by it.
    """
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    kept = docs.drop(*names)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                own = batch.slice(block.first, block.last - block.first)
                found = measures(block)
                yield pa.RecordBatch.from_arrays([*own.columns, *(pa.array(found[n]) for n in names)], [*own.schema.names, *names])

    return kept.mapInArrow(judge, f"{fields}, {SCHEMA}")


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that the rules keep, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                yield batch.slice(block.first, block.last - block.first).filter(pa.array(measures(block)["kept"]))

    return docs.mapInArrow(keep, docs.schema)
