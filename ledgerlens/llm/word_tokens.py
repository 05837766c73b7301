"""Token ids of whole texts, computed once per distinct word.

A byte-pair tokenizer first cuts a text into words and then merges each word by
itself. Here the cuts come from array operations over the code points of many
texts, every distinct word is merged once per worker, and a document's ids are
gathered from the table of known words. Which characters are letters, digits or
white space is asked of the tokenizer itself, so results equal the tokenizers
library's for every script.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd

from ledgerlens.llm.text_blocks import Block, SpanHashes, code_points, texts_of

LETTER, DIGIT, SPACE, OTHER, UNKNOWN = 0, 1, 2, 3, 9
#: Known words kept per worker, about 60 bytes each; beyond it the table starts anew.
MOST_WORDS = 2_000_000


def byte_letters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte:
    itself if it is printable Latin-1, else the next free one from 256 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(b if b in shown else next(free)) for b in range(256)]


_LETTERS = byte_letters()


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer file's tokenizer, on one thread: Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Splitter:
    """Cuts texts into the words that a tokenizer merges separately.

    keeps_space: the vocabulary writes the blank before a word as part of it and
    keeps all white space; else white space is dropped, texts are normalised
    first (composed and lower-cased) and every digit stands alone.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.keeps_space = self.tokenizer.normalizer is None
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self._classes = np.full(0x110000, UNKNOWN, np.uint8)

    def _pieces(self, text: str) -> int:
        return len(self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _class_of(self, char: str) -> int:
        if self._pieces("!" + char) == 1 and self._pieces("a" + char) == 2:
            return OTHER
        if self._pieces("a" + char) == 1 and self._pieces("!" + char) == 2:
            return LETTER
        digit = self._pieces("1" + char) == 1 if self.keeps_space else self._pieces(char) == 1
        return DIGIT if digit else SPACE

    def classes(self, points: np.ndarray) -> np.ndarray:
        found = self._classes[points]
        if (found == UNKNOWN).any():
            for p in np.unique(points[found == UNKNOWN]).tolist():
                self._classes[p] = OTHER if 0xD800 <= p < 0xE000 else self._class_of(chr(p))
            found = self._classes[points]
        return found

    def normalised(self, texts: list[str]) -> list[str]:
        """As the tokenizer normalises them. Latin letters without combining marks
        only change case, and one by one; other texts go through its normaliser."""
        if self.keeps_space:
            return texts
        plain = [t.isascii() or (max(t) < "ɐ" and "İ" not in t) for t in texts]
        return [t.lower() if p else self.tokenizer.normalizer.normalize_str(t) for t, p in zip(texts, plain, strict=True)]

    def cut(self, points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the words, in order; none crosses texts."""
        n = len(points)
        kind = self.classes(points)
        first = np.zeros(n + 1, bool)
        first[offsets] = True
        starts = np.ones(n + 1, bool)
        starts[1:n] = (kind[1:] != kind[:-1]) | first[1:n]
        if self.keeps_space:
            # White space before a word: its last character stands alone, or joins the word if it is a blank.
            after = 1 + np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~first[1:n])
            starts[after - 1] = True
            starts[after] = points[after - 1] != 0x20
        else:
            starts[:n] |= kind == DIGIT
        # An apostrophe that begins a word takes a contraction's letters with it: 's 't 'm 'd 're 've 'll.
        padded = np.append(points, [0, 0, 0])
        quote = np.flatnonzero((points == 0x27) & starts[:n])
        one, two = padded[quote + 1], padded[quote + 2]
        ends = first.copy()
        ends[n] = True
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~ends[np.minimum(quote + 1, n)]
        long = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
        long &= ~ends[np.minimum(quote + 1, n)] & ~ends[np.minimum(quote + 2, n)]
        starts[quote[short] + 1] = False
        starts[quote[short] + 2] = True
        starts[quote[long] + 1] = False
        starts[quote[long] + 3] = True
        begin = np.flatnonzero(starts[:n])
        end = np.append(begin[1:], n)
        if self.keeps_space:
            return begin, end
        word = kind[begin] != SPACE
        return begin[word], end[word]

    def merged(self, word: str) -> list[int]:
        """A word's ids by the vocabulary's merges."""
        spelled = "".join([_LETTERS[b] for b in word.encode("utf-8", "replace")])
        return [t.id for t in self.tokenizer.model.tokenize(spelled)]


class WordTable:
    """Ids of the words met so far, found by the words' hashes."""

    def __init__(self):
        self.keys = np.empty(0, np.uint64)
        self.slots = np.empty(0, np.int64)
        self.begin = np.empty(0, np.int64)
        self.length = np.empty(0, np.int64)
        self.ids = np.empty(1 << 16, np.uint32)
        self.used = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slots of the keys, -1 for new ones."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.slots[at], -1)

    def add(self, keys: np.ndarray, ids: list[list[int]]) -> None:
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for word in ids for i in word), np.uint32, int(length.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used : self.used + len(flat)] = flat
        slots = len(self.begin) + np.arange(len(keys))
        self.begin = np.append(self.begin, self.used + np.cumsum(length) - length)
        self.length = np.append(self.length, length)
        self.used += len(flat)
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.slots = np.insert(self.slots, at, slots[order])

    def gather(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in these slots, one after the other, and each word's number of ids."""
        length = self.length[slots]
        ends = np.cumsum(length)
        shift = np.repeat(self.begin[slots] - (ends - length), length)
        return self.ids[shift + np.arange(len(shift))], length


class Encoder:
    """Encodes blocks of texts with a tokenizer file.

    look_up: gives the ids of many new words at once, None for those it does not
    know; the vocabulary's merges give the rest.
    """

    def __init__(self, path: str, look_up: Callable[[list[str]], list[list[int] | None]] | None = None):
        self.splitter = Splitter(path)
        self.look_up = look_up
        self.table = WordTable()

    def _slots(self, joined: str, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        codes, keys = pd.factorize(hashes)
        if len(self.table.keys) + len(keys) > MOST_WORDS:
            self.table = WordTable()
        slots = self.table.find(keys)
        new = np.flatnonzero(slots < 0)
        if len(new):
            seen = np.empty(len(keys), np.int64)
            seen[codes[::-1]] = np.arange(len(codes))[::-1]
            words = [joined[b:e] for b, e in zip(begin[seen[new]].tolist(), end[seen[new]].tolist(), strict=True)]
            known = self.look_up(words) if self.look_up else [None] * len(words)
            merge = self.splitter.merged
            self.table.add(keys[new], [merge(w) if k is None else k for w, k in zip(words, known, strict=True)])
            slots = self.table.find(keys)
        return slots[codes]

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, one after the other, and where each text's ids begin."""
        return self.encode_texts(texts_of(block))

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        special = self.splitter.special
        if any(s in t for s in special for t in texts):
            return self._with_special(texts)
        joined, points, offsets = code_points(self.splitter.normalised(texts))
        if not len(points):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        begin, end = self.splitter.cut(points, offsets)
        slots = self._slots(joined, SpanHashes(points).of(begin, end), begin, end)
        ids, length = self.table.gather(slots)
        before = np.concatenate([[0], np.cumsum(length)])
        return ids, before[np.searchsorted(begin, offsets)]

    def _with_special(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Texts in which a special token is written out: it has an id of its own,
        and what stands around it is encoded by itself."""
        import re

        special = self.splitter.special
        cut = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        parts = [cut.split(t) for t in texts]
        plain, at = self.encode_texts([p for text in parts for p in text[::2]])
        out, offsets, k = [], [0], 0
        for text in parts:
            n = 0
            for i, part in enumerate(text):
                ids = np.array([special[part]], np.uint32) if i % 2 else plain[at[k] : at[k + 1]]
                k += 1 - i % 2
                out.append(ids)
                n += len(ids)
            offsets.append(offsets[-1] + n)
        return np.concatenate(out), np.array(offsets, np.int64)
