"""Encoding and decoding with a lexicon of frequent words.

The corpus's frequent words and their token ids are compiled into a minimal
acyclic transducer: an automaton over the words' bytes in which equal suffixes
share their states. Each transition carries the number of words that branch off
before it; their sum along a word's path is the word's place in the lexicon, and
so in the table of ids. The automaton is a few flat arrays in one file that
Spark hands to every executor, where workers map it into memory. Words outside
it are merged exactly by the vocabulary's merges.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_blocks import SpanHashes, blocks, code_points, texts_of
from ledgerlens.llm.word_tokens import Encoder, Splitter, load_tokenizer

#: A word is frequent if at least one word in so many is this one, in some block of texts.
FREQUENT = 20_000
LEXICON_WORDS = 50_000


class WordAutomaton:
    """A minimal acyclic automaton over sorted distinct words, with word numbers.

    keys: state * 256 + byte of every transition, ascending; targets: the states
    they lead to; skips: words that sort before those beyond the transition,
    counted from its state.
    """

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skips: np.ndarray, final: np.ndarray, begin: np.ndarray, ids: np.ndarray):
        self.keys, self.targets, self.skips, self.final, self.begin, self.ids = keys, targets, skips, final, begin, ids

    @classmethod
    def build(cls, words: list[bytes], ids: list[list[int]]) -> WordAutomaton:
        """words must be distinct and in ascending order, with their token ids beside them."""
        register: dict[tuple, int] = {}
        states: list[tuple[bool, tuple]] = []

        def close(node: list) -> int:
            """The number of the one state that accepts what this node accepts."""
            key = (node[0], tuple(node[1]))
            if key not in register:
                register[key] = len(states)
                states.append(key)
            return register[key]

        path: list[list] = [[False, []]]  # the open node for each byte of the last word
        last = b""
        for word in [*words, None]:
            shared = 0 if word is None else len(os.path.commonprefix([last, word]))
            while len(path) > shared + 1:
                state = close(path.pop())
                path[-1][1].append((last[len(path) - 1], state))
            if word is not None:
                path.extend([False, []] for _ in word[shared:])
                path[-1][0] = True
                last = word
        root = close(path[0])
        count = [0] * len(states)
        keys, targets, skips = [], [], []
        for state, (final, moves) in enumerate(states):  # a state's targets have smaller numbers
            count[state] = int(final)
            for byte, target in moves:
                keys.append(state * 256 + byte)
                targets.append(target)
                skips.append(count[state])
                count[state] += count[target]
        ends = np.cumsum([0, *map(len, ids)])
        flat = np.array([i for word in ids for i in word], np.int64)
        finals = np.array([*(f for f, _ in states), root], np.int64)
        return cls(np.array(keys, np.int64), np.array(targets, np.int64), np.array(skips, np.int64), finals, ends, flat)

    def save(self, path: str) -> None:
        parts = [self.keys, self.targets, self.skips, self.final, self.begin, self.ids]
        with open(path, "wb") as f:
            np.array([len(p) for p in parts], "<i8").tofile(f)
            for part in parts:
                part.astype("<i8").tofile(f)

    @classmethod
    def load(cls, path: str) -> WordAutomaton:
        """Maps a saved automaton into memory."""
        whole = np.memmap(path, "<i8", "r")
        ends = 6 + np.cumsum(whole[:6])
        return cls(*(whole[e - n : e] for e, n in zip(ends, whole[:6], strict=True)))

    def __len__(self) -> int:
        return len(self.begin) - 1

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in the lexicon, -1 for words outside it: all words take a step at a time."""
        length = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        begin = np.cumsum(length) - length
        state = np.full(len(words), self.final[-1])
        number = np.zeros(len(words), np.int64)
        going = np.arange(len(words)) if len(self.keys) else np.empty(0, np.int64)
        if not len(self.keys):
            return np.full(len(words), -1)
        step = 0
        while len(going := going[length[going] > step]):
            want = state[going] * 256 + data[begin[going] + step]
            at = np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)
            found = self.keys[at] == want
            state[going[~found]] = -1
            going, at = going[found], at[found]
            state[going] = self.targets[at]
            number[going] += self.skips[at]
            step += 1
        accepted = (state >= 0) & (self.final[np.maximum(state, 0)] == 1)
        return np.where(accepted, number, -1)

    def look_up(self, words: list[str]) -> list[list[int] | None]:
        numbers = self.numbers([w.encode("utf-8", "replace") for w in words])
        return [self.ids[self.begin[n] : self.begin[n + 1]].tolist() if n >= 0 else None for n in numbers.tolist()]


def frequent_words(docs: DataFrame, tokenizer_path: str, most: int = LEXICON_WORDS) -> list[str]:
    """The corpus's most frequent words as the tokenizer splits them, in ascending
    order of their bytes. All texts are counted; a block sends the words that make up
    at least one in FREQUENT of its own, and no word as frequent overall can miss that in every block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(tokenizer_path)
        for batch in batches:
            for block in blocks(batch.column("text")):
                joined, points, offsets = code_points(splitter.normalised(texts_of(block)))
                if not len(points):
                    continue
                begin, end = splitter.cut(points, offsets)
                codes, keys = pd.factorize(SpanHashes(points).of(begin, end))
                times = np.bincount(codes, minlength=len(keys))
                seen = np.empty(len(keys), np.int64)
                seen[codes] = np.arange(len(codes))
                often = np.flatnonzero(times * FREQUENT >= len(codes))
                at = seen[often]
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array([joined[b:e] for b, e in zip(begin[at].tolist(), end[at].tolist(), strict=True)], pa.string()),
                    "times": pa.array(times[often], pa.int64())})

    counted = docs.select("text").mapInArrow(count, "word string, times long").groupBy("word").agg(F.sum("times").alias("times"))
    rows = counted.orderBy(F.desc("times"), "word").limit(most).collect()  # at most `most` words
    return sorted((r.word for r in rows), key=lambda w: w.encode("utf-8", "replace"))


def compile_lexicon(docs: DataFrame, tokenizer_path: str, most: int = LEXICON_WORDS) -> str:
    """Compile the frequent words of `docs` and send the automaton's file to every
    executor. Returns the name under which SparkFiles finds it."""
    splitter = Splitter(tokenizer_path)
    words = frequent_words(docs, tokenizer_path, most)
    automaton = WordAutomaton.build([w.encode("utf-8", "replace") for w in words], [splitter.merged(w) for w in words])
    # Spark serves an added file from where it stands, and removes this folder when it stops.
    name = f"lexicon-{uuid.uuid4().hex[:12]}"
    path = os.path.join(SparkFiles.getRootDirectory(), name)
    automaton.save(path)
    docs.sparkSession.sparkContext.addFile(path)
    return name


def encode_and_decode(docs: DataFrame, tokenizer_path: str, most: int = LEXICON_WORDS, ids: bool = False, texts: bool = False,
                      beside: tuple[str, ...] = ()) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers) and decoded_sha256 (of the decoded text in UTF-8); with
    `ids` and `texts` also ids (array<int>) and decoded. A NULL or empty text has no ids and
    decodes to an empty text; repeated rows each give a row; of the other columns only
    those named in `beside` stay.
    """
    lexicon = compile_lexicon(docs, tokenizer_path, most)
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * ids + ", decoded string" * texts
    schema += "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in beside)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        encoder = Encoder(tokenizer_path, WordAutomaton.load(SparkFiles.get(lexicon)).look_up)
        pieces = np.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], object)
        join = tokenizer.decoder.decode if tokenizer.decoder else " ".join
        for batch in batches:
            for block in blocks(batch.column("text")):
                tokens, offsets = encoder.encode(block)
                spelled = pieces[tokens].tolist()
                each = list(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
                decoded = [join(spelled[a:b]) for a, b in each]
                own = tokens.astype("<u4")
                columns = {
                    "doc_id": batch.column("doc_id")[block.first : block.last].cast(pa.int64()),
                    "n_tokens": pa.array(np.diff(offsets), pa.int64()),
                    "ids_sha256": [hashlib.sha256(own[a:b]).hexdigest() for a, b in each],
                    "decoded_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in decoded]}
                if ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(own.view(np.int32)))
                if texts:
                    columns["decoded"] = pa.array(decoded, pa.string())
                for c in beside:
                    columns[c] = batch.column(c)[block.first : block.last]
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text", *beside).mapInArrow(run, schema)
