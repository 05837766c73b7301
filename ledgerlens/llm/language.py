"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability in a language is the sum over all ways to write the word as a
row of pieces, which the forward algorithm finds in one pass over its letters. A
text's score is the product over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_blocks import Block, SpanHashes, blocks, code_points, texts_of

UNKNOWN = "und"
#: The probability of a letter that no piece of the vocabulary holds.
OUTSIDE = 1e-7
SMOOTHING = 0.5
#: Places of words whose pieces are looked up at once.
LOOKUPS = 200_000
#: Words kept per worker with their scores.
MOST_WORDS = 2_000_000


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=1)
def _vocabulary(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def letter_words(block: Block) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased texts as one string and its code points, starts and ends of
    the runs of letters, and which document each is in."""
    joined, points, offsets = code_points([t.lower() for t in texts_of(block)])
    letter = np.zeros(len(points) + 2, bool)
    letter[1:-1] = _is_letter()[points]
    cut = np.zeros(len(points) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(letter[1:] & (~letter[:-1] | cut))
    ends = np.flatnonzero(letter[:-1] & (~letter[1:] | cut))
    return joined, points, starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def piece_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """How often each piece of the vocabulary occurs in the texts of each language:
    lang, piece, times. Rows whose text or lang is NULL are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _vocabulary(vocabulary)
        for batch in batches:
            langs, names = pd.factorize(batch.column("lang").to_pandas())
            for block in blocks(batch.column("text")):
                joined, points, starts, ends, document = letter_words(block)
                if not len(starts):
                    continue
                codes, words = pd.factorize(SpanHashes(points).of(starts, ends))
                seen = np.empty(len(words), np.int64)
                seen[codes] = np.arange(len(codes))
                pieces = processor.encode([joined[a:b] for a, b in zip(starts[seen].tolist(), ends[seen].tolist(), strict=True)])
                length = np.fromiter(map(len, pieces), np.int64, len(pieces))
                flat = np.fromiter((p for word in pieces for p in word), np.int64, int(length.sum()))
                for lang in np.unique(langs[block.first : block.last]).tolist():
                    times = np.bincount(codes[langs[block.first + document] == lang], minlength=len(words))
                    total = np.bincount(flat, np.repeat(times, length)).astype(np.int64)
                    some = np.flatnonzero(total)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([names[lang]] * len(some), pa.string()),
                        "piece": pa.array(some, pa.int32()), "times": pa.array(total[some])})

    known = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    return known.mapInArrow(count, "lang string, piece int, times long").groupBy("lang", "piece").agg(F.sum("times").alias("times"))


@dataclass
class LanguageModel:
    """keys: hashes of the vocabulary's pieces of letters, ascending; word starts
    are apart. chance: each piece's probability in each language. longest: letters of the longest piece."""

    languages: list[str]
    keys: np.ndarray
    chance: np.ndarray
    longest: int = 16

    @classmethod
    def fit(cls, docs: DataFrame, vocabulary: str) -> LanguageModel:
        """Learn from every row of `docs` that has a text and a lang. What reaches the
        driver is one count for each language and piece."""
        counts = piece_counts(docs, vocabulary).toPandas()
        processor = _vocabulary(vocabulary)
        languages = sorted(counts["lang"].unique())
        times = np.zeros((processor.get_piece_size(), len(languages)))
        times[counts["piece"], np.searchsorted(languages, counts["lang"])] = counts["times"]
        pieces = [processor.id_to_piece(i) for i in range(len(times))]
        usable = [i for i, p in enumerate(pieces) if (w := p.removeprefix("▁")) and w.isalpha() and w == w.lower()]
        _, points, offsets = code_points([pieces[i].removeprefix("▁") for i in usable])
        begins = np.array([pieces[i][0] == "▁" for i in usable], np.uint64)
        keys = SpanHashes(points).of(offsets[:-1], offsets[1:]) ^ begins
        chance = times[usable] + SMOOTHING
        chance /= chance.sum(axis=0)
        order = np.argsort(keys)
        return cls(languages, keys[order], chance[order], int(np.diff(offsets).max()))

    def log_chances(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The log probability of each word in each language, over all its segmentations."""
        out = np.empty((len(starts), len(self.languages)))
        lengths = ends - starts
        hashes = SpanHashes(points)
        chance = np.vstack([self.chance, np.zeros((1, len(self.languages)))])  # the last row is for what is no piece
        for n in np.unique(lengths).tolist():
            of_length = np.flatnonzero(lengths == n)
            for part in np.array_split(of_length, -(-len(of_length) // 20_000)):
                out[part] = self._forward(hashes, starts[part], n, chance)
        return out

    def _forward(self, hashes: SpanHashes, starts: np.ndarray, n: int, chance: np.ndarray) -> np.ndarray:
        """The same for words of n letters. Only the sums that the longest piece reaches back to
        are kept, and they are scaled up on the way, so words may have any length."""
        kept = np.zeros((self.longest, len(starts), chance.shape[1]))
        kept[0], scale = 1, np.zeros((len(starts), chance.shape[1]))
        step = max(1, LOOKUPS // len(starts))
        for low in range(0, n, step):
            high = min(low + step, n)
            # pieces[k - 1, e - low - 1]: the piece of k letters that ends e letters into each word.
            pieces = np.full((min(self.longest, high), high - low, len(starts)), len(self.keys), np.int32)
            for k in range(1, len(pieces) + 1):
                end = np.arange(max(low + 1, k), high + 1)[:, None]
                want = hashes.of(starts + end - k, starts + end) ^ (end == k).astype(np.uint64)
                row = np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)
                pieces[k - 1, end[0, 0] - low - 1 :] = np.where(self.keys[row] == want, row, len(self.keys))
            for end in range(low + 1, high + 1):
                back = min(self.longest, end)
                own = pieces[:back, end - low - 1]
                total = np.einsum("kwl,kwl->wl", chance[own], kept[(end - 1 - np.arange(back)) % self.longest])
                single = own[0] == len(self.keys)
                total[single] += kept[(end - 1) % self.longest][single] * OUTSIDE
                kept[end % self.longest] = total
                if end % 24 == 0:
                    kept /= total
                    scale += np.log(total)
        return np.log(kept[n % self.longest]) + scale


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row of `docs` with lang_pred and score, the probability of that language
    among those learned. `und` with score 0 if the text is NULL or has no letters, or
    if nothing was learned. Columns of `docs` of these names are replaced."""
    kept = docs.drop("lang_pred", "score")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x pieces of the vocabulary

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        keys, chances = np.empty(0, np.uint64), np.empty((0, len(model.languages)))
        for batch in batches:
            for block in blocks(batch.column("text")):
                _, points, starts, ends, document = letter_words(block)
                docs = block.last - block.first
                best, score = np.full(docs, len(model.languages)), np.zeros(docs)
                if len(starts) and model.languages:
                    hashes = SpanHashes(points).of(starts, ends)
                    codes, words = pd.factorize(hashes)
                    seen = np.empty(len(words), np.int64)
                    seen[codes] = np.arange(len(codes))
                    if len(keys) > MOST_WORDS:
                        keys, chances = keys[:0], chances[:0]
                    new = np.flatnonzero(~np.isin(words, keys, assume_unique=True))
                    new = new[np.argsort(words[new])]
                    at = np.searchsorted(keys, words[new])
                    chances = np.insert(chances, at, model.log_chances(points, starts[seen[new]], ends[seen[new]]), axis=0)
                    keys = np.insert(keys, at, words[new])
                    each = chances[np.searchsorted(keys, words)]
                    total = np.stack([np.bincount(document, each[codes, k], minlength=docs) for k in range(len(model.languages))], axis=1)
                    some = np.bincount(document, minlength=docs) > 0
                    share = np.exp(total - total.max(axis=1, keepdims=True))
                    share /= share.sum(axis=1, keepdims=True)
                    best = np.where(some, share.argmax(axis=1), len(model.languages))
                    score = np.where(some, share.max(axis=1), 0.0)
                own = batch.slice(block.first, docs)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(names[best], pa.string()), pa.array(score)], [*own.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(predict, fields + "lang_pred string, score double")
