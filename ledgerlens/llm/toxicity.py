"""Toxic texts, also where their words are disguised.

A disguised word is read as a noisy copy of the intended one: letters were replaced by
look-alikes, repeated, or set apart. Every reading of its characters is a path through a
lattice, and the Viterbi algorithm finds the most probable one under a character
language model of the corpus. The restored text is then scored by words and word
beginnings that labelled texts have shown to be toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.language import letter_words
from ledgerlens.llm.text_blocks import LOWER, Block, SpanHashes, blocks, texts_of, word_spans
from ledgerlens.operators.joins import bounded_side
from ledgerlens.sources.storage import discard, materialize

#: Characters that stand for letters, and the letters.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou",
}
#: Log probabilities of what a disguise does to a letter; writing it as it is costs nothing.
REPLACED, DOUBLED, REPEATED, SET_APART, LEFT_OUT = -1.5, -5.0, -0.5, -0.5, -7.0
#: The first of characters that are no letters after all, and each further one.
KEPT, KEPT_TOO = -9.0, -0.5
#: A blank in a row of single letters that does part two words.
PARTED = -2.5

# The language model knows a to z, the edge of a word, and every other letter as one.
_EDGE, _REST, _SIGNS = 0, 27, 28
_EDGES = ".,;:?!\"')("
#: Restored words kept per worker.
MOST_RESTORED = 200_000

_of = lambda chars: np.isin(np.arange(256), list(chars.encode()))
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_BEFORE = _of("".join(LOOKALIKES))
_AFTER = _BEFORE & ~_of("!|")  # after a letter these are mostly punctuation
_MARK = _of(".-_~'")
_TAIL = _of(_EDGES)
#: Longer runs without white space are no disguised words.
LONGEST_WORD = 100

#: Learning reads about so many labelled documents at most, chosen by a hash of their ids.
MOST_LABELLED = 150_000
#: A text's signs are its words and their beginnings of these lengths, standing in it once, twice and three times.
BEGINNINGS = (4, 6)
TIMES = 3
#: Standard errors below the measured share of toxic texts at which a sign is trusted.
CAUTION = 3.0
#: The least chance with which a sign counts.
TRUSTED = 0.5
#: Steps of the cut between toxic texts and others.
CUTS = 1000


def disguised_spans(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of what may be disguised words: words in which a look-alike stands beside a
    letter, a letter three times in a row, or marks between letters; and rows of three or more
    single characters. Three equal symbols in a row are decoration."""
    starts, ends = word_spans(block)
    data = np.concatenate([block.data, np.zeros(4, np.uint8)])
    letter, mark, lower = _LETTER[data], _MARK[data], LOWER[data]
    same = np.append(lower[1:] == lower[:-1], False)

    def holds(found: np.ndarray, width: int) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(found)])
        return upto[np.maximum(ends - width + 1, starts)] > upto[starts]

    replaced = (letter[:-4] & _AFTER[data[1:-3]] & ~(same[1:-3] & same[2:-2])) | (_BEFORE[data[:-4]] & letter[1:-3])
    apart = letter[:-4] & mark[1:-3] & letter[2:-2] & mark[3:-1] & letter[4:]
    word = holds(replaced, 2) | holds(letter[:-4] & same[:-4] & same[1:-3], 3) | holds(apart, 5)
    length = ends - starts
    word &= (length > 1) & (length <= LONGEST_WORD)

    # A row: each of its characters is followed by one blank, and the last may have a sentence's end after it.
    single, document = length == 1, block.documents_of(starts)
    last = single | ((length == 2) & _TAIL[data[starts + 1]])
    joined = np.zeros(len(starts) + 1, bool)
    joined[1:-1] = single[:-1] & last[1:] & (starts[1:] - ends[:-1] == 1) & np.isin(data[ends[:-1]], [9, 32]) & (document[1:] == document[:-1])
    first, end = np.flatnonzero(~joined[:-1] & joined[1:]), np.flatnonzero(joined[:-1] & ~joined[1:])
    letters = np.concatenate([[0], np.cumsum(letter)])
    row = (end - first >= 2) & (letters[ends[end]] - letters[starts[first]] >= 2)
    first, end = first[row], end[row]
    begin = np.concatenate([starts[word], starts[first]])
    order = np.argsort(begin)
    return begin[order], np.concatenate([ends[word], ends[end]])[order]


def _sign(letters: np.ndarray) -> np.ndarray:
    """Code points of lower-case letters as signs of the language model."""
    return np.where((letters >= 97) & (letters <= 122), letters.astype(np.int64) - 96, _REST)


def letter_triples(docs: DataFrame) -> DataFrame:
    """How often three signs follow each other in the words of all texts: triple, times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SIGNS**3, np.int64)
        for batch in batches:
            for block in blocks(batch.column("text")):
                _, points, starts, ends, _ = letter_words(block)
                signs = np.full(len(points) + len(starts) * 2 + 2, _EDGE)
                length = ends - starts
                place = np.repeat(np.cumsum(length + 2) - length, length)
                inside = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                signs[place + inside] = _sign(points[np.repeat(starts, length) + inside])
                signs = signs[: int((length + 2).sum()) + 2]
                total += np.bincount((signs[:-2] * _SIGNS + signs[1:-1]) * _SIGNS + signs[2:], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"triple": some, "times": total[some]})

    return docs.select("text").mapInArrow(count, "triple long, times long").groupBy("triple").agg(F.sum("times").alias("times"))


@dataclass
class Restorer:
    """chance: log probability of a sign after two others."""

    chance: list[list[list[float]]]
    _known: dict[str, str] = field(default_factory=dict)

    @classmethod
    def fit(cls, docs: DataFrame) -> Restorer:
        """Learn from the words of all texts. What reaches the driver are counts of at most 28 ** 3 triples."""
        counts = letter_triples(docs).toPandas()
        times = np.zeros(_SIGNS**3)
        times[counts["triple"]] = counts["times"]
        times = times.reshape(_SIGNS, _SIGNS, _SIGNS)
        # Pairs and single signs fill in for triples that are rare.
        single = (times.sum(axis=(0, 1)) + 1) / (times.sum() + _SIGNS)
        pair = times.sum(axis=0)
        pair = (pair + 5 * single) / (pair.sum(axis=1, keepdims=True) + 5)
        return cls(np.log((times + 5 * pair) / (times.sum(axis=2, keepdims=True) + 5)).tolist())

    def restore(self, text: str) -> str:
        """The text with its disguised words as they were meant, in lower case; all else stays as it is."""
        return restored_texts(next(blocks(pa.array([text]))), self)[0]

    def word(self, written: str) -> str:
        """The most probable reading of a disguised word, or of a row of single letters."""
        whole = written.rstrip(_EDGES)
        start = len(whole) - len(whole.lstrip(_EDGES))
        inner = whole[start:].lower()
        if (known := self._known.get(inner)) is None:
            if len(self._known) >= MOST_RESTORED:
                self._known.clear()
            known = self._known[inner] = self._decode(inner)
        return written[:start] + known + written[len(whole) :]

    def _decode(self, word: str) -> str:
        # state: the last two signs and the last character, with the best log probability so far and the reading, last letter first.
        states = {(_EDGE, _EDGE, ""): (0.0, ())}
        for at, c in enumerate(word):
            letter = c.isalpha()
            repeated = REPEATED if c * 3 in word[max(0, at - 2) : at + 3] else DOUBLED
            readings = [(x, _REST if letter and not "a" <= x <= "z" else ord(x) - 96, 0.0 if letter else REPLACED) for x in ((c,) if letter else LOOKALIKES.get(c, ""))]
            moves = []
            for (a, b, last), (score, reading) in states.items():
                moves += [((b, sign, c), score + cost + self.chance[a][b][sign], (x, reading)) for x, sign, cost in readings]
                if last == c and word[at - 1] == c:
                    moves.append(((a, b, c), score + repeated, reading))
                if not c.isalnum():
                    moves.append(((a, b, last), score + (LEFT_OUT if c in LOOKALIKES else SET_APART), reading))
                if not letter:
                    # Or it is no part of a word: one ends before it, and another may follow.
                    keep = PARTED if c in " \t" else KEPT_TOO if b == _EDGE and last else KEPT
                    moves.append(((_EDGE, _EDGE, c), score + self._end(a, b) + keep, (c, reading)))
            states = {}
            for state, score, reading in moves:
                if state not in states or score > states[state][0]:
                    states[state] = score, reading
        _, reading = max(((score + self._end(a, b), reading) for (a, b, _), (score, reading) in states.items()), key=lambda x: x[0])
        letters = []
        while reading:
            letter, reading = reading
            letters.append(letter)
        return "".join(reversed(letters))

    def _end(self, a: int, b: int) -> float:
        return self.chance[a][b][_EDGE] if b != _EDGE else 0.0


def restored_texts(block: Block, restorer: Restorer) -> list[str]:
    texts = texts_of(block)
    starts, ends = disguised_spans(block)
    document = block.documents_of(starts)
    for first, last in zip(*_runs(document), strict=True):
        whole, base = block.text(i := int(document[first])), int(block.offsets[document[first]])
        pieces, done = [], 0
        for a, b in zip((starts[first:last] - base).tolist(), (ends[first:last] - base).tolist(), strict=True):
            pieces += [whole[done:a], restorer.word(whole[a:b].decode("utf-8", "replace")).encode("utf-8", "replace")]
            done = b
        texts[i] = b"".join([*pieces, whole[done:]]).decode("utf-8", "replace")
    return texts


def _runs(values: np.ndarray) -> tuple[list[int], list[int]]:
    """Where each run of equal values begins and ends."""
    cuts = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return ([0, *cuts], [*cuts, len(values)]) if len(values) else ([], [])


def sign_counts(block: Block, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The signs of each text of a block of restored texts: the document, a hash of the
    word or beginning, and how often it stands there, 1 to TIMES; a row for each number up to that."""
    _, points, starts, ends, document = letter_words(block)
    hashes, parts = SpanHashes(points), []
    for n in (*BEGINNINGS, None):
        some = slice(None) if n is None else ends - starts >= n
        keys = (hashes.of(starts, ends) ^ np.uint64(1)) if n is None else hashes.of(starts[some], starts[some] + n)
        keys, own = keys.view(np.int64), document[some]
        if among is not None:
            known = np.zeros(len(keys), bool) if not len(among) else among[np.minimum(np.searchsorted(among, keys), len(among) - 1)] == keys
            keys, own = keys[known], own[known]
        parts.append((own, keys))
    document, keys = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((keys, document))
    document, keys = document[order], keys[order]
    begin = np.flatnonzero(np.concatenate([[True], (document[1:] != document[:-1]) | (keys[1:] != keys[:-1])])[: len(keys)])
    nth = np.arange(len(keys)) - np.repeat(begin, np.diff(np.append(begin, len(keys))))
    some = nth < TIMES
    return document[some], keys[some], nth[some] + 1


def lower_bound(hits: pd.Series, n: pd.Series) -> pd.Series:
    """The lower end of Wilson's interval for a share of `hits` in `n`, at CAUTION standard errors."""
    z2 = CAUTION**2
    share = hits / n
    return (share + z2 / (2 * n) - CAUTION * np.sqrt((share * (1 - share) + z2 / (4 * n)) / n)) / (1 + z2 / n)


def _learned_texts(labelled: DataFrame, restorer: Restorer) -> DataFrame:
    """Restored texts with their labels, one for each group of copies and most near copies:
    of texts whose least hash of five words in a row is the same, one is kept."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                texts = restored_texts(block, restorer)
                key = np.zeros(len(texts), np.uint64)
                for whole in blocks(pa.array(texts, pa.large_string()), 1 << 62):
                    _, points, starts, ends, document = letter_words(whole)
                    last = np.minimum(np.arange(len(starts)) + 4, np.searchsorted(document, document, side="right") - 1)
                    key[:] = np.iinfo(np.uint64).max
                    np.minimum.at(key, document, SpanHashes(points).of(starts, ends[last]))
                yield pa.RecordBatch.from_pydict({
                    "toxic": batch.column("toxic").slice(block.first, len(texts)), "text": pa.array(texts, pa.string()), "key": key.view(np.int64)})

    rows = labelled.select(F.col("toxic").cast("int"), "text").mapInArrow(restore, "toxic int, text string, key long")
    return rows.groupBy("key").agg(F.min(F.struct(F.xxhash64("text"), "text", "toxic")).alias("one")).select("one.text", "one.toxic")


def _count_signs(texts: DataFrame, among: np.ndarray | None = None) -> DataFrame:
    """In how many of the texts each sign stands: key, times, docs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                _, keys, times = sign_counts(block, among)
                yield pa.RecordBatch.from_pydict({"key": keys, "times": times})

    signs = texts.select("text").mapInArrow(count, "key long, times long")
    return signs.groupBy("key", "times").agg(F.count(F.lit(1)).alias("docs"))


@dataclass
class ToxicityModel:
    """keys: hashes of words and beginnings that are signs, ascending. chance: how likely a text
    that holds one 1 to TIMES times is toxic, 0 where that is no sign. rest: the chance without any sign.
    cut: the chance that tells toxic texts from others best; their scores begin at 0.5."""

    restorer: Restorer
    keys: np.ndarray
    chance: np.ndarray
    rest: float
    cut: float = 0.5

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> ToxicityModel:
        """Learn letters from all texts of `docs`, and signs from those that `labels` (doc_id, toxic) marks with 0 or 1.

        Where `labels` has more than `most` such rows, a share of them is used, so that
        signs are learned from a bounded number of texts."""
        restorer = Restorer.fit(docs)
        known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        share = min(1.0, most / max(known.count(), 1))
        if share < 1:
            known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
        known = bounded_side(known)
        texts = materialize(_learned_texts(docs.select("doc_id", "text").join(known, "doc_id"), restorer), "learned-texts")
        toxic, clean = texts.where("toxic = 1"), texts.where("toxic = 0")
        # A sign of k toxic texts and no other is trusted from some k on; rarer ones need no second look.
        least = int(CAUTION**2) + 1
        found = _count_signs(toxic).where(F.col("docs") >= least).toPandas()
        others = _count_signs(clean, np.unique(found["key"].to_numpy(np.int64))).toPandas()
        both = found.merge(others, "left", ["key", "times"], suffixes=("", "_clean")).fillna(0)
        both["chance"] = lower_bound(both["docs"], both["docs"] + both["docs_clean"])
        both = both[both["chance"] > TRUSTED]
        keys = np.unique(both["key"].to_numpy(np.int64))
        chance = np.zeros((len(keys), TIMES))
        chance[np.searchsorted(keys, both["key"]), both["times"] - 1] = both["chance"]
        a, b = toxic.count(), clean.count()
        model = cls(restorer, keys, chance, min(0.25, (a + 1) / (a + b + 10) / 2))
        model.cut = model._best_cut(texts)
        discard(texts)
        return model

    def _best_cut(self, texts: DataFrame) -> float:
        """The cut, 0.5 at least, with the fewest wrong texts; of equally good ones the middle."""

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch.column("text")):
                    steps = (self.scores(texts_of(block)) * CUTS).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic").slice(block.first, len(steps)), "step": steps})

        found = texts.mapInArrow(place, "toxic int, step long").groupBy("toxic", "step").count().toPandas()
        per = [np.bincount(own["step"], own["count"], CUTS + 1) for own in (found[found["toxic"] == t] for t in (0, 1))]
        missed = np.concatenate([[0], np.cumsum(per[1])])[CUTS // 2 : CUTS]
        wrong = missed + per[0].sum() - np.concatenate([[0], np.cumsum(per[0])])[CUTS // 2 : CUTS]
        return float(CUTS // 2 + np.median(np.flatnonzero(wrong == wrong.min()))) / CUTS

    def scores(self, texts: list[str]) -> np.ndarray:
        """The chance that each restored text is toxic, its signs taken as independent."""
        out = np.full(len(texts), np.log1p(-self.rest))
        for block in blocks(pa.array(texts, pa.large_string()), 1 << 62):
            document, keys, times = sign_counts(block, self.keys)
            if len(keys):
                out += np.bincount(document, np.log1p(-self.chance[np.searchsorted(self.keys, keys), times - 1]), minlength=len(texts))
        chance = -np.expm1(out)
        return np.where(chance < self.cut, chance / self.cut / 2, 0.5 + (chance - self.cut) / (1 - self.cut) / 2)


def score_texts(docs: DataFrame, model: ToxicityModel, texts: bool = False) -> DataFrame:
    """Every row of `docs` with score, the chance that its text is toxic, and predicted, 1
    from 0.5 on. With `texts`, also restored: the text with its disguised words as they were meant.

    A NULL text counts as an empty one; texts without any sign share the score of such
    texts. Columns of `docs` of these names are replaced."""
    kept = docs.drop("score", "predicted", "restored")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # signs from a bounded number of texts

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                restored = restored_texts(block, shared.value.restorer)
                scores = shared.value.scores(restored)
                own = batch.slice(block.first, len(restored))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), *[pa.array(restored, pa.string())] * texts],
                    [*own.schema.names, "score", "predicted", *["restored"] * texts])

    return kept.mapInArrow(score, fields + "score double, predicted int" + ", restored string" * texts)
