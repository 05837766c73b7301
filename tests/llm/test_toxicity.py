"""Restoring disguised words, and scores of texts that were not learned from."""

import random

import pyarrow as pa
import pytest

from ledgerlens.llm import toxicity
from ledgerlens.llm.text_blocks import blocks
from tests.llm import samples

# Harmless stand-ins for abusive words; all texts and labels here are made up for the tests.
ABUSE = ["turnip", "gooseberry", "wombat", "pickle"]
PLAIN = """the weather was fine and we walked along the river to see the old mill where people once
ground corn for bread before the war ended and everyone moved into town looking for work with little money
between them while children played under trees near a small stone bridge that still stands today""".split()
DISGUISES = [lambda w: w.replace("i", "1").replace("e", "3").replace("o", "0").replace("a", "@"), " ".join, ".".join,
             lambda w: w[:2] + w[2] * 4 + w[3:], str.upper]


def made_up_texts(n, seed):
    """Texts of which a third hold abuse, every second time in disguise."""
    dice = random.Random(seed)
    for i in range(n):
        words = dice.choices(PLAIN, k=40)
        if toxic := i % 3 == 0:
            words[dice.randrange(40)] = dice.choice(DISGUISES if i % 2 else [str])(dice.choice(ABUSE))
        yield i, " ".join(words), int(toxic)


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(list(made_up_texts(900, 1)), "doc_id long, text string, toxic int").repartition(4)
    return toxicity.ToxicityModel.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))


def test_disguised_words_are_restored(model):
    restore = model.restorer.restore
    for word in ABUSE:
        for disguise in DISGUISES[:4]:
            assert restore(f"The {disguise(word)}, near") == f"The {word}, near"
    for text in ("", "The people moved, 1945.", "a b", "12 345 6", "x" * 5000, "tree\n\nnear A-Z"):
        assert restore(text) == text


def test_decoder_finds_the_most_probable_reading(model):
    def readings(word, a=0, b=0):
        """Every reading without other characters kept, with its log probability."""
        if not word:
            yield (model.restorer.chance[a][b][0] if b else 0.0), ""
            return
        c = word[0]
        for x in [c] if c.isalpha() else toxicity.LOOKALIKES.get(c, ""):
            sign = ord(x) - 96
            for score, rest in readings(word[1:], b, sign):
                yield score + model.restorer.chance[a][b][sign] + (0.0 if c.isalpha() else toxicity.REPLACED), x + rest

    for word in ("p1ck13", "w0mb4t", "tr33s", "br1dg3", "1itt13"):
        assert model.restorer.word(word) == max(readings(word))[1]


def test_scores_of_other_texts(spark, model):
    rows = list(made_up_texts(300, 2))
    got = toxicity.score_texts(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), model, texts=True).collect()
    assert sum(r.predicted == r.toxic for r in got) >= 298
    assert all((r.score >= 0.5) == (r.predicted == 1) and 0 <= r.score <= 1 for r in got)
    assert all(any(w in r.restored.lower() for w in ABUSE) for r in got if r.toxic)


def test_what_may_be_disguised():
    found = ["a1b", "x@y", "b@", "i.d.o", "s t u", "looong!", "é3", "NnN", "s t u p,", "a$$", "5o"]
    others = ["a b", "tree", "1 2 3", "12,5", "need", "word$$$", "what!!", "f(x", "a\nb\nc", "A-Z", "x" * 101, "don't", ""]
    texts = [t for x in (*found, *others) for t in (x, f"and {x} then", "s t")]
    for limit in (1, 10**6):
        spans = []
        for block in blocks(pa.array(texts), limit):
            starts, ends = toxicity.disguised_spans(block)
            spans += [(block.first + int(d), block.data[a:b].tobytes().decode()) for a, b, d in zip(starts, ends, block.documents_of(starts), strict=True)]
        assert spans == [(i, x) for i, x in enumerate(x for x in found for _ in range(3)) if i % 3 < 2]


def test_odd_rows(spark, model):
    docs = samples.table(spark, score="'x'", predicted="'y'", key="1", toxic="0")
    got = toxicity.score_texts(docs, model)
    rows = got.collect()
    assert len(rows) == len(samples.ODD) and len(set(got.columns)) == len(got.columns)
    assert {r.predicted for r in rows} == {0} and len({r.score for r in rows if not r.text}) == 1
    assert toxicity.score_texts(docs.limit(0), model).count() == 0
    labels = spark.createDataFrame([(1, None), (1, 1), (None, 1), (2, 7), (99, 0)], "doc_id long, toxic int")
    for own in (labels, labels.limit(0)):
        untrained = toxicity.ToxicityModel.fit(docs, own)
        assert {r.predicted for r in toxicity.score_texts(docs, untrained).collect()} == {0}
    assert toxicity.ToxicityModel.fit(docs.limit(0), labels).rest < 0.5
