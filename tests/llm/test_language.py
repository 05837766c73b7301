"""Language identification: the sum over segmentations, and accuracy on texts not learned from."""

import math
import os
from fractions import Fraction as F

import numpy as np
import pytest
from pyspark.sql import functions as sql

from ledgerlens.llm import language
from ledgerlens.llm.text_blocks import SpanHashes, code_points
from tests.llm import samples

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")


def test_forward_sum_is_the_sum_over_all_segmentations():
    chance = {"▁a": [0.2, 0.1], "a": [0.1, 0.3], "b": [0.3, 0.1], "▁ab": [0.2, 0.2], "ba": [0.1, 0.2], "bab": [0.1, 0.1]}
    _, points, at = code_points([p.removeprefix("▁") for p in chance])
    keys = SpanHashes(points).of(at[:-1], at[1:]) ^ np.array([p[0] == "▁" for p in chance], np.uint64)
    order = np.argsort(keys)
    model = language.LanguageModel(["x", "y"], keys[order], np.array(list(chance.values()))[order])

    def total(word, begin, lang):
        if begin == len(word):
            return 1.0
        return sum(chance.get("▁" * (begin == 0) + word[begin:end], [0, 0])[lang] * total(word, end, lang) for end in range(begin + 1, len(word) + 1))

    words = ["a", "ab", "abab", "ababab", "aab"]
    _, points, at = code_points(words)
    got = np.exp(model.log_chances(points, at[:-1], at[1:]))
    assert got == pytest.approx(np.array([[total(w, 0, k) for k in (0, 1)] for w in words]))


def test_words_of_any_length():
    """Long words have the sum of their segmentations too, in the logarithm of whole fractions."""
    chance = {"▁a": F(1, 5), "a": F(1, 10), "ab": F(1, 7), "ba": F(1, 9), "abababababababab": F(1, 3)}
    _, points, at = code_points([p.removeprefix("▁") for p in chance])
    keys = SpanHashes(points).of(at[:-1], at[1:]) ^ np.array([p[0] == "▁" for p in chance], np.uint64)
    order = np.argsort(keys)
    model = language.LanguageModel(["x"], keys[order], np.array([[float(c)] for c in chance.values()])[order])
    for word in ("ab" * 11, "ab" * 60 + "cba", "c" * 400):
        total = [F(1)]
        for end in range(1, len(word) + 1):
            total.append(sum(chance.get("▁" * (b == 0) + word[b:end], F(language.OUTSIDE) if end - b == 1 else 0) * total[b] for b in range(max(0, end - 16), end)))
        _, points, at = code_points([word, word])
        want = math.log(total[-1].numerator) - math.log(total[-1].denominator)
        assert model.log_chances(points, at[:-1], at[1:]) == pytest.approx(np.array([[want], [want]]))


def test_accuracy_on_other_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    model = language.LanguageModel.fit(docs.where("doc_id % 2 = 0"), PATH)
    got = language.identify(docs.where("doc_id % 2 = 1 AND lang IS NOT NULL"), model)
    right, score, n = got.agg(sql.avg((sql.col("lang") == sql.col("lang_pred")).cast("int")), sql.min("score"), sql.count("*")).first()
    assert n > 400 and right > 0.97 and score > 0


def test_odd_rows(spark):
    docs = samples.table(spark, score="'x'", lang_pred="1")
    model = language.LanguageModel.fit(docs, PATH)
    assert model.languages == ["en", "pl"]  # the only German text is empty
    got = language.identify(docs, model)
    assert got.count() == docs.count() and len(set(got.columns)) == len(got.columns)
    none = {r.doc_id for r in got.where("lang_pred = 'und' AND score = 0").collect()}
    assert none == {4, 5, 6}
    assert all(0 <= r.score <= 1 for r in got.collect())
    nothing = language.LanguageModel.fit(docs.limit(0), PATH)
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0
