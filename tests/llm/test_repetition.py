"""Repetition measures against a plain count of words, lines and passages."""

import random
import re
from collections import Counter

from ledgerlens.llm import repetition
from tests.llm import samples


def plain(text):
    text = text or ""
    words = samples.words(text)
    n, size = len(words), repetition.WINDOW
    windows = Counter(tuple(words[i : i + size]) for i in range(n - size + 1))
    inside = [False] * n
    for i in range(n - size + 1):
        if windows[tuple(words[i : i + size])] > 1:
            inside[i : i + size] = [True] * size
    lines = [x for x in text.split("\n") if samples.words(x)]
    longest = 0
    while n - longest > 1 and max(Counter(tuple(words[i : i + longest + 1]) for i in range(n - longest)).values()) > 1:
        longest += 1
    longest = longest if longest >= size else 0
    failed = n < 20 or 100 * sum(inside) > 30 * n
    covered = sum(inside) / max(n, 1)
    return {
        "n_words": n, "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": sum(inside), "base_failed": failed,
        "kept": not failed and covered <= repetition.MOST_COVERED and longest <= repetition.LONGEST_REPEAT,
        "covered": covered, "longest_repeat": longest}


def compare(docs, key):
    for r in repetition.repetition_rules(docs).collect():
        assert {k: r[k] for k in plain("")} == plain(r.text), r[key]


def test_made_up_texts(spark):
    pick = random.Random(5)
    rows = []
    for i in range(150):
        own = samples.sentence(i, pick.randrange(5, 300), pick.choice([3, 50, 5000])).split(" ")
        for _ in range(pick.randrange(3)):
            a = pick.randrange(len(own))
            own += own[a : a + pick.randrange(130)]
        rows.append((i, "".join(w + pick.choice("    \n\t #") for w in own)))
    compare(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "doc_id")


def test_documents(spark, small_dir):
    compare(spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id")


def test_odd_rows(spark):
    rows = [r for r in samples.ODD if r[0] != 11]  # its longest repeat takes long to find in the plain way
    docs = samples.table(spark, rows, kept="1", n_words="'x'", other="2")
    compare(docs, "doc_id")
    got = repetition.repetition_rules(docs)
    assert got.count() == len(rows) and "other" in got.columns and len(set(got.columns)) == len(got.columns)
    assert repetition.repetition_rules(docs.limit(0)).count() == 0


def test_filter_keeps_what_the_rules_keep(spark):
    docs = samples.table(spark, kept="'old'")
    kept = repetition.drop_repetitive(docs)
    assert kept.columns == docs.columns
    want = repetition.repetition_rules(docs).where("kept").select("doc_id", "text")
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(map(str, want.collect()))
