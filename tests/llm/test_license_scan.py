"""License notices: exact phrases against a plain search, misspelled ones by what was planted."""

import re

import pytest

from ledgerlens.llm import license_scan
from tests.llm import samples


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = []
    for phrase, label in license_scan.PHRASES.items():
        want = phrase.split(" ")
        places += [(i, label) for i in range(len(words)) if words[i : i + len(want)] == want]
    starts = [p for p, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def compare(docs):
    rows = license_scan.scan_licenses(docs).collect()
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(r.text), r.text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    return rows


# Made up for the test: notices with changed letters, joined to other words, cut off and repeated.
TEXTS = {
    "Licensed under the MIT License.": "mit",
    "licensed under the MIT Lisense": "mit",
    "under the mit license under the mit license": "mit",
    "xunder the mit license": None,
    "under the mit": "",
    "Licensed under the Apache License, Version 2.0. CC-BY-NC!": "apache-2,cc-by-nc",
    "Apache Licence Version 2": "apache-2",
    "Apache License Version 3": "",
    "GNU General Public Licence, version 3": "gpl-3",
    "Permission is hereby granted, fre of charge, to any person obtaning a copy": "mit",
    "éunder the mit license": None,
    "cc by nc": "cc-by-nc",
    "cc by ncé": "",
    "": "",
}


def test_notices_with_and_without_edits(spark):
    rows = [(i, "some words before. " * (i % 3) + t + " and some after" * (i % 2), None, None, None) for i, t in enumerate(TEXTS)]
    got = {r.doc_id: r.labels for r in compare(samples.table(spark, rows, labels="1", score="'x'", notices="2"))}
    for i, (text, want) in enumerate(TEXTS.items()):
        if want is not None:
            assert got[i] == want, text


def test_spans_name_the_words_found(spark):
    docs = samples.table(spark, [(1, "one two: Gnu General Public License version 3, three", None, None, None)])
    [found] = license_scan.scan_licenses(docs, spans=True).first().notices
    assert (found.label, found.first_word, found.words, found.edits) == ("gpl-3", 2, 6, 0)


def test_labels_do_not_depend_on_neighbours(spark):
    cut = "u general public license version 3 of it"  # its first letters are missing, also where no text stands before it
    rows = [(i, cut, None, None, None) for i in range(3)]
    assert {r.labels for r in compare(samples.table(spark, rows).coalesce(1))} == {"gpl-3"}


@pytest.mark.parametrize("name", ["small_dir", "mid_dir"])
def test_documents(spark, name, request):
    compare(spark.read.parquet(f"{request.getfixturevalue(name)}/documents.parquet").select("doc_id", "text"))


def test_odd_rows(spark):
    assert len(compare(samples.table(spark, text2="1"))) == len(samples.ODD)
    assert license_scan.scan_licenses(samples.table(spark).limit(0)).count() == 0
