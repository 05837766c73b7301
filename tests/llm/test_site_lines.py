"""Removing the lines that a site repeats."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerlens.llm import site_lines
from tests.llm import samples


def common(holding, pages, most, doubt=1.0):
    share = holding / pages
    centre, spread = share + doubt**2 / (2 * pages), doubt * math.sqrt(share * (1 - share) / pages + doubt**2 / (4 * pages**2))
    return holding > 1 and (centre - spread) / (1 + doubt**2 / pages) > most


def plain(rows, most):
    pages, holding = Counter(), defaultdict(int)
    for _, host, text in rows:
        pages[host] += 1
        for line in {x.strip(" \t\n\x0b\f\r") for x in (text or "").split("\n")} - {""}:
            holding[host, line] += 1
    bad = {k for k, n in holding.items() if common(n, pages[k[0]], most)}
    return sorted(
        (key, host, None if text is None else "\n".join(x for x in text.split("\n") if (host, x.strip(" \t\n\x0b\f\r")) not in bad))
        for key, host, text in rows)


def test_lines_go_where_their_own_site_repeats_them(spark):
    rows = []
    for i in range(40):
        host = "big" if i < 30 else "small"
        lines = [f"own line {i}", "menu" if host == "big" else f"text {i}", "", "\t", f" rare {i // 4} "]
        rows.append((i, host, "\n".join(lines)))
    rows += [(100, "small", "menu\nmenu\nnext"), (101, "big", None), (102, "big", ""), (103, "big", " menu \r\nkept"), (104, "other", "menu")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4).withColumn("n_dropped", F.lit("old"))
    got = site_lines.drop_boilerplate(docs, most=0.2)
    assert sorted((r.doc_id, r.source, r.text) for r in got.collect()) == plain(rows, 0.2)
    dropped = {r.doc_id: r.n_dropped for r in got.collect()}
    assert dropped[0] == 1 and dropped[100] == 0 and dropped[101] == 0 and dropped[103] == 1


def test_copied_articles_stay(spark):
    """A third of a source are copies and near copies of one made-up article; all its pages have a menu."""
    article = [samples.sentence(i, 12) for i in range(10)]
    rows = []
    for i in range(90):
        own = [samples.sentence(100 + 10 * i + k, 12) for k in range(10)]
        if i % 3 == 0:
            own = article if i % 2 else [*article[:4], own[0], *article[5:]]
        rows.append((i, "site", "\n".join(["menu", *own])))
    rows.append((90, "site", "menu"))
    got = site_lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4))
    assert {r.doc_id: r.text for r in got.collect()} == {i: text[5:] for i, _, text in rows}


def cleaned(spark, texts):
    docs = spark.createDataFrame([(i, "site", t) for i, t in enumerate(texts)], "doc_id long, source string, text string").repartition(4)
    return [r.text for r in site_lines.drop_boilerplate(docs).orderBy("doc_id").collect()]


def test_menus_of_pages_with_little_else_go(spark):
    menu = "\n".join(f"entry {k}" for k in range(10))
    assert cleaned(spark, [f"{menu}\nnote {i}" for i in range(50)]) == [f"note {i}" for i in range(50)]


def test_small_sites_are_judged_too(spark):
    assert cleaned(spark, ["Home\none", "Home\ntwo"]) == ["one", "two"]
    assert cleaned(spark, ["Home\none"]) == ["Home\none"]


def test_lines_that_one_page_repeats_stay(spark):
    """Code closes its blocks at several depths; on other pages that line is rare."""
    code = "\n".join(" " * k + "}" for k in range(6))
    texts = [code, *[f"text {i}" for i in range(40)]]
    assert cleaned(spark, texts) == texts


def test_odd_rows_keep_their_number_and_columns(spark):
    docs = samples.table(spark, line="1", host="'x'", pages="2", key="3", repeated="4")
    got = site_lines.drop_boilerplate(docs)
    assert got.count() == docs.count()
    assert got.columns == [*docs.columns, "n_dropped"]
    assert site_lines.drop_boilerplate(docs.limit(0)).count() == 0


def test_text_and_host_of_a_page(spark):
    html = ("<html><head><title>Title</title><style>p{}</style></head><body><nav><ul><li><a href='/x'>Home</a></li></ul></nav>"
            "<!-- no --><p>One &amp; <b>two</b><br>three</p><script>var t='</p>';</script></body></html>")
    row = spark.createDataFrame([(html, "HTTPS://user@Example.org:80/a?b")], "html string, url string").select(
        site_lines.page_text(F.col("html")), site_lines.page_host(F.col("url"))).first()
    assert row[0].split("\n") == ["Title", "Home", "One & two", "three"]
    assert row[1] == "example.org"
