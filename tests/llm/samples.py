"""Small tables that the tests build, and plain statements of what words and links are."""

import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sentence(seed, n=40, vocabulary=500):
    """n made-up words that depend on the seed alone."""
    state, out = seed * 7919 + 17, []
    for _ in range(n):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(f"w{(state >> 8) % vocabulary}")
    return " ".join(out)


# Made up for the tests: NULLs in every column, empty, blank, very long, repeated and non-ASCII texts.
ODD = [
    (1, sentence(1), "en", "a", 10),
    (2, sentence(1), "en", "a", 10),
    (3, sentence(1) + " end", None, "b", None),
    (4, None, "en", "a", 0),
    (5, "", "de", None, 0),
    (6, " \t\n ", None, None, 3),
    (7, "Zażółć gęślą jaźń! 東京都 — naïve café 'tis 'll don't I'VE 12345", "pl", "b", 1),
    (8, "one", "en", "b", 3),
    (9, "one", "en", "b", 3),
    (10, "\n".join([sentence(2)] * 30), "en", "a", 1),
    (11, sentence(3, 30_000), "en", "c", 1),
    (12, "x" * 50_000, None, "c", 1),
    (8, "one", "en", "b", 3),
    (None, sentence(4), "en", "a", 1),
    (13, "emoji 👩‍👩‍👧 \u0000 and   spaces here\r\nnext", "en", "a", 1),
]


def table(spark, rows=ODD, **clashing):
    """The rows as documents in a few partitions, with extra columns of the given names."""
    out = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for name, value in clashing.items():
        out = out.selectExpr("*", f"{value} AS `{name}`")
    return out


def components(nodes, links):
    """The least node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}
