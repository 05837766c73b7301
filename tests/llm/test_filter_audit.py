"""The filter audit against a loop over all orders and documents."""

import re
from itertools import permutations

import numpy as np
import pyarrow as pa

from ledgerlens.llm import filter_audit
from ledgerlens.llm.text_blocks import blocks
from tests.llm import samples


def plain_counts(text):
    found = samples.words(text)
    return len(found), len(set(found)), len(re.findall("[A-Z]", text or "")), len(text or ""), len(re.findall(r"[#$%&*|]", text or ""))


def plain_audit(rows, labels):
    """rows: doc_id, text, source; labels: doc_id to (quality, toxic)."""
    failed = []
    for i, text, source in rows:
        n, distinct, capitals, points, symbols = plain_counts(text)
        copy = any((other or "") == (text or "") and j < i for j, other, _ in rows)
        fails = {f for f, x in zip("ABCDE", (n < 50, 100 * distinct < 65 * n, 100 * capitals > 5 * points, symbols > 0, copy), strict=True) if x}
        failed.append((source or "", fails, *labels.get(i, (None, None))))
    out = {}
    for part in {f[0] for f in failed}:
        own = [f[1:] for f in failed if f[0] == part]
        whole = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                removed = [f for f in left if name in f[0]]
                left = [f for f in left if name not in f[0]]
                whole[name] += len(removed)
                out[part, order, step] = [
                    len(left), len(removed), sum(name in f[0] for f in own) - len(removed), sum(f[0] == {name} for f in own),
                    sum(f[1] == 1 for f in removed), sum(f[2] == 1 for f in removed)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(whole[order[step - 1]])
    return {k: tuple(v) for k, v in out.items()}


def made_up_rows():
    """Texts that fail every set of filters, with copies within and across sources."""
    texts = [samples.sentence(k, n, v) + tail for k in range(3) for n, v in ((60, 5000), (60, 9), (5, 50)) for tail in ("", " #", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 3)]
    texts += [None, "", " ", "é東 é東\tÉ|", *texts[::3], *texts[::5]]
    return [(7 * i % 101, t, ["a", "b", None, ""][i % 4]) for i, t in enumerate(texts)]


def test_audit_equals_a_loop_over_all_orders(spark):
    rows = made_up_rows()
    labels = {i: (i % 2, i % 3 == 0) for i, _, _ in rows if i % 5}
    table = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS part", "2 AS words", "3 AS fails", "4 AS of").repartition(4)
    got = filter_audit.audit_filters(docs, table).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == plain_audit(rows, labels) and len(got) == 600 * 3


def test_measured_words_and_characters():
    texts = [t for _, t, *_ in samples.ODD] + ["a b a", "", "Aa aA é É é", "x" * 9 + " " + "x" * 9 + " " + "x" * 8 + "y", "\x00 \x00"]
    got = {c: [] for c in filter_audit.COUNTS}
    for block in blocks(pa.array(texts), 1000):
        for name, values in filter_audit.measure_block(block).items():
            got[name] += values.tolist()
    assert list(zip(*got.values(), strict=True)) == [plain_counts(t) for t in texts]


def test_words_with_equal_hashes_are_told_apart():
    text = b"ab cd ab ef cd abcdefghi abcdefghj abcdefghi"
    starts = np.array([m.start() for m in re.finditer(rb"\S+", text)])
    ends = np.array([m.end() for m in re.finditer(rb"\S+", text)])
    document = np.array([0, 0, 0, 0, 1, 1, 1, 1])
    new = filter_audit.first_of_equal(np.frombuffer(text, np.uint8), starts, ends, document, np.zeros(8, np.uint64))
    assert new.tolist() == [True, True, False, True, True, True, True, False]


def test_odd_tables(spark):
    docs = samples.table(spark)
    labels = spark.createDataFrame([(8, None, 1), (8, 1, None), (None, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, labels)
    last = {r.part: (r.kept, r.good_lost) for r in got.where("filter_order = 'EABCD' AND step = 1").collect()}
    # Four rows repeat a text of a smaller or the same id: 2, 9, the second 8, and the empty text after NULL.
    assert sum(kept for kept, _ in last.values()) == docs.count() - 4
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(docs, labels.limit(0)).agg({"good_lost": "max"}).first()[0] == 0
