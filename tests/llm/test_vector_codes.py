"""Vector codes against a plain statement of the same rounds over all entries."""

import hashlib
import math

import numpy as np

from ledgerlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """Every part compared with every entry, in whole numbers of any size."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[k * width : (k + 1) * width] for k in range(parts)]
    books = [[cut(v)[k] for _, v, _ in kept[:entries]] for k in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda k, p: min(range(len(books[k])), key=lambda e: (far(p, books[k][e]), e))
    for _ in range(rounds):
        for k in range(parts):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(nearest(k, cut(v)[k]), []).append(cut(v)[k])
            for e, own in groups.items():
                books[k][e] = [sum(xs) // len(own) for xs in zip(*own, strict=True)]
    found = [(i, label, [nearest(k, p) for k, p in enumerate(cut(v))], sum(far(p, books[k][nearest(k, p)]) for k, p in enumerate(cut(v)))) for i, v, label in kept]
    whole = {}
    for _, label, _, error in found:
        whole[label] = whole.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, "".join(f"{e:02x}" for e in code), error, whole[label], digest) for i, label, code, error in found)


def made_up_vectors(n, dims, seed):
    """A few groups of vectors with coarse components, so that ties and copies are common."""
    dice = np.random.default_rng(seed)
    centres = dice.normal(size=(5, dims))
    near = centres[dice.integers(0, 5, n)] + dice.normal(size=(n, dims)) / 4
    return np.round(near * 4) / 4


def test_codes_equal_those_of_a_plain_search(spark):
    rows = [(i * 3 % 401, [float(x) for x in v], None if i % 7 == 0 else i % 4) for i, v in enumerate(made_up_vectors(400, 16, 5))]
    rows += [(500, None, 1), (501, [None] + [0.5] * 15, 1), (502, [float("nan")] * 16, 1), (503, [float("inf")] + [0.0] * 15, None), (504, [-0.0001] * 16, None)]
    got = vector_codes.encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(tuple(r) for r in got.drop("label").collect()) == plain_codes(rows)


def test_tree_finds_the_nearest_entry_and_the_lower_one_of_ties():
    dice = np.random.default_rng(1)
    for size, spread in ((1, 3), (16, 2), (16, 1000), (200, 4), (200, 2**27)):
        entries, points = dice.integers(-spread, spread, (size, 4)), dice.integers(-spread, spread, (500, 4))
        index, distance = vector_codes.nearest_entries(entries, points)
        every = ((points[:, None, :] - entries[None]) ** 2).sum(axis=2)
        assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_odd_tables(spark):
    few = [(2, [1.0] * 8, None), (2, [1.0] * 8, None), (None, [3e38] * 8, 4), (1, [0.5] * 8, 4), (5, [1.0] * 9, 4), (6, [], 4)]
    docs = spark.createDataFrame(few, SCHEMA).selectExpr("*", "'x' AS code", "1 AS error", "2 AS components", "3 AS of")
    got = vector_codes.encode_vectors(docs).collect()
    assert sorted((r.vec_id or 0, r.code[:2], r.error, r.label_error) for r in got) == [(0, "03", 0, 0), (1, "00", 0, 0), (2, "01", 0, 0), (2, "01", 0, 0)]
    assert vector_codes.encode_vectors(docs.limit(0)).count() == 0
    assert vector_codes.encode_vectors(docs.where("vec_id = 6")).first().code == "00" * 8
