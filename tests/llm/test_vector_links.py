"""Vector links against all pairs."""

import numpy as np
import pytest

from ledgerlens.llm import vector_links
from tests.llm import samples


def cosines(vectors):
    x = np.array(list(vectors), np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return x @ x.T


def test_links_of_the_embeddings(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet")
    usable = {r.vec_id: r.embedding for r in rows.collect() if r.embedding and np.isfinite(np.array(r.embedding, float)).all() and np.any(r.embedding)}
    ids = list(usable)
    near = cosines(usable.values()) >= 0.9
    got = {r.vec_id: r for r in vector_links.link_vectors(rows).collect()}
    want = int(near.sum()) - len(ids)
    assert sum(r.n_links for r in got.values()) == want  # the windows hold all of so few vectors
    root = samples.components(ids, [(ids[i], ids[j]) for i, j in zip(*np.nonzero(near)) if i < j])
    assert {i: got[i].component_id for i in ids} == root
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_recall_beyond_one_window(spark, monkeypatch):
    """Made-up groups of close vectors, with windows far smaller than the table."""
    monkeypatch.setattr(vector_links, "WINDOW", 64)
    pick = np.random.default_rng(1)
    centres = pick.standard_normal((300, 32))
    vectors = np.repeat(centres, 10, axis=0) + 0.2 * pick.standard_normal((3000, 32))
    near = cosines(vectors) >= 0.9
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = sum(r.n_links for r in vector_links.link_vectors(rows.repartition(4)).collect())
    assert 0.97 * (near.sum() - 3000) <= found <= near.sum() - 3000


@pytest.mark.parametrize("spread", [0.01, 0.04])
def test_every_link_of_a_group_wider_than_the_windows(spark, monkeypatch, spread):
    """A made-up group of distinct close vectors that holds a third of the rows, some of them twice."""
    monkeypatch.setattr(vector_links, "WINDOW", 64)
    monkeypatch.setattr(vector_links, "BLOCK", 400)
    pick = np.random.default_rng(2)
    vectors = pick.standard_normal((3000, 64))
    vectors[::3] = pick.standard_normal(64) + spread * 10 * pick.standard_normal((1000, 64))
    vectors[1:90:3] = vectors[:90:3]
    near = cosines(vectors) >= 0.9
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vector_links.link_vectors(rows.repartition(4)).collect()}
    assert [got[i] for i in range(3000)] == (near.sum(axis=1) - 1).tolist()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [nan, 1.0]), (8, [inf, 1.0]), (9, [None, 1.0]),
            (10, [1.0, 0.0, 0.0]), (11, [1e300, 0.0]), (12, [-1.0, 0.0]), (None, [1.0, 0.0]), (13, [1e-310, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 AS id", "'x' AS n_links", "2 AS same")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(table).collect()}
    alike = [1, 2, 3, 11, 13]
    assert {i: got[i] for i in alike} == {i: (len(alike) - 1, 1) for i in alike}
    assert all(got[i] == (0, i) for i in got if i not in alike)
    assert vector_links.link_vectors(table.limit(0)).count() == 0


def test_more_vectors_need_more_passes():
    assert vector_links.passes_for(10**9, 0.9) > vector_links.passes_for(10**5, 0.9) >= 2
    assert vector_links.passes_for(1, 0.9) == pytest.approx(vector_links.passes_for(500, 0.9))
