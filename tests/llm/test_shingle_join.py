"""Similar documents against all pairs."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import shingle_join
from tests.llm import samples


def shingles(text, n):
    words = samples.words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def plain(rows, words, percent):
    sets = {i: shingles(t, words) for i, t in rows}
    links = []
    for a, b in combinations(sets, 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
            links.append((a, b))
    root = samples.components(sets, links)
    return {i: (len(sets[i]), root[i]) for i in sets}


def found(docs, words, percent):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.join_similar(docs, words, percent).collect()}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
@pytest.mark.parametrize("common", [50, 2])
def test_texts_with_a_few_changes(spark, monkeypatch, words, percent, common):
    """Chains of copies, each with a few words changed, so that many pairs are just above or below the threshold."""
    monkeypatch.setattr(shingle_join, "COMMON", common)
    pick = random.Random(words)
    rows = []
    for _ in range(60):
        own = samples.sentence(pick.randrange(10**6), pick.choice([1, 2, 4, 8, 20, 60, 300]), 3000).split(" ")
        for _ in range(pick.randrange(1, 12)):
            for _ in range(max(1, len(own) * pick.randrange(6) // 100)):
                own[pick.randrange(len(own))] = f"n{pick.randrange(9999)}"
            rows.append((len(rows), (" " if pick.random() < 0.8 else "\n").join(own)))
    pick.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(docs, words, percent) == plain(rows, words, percent)


def test_a_notice_on_every_document(spark, monkeypatch):
    """Unrelated texts that share a notice: pairs to compare grow with the documents, not with their square."""
    monkeypatch.setattr(shingle_join, "COMMON", 10)  # so that a few hundred documents are many
    notice, pairs = samples.sentence(99, 24), []
    for n in (300, 600):
        rows = [(i, f"{samples.sentence(i + 1, 200 + i % 5 * 60, 10**6)} {notice}") for i in range(n)]
        rows += [(n + i, rows[i][1] + " changed") for i in range(0, n, 10)]
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        tiles = shingle_join.telling_tiles(shingle_join.tile_rows(shingle_join.tiled(docs, 5, 80)))
        pairs.append(tiles.groupBy("tile").count().selectExpr("sum(count * (count - 1) / 2)").first()[0])
    assert pairs[1] < 2.6 * pairs[0]
    assert found(docs, 5, 80) == plain(rows, 5, 80)


def test_many_near_copies_with_a_notice(spark):
    """Groups beyond COMMON, whose parts are all common, keep their links."""
    own = [samples.sentence(k, 80, 10**6).split() for k in range(3)]
    rows = []
    for i in range(400):
        words = list(own[i % 3])
        words[i % 80] = f"n{i}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(docs, 5, 80) == plain(rows, 5, 80)


def test_copies_changed_too_much_to_link(spark, monkeypatch):
    """A text copied many times, with few or many changes: documents that don't link share parts
    with all others, and still the comparisons grow with the documents, not with their square."""
    monkeypatch.setattr(shingle_join, "COMMON", 10)  # so that a few hundred documents are many
    compared, rare_tiles = [], shingle_join.rare_tiles

    def counted(*args):
        tiles = shingle_join.materialize(rare_tiles(*args))
        met = F.expr("x.tile = y.tile AND x.smaller AND NOT y.smaller AND x.component < y.component")
        compared.append((args[1].count(), tiles.alias("x").join(tiles.alias("y"), met).count()))
        return tiles

    monkeypatch.setattr(shingle_join, "rare_tiles", counted)
    text = samples.sentence(5, 400, 10**6).split()
    for n in (150, 300):
        rows = []
        for i in range(n):
            words = list(text)
            for k in random.Random(i).sample(range(400), (1, 3, 14, 16, 18)[i % 5]):
                words[k] = f"n{i}x{k}"
            rows.append((i, " ".join(words)))
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        assert found(docs, 5, 80) == plain(rows, 5, 80)
    assert compared[0][0] > 80 and compared[1][0] > 160
    assert all(pairs < 20 * crowded for crowded, pairs in compared)


def test_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    assert found(docs, 3, 90) == plain([tuple(r) for r in docs.collect()], 3, 90)


def test_odd_rows(spark):
    docs = samples.table(spark, tile="1", component="'x'", signature="2", n_shingles="3")
    got = found(docs, 3, 90)
    want = plain([r[:2] for r in samples.ODD if r[0] is not None], 3, 90)
    assert {k: v for k, v in got.items() if k is not None} == want
    assert shingle_join.join_similar(docs).count() == len(samples.ODD)
    assert found(docs.limit(0), 3, 90) == {}


def test_one_document_of_each_group_stays(spark):
    docs = samples.table(spark, tile="1", component="'x'", _row="2")
    kept = shingle_join.drop_near_copies(docs)
    assert kept.columns == docs.columns
    ids = sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect())
    assert ids == [-1, 1, 4, 5, 6, 7, 8, 10, 11, 12, 13]


def test_all_texts_of_a_shared_id_stay(spark):
    rows = [(1, samples.sentence(1)), (2, samples.sentence(1) + " end"), (2, samples.sentence(2)), (2, samples.sentence(2)), (3, samples.sentence(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row0", "2 AS ROW1")
    kept = shingle_join.drop_near_copies(docs)
    assert kept.columns == docs.columns and {(r.row0, r.ROW1) for r in kept.collect()} == {(1, 2)}
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted(set(rows))
