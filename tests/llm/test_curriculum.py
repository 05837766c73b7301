"""Targets, repeats and order of a mix."""

import pytest

from ledgerlens.llm import curriculum
from tests.llm import samples


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; stop sources at their limit and share again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed = {}
    while True:
        rest = [s for s in order if s not in fixed]
        if not rest:
            return fixed
        unit = (sum(sizes.values()) - sum(fixed.values())) / sum(weight[s] for s in rest)
        above = [s for s in rest if unit * weight[s] > most * sizes[s]]
        if not above:
            return fixed | {s: unit * weight[s] for s in rest}
        fixed |= {s: most * sizes[s] for s in above}


def many(n=900):
    source = ["a", "a", "a", "a", "b", "é", "c", None, "B", "d"]
    return [(i, samples.sentence(i, 5 + i * 7 % 90), None, source[i % 10], None) for i in range(n)]


@pytest.mark.parametrize("rows", [many(), samples.ODD, many(4)])
def test_sources_meet_their_targets(spark, rows):
    docs = samples.table(spark, rows, size="'x'", target="2", draw="3", place="4")
    got = curriculum.mix(docs).collect()
    assert len(got) == len(rows)
    sizes = {}
    for r in rows:
        sizes[r[3]] = sizes.get(r[3], 0) + len(samples.words(r[1]))
    want = targets(sizes)
    largest = max(len(samples.words(r[1])) for r in rows)
    for s in sizes:
        own = [r for r in got if r.source == s]
        assert {r.source_size for r in own} == {sizes[s]}
        assert all(r.target == pytest.approx(want[s]) for r in own)
        assert abs(sum(r.taken for r in own) - want[s]) <= largest
    for r in got:
        assert r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"])
        assert len(r.positions) == r.times and all(0 <= p <= 1 for p in r.positions)


def test_reruns_and_partitions_agree(spark):
    rows = many(300)
    once, again = (sorted(map(str, curriculum.mix(samples.table(spark, rows).repartition(n)).collect())) for n in (2, 9))
    assert once == again


def test_order_follows_the_schedules(spark):
    """A source whose demand rises has less than half of its words in the first half of training."""
    docs = samples.table(spark, many())
    mixed = curriculum.mix(docs)
    order = curriculum.training_order(docs, mixed)
    assert order.columns == docs.columns
    positions = sorted((p, r.doc_id) for r in mixed.collect() for p in r.positions)
    assert [r.doc_id for r in order.collect()] == [i for _, i in positions]
    early = {}
    for r in mixed.collect():
        for p in r.positions:
            n, all_ = early.get(r.source, (0, 0))
            early[r.source] = (n + r["size"] * (p < 0.5), all_ + r["size"])
    place = sorted(early, key=lambda s: (s is None, (s or "").encode()))
    share = {s: early[s][0] / early[s][1] for s in early}
    for i, s in enumerate(place):
        want = {0: 0.5, 1: 0.375, 2: 0.625}[i % 3]  # the integral of the schedule over the first half
        assert share[s] == pytest.approx(want, abs=0.06)


def test_no_documents(spark):
    docs = samples.table(spark).limit(0)
    mixed = curriculum.mix(docs)
    assert mixed.count() == 0 and curriculum.training_order(docs, mixed).count() == 0


def test_repeated_rows_are_taken_once_each(spark):
    rows = [(1, samples.sentence(1), "en", "a", i) for i in range(4)] + [(None, None, None, None, 0), (2, "", None, "a", 0), (3, samples.sentence(3), None, None, 0)]
    docs = samples.table(spark, rows, _at="1", at="2", _id="3", draw="4", row="5")
    mixed = curriculum.mix(docs)
    order = curriculum.training_order(docs, mixed)
    assert order.columns == docs.columns and order.count() == sum(r.times for r in mixed.collect()) > 0


def test_places_number_the_training_order(spark):
    docs = samples.table(spark, many(300) + [(300, samples.sentence(300), "en", "a", 0)] * 3 + [(None, None, None, None, 0)] * 2)
    mixed = curriculum.with_places(curriculum.mix(docs))
    rows = mixed.collect()
    assert len(rows) == 305 and all(len(r.places) == r.times for r in rows)
    order = sorted((place, moment, r.doc_id) for r in rows for place, moment in zip(r.places, r.positions, strict=True))
    assert [place for place, _, _ in order] == list(range(len(order)))
    assert [i for _, _, i in order] == [r.doc_id for r in curriculum.training_order(docs, mixed).collect()]
    assert [moment for _, moment, _ in order] == sorted(moment for _, moment, _ in order)
