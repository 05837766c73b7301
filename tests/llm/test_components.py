"""Connected components against a plain search."""

import random

import pytest

from ledgerlens.llm.components import components
from tests.llm import samples


@pytest.mark.parametrize("shape", ["random", "chain", "star", "none"])
def test_every_node_gets_the_least_it_reaches(spark, shape):
    pick = random.Random(3)
    links = {
        "random": [(pick.randrange(400), pick.randrange(400)) for _ in range(250)],
        "chain": [(i, i + 1) for i in range(300)],
        "star": [(7, i) for i in range(300)],
        "none": [],
    }[shape]
    found = components(spark.createDataFrame(links, "a long, b long").repartition(5))
    want = samples.components({n for x in links for n in x}, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.component for r in found.collect()}
    assert {n: got.get(n, n) for n in linked} == {n: want[n] for n in linked}
    assert found.count() == len(got)
