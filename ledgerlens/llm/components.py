"""Connected components of a graph of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialize


def least_reached(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the nodes 0..count-1 the least one that it reaches over the links a[i], b[i]."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == root[b]).all():
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the same nodes as a batch's links do: each node with the least one it reaches."""
    for batch in batches:
        if not batch.num_rows:
            continue
        nodes, ends = np.unique(np.concatenate([batch.column("a").to_numpy(), batch.column("b").to_numpy()]), return_inverse=True)
        root = least_reached(len(nodes), ends[: batch.num_rows], ends[batch.num_rows :])
        some = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_pydict({"a": nodes[some], "b": nodes[root[some]]})


def _nearest(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on the least node among them: the larger neighbours, or the smaller ones and the node itself.
    The least is found by an aggregation, so that a node with many neighbours is no task of its own."""
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    sides = links.unionByName(back) if larger else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.min("b").alias("least"))
    joined = sides.join(least, "a").withColumn("least", F.least("a", "least"))
    moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component, the least node that it reaches, for every node with a link to another.

    links: whole numbers a and b; order and repeats don't matter. Each round hangs
    nodes on the least of their neighbours; every path shrinks by a constant factor in
    a few rounds, and each round's links are written, so that a lost executor costs no earlier one.
    """
    rows = links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b")
    state = materialize(rows.mapInArrow(_forest, "a long, b long").distinct(), "links")
    mark = None
    while True:
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
        state = materialize(_nearest(_nearest(state, larger=True), larger=False), "links")
