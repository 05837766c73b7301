"""Linking near-duplicate vectors by sorted projection passes.

Each pass gives every vector a row of bits, the sides of random planes on which it
lies, and sorts all vectors by them. Vectors with a small angle share their first bits
more often than not and come to stand near each other. Each vector is compared exactly
with the next WINDOW vectors; what one pass parts, another brings together.

The passes settle which vectors belong together. How many links each one has is
counted afterwards, exactly, between all vectors of a group: a group wider than a
window has far more links than the windows see.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import components, least_reached
from ledgerlens.sources.storage import materialize

WINDOW = 1024
BITS = 64
#: The share of pairs right at the threshold that the passes should find.
RECALL = 0.995
#: Links are counted between blocks of about so many vectors.
BLOCK = 8192


def passes_for(vectors: int, cosine: float, recall: float = RECALL) -> int:
    """Passes that bring a pair at the threshold within a window with probability `recall`:
    it must agree in the bits that part `vectors` vectors into windows, each with chance 1 - angle / pi."""
    agree = (1 - math.acos(min(cosine, 1.0)) / math.pi) ** max(1.0, math.log2(max(2, vectors) / WINDOW) + 1)
    return max(2, math.ceil(math.log(1 - recall) / math.log1p(-min(agree, 0.999))))


def _unit(rows: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    x = rows.flatten().cast(pa.float64()).to_numpy().reshape(len(rows), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _by_length(column: pa.Array) -> Iterator[np.ndarray]:
    length = column.value_lengths().to_numpy()
    for n in np.unique(length):
        yield np.flatnonzero(length == n)


def sorted_passes(vectors: DataFrame, passes: int) -> DataFrame:
    """Every vector once for each pass, with its place in the order of all passes: id, vector, place."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _by_length(batch.column("vector")):
                own = batch.take(pa.array(rows))
                unit = _unit(own.column("vector"))
                for k in range(passes):
                    planes = np.random.default_rng([k, unit.shape[1]]).standard_normal((unit.shape[1], BITS))
                    bits = np.packbits(unit @ planes > 0, axis=1).view(">i8").astype(np.int64)[:, 0]
                    yield pa.RecordBatch.from_arrays(
                        [*own.columns, pa.array(np.full(len(bits), k * 65536 + unit.shape[1] % 65536)), pa.array(bits)], ["id", "vector", "pass", "bits"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            place = pa.array(np.arange(at, at + batch.num_rows))
            at += batch.num_rows
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), pa.array(np.full(batch.num_rows, task)), place], ["id", "vector", "part", "place"])

    kind = vectors.schema["vector"].dataType.simpleString()
    count = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = vectors.mapInArrow(project, f"id long, vector {kind}, pass long, bits long")
    ordered = ordered.repartitionByRange(count, "pass", "bits", "id").sortWithinPartitions("pass", "bits", "id")
    ordered = materialize(ordered.mapInArrow(number, f"id long, vector {kind}, part long, place long"), "sorted-passes")
    sizes = sorted(ordered.groupBy("part").count().collect())  # one row for each partition
    before, base = [], 0
    for part, size in sizes:
        before.append((part, base))
        base += size
    bases = vectors.sparkSession.createDataFrame(before, "part long, base long")
    return ordered.join(F.broadcast(bases), "part").select("id", "vector", (F.col("place") + F.col("base")).alias("place"))


def close_groups(vectors: DataFrame, cosine: float, passes: int) -> DataFrame:
    """Links a, b that join the ids whose vectors have at least this cosine within the windows
    of the passes: no more than one for each vector of a window, however many are close."""

    def compare(group: pa.Table) -> pa.Table:
        vector, id = group.column("vector").combine_chunks(), group.column("id").to_numpy()
        ahead = group.column("ahead").to_numpy()
        left, right = [], []
        for rows in _by_length(vector):
            unit = _unit(vector.take(pa.array(rows)))
            own = np.flatnonzero(~ahead[rows])
            i, j = np.nonzero(unit[own] @ unit.T >= cosine)
            root = least_reached(len(rows), own[i], j)
            some = np.flatnonzero(root != np.arange(len(rows)))
            left.append(id[rows[some]])
            right.append(id[rows[root[some]]])
        a, b = np.concatenate(left), np.concatenate(right)
        other = a != b
        return pa.table({"a": a[other], "b": b[other]})

    # A window's vectors meet each other and those of the next window.
    window = F.floor(F.col("place") / WINDOW)
    placed = sorted_passes(vectors, passes).withColumn("ahead", F.explode(F.array(F.lit(False), F.lit(True))))
    placed = placed.select("id", "vector", "ahead", (window - F.col("ahead").cast("int")).alias("window"))
    return placed.groupBy("window").applyInArrow(compare, "a long, b long").distinct()


def count_links(members: DataFrame, cosine: float) -> DataFrame:
    """id and others, the sum of `copies` over all other vectors of its component with at least this cosine.

    members: id, vector, copies and component. A large component is dealt into blocks, and
    each pair of blocks is a task's work; small components share a block. Only counts leave a task.
    """

    def count(group: pa.Table) -> pa.Table:
        vector = group.column("vector").combine_chunks()
        id, component, part = (group.column(c).to_numpy() for c in ("id", "component", "part"))
        copies = group.column("copies").to_numpy().astype(np.float64)
        others = np.zeros(len(id))
        for rows in _by_length(vector):
            unit = _unit(vector.take(pa.array(rows)))
            first = part[rows] == part.min()
            alone = first.all() and group.column("low")[0] == group.column("high")[0]
            left = np.flatnonzero(first)
            right = left if alone else np.flatnonzero(~first)
            to, weight = unit[right].T, copies[rows[right]]
            for at in range(0, len(left), 1024):
                own = left[at : at + 1024]
                near = (unit[own] @ to >= cosine) & (component[rows[own]][:, None] == component[rows[right]])
                if alone:
                    near[np.arange(len(own)), at + np.arange(len(own))] = False
                near = near.astype(np.float64)
                others[rows[own]] += near @ weight
                if not alone:
                    others[rows[right]] += copies[rows[own]] @ near
        return pa.table({"id": id, "others": others.astype(np.int64)})

    sizes = materialize(members.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component-sizes")
    small = sizes.where(F.col("size") <= BLOCK // 2).agg(F.sum("size")).first()[0] or 0
    large = F.col("size") > BLOCK // 2
    shared = F.pmod(F.xxhash64("component"), F.lit(small // (BLOCK // 8) + 1))
    parts = F.when(large, F.ceil(F.col("size") / BLOCK)).otherwise(1)
    dealt = members.join(sizes, "component").select(
        "id", "vector", "copies", "component", large.alias("large"), F.when(large, F.col("component")).otherwise(shared).alias("team"),
        parts.alias("parts"), F.pmod(F.xxhash64("id"), parts).alias("part"))
    met = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    met = met.select("id", "vector", "copies", "component", "part", "large", "team", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
    counted = met.groupBy("large", "team", "low", "high").applyInArrow(count, "id long, others long")
    return counted.groupBy("id").agg(F.sum("others").alias("others"))


def link_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9, recall: float = RECALL) -> DataFrame:
    """One row per row of `rows`: its key, n_links (other vectors linked directly),
    component_id (smallest key reachable over links, itself included) and kept (whether that is its own).

    Equal vectors are compared once and count as often as they occur. Vectors that are NULL,
    empty or zero, or hold a NULL or non-finite number, link with nothing, nor do vectors of
    different lengths. No pair below `cosine` is linked, and within a component every link
    counts. Two groups joined by a single pair are taken for one with a probability of
    `recall` at least. Other columns are left out.
    """
    finite = f"forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists({vector}, x -> x <> 0)"
    given = rows.select(F.col(key).alias("id"), F.expr(f"CASE WHEN {finite} THEN {vector} END").alias("vector"))
    given = given.withColumn("same", F.when(F.col("vector").isNotNull() & F.col("id").isNotNull(), F.xxhash64("vector")))
    classes = given.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("id"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(classes, "distinct-vectors")
    links = close_groups(classes.select("id", "vector"), cosine, passes_for(classes.count(), cosine, recall))
    groups = components(links).withColumnRenamed("node", "id")
    groups = materialize(groups.unionByName(groups.select(F.col("component").alias("id"), "component").distinct()), "vector-groups")
    others = count_links(classes.select("id", "vector", "copies").join(groups, "id"), cosine)
    found = (
        classes.select("same", "id", "copies")
        .join(others, "id", "left")
        .join(groups, "id", "left")
        .select(F.col("same").alias("_same"), (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    return (
        given.select("id", "same").join(found, F.expr("same = _same"), "left")
        .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    )
