"""Short codes for vectors: every vector is cut into parts, and each part is replaced
by the number of the nearest entry of that part's codebook.

Components are whole numbers, so distances, ties and codebooks are exact and don't
depend on how the rows are spread. The nearest entry is searched in a tree over the
codebook (a geometric near-neighbour access tree): split points keep the range of
their distances to the entries of every branch, and a branch whose entries must all
be farther than the best one found is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerlens.operators.joins import bounded_side
from ledgerlens.sources.storage import discard, materialize

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components beyond this are held at it, so that squared distances of parts of up to 16 components fit 64 bits.
LARGEST = 2**28 - 1
FANOUT = 4

# Distances are rounded by less than this share of themselves.
_UP, _DOWN = 1 + 2.0**-50, 1 - 2.0**-50


def squared(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    apart = points - entry
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Branch:
    """The entries nearest to one split point. low and high hold the least and the
    largest distance from each split point of the node to these entries, rounded outwards."""

    low: np.ndarray
    high: np.ndarray
    inside: Node


class Node:
    """members: places in the codebook. The first of them are split points; the others lie in branches."""

    def __init__(self, entries: np.ndarray, members: np.ndarray):
        splits = [int(members[0])]
        nearest = squared(entries[members], entries[splits[0]])
        while len(splits) < FANOUT and nearest.max() > 0:  # the entry farthest from all split points is the next one
            splits.append(int(members[nearest.argmax()]))
            nearest = np.minimum(nearest, squared(entries[members], entries[splits[-1]]))
        rest = np.setdiff1d(members, splits)
        self.splits, self.branches = splits, []
        apart = np.stack([squared(entries[rest], entries[s]) for s in splits], axis=1)
        for k in range(len(splits)):
            own = apart.argmin(axis=1) == k
            if own.any():
                far = np.sqrt(apart[own])
                self.branches.append(Branch(far.min(axis=0) * _DOWN, far.max(axis=0) * _UP, Node(entries, rest[own])))

    def search(self, entries: np.ndarray, points: np.ndarray, which: np.ndarray, best: np.ndarray, index: np.ndarray) -> None:
        """Bring best and index, each point's least squared distance and its entry, up to date for the points `which`."""
        apart = np.empty((len(which), len(self.splits)))
        for k, entry in enumerate(self.splits):
            distance = squared(points[which], entries[entry])
            nearer = (distance < best[which]) | ((distance == best[which]) & (entry < index[which]))
            best[which[nearer]], index[which[nearer]] = distance[nearer], entry
            apart[:, k] = np.sqrt(distance)
        for branch in self.branches:
            # An entry e is at least |d(point, split) - d(split, e)| away. Only a branch that is strictly farther goes, so ties stay.
            least = np.maximum(branch.low - apart * _UP, apart * _DOWN - branch.high).max(axis=1) * _DOWN
            near = which[least <= np.sqrt(best[which]) * _UP]
            if len(near):
                branch.inside.search(entries, points, near, best, index)


def nearest_entries(entries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the nearest entry, the lower one of equally near ones, and its squared distance."""
    best, index = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), len(entries))
    Node(entries, np.arange(len(entries))).search(entries, points, np.arange(len(points)), best, index)
    return index, best


def whole_components(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and `parts_of`, floor(scale * x) of every component as 32-bit integers.
    Vectors that are NULL or hold a NULL or non-finite component are left out."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            batch = batch.filter(column.is_valid())
            column = batch.column("embedding")
            flat = column.flatten()
            values = flat.cast(pa.float64()).to_numpy(zero_copy_only=False)  # a NULL component becomes NaN
            ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))])
            wrong = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            kept = wrong[ends[1:]] == wrong[ends[:-1]]
            whole = np.clip(np.floor(np.where(np.isfinite(values), values, 0) * scale), -LARGEST - 1, LARGEST).astype("<i4").tobytes()
            rows = [whole[4 * a : 4 * b] for a, b, k in zip(ends[:-1].tolist(), ends[1:].tolist(), kept.tolist(), strict=True) if k]
            some = batch.filter(pa.array(kept))
            yield pa.RecordBatch.from_arrays([some.column("vec_id"), some.column("label"), pa.array(rows, pa.binary())], ["vec_id", "label", "components"])

    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(convert, f"vec_id {kinds['vec_id']}, label {kinds['label']}, components binary")


def _points(batch: pa.RecordBatch, length: int) -> np.ndarray:
    flat = b"".join(batch.column("components").to_pylist())
    return np.frombuffer(flat, "<i4").reshape(batch.num_rows, length).astype(np.int64)


def _each_part(codebooks: list[np.ndarray], points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    at = 0
    for part, entries in enumerate(codebooks):
        own = points[:, at : at + entries.shape[1]]
        at += entries.shape[1]
        yield part, own, *nearest_entries(entries, own)


def part_sums(rows: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """For each part, entry and place within it the sum and number of the components assigned to it."""
    length = sum(c.shape[1] for c in codebooks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, own, index, _ in _each_part(codebooks, _points(batch, length)):
                total = np.zeros(codebooks[part].shape, np.int64)
                np.add.at(total, index, own)
                times = np.bincount(index, minlength=len(total))
                entry, place = np.indices(total.shape)
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(total.size, part), "entry": entry.ravel(), "place": place.ravel(), "total": total.ravel(),
                    "times": np.repeat(times, total.shape[1])})

    sums = rows.select("components").mapInArrow(count, "part long, entry long, place long, total long, times long")
    return sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("times").alias("times"))


def fit_codebooks(rows: DataFrame, seeds: list[Row], parts: int = PARTS, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Codebooks that start as the parts of the seeds. In each round every entry moves to
    the rounded-down mean of the parts assigned to it. What reaches the driver are the
    sums of one round, as many numbers as the codebooks hold."""
    first = np.array([np.frombuffer(s.components, "<i4") for s in seeds], np.int64)
    cuts = [first.shape[1] * k // parts for k in range(parts + 1)]
    codebooks = [first[:, a:b].copy() for a, b in zip(cuts, cuts[1:], strict=False)]
    for _ in range(rounds):
        for s in part_sums(rows, codebooks).where("times > 0").collect():
            codebooks[s.part][s.entry, s.place] = s.total // s.times
    return codebooks


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, with commas between them."""
    return hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()


def _encoder(codebooks: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    length = sum(c.shape[1] for c in codebooks)
    digits = np.array([b"%02x" % i for i in range(256)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [(index, distance) for _, _, index, distance in _each_part(codebooks, _points(batch, length))]
            code = np.ascontiguousarray(digits[np.stack([i for i, _ in found], axis=1)]).view(f"S{2 * len(found)}").ravel().astype(str)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(code, pa.string()), pa.array(sum(d for _, d in found))],
                ["vec_id", "label", "code", "error"])

    return encode


def encode_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """vec_id, label, code, error and label_error of every vector, and a digest of the codebooks.

    code: the entry of each part as two hexadecimal digits. error: squared distance
    between the vector and what its code stands for. label_error: the errors of all
    vectors of the same label; those without a label count as one.

    vectors: vec_id, embedding and label; other columns are left aside. Codebooks start
    with the vectors of the smallest ids, a NULL id last, equal ids by their components;
    with fewer vectors they are smaller. Vectors that are NULL or hold NULL or non-finite
    components are left out, and so are those of another length than the first one's.
    Repeated rows are encoded each. No vectors, no rows.
    """
    if entries > 256:
        raise ValueError("an entry's number has two hexadecimal digits")
    written = materialize(whole_components(vectors), "whole-components")
    order = [F.col("vec_id").asc_nulls_last(), "components"]
    first = written.orderBy(*order).limit(1).collect()
    rows = written.where(F.length("components") == (len(first[0].components) if first else 0))
    codebooks = fit_codebooks(rows, rows.orderBy(*order).limit(entries).collect(), parts, rounds) if first else []
    kinds = {f.name: f.dataType.simpleString() for f in written.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    coded = materialize(rows.mapInArrow(_encoder(codebooks), schema), "vector-codes")
    discard(written)
    sums = bounded_side(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "label", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
