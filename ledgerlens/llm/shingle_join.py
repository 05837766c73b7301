"""Joining documents whose sets of word n-grams overlap.

Sets are told apart without comparing all pairs of documents:

1. Sets are put into size bands, and the hashes of a set into parts, so many that the
   sets of a pair that links cannot differ in all of them. Documents that share a part
   of a band make a tile, and only documents of one tile are compared.
2. Every set has a signature of BITS bits, in which each n-gram flips one. The bits in
   which two signatures differ are at most as many as the n-grams in which the sets do,
   so counting them bounds the overlap from above.
3. What passes is bounded once more by bitmaps that grow with the set, since BITS bits
   tell little about long texts, and then settled exactly by intersecting the sorted hashes.

A group of near copies is joined by a few links first. Then only pairs from different
groups are left to compare, and a group of thousands does not list all its pairs.

Around a text that was copied and changed many times lie copies changed too much to link.
They share parts with all others, so tiles there are large and tell little. Documents of
such tiles meet by their rarest n-grams instead, which are the ones that a change brought in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import components
from ledgerlens.llm.text_blocks import LOWER, Block, SpanHashes, blocks, mixed, word_spans
from ledgerlens.sources.storage import discard, materialize

BITS = 1024
#: Within tiles, where a set stands many times, signatures are folded to so many bits.
TILE_BITS = 256
#: The largest set of a band is so many times its smallest.
BAND = 1.5
#: A tile of more documents than this tells little by itself.
COMMON = 50
#: A band and the room in it are kept as one number, band * ROOMS + room + 1.
ROOMS = 4096


def shingle_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of all documents' word n-grams, ascending within each
    document, and where each document's begin. A text of fewer words is one n-gram."""
    starts, ends = word_spans(block)
    hashes = SpanHashes(LOWER[block.data]).of(starts, ends)
    docs = block.last - block.first
    at = np.searchsorted(starts, block.offsets)
    n = len(hashes)
    joined = np.zeros(n, np.uint64)
    for k in range(min(words, n)):
        joined[: n - k] = mixed(joined[: n - k] * np.uint64(0x100000001B3) + hashes[k:])
    sets, length = [], np.zeros(docs + 1, np.int64)
    for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
        if b - a >= words:
            own = np.sort(joined[a : b - words + 1])
            own = own[np.append(True, own[1:] != own[:-1])]
        elif b > a:
            own = np.array([b - a], np.uint64)
            for k in range(a, b):
                own = mixed(own * np.uint64(3) ^ hashes[k])
        else:
            own = hashes[:0]
        sets.append(own)
        length[i + 1] = len(own)
    return (np.concatenate(sets) if sets else hashes), np.cumsum(length)


@lru_cache(maxsize=None)
def band(number: int, percent: int) -> tuple[int, int, int]:
    """The largest set of a size band, its number of parts, and how many empty parts a set may have in it.

    Two linked sets of sizes x and y differ in at most (1 - s) / (1 + s) (x + y) n-grams
    for a similarity s, so of one part more at least one is equal. Empty parts are equal
    without telling anything; as many parts are added as sets of the band commonly have empty.
    """
    most = math.ceil(BAND**number)
    parts = 2 * most * (100 - percent) // (100 + percent) + 1
    empty = parts * math.exp(-most / BAND / parts)
    spare = math.ceil(empty + 3 * math.sqrt(empty)) if parts > 1 else 0
    return most, parts + spare, spare


def tile_keys(own: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The tiles of one set: keys of its parts in each band that a linked set may be in. With
    each goes the band and how many more parts the set can do without there, -1 if none may go."""
    n = len(own)
    partner = 100 * n // percent
    number = max(0, math.ceil(math.log(n, BAND)) - 1)
    out, rooms = [], []
    while True:
        most, parts, spare = band(number, percent)
        if most >= n:
            # Sets that may differ in fewer n-grams need fewer of the parts, the first ones.
            used = (100 - percent) * (n + min(most, partner)) // (100 + percent) + 1 + spare
            part = ((own >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            begin = np.searchsorted(part, np.arange(used + 1))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(own))])
            filled = begin[1:] > begin[:-1]
            keys = mixed(sums[begin[1:]] - sums[begin[:-1]] + np.uint64(number << 40) + np.arange(used, dtype=np.uint64))
            room = spare - int(used - filled.sum())
            out.append(keys[filled] if room >= 0 else keys)
            rooms.append(np.full(len(out[-1]), number * ROOMS + min(max(room, -1) + 1, ROOMS - 1)))
        if most >= partner:
            return np.concatenate(out), np.concatenate(rooms)
        number += 1


def signature(own: np.ndarray, bits: int = BITS) -> bytes:
    flips = np.bincount((own % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def least_difference(x: bytes, y: bytes) -> int:
    """How many n-grams two sets differ in at least, by their signatures. Bits are powers
    of two, so halving the longer signature gives that of the same set with fewer bits."""
    x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    while len(x) != len(y):
        x, y = (x, y) if len(x) < len(y) else (y, x)
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def described(docs: DataFrame, words: int) -> DataFrame:
    """For every row: doc_id, n_shingles and whole (hash of the set)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                shingles, at = shingle_sets(block, words)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)))])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[block.first : block.last].cast(pa.int64()),
                    "n_shingles": np.diff(at), "whole": (sums[at[1:]] - sums[at[:-1]]).view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, whole long")


def tiled(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """For every row: doc_id, n_shingles, signature (array of 64-bit numbers), tiles and rooms, as tile_keys gives them."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                shingles, at = shingle_sets(block, words)
                sets = [shingles[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                none = np.empty(0, np.uint64), np.empty(0, np.int64)
                tiles, rooms = zip(*[tile_keys(s, percent) if len(s) else none for s in sets], strict=True)
                ends = np.concatenate([[0], np.cumsum(list(map(len, tiles)))])
                signs = np.frombuffer(b"".join(map(signature, sets)), np.int64)
                lists = lambda flat, ends: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[block.first : block.last].cast(pa.int64()), "n_shingles": np.diff(at),
                    "signature": lists(signs, np.arange(len(sets) + 1) * (BITS // 64)),
                    "tiles": lists(np.concatenate(tiles).view(np.int64), ends), "rooms": lists(np.concatenate(rooms).astype(np.int32), ends)})

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, signature array<long>, tiles array<long>, rooms array<int>")


def tile_rows(own: DataFrame) -> DataFrame:
    """The tiles of `tiled` sets that several documents share: tile, doc_id, room, docs (how many
    share it), first and before, the first of them and the one before this."""
    order = Window.partitionBy("tile").orderBy("doc_id")
    return (
        own.select("doc_id", F.explode(F.arrays_zip("tiles", "rooms")).alias("t")).select("doc_id", F.col("t.tiles").alias("tile"), F.col("t.rooms").alias("room"))
        .withColumns({
            "docs": F.count(F.lit(1)).over(Window.partitionBy("tile")), "first": F.first("doc_id").over(order), "before": F.lag("doc_id").over(order)})
        .where("docs > 1")
    )


def telling_tiles(tiles: DataFrame) -> DataFrame:
    """The rows of `tiles` (tile, doc_id, room, docs) without those that say little: tiles of more
    than COMMON documents, where a notice that many texts share makes up a part by itself.

    Sets that link have more equal parts than a set has spare ones. So while a set's empty and
    common parts together are no more than the spare ones, an equal part remains that is neither,
    in both sets. A set with more common parts than that, such as one of many near copies, keeps them all."""
    common = tiles.where(F.col("docs") > COMMON)
    band, room = F.floor(F.col("room") / ROOMS).alias("band"), F.col("room") % ROOMS - 1
    spare = common.groupBy("doc_id", band).agg(F.count(F.lit(1)).alias("n"), F.min(room).alias("left")).where(F.col("n") <= F.col("left"))
    kept = common.withColumn("band", band).join(spare.select("doc_id", "band"), ["doc_id", "band"], "left_anti")
    return tiles.where(F.col("docs") <= COMMON).unionByName(kept.drop("band"))


def size_class(n: int) -> int:
    """The smallest of the set sizes that are taken together with `n`, at most a sixteenth apart."""
    return n - n % size_step(n)


def size_step(n: int) -> int:
    return 1 << max(0, n.bit_length() - 5)


def rare_lengths(n: int, percent: int) -> list[tuple[int, int, bool]]:
    """How many of its rarest n-grams a set of `n` needs to meet every set that it links with, as
    (size class, length, smaller) by the size class of the smaller set of the pair.

    Linked sets of sizes x and y have at least s / (1 + s) (x + y) n-grams in common for a
    similarity s. In one order of all n-grams, the first common one has only n-grams of its
    own before it, so it is among as many as a set may have of its own, and one more."""
    length = lambda smaller: n + percent * (smaller + n) // -(100 + percent) + 1
    least = -(-percent * n // 100)
    out, low = [(size_class(n), length(n), True)], size_class(least)
    while low <= n:
        out.append((low, length(max(low, least)), False))
        low += size_step(low)
    return out


def rare_tiles(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Tiles of documents that share one of their rarest n-grams: tile, doc_id, component, n_shingles
    and smaller, whether the row stands for the smaller set of a pair.

    groups: doc_id and component of the documents to compare. An n-gram that one of them has alone makes no tile."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                shingles, at = shingle_sets(block, words)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[block.first : block.last].cast(pa.int64()),
                    "shingles": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(shingles.view(np.int64)))})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, ranked in zip(batch.column("doc_id").to_pylist(), batch.column("ranked"), strict=True):
                times, own = (ranked.values.field(k).to_numpy() for k in ("times", "shingle"))
                parts = [(own[:length][times[:length] > 1].view(np.uint64), low, smaller) for low, length, smaller in rare_lengths(len(own), percent)]
                tiles = np.concatenate([mixed(rare + np.uint64(low)) for rare, low, _ in parts])
                yield pa.RecordBatch.from_pydict({
                    "tile": tiles.view(np.int64), "doc_id": np.full(len(tiles), doc), "n_shingles": np.full(len(tiles), len(own)),
                    "smaller": np.repeat([smaller for *_, smaller in parts], [len(rare) for rare, *_ in parts])})

    sets = docs.select("doc_id", "text").join(groups, "doc_id", "left_semi").mapInArrow(collect, "doc_id long, shingles array<long>")
    # Rows that share a doc_id may have different texts, so a set is known by its content too. It is
    # hashed in a step of its own: beside the explode, Spark would hash the whole set again for each n-gram.
    sets = sets.withColumn("whole", F.xxhash64("shingles"))
    each = materialize(sets.select("doc_id", "whole", F.explode("shingles").alias("shingle")), "crowded-sets")
    times = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"))
    ranked = each.join(times, "shingle").groupBy("doc_id", "whole").agg(F.sort_array(F.collect_set(F.struct("times", "shingle"))).alias("ranked"))
    return ranked.select("doc_id", "ranked").mapInArrow(choose, "tile long, doc_id long, n_shingles long, smaller boolean").join(groups, "doc_id")


def pairs_of_rare(tiles: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents from different groups that share one of `rare_tiles`.

    One of the two is outside the tile's largest group, so rows of that group are not held against each other."""
    sizes = tiles.groupBy("tile", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("tile")
    largest = sizes.agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    rows = tiles.join(largest.drop("groups"), "tile").withColumn("inside", F.expr("component = largest"))
    x = rows.where("smaller").withColumn("other", F.explode(F.expr("IF(inside, array(false), array(false, true))")))
    ordered = "(x.n_shingles < y.n_shingles OR x.n_shingles = y.n_shingles AND x.doc_id < y.doc_id)"
    met = F.expr(f"x.tile = y.tile AND x.other = y.inside AND x.component <> y.component AND {ordered}")
    return x.alias("x").join(rows.where("NOT smaller").alias("y"), met).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()


def may_link(a: str, b: str, percent: int, signature: str = "signature", bits: int = BITS) -> Column:
    """Whether sizes and signatures of two sets allow them to link."""
    differ = " + ".join(f"bit_count({a}.{signature}[{k}] ^ {b}.{signature}[{k}])" for k in range(bits // 64))
    x, y = f"{a}.n_shingles", f"{b}.n_shingles"
    sizes = f"100 * least({x}, {y}) >= {percent} * greatest({x}, {y})"
    return F.expr(f"{sizes} AND ({differ}) * {100 + percent} <= {100 - percent} * ({x} + {y})")


def linked(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of document ids whose sets link, by exact intersection."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                shingles, at = shingle_sets(block, words)
                sets = [shingles[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[block.first : block.last].cast(pa.int64()), "n": np.diff(at),
                    "bitmap": pa.array([signature(s, 64 << (len(s) // 16).bit_length()) for s in sets], pa.binary()),
                    "shingles": pa.array([s.tobytes() for s in sets], pa.binary())})

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, n, m = (batch.column(c).to_pylist() for c in ("x", "y", "n", "m"))
            keep = [least_difference(p, q) * (100 + percent) <= (100 - percent) * (k + l) for p, q, k, l in zip(x, y, n, m, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = docs.join(wanted, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(collect, "doc_id long, n long, bitmap binary, shingles binary")
    sets = materialize(sets, "shingle-sets")
    maps = sets.select("doc_id", "n", "bitmap")
    close = pairs.join(maps.toDF("a", "n", "x"), "a").join(maps.toDF("b", "m", "y"), "b").select("a", "b", "n", "m", "x", "y")
    close = materialize(close.mapInArrow(bound, "a long, b long"), "close-pairs")
    sets = sets.select("doc_id", "shingles")
    both = close.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
    return both.mapInArrow(intersect, "a long, b long")


def join_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles (size of its set) and component_id,
    the smallest doc_id that it reaches over links, itself included.

    Two documents link if their sets of n-grams of `words` words, A-Z in lower case, have
    100 * intersection >= `percent` * union. A text of fewer words is one n-gram;
    NULL, empty and blank texts have none and link with nothing. doc_id should be unique:
    rows that share one are the same node; a row without one links with nothing.
    Other columns are left out.
    """
    sets = materialize(described(docs, words), "shingle-counts")
    filled = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = docs.select("doc_id", "text").join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    own = materialize(tiled(firsts, words, percent), "distinct-sets")
    signed = materialize(own.select("doc_id", "n_shingles", "signature"), "signatures")

    tiles = materialize(tile_rows(own), "tiles")
    discard(own)

    # One likely link for each document: of those next to it or first in a tile, the one met in most tiles.
    near = tiles.select(F.explode(F.array("first", "before")).alias("a"), F.col("doc_id").alias("b")).where("a <> b")
    near = near.groupBy("a", "b").agg(F.count(F.lit(1)).alias("times")).groupBy("b").agg(F.max_by("a", F.struct("times", "a")).alias("a"))
    near = near.join(signed.alias("x"), F.expr("a = x.doc_id")).join(signed.alias("y"), F.expr("b = y.doc_id")).where(may_link("x", "y", percent))
    links = materialize(linked(docs, materialize(near.select("a", "b"), "near-pairs"), words, percent), "near-links")
    groups = components(links)

    # All other pairs that share a tile, unless they are in one group already.
    of = groups.select(F.col("node").alias("doc_id"), "component")
    common = (F.col("docs") > COMMON).alias("common")
    placed = telling_tiles(tiles.select("tile", "doc_id", "room", "docs")).select("tile", "doc_id", common).join(of, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    placed = materialize(placed, "grouped-tiles")
    discard(tiles)
    mixed_tiles = placed.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("tile")
    step = TILE_BITS // 64
    folded = ", ".join(" ^ ".join(f"signature[{k}]" for k in range(i, BITS // 64, step)) for i in range(step))
    placed = placed.join(mixed_tiles, "tile", "left_semi")
    crowded = materialize(placed.where("common").select("doc_id", "component").distinct(), "crowded")
    open_tiles = placed.where("NOT common").join(signed.selectExpr("doc_id", "n_shingles", f"array({folded}) AS folded"), "doc_id")
    shared = F.expr("x.tile = y.tile AND x.component < y.component") & may_link("x", "y", percent, "folded", TILE_BITS)
    rest = open_tiles.alias("x").join(open_tiles.alias("y"), shared).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    rest = rest.unionByName(pairs_of_rare(materialize(rare_tiles(docs, crowded, words, percent), "rare-tiles"))).distinct()
    rest = rest.join(signed.alias("x"), F.expr("a = x.doc_id")).join(signed.alias("y"), F.expr("b = y.doc_id")).where(may_link("x", "y", percent))
    rest = materialize(rest.select("a", "b"), "other-pairs")
    found = components(links.unionByName(linked(docs, rest, words, percent)))

    classes = classes.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
    classes = classes.select("whole", F.col("n_shingles").alias("n"), F.coalesce("component", "first_id").alias("component"))
    return (
        sets.select("doc_id", "n_shingles", "whole")
        .join(classes.withColumnRenamed("whole", "_whole"), F.expr("whole = _whole AND n_shingles = n AND doc_id IS NOT NULL"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` with the smallest doc_id of each group that `join_similar` finds,
    one row for each doc_id and text. Rows without a doc_id stay, and so do all texts of a
    doc_id that has several, since it doesn't tell which of them has near copies."""
    first = join_similar(docs, words, percent).where("doc_id = component_id").select("doc_id")
    shared = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("a"), F.max(F.xxhash64("text")).alias("b"))
    first = first.unionByName(shared.where("NOT a <=> b").select("doc_id")).distinct()
    row = next(name for k in range(len(docs.columns) + 1) if (name := f"row{k}") not in map(str.lower, docs.columns))
    one = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    kept = docs.where("doc_id IS NOT NULL").join(first, "doc_id", "left_semi").withColumn(row, F.row_number().over(one)).where(F.col(row) == 1)
    return kept.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))
