"""Removing passages that occur more than once in the corpus.

Every byte that a string of LENGTH bytes covers goes if that string starts at
another place too, in the same document or another. The strings are told apart as
by prefix doubling over a suffix array: places are sorted by what stands first,
those whose beginning is unique drop out, and the rest are ranked again by more
text until they are unique or LENGTH bytes are equal.

Ranking every byte of a corpus would sort as many rows as it has bytes. Instead
neighbouring places share a row. Each string is filed under its anchor, the place
in its first half whose next few bytes have the least hash. Equal strings have
equal anchors, and some fifty strings in a row have the same one. So

1. rows are ranked by the half string at the anchor, which all their strings
   hold, and rows with a unique one are dropped;
2. rows are ranked by all text that their strings cover. Where that is equal,
   so are all strings, and the whole row is settled;
3. only rows left over, at the ends of repeated passages, are ranked string by
   string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text_blocks import Block, SpanHashes, blocks, mixed
from ledgerlens.sources.storage import discard, materialize

LENGTH = 200
GRAM = 16


def anchored_rows(block: Block, hashes: SpanHashes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first and last start of the strings that share an anchor, and the anchor."""
    reach = length // 2 + 1
    gram = min(GRAM, length - reach + 1)
    n = len(block.data)
    if n < length:
        none = np.empty(0, np.int64)
        return none, none, none
    at = np.arange(n - gram + 1)
    least = (hashes.of(at, at + gram) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while width < reach:  # the least of `width` neighbours gives that of twice as many
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = n - length + 1
    anchor = (least[:starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    steps = np.zeros(n + 2, np.int64)  # a string may not run over its document's end
    np.add.at(steps, np.maximum(block.offsets[1:] - length + 1, block.offsets[:-1]), 1)
    np.add.at(steps, block.offsets[1:], -1)
    whole = np.cumsum(steps)[:starts] == 0
    change = anchor[1:] != anchor[:-1]
    first, last = whole.copy(), whole.copy()
    first[1:] &= change | ~whole[:-1]
    last[:-1] &= change | ~whole[1:]
    first = np.flatnonzero(first)
    return first, np.flatnonzero(last), anchor[first]


def anchored_classes(docs: DataFrame, length: int) -> DataFrame:
    """Rows of equal text, put together within a block: half (hash of the half string at
    the anchor), text (hash of all that the row's strings cover), key and place of one of
    them, and in `more` the keys and places of all if there are several.

    A place is the first start in its document times 65536, plus the number of further starts.
    """

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes = SpanHashes(block.data)
                first, last, anchor = anchored_rows(block, hashes, length)
                if not len(first):
                    continue
                half = hashes.of(anchor, anchor + length - length // 2)
                text = mixed(hashes.of(first, last + length) + (anchor - first).astype(np.uint64))
                document = block.documents_of(first)
                key = batch.column("key").to_numpy()[block.first : block.last][document]
                place = (first - block.offsets[document]) * 65536 + last - first
                codes, _ = pd.factorize(text)
                several = np.bincount(codes)[codes] > 1
                order = np.flatnonzero(several)[np.argsort(codes[several], kind="stable")]
                cuts = np.flatnonzero(np.diff(codes[order])) + 1
                groups = np.split(np.stack([key[order], place[order]], axis=1), cuts) if len(order) else []
                one = np.concatenate([np.flatnonzero(~several), order[np.concatenate([[0], cuts])] if len(order) else order])
                more = [None] * int((~several).sum()) + [g.astype("<i8").tobytes() for g in groups]
                yield pa.RecordBatch.from_pydict({
                    "half": half[one].view(np.int64), "text": text[one].view(np.int64), "key": key[one], "place": place[one],
                    "more": pa.array(more, pa.binary())})

    return docs.select("key", "text").mapInArrow(rank, "half long, text long, key long, place long, more binary")


def ranked_rows(classes: DataFrame) -> DataFrame:
    """Classes whose half string is not unique, with `settled`, whether all their strings are
    repeated, and `compare`, whether they have to be compared string by string."""
    by_half, by_text = Window.partitionBy("half"), Window.partitionBy("half", "text")
    return (
        classes.withColumn("halves", F.count(F.lit(1)).over(by_half))
        .where("halves > 1 OR more IS NOT NULL")
        .withColumn("rank", F.row_number().over(by_text.orderBy("key", "place")))
        .withColumn("settled", F.col("more").isNotNull() | (F.count(F.lit(1)).over(by_text) > 1))
        .withColumn("open", F.count_if(~F.col("settled")).over(by_half))
        .withColumn("compare", (F.col("halves") > 1) & (F.col("open") > 0) & (~F.col("settled") | (F.col("rank") == 1)))
        .select("half", "key", "place", "more", "settled", "compare")
    )


def settled_spans(rows: DataFrame, length: int) -> DataFrame:
    """key, start and stop of the text that settled rows cover."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column("more").drop_null()
            both = np.frombuffer(b"".join(packed.to_pylist()), "<i8").reshape(-1, 2)
            alone = batch.filter(batch.column("more").is_null())
            key = np.concatenate([alone.column("key").to_numpy(), both[:, 0]])
            place = np.concatenate([alone.column("place").to_numpy(), both[:, 1]])
            start = place >> 16
            yield pa.RecordBatch.from_pydict({"key": key, "start": start, "stop": start + (place & 65535) + length})

    return rows.where("settled").select("key", "place", "more").mapInArrow(unpack, "key long, start long, stop long")


def compared_spans(docs: DataFrame, rows: DataFrame, length: int) -> DataFrame:
    """key, start and stop of the repeated strings of the rows to compare. Every string is a row
    of hashes and is counted by itself, so a half string that many documents share is no task of its own."""
    wanted = rows.where("compare").groupBy("key").agg(F.collect_list(F.struct("half", "place", "settled")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                lists = batch.column("wanted").slice(block.first, block.last - block.first)
                document = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                half, place, settled = lists.flatten().flatten()
                place = place.to_numpy()
                strings = (place & 65535) + 1
                row = np.repeat(np.arange(len(place)), strings)
                start = (place >> 16)[row] + np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
                at = block.offsets[document[row]] + start
                yield pa.RecordBatch.from_pydict({
                    "half": half.to_numpy()[row], "string": SpanHashes(block.data).of(at, at + length).view(np.int64),
                    "settled": settled.to_numpy(zero_copy_only=False)[row],
                    "key": batch.column("key").to_numpy()[block.first : block.last][document[row]], "start": start})

    texts = docs.join(wanted, "key").select("key", "text", "wanted")
    strings = materialize(texts.mapInArrow(cut, "half long, string long, settled boolean, key long, start long"), "open-strings")
    times = F.sum(F.when(F.col("settled"), 2).otherwise(1))  # a settled row stands for several
    # Written, so that the join below can split a string that very many documents hold.
    again = materialize(strings.groupBy("half", "string").agg(times.alias("times")).where("times > 1").select("half", "string"), "repeated-strings")
    spans = strings.where("NOT settled").join(again, ["half", "string"]).select("key", "start", (F.col("start") + length).alias("stop"))
    spans = materialize(spans, "compared-spans")
    discard(strings, again)
    return spans


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH, keep_bytes: bool = False) -> DataFrame:
    """One row per row of `docs`: doc_id, n_bytes, n_removed, n_spans (maximal removed
    runs) and kept_sha256 of the bytes left; with `keep_bytes` also kept, those bytes.

    Texts are read as UTF-8, NULL as empty. Matches never run from one document into
    the next. Repeated rows are copies like any others, so both lose what they share.
    Columns other than doc_id and text are left out. `length` is 2 at least.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    rows = materialize(ranked_rows(anchored_classes(texts, length)), "repeated-rows")
    compared = compared_spans(texts, rows, length)
    spans = settled_spans(rows, length).unionByName(compared)
    spans = materialize(spans.groupBy("key").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")), "repeated-spans")
    discard(rows, compared)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_bytes

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, stops = batch.column("starts"), batch.column("stops")
            out: list[tuple] = []
            for block in blocks(batch.column("text")):
                for i in range(block.last - block.first):
                    data = block.data[block.offsets[i] : block.offsets[i + 1]]
                    removed = spans = 0
                    if (a := starts[block.first + i].values) is not None:
                        n = len(data) + 1
                        steps = np.bincount(a.to_numpy(), minlength=n) - np.bincount(stops[block.first + i].values.to_numpy(), minlength=n)
                        gone = np.cumsum(steps[:-1]) > 0
                        removed, spans = int(gone.sum()), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
                        data = data[~gone]
                    kept = data.tobytes()
                    out.append((len(kept) + removed, removed, spans, hashlib.sha256(kept).hexdigest(), *[kept] * keep_bytes))
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept"] * keep_bytes]
            if out:
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").cast(pa.int64()), **dict(zip(names, map(list, zip(*out, strict=True)), strict=True))})

    return texts.join(spans, "key", "left").select("doc_id", "text", "starts", "stops").mapInArrow(remove, schema)
