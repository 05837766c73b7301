"""How filters over documents overlap: what each removes in every order they may run in.

A transducer reads the texts once. A table gives each byte its class, and a second
one says for the classes of two neighbours what is to be done: begin a word, end it,
count a capital, a code point or a symbol. The state after a byte depends on that
byte alone, so both tables are applied to whole blocks at once. The words' places go
into a hash table that compares the words themselves before it calls two equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text_blocks import Block, SpanHashes, blocks
from ledgerlens.sources.storage import materialize

FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"

# Classes of bytes. A document's edge counts as white space.
_SPACE, _OTHER, _CAPITAL, _SYMBOL, _INNER = range(5)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = _SPACE
_CLASS[ord("A") : ord("Z") + 1] = _CAPITAL
_CLASS[list(SYMBOLS)] = _SYMBOL
_CLASS[0x80:0xC0] = _INNER  # the second and later bytes of a code point

# What the step from one class to the next does, as bits.
BEGIN, END, CAPITAL, POINT, SYMBOL = 1, 2, 4, 8, 16
_ACTION = np.zeros((5, 5), np.uint8)
_ACTION[_SPACE, 1:] |= BEGIN
_ACTION[1:, _SPACE] |= END
_ACTION[:, _CAPITAL] |= CAPITAL
_ACTION[:, :_INNER] |= POINT
_ACTION[:, _SYMBOL] |= SYMBOL

COUNTS = ("words", "distinct_words", "capitals", "points", "symbols")


def _equal(padded: np.ndarray, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the spans of `length` bytes at a and b hold the same bytes, eight of them at a time.
    padded: the text and at least seven more bytes."""
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    same, at = np.ones(len(a), bool), np.arange(len(a))
    for done in range(0, int(length.max(initial=0)), 8):
        at = at[same[at] & (length[at] > done)]
        beyond = (8 * np.maximum(done + 8 - length[at], 0)).astype(np.uint64)
        same[at] = (eight[a[at] + done] ^ eight[b[at] + done]) << beyond == 0
    return same


def first_of_equal(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, document: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each word whether it is the first one like it in its document.

    All words look for a place in an open hash table at once: a free one is taken, one
    that holds the same word of the same document ends the search, at any other the
    word goes on to the next place."""
    size = 1 << max(4, int(2 * len(starts)).bit_length())
    table = np.full(size, len(starts))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    place = ((hashes ^ (document.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) >> np.uint64(20)).astype(np.int64) & (size - 1)
    new, open_ = np.zeros(len(starts), bool), np.arange(len(starts))
    while len(open_):
        free = open_[table[place[open_]] == len(starts)]
        table[place[free[::-1]]] = free[::-1]  # of several words the first one gets the place
        new[free] = table[place[free]] == free
        holder = table[place[open_]]
        length = ends[open_] - starts[open_]
        maybe = np.flatnonzero((document[holder] == document[open_]) & (ends[holder] - starts[holder] == length))
        found = np.zeros(len(open_), bool)
        found[maybe] = _equal(padded, starts[open_[maybe]], starts[holder[maybe]], length[maybe])
        open_ = open_[~found]
        place[open_] = (place[open_] + 1) & (size - 1)
    return new


def measure_block(block: Block) -> dict[str, np.ndarray]:
    """The COUNTS of each document of the block."""
    docs = block.last - block.first
    # One more white space before each document, so that no state passes from one to the next.
    kinds = np.zeros(len(block.data) + docs + 1, np.uint8)
    where = np.arange(len(block.data)) + np.repeat(np.arange(1, docs + 1), np.diff(block.offsets))
    kinds[where] = _CLASS[block.data]
    action = np.zeros(len(kinds), np.uint8)
    action[1:] = _ACTION[kinds[:-1], kinds[1:]]
    edge = block.offsets + np.arange(docs + 1)
    action[edge] &= END
    total = lambda bit: np.diff(np.concatenate([[0], np.cumsum((action & bit) != 0)])[edge])
    starts, ends = np.flatnonzero(action & BEGIN), np.flatnonzero(action & END)
    document = np.searchsorted(edge, starts, side="right") - 1
    starts, ends = starts - document - 1, ends - document - 1
    new = first_of_equal(block.data, starts, ends, document, SpanHashes(block.data).of(starts, ends))
    distinct = np.bincount(document[new], minlength=docs)
    return dict(zip(COUNTS, (np.bincount(document, minlength=docs), distinct, total(CAPITAL), total(POINT), total(SYMBOL)), strict=True))


def measure_texts(docs: DataFrame) -> DataFrame:
    """Every row of `docs` with COUNTS in place of its text: words (runs of anything but
    white space), different ones, capitals A-Z, code points, and characters of SYMBOLS.
    A NULL text counts as an empty one; columns of `docs` of these names are replaced."""
    kept = docs.drop(*COUNTS)
    others = [f for f in kept.schema if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), *(f"{c} long" for c in COUNTS)])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                counts = measure_block(block)
                own = batch.select([f.name for f in others]).slice(block.first, block.last - block.first)
                yield pa.RecordBatch.from_arrays([*own.columns, *(pa.array(counts[c], pa.int64()) for c in COUNTS)], [*own.schema.names, *COUNTS])

    return kept.mapInArrow(measure, schema)


def row_failures() -> Column:
    """The filters that look at a document alone, as bits: A few words, B repeated words, C capitals, D symbols."""
    fails = (F.col("words") < 50, 100 * F.col("distinct_words") < 65 * F.col("words"), 100 * F.col("capitals") > 5 * F.col("points"), F.col("symbols") > 0)
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and by the set of filters that they fail: part, fails (a bit for
    each of FILTERS), docs, good and toxic ones.

    Documents with equal texts fail A to D alike. Of those only the one with the least
    doc_id passes E; they meet as counts, one for each part and label, never as rows.
    """
    known = labels.groupBy(F.col("doc_id").alias("of")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = measure_texts(rows.withColumn("digest", F.unhex(F.sha2("text", 256)))).select("doc_id", "part", "digest", row_failures().alias("fails"))
    rows = rows.join(known, F.col("doc_id") == F.col("of"), "left")
    good, toxic = (F.coalesce(F.col(c) == 1, F.lit(False)) for c in ("quality", "toxic"))
    alike = rows.groupBy("digest", "part", "fails", good.alias("is_good"), toxic.alias("is_toxic")).agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("least"))
    order = Window.partitionBy("digest").orderBy(F.col("least").asc_nulls_last(), "part", "is_good", "is_toxic")
    alike = alike.withColumn("first", (F.row_number().over(order) == 1).cast("long"))
    split = F.array(F.struct("fails", F.col("first").alias("docs")), F.struct((F.col("fails") + 16).alias("fails"), (F.col("docs") - F.col("first")).alias("docs")))
    each = alike.select("part", "is_good", "is_toxic", F.explode(split).alias("s")).where("s.docs > 0")
    of = lambda flag: F.sum(F.when(F.col(flag), F.col("s.docs")).otherwise(0))
    return each.groupBy("part", F.col("s.fails").alias("fails")).agg(
        F.sum("s.docs").alias("docs"), of("is_good").alias("good"), of("is_toxic").alias("toxic"))


def turns() -> list[tuple[int, int, int]]:
    """Each filter with each set of filters that may run before it, as bits, and in how many orders that is so."""
    rest = len(FILTERS) - 1
    return [(k, before, factorial(before.bit_count()) * factorial(rest - before.bit_count()))
            for k in range(len(FILTERS)) for before in range(1 << len(FILTERS)) if not before >> k & 1]


def steps_of_orders() -> list[tuple[str, int, int, int]]:
    """Every order of the filters and step of it, with the step's filter and those before it as bits."""
    return [("".join(FILTERS[k] for k in order), step + 1, k, sum(1 << j for j in order[:step]))
            for order in permutations(range(len(FILTERS))) for step, k in enumerate(order)]


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step of the order.

    kept, removed: documents of the part after the step, and those it takes out.
    redundant: they fail the step's filter, but were gone before. unique_fails: they fail
    this filter only. good_lost, toxic_lost: those removed with quality or toxic 1.
    shapley: what the filter removes, summed over all orders.

    docs: doc_id, text, source; labels: doc_id, quality, toxic; other columns are left
    aside. A NULL text is an empty one; a NULL source and an empty one make one part. A
    document without labels is neither good nor toxic; of repeated labels the larger
    counts. Of rows with the same text and the same least doc_id one passes as the first.
    No documents, no rows.
    """
    counts = materialize(failure_counts(docs, labels), "filter-failures")
    each = F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(("filter", "before", "orders"), t, strict=True)]) for t in turns()])
    rows = counts.select("*", F.explode(each).alias("turn")).select("part", "fails", "docs", "good", "toxic", "turn.*")
    bit = F.expr("shiftleft(1, filter)")
    own, gone = F.col("fails").bitwiseAND(bit) != 0, F.col("fails").bitwiseAND(F.col("before")) != 0
    total = lambda what, when: F.sum(F.when(when, F.col(what)).otherwise(0))
    rows = rows.groupBy("part", "filter", "before", "orders").agg(
        total("docs", ~own & ~gone).alias("kept"), total("docs", own & ~gone).alias("removed"), total("docs", own & gone).alias("redundant"),
        total("docs", F.col("fails") == bit).alias("unique_fails"),
        total("good", own & ~gone).alias("good_lost"), total("toxic", own & ~gone).alias("toxic_lost"))
    rows = rows.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter")))
    steps = docs.sparkSession.createDataFrame(steps_of_orders(), "filter_order string, step int, filter int, before int")  # 600 rows
    return rows.join(F.broadcast(steps), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
