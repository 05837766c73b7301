"""Mixing sources to target weights over the course of training.

Every source has a target, the number of words that training takes from it, and a
schedule, how that demand is spread over time. The integral of the schedule is the
source's cumulative demand; turned round, it gives each document of the source the
moment at which its words are needed. Sorting by that moment mixes the sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialize

#: Weights of the sources by their place in order, repeating.
WEIGHTS = (5, 2, 1)
#: Training takes no document more often than this.
MOST_REPEATS = 3
#: Relative demand at the start and the end of training, by a source's place in order, repeating.
SCHEDULES = ((1.0, 1.0), (0.5, 1.5), (1.5, 0.5))
#: Documents of a source are summed up in so many groups, so that a large source is not one task.
GROUPS = 1024
#: Training is sorted in so many stretches of equal length.
STRETCHES = 1 << 14


def word_count(text: Column) -> Column:
    """Words, runs of anything but white space (blank, tab to carriage return); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """source, place, source_size and target of every source.

    The targets share the words of all sources by weight. One that would need its
    documents more than `most` times stops there, and the others share what is left.
    With sources in order of size per weight, those that stop come first. What a unit
    of weight gets rises with every one of them and falls after, so its maximum is the
    share of all sources that don't stop. Sources are ordered by code point, NULL last.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), "place")
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    by_place = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = most * F.col("source_size")
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(order) - 1)
        .withColumn("weight", by_place)
        .withColumn("unit", (F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
                    / F.sum("weight").over(after))
        .withColumn("unit", F.max("unit").over(everything))
        .select("source", "place", "source_size", F.least(limit.cast("double"), F.col("unit") * F.col("weight")).alias("target"))
    )


def demand_time(share: Column, place: Column, schedules: tuple[tuple[float, float], ...] = SCHEDULES) -> Column:
    """The moment, from 0 to 1, by which a source's cumulative demand reaches `share` of its target.

    Demand that runs from a to b in a straight line sums up to (a t + (b - a) t^2 / 2) / ((a + b) / 2)
    by time t; this is the root of that.
    """
    when = None
    for k, (a, b) in enumerate(schedules):
        area = share * (a + b) / 2
        time = area / a if a == b else (F.sqrt(F.lit(a * a) + 2 * (b - a) * area) - a) / (b - a)
        test = place % len(schedules) == k
        when = F.when(test, time) if when is None else when.when(test, time)
    return when


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, schedules: tuple[tuple[float, float], ...] = SCHEDULES,
        most: int = MOST_REPEATS) -> DataFrame:
    """One row per row of `docs`: doc_id, source, size, source_size, target, taken, times, and
    positions, the moment of training (0 to 1) of each time that the document is taken.

    A source's documents stand in an order given by a hash. Its target makes whole
    rounds through all of them and then a part of one: those documents whose middle
    lies in that part are taken once more. So a source's words miss its target by
    less than a document. Documents without words, NULL texts among them, are not
    taken. Results depend on the rows alone, not on how they are partitioned;
    repeated rows of one doc_id and text are documents of their own.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("draw")), "sizes")
    sizes = sizes.withColumn("bucket", F.pmod("draw", F.lit(GROUPS)))
    groups = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("group_size"))
    past = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("group_size").over(past), F.lit(0)))
    groups = groups.alias("g").join(source_targets(sizes, weights, most).alias("t"), F.expr("g.source <=> t.source"))
    groups = groups.select("g.source", "bucket", "before", "place", "source_size", "target")
    inner = Window.partitionBy("s.source", "s.bucket").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = sizes.alias("s").join(groups.alias("g"), F.expr("s.source <=> g.source AND s.bucket = g.bucket"))
    middle = F.col("before") + F.sum("size").over(inner) - F.col("size") / 2
    rounds = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    part = F.col("target") - F.col("rounds") * F.col("source_size")
    times = F.when(F.col("size") == 0, 0).otherwise(F.col("rounds") + (F.col("middle") < part).cast("long"))
    shares = F.transform(
        F.sequence(F.lit(0), F.col("times") - 1),
        lambda k: demand_time(F.least((k * F.col("source_size") + F.col("middle")) / F.col("target"), F.lit(1.0)), F.col("place"), schedules))
    return (
        placed.select("doc_id", "s.source", "size", "place", "source_size", "target", "draw", middle.alias("middle"), rounds.alias("rounds"))
        .withColumn("times", times.cast("int"))
        .withColumn("positions", F.when(F.col("times") > 0, shares).otherwise(F.array().cast("array<double>")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times", "positions", "draw")
    )


def with_places(mixed: DataFrame) -> DataFrame:
    """The rows of `mixed` with `places`: where each time that a document is taken stands
    among all of the training run, sorted by moment and counted from 0.

    Moments are sorted within short stretches of training, so that no task sorts them all.
    """
    mixed = materialize(mixed, "mix")
    row = F.struct(*[F.col(f"`{c}`") for c in mixed.columns])
    taken = mixed.where("times > 0").select(row.alias("row"), F.explode("positions").alias("moment"))
    taken = taken.withColumn("stretch", F.floor(F.col("moment") * STRETCHES))
    past = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = taken.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).select("stretch", F.coalesce(F.sum("n").over(past), F.lit(0)).alias("before"))
    order = Window.partitionBy("stretch").orderBy("moment", "row.doc_id", "row.draw")
    placed = taken.withColumn("nth", F.row_number().over(order)).join(before, "stretch")
    placed = placed.groupBy("row").agg(F.sort_array(F.collect_list(F.col("before") + F.col("nth") - 1)).alias("places")).select("row.*", "places")
    return placed.unionByName(mixed.where("times = 0").withColumn("places", F.array().cast("array<long>")))


def training_order(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of `docs` as often as the mix takes them, in the order of training. Rows that
    repeat a doc_id and text share the positions that the mix gives them, each one once."""
    taken = mixed.where("times > 0").select("doc_id", "draw", F.explode("positions").alias("moment"))
    # Whole numbers, as a window compares fractions in another form than a range does and would shuffle rows out of order.
    taken = taken.select("doc_id", "draw", F.floor(F.col("moment") * 2**52).alias("at")).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("doc_id", "text").alias("draw"))
    rows = rows.alias("r").join(taken.alias("t"), F.expr("r.row.doc_id <=> t.doc_id AND r.draw = t.draw")).select("row", "t.*")
    # The range keeps equal positions together, so finding repeated rows takes no further shuffle.
    once = Window.partitionBy("at", "doc_id", "draw").orderBy(F.xxhash64("row", "at"))
    ordered = rows.repartitionByRange("at").withColumn("nth", F.row_number().over(once)).where("nth = 1").sortWithinPartitions("at", "doc_id")
    return ordered.select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
