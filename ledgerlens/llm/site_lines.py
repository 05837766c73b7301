"""Removing the lines that a site repeats on many of its pages.

Menus, notices and calls to subscribe stand on a large share of one site's pages,
while a line that is common in the whole corpus may be fine on a site where it is
rare. So each line is judged by its site: the pages of a host that hold the line,
divided by all pages of the host.

Copies of one article share all their lines too, but those are content. They differ from
menus in that their lines are long. Pages whose text is nearly all repeated long lines
therefore don't count, nor do those with nothing of their own: a line is boilerplate only
if the other pages of the host repeat it as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialize

#: A line is boilerplate on a host if more than this share of the host's pages holds it,
MOST_PAGES = 0.05
#: beyond doubt, by so many standard errors: what two pages of a hundred share may be chance, what two of two share hardly.
DOUBT = 1.0
#: A page is a copy if repeated lines of at least LONG_LINE characters make up this share of its text, or if it holds no other lines.
COPIED = 0.8
LONG_LINE = 40


_BLANK = " \t\n\x0b\f\r"


def trimmed_lines(text: Column) -> Column:
    """The lines of a text without the white space around them, which doesn't tell lines apart."""
    return F.transform(F.split(text, "\n", -1), lambda x: F.trim(x, F.lit(_BLANK)))


def line_keys(trimmed: Column) -> Column:
    """A hash of each line, NULL for blank ones; upper and lower case are apart."""
    return F.transform(trimmed, lambda x: F.when(x != "", F.xxhash64(x)))


def is_common(most: float, doubt: float) -> Column:
    """Whether `holding` of `pages` pages are more than a share of `most`, by the lower end of Wilson's interval."""
    n, share, z2 = F.col("pages"), F.col("holding") / F.col("pages"), doubt * doubt
    low = (share + z2 / (2 * n) - doubt * F.sqrt(F.greatest(share * (1 - share), F.lit(0.0)) / n + z2 / (4 * n * n))) / (1 + z2 / n)
    return (F.col("holding") > 1) & (low > most)


def boilerplate_lines(pages: DataFrame, most: float = MOST_PAGES, doubt: float = DOUBT) -> DataFrame:
    """For every page with such lines: key, host and `repeated`, the keys of its boilerplate lines.

    pages: key, host, lines, the line_keys, and widths, the length of each trimmed line. A page counts
    once for a line and once for its host, however often it repeats the line. Only keys of lines
    are shuffled, and each (host, line) is summed before the shuffle, so a host of any size costs no more.
    """
    own = F.array_distinct(F.filter(F.arrays_zip("lines", "widths"), lambda x: x["lines"].isNotNull()))
    lines = pages.select("key", "host", own.alias("own"))
    lines = lines.select("key", "host", F.aggregate("own", F.lit(0).cast("long"), lambda n, x: n + x["widths"]).alias("width"), F.explode("own").alias("own"))
    lines = lines.select("key", "host", "width", F.col("own.lines").alias("line"), F.col("own.widths").alias("part"))
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    held = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("holding")).where("holding > 1")
    repeated = held.alias("l").join(totals.alias("p"), F.expr("l.host <=> p.host")).where(is_common(most, doubt))
    repeated = repeated.select("l.host", "line")
    found = lines.alias("a").join(repeated.alias("b"), F.expr("a.line = b.line AND a.host <=> b.host")).select("a.*")
    page = Window.partitionBy("key", "host", "width")
    long_part = F.when(F.col("part") >= LONG_LINE, F.col("part")).otherwise(0)
    found = (
        found.repartition("key", "host", "width").groupBy("key", "host", "width", "line", "part").agg(F.count(F.lit(1)).alias("times"))
        .withColumn("copied", (F.sum(long_part).over(page) >= COPIED * F.col("width")) | (F.sum("part").over(page) == F.col("width")))
        .withColumn("first", F.col("line") == F.min("line").over(page))
        .select("key", "host", "line", "times", "copied", "first")
    )
    found = materialize(found, "repeated-lines")
    copies = found.where("copied AND first").groupBy("host").agg(F.sum("times").alias("copies"))
    others = totals.alias("p").join(copies.alias("c"), F.expr("p.host <=> c.host"), "left").select("p.host", (F.col("pages") - F.coalesce("copies", F.lit(0))).alias("pages"))
    held = found.where("NOT copied").groupBy("host", "line").agg(F.sum("times").alias("holding")).where("holding > 1")
    repeated = held.alias("l").join(others.alias("p"), F.expr("l.host <=> p.host")).where(is_common(most, doubt)).select("l.host", "line")
    found = found.alias("a").join(repeated.alias("b"), F.expr("a.line = b.line AND a.host <=> b.host"))
    return found.groupBy("a.key", "a.host").agg(F.collect_set("a.line").alias("repeated"))


def drop_boilerplate(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text",
                     most: float = MOST_PAGES, doubt: float = DOUBT) -> DataFrame:
    """Every row of `docs` with boilerplate lines taken out of its text, and n_dropped, how many those were.

    A NULL text stays NULL and drops nothing; pages without a host are one host of
    their own; rows that repeat a key and host lose the lines of each other's
    boilerplate. Blank lines stay, and so do articles that many pages copy. All columns stay; one named n_dropped is replaced.
    """
    columns = docs.drop("n_dropped").columns
    names = [F.col(key).alias("key"), F.col(host).alias("host")]
    lines = docs.select(*names, trimmed_lines(F.col(text)).alias("trimmed"))
    lines = lines.select("key", "host", line_keys(F.col("trimmed")).alias("lines"), F.transform("trimmed", F.length).alias("widths"))
    bad = boilerplate_lines(lines, most, doubt).toDF("bad_key", "bad_host", "repeated")
    pages = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), *names)
    given, repeated = F.col("p.row").getField(text), F.col("b.repeated")
    is_bad = lambda line: F.coalesce(F.array_contains(repeated, line), F.lit(False))
    marked = F.transform(line_keys(trimmed_lines(given)), is_bad)
    joined = pages.alias("p").join(bad.alias("b"), F.expr("p.key <=> b.bad_key AND p.host <=> b.bad_host"), "left")
    joined = joined.select("row", F.when(repeated.isNotNull(), marked).alias("marked"))
    whole = F.col("row").getField(text)
    kept = F.array_join(F.filter(F.split(whole, "\n", -1), lambda x, i: ~F.get(joined["marked"], i)), "\n")
    cleaned = F.when(joined["marked"].isNull(), whole).otherwise(kept)
    dropped = F.coalesce(F.size(F.filter(joined["marked"], lambda x: x)), F.lit(0)).cast("long")
    return joined.select(*[(cleaned if c == text else F.col("row").getField(c)).alias(c) for c in columns], dropped.alias("n_dropped"))


def page_text(html: Column) -> Column:
    """The lines of text that a web page shows: scripts, styles and comments go, tags that
    begin a new block break the line, the commonest character references are resolved."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, r"[^\S ]\s*| \s+", " ")
    text = F.regexp_replace(text, r"(?i)</?(p|div|li|ul|ol|h[1-6]|br|tr|table|nav|article|section|header|footer|title|head|body)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for name, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(name), F.lit(char))
    return F.trim(F.regexp_replace(text, r" *\n[ \n]*", "\n"), F.lit(" \n"))


def page_host(url: Column) -> Column:
    """The host of an address in lower case, NULL if it has none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
