"""Removal of repeated passages against a table of all strings."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import repeated_passages
from ledgerlens.sources.storage import materialize
from tests.llm import samples


def plain(rows, length):
    data = [(key, (text or "").encode()) for key, text in rows]
    times = Counter(d[i : i + length] for _, d in data for i in range(len(d) - length + 1))
    out = []
    for key, d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((-1 if key is None else key, len(d), len(d) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def found(docs, length, **options):
    got = repeated_passages.drop_repeated_passages(docs, length, **options).collect()
    return sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got)


@pytest.mark.parametrize("length", [2, 7, 20, 61])
def test_short_strings_over_few_letters(spark, length):
    pick = random.Random(length)
    letters = "ab" if length > 7 else "abcdefghijklmnopqrstuvwxyzé"
    passages = ["".join(pick.choice(letters) for _ in range(pick.randrange(3 * length))) for _ in range(12)]
    rows = []
    for i in range(60):
        parts = [pick.choice(passages) if pick.random() < 0.3 else "".join(pick.choice("abcdefgh" + letters) for _ in range(pick.randrange(2 * length))) for _ in range(4)]
        rows.append((i, "".join(parts)))
    rows += [(60, None), (61, ""), (62, "a" * 5 * length), (None, "b" * length)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert found(docs, length) == plain(rows, length)


def test_documents_at_full_length(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").repartition(4)
    rows = [tuple(r) for r in docs.collect()]
    assert found(docs, 200) == plain(rows, 200)


def test_a_notice_on_every_document_is_many_tasks_work(spark):
    """Made-up documents that begin alike and go on differently."""
    notice = samples.sentence(1, 60)[:240]
    rows = [(i, notice + samples.sentence(2 + i, 60)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    assert found(docs, 200) == plain(rows, 200)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        texts = materialize(docs.withColumn("key", F.xxhash64("doc_id", "text")), "notice-test")
        open_rows = materialize(repeated_passages.ranked_rows(repeated_passages.anchored_classes(texts, 200)), "notice-test")
        spans = repeated_passages.compared_spans(texts, open_rows, 200)
        work = [r.n for r in spans.groupBy(F.spark_partition_id()).agg(F.sum(F.expr("stop - start - 199")).alias("n")).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(work) >= 400 and max(work) < sum(work) / 2


def test_odd_rows(spark):
    docs = samples.table(spark, key="1", half="2", place="'x'", starts="3")
    rows = [r[:2] for r in samples.ODD]
    assert found(docs, 200) == plain(rows, 200)
    assert found(docs.limit(0), 200) == []
    kept = repeated_passages.drop_repeated_passages(docs, 200, keep_bytes=True).where("doc_id = 7").first()
    assert bytes(kept.kept).decode() == dict(rows)[7]
