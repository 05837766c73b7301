"""The pipeline over documents: every stage works on what the one before kept."""

import os

import pytest

import corpus_pipeline
from ledgerlens.llm import curriculum, repetition
from ledgerlens.sources.storage import materialize
from tests.llm import samples

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def stages(spark, docs):
    out = [docs]
    for _, stage in corpus_pipeline.STAGES:
        out.append(materialize(stage(spark, out[-1], ""), "stage-test"))
    return out


def test_stages_hand_documents_on(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    given, clean, lines, distinct, mixed, tokens = stages(spark, docs)
    for each in (clean, lines, distinct, mixed):
        assert each.dtypes == given.dtypes
    kept = {r.doc_id for r in repetition.repetition_rules(docs).where("kept").collect()}
    ids = lambda df: [r.doc_id for r in df.select("doc_id").collect()]
    assert set(ids(clean)) == kept == set(ids(lines))
    assert len(ids(distinct)) == len(set(ids(distinct))) and set(ids(distinct)) < kept
    assert set(ids(mixed)) <= set(ids(distinct))
    assert sorted(ids(tokens)) == sorted(ids(mixed)) and tokens.where("n_tokens <> size(ids)").count() == 0


def test_positions_follow_the_order_of_training(spark):
    """Made-up documents whose mix takes several files."""
    docs = materialize(samples.table(spark, [(i, samples.sentence(i, 5 + i * 7 % 90), "en", "abc"[i % 3], 1) for i in range(300)]), "order-test")
    moments = [(at, r.doc_id) for r in curriculum.mix(docs).collect() for at in r.positions]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        mixed = materialize(corpus_pipeline.source_mix(spark, docs, ""), "order-test")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(mixed.inputFiles()) > 1
    tokens = corpus_pipeline.token_ids(spark, mixed, "")
    assert [r.doc_id for r in tokens.orderBy("position").collect()] == [doc for _, doc in sorted(moments)]


@pytest.mark.parametrize("rows", [samples.ODD, []])
def test_odd_and_no_documents(spark, rows):
    assert len(stages(spark, samples.table(spark, rows, n_words="1"))) == 6


def test_whole_run(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).count() > 0
