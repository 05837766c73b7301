"""From raw documents to the token ids that a training run reads.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. Its result is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import curriculum, repetition, shingle_join, site_lines, word_lexicon
from ledgerlens.llm.queries import documents, tokenizer_file
from ledgerlens.sources.storage import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are very short or repeat themselves too much."""
    return repetition.drop_repetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out the lines that a source repeats in many of its documents."""
    cleaned = site_lines.drop_boilerplate(docs, "doc_id", "source")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.drop_near_copies(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights, in training order."""
    return curriculum.training_order(docs, curriculum.mix(docs))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document of the mix, with digests of them and of what they decode to.

    `position` sorts them in training order. That is the order of the mix's files and of the
    rows in them, which a reader of several files does not keep.
    """
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("int")
    position = F.struct(number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = docs.select("doc_id", "text", position.alias("position"))
    return word_lexicon.encode_and_decode(placed, tokenizer_file("word_bpe_49k.json"), ids=True, beside=("position",))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
