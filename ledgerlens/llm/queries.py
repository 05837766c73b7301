"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import curriculum, filter_audit, language, license_scan, repeated_passages, repetition, shingle_join, site_lines, token_files, toxicity, vector_codes, vector_links, word_lexicon
from ledgerlens.sources.storage import materialize, scratch_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's text without the lines that its site repeats: page_id, host, text, n_dropped."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    texts = pages.select("page_id", site_lines.page_host(F.col("url")).alias("host"), site_lines.page_text(F.col("html")).alias("text"))
    texts = materialize(texts, "page-texts")  # taking a page apart costs more than reading its text again
    return site_lines.drop_boilerplate(texts, "page_id", "host")


def word_level_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return word_lexicon.encode_and_decode(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"))


def passages_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 200 bytes that stand anywhere else too."""
    return repeated_passages.drop_repeated_passages(documents(spark, data_dir))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read every document's place and checksum back from them."""
    folder = scratch_path(spark, "token-files")
    shards = token_files.write_token_files(documents(spark, data_dir), folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, shards)


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document repeats itself, and whether it is kept."""
    return repetition.repetition_rules(documents(spark, data_dir).select("doc_id", "text")).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a training run takes, when, and at which places of its order."""
    mixed = curriculum.with_places(curriculum.mix(documents(spark, data_dir)))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "positions", "places")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_links.link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those whose language is known."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    model = language.LanguageModel.fit(docs.where(~held_out), vocabulary)
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify(rows, model).select("doc_id", "held_out", "lang_pred", "score")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word sequences are nine tenths alike."""
    return shingle_join.join_similar(documents(spark, data_dir), words=3, percent=90)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document."""
    return license_scan.scan_licenses(documents(spark, data_dir).select("doc_id", "text")).drop("text")


def filter_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from every source's documents in each order they may run in."""
    return filter_audit.audit_filters(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of eight parts for every embedding, and how far it is from it."""
    return vector_codes.encode_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet")).drop("label")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels."""
    docs = documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.ToxicityModel.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return toxicity.score_texts(rows, model).select("doc_id", "held_out", "score", "predicted")
