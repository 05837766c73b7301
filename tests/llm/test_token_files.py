"""Token files hold what the tokenizers library gives, in order, and can be read by place."""

import os
import struct
import zlib

import numpy as np
import pytest

from ledgerlens.llm import token_files
from ledgerlens.llm.word_tokens import load_tokenizer
from ledgerlens.sources.storage import scratch_path
from tests.llm import samples

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no tokenizer files")


def test_files_hold_every_document_in_order(spark, small_dir):
    docs = samples.table(spark, shard="1", start="2").select("doc_id", "text", "shard", "start").where("doc_id IS NULL OR doc_id <> 8")
    more = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id + 1000 AS doc_id", "text")
    docs = docs.unionByName(more, allowMissingColumns=True)
    shards = token_files.write_token_files(docs, scratch_path(spark, "token-test"), PATH, end_id=0, shards=5)
    want, start, flat = [], 0, []
    for r in sorted(docs.select("doc_id", "text").collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id):
        ids = load_tokenizer(PATH).encode(r.text or "", add_special_tokens=False).ids + [0]
        want.append((r.doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
        flat += ids
    got = [tuple(r) for r in token_files.read_token_files(spark, shards).orderBy("start").collect()]
    assert got == want
    assert len(shards) > 1
    whole = np.concatenate([np.memmap(s.path.removeprefix("file://") + ".ids", "<u2", "r") for s in shards])
    assert whole.tolist() == flat
    assert [s.base for s in shards] == np.cumsum([0, *(s.tokens for s in shards[:-1])]).tolist()


def test_no_documents(spark):
    shards = token_files.write_token_files(samples.table(spark).limit(0), scratch_path(spark, "token-test"), PATH, end_id=0)
    assert shards == [] and token_files.read_token_files(spark, shards).count() == 0
