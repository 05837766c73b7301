"""Encoding equals the tokenizers library's, word for word and text for text."""

import hashlib
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import word_lexicon
from ledgerlens.llm.text_blocks import blocks
from ledgerlens.llm.word_tokens import Encoder, load_tokenizer
from tests.llm import samples

WORDS, BYTES = (os.path.join(os.environ.get("TOKENIZER_DIR", ""), n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))
pytestmark = pytest.mark.skipif(not os.path.exists(WORDS), reason="TOKENIZER_DIR names no tokenizer files")
ENCODERS = {}

fragments = st.sampled_from([
    "'s", "'S", "'re", "'ll", "'", "''", " ", "  ", "\n", "\t \n", "a", "Don't", "1", "23", "½", "²", "é", "é", "İ", "ß", "Σ", "ΑΣ", "ς", "ǅ", "!", "?!", "_", "東", "👩‍👧", " ",
    " ", "​", "\u0085", "\x1c", "\x00", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "؀", "ａ", "K", "Å", "﻿", "\U0001d400", "क्षि"])


@pytest.mark.parametrize("path", [WORDS, BYTES])
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.one_of(st.text(max_size=30), st.lists(fragments, max_size=12).map("".join)), min_size=1, max_size=6))
def test_ids_equal_the_library(path, texts):
    encoder = ENCODERS.setdefault(path, Encoder(path))
    [block] = blocks(pa.array(texts))
    ids, at = encoder.encode(block)
    want = [e.ids for e in load_tokenizer(path).encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == want


def test_automaton_numbers_words_and_shares_suffixes():
    words = sorted(w.encode() for w in ["", "a", "walking", "talking", "walked", "talked", "walks", "talks", "ärger", "king"])
    automaton = word_lexicon.WordAutomaton.build(words, [[i, i + 1] for i in range(len(words))])
    assert automaton.numbers(words).tolist() == list(range(len(words)))
    assert automaton.numbers([b"walk", b"x", b"kin", b"walkings"]).tolist() == [-1] * 4
    assert automaton.look_up(["king", "kings"]) == [[words.index(b"king"), words.index(b"king") + 1], None]
    # A minimal automaton has one state for each distinct set of word ends.
    ends = {frozenset(w[len(p):] for w in words if w.startswith(p)) for v in words for p in [v[:i] for i in range(len(v) + 1)]}
    assert len(automaton.final) - 1 == len(ends)


def test_saved_automaton_is_the_same(tmp_path):
    words = [b"one", b"three", b"two"]
    word_lexicon.WordAutomaton.build(words, [[1], [2, 3], []]).save(tmp_path / "lexicon")
    mapped = word_lexicon.WordAutomaton.load(tmp_path / "lexicon")
    assert mapped.look_up(["one", "two", "three", "four"]) == [[1], [], [2, 3], None]


def digests(text):
    tokenizer = load_tokenizer(WORDS)
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    return len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


@pytest.mark.parametrize("frequent", [0, 50, 50_000])
def test_round_trip_of_documents(spark, small_dir, frequent):
    docs = samples.table(spark, ids="1", n_tokens="'x'").select("doc_id", "text", "ids", "n_tokens")
    docs = docs.unionByName(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text"), allowMissingColumns=True)
    got = word_lexicon.encode_and_decode(docs, WORDS, most=frequent)
    want = sorted((r.doc_id or -1, *digests(r.text)) for r in docs.select("doc_id", "text").collect())
    assert sorted((r.doc_id or -1, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got.collect()) == want


def test_no_documents(spark):
    assert word_lexicon.encode_and_decode(samples.table(spark).limit(0), WORDS, ids=True, texts=True).count() == 0
