"""Token-id files: flat unsigned integers and 64-bit document offsets.

A set of token files is a folder with, for each shard,

    <shard>.ids   the token ids of its documents, one after the other, as
                  little-endian unsigned integers (2 bytes each if the
                  vocabulary has at most 65,536 ids, else 4)
    <shard>.off   where each document's ids begin in it, and the end of the
                  last, as little-endian 64-bit integers
    <shard>.doc   the documents' ids, as little-endian 64-bit integers

Shards hold ascending ranges of document ids. A shard's base, the number of ids
before it, is the prefix sum of the shards' sizes, so that every document has a
place in one long sequence though all shards are written at the same time.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.text_blocks import blocks
from ledgerlens.llm.word_tokens import Encoder, load_tokenizer

#: Stands for a NULL document id in the files.
NO_ID = -(2**63)


@dataclass(frozen=True)
class Shard:
    path: str
    documents: int
    tokens: int
    base: int
    width: int


def _at(path: str) -> tuple[arrow_fs.FileSystem, str]:
    return arrow_fs.FileSystem.from_uri(path if ":/" in path else "file://" + os.path.abspath(path))


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, shards: int | None = None) -> list[Shard]:
    """Encode every document's whole text, append `end_id` and write the ids in
    ascending order of doc_id. A NULL text is an empty one; a NULL doc_id comes
    first; documents of equal ids stand next to each other; no documents make no shards.

    `folder` must be a path or address that all executors reach. Every attempt at
    a task writes files of its own, and only those of the attempt that Spark
    counts are in the result, so a lost executor leaves no half-written shard.
    """
    spark = docs.sparkSession
    count = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    width = 2 if load_tokenizer(tokenizer_path).get_vocab_size() <= 65536 else 4
    run = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex[:12]}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{run}/{task.partitionId():06d}-{task.taskAttemptId()}"
        store, path = _at(name)
        encoder, lengths, ids = _encoder(tokenizer_path), [], []
        out = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(os.path.dirname(path), recursive=True)
                out = store.open_output_stream(path + ".ids")
            ids.append(batch.column("doc_id").cast(pa.int64()).fill_null(NO_ID).to_numpy())
            for block in blocks(batch.column("text")):
                tokens, offsets = encoder.encode(block)
                lengths.append(np.diff(offsets) + 1)
                out.write(np.insert(tokens, offsets[1:], end_id).astype(f"<u{width}").tobytes())
        if out is None:
            return
        out.close()
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        for suffix, values in ((".off", offsets), (".doc", np.concatenate(ids))):
            with store.open_output_stream(path + suffix) as f:
                f.write(values.astype("<i8").tobytes())
        yield pa.RecordBatch.from_pydict({
            "shard": pa.array([task.partitionId()], pa.int32()), "path": [name],
            "documents": pa.array([len(offsets) - 1], pa.int64()), "tokens": pa.array([int(offsets[-1])], pa.int64())})

    written = (
        docs.select("doc_id", "text")
        .repartitionByRange(count, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "shard int, path string, documents long, tokens long")
        .collect()  # one row for each shard
    )
    found, base = [], 0
    for row in sorted(written, key=lambda r: r.shard):
        found.append(Shard(row.path, row.documents, row.tokens, base, width))
        base += row.tokens
    return found


_encoders: dict[str, Encoder] = {}


def _encoder(path: str) -> Encoder:
    """The worker's encoder, which keeps the words that earlier tasks met."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _open(path: str, kind: str) -> np.ndarray:
    """The file's integers: memory-mapped on a file system of this machine, else read."""
    store, inner = _at(path)
    if store.type_name == "local":
        return np.memmap(inner, kind, "r") if os.path.getsize(inner) else np.empty(0, kind)
    with store.open_input_file(inner) as f:
        return np.frombuffer(f.read(), kind)


def read_token_files(spark: SparkSession, shards: list[Shard]) -> DataFrame:
    """One row per document, from the files: doc_id, start (ids before it in the
    whole sequence), n_tokens, and ids_crc32, the checksum of its ids as 32-bit integers."""
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not shards:
        return spark.createDataFrame([], schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = _open(row["path"] + ".ids", f"<u{row['width']}")
                offsets = _open(row["path"] + ".off", "<i8")
                ids = np.asarray(_open(row["path"] + ".doc", "<i8"))
                for first in range(0, len(ids), 10_000):
                    at = np.asarray(offsets[first : first + 10_001])
                    own = ids[first : first + 10_000]
                    sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(own, mask=own == NO_ID), "start": pa.array(at[:-1] + row["base"]),
                        "n_tokens": pa.array(np.diff(at)), "ids_crc32": pa.array(sums, pa.int64())})

    listed = spark.createDataFrame([(s.path, s.base, s.width) for s in shards], "path string, base long, width int")
    return listed.repartition(len(shards)).mapInArrow(read, schema)
