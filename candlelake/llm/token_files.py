"""Token ids in compact binary files, and their reader.

Each file is one shard: consecutive documents in ascending doc_id order. Layout, all
numbers little-endian:

* blocks of up to BLOCK ids. The ids' bytes are transposed, so that all lowest bytes come
  first, then all second bytes and so on; each such plane is compressed with zstandard.
  High bytes are mostly equal, and a plane of equal bytes shrinks to almost nothing;
* the index, compressed: a JSON header with the shard's place in the corpus, the length
  of every plane and the number of documents, then the documents' ids and token counts;
* the index's length as 8 bytes, the magic word, and a line feed.

Files are written by Spark's own text sink, one record a file, so they reach any file
system that Spark reaches, and only finished tasks leave files.
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.llm.common import documents, written
from candlelake.llm.encoding import WordEncoder, shared_tokenizer
from candlelake.session import new_work_dir

BLOCK = 1 << 20
MAGIC = b"IDPLANE1"
NO_ID = -(1 << 63)


def pack_shard(doc_ids: list[int | None], texts: list[bytes], place: tuple[int, int]) -> bytes:
    """One file's bytes from documents' ids (little-endian unsigned 32-bit)."""
    ids = np.frombuffer(b"".join(texts), dtype="<u4")
    pack, parts, planes = zstandard.ZstdCompressor(level=3), [], []
    for at in range(0, len(ids), BLOCK):
        block = ids[at:at + BLOCK]
        parts += [pack.compress(plane.tobytes()) for plane in block.view(np.uint8).reshape(-1, 4).T]
        planes.append([len(block), *map(len, parts[-4:])])
    header = json.dumps({"place": place, "planes": planes, "docs": len(doc_ids)}).encode()
    numbers = np.array([[NO_ID if i is None else i for i in doc_ids], [len(t) // 4 for t in texts]], dtype="<i8")
    index = pack.compress(struct.pack("<q", len(header)) + header + numbers.tobytes())
    return b"".join([*parts, index, struct.pack("<q", len(index)), MAGIC])


def unpack_shard(content: bytes) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """A file's place, doc_ids, token counts and ids."""
    content = content.removesuffix(b"\n")
    if content[-8:] != MAGIC:
        raise ValueError("not a token file")
    unpack = zstandard.ZstdDecompressor()
    (size,) = struct.unpack("<q", content[-16:-8])
    index = unpack.decompress(content[-16 - size:-16])
    (n,) = struct.unpack("<q", index[:8])
    header = json.loads(index[8:8 + n])
    doc_ids, counts = np.frombuffer(index[8 + n:], dtype="<i8").reshape(2, header["docs"])
    at, blocks = 0, [np.zeros(0, dtype="<u4")]
    for length, *sizes in header["planes"]:
        block = np.empty((length, 4), dtype=np.uint8)
        for k, plane in enumerate(sizes):
            block[:, k] = np.frombuffer(unpack.decompress(content[at:at + plane]), dtype=np.uint8)
            at += plane
        blocks.append(block.reshape(-1).view("<u4"))
    return header["place"], doc_ids, counts, np.concatenate(blocks)


def write_tokens(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None,
                 shard_ids: int = 1 << 23) -> None:
    """Encode every text, append `end_id`, and write the ids to files under `path`.

    Documents are range-partitioned by doc_id before they are encoded; a task starts a
    new file after `shard_ids` ids. A null text is empty and still gets its end id; a
    null doc_id sorts first; rows that repeat a doc_id are all written, ordered by text.
    """
    shared = shared_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, made = WordEncoder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def shard() -> pa.RecordBatch:
            return pa.record_batch([pa.array([pack_shard(doc_ids, texts, (task, made))], pa.binary())], names=["value"])

        for batch in batches:
            encoded = encoder.encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= shard_ids:
                    yield shard()
                    doc_ids, texts, size, made = [], [], 0, made + 1
        if doc_ids:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (ordered.mapInArrow(shards, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the files: its shard's place (task, shard), ``at`` (ids
    before it in the shard), doc_id and ids (little-endian unsigned 32-bit)."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                if len(content.as_py()) < 16:  # an empty table leaves an empty file
                    continue
                (task, shard), doc_ids, counts, ids = unpack_shard(content.as_py())
                ends = np.cumsum(counts)
                for low in range(0, len(doc_ids), 1000):
                    part = slice(low, low + 1000)
                    n = len(doc_ids[part])
                    yield pa.record_batch([
                        pa.array([task] * n, pa.int32()), pa.array([shard] * n, pa.int32()),
                        pa.array(ends[part] - counts[part], pa.int64()),
                        pa.array(doc_ids[part], pa.int64(), mask=doc_ids[part] == NO_ID),
                        pa.array([ids[e - c:e].tobytes() for c, e in zip(counts[part], ends[part])], pa.binary())],
                        names=["task", "shard", "at", "doc_id", "ids"])

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(rows, "task int, shard int, at long, doc_id long, ids binary")


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids start in the whole corpus, how many there are, and
    their checksum, read from the files."""
    docs = written(read_tokens(spark, path).select(
        "task", "shard", "at", "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32")), "token-offsets")
    # one row a file: few enough for a window over all of them
    before = Window.orderBy("task", "shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = docs.groupBy("task", "shard").agg(F.sum("n_tokens").alias("n")).select(
        "task", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return docs.join(shards, ["task", "shard"]).select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_file_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files and describe what they hold."""
    path = f"{new_work_dir(spark, 'tokens')}/ids"
    write_tokens(documents(spark, data_dir), path)
    return token_offsets(spark, path)
