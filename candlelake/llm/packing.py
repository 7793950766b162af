"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import documents, written
from candlelake.llm.encoding import WordEncoder, shared_tokenizer

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"


class OpenBins:
    """Bounded-space online best fit.

    At most `limit` sequences are open. Bit f of one integer says whether an open one
    has f places free, so the tightest fit is a shift and the lowest set bit. When a
    piece fits nowhere and no more may be open, the fullest one closes.
    """

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.free = 0
        self.at: list[list[int]] = [[] for _ in range(size + 1)]
        self.open = self.made = 0

    def _take(self, room: int) -> int:
        bins = self.at[room]
        found = bins.pop()
        if not bins:
            self.free ^= 1 << room
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence that takes a piece, and the piece's offset in it."""
        fits = self.free >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            found = self._take(room)
        else:
            if self.open >= self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            room, found = self.size, self.made
            self.made += 1
        left = room - length
        if left:
            self.at[left].append(found)
            self.free |= 1 << left
            self.open += 1
        return found, self.size - room


def token_pieces(docs: DataFrame, size: int = 2048, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Encode every text, append `end_id`, and cut documents longer than `size` tokens
    into pieces of that size (the last may be shorter). A null text is empty: one piece
    that holds the end id."""
    shared = shared_tokenizer(docs.sparkSession, tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            rows = []
            texts = encoder.encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts):
                raw = ids + end
                for piece, at in enumerate(range(0, len(raw), 4 * size)):
                    ids = raw[at:at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(ids) // 4, zlib.crc32(ids)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, size: int = 2048, open_bins: int = 4096, per_task: int = 50_000) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in it, gapless from 0.

    Pieces are dealt evenly over tasks by a hash, and each task packs its share on its
    own: with tens of thousands of pieces a task, the few sequences it leaves half full
    do not matter. The order within a task is fixed, so a task that runs again after a
    lost executor packs the same way. Repeated rows are packed as often as they occur.
    """
    pieces = written(pieces, "pieces")
    tasks = max(1, math.ceil(pieces.count() / per_task))
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = OpenBins(size, open_bins), TaskContext.get().partitionId() << 32
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.record_batch([*[batch.column(n) for n in names],
                                   pa.array([first + s for s, _ in placed], pa.int64()),
                                   pa.array([o for _, o in placed], pa.int64())],
                                  names=[*names, "sequence_id", "offset"])

    key = F.xxhash64("doc_id", "piece", "ids_crc32")
    return (pieces.repartition(tasks, key).sortWithinPartitions(key, "doc_id", "piece", "ids_crc32")
            .mapInArrow(place, PLACED))


def pack_documents(docs: DataFrame, size: int = 2048, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents with their places in packed sequences."""
    return pack(token_pieces(docs, size, end_id, tokenizer), size)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 2,048 tokens."""
    return pack_documents(documents(spark, data_dir))
