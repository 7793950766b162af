"""Removal of passages that repeat inside and across documents.

A passage repeats when all of its stretches of `min_words` words stand, word for word, at
an earlier place. Comparing every stretch of the corpus would move far more data than the
texts have, so anchors narrow the search first: of all short word sequences that start in
a span, the one with the smallest hash is an anchor, wherever the text is pasted. The span
is chosen so that every stretch holds an anchor. Only stretches around anchors that occur
more than once are then compared, one by one, so passages are found to the word. Texts that
repeat as a whole are found first, by one digest each, and need no such search.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.llm.common import cut_spans, documents, keeps_columns, written

WHOLE = "doc_id long, start int, end int, n_words long, digest binary"
ANCHOR = "doc_id long, at int, digest long"
STRETCH = "doc_id long, at int, start int, end int, digest long, more int"
WORD = re.compile(r"\S+")
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
KNOWN_WORDS = 300_000


class WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return found

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes; their order counts."""
    out = left * ODD[0] + (right ^ (right >> np.uint64(29))) * ODD[1]
    return (out ^ (out >> np.uint64(32))) * ODD[2]


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the `n` words from each position on, from those of halves."""
    if n == 1:
        return words
    half = sequence_hashes(words, n // 2)
    both = mixed(half[:len(half) - n // 2], half[n // 2:])
    return mixed(both[:len(words) - n + 1], words[n - 1:]) if n % 2 else both


def anchors(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of a text with these word hashes. Any
    `min_words` words in a row hold a whole one."""
    n = max(1, min_words // 4)
    if len(words) < min_words:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = sequence_hashes(words, n)
    spans = np.lib.stride_tricks.sliding_window_view(hashes, min_words - n + 1)
    at = np.unique(spans.argmin(axis=1) + np.arange(len(spans)))
    return at, hashes[at]


def near_anchors(at: np.ndarray, n_words: int, min_words: int) -> np.ndarray:
    """Starts of the stretches that hold one of the anchors at these positions."""
    n, change = max(1, min_words // 4), np.zeros(n_words + 2, np.int64)
    np.add.at(change, np.maximum(0, at + n - min_words), 1)
    np.add.at(change, at + 1, -1)
    return np.flatnonzero(np.cumsum(change)[:max(0, n_words - min_words + 1)])


def in_batches(rows: Callable[[pa.RecordBatch, int, WordHashes], list[np.ndarray]], names: list[str],
               kinds: list[pa.DataType]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Columns that `rows` gives for each row of a batch, joined to batches of bounded size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = WordHashes(), [], 0

        def joined() -> pa.RecordBatch:
            return pa.record_batch([pa.array(np.concatenate(c), k) for c, k in zip(zip(*held), kinds)], names=names)

        for batch in batches:
            for k in range(batch.num_rows):
                columns = rows(batch, k, hashes)
                if len(columns[0]):
                    held.append(columns)
                    size += len(columns[0])
                if size >= 50_000:
                    yield joined()
                    held, size = [], 0
        if held:
            yield joined()

    return run


def whole_copies(texts: DataFrame, min_words: int) -> DataFrame:
    """Texts of at least `min_words` words that an earlier document has word for word, as passages."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary())
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                words = text.lower().split()
                if len(words) >= min_words:
                    digest = hashlib.blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=16).digest()
                    out.append((doc_id, len(text) - len(text.lstrip()), len(text.rstrip()), len(words), digest))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 5, kinds)],
                                  names=["doc_id", "start", "end", "n_words", "digest"])

    found = written(texts.mapInArrow(rows, WHOLE), "whole-texts")
    firsts = found.groupBy("digest").agg(F.min("doc_id").alias("kept_in"), F.max("doc_id").alias("last"))
    firsts = written(firsts.where("kept_in <> last").select("digest", "kept_in"), "repeated-texts")
    return written(found.join(firsts, "digest").where("doc_id <> kept_in").select(
        "doc_id", "start", "end", "n_words", "kept_in").dropDuplicates(["doc_id"]), "whole-copies")


def repeated_stretches(texts: DataFrame, copies: DataFrame, min_words: int) -> DataFrame:
    """Every stretch of `min_words` words that has an earlier occurrence, in texts that are
    no copies as a whole: doc_id, at (its first word's position), start and end (character
    offsets), and first, the earliest place."""
    def anchor_rows(batch: pa.RecordBatch, k: int, hashes: WordHashes) -> list[np.ndarray]:
        at, found = anchors(hashes.of(batch["text"][k].as_py().lower().split()), min_words)
        return [np.full(len(at), batch["doc_id"][k].as_py(), np.int64), at.astype(np.int32), found.view(np.int64)]

    def stretch_rows(batch: pa.RecordBatch, k: int, hashes: WordHashes) -> list[np.ndarray]:
        text = batch["text"][k].as_py()
        spans = np.array([m.span() for m in WORD.finditer(text)], dtype=np.int32).reshape(-1, 2)
        words = hashes.of(text.lower().split())
        at = near_anchors(np.array(batch["anchors"][k].as_py(), dtype=np.int64), len(words), min_words)
        digest = sequence_hashes(words, min_words)[at]
        more = sequence_hashes(words * ODD[1] ^ (words >> np.uint64(31)), min_words)[at] >> np.uint64(32)
        return [np.full(len(at), batch["doc_id"][k].as_py(), np.int64), at.astype(np.int32), spans[at, 0],
                spans[at + min_words - 1, 1], digest.view(np.int64), more.astype(np.uint32).view(np.int32)]

    place = F.struct("doc_id", "at")
    found = texts.mapInArrow(in_batches(anchor_rows, ["doc_id", "at", "digest"], [pa.int64(), pa.int32(), pa.int64()]), ANCHOR)
    found = written(found.join(copies, "doc_id", "left_anti"), "anchors")
    often = found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    # Read from a table, repeats have a known size, and the joins may split the rows of a very common one.
    often = written(often.select("digest"), "repeated-anchors")
    wanted = found.join(often, "digest").groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_set("at").alias("anchors"))
    stretches = written(
        texts.join(wanted, F.col("doc_id") == F.col("in_doc")).select("doc_id", "text", "anchors").mapInArrow(
            in_batches(stretch_rows, ["doc_id", "at", "start", "end", "digest", "more"],
                       [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]), STRETCH), "stretches")
    repeats = stretches.groupBy("digest", "more").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeats = written(repeats.where("first <> last").select("digest", "more", "first"), "repeats")
    # An occurrence that overlaps the earliest one stays, or cutting it would cut that one too.
    return stretches.join(repeats, ["digest", "more"]).where(
        (F.col("doc_id") != F.col("first.doc_id")) | (F.col("at") >= F.col("first.at") + min_words)).select(
        "doc_id", "at", "start", "end", "first")


def repeated_passages(docs: DataFrame, min_words: int = 40) -> DataFrame:
    """Passages of at least `min_words` words that occurred before: doc_id, start and end
    (character offsets in the original text), n_words, and kept_in, the document with the
    earliest occurrence of the passage's first `min_words` words, or of the whole text if
    all of it repeats.

    Words are what white space separates, in any script; case does not count. Places are
    ranked by doc_id, then offset, so a passage repeated within one document goes too. Any
    `min_words` words in a row of a passage stand in the same order at one earlier place.
    Passages from different places can overlap. Null texts have no words, rows without a doc_id take no
    part, and rows that repeat a doc_id and its text are one document, whose words at one
    place count once. Where different texts share a doc_id, no offset could tell them
    apart, so they take no part either and stay whole.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    digest = F.xxhash64("text")
    unclear = texts.groupBy("doc_id").agg(F.min(digest).alias("least"), F.max(digest).alias("most")).where("least <> most")
    texts = texts.join(written(unclear.select("doc_id"), "shared-ids"), "doc_id", "left_anti")
    copies = whole_copies(texts, min_words)
    marked = repeated_stretches(texts, copies, min_words)
    in_order = Window.partitionBy("doc_id").orderBy("at")
    begins = F.coalesce(F.col("at") > F.lag("at").over(in_order) + 1, F.lit(True))
    return (marked.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_order))
            .groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max("at") - F.min("at") + min_words).cast("long").alias("n_words"),
                 F.min_by("first.doc_id", "at").alias("kept_in"))
            .drop("run").unionByName(copies))


@keeps_columns()
def without_passages(docs: DataFrame, min_words: int = 40) -> DataFrame:
    """All rows, with repeated passages cut out of their texts."""
    cuts = repeated_passages(docs, min_words).groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.collect_list(F.struct("start", "end")).alias("cuts"))
    return cut_spans(docs.join(cuts, F.col("doc_id") == F.col("cut_id"), "left").drop("cut_id"), "cuts")


def corpus_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of all documents that repeats an earlier one, with its place."""
    return repeated_passages(documents(spark, data_dir))
