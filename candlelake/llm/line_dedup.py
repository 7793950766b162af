"""Removal of multi-line chunks that repeat across the corpus.

Chunk boundaries depend on content: a line ends a chunk when a rolling hash over it and
the lines before it meets a condition, once the chunk is long enough to count. Text
inserted above a shared passage moves the passage but hardly the boundaries inside it:
after a few lines they fall into step again, so its chunks are still recognised.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import cut_spans, documents, keeps_columns, written

CHUNK = "doc_id long, whole long, start int, end int, n_lines int, digest long, chunk string"
MIX, WORD_MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1


def chunks(text: str, min_lines: int = 2, mean_lines: int = 3, window: int = 2) -> list[tuple[int, int, int]]:
    """Character offsets and number of non-blank lines of each chunk of a text.

    A chunk ends after a line where the hash over the last `window` non-blank lines is
    divisible by `mean_lines`, but not before it has `min_lines` lines. Fewer lines left at
    the end of a text join the chunk before them, so only a text that is shorter as a whole
    has a shorter chunk.
    """
    found, last, start, at, lines = [], [0] * window, 0, 0, 0
    for line in text.split("\n"):
        at = min(at + len(line) + 1, len(text))
        if not line or line.isspace():
            continue
        lines += 1
        last = [*last[1:], xxhash.xxh64_intdigest(line)]
        rolled = 0
        for one in last:
            rolled = (rolled * MIX + one) & WORD_MASK
        if lines >= min_lines and (rolled >> 20) % mean_lines == 0:
            found.append((start, at, lines))
            start, lines = at, 0
    if found and 0 < lines < min_lines:
        start, _, before = found.pop()
        lines += before
    if lines:
        found.append((start, len(text), lines))
    return found


def chunk_rows(docs: DataFrame, min_lines: int, mean_lines: int) -> DataFrame:
    """Every chunk of at least `min_lines` lines, with its place, digest and text. ``whole``
    is a digest of the text it comes from."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.string())
        for batch in batches:
            out = []
            for doc_id, whole, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "whole", "text"))):
                for start, end, lines in chunks(text, min_lines, mean_lines):
                    if lines >= min_lines:
                        chunk = text[start:end].rstrip("\n")
                        digest = xxhash.xxh64_intdigest(chunk)
                        out.append((doc_id, whole, start, end, lines, digest - (digest >> 63 << 64), chunk))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 7, kinds)],
                                  names=["doc_id", "whole", "start", "end", "n_lines", "digest", "chunk"])

    usable = docs.where("doc_id is not null and text is not null")
    return usable.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("whole"), "text").mapInArrow(rows, CHUNK)


def repeated_chunks(docs: DataFrame, min_lines: int = 2, mean_lines: int = 3) -> DataFrame:
    """Every later occurrence of a repeated chunk: doc_id, whole (a digest of the text),
    start and end (character offsets), n_lines, and kept_in, the document whose occurrence
    stays.

    The earliest occurrence stays, by doc_id, then offset. Chunks are grouped by digest,
    and the least and greatest text of each group are compared: only groups that are
    equal byte for byte count. Each task merges its own repeats before the shuffle, so a
    chunk that a third of all documents share costs one row a task. Null texts have no
    chunks, and rows without a doc_id take no part. Rows that repeat a doc_id and its text
    are one document; with another text they are another one.
    """
    place, found = F.struct("doc_id", "whole", "start"), chunk_rows(docs, min_lines, mean_lines)
    groups = (found.groupBy("digest")
              .agg(F.min(place).alias("first"), F.max(place).alias("last"),
                   F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
              .where("first <> last and least = greatest").select("digest", "first"))
    # Read from a table, the groups have a known size, and the join may split the rows of a very common chunk.
    groups = written(groups, "repeated-chunks")
    return (found.select("doc_id", "whole", "start", "end", "n_lines", "digest").join(groups, "digest")
            .where(place != F.col("first"))
            .select("doc_id", "whole", "start", "end", "n_lines", F.col("first.doc_id").alias("kept_in")))


@keeps_columns("removed")
def without_repeats(docs: DataFrame, min_lines: int = 2, mean_lines: int = 3) -> DataFrame:
    """All rows, with repeated chunks cut out of their texts, and one more column,
    ``removed``: the chunks cut, with their original offsets (null for none)."""
    repeats = repeated_chunks(docs, min_lines, mean_lines).groupBy(F.col("doc_id").alias("cut_id"), "whole").agg(
        F.sort_array(F.collect_set(F.struct("start", "end", "n_lines", "kept_in"))).alias("removed"))
    here = (F.col("doc_id") == F.col("cut_id")) & (F.xxhash64("text") == F.col("whole"))
    joined = docs.join(repeats, here, "left").drop("cut_id", "whole")
    return cut_spans(joined.withColumn("cuts", F.col("removed")), "cuts")


@keeps_columns()
def keep_new_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated chunks, with their columns unchanged but for text
    and n_chars. A document of which nothing but white space is left goes."""
    cut = without_repeats(docs)
    return cut.where(F.col("removed").isNull() | F.col("text").rlike(r"\S")).drop("removed")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the line chunks that an earlier document holds."""
    return without_repeats(documents(spark, data_dir).select("doc_id", "text"))
