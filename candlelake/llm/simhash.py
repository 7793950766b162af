"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Candidates come from a grid in a space of bit counts. A 64-bit fingerprint is cut into 32
segments of two bits, and each segment is mapped to how many of its bits are set: 0, 1 or
2. The Manhattan distance of two such vectors is never more than the number of differing
bits, so pairs farther apart than the limit need no further look. Counts are kept in unary
(00, 01, 11), which packs the vector into one long and makes that distance a bit count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import documents, keeps_columns, written
from candlelake.llm.components import connected

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
BIT = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: str, shingle: int = 3) -> int:
    """The SimHash of a text: a bit is set where over half of its shingles' hashes have
    it set. A text shorter than a shingle is one shingle; one without words gives 0."""
    words = WORD.findall(text)
    if not words:
        return 0
    if len(words) < shingle:
        parts = [" ".join(words)]
    else:
        parts = map(" ".join, zip(*[words[k:] for k in range(shingle)]))
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in parts), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for low in range(0, len(hashes), 10_000):
        bits = np.unpackbits(hashes[low:low + 10_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(BIT[2 * ones > len(hashes)].sum(dtype=np.uint64))


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, ``digest`` (of the text) and ``print`` (the fingerprint as a signed long) of
    every row. A-Z count as a-z; a null text has no words."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_lower(pc.fill_null(batch.column("text"), "")).to_pylist()
            prints = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.record_batch([batch.column("doc_id"), batch.column("digest"), pa.array(prints)], names=["doc_id", "digest", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text").mapInArrow(
        rows, "doc_id long, digest long, print long")


def bit_counts(value: Column) -> Column:
    """The vector of segment bit counts in unary, packed into one long."""
    next_bit = F.shiftrightunsigned(value, 1)
    any_set = value.bitwiseOR(next_bit).bitwiseAND(F.lit(LOW_BITS))
    both_set = value.bitwiseAND(next_bit).bitwiseAND(F.lit(LOW_BITS))
    return any_set.bitwiseOR(F.shiftleft(both_set, 1))


def cell_masks(distance: int, shared: int = 3) -> list[int]:
    """Coordinates that each family of grid cells looks at.

    The segments form distance + `shared` blocks. Two vectors within `distance` differ in at
    most that many blocks, so they agree in `shared` whole blocks and share that cell.
    """
    blocks = [sum(3 << (2 * int(s)) for s in part) for part in np.array_split(np.arange(SEGMENTS), distance + shared)]
    masks = [reduce(int.__or__, chosen) for chosen in combinations(blocks, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def shared_blocks(n_prints: int, distance: int, in_cell: int = 16) -> int:
    """How many blocks a cell must fix so that evenly spread fingerprints leave at most
    `in_cell` in each. Comparisons then grow with the corpus, not with its square. Two
    random segments have equal bit counts in 3 of 8 cases."""
    return next((k for k in range(3, SEGMENTS - distance) if n_prints * 0.375 ** (SEGMENTS * k / (k + distance)) <= in_cell),
                SEGMENTS - distance)


def near_pairs(prints: DataFrame, distance: int = 3, shared: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints in ``print`` with at most
    `distance` differing bits, each once. Any number of `shared` blocks gives the same pairs;
    more of them make more and smaller cells."""
    cells = prints.select("print", bit_counts(F.col("print")).alias("counts")).select(
        "print", "counts", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in cell_masks(distance, shared)]))
        .alias("family", "cell"))
    a, b = cells.alias("a"), cells.alias("b")
    return a.join(b, (F.col("a.family") == F.col("b.family")) & (F.col("a.cell") == F.col("b.cell"))
                  & (F.col("a.print") < F.col("b.print"))
                  & (F.bit_count(F.col("a.counts").bitwiseXOR(F.col("b.counts"))) <= distance)
                  & (F.bit_count(F.col("a.print").bitwiseXOR(F.col("b.print"))) <= distance)
                  ).select(F.col("a.print").alias("a"), F.col("b.print").alias("b")).distinct()


def near_groups(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """doc_id, digest (of the text), print, component_id, the smallest doc_id that links lead
    to, and label, one of the group's fingerprints, of every row. A group without any doc_id has a null
    component_id.

    Equal fingerprints are merged before pairs are sought, so any number of copies costs
    one fingerprint. Documents without words share fingerprint 0 and are linked like any
    others. Rows that repeat a doc_id are kept. An empty table gives an empty result.
    """
    prints = written(fingerprints(docs, shingle), "fingerprints")
    firsts = written(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    linked = connected(near_pairs(firsts.select("print"), distance, shared_blocks(firsts.count(), distance)))
    labelled = firsts.join(linked.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "label", F.coalesce("label", "print"))
    smallest = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    return prints.join(labelled.join(smallest, "label").select("print", "component_id", "label"), "print").select(
        "doc_id", "digest", "print", "component_id", "label")


@keeps_columns()
def keep_one(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id,
    with its columns unchanged. Of rows that repeat a doc_id and text, one stays; of a
    group's different texts under one doc_id, too. Rows without a doc_id give way to those
    with one."""
    groups = near_groups(docs, shingle, distance)
    first = groups.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("first")).select(
        F.col("first.doc_id").alias("first_id"), F.col("first.digest").alias("first_digest"))
    chosen = F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("first_digest"))
    return docs.join(first, chosen, "left_semi").dropDuplicates(["doc_id", "text"])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    return near_groups(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
