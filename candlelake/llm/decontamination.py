"""Benchmark decontamination: find test items' word windows in training documents."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import cut_spans, documents, keeps_columns, with_result, written

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class Windows:
    """Every window of some items, as runs of word numbers, with the items it occurs in.

    Only words of the items are numbered. Most runs of document words hold another word
    and are passed over without a lookup; the rest are looked up whole, so a hit is exact.
    """

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.numbers: dict[str, int] = {}
        self.found: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item_id, text in items:
            words = WORD.findall(text.translate(LOWER))
            codes = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], dtype=np.int32)
            length = min(size, len(codes))
            for at in range(len(codes) - length + 1 if length else 0):
                self.found[length][codes[at:at + length].tobytes()].add(item_id)
        self.found = {length: dict(windows) for length, windows in self.found.items()}

    def scan(self, words: list[str]) -> tuple[np.ndarray, set[str]]:
        """Which words are hit, and the items whose windows occur."""
        codes = np.fromiter(map(self.numbers.get, words, [0] * len(words)), dtype=np.int32, count=len(words))
        hit, items = np.zeros(len(words), dtype=bool), set()
        known = np.concatenate([[0], np.cumsum(codes > 0)])
        for length, windows in self.found.items():
            for at in np.flatnonzero(known[length:] - known[:-length] == length).tolist():
                if (found := windows.get(codes[at:at + length].tobytes())) is not None:
                    hit[at:at + length] = True
                    items |= found
        return hit, items


LEAKS = ("struct<n_words: bigint, n_hit: bigint, passages: array<struct<first: int, last: int, start: int, end: int>>, "
         "items: array<string>>")


def _scan_for(docs: DataFrame, items: list[tuple[str, str]], window: int, name: str, earlier: str | None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def compute():
        windows = Windows(shared.value, window)

        def leaks(batch: pa.RecordBatch) -> list[dict]:
            found = []
            before = batch.column(earlier).to_pylist() if earlier else [None] * batch.num_rows
            for text, known in zip(pc.ascii_lower(pc.fill_null(batch.column("text"), "")).to_pylist(), before):
                words = WORD.findall(text)
                hit, ids = windows.scan(words)
                for passage in known["passages"] if known else []:
                    hit[passage["first"]:passage["last"] + 1] = True
                ids |= set(known["items"]) if known else set()
                passages = []
                if hit.any():
                    at = [m.span() for m in WORD.finditer(text)]
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).tolist()
                    passages = [{"first": a, "last": b - 1, "start": at[a][0], "end": at[b - 1][1]}
                                for a, b in zip(edges[::2], edges[1::2])]
                found.append({"n_words": len(words), "n_hit": int(hit.sum()), "passages": passages, "items": sorted(ids)})
            return found

        return leaks

    return with_result(docs, name, LEAKS, compute)


@keeps_columns("leaks")
def scan(docs: DataFrame, benchmark: DataFrame, window: int = 10, part_chars: int = 50_000_000) -> DataFrame:
    """Add a struct column ``leaks`` to every row of `docs`: n_words, n_hit (words inside
    an occurrence of a benchmark window), the ``passages`` they form (word numbers and
    character offsets) and the sorted ids of the items they come from.

    A window is `window` consecutive words of an item; a shorter item is one window, and
    one without words has none. A-Z count as a-z, and words consist of letters, digits and
    characters beyond ASCII. Null texts have no words; an item without an id is listed
    under the empty id; repeated items count once.

    The windows are sent to every worker. The benchmark's size is measured first: one of
    more than `part_chars` characters goes out in parts, each with a scan of its own.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts, scanned = max(1, math.ceil(chars / part_chars)), docs
    for part in range(parts):
        some = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).select("id", "text").distinct()
        name = "leaks" if part == parts - 1 else f"leaks_{part}"
        scanned = _scan_for(scanned, [tuple(r) for r in some.collect()], window, name, f"leaks_{part - 1}" if part else None)
        if part:
            scanned = scanned.drop(f"leaks_{part - 1}")
        if parts > 1:
            scanned = written(scanned, "leaks")
    return scanned


@keeps_columns()
def keep_clean(docs: DataFrame, benchmark: DataFrame, window: int = 10, least_words: int = 5) -> DataFrame:
    """The documents without a benchmark passage of at least `least_words` words, with their
    columns unchanged. Benchmark items of a word or two are common speech and no reason to
    drop a document. Null texts stay; repeated rows are treated alike; of an empty table or
    benchmark nothing goes."""
    found = scan(docs, benchmark, window)
    long = F.exists("leaks.passages", lambda p: p["last"] - p["first"] + 1 >= least_words)
    return found.where(~long).drop("leaks")


@keeps_columns()
def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """All documents, with benchmark passages cut out of their texts."""
    found = scan(docs, benchmark, window)
    return cut_spans(found.withColumn("leaks", F.col("leaks.passages")), "leaks")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    found = scan(documents(spark, data_dir).select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"))
