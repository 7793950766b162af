"""Which tokens of two tokenizers stand for the same text, and how often in a corpus.

Two token sequences of one text are cut into groups where tokens of both end at the same
byte; every token of one side is linked with every token of the other side in its group.
An inverted index keeps, for each linked pair of ids, a compressed bitmap of the documents
that hold it, with further bitmaps, one for each binary digit, of how often they do. The
bitmaps give the number of documents and links of a pair. Sent back to the documents, a
pair's postings return its count to each of them.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.llm.common import documents, written

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
# No token of either side reaches across a single space between two plain visible characters.
UNITS = re.compile(r"(?<=[!-~¡-ɏ]) (?=[!-~¡-ɏ])")
#: A block of the index ends at so many documents (positions fit 16 bits) or postings.
BLOCK_DOCS, BLOCK_POSTINGS = 1 << 16, 4_000_000
SLICE_CHARS = 2_000_000

DOCUMENT = ("position int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string")
POSTING = "a int, b int, present boolean, times long, dense boolean, docs binary"
INDEX = f"block long, {DOCUMENT}, {POSTING}"
INDEX_ARROW = pa.schema([
    ("block", pa.int64()), ("position", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()),
    ("present", pa.bool_()), ("times", pa.int64()), ("dense", pa.bool_()), ("docs", pa.binary())])


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible Latin-1
    characters for themselves, the other bytes for 256 and up in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Unit(NamedTuple):
    """One stretch of text with its tokens: sizes, whether bytes were lost, linked pairs
    with how often each is linked (as packed longs), and the groups as text."""
    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    lost: int
    pairs: bytes
    times: bytes
    groups: bytes


def counted(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group, in group order, and how often each occurs in it."""
    keys, times = np.unique(groups << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size, one after the other."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Aligner:
    """Aligns texts by their units; each distinct unit is tokenized once and remembered, in
    two generations of about `max_units` each."""

    def __init__(self, definition: str, model: bytes, max_units: int = 150_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(definition)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        alphabet = byte_alphabet()
        self.first_bytes = {i: bytes(alphabet.get(c, 0) for c in token) for token, i in self.first.get_vocab().items()}
        self.second_size = self.second.get_piece_size()
        self.second_bytes = [self._piece_bytes(i) for i in range(self.second_size)]
        self.tables = []
        for table in (self.first_bytes, self.second_bytes):
            self.tables.append(np.empty(len(table), dtype=object))
            self.tables[-1][:] = [table[i] for i in range(len(table))]
        self.sizes = [np.array([len(b) for b in table]) for table in self.tables]
        # An id as text, followed by a comma, a bar or a semicolon.
        self.written = np.array([f"{i}{sign}".encode() for i in range(max(map(len, self.sizes))) for sign in ",|;"], dtype=object)
        self.written_sizes = np.array([len(w) for w in self.written])
        self.max_units = max_units
        self.units: dict[str, Unit] = {}
        self.old_units: dict[str, Unit] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def _encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of both sides. Where bytes are lost, both are empty."""
        a = [e.ids for e in self.first.encode_batch_fast([f" {t}" for t in texts], add_special_tokens=False)]
        b = self.second.encode(texts, num_threads=1)

        def whole(low: int, high: int) -> bool:
            raw = "".join([f" {t}" for t in texts[low:high]]).encode()
            return all(b"".join(table[np.fromiter(chain.from_iterable(side[low:high]), dtype=np.int64)].tolist()) == raw
                       for side, table in zip((a, b), self.tables))

        for low in range(0, len(texts), 1000):
            if not whole(low, low + 1000):
                for k in range(low, min(low + 1000, len(texts))):
                    if not whole(k, k + 1):
                        a[k], b[k] = [], []
        return a, b

    def _units(self, texts: list[str]) -> list[Unit]:
        """All texts are aligned at once: as their bytes follow each other, each ends a group."""
        sides = self._encode(texts)
        a, b = (np.fromiter(chain.from_iterable(side), dtype=np.int64) for side in sides)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        n_a, n_b = (np.bincount(g, minlength=len(common)) for g in (group_a, group_b))

        # Groups as text: the tokens of both sides in turn, each with the sign that follows it.
        signs = np.zeros(len(a) + len(b), dtype=np.int64)
        signs[np.cumsum(n_a + n_b) - 1] = 2
        signs[np.cumsum(n_a + n_b) - n_b - 1] = 1
        ids = np.empty(len(signs), dtype=np.int64)
        ids[np.arange(len(a)) + (np.cumsum(n_b) - n_b)[group_a]] = a
        ids[np.arange(len(b)) + np.cumsum(n_a)[group_b]] = b
        text = b"".join(self.written[3 * ids + signs].tolist())
        text_ends = np.concatenate([[0], np.cumsum(self.written_sizes[3 * ids + signs])])

        # Each distinct id of one side with each of the other, so long repeats stay small.
        (of_a, ids_a, times_a), (of_b, ids_b, times_b) = counted(group_a, a), counted(group_b, b)
        partners = np.bincount(of_b, minlength=len(common))
        at = np.repeat((np.cumsum(partners) - partners)[of_a], partners[of_a]) + within(partners[of_a])
        pairs = np.repeat(ids_a, partners[of_a]) * self.second_size + ids_b[at]
        times = np.repeat(times_a, partners[of_a]) * times_b[at]
        pair_ends = np.concatenate([[0], np.cumsum(np.bincount(of_a, partners[of_a], len(common)).astype(np.int64))])

        sizes = [np.fromiter(map(len, side), dtype=np.int64, count=len(texts)) for side in sides]
        tokens = [np.concatenate([[0], np.cumsum(n)]) for n in sizes]
        groups = np.searchsorted(common, np.concatenate([[0], ends_a])[tokens[0]], side="right")
        links = np.concatenate([[0], np.cumsum(n_a * n_b)])[groups]
        pair_at, text_at = (pair_ends[groups] * 8).tolist(), text_ends[tokens[0] + tokens[1]].tolist()
        raw_pairs, raw_times = pairs.astype("<i8").tobytes(), times.astype("<i8").tobytes()
        return [Unit(*numbers, raw_pairs[p:q], raw_times[p:q], text[t:u]) for numbers, p, q, t, u in zip(
            zip(*(n.tolist() for n in (*sizes, np.diff(groups), np.diff(links), sizes[0] == 0))),
            pair_at, pair_at[1:], text_at, text_at[1:])]

    def _learn(self, texts: list[str]) -> None:
        if len(self.units) > self.max_units:
            self.old_units, self.units = self.units, {}
        new = []
        for text in texts:
            if (old := self.old_units.get(text)) is not None:
                self.units[text] = old
            else:
                new.append(text)
        if new:
            self.units.update(zip(new, self._units(new)))

    def align(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text n_a, n_b, n_groups and n_links (in turn) and the hash of its groups;
        then all linked pairs: place of the text, pair, and number of links."""
        units = [UNITS.split(t) if t else [] for t in texts]
        places = defaultdict(count().__next__)
        which = np.fromiter(map(places.__getitem__, chain.from_iterable(units)), dtype=np.int64)
        distinct = list(places)
        found = list(map(self.units.get, distinct))
        if None in found:
            self._learn([text for text, unit in zip(distinct, found) if unit is None])
            found = [self.units[text] if unit is None else unit for text, unit in zip(distinct, found)]
        ends = np.concatenate([[0], np.cumsum([len(u) for u in units], dtype=np.int64)])
        sizes = [np.concatenate([[0], np.cumsum(np.fromiter(map(itemgetter(k), found), np.int64, len(found))[which])])
                 for k in range(5)]
        totals = [n[ends[1:]] - n[ends[:-1]] for n in sizes]
        whole = totals[4] == 0
        groups, at = [u.groups for u in found], which.tolist()
        hashes = [hashlib.sha256(b"".join([groups[k] for k in at[low:high]])[:-1]).hexdigest() if good and low < high else ""
                  for low, high, good in zip(ends.tolist(), ends[1:].tolist(), whole.tolist())]

        owner = np.repeat(np.arange(len(texts)), np.diff(ends))
        which, owner = which[whole[owner]], owner[whole[owner]]
        n_pairs = np.array([len(u.pairs) // 8 for u in found], dtype=np.int64)
        starts, counts = np.cumsum(n_pairs) - n_pairs, n_pairs[which]
        take = np.repeat(starts[which], counts) + within(counts)
        pairs = np.frombuffer(b"".join([u.pairs for u in found]), "<i8")[take]
        times = np.frombuffer(b"".join([u.times for u in found]), "<i8")[take]
        owner = np.repeat(owner, counts)
        order = np.argsort(owner * (len(self.first_bytes) * self.second_size) + pairs)
        pairs, owner, times = pairs[order], owner[order], times[order]
        new = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1])])[:len(pairs)])
        return ([n * whole for n in totals[:4]], hashes, owner[new], pairs[new],
                np.add.reduceat(times, new) if len(new) else times)


@lru_cache(maxsize=1)
def aligner_of(definition: str, model: bytes) -> Aligner:
    """One aligner for all tasks that a Python worker runs, so that later ones know the units of earlier ones."""
    return Aligner(definition, model)


class Block:
    """Postings of the documents read last, gathered until the block is full."""

    def __init__(self, number: int, second_size: int):
        self.number, self.second_size = number, second_size
        self.n_docs = self.n_postings = 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, n_docs: int, owner: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> None:
        self.parts.append(((pairs << 16) | (owner + self.n_docs), times))
        self.n_docs += n_docs
        self.n_postings += len(pairs)

    def postings(self) -> Iterator[pa.RecordBatch]:
        """A bitmap for each pair, then those of the binary digits of its further links."""
        if not self.n_postings:
            return
        places, more = (np.concatenate(p) for p in zip(*self.parts))
        more = more - 1
        yield from self._bitmaps(places, True, 1)
        for digit in range(int(more.max()).bit_length()):
            if ((more >> digit) & 1).any():
                yield from self._bitmaps(places[(more >> digit) & 1 == 1], False, 1 << digit)

    def _bitmaps(self, places: np.ndarray, present: bool, times: int) -> Iterator[pa.RecordBatch]:
        """Bitmaps are kept as sorted 16-bit positions where that is shorter."""
        places = np.sort(places)
        pairs, positions = places >> 16, (places & 0xFFFF).astype("<u2")
        starts = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        sizes = np.diff(np.append(starts, len(pairs)))
        dense = sizes * 16 > self.n_docs
        bitmaps = []
        for low, n in zip(starts[dense].tolist(), sizes[dense].tolist()):
            bits = np.zeros(self.n_docs, dtype=bool)
            bits[positions[low:low + n]] = True
            bitmaps.append(np.packbits(bits).tobytes())
        few = positions[np.repeat(~dense, sizes)]
        offsets = np.concatenate([[0], np.cumsum(sizes[~dense]) * 2]).astype(np.int32)
        lists = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(few)])
        for kind, docs in ((True, pa.array(bitmaps, pa.binary())), (False, lists)):
            n, pair = len(docs), pairs[starts[dense == kind]]
            if n:
                yield filled({
                    "block": np.full(n, self.number), "a": pair // self.second_size, "b": pair % self.second_size,
                    "present": np.full(n, present), "times": np.full(n, times), "dense": np.full(n, kind), "docs": docs}, n)


def filled(columns: dict, n: int) -> pa.RecordBatch:
    """Rows of the index, with null in the columns not given."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if isinstance(columns.get(f.name), list)
         else pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in INDEX_ARROW],
        schema=INDEX_ARROW)


def slices(batch: pa.RecordBatch) -> Iterator[tuple[list, list]]:
    """The ids and texts of a batch, some million characters at a time."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
        ids.append(doc_id)
        texts.append(text)
        size += len(text or "")
        if size > SLICE_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def index(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """The inverted index of linked pairs, written once: rows with a ``position`` are
    documents, the others postings of the same ``block``. The tokenizer files are given by
    path or taken from the folder TOKENIZER_DIR; only the Spark driver reads them."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(first or os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as f:
        definition = f.read()
    with open(second or os.path.join(folder, PIECE_TOKENIZER), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast((definition, f.read()))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = aligner_of(*shared.value), TaskContext.get().partitionId() << 32
        block = Block(number, aligner.second_size)
        for ids, texts in chain.from_iterable(map(slices, batches)):
            gc.disable()  # nothing made here has cycles, and a search for some goes through all remembered units
            try:
                sizes, hashes, owner, pairs, times = aligner.align(texts)
            finally:
                gc.enable()
            if block.n_docs + len(ids) > BLOCK_DOCS or block.n_postings + len(pairs) > BLOCK_POSTINGS:
                yield from block.postings()
                block = Block(block.number + 1, aligner.second_size)
            yield filled({"block": np.full(len(ids), block.number), "position": np.arange(len(ids)) + block.n_docs,
                          "doc_id": ids, "groups_sha256": hashes} | dict(zip(["n_a", "n_b", "n_groups", "n_links"], sizes)), len(ids))
            block.add(len(ids), owner, pairs, times)
        yield from block.postings()

    return written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, INDEX), "token-links")


def pair_counts(postings: DataFrame) -> DataFrame:
    """a, b, n_docs and n_links of every linked pair of ids over the corpus, and best:
    whether no other partner of its `a` is linked in more documents. Blocks hold different
    documents, so the bitmaps of a pair are merged by adding up their set bits."""
    n = F.when(F.col("dense"), F.bitmap_count("docs")).otherwise(F.octet_length("docs") / 2).cast("long")
    counts = postings.where("a is not null").groupBy("a", "b").agg(
        F.sum(F.when(F.col("present"), n)).alias("n_docs"), F.sum(n * F.col("times")).alias("n_links"))
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a")))


def block_scores(postings: pa.Table) -> pa.Table:
    """The sums over all links of each document of one block, from the block's bitmaps
    joined with their pairs' counts."""
    count_sum, n_best = np.zeros(BLOCK_DOCS, dtype=np.int64), np.zeros(BLOCK_DOCS, dtype=np.int64)

    def columns(rows: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        times = rows["times"].to_numpy()
        return rows["docs"].to_pylist(), times * rows["n_docs"].to_numpy(), times * rows["best"].to_numpy()

    docs, counts, best = columns(postings.filter(pc.invert(postings["dense"])))
    positions, sizes = np.frombuffer(b"".join(docs), "<u2"), np.array([len(d) // 2 for d in docs], dtype=np.int64)
    np.add.at(count_sum, positions, np.repeat(counts, sizes))
    np.add.at(n_best, positions, np.repeat(best, sizes))
    for bitmap, count, is_best in zip(*columns(postings.filter(postings["dense"]))):
        held = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        count_sum[held] += count
        n_best[held] += is_best
    held = np.flatnonzero(count_sum)
    return pa.table({"block": np.full(len(held), postings["block"][0].as_py()), "position": held.astype(np.int32),
                     "n_best": n_best[held], "count_sum": count_sum[held]})


def aligned(docs: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """For each row of `docs` its doc_id, the numbers of tokens (n_a, n_b), groups and links,
    n_best (links whose pair is in most documents of all pairs of its first id, ties
    included), count_sum (each link's pair's number of documents, added up) and
    groups_sha256 (of the groups written as ids).

    Texts that are null or empty, or that either tokenizer does not give back byte for
    byte, count as having no tokens: zeros and an empty hash. Rows that repeat a doc_id are
    documents of their own. An empty table gives no rows.
    """
    found = index(docs, first, second)
    counts = written(pair_counts(found), "linked-pairs")
    postings = found.where("a is not null").select("block", "a", "b", "times", "dense", "docs")
    sums = postings.join(counts.select("a", "b", "n_docs", "best"), ["a", "b"]).drop("a", "b").groupBy("block").applyInArrow(
        block_scores, "block long, position int, n_best long, count_sum long")
    rows = found.where("position is not null").select(
        "block", "position", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return rows.join(sums, ["block", "position"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document."""
    return aligned(documents(spark, data_dir))
