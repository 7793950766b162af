"""Language identification for documents that may mix languages.

Each document is explained as a mixture of languages, whose shares are estimated by
expectation-maximisation from the likelihoods of its letter trigrams. Languages join the
mixture one by one, as long as they raise the likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import documents, keeps_columns, with_result, written

LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])
MIXTURE = "struct<lang: string, score: double, shares: map<string, double>>"


@dataclass(frozen=True)
class Model:
    """languages: in alphabetical order. likelihood: one row per trigram bucket, one
    column per language."""

    languages: list[str]
    likelihood: np.ndarray


def trigram_counts(text: str, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's letter trigrams, and how often each occurs. Anything but
    letters counts as a space, and trigrams without a letter in the middle are left out."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letters = LETTER[codes]
    if not letters.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.concatenate([[0], np.where(letters, codes, 0), [0]]).astype(np.uint64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
             + codes[2:] * np.uint64(0x165667B19E3779F9)) >> np.uint64(40)
    counts = np.bincount((mixed[letters] % np.uint64(buckets)).astype(np.int64), minlength=buckets)
    found = np.flatnonzero(counts)
    return found, counts[found]


def train(labelled: DataFrame, per_language: int = 1500, buckets: int = 1 << 15) -> Model:
    """Learn trigram likelihoods from rows with text and lang.

    About `per_language` documents of each language are used, chosen by a hash of their
    text and, where there is one, their doc_id, so that copies of a text are chosen one by
    one; this bounds the work and the model, which has `buckets` rows. Trigrams are
    counted in the tasks, and only their counts come to the driver.
    """
    usable = labelled.where("text is not null and lang is not null").select(
        "text", "lang", F.xxhash64(*[c for c in ("text", "doc_id") if c in labelled.columns]).alias("key"))
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return Model([], np.zeros((buckets, 0)))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / sizes[k]))]),
                         F.col("lang"))
    sample = usable.where(F.pmod("key", F.lit(1 << 20)) < share * (1 << 20)).drop("key")
    # Written first: fewer tasks count the small sample, but not fewer search the corpus for it.
    sample = written(sample, "training-texts").coalesce(8)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), buckets), dtype=np.int64)
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                found, counts = trigram_counts(text, buckets)
                total[languages.index(lang)][found] += counts
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["counts"])

    counts = sum((np.frombuffer(r["counts"], dtype=np.int64).reshape(-1, buckets)
                  for r in sample.mapInArrow(rows, "counts binary").collect()), np.zeros((len(languages), buckets)))
    smooth = counts + 0.5
    return Model(languages, np.ascontiguousarray((smooth / smooth.sum(axis=1, keepdims=True)).T))


def shares_of(likelihood: np.ndarray, counts: np.ndarray, steps: int = 20) -> tuple[np.ndarray, float]:
    """Mixture shares by expectation-maximisation, and the log-likelihood they reach."""
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(steps if len(shares) > 1 else 0):
        mixed = likelihood @ shares
        new = shares * ((counts / mixed) @ likelihood) / counts.sum()
        moved, shares = np.abs(new - shares).max(), new
        if moved < 1e-3:
            break
    return shares, float(counts @ np.log(likelihood @ shares))


def mixture(model: Model, text: str, penalty: float = 10.0) -> dict[str, float]:
    """Languages of a text and their shares; empty if it has no letter.

    Languages are tried in the order of their shares in the full mixture. One is added
    only if it raises the log-likelihood by more than `penalty`.
    """
    found, counts = trigram_counts(text, len(model.likelihood))
    if not len(found) or not model.languages:
        return {}
    likelihood = model.likelihood[found]
    everything, _ = shares_of(likelihood, counts)
    order = np.argsort(-everything, kind="stable").tolist()
    chosen, (shares, reached) = order[:1], shares_of(likelihood[:, order[:1]], counts)
    for lang in order[1:]:
        more, better = shares_of(likelihood[:, [*chosen, lang]], counts)
        if better - reached <= penalty:
            break
        chosen, shares, reached = [*chosen, lang], more, better
    return {model.languages[k]: float(s) for k, s in zip(chosen, shares)}


@keeps_columns("language")
def identify(docs: DataFrame, model: Model, penalty: float = 10.0) -> DataFrame:
    """Add a struct column ``language`` to every row: the lang with the largest share of
    its text, that share as score, and the shares of all languages found. A text that is
    null or has no letter is ``und`` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute():
        def languages(batch: pa.RecordBatch) -> list[dict]:
            out = []
            for text in batch.column("text").to_pylist():
                shares = mixture(shared.value, text or "", penalty)
                best = max(shares, key=shares.get) if shares else "und"
                out.append({"lang": best, "score": min(1.0, shares.get(best, 0.0)), "shares": list(shares.items())})
            return out

        return languages

    return with_result(docs, "language", MIXTURE, compute)


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model trained on three quarters of them."""
    docs = documents(spark, data_dir)
    model = train(docs.where(~is_held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.shares").alias("shares"))
