"""Quality rules whose cutoffs adapt to each language and source.

Fixed cutoffs suit one kind of text: a share of symbols that marks junk among news
articles is normal among code snippets. Here every (language, source) group summarises
its own documents in mergeable KLL quantile sketches, and a document is rejected when a
signal lies far outside the spread of its own group. Groups too small to judge by are
merged into their language's sketch, and those into one for the whole corpus.

Most groups hold hardly any symbols, so the spread of that signal alone is zero. All
signals are shares of a text's characters; how far the most varied of them ordinarily
spreads in the language is therefore the least distance that counts for any.

Everything is built from SQL functions; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.llm.common import documents, keeps_columns, written

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]+"
CAPITALS = r"[A-Z]+"


@dataclass(frozen=True)
class Rules:
    """min_words, max_repeat_percent: fixed base rules. min_group: documents a group
    needs for cutoffs of its own. spread: how many median-to-upper-quartile distances a
    signal may lie above its group's median; the distance is the group's own, or the
    largest of any signal in its language if that is more, so that uniform groups lose
    nothing. sketch_k: accuracy of the sketches (rank error about 1/k)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_group: int = 200
    spread: float = 8.0
    sketch_k: int = 1000


def _let(value: Column, body) -> Column:
    """Evaluate `value` once per row and hand it to `body`."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeat_words(w: Column) -> Column:
    """How many of the words ``w`` lie in a three-word window that occurs at least twice.

    Each window becomes one long: its hash above, its position in as many low bits as
    the text needs (49 bits of hash remain for a text of 32,000 words). Sorting these
    puts equal windows side by side, in n log n steps however repetitive the text is.
    """
    room = F.pow(F.lit(2.0), F.greatest(F.lit(1), F.ceil(F.log2(F.size(w).cast("double") + 1)))).cast("long")

    def covered(at: Column) -> Column:
        # each repeated window adds the words up to the next one's start, three at most
        steps = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def repeated(keys: Column, low: Column) -> Column:
        twins = F.zip_with(keys, F.slice(keys, 2, F.size(keys)), lambda a, b: F.when(
            a.bitwiseXOR(b).between(0, low), F.array(a.bitwiseAND(low), b.bitwiseAND(low))))
        return _let(F.sort_array(F.array_distinct(F.flatten(F.array_compact(twins)))), covered)

    def ranked(low: Column) -> Column:
        high = F.bitwise_not(low)
        keys = F.transform(F.slice(w, 1, F.size(w) - 2), lambda a, i: F.xxhash64(
            a, F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(high).bitwiseOR(i.cast("long")))
        return _let(F.sort_array(keys), lambda keys: repeated(keys, low))

    return F.when(F.size(w) < 3, F.lit(0).cast("long")).otherwise(_let(room - 1, ranked))


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _removed(pattern: str) -> Column:
    """Characters of the text that match."""
    return (F.length(_text()) - F.length(F.regexp_replace(_text(), pattern, ""))).cast("long")


def _dup_lines() -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(_text(), "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE_CHARS))) > 0)
    return _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _word_counts() -> Column:
    trimmed = F.btrim(_text(), F.lit(SPACE_CHARS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    return _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.length(F.array_join(w, "")).cast("long").alias("chars"),
        _repeat_words(w).alias("repeat")))


def with_signals(docs: DataFrame) -> DataFrame:
    """Add a struct column ``signals``: counts behind the shares that cutoffs are learned
    for. They are cheap, and comparable between texts of any length once divided by it.
    A null text counts as empty."""
    return docs.withColumn("signals", F.struct(
        F.length(_text()).cast("long").alias("length"), _removed(SYMBOLS).alias("n_symbols"),
        _removed(CAPITALS).alias("n_capitals"),
        F.length(F.replace(_text(), F.lit(" "), F.lit(""))).cast("long").alias("n_unbroken")))


def _shares() -> dict[str, Column]:
    s = F.col("signals")
    length = F.greatest(s["length"], F.lit(1))
    return {"symbol_share": s["n_symbols"] / length, "capital_share": s["n_capitals"] / length,
            "unbroken_share": s["n_unbroken"] / length}


def cutoffs(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One row per (lang, source) with the highest value each signal may take.

    Sketches are built per task before the shuffle, so a source that holds most of the
    corpus sends one small sketch per task. Blank documents are left out. Where a language
    has no spread at all, as when most of it is copies of one text, the whole corpus gives
    the least distance; without any there either, no value is too high.
    """
    shares = _shares()
    names = list(shares)
    own = (with_signals(docs.select("text", "lang", "source")).where(F.col("signals")["n_unbroken"] > 0)
           .select("lang", "source", *[shares[n].cast("double").alias(n) for n in names])
           .groupBy("lang", "source")
           .agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(n, rules.sketch_k).alias(n) for n in names]))
    own = written(own, "quality-sketches")
    by_lang = own.groupBy(F.col("lang").alias("wide_lang")).agg(
        F.sum("n").alias("wide_n"), *[F.kll_merge_agg_double(n).alias(f"wide_{n}") for n in names])
    overall = own.agg(*[F.kll_merge_agg_double(n).alias(f"all_{n}") for n in names])
    joined = own.join(by_lang, F.col("lang").eqNullSafe(F.col("wide_lang"))).join(overall)
    quantile = F.kll_sketch_get_quantile_double

    def distance(sketch: Column) -> Column:
        return rules.spread * (quantile(sketch, F.lit(0.75)) - quantile(sketch, F.lit(0.5)))

    def largest(prefix: str) -> Column:
        return F.nullif(F.greatest(*[distance(F.col(f"{prefix}_{n}")) for n in names]), F.lit(0.0))

    least = F.coalesce(F.when(F.col("wide_n") >= rules.min_group, largest("wide")), largest("all"), F.lit(float("inf")))
    limits = []
    for name in names:
        sketch = (F.when(F.col("n") >= rules.min_group, F.col(name))
                  .when(F.col("wide_n") >= rules.min_group, F.col(f"wide_{name}")).otherwise(F.col(f"all_{name}")))
        limits.append((quantile(sketch, F.lit(0.5)) + F.greatest(least, distance(sketch))).alias(name))
    return joined.select(F.col("lang").alias("for_lang"), F.col("source").alias("for_source"),
                         F.struct(*limits).alias("cutoff"))


@keeps_columns("verdict")
def judge(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Add a struct column ``verdict`` to every row of ``docs``: the counts, whether the
    base rules fail, and whether the document is kept.

    base_failed: fewer than ``min_words`` words, or more than ``max_repeat_percent``
    percent of them lie in repeated three-word windows. kept: neither base_failed nor
    above a cutoff of the document's own language and source. Rows are judged one by
    one, so repeated rows and repeated ids get the verdict of their text; a null text
    has no words and fails; null languages and sources form groups like any other; an
    empty table stays empty; further columns pass through.

    The cutoffs are written once before they are used: every task, also one that runs
    again after a lost executor, judges by the same values, and the planner knows their
    size when it chooses how to join them.
    """
    limits = written(cutoffs(docs, rules), "quality-cutoffs")
    s, words = F.col("signals"), F.col("words")
    measured = with_signals(docs).withColumn("words", _word_counts()).join(
        limits, F.col("lang").eqNullSafe(F.col("for_lang")) & F.col("source").eqNullSafe(F.col("for_source")), "left")
    failed = (words["n"] < rules.min_words) | (100 * words["repeat"] > rules.max_repeat_percent * words["n"])
    outside = F.lit(False)
    for name, share in _shares().items():
        outside = outside | F.coalesce(share > F.col("cutoff")[name], F.lit(False))
    return measured.select(*[F.col(f"`{c}`") for c in docs.columns], F.struct(
        words["n"].alias("n_words"), words["chars"].alias("word_chars"), s["n_symbols"].alias("n_symbols"),
        _dup_lines().alias("n_dup_lines"), words["repeat"].alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & ~outside).alias("kept")).alias("verdict"))


@keeps_columns()
def keep_good(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    return judge(docs, rules).where(F.col("verdict")["kept"]).drop("verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return judge(documents(spark, data_dir).select("doc_id", "text", "lang", "source")).select("doc_id", "verdict.*")
