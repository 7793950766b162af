"""Expectations over data. Each returns its violations; an empty result passes.

Families and their functions: freshness (``recent_data``, grouped or not);
row counts (``row_count_between``, ``row_count_equal``,
``row_count_equal_other`` with a factor, ``aggregate_equal_other``); values of
a column (``values_unique``, ``values_not_null``, ``values_null``,
``values_in_set``, ``values_not_in_set``, ``values_between``,
``lengths_between``, ``lengths_equal``, ``values_increasing`` with
``decreasing``, ``match_patterns`` and ``not_match_patterns`` for regular
expressions and LIKE patterns, single or lists, any or all); distinct values
(``distinct_count_*``, ``distinct_values_vs_set``, ``distinct_count_equal_other``,
``unique_share_between``, ``most_common_in_set``); statistics (``mean_between``,
``median_between``, ``quantile_between``, ``stdev_between``, ``min_between``,
``max_between``, ``sum_between``, ``unique_value_count_between``); several
columns (``pair_greater_than``, ``pair_equal``, ``pair_in_set``,
``unique_within_record``, ``multicolumn_sum_equal``, ``compound_unique``);
completeness (``data_for_every_period``); table shape (``column_exists``,
``column_count_between``, ``columns_match``, ``column_type_in``). Deviation
checks are ``checks.outside_n_stdevs`` and ``checks.moving_stdev_outliers``;
casing is ``checks.casing_variants``.

Most are thin forms of the grouped aggregate check (``checks.expression_between``
and ``checks.grouped_expression``) or of the cross-table comparison
(``reconcile.compare_aggregates``). ``row_condition`` restricts the rows
checked (false or NULL leaves a row out); ``group_by`` checks each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.operators import checks, reconcile
from candlelake.operators.checks import where_condition


def _bounds(v: Column, min_value=None, max_value=None, strictly: bool = False) -> Column:
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((v > min_value) if strictly else (v >= min_value))
    if max_value is not None:
        ok = ok & ((v < max_value) if strictly else (v <= max_value))
    return ok


def aggregate_between(df: DataFrame, expression: Column, min_value=None, max_value=None,
                      group_by: Sequence[str] = (), row_condition=None, strictly: bool = False) -> DataFrame:
    """Groups (or the table) whose aggregate lies outside the bounds."""
    agg = where_condition(df, row_condition).groupBy(*group_by).agg(expression.alias("value"))
    return agg.where(~_bounds(F.col("value"), min_value, max_value, strictly))


# --- freshness ---------------------------------------------------------------

def recent_data(df: DataFrame, column: str, as_of: Column, datepart: str = "day", interval: int = 1,
                group_by: Sequence[str] = (), row_condition=None) -> DataFrame:
    """Groups (or the table) with no value within the interval before
    ``as_of``; an empty table fails."""
    threshold = F.timestamp_add(datepart, F.lit(-interval), as_of.cast("timestamp"))
    agg = where_condition(df, row_condition).groupBy(*group_by).agg(F.max(column).alias("latest"))
    if not group_by:
        agg = agg.unionByName(df.sparkSession.range(1).select(F.lit(None).cast(agg.schema["latest"].dataType)
                                                              .alias("latest"))).agg(F.max("latest").alias("latest"))
    return agg.where(F.col("latest").isNull() | (F.col("latest").cast("timestamp") < threshold))


# --- row counts ----------------------------------------------------------------

def row_count_between(df: DataFrame, min_value=None, max_value=None, group_by: Sequence[str] = (),
                      row_condition=None, strictly: bool = False) -> DataFrame:
    return aggregate_between(df, F.count(F.lit(1)), min_value, max_value, group_by, row_condition, strictly)


def row_count_equal(df: DataFrame, value: int, group_by: Sequence[str] = (), row_condition=None) -> DataFrame:
    return aggregate_between(df, F.count(F.lit(1)), value, value, group_by, row_condition)


def row_count_equal_other(a: DataFrame, b: DataFrame, group_by: Sequence[str] = (), factor: float = 1.0,
                          row_condition=None, compare_row_condition=None) -> DataFrame:
    """Row counts per group agree, b's count scaled by ``factor``; a group
    missing on one side counts 0."""
    c = reconcile.counts_by_group(where_condition(a, row_condition), where_condition(b, compare_row_condition),
                                  group_by or [])
    return c.where(F.col("count_a") != F.col("count_b") * F.lit(factor))


def aggregate_equal_other(a: DataFrame, b: DataFrame, expression: Column, compare_expression: Column | None = None,
                          group_by: Sequence[str] = (), row_condition=None, compare_row_condition=None,
                          tolerance: float = 0.0, tolerance_percent: float | None = None) -> DataFrame:
    """An aggregate of a and one of b agree per group within a tolerance."""
    c = reconcile.compare_aggregates(where_condition(a, row_condition), where_condition(b, compare_row_condition),
                                     group_by, expression, compare_expression, tolerance, tolerance_percent)
    return c.where(~F.col("passes"))


# --- values of one column --------------------------------------------------------

def values_unique(df: DataFrame, column: str, row_condition=None) -> DataFrame:
    return checks.duplicate_keys(where_condition(df, row_condition), [column])


def values_not_null(df: DataFrame, column: str, row_condition=None) -> DataFrame:
    return where_condition(df, row_condition).where(F.col(column).isNull())


def values_null(df: DataFrame, column: str, row_condition=None) -> DataFrame:
    return where_condition(df, row_condition).where(F.col(column).isNotNull())


def values_in_set(df: DataFrame, column: str, value_set: Sequence, row_condition=None) -> DataFrame:
    """Non-NULL values outside the set (NULL is not checked)."""
    c = F.col(column)
    return where_condition(df, row_condition).where(c.isNotNull() & ~c.isin(list(value_set)))


def values_not_in_set(df: DataFrame, column: str, value_set: Sequence, row_condition=None) -> DataFrame:
    return where_condition(df, row_condition).where(F.col(column).isin(list(value_set)))


def values_between(df: DataFrame, column: str, min_value=None, max_value=None, row_condition=None,
                   strictly: bool = False) -> DataFrame:
    return where_condition(df, row_condition).where(~_bounds(F.col(column), min_value, max_value, strictly))


def lengths_between(df: DataFrame, column: str, min_value=None, max_value=None, row_condition=None,
                    strictly: bool = False) -> DataFrame:
    return where_condition(df, row_condition).where(~_bounds(F.length(column), min_value, max_value, strictly))


def lengths_equal(df: DataFrame, column: str, value: int, row_condition=None) -> DataFrame:
    return lengths_between(df, column, value, value, row_condition)


def _pattern_hits(column: str, patterns: Sequence[str], like: bool, flags: str = "") -> list[Column]:
    from candlelake.functions.text import with_flags
    c = F.col(column)
    return [c.like(p) if like else c.rlike(with_flags(p, flags)) for p in patterns]


def match_patterns(df: DataFrame, column: str, patterns: Sequence[str], match_on: str = "any", like: bool = False,
                   flags: str = "", row_condition=None) -> DataFrame:
    """Values matching none (``any``) or not all (``all``) of the patterns."""
    hits = _pattern_hits(column, patterns, like, flags)
    ok = hits[0]
    for h in hits[1:]:
        ok = (ok | h) if match_on == "any" else (ok & h)
    return where_condition(df, row_condition).where(~ok)


def not_match_patterns(df: DataFrame, column: str, patterns: Sequence[str], match_on: str = "any",
                       like: bool = False, flags: str = "", row_condition=None) -> DataFrame:
    """``any``: values that every pattern matches (at least one must miss);
    ``all``: values that any pattern matches (every pattern must miss)."""
    hits = _pattern_hits(column, patterns, like, flags)
    bad = hits[0]
    for h in hits[1:]:
        bad = (bad & h) if match_on == "any" else (bad | h)
    return where_condition(df, row_condition).where(bad)


def previous_in_order(df: DataFrame, value: str, sort_by: str, group_by: Sequence[str] = (),
                      buckets: int = 64) -> DataFrame:
    """Each row with ``previous_<value>`` in ``sort_by`` order, per group;
    without a group the table is range-bucketed rather than windowed whole."""
    return checks.neighbour_in_order(df, value, [sort_by], group_by, buckets=buckets)


def values_increasing(df: DataFrame, column: str, sort_column: str | None = None, strictly: bool = True,
                      group_by: Sequence[str] = (), row_condition=None, decreasing: bool = False) -> DataFrame:
    """Rows whose value does not exceed (or, decreasing, fall below) the
    previous one in sort order; the first row and NULLs pass."""
    src = where_condition(df, row_condition)
    with_prev = previous_in_order(src, column, sort_column or column, group_by)
    cur, prev = F.col(column), F.col(f"previous_{column}")
    if decreasing:
        ok = (cur < prev) if strictly else (cur <= prev)
    else:
        ok = (cur > prev) if strictly else (cur >= prev)
    return with_prev.where(~ok)


# --- distinct values ---------------------------------------------------------------

def distinct_count_between(df: DataFrame, column: str, min_value=None, max_value=None,
                           group_by: Sequence[str] = (), row_condition=None, strictly: bool = False) -> DataFrame:
    return aggregate_between(df, F.countDistinct(column), min_value, max_value, group_by, row_condition, strictly)


def distinct_count_equal(df: DataFrame, column: str, value: int, group_by: Sequence[str] = (),
                         row_condition=None) -> DataFrame:
    return distinct_count_between(df, column, value, value, group_by, row_condition)


def distinct_count_greater_than(df: DataFrame, column: str, value: int, group_by: Sequence[str] = (),
                                row_condition=None) -> DataFrame:
    return distinct_count_between(df, column, min_value=value, group_by=group_by, row_condition=row_condition,
                                  strictly=True)


def distinct_count_less_than(df: DataFrame, column: str, value: int, group_by: Sequence[str] = (),
                             row_condition=None) -> DataFrame:
    return distinct_count_between(df, column, max_value=value, group_by=group_by, row_condition=row_condition,
                                  strictly=True)


def distinct_values_vs_set(df: DataFrame, column: str, value_set: Sequence, mode: str = "equal",
                           row_condition=None) -> DataFrame:
    """``in``: seen values outside the set; ``contain``: set values never
    seen; ``equal``: both. Repeats in the set are ignored; NULL is left out."""
    report = checks.distinct_outside(where_condition(df, row_condition), column, value_set)
    wanted = {"in": ["not_in_set"], "contain": ["not_seen"], "equal": ["not_in_set", "not_seen"]}[mode]
    return report.where(F.col("issue").isin(wanted))


def distinct_count_equal_other(a: DataFrame, b: DataFrame, column: str, compare_column: str | None = None,
                               row_condition=None, compare_row_condition=None) -> DataFrame:
    return aggregate_equal_other(a, b, F.countDistinct(column), F.countDistinct(compare_column or column),
                                 row_condition=row_condition, compare_row_condition=compare_row_condition)


def unique_share_between(df: DataFrame, column: str, min_value=None, max_value=None,
                         group_by: Sequence[str] = (), row_condition=None, strictly: bool = False) -> DataFrame:
    share = F.try_divide(F.countDistinct(column), F.count(column)).cast("double")
    return aggregate_between(df, share, min_value, max_value, group_by, row_condition, strictly)


def most_common_in_set(df: DataFrame, column: str, value_set: Sequence, top_n: int = 1,
                       row_condition=None) -> DataFrame:
    """The top n values by frequency (ties by value) that are not in the set."""
    counts = where_condition(df, row_condition).where(F.col(column).isNotNull()).groupBy(column).count()
    top = counts.orderBy(F.col("count").desc(), F.col(column).asc()).limit(top_n)
    return top.where(~F.col(column).isin(list(value_set)))


# --- statistics ---------------------------------------------------------------------

def _stat(fn):
    def check(df: DataFrame, column: str, min_value=None, max_value=None, group_by: Sequence[str] = (),
              row_condition=None, strictly: bool = False) -> DataFrame:
        return aggregate_between(df, fn(F.col(column)), min_value, max_value, group_by, row_condition, strictly)
    return check


mean_between = _stat(F.avg)
median_between = _stat(F.median)
stdev_between = _stat(F.stddev_samp)
max_between = _stat(F.max)
min_between = _stat(F.min)
sum_between = _stat(F.sum)
unique_value_count_between = _stat(F.countDistinct)


def quantile_between(df: DataFrame, column: str, quantile: float, min_value=None, max_value=None,
                     group_by: Sequence[str] = (), row_condition=None, strictly: bool = False) -> DataFrame:
    return aggregate_between(df, F.percentile(F.col(column), F.lit(quantile)), min_value, max_value,
                             group_by, row_condition, strictly)


# --- several columns -------------------------------------------------------------------

def pair_greater_than(df: DataFrame, column_a: str, column_b: str, or_equal: bool = False,
                      row_condition=None) -> DataFrame:
    a, b = F.col(column_a), F.col(column_b)
    return where_condition(df, row_condition).where(~((a >= b) if or_equal else (a > b)))


def pair_equal(df: DataFrame, column_a: str, column_b: str, row_condition=None) -> DataFrame:
    return where_condition(df, row_condition).where(F.col(column_a) != F.col(column_b))


def pair_in_set(df: DataFrame, column_a: str, column_b: str, value_pairs: Sequence[tuple],
                row_condition=None) -> DataFrame:
    """Rows whose (A, B) pair is not allowed; the allowed pairs are a small
    table joined by the runtime (broadcast once measured)."""
    spark = df.sparkSession
    a_type, b_type = df.schema[column_a].dataType.simpleString(), df.schema[column_b].dataType.simpleString()
    allowed = spark.createDataFrame(list(dict.fromkeys(value_pairs)), f"_a {a_type}, _b {b_type}")
    src = where_condition(df, row_condition).where(F.col(column_a).isNotNull() & F.col(column_b).isNotNull())
    return src.join(allowed, (F.col(column_a) == F.col("_a")) & (F.col(column_b) == F.col("_b")), "left_anti")


def unique_within_record(df: DataFrame, columns: Sequence[str], ignore_row_if: str = "all_values_are_missing",
                         row_condition=None) -> DataFrame:
    """Rows where two of the non-NULL values coincide."""
    present = F.filter(F.array(*columns), lambda x: x.isNotNull())
    src = where_condition(df, row_condition)
    skip = F.size(present) == 0 if ignore_row_if == "all_values_are_missing" else F.size(present) < len(columns)
    return src.where(~skip & (F.size(F.array_distinct(present)) < F.size(present)))


def multicolumn_sum_equal(df: DataFrame, columns: Sequence[str], sum_total: float | str,
                          group_by: Sequence[str] = (), row_condition=None) -> DataFrame:
    """Groups whose column sums do not add up to a constant or to another column's sum."""
    total = sum(F.coalesce(F.sum(c), F.lit(0)) for c in columns)
    target = F.sum(sum_total) if isinstance(sum_total, str) else F.lit(sum_total)
    agg = where_condition(df, row_condition).groupBy(*group_by).agg(total.alias("value"), target.alias("target"))
    return agg.where(F.col("value") != F.col("target"))


def compound_unique(df: DataFrame, columns: Sequence[str], ignore_row_if: str = "all_values_are_missing",
                    row_condition=None) -> DataFrame:
    how = "all" if ignore_row_if == "all_values_are_missing" else "any"
    src = where_condition(df, row_condition).dropna(how=how, subset=list(columns))
    return checks.duplicate_keys(src, columns)


# --- completeness ------------------------------------------------------------------------

def data_for_every_period(df: DataFrame, date_col: str, start=None, end=None, interval: int = 1,
                          group_by: Sequence[str] = (), row_condition=None) -> DataFrame:
    """Days (or blocks of ``interval`` days from the start) in [start, end)
    with no row; bounds default to the data's smallest and largest day.

    Per group the spine is exploded in-row and joined to the group's bounds
    (one row per group); without groups the bounds are scalar subqueries."""
    src = where_condition(df, row_condition).select(*group_by, F.col(date_col).cast("date").alias("_d"))
    step = F.expr(f"INTERVAL {interval} DAYS")

    def block(lo: Column) -> Column:
        return F.date_add(lo, (F.floor(F.datediff("_d", lo) / interval) * interval).cast("int")).alias("period")

    if not group_by:
        lo = F.lit(start).cast("date") if start is not None else src.agg(F.min("_d")).scalar()
        hi = F.lit(end).cast("date") if end is not None else src.agg(F.max("_d")).scalar()
        spine = (df.sparkSession.range(1).select(lo.alias("_lo"), hi.alias("_hi"))
                 .where(F.col("_hi") > F.col("_lo"))
                 .select(F.explode(F.sequence("_lo", F.date_sub("_hi", 1), step)).alias("period")))
        seen = src.select(block(lo)).distinct()
        return spine.join(seen, ["period"], "left_anti")
    spans = src.groupBy(*group_by).agg(
        (F.lit(start).cast("date") if start is not None else F.min("_d")).alias("_lo"),
        (F.lit(end).cast("date") if end is not None else F.max("_d")).alias("_hi"))
    spine = (spans.where(F.col("_hi") > F.col("_lo"))
             .select(*group_by, F.explode(F.sequence("_lo", F.date_sub("_hi", 1), step)).alias("period")))
    seen = src.join(spans, list(group_by)).select(*group_by, block(F.col("_lo"))).distinct()
    return spine.join(seen, [*group_by, "period"], "left_anti")


# --- table shape ---------------------------------------------------------------------------

def column_exists(df: DataFrame, column: str, column_index: int | None = None, transform: str = "upper") -> bool:
    norm = str.upper if transform == "upper" else str.lower
    names = [norm(c) for c in df.columns]
    if norm(column) not in names:
        return False
    return column_index is None or names.index(norm(column)) + 1 == column_index


def column_count_between(df: DataFrame, min_value=None, max_value=None) -> bool:
    n = len(df.columns)
    return (min_value is None or n >= min_value) and (max_value is None or n <= max_value)


def columns_match(df: DataFrame, column_list: Sequence[str], mode: str = "set", transform: str = "upper") -> bool:
    """``set``, ``ordered``, ``contain`` or ``not_contain`` the listed names."""
    norm = str.upper if transform == "upper" else str.lower
    names, listed = [norm(c) for c in df.columns], [norm(c) for c in column_list]
    return {"set": set(names) == set(listed), "ordered": names == listed,
            "contain": set(listed) <= set(names), "not_contain": not set(listed) & set(names)}[mode]


def column_type_in(df: DataFrame, column: str, types: Sequence[str]) -> bool:
    return df.schema[column].dataType.simpleString() in {t.lower() for t in types}
