"""Data checks. Each returns its violations as a DataFrame; none means pass.

A predicate that evaluates to NULL passes, because violations are the rows
where the negated predicate is true. Checks over one table that reduce to
counts can also give an aggregate expression so that a report fuses many of
them into one scan (see ``fused_counts``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cond(row_condition: Column | str | None) -> Column:
    if row_condition is None:
        return F.lit(True)
    return F.expr(row_condition) if isinstance(row_condition, str) else row_condition


def where_condition(df: DataFrame, row_condition: Column | str | None) -> DataFrame:
    """Rows for which the condition is true (false or NULL leaves them out)."""
    return df if row_condition is None else df.where(_cond(row_condition))


def fused_counts(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
    """Many violation counts of one table in a single scan: one aggregate of
    ``count_if`` expressions, turned into (check_name, failures) rows."""
    agg = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(f"_{i}")
                   for i, c in enumerate(counts.values())])
    stack = F.explode(F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(f"_{i}").alias("failures"))
                               for i, name in enumerate(counts)]))
    return agg.select(stack.alias("r")).select("r.check_name", "r.failures")


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NULLs per column, all columns in one scan: (column_name, failures)."""
    out = fused_counts(df, {c: F.col(c).isNull() for c in columns})
    return out.withColumnRenamed("check_name", "column_name")


def below_zero(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per (row, column) whose value is below 0; zero and NULL pass."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                               for c in columns]))
    return (df.select(*keep, cells.alias("_c")).select(*keep, "_c.column_name", "_c.value")
            .where(F.col("value") < 0))


def accepted_range(df: DataFrame, column: str, min_value=None, max_value=None,
                   inclusive: bool = True) -> DataFrame:
    """Rows outside either optional bound; NULL passes."""
    c = F.col(column)
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((c >= min_value) if inclusive else (c > min_value))
    if max_value is not None:
        ok = ok & ((c <= max_value) if inclusive else (c < max_value))
    return df.where(~ok)


def not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each forbidden value present once, with its row count."""
    return (df.where(F.col(column).isin(list(values)))
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_rows")))


def empty_strings(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose text is empty, after trimming spaces by default; NULL passes."""
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.where(c == "")


def expression_is_false(df: DataFrame, expression: Column | str,
                        row_condition: Column | str | None = None) -> DataFrame:
    """Rows where the expression is false; NULL passes."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return where_condition(df, row_condition).where(~e)


def grouped_expression(df: DataFrame, group_by: Sequence[str], aggregates: dict[str, Column],
                       test: Column, row_condition: Column | str | None = None) -> DataFrame:
    """Groups whose aggregate test is false; a NULL test passes. ``test`` may
    refer to the named aggregates."""
    grouped = where_condition(df, row_condition).groupBy(*group_by).agg(
        *[a.alias(n) for n, a in aggregates.items()])
    return grouped.where(~test)


def expression_between(df: DataFrame, group_by: Sequence[str], expression: Column,
                       min_value=None, max_value=None, strictly: bool = False,
                       row_condition: Column | str | None = None) -> DataFrame:
    """Groups whose aggregate lies outside the bounds; at least one bound."""
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")
    v = F.col("value")
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((v > min_value) if strictly else (v >= min_value))
    if max_value is not None:
        ok = ok & ((v < max_value) if strictly else (v <= max_value))
    grouped = where_condition(df, row_condition).groupBy(*group_by).agg(expression.alias("value"))
    return grouped.where(~ok)


def at_least_one(df: DataFrame, column: str, group_by: Sequence[str]) -> DataFrame:
    """Groups with no non-NULL value, with their row count."""
    return (df.groupBy(*group_by).agg(F.count(column).alias("_nn"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("_nn") == 0).drop("_nn"))


def not_constant(df: DataFrame, column: str, group_by: Sequence[str]) -> DataFrame:
    """Groups whose non-NULL values are one single value; all NULL passes."""
    return (df.groupBy(*group_by)
            .agg(F.countDistinct(column).alias("_nd"), F.max(column).alias(column),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("_nd") == 1).drop("_nd"))


def not_null_proportion(df: DataFrame, column: str, group_by: Sequence[str],
                        at_least: float, at_most: float = 1.0) -> DataFrame:
    """Groups whose share of non-NULL values lies outside the inclusive bounds."""
    p = F.try_divide(F.count(column), F.count(F.lit(1))).cast("double")
    return (df.groupBy(*group_by).agg(p.alias("proportion"))
            .where((F.col("proportion") < at_least) | (F.col("proportion") > at_most)))


def duplicate_keys(df: DataFrame, keys: Sequence[str], ignore_all_null: bool = False) -> DataFrame:
    """Keys occurring more than once; NULLs group together. With
    ``ignore_all_null`` rows whose key columns are all NULL are skipped."""
    src = df.dropna(how="all", subset=list(keys)) if ignore_all_null else df
    return (src.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def stale_groups(df: DataFrame, field: str, group_by: Sequence[str], threshold: Column) -> DataFrame:
    """Groups whose latest value is before the threshold (equal passes)."""
    return (df.groupBy(*group_by).agg(F.max(field).alias("last_date"))
            .where(F.col("last_date") < threshold))


def neighbour_in_order(df: DataFrame, value: str, sort_by: Sequence[str], group_by: Sequence[str] = (),
                       name: str | None = None, following: bool = False, buckets: int | None = None) -> DataFrame:
    """Each row with ``name``: the ``value`` of the row before it (or, with
    ``following``, after it) in ``sort_by`` order, NULLs first, per group.

    With groups this is ``lag``/``lead`` over a window partitioned by the
    group. With no group a plain window would put the whole table in one
    task, so rows are range-bucketed on the first sort key (boundaries from
    an approximate quantile sketch; equal keys share a bucket), the window
    runs within buckets, and a bucket's first (or last) row takes its
    neighbour from the adjacent non-empty bucket through a table of one row
    per bucket. By default there is a bucket for every ``BUCKET_ROWS`` rows."""
    name = name or ("next_" if following else "previous_") + value
    order = [F.col(c).asc_nulls_first() for c in sort_by]
    shift = F.lead if following else F.lag
    if group_by:
        return df.withColumn(name, shift(value).over(Window.partitionBy(*group_by).orderBy(*order)))
    keyed = df.withColumn("_key", _as_number(F.col(sort_by[0]), df.schema[sort_by[0]].dataType))
    buckets = buckets or df.count() // BUCKET_ROWS + 1
    shares = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(keyed.approxQuantile("_key", shares, 0.1 / buckets))) if shares else []
    above = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: F.col("_key") > c)) if cuts else F.lit(0)
    b = keyed.withColumn("_bucket", F.when(F.col("_key").isNull(), F.lit(-1)).otherwise(above)).drop("_key")
    # Position and neighbour come from one ordering, so ties cannot tell them apart.
    w = Window.partitionBy("_bucket").orderBy(*order)
    b = (b.withColumns({"_rn": F.row_number().over(w), name: shift(value).over(w)})
         .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("_bucket"))))
    first, last = F.col("_rn") == 1, F.col("_rn") == F.col("_n")
    edges = (b.where(first if following else last).select("_bucket", F.col(value).alias("_edge"))
             .withColumn("_carry", shift("_edge").over(Window.orderBy("_bucket"))))
    out = b.join(edges.select("_bucket", "_carry"), "_bucket", "left")
    return (out.withColumn(name, F.when(last if following else first, F.col("_carry")).otherwise(F.col(name)))
            .drop("_bucket", "_rn", "_n", "_carry"))


BUCKET_ROWS = 1_000_000


def _as_number(column: Column, kind: T.DataType) -> Column:
    """A number that never falls where the column rises. Text counts by its
    first six bytes."""
    if isinstance(kind, T.DateType):
        column = F.unix_date(column)
    elif isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
        column = F.unix_micros(column.cast("timestamp"))
    elif not isinstance(kind, T.NumericType):
        start = F.rpad(F.hex(F.substring(column.cast("string").cast("binary"), 1, 6)), 12, "0")
        column = F.conv(start, 16, 10)
    return column.cast("double")


def sequence_breaks(df: DataFrame, column: str, group_by: Sequence[str], interval: int = 1,
                    datepart: str | None = "day") -> DataFrame:
    """Values that are not the previous value plus the interval; the first
    value of each group passes. Repeated values are collapsed first.

    With a group, one task sees one series (for daily data, bounded by the
    calendar); without one, the series is range-bucketed (see
    ``neighbour_in_order``)."""
    prev = F.col("previous_" + column)
    if datepart == "day":
        expected = F.date_add(prev, interval)
    elif datepart:
        expected = F.timestamp_add(datepart, F.lit(interval), prev)
    else:
        expected = prev + interval
    distinct = df.select(*group_by, column).where(F.col(column).isNotNull()).distinct()
    return (neighbour_in_order(distinct, column, [column], group_by)
            .where(prev.isNotNull() & (F.col(column) != expected)))


def ranges_overlap(df: DataFrame, lower: str, upper: str, partition_by: Sequence[str],
                   gaps: str = "allowed", zero_length_allowed: bool = False) -> DataFrame:
    """Ranges that are invalid or do not meet the next range as required.

    Needs lower < upper (<= with zero length allowed); upper <= next lower
    (``allowed``), = (``not_allowed``) or < (``required``). NULL bounds fail;
    the last range of a partition is exempt from the second rule."""
    with_next = neighbour_in_order(df, lower, [lower, upper], partition_by, name="next_" + lower, following=True)
    lo, hi, nl = F.col(lower), F.col(upper), F.col("next_" + lower)
    valid = (lo <= hi) if zero_length_allowed else (lo < hi)
    rule = {"allowed": hi <= nl, "not_allowed": hi == nl, "required": hi < nl}[gaps]
    bad = lo.isNull() | hi.isNull() | ~valid | (nl.isNotNull() & ~rule)
    return with_next.where(bad)


def distinct_outside(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values of a column and a value set, tagged with where
    each is seen: ``not_in_set`` (seen, not allowed), ``not_seen`` (allowed,
    absent) or NULL (both). A full outer join of the two distinct sets."""
    spark = df.sparkSession
    seen = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows")).withColumn("in_column", F.lit(True)))
    allowed = (spark.createDataFrame([(v,) for v in dict.fromkeys(values)], "value string")
               .withColumn("in_set", F.lit(True)))
    both = seen.join(allowed, "value", "full")
    in_col = F.coalesce(F.col("in_column"), F.lit(False))
    in_set = F.coalesce(F.col("in_set"), F.lit(False))
    return both.select(
        "value", in_col.alias("in_column"), in_set.alias("in_set"),
        F.when(in_col & ~in_set, "not_in_set").when(~in_col & in_set, "not_seen").alias("issue"),
        F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"))


def casing_variants(values: DataFrame, column: str) -> DataFrame:
    """Groups of distinct values that differ only by letter case."""
    return (values.where(F.col(column).isNotNull()).groupBy(F.lower(column).alias(f"{column}_lower"))
            .agg(F.countDistinct(column).alias("variants")).where(F.col("variants") > 1))


def outside_n_stdevs(df: DataFrame, value: str, group_by: Sequence[str], sigma: float = 3.0,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose value lies more than ``sigma`` sample deviations from the
    group mean. Group statistics are one partial aggregate joined back on the
    group key: the statistics table has one row per group."""
    stats = df.groupBy(*group_by).agg(F.avg(value).alias("mean"), F.stddev_samp(value).alias("stddev"))
    z = F.try_divide(F.col(value) - F.col("mean"), F.nullif(F.col("stddev"), F.lit(0.0)))
    return (df.join(stats, list(group_by)).withColumn("z", z)
            .where(F.abs(F.col("z")) > sigma)
            .select(*group_by, *keep, F.col(value).alias("value"), "mean", "stddev", "z"))


def moving_stdev_outliers(df: DataFrame, value: str, order: str, group_by: Sequence[str],
                          lookback_periods: int = 1, trend_periods: int = 7, test_periods: int = 14,
                          sigma: float = 3.0, sigma_upper: float | None = None,
                          sigma_lower: float | None = None, take_logs: bool = True,
                          take_diffs: bool = True) -> DataFrame:
    """Rows whose change departs from the trailing trend by more than sigma.

    x is ln(value) (NULL at or below 0) when ``take_logs``; d = x minus x
    ``lookback_periods`` rows earlier when ``take_diffs``; m and s are the mean
    and sample deviation of d over the previous ``trend_periods`` rows; only
    the last ``test_periods`` rows of each group are tested. Every window is
    partitioned by the group, one ordered series per task."""
    up = sigma_upper if sigma_upper is not None else sigma
    lo = sigma_lower if sigma_lower is not None else sigma
    w = Window.partitionBy(*group_by).orderBy(F.col(order).asc())
    trend = w.rowsBetween(-trend_periods, -1)
    x = F.when(F.col(value) > 0, F.ln(F.col(value))) if take_logs else F.col(value)
    out = df.withColumn("_x", x)
    d = F.col("_x") - F.lag("_x", lookback_periods).over(w) if take_diffs else F.col("_x")
    out = (out.withColumn("d", d)
           .withColumn("m", F.avg("d").over(trend))
           .withColumn("s", F.stddev_samp("d").over(trend))
           .withColumn("_from_end", F.row_number().over(
               Window.partitionBy(*group_by).orderBy(F.col(order).desc()))))
    z = F.try_divide(F.col("d") - F.col("m"), F.nullif(F.col("s"), F.lit(0.0)))
    out = out.withColumn("z", z).where(F.col("_from_end") <= test_periods)
    return out.where((F.col("z") > up) | (F.col("z") < -lo)).drop("_x", "_from_end")


def column_contract(df: DataFrame, expected: Sequence[tuple[str, str]], transform: str = "upper") -> DataFrame:
    """Compare a table's columns with a contract of (name, Spark type name).

    Names are compared after ``transform`` (``upper``, ``lower`` or none).
    One row per name in either: expected and actual 1-based positions and
    types, and a status, the first that applies of ``missing``,
    ``unexpected``, ``type_mismatch``, ``position_mismatch`` or ``ok``. The
    inputs are schema metadata, a handful of rows built on the driver."""
    norm = {"upper": str.upper, "lower": str.lower}.get(transform, lambda x: x)
    spark = df.sparkSession
    exp = spark.createDataFrame([(norm(n), i + 1, t) for i, (n, t) in enumerate(expected)],
                                "column_name string, expected_position int, expected_type string")
    act = spark.createDataFrame([(norm(f.name), i + 1, f.dataType.simpleString())
                                 for i, f in enumerate(df.schema.fields)],
                                "_name string, actual_position int, actual_type string")
    both = exp.join(act, F.col("column_name") == F.col("_name"), "full")
    status = (F.when(F.col("actual_position").isNull(), "missing")
              .when(F.col("expected_position").isNull(), "unexpected")
              .when(F.col("expected_type") != F.col("actual_type"), "type_mismatch")
              .when(F.col("expected_position") != F.col("actual_position"), "position_mismatch")
              .otherwise("ok"))
    return both.select(F.coalesce("column_name", "_name").alias("column_name"), "expected_position",
                       "actual_position", "expected_type", "actual_type", status.alias("status"))


def assert_contract(report: DataFrame) -> None:
    """Refuse to go on when any column is not ``ok``."""
    bad = report.where(F.col("status") != "ok").select("column_name", "status").collect()
    if bad:
        raise ValueError("column contract not met: " + ", ".join(f"{r.column_name} {r.status}" for r in bad))


_OPS = {">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "=": lambda a, b: a == b,
        "!=": lambda a, b: a != b, "<": lambda a, b: a < b, "<=": lambda a, b: a <= b}


def _threshold(failures: Column, rule: str) -> Column:
    """A rule such as ``>0`` or ``>=10`` applied to a failure count."""
    rule = rule.replace(" ", "")
    for op in (">=", "<=", "!=", ">", "<", "="):
        if rule.startswith(op):
            return _OPS[op](failures, F.lit(int(rule[len(op):])))
    raise ValueError(f"bad threshold {rule!r}")


def check_status(failures: Column, severity: Column | str, warn_if: str = ">0", error_if: str = ">0") -> Column:
    """``pass``, ``warn`` or ``error`` for a failure count. An error-severity
    check errors when ``error_if`` holds; any check warns when ``warn_if``
    holds; otherwise it passes."""
    sev = F.lit(severity) if isinstance(severity, str) else severity
    return (F.when((sev == "error") & _threshold(failures, error_if), F.lit("error"))
            .when(_threshold(failures, warn_if), F.lit("warn"))
            .otherwise(F.lit("pass")))


def keep_failures(violations: dict[str, DataFrame], folder: str) -> None:
    """Write the violating rows of each failing check under ``folder/<check>``."""
    for name, rows in violations.items():
        rows.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")
