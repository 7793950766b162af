"""Reconciliation between two tables: set differences, histograms, row
counts per group, aggregate comparison and referential integrity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_difference(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of a not in b (``a_minus_b``) and of b not in a
    (``b_minus_a``); rows compare as sets, NULL equal to NULL.

    Both sides are tagged, unioned and grouped by every compared column in
    one aggregation (partial before the shuffle); a group seen on one side
    only is a difference. This avoids an anti join on many null-safe keys."""
    cols = list(columns or a.columns)
    tagged = (a.select(*cols, F.lit(1).alias("_in_a"), F.lit(0).alias("_in_b"))
              .unionByName(b.select(*cols, F.lit(0).alias("_in_a"), F.lit(1).alias("_in_b"))))
    seen = tagged.groupBy(*cols).agg(F.max("_in_a").alias("_a"), F.max("_in_b").alias("_b"))
    return (seen.where(F.col("_a") != F.col("_b"))
            .select(F.when(F.col("_a") == 1, F.lit("a_minus_b")).otherwise(F.lit("b_minus_a")).alias("which_diff"),
                    *cols))


def equality_failures(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The equality check's fail metric as one row: differing rows of both
    sides plus the absolute difference of the two row counts."""
    diff = set_difference(a, b, columns).agg(F.count(F.lit(1)).alias("n"))
    counts = (a.select(F.lit(1).alias("_a"), F.lit(0).alias("_b"))
              .unionByName(b.select(F.lit(0).alias("_a"), F.lit(1).alias("_b")))
              .agg(F.sum("_a").alias("ca"), F.sum("_b").alias("cb")))
    return diff.select((F.col("n") + F.abs(F.coalesce(counts.select("ca").scalar(), F.lit(0))
                                            - F.coalesce(counts.select("cb").scalar(), F.lit(0))))
                       .alias("failures"))


def histogram_difference(a: DataFrame, b: DataFrame, column: str) -> DataFrame:
    """(value, num_rows) pairs of each side's histogram missing from the other."""
    ha = a.groupBy(column).agg(F.count(F.lit(1)).alias("num_rows"))
    hb = b.groupBy(column).agg(F.count(F.lit(1)).alias("num_rows"))
    return set_difference(ha, hb, [column, "num_rows"])


def counts_by_group(a: DataFrame, b: DataFrame, group_by: Sequence[str],
                    count_a: Column | None = None, count_b: Column | None = None) -> DataFrame:
    """Per group: count_a and count_b (row counts, or the aggregates given,
    with their own types), a missing side counting 0. Groups are
    matched null-safely (NULL matches NULL). Both sides are aggregated first,
    so the full join is between two tables of one row per group."""
    ca = a.groupBy(*group_by).agg((count_a if count_a is not None else F.count(F.lit(1))).alias("count_a"))
    cb = b.groupBy(*group_by).agg((count_b if count_b is not None else F.count(F.lit(1))).alias("count_b"))
    cb = cb.select(*[F.col(g).alias(f"_b_{g}") for g in group_by], "count_b")
    cond = None
    for g in group_by:
        c = F.col(g).eqNullSafe(F.col(f"_b_{g}"))
        cond = c if cond is None else cond & c
    joined = ca.join(cb, cond, "full")
    return joined.select(*[F.when(F.col("count_a").isNotNull(), F.col(g)).otherwise(F.col(f"_b_{g}")).alias(g)
                           for g in group_by],
                         F.coalesce(F.col("count_a"), F.lit(0)).alias("count_a"),
                         F.coalesce(F.col("count_b"), F.lit(0)).alias("count_b"))


def equal_rowcount(a: DataFrame, b: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """count_a, count_b and diff_count per group; the fail metric is the sum."""
    c = counts_by_group(a, b, group_by)
    return c.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))


def fewer_rows_than(a: DataFrame, b: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """a must have strictly fewer rows than b per group. row_count_delta is
    the excess, 1 when equal, else 0; a positive delta fails."""
    c = counts_by_group(a, b, group_by)
    delta = (F.when(F.col("count_a") > F.col("count_b"), F.col("count_a") - F.col("count_b"))
             .when(F.col("count_a") == F.col("count_b"), F.lit(1)).otherwise(F.lit(0)))
    return c.withColumn("row_count_delta", delta.cast("bigint"))


def compare_aggregates(a: DataFrame, b: DataFrame, group_by: Sequence[str], expression: Column,
                       compare_expression: Column | None = None, tolerance: float = 0.0,
                       tolerance_percent: float | None = None) -> DataFrame:
    """Compare an aggregate of a with one of b per group, a missing side
    counting 0. A non-zero ``tolerance_percent`` (a fraction of the absolute
    first value) replaces ``tolerance``; on a zero base only a zero
    difference passes."""
    comp = compare_expression if compare_expression is not None else expression
    c = counts_by_group(a, b, group_by, expression, comp)
    c = c.withColumnRenamed("count_a", "expression").withColumnRenamed("count_b", "compare_expression")
    diff = F.col("expression") - F.col("compare_expression")
    if tolerance_percent:
        passes = F.abs(diff) <= F.lit(tolerance_percent) * F.abs(F.col("expression"))
    else:
        passes = F.abs(diff) <= F.lit(tolerance)
    return c.withColumn("diff", diff).withColumn("passes", passes)


def orphans(child: DataFrame, parent: DataFrame, column: str, field: str,
            from_condition: Column | None = None, to_condition: Column | None = None) -> DataFrame:
    """Child rows with a non-NULL key that matches no parent; each side may be
    filtered first; duplicates kept. An anti join, shuffled on the key unless
    the parent side is small enough for the runtime to broadcast it."""
    c = child.where(F.col(column).isNotNull())
    if from_condition is not None:
        c = c.where(from_condition)
    p = parent if to_condition is None else parent.where(to_condition)
    p = p.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return c.join(p, F.col(column) == F.col("_parent_key"), "left_anti")


def parts_that_differ(left: DataFrame, right: DataFrame, part: str, columns: Sequence[str]) -> DataFrame:
    """The values of ``part`` whose rows differ between two tables, by a row count and an
    order-independent checksum of each part. Only one row per part is compared."""
    nulls = [F.col(c).isNull() for c in columns]  # a hash alone skips NULLs, wherever they stand
    row = F.xxhash64(*columns, *nulls).cast("decimal(38,0)")

    def sums(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(part).agg(F.struct(F.count(F.lit(1)), F.sum(row)).alias(side))

    both = sums(left, "_left").join(sums(right, "_right").withColumnRenamed(part, "_part"), F.col(part).eqNullSafe(F.col("_part")), "full")
    return both.where(~F.col("_left").eqNullSafe(F.col("_right"))).select(F.coalesce(part, "_part").alias(part))
