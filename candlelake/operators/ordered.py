"""Global order without one task that holds it all: ranks, exact quantiles and running
maxima over sorted parts, whose totals are carried from part to part.

Rows are dealt by range to as many tasks as the data needs and sorted there. Ties may fall
into different parts, so a very common value does not fill one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.session import new_work_dir

IN_PART = 33  # low bits of a generated id that count rows within a task


def sorted_parts(df: DataFrame, *order: Column) -> DataFrame:
    """The rows with ``part`` and ``place`` (from 0 within the part); parts follow each other
    in the given order. They are written once, as another run might cut elsewhere."""
    path = new_work_dir(df.sparkSession, "sorted")
    tie = df.withColumn("_tie", F.monotonically_increasing_id())
    in_order = tie.repartitionByRange(*order, F.col("_tie")).sortWithinPartitions(*order, F.col("_tie"))
    in_order.drop("_tie").withColumn("_id", F.monotonically_increasing_id()).write.parquet(path)
    written = df.sparkSession.read.parquet(path)
    return written.select(*[F.col(f"`{c}`") for c in df.columns], F.shiftright("_id", IN_PART).alias("part"),
                          F.col("_id").bitwiseAND(F.lit((1 << IN_PART) - 1)).alias("place"))


def before(parts: DataFrame, total: Column, combine) -> DataFrame:
    """For each part the combined totals of all parts before it (null for the first)."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    return parts.groupBy("part").agg(total.alias("_total")).select("part", combine("_total").over(earlier).alias("carried"))


def numbered(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """Number all rows from 1 in the given order; ties in any order."""
    parts = sorted_parts(df, *order)
    return parts.join(before(parts, F.count(F.lit(1)), F.sum), "part").select(
        (F.coalesce("carried", F.lit(0)) + F.col("place") + 1).alias(name), *[F.col(f"`{c}`") for c in df.columns])


def greatest_before(df: DataFrame, value: Column, order: Sequence[Column], name: str) -> DataFrame:
    """Add to each row the greatest ``value`` of all rows before it in the given order."""
    parts = sorted_parts(df.withColumn("_value", value), *order)
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return parts.join(before(parts, F.max("_value"), F.max), "part").withColumn(
        name, F.greatest(F.max("_value").over(inside), "carried")).drop("_value", "carried", "part", "place")


def exact_quantiles(df: DataFrame, value: str, group: str, quantiles: dict[str, float], lowest: tuple[str, int] | None = None) -> DataFrame:
    """Exact interpolated quantiles of a column per group, with ``n``, the number of values.
    Values are found by their rank, so a group may be far larger than any task's memory.
    ``lowest`` (name, k) adds the mean of the lowest n/k values, their number rounded up.
    NULL values do not count."""
    ranked = numbered(df.where(F.col(value).isNotNull()).select(group, value), F.col(group), F.col(value))
    sizes = ranked.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("n"), F.min("rank").alias("_first"))
    placed = ranked.join(sizes, F.col(group).eqNullSafe(F.col("_group"))).withColumn("_at", F.col("rank") - F.col("_first"))
    at = lambda place: F.max(F.when(F.col("_at") == place, F.col(value)))
    columns = []
    for name, q in quantiles.items():
        exact = (F.col("n") - 1) * F.lit(q)
        low, high = at(F.floor(exact)), at(F.ceil(exact))
        columns.append((low + (high - low) * F.max(exact - F.floor(exact))).alias(name))
    if lowest is not None:
        columns.append(F.avg(F.when(F.col("_at") < F.ceil(F.col("n") / lowest[1]), F.col(value))).alias(lowest[0]))
    return placed.groupBy(group, "n").agg(*columns)
