"""Grouped aggregates and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.operators.checks import where_condition


def grouped_aggregate(df: DataFrame, expression: Column | str, group_by: Sequence[str] = (),
                      row_condition: Column | str | None = None, name: str = "value") -> DataFrame:
    """An aggregate expression over the rows meeting a condition, per group
    (or for the table). A partial aggregate before the shuffle."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return where_condition(df, row_condition).groupBy(*group_by).agg(e.alias(name))


def group_by_first(df: DataFrame, n: int, *aggregates: Column) -> DataFrame:
    """Group by the first n columns of the table."""
    return df.groupBy(*df.columns[:n]).agg(*aggregates)


def percentile_cont(df: DataFrame, column: str, quantile: float, partition_by: Sequence[str] = (),
                    exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Interpolated quantile of a column: per partition as a column added to
    every row (a window), or for the table as one row. Exact holds a
    partition's values in one task; ``exact=False`` uses a mergeable sketch."""
    q = (F.percentile(F.col(column), F.lit(quantile)) if exact
         else F.percentile_approx(F.col(column), F.lit(quantile), F.lit(accuracy)))
    if partition_by:
        return df.withColumn(f"{column}_p{quantile:g}", q.over(Window.partitionBy(*partition_by)))
    return df.agg(q.alias(f"{column}_p{quantile:g}"))


def median(df: DataFrame, column: str, partition_by: Sequence[str] = ()) -> DataFrame:
    return percentile_cont(df, column, 0.5, partition_by)
