"""First row per key: the current candle of each (symbol, day) and generic dedup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlelake.schema import LAKE_COLUMNS, TIE_BREAK


def last_version(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (compared left to right, NULL
    lowest), then by the remaining columns. A maximum over a struct, so rows
    are combined before the shuffle."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in [*order, *rest]])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in [*order, *rest]])
            .select(*df.columns))


def current_candles(lake: DataFrame, keep_load_id: bool = False) -> DataFrame:
    """One current candle per (symbol, event_date).

    The survivor has the largest ``load_id``; rows of the same load are ranked
    by the candle values in ``TIE_BREAK`` order, NULL lowest, so the result
    does not depend on file or arrival order.

    This is a maximum over a struct whose leading field is the load id, not a
    window: the aggregate combines rows before the shuffle, so every task
    sends at most one row per key however many loads re-fetched that day.
    """
    order = ["load_id", *TIE_BREAK]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    out = (lake.groupBy("symbol", "event_date").agg(best)
           .select("symbol", "event_date", *[F.col(f"_best.{c}").alias(c) for c in order]))
    cols = (["load_id"] if keep_load_id else []) + LAKE_COLUMNS
    return out.select(*cols)


def first_row_per_key(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """First row of each key in the given order; adds no column.

    ``order_by`` states direction and NULL placement explicitly. Uses a
    ``row_number() == 1`` filter, which the optimizer turns into a per-task
    group limit before the shuffle.
    """
    w = Window.partitionBy(*[F.col(c) for c in partition_by]).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
