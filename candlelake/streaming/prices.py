"""Hourly price candles, kept current as ticker snapshots land.

A snapshot can land twice or in parts, and hours can span batches, so the job keeps every
symbol's price per snapshot and derives the hours from those. Both tables are cut by month.
A batch merges its prices and then rewrites the hours of the months it touched. Merging is a
maximum, so arrival order, repeats and a batch that runs again change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlelake import schema as S
from candlelake.session import configure, new_work_dir
from candlelake.sources import store
from candlelake.sources.ticker import decimal_or_null

PRICES = store.Layout(T.StructType().add("symbol", "string").add("fetched_at", "timestamp").add("price", "double"),
                      "month", lambda: F.trunc("fetched_at", "month"), ("symbol", "fetched_at"))
HOURS = store.Layout(T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("hour", T.TimestampType()),
    *[T.StructField(c, T.DoubleType()) for c in ("open", "high", "low", "close")],
    T.StructField("snapshots", T.LongType())]), "month", lambda: F.trunc("hour", "month"), ("symbol", "hour"))


def snapshot_prices(rows: DataFrame) -> DataFrame:
    """One price per symbol and snapshot: the largest that is decimal text."""
    return (rows.select("symbol", "fetched_at", decimal_or_null(F.col("last_price")).alias("price"))
            .where("price is not null and fetched_at is not null"))


def largest_price(prices: DataFrame) -> DataFrame:
    return prices.groupBy("symbol", "fetched_at").agg(F.max("price").alias("price"))


def hourly(prices: DataFrame) -> DataFrame:
    """First, highest, lowest and last price of each symbol and hour that has any."""
    return prices.groupBy("symbol", F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.min_by("price", "fetched_at").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "fetched_at").alias("close"), F.count(F.lit(1)).alias("snapshots"))


def update_hours(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Merge a batch's prices and bring the hours of its months up to date."""
    prices = snapshot_prices(batch)
    store.upsert_partitions(spark, f"{root}/prices", PRICES, prices, largest_price, f"{root}/_stage")
    months = store.touched_partitions(spark, f"{root}/prices", PRICES, prices)
    store.append(hourly(months), f"{root}/hours", HOURS, replace=True)


def run_hourly_prices(spark: SparkSession, source_dir: str, root: str, glob: str = "ticker_snapshots*.parquet") -> DataFrame:
    """Process every landed snapshot file not yet processed, then return the hourly table."""
    source = spark.readStream.schema(S.TICKER_SNAPSHOTS).parquet(f"{source_dir.rstrip('/')}/{glob}")
    query = (source.writeStream.foreachBatch(lambda df, _: update_hours(spark, df, root))
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return store.create_if_absent(spark, f"{root}/hours", HOURS)


def stream_hourly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price candle per symbol and hour, from ticker snapshots read as a stream."""
    configure(spark)
    return run_hourly_prices(spark, data_dir, new_work_dir(spark, "hours"))


STREAM_HOURLY_PRICES_SQL = r"""
with p as (select symbol, fetched_at, max(cast(trim(last_price, ' ') as double)) as price from ticker_snapshots
           where regexp_full_match(trim(last_price, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') group by all)
select symbol, date_trunc('hour', fetched_at) as hour, arg_min(price, fetched_at) as open, max(price) as high,
       min(price) as low, arg_max(price, fetched_at) as close, count(*) as snapshots
from p group by all
"""
