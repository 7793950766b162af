"""Decode landed 24-hour ticker rows and choose the most traded pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction; surrounding
# spaces are ignored. Anything else (empty, words, exponents) is not a number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
TEXT_FIELDS = ["last_price", "price_change_percent", "volume", "quote_volume"]


def decimal_or_null(text: Column) -> Column:
    """The value of decimal text, NULL for NULL, empty or other text; never fails."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse(tickers: DataFrame) -> DataFrame:
    """Typed ticker rows: decimal text to doubles, window bounds to timestamps."""
    return tickers.select(
        "load_id", "fetched_at", "symbol",
        *[decimal_or_null(F.col(c)).alias(c) for c in TEXT_FIELDS],
        F.timestamp_millis("open_time").alias("open_time"),
        F.timestamp_millis("close_time").alias("close_time"),
        "trade_count")


def top_pairs(tickers: DataFrame, n: int = 50, quote: str = "USDT") -> DataFrame:
    """Per snapshot, the n pairs of one quote asset with the highest numeric
    24-hour quote volume; a repeated symbol counts once with its largest
    value; ties by symbol. Ranking is numeric, never by text.

    The window is partitioned by snapshot, so one task ranks one listing of
    the exchange (bounded by its pair count), and the row-number filter
    becomes a per-task group limit before the shuffle.
    """
    qv = decimal_or_null(F.col("quote_volume"))
    candidates = (tickers.where(F.col("symbol").endswith(quote) & qv.isNotNull())
                  .groupBy("load_id", "symbol").agg(F.max(qv).alias("quote_volume")))
    w = Window.partitionBy("load_id").orderBy(F.col("quote_volume").desc(), F.col("symbol").asc())
    return (candidates.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("load_id", "rank", "symbol", "quote_volume"))


# The 24-hour ticker fields the jobs read, as the exchange sends them.
LANDED_TICKER_SCHEMA = ("symbol string, lastPrice string, priceChangePercent string, volume string, "
                        "quoteVolume string, openTime long, closeTime long, count long")


def read_landed_json(spark, path: str) -> DataFrame:
    """Ticker snapshots landed as JSON arrays (one array per file), read with
    an explicit schema into the ticker table's columns (without run and
    fetch time, which the landing folder's metadata carries)."""
    raw = spark.read.schema(LANDED_TICKER_SCHEMA).option("multiLine", True).json(path)
    return raw.select("symbol", F.col("lastPrice").alias("last_price"),
                      F.col("priceChangePercent").alias("price_change_percent"), "volume",
                      F.col("quoteVolume").alias("quote_volume"), F.col("openTime").alias("open_time"),
                      F.col("closeTime").alias("close_time"), F.col("count").alias("trade_count"))
