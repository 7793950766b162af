"""Dashboard queries over the deduplicated daily candles.

Each job reads the candle lake, keeps the current candle of every
(symbol, day) and aggregates it for a dashboard tile.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.operators.dedup import current_candles
from candlelake.sources.tables import candle_loads

# Current candle per (symbol, event_date), as the DuckDB statement shared by the
# reference SQL of the dashboard jobs.
CURRENT_CANDLES_SQL = """
select symbol, event_date, open, high, low, close, volume, quote_asset_volume,
       number_of_trades, taker_buy_base, taker_buy_quote
from (
  select *, row_number() over (
    partition by symbol, event_date
    order by load_id desc, close desc nulls last, high desc nulls last, low desc nulls last,
             open desc nulls last, volume desc nulls last, quote_asset_volume desc nulls last,
             number_of_trades desc nulls last, taker_buy_base desc nulls last,
             taker_buy_quote desc nulls last) as rn
  from candle_loads)
where rn = 1
"""


def quote_filter(symbol_col: str = "symbol", quote: str = "USDT"):
    """Symbols quoted in one asset: the code ends with it, case-sensitive."""
    return F.col(symbol_col).endswith(quote)


def market_share(current: DataFrame, quote: str = "USDT", n: int = 10) -> DataFrame:
    """Top n pairs of one quote asset by quote volume, with their shares.

    One partial aggregate per symbol, then a single small ranking step over
    at most one row per symbol; the market total is a window over that same
    small table, so no cross join or second scan is needed.
    """
    per_symbol = (current.where(quote_filter(quote=quote))
                  .groupBy("symbol")
                  .agg(F.coalesce(F.sum("quote_asset_volume"), F.lit(0.0)).alias("quote_volume")))
    everything = Window.partitionBy()
    ranked = (per_symbol
              .withColumn("_market", F.sum("quote_volume").over(everything))
              .withColumn("rank", F.row_number().over(
                  Window.orderBy(F.col("quote_volume").desc(), F.col("symbol").asc())).cast("int"))
              .where(F.col("rank") <= n))
    top_total = F.sum("quote_volume").over(everything)
    return ranked.select(
        "rank", "symbol", "quote_volume",
        F.try_divide(F.col("quote_volume"), F.nullif(top_total, F.lit(0.0))).alias("share_of_top10"),
        F.try_divide(F.col("quote_volume"), F.nullif(F.col("_market"), F.lit(0.0))).alias("share_of_market"),
    )


def market_share_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten USDT pairs with the largest quote volume and their shares of
    the top ten and of the whole USDT market."""
    return market_share(current_candles(candle_loads(spark, data_dir)))


MARKET_SHARE_TOP10_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
per as (select symbol, coalesce(sum(quote_asset_volume), 0.0) as quote_volume
        from cur where symbol like '%USDT' group by symbol),
ranked as (select symbol, quote_volume,
                  row_number() over (order by quote_volume desc, symbol asc) as rank,
                  sum(quote_volume) over () as market
           from per)
select cast(rank as integer) as rank, symbol, quote_volume,
       quote_volume / nullif(sum(quote_volume) over (), 0) as share_of_top10,
       quote_volume / nullif(market, 0) as share_of_market
from ranked where rank <= 10
"""


def volume_vs_price(current: DataFrame) -> DataFrame:
    """Per symbol and calendar month: total volume, average close, days."""
    return (current.withColumn("month", F.trunc("event_date", "month"))
            .groupBy("symbol", "month")
            .agg(F.sum("volume").alias("total_volume"),
                 F.avg("close").alias("avg_close"),
                 F.count(F.lit(1)).alias("days")))


def volume_vs_price_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traded volume against average close per symbol and month."""
    return volume_vs_price(current_candles(candle_loads(spark, data_dir)))


VOLUME_VS_PRICE_BY_MONTH_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL})
select symbol, cast(date_trunc('month', event_date) as date) as month,
       sum(volume) as total_volume, avg(close) as avg_close, count(*) as days
from cur group by all
"""


def trades_per_day(current: DataFrame) -> DataFrame:
    return (current.groupBy("event_date")
            .agg(F.coalesce(F.sum("number_of_trades"), F.lit(0)).cast("bigint").alias("total_trades"),
                 F.countDistinct("symbol").alias("symbols")))


def daily_trade_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trades per day across all symbols."""
    return trades_per_day(current_candles(candle_loads(spark, data_dir)))


DAILY_TRADE_COUNT_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL})
select event_date, cast(coalesce(sum(number_of_trades), 0) as bigint) as total_trades,
       count(distinct symbol) as symbols
from cur group by event_date
"""


def top_by_volume(current: DataFrame, n: int = 10) -> DataFrame:
    """The n symbols with the largest total base-asset volume."""
    per_symbol = (current.groupBy("symbol")
                  .agg(F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total_volume")))
    w = Window.orderBy(F.col("total_volume").desc(), F.col("symbol").asc())
    return (per_symbol.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select("rank", "symbol", "total_volume"))


def top_tokens_by_volume(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Symbols ranked by total unit volume over the current candles."""
    return top_by_volume(current_candles(candle_loads(spark, data_dir)), n)


TOP_TOKENS_BY_VOLUME_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
per as (select symbol, coalesce(sum(volume), 0.0) as total_volume from cur group by symbol),
ranked as (select cast(row_number() over (order by total_volume desc, symbol asc) as integer) as rank,
                  symbol, total_volume from per)
select * from ranked where rank <= 10
"""


def slice_candles(current: DataFrame, years: Iterable[int] | None = None,
                  months: Iterable[int] | None = None, symbols: Iterable[str] | None = None,
                  date_from=None, date_to=None) -> DataFrame:
    """Dashboard slicers: every optional filter is a predicate on the scan
    columns, so it reaches the Parquet reader."""
    cond = F.lit(True)
    if years is not None:
        cond = cond & F.year("event_date").isin(list(years))
        # The same slice as date ranges, which the Parquet reader can use to
        # skip row groups; year() and month() themselves cannot be pushed.
        spans = []
        for y in sorted(set(years)):
            for m in (sorted(set(months)) if months is not None else [None]):
                lo = dt.date(y, m or 1, 1)
                hi = dt.date(y + (m or 12) // 12, (m or 12) % 12 + 1, 1) - dt.timedelta(days=1)
                spans.append(F.col("event_date").between(F.lit(lo), F.lit(hi)))
        if spans:
            cond = cond & reduce(lambda a, b: a | b, spans)
    if months is not None:
        cond = cond & F.month("event_date").isin(list(months))
    if symbols is not None:
        cond = cond & F.col("symbol").isin(list(symbols))
    if date_from is not None:
        cond = cond & (F.col("event_date") >= F.lit(date_from).cast("date"))
    if date_to is not None:
        cond = cond & (F.col("event_date") <= F.lit(date_to).cast("date"))
    return current.where(cond)


def dashboard_slice(spark: SparkSession, data_dir: str, years=(2024,), months=(1, 2, 3),
                    symbols=None, date_from=None, date_to=None) -> DataFrame:
    """Current candles restricted by year, month, symbols and date range.

    The slice is applied to the lake before deduplication: every filter is on
    the grain columns, so it keeps whole (symbol, day) groups and prunes the
    scan instead of the result.
    """
    lake = slice_candles(candle_loads(spark, data_dir), years, months, symbols, date_from, date_to)
    return current_candles(lake)


DASHBOARD_SLICE_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL})
select * from cur where year(event_date) = 2024 and month(event_date) in (1, 2, 3)
"""
