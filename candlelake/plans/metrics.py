"""Per-candle metrics over the current candles: keys, null-safe splits,
ratios, move histograms, unit totals and log returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.functions.arith import convert_units, safe_add, safe_divide, safe_subtract, width_bucket
from candlelake.functions.keys import surrogate_key
from candlelake.operators.dedup import current_candles
from candlelake.operators.ordered import exact_quantiles
from candlelake.plans.dashboards import CURRENT_CANDLES_SQL
from candlelake.sources.tables import candle_loads


def fact_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable hashed key of (symbol, day) for each candle of the fact."""
    keys = candle_loads(spark, data_dir).select("symbol", "event_date").distinct()
    return keys.select("symbol", "event_date",
                       surrogate_key([F.col("symbol"), F.col("event_date")]).alias("candle_key"))


FACT_SURROGATE_KEYS_SQL = """
select symbol, event_date,
       md5(coalesce(cast(symbol as varchar), '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(cast(event_date as varchar), '_dbt_utils_surrogate_key_null_')) as candle_key
from (select distinct symbol, event_date from candle_loads)
"""


def null_safe_volume_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maker and taker parts of each candle's volume, a missing part counting zero."""
    cur = current_candles(candle_loads(spark, data_dir))
    c = F.col
    return cur.select("symbol", "event_date",
                      safe_subtract([c("volume"), c("taker_buy_base")]).alias("maker_base"),
                      safe_subtract([c("quote_asset_volume"), c("taker_buy_quote")]).alias("maker_quote"),
                      safe_add([c("taker_buy_base"), c("taker_buy_quote")]).alias("total_taker"))


NULL_SAFE_VOLUME_SPLIT_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL})
select symbol, event_date, coalesce(volume, 0) - coalesce(taker_buy_base, 0) as maker_base,
       coalesce(quote_asset_volume, 0) - coalesce(taker_buy_quote, 0) as maker_quote,
       coalesce(taker_buy_base, 0) + coalesce(taker_buy_quote, 0) as total_taker
from cur
"""


def candle_ratio_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taker-buy share of volume and average trade size in the quote asset."""
    cur = current_candles(candle_loads(spark, data_dir))
    return cur.select("symbol", "event_date",
                      safe_divide(F.col("taker_buy_base"), F.col("volume")).alias("taker_buy_ratio"),
                      safe_divide(F.col("quote_asset_volume"), F.col("number_of_trades")).cast("double")
                      .alias("avg_trade_quote"))


CANDLE_RATIO_METRICS_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL})
select symbol, event_date, taker_buy_base / nullif(volume, 0) as taker_buy_ratio,
       quote_asset_volume / nullif(number_of_trades, 0) as avg_trade_quote
from cur
"""


def daily_return_histogram(spark: SparkSession, data_dir: str, min_value: float = -20.0,
                           max_value: float = 20.0, num_buckets: int = 8) -> DataFrame:
    """Counts of daily percentage moves (close against open) in equal-width buckets."""
    cur = current_candles(candle_loads(spark, data_dir))
    x = safe_divide(F.col("close") - F.col("open"), F.col("open")) * 100
    moves = cur.select(x.alias("x")).where(F.col("x").isNotNull())
    return (moves.groupBy(width_bucket(F.col("x"), min_value, max_value, num_buckets).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("candles")))


DAILY_RETURN_HISTOGRAM_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
x as (select (close - open) / open * 100 as x from cur where open <> 0 and close is not null)
select cast(case when x < -20 then 0 when x >= 20 then 9 else floor((x + 20) / 40 * 8) + 1 end as integer) as bucket,
       count(*) as candles
from x where x is not null group by 1
"""


def quote_volume_in_millions(spark: SparkSession, data_dir: str, factor: float = 0.000001,
                             scale: int = 2) -> DataFrame:
    """Quote volume in millions, rounded per candle, totalled per symbol and year."""
    cur = current_candles(candle_loads(spark, data_dir))
    per_candle = convert_units(F.col("quote_asset_volume"), factor, scale)
    return (cur.groupBy("symbol", F.year("event_date").alias("year"))
            .agg(F.sum(per_candle).cast("decimal(38,2)").alias("quote_volume_m")))


QUOTE_VOLUME_IN_MILLIONS_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL})
select symbol, cast(year(event_date) as integer) as year,
       cast(sum(round(cast(quote_asset_volume as decimal(38,10)) * 0.000001, 2)) as decimal(38,2)) as quote_volume_m
from cur group by 1, 2
"""


def log_returns(current: DataFrame, n: int = 1) -> DataFrame:
    """ln(close) minus ln(close) n candles earlier per symbol; NULL for the
    first n candles and for a NULL, zero or negative close."""
    w = Window.partitionBy("symbol").orderBy("event_date")
    lnc = F.when(F.col("close") > 0, F.ln("close"))
    return current.select("symbol", "event_date", (lnc - F.lag(lnc, n).over(w)).alias("log_return"))


def log_returns_per_symbol(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Logged close-to-close change of each symbol against n candles earlier."""
    return log_returns(current_candles(candle_loads(spark, data_dir)), n)


LOG_RETURNS_PER_SYMBOL_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL})
select symbol, event_date,
       case when close > 0 then ln(close) end
         - lag(case when close > 0 then ln(close) end, 1) over (partition by symbol order by event_date) as log_return
from cur
"""


def daily_returns(current: DataFrame) -> DataFrame:
    """Change of each symbol's close against the calendar day before. There is no return
    where either close is missing or the earlier one is not above 0."""
    by_day = Window.partitionBy("symbol").orderBy(F.unix_date("event_date")).rangeBetween(-1, -1)
    before = F.max("close").over(by_day)
    priced = current.withColumn("before", F.when(before > 0, before))
    return priced.select("symbol", "event_date", (F.col("close") / F.col("before") - 1).alias("daily_return")).where(
        "daily_return is not null")


RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def market_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market risk per year: exact quantiles of all pairs' daily returns together, and the
    mean of the worst twentieth. A year's returns are ranked in parts, never gathered."""
    returns = daily_returns(current_candles(candle_loads(spark, data_dir))).select(F.year("event_date").alias("year"), "daily_return")
    return exact_quantiles(returns, "daily_return", "year", RETURN_QUANTILES, lowest=("worst_mean", 20))


MARKET_RETURN_QUANTILES_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
r as (select cast(year(c.event_date) as integer) as year, c.close / p.close - 1 as r
      from cur c join cur p on p.symbol = c.symbol and p.event_date = c.event_date - 1
      where p.close > 0 and c.close is not null),
placed as (select *, row_number() over (partition by year order by r) as place, count(*) over (partition by year) as n from r)
select year, count(*) as n, {', '.join(f'quantile_cont(r, {q}) as {name}' for name, q in RETURN_QUANTILES.items())},
       avg(r) filter (where place <= ceil(n / 20.0)) as worst_mean
from placed group by year
"""
