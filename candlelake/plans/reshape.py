"""Reshaping and summarising jobs over the lake and the landed tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators import reshape
from candlelake.operators.dedup import current_candles, first_row_per_key
from candlelake.plans.dashboards import CURRENT_CANDLES_SQL
from candlelake.plans.landing import DECODED_RESPONSES_SQL
from candlelake.sources import klines
from candlelake.sources.tables import candle_loads, kline_responses, read_tables_like, ticker_snapshots, trading_pairs

QUOTE_ASSETS = ["USDT", "BTC", "ETH", "BNB", "FDUSD", "USDC", "TRY", "EUR"]
UNLISTED = "unlisted"


def select_columns_except(spark: SparkSession, data_dir: str,
                          except_=("TAKER_BUY_BASE", "taker_buy_quote"), prefix: str = "c_",
                          suffix: str = "") -> DataFrame:
    """All lake columns but some, matched ignoring case, renamed with a prefix and suffix."""
    return reshape.star(candle_loads(spark, data_dir), except_, prefix, suffix)


SELECT_COLUMNS_EXCEPT_SQL = """
select load_id as c_load_id, symbol as c_symbol, event_date as c_event_date, open as c_open, high as c_high,
       low as c_low, close as c_close, volume as c_volume, quote_asset_volume as c_quote_asset_volume,
       number_of_trades as c_number_of_trades
from candle_loads
"""


def empty_strings_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ticker rows with empty strings turned into NULL."""
    return reshape.empty_to_null(ticker_snapshots(spark, data_dir))


EMPTY_STRINGS_TO_NULL_SQL = """
select load_id, fetched_at, nullif(symbol, '') as symbol, nullif(last_price, '') as last_price,
       nullif(price_change_percent, '') as price_change_percent, nullif(volume, '') as volume,
       nullif(quote_volume, '') as quote_volume, open_time, close_time, trade_count
from ticker_snapshots
"""


def normalise_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ticker rows staged under normalised column names."""
    return reshape.normalise_names(ticker_snapshots(spark, data_dir))


NORMALISE_COLUMN_NAMES_SQL = "select * from ticker_snapshots"


def pivot_candles_by_quote_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake rows per year and quote asset, one column per asset, absent ones zero.

    The pair listing is a small lookup; the adaptive planner broadcasts it
    after measuring it, and otherwise shuffles both sides."""
    pairs = trading_pairs(spark, data_dir).select("symbol", F.col("quote_asset").alias("_quote"),
                                                  F.lit(True).alias("_listed"))
    rows = candle_loads(spark, data_dir).select("symbol", F.year("event_date").alias("year"))
    # Unlisted symbols get a mark of their own, so that one aggregate counts them too.
    quote = F.when(F.col("_listed").isNull(), UNLISTED).otherwise(F.col("_quote"))
    names = {q: f"n_{q.lower()}" for q in QUOTE_ASSETS} | {UNLISTED: "n_unlisted"}
    out = reshape.pivot(rows.join(pairs, "symbol", "left"), ["year"], quote, list(names), agg="sum", alias=names)
    return out.select("year", *[F.col(c).cast("bigint") for c in names.values()])


PIVOT_CANDLES_BY_QUOTE_ASSET_SQL = f"""
select cast(year(c.event_date) as integer) as year,
  {', '.join(f"cast(sum(case when p.quote_asset = '{q}' then 1 else 0 end) as bigint) as n_{q.lower()}" for q in QUOTE_ASSETS)},
  cast(sum(case when p.symbol is null then 1 else 0 end) as bigint) as n_unlisted
from candle_loads c left join trading_pairs p on c.symbol = p.symbol
group by 1
"""


def unpivot_candle_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake candles from wide to long, one row per candle and measure, as text."""
    return reshape.unpivot_text(candle_loads(spark, data_dir), ["load_id", "symbol", "event_date"])


_MEASURES = ["open", "high", "low", "close", "volume", "quote_asset_volume", "number_of_trades",
             "taker_buy_base", "taker_buy_quote"]
UNPIVOT_CANDLE_MEASURES_SQL = "\nunion all\n".join(
    f"select load_id, symbol, event_date, '{m}' as field_name, "
    + (f"cast({m} as varchar)" if m == "number_of_trades"
       else f"cast(cast(cast({m} as varchar) as decimal(38,10)) as varchar)")
    + " as value from candle_loads" for m in _MEASURES)


def symbol_totals_by_table(spark: SparkSession, folder: str, pattern: str, exclude: str = "") -> DataFrame:
    """Rows and quote volume of each symbol in every table of a folder whose name is LIKE
    ``pattern``, for lakes kept as one table per period."""
    return read_tables_like(spark, folder, pattern, exclude).groupBy("table_name", "symbol").agg(
        F.count("*").alias("n_rows"), F.sum("quote_asset_volume").alias("quote_volume"))


def symbol_value_frequencies(spark: SparkSession, data_dir: str, max_records: int | None = None) -> DataFrame:
    """Distinct lake symbols, most frequent first."""
    return reshape.value_frequencies(candle_loads(spark, data_dir), "symbol", max_records)


SYMBOL_VALUE_FREQUENCIES_SQL = """
select cast(row_number() over (order by count(*) desc, symbol asc nulls last) as integer) as rank,
       symbol, count(*) as n_rows
from candle_loads group by symbol
"""


def union_candle_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake rows and candles parsed from landed responses, unioned by column
    name over their superset and tagged with their source."""
    parsed = klines.explode_candles(klines.decode(kline_responses(spark, data_dir)))
    kline_candles = parsed.select("response_id", "load_id", "symbol",
                                  klines.epoch_ms_to_timestamp(F.col("open_time_ms")).alias("open_time"),
                                  "open", "high", "low", "close", "volume")
    return reshape.union_by_name({"candle_loads": candle_loads(spark, data_dir), "kline_candles": kline_candles})


UNION_CANDLE_SOURCES_SQL = f"""
select 'candle_loads' as _source, *, null::bigint as response_id, null::timestamp as open_time from candle_loads
union all
select 'kline_candles', load_id, symbol, null::date, cast(c[2] as double), cast(c[3] as double),
       cast(c[4] as double), cast(c[5] as double), cast(c[6] as double), null::double, null::bigint,
       null::double, null::double, response_id, epoch_ms(cast(cast(c[1] as double) as bigint))
from (select response_id, load_id, symbol, unnest(arr) as c from ({DECODED_RESPONSES_SQL}) where reason is null)
"""


def latest_ticker_row_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent landed ticker row of each symbol."""
    order = [F.col("fetched_at").desc_nulls_last(), F.col("load_id").desc_nulls_last(),
             F.col("trade_count").desc_nulls_last(), F.col("quote_volume").desc_nulls_last()]
    return first_row_per_key(ticker_snapshots(spark, data_dir), ["symbol"], order)


LATEST_TICKER_ROW_PER_SYMBOL_SQL = """
select * exclude (rn) from (
  select *, row_number() over (partition by symbol order by fetched_at desc nulls last, load_id desc nulls last,
                               trade_count desc nulls last, quote_volume desc nulls last) as rn
  from ticker_snapshots)
where rn = 1
"""


def grouped_filtered_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote volume on up days (close above open) per symbol and year."""
    rows = candle_loads(spark, data_dir).where(F.col("close") > F.col("open"))
    return (rows.groupBy("symbol", F.year("event_date").alias("year"))
            .agg(F.sum("quote_asset_volume").alias("value"), F.count(F.lit(1)).alias("n_rows")))


GROUPED_FILTERED_AGGREGATE_SQL = """
select symbol, cast(year(event_date) as integer) as year, sum(quote_asset_volume) as value, count(*) as n_rows
from candle_loads where close > open group by 1, 2
"""


def close_quantiles_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated median and 90th percentile of daily close per symbol."""
    cur = current_candles(candle_loads(spark, data_dir))
    q = F.percentile(F.col("close"), F.array(F.lit(0.5), F.lit(0.9)))
    out = cur.groupBy("symbol").agg(F.count("close").alias("n"), q.alias("_q"))
    return out.select("symbol", "n", F.col("_q")[0].alias("median_close"), F.col("_q")[1].alias("p90_close"))


CLOSE_QUANTILES_PER_SYMBOL_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL})
select symbol, count(close) as n, quantile_cont(close, 0.5) as median_close, quantile_cont(close, 0.9) as p90_close
from cur group by symbol
"""


def approx_close_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of daily close per symbol: a
    mergeable sketch per group instead of all of its values."""
    cur = current_candles(candle_loads(spark, data_dir))
    q = F.percentile_approx(F.col("close"), [0.5, 0.9], accuracy)
    out = cur.groupBy("symbol").agg(F.count("close").alias("n"), q.alias("_q"))
    return out.select("symbol", "n", F.col("_q")[0].alias("approx_median"), F.col("_q")[1].alias("approx_p90"))


def approx_distinct_symbols_per_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct symbols appended per calendar month (HyperLogLog++)."""
    lake = candle_loads(spark, data_dir)
    return (lake.groupBy(F.trunc("event_date", "month").alias("month"))
            .agg(F.approx_count_distinct("symbol", rsd).alias("approx_symbols"),
                 F.count(F.lit(1)).alias("rows")))
