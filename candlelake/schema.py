"""Declared schemas of the landed tables, the lake and the fact."""

from __future__ import annotations

from pyspark.sql import types as T

# The 9 measures of a daily candle, in lake order.
MEASURES = [
    "open", "high", "low", "close", "volume", "quote_asset_volume",
    "number_of_trades", "taker_buy_base", "taker_buy_quote",
]
# The 11 lake columns: the grain (symbol, event_date) and the measures.
LAKE_COLUMNS = ["symbol", "event_date", *MEASURES]
# Order of the tie-break when one (symbol, event_date) has several rows of the
# same load: the greatest candle by these values wins, NULL lowest.
TIE_BREAK = [
    "close", "high", "low", "open", "volume", "quote_asset_volume",
    "number_of_trades", "taker_buy_base", "taker_buy_quote",
]

LAKE = T.StructType([
    T.StructField("symbol", T.StringType(), False),
    T.StructField("event_date", T.DateType(), False),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("quote_asset_volume", T.DoubleType()),
    T.StructField("number_of_trades", T.LongType()),
    T.StructField("taker_buy_base", T.DoubleType()),
    T.StructField("taker_buy_quote", T.DoubleType()),
])

CANDLE_LOADS = T.StructType([T.StructField("load_id", T.LongType())] + list(LAKE.fields))

TRADING_PAIRS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("price_precision", T.IntegerType()),
    T.StructField("delisted_on", T.DateType()),
])

TRADING_PAIRS_HISTORY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("valid_from", T.DateType()),
])

HOST_LOCATIONS = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

LOAD_RUNS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("trigger", T.StringType()),
    T.StructField("symbols_requested", T.IntegerType()),
])

KLINE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TICKER_SNAPSHOTS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("last_price", T.StringType()),
    T.StructField("price_change_percent", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("quote_volume", T.StringType()),
    T.StructField("open_time", T.LongType()),
    T.StructField("close_time", T.LongType()),
    T.StructField("trade_count", T.LongType()),
])

TABLES = {
    "candle_loads": CANDLE_LOADS,
    "trading_pairs": TRADING_PAIRS,
    "trading_pairs_history": TRADING_PAIRS_HISTORY,
    "host_locations": HOST_LOCATIONS,
    "load_runs": LOAD_RUNS,
    "kline_responses": KLINE_RESPONSES,
    "ticker_snapshots": TICKER_SNAPSHOTS,
}

# The fact: the lake columns of the surviving candle and its row number.
FACT_COLUMNS = [*LAKE_COLUMNS, "row_num"]
