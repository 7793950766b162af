"""Data checks of the lake, the fact, the run log and the landed tickers.

Every job returns its violations (none means pass) or, for the reports, one
row per check. Reference SQL for DuckDB sits beside each job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.operators import checks, expectations
from candlelake.operators.dedup import current_candles
from candlelake.operators.reconcile import orphans
from candlelake.plans.dashboards import CURRENT_CANDLES_SQL
from candlelake.schema import CANDLE_LOADS, LAKE_COLUMNS
from candlelake.sources.tables import (candle_loads, kline_responses, load_runs, table_path, ticker_snapshots,
                                       trading_pairs)

ROW_KEY = ["load_id", "symbol", "event_date"]


def check_is_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake cells of volume, quote volume or trade count below zero; zero passes."""
    return checks.below_zero(candle_loads(spark, data_dir),
                             ["volume", "quote_asset_volume", "number_of_trades"], ROW_KEY)


CHECK_IS_POSITIVE_SQL = """
select load_id, symbol, event_date, 'volume' as column_name, volume as value from candle_loads where volume < 0
union all
select load_id, symbol, event_date, 'quote_asset_volume', quote_asset_volume from candle_loads where quote_asset_volume < 0
union all
select load_id, symbol, event_date, 'number_of_trades', cast(number_of_trades as double) from candle_loads where number_of_trades < 0
"""


def check_accepted_range(spark: SparkSession, data_dir: str, min_value: int = 1,
                         max_value: int = 1_000_000_000) -> DataFrame:
    """Lake rows whose trade count lies outside the inclusive bounds."""
    bad = checks.accepted_range(candle_loads(spark, data_dir), "number_of_trades", min_value, max_value)
    return bad.select(*ROW_KEY, "number_of_trades")


CHECK_ACCEPTED_RANGE_SQL = """
select load_id, symbol, event_date, number_of_trades from candle_loads
where not (number_of_trades >= 1 and number_of_trades <= 1000000000)
"""


def check_not_accepted_values(spark: SparkSession, data_dir: str,
                              values=("running", "unknown")) -> DataFrame:
    """Forbidden run statuses present in the run log, each once with its count."""
    return checks.not_accepted_values(load_runs(spark, data_dir), "status", values)


CHECK_NOT_ACCEPTED_VALUES_SQL = """
select status, count(*) as n_rows from load_runs where status in ('running', 'unknown') group by status
"""


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker rows whose quote volume text is empty after trimming."""
    return checks.empty_strings(ticker_snapshots(spark, data_dir), "quote_volume").select(
        "load_id", "symbol", "quote_volume")


CHECK_NOT_EMPTY_STRING_SQL = """
select load_id, symbol, quote_volume from ticker_snapshots where trim(quote_volume, ' ') = ''
"""

CANDLE_SHAPE = ("high >= low and high >= open and high >= close and low <= open and low <= close")


def check_expression_is_true(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake candles whose high is below the low or outside open and close."""
    return checks.expression_is_false(candle_loads(spark, data_dir), CANDLE_SHAPE)


CHECK_EXPRESSION_IS_TRUE_SQL = f"select * from candle_loads where not ({CANDLE_SHAPE})"


def check_grouped_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load and symbol since 2022: taker-buy volume must not exceed volume."""
    return checks.grouped_expression(
        candle_loads(spark, data_dir), ["load_id", "symbol"],
        {"sum_taker_buy_base": F.sum("taker_buy_base"), "sum_volume": F.sum("volume")},
        F.col("sum_taker_buy_base") <= F.col("sum_volume"),
        row_condition=F.col("event_date") >= F.lit(dt.date(2022, 1, 1)))


CHECK_GROUPED_EXPRESSION_SQL = """
select * from (select load_id, symbol, sum(taker_buy_base) as sum_taker_buy_base, sum(volume) as sum_volume
               from candle_loads where event_date >= date '2022-01-01' group by load_id, symbol)
where not (sum_taker_buy_base <= sum_volume)
"""


def check_expression_between(spark: SparkSession, data_dir: str, min_value: float = 0.4,
                             max_value: float = 0.6) -> DataFrame:
    """Symbols whose mean taker-buy share of volume lies outside the bounds."""
    lake = candle_loads(spark, data_dir)
    cond = (F.col("volume") > 0) & F.col("taker_buy_base").isNotNull()
    return checks.expression_between(lake, ["symbol"], F.avg(F.col("taker_buy_base") / F.col("volume")),
                                     min_value, max_value, row_condition=cond)


CHECK_EXPRESSION_BETWEEN_SQL = """
select * from (select symbol, avg(taker_buy_base / volume) as value from candle_loads
               where volume > 0 and taker_buy_base is not null group by symbol)
where value < 0.4 or value > 0.6
"""


def check_at_least_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols whose close column is entirely NULL. An empty table fails as a
    whole with one row of NULL symbol and zero rows."""
    lake = candle_loads(spark, data_dir)
    per_group = checks.at_least_one(lake, "close", ["symbol"])
    empty = (lake.agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") == 0)
             .select(F.lit(None).cast("string").alias("symbol"), "n_rows"))
    return per_group.unionByName(empty)


CHECK_AT_LEAST_ONE_SQL = """
select symbol, count(*) as n_rows from candle_loads group by symbol having count(close) = 0
union all
select null, 0 from (select count(*) as n from candle_loads) where n = 0
"""


def check_not_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols whose non-NULL closes are one single value."""
    return checks.not_constant(candle_loads(spark, data_dir), "close", ["symbol"])


CHECK_NOT_CONSTANT_SQL = """
select symbol, max(close) as close, count(*) as n_rows from candle_loads group by symbol
having count(distinct close) = 1
"""


def check_not_null_proportion(spark: SparkSession, data_dir: str, at_least: float = 0.999,
                              at_most: float = 1.0) -> DataFrame:
    """Symbols whose share of non-NULL closes lies outside the bounds."""
    return checks.not_null_proportion(candle_loads(spark, data_dir), "close", ["symbol"], at_least, at_most)


CHECK_NOT_NULL_PROPORTION_SQL = """
select * from (select symbol, count(close) / count(*) as proportion from candle_loads group by symbol)
where proportion < 0.999 or proportion > 1
"""


def check_recency_per_symbol(spark: SparkSession, data_dir: str, interval: int = 3) -> DataFrame:
    """Symbols whose latest candle is older than the as-of day minus the
    interval; the as-of day is the latest successful run date. The as-of
    value is a scalar subquery, evaluated once."""
    as_of = (load_runs(spark, data_dir).where(F.col("status") == "success")
             .agg(F.max("run_date")).scalar())
    return checks.stale_groups(candle_loads(spark, data_dir), "event_date", ["symbol"],
                               F.date_sub(as_of, interval))


CHECK_RECENCY_PER_SYMBOL_SQL = """
select symbol, max(event_date) as last_date from candle_loads group by symbol
having max(event_date) < (select max(run_date) from load_runs where status = 'success') - interval 3 day
"""


def check_sequential_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of a symbol's history that do not follow the previous day by one."""
    breaks = checks.sequence_breaks(candle_loads(spark, data_dir), "event_date", ["symbol"], 1, "day")
    return breaks.select("symbol", "event_date", F.col("previous_event_date").alias("previous_date"))


CHECK_SEQUENTIAL_DAYS_SQL = """
select symbol, event_date, previous_date from (
  select symbol, event_date, lag(event_date) over (partition by symbol order by event_date) as previous_date
  from (select distinct symbol, event_date from candle_loads))
where previous_date is not null and event_date <> previous_date + 1
"""


def check_row_counts_per_load(spark: SparkSession, data_dir: str, min_rows: int = 1,
                              max_rows: int = 50 * 731, per_pair: int = 731) -> DataFrame:
    """Each successful load's appended rows against bounds and its requested pairs."""
    runs = load_runs(spark, data_dir).where(F.col("status") == "success")
    counts = candle_loads(spark, data_dir).groupBy("load_id").agg(F.count(F.lit(1)).alias("n_rows"))
    out = runs.join(counts, "load_id", "left").select(
        "load_id", F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows"),
        (F.col("symbols_requested").cast("bigint") * per_pair).alias("expected_max"))
    return out.select("*", F.col("n_rows").between(min_rows, max_rows).alias("within_bounds"),
                      (F.col("n_rows") <= F.col("expected_max")).alias("within_factor"))


CHECK_ROW_COUNTS_PER_LOAD_SQL = """
with c as (select load_id, count(*) as n_rows from candle_loads group by load_id)
select r.load_id, coalesce(c.n_rows, 0) as n_rows, cast(r.symbols_requested as bigint) * 731 as expected_max,
       coalesce(c.n_rows, 0) between 1 and 36550 as within_bounds,
       coalesce(c.n_rows, 0) <= cast(r.symbols_requested as bigint) * 731 as within_factor
from load_runs r left join c on r.load_id = c.load_id where r.status = 'success'
"""


def check_consistent_casing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol spellings in the tickers and the lake that differ only by case."""
    values = (ticker_snapshots(spark, data_dir).select("symbol")
              .unionByName(candle_loads(spark, data_dir).select("symbol")).distinct())
    return checks.casing_variants(values, "symbol")


CHECK_CONSISTENT_CASING_SQL = """
select lower(symbol) as symbol_lower, count(distinct symbol) as variants
from (select symbol from ticker_snapshots union select symbol from candle_loads)
where symbol is not null group by 1 having count(distinct symbol) > 1
"""

QUOTE_ASSETS_ALLOWED = ["USDT", "BTC", "ETH", "BNB", "FDUSD", "USDC", "DAI"]


def check_quote_asset_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed quote assets outside the allowed set, and allowed ones never seen."""
    return checks.distinct_outside(trading_pairs(spark, data_dir), "quote_asset", QUOTE_ASSETS_ALLOWED)


CHECK_QUOTE_ASSET_SET_SQL = """
with seen as (select quote_asset as value, count(*) as n_rows from trading_pairs
              where quote_asset is not null group by 1),
allowed as (select distinct unnest(['USDT', 'BTC', 'ETH', 'BNB', 'FDUSD', 'USDC', 'DAI']) as value)
select coalesce(s.value, a.value) as value, s.value is not null as in_column, a.value is not null as in_set,
       case when s.value is not null and a.value is null then 'not_in_set'
            when s.value is null and a.value is not null then 'not_seen' end as issue,
       coalesce(s.n_rows, 0) as n_rows
from seen s full join allowed a on s.value = a.value
"""


def check_symbol_lengths(spark: SparkSession, data_dir: str, min_value: int = 6,
                         max_value: int = 12) -> DataFrame:
    """Distinct lake symbols whose length lies outside the inclusive bounds."""
    per = (candle_loads(spark, data_dir).where(F.col("symbol").isNotNull())
           .groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows")))
    return (per.withColumn("length", F.length("symbol"))
            .where(~F.col("length").between(min_value, max_value))
            .select("symbol", "length", "n_rows"))


CHECK_SYMBOL_LENGTHS_SQL = """
select symbol, cast(length(symbol) as integer) as length, count(*) as n_rows from candle_loads
where symbol is not null group by symbol having length(symbol) < 6 or length(symbol) > 12
"""


def check_symbol_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake symbols failing the pattern expectations: a regex that must
    match, a regex list that must not all match, a LIKE list of which one
    must match."""
    per = (candle_loads(spark, data_dir).where(F.col("symbol").isNotNull())
           .groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows")))
    s = F.col("symbol")
    fails = {
        "match_regex": ~s.rlike("^[A-Z0-9]+$"),
        "not_match_regex_list": s.rlike("DOWN") & s.rlike("UP"),
        "match_like_list": ~(s.like("%USDT") | s.like("%BTC") | s.like("%ETH")),
    }
    flagged = F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in fails.items()]), lambda x: x.isNotNull())
    return per.select("symbol", F.explode(flagged).alias("expectation"), "n_rows")


CHECK_SYMBOL_PATTERNS_SQL = """
with per as (select symbol, count(*) as n_rows from candle_loads where symbol is not null group by symbol)
select symbol, 'match_regex' as expectation, n_rows from per where not regexp_matches(symbol, '^[A-Z0-9]+$')
union all
select symbol, 'not_match_regex_list', n_rows from per
  where regexp_matches(symbol, 'DOWN') and regexp_matches(symbol, 'UP')
union all
select symbol, 'match_like_list', n_rows from per
  where not (symbol like '%USDT' or symbol like '%BTC' or symbol like '%ETH')
"""


def landed_response_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks of the landed klines requests before ingest: one row per check.

    One scan serves all. Rows are combined by URL first, which settles uniqueness, and the
    patterns are then matched once per distinct URL."""
    url, status, n = F.col("request_url"), F.col("http_status"), F.col("n")
    by_url = kline_responses(spark, data_dir).groupBy("request_url").agg(
        F.count("*").alias("n"), F.count_if(~status.isin(200, 400, 429)).alias("unknown_status"),
        F.count_if(status.isin(418, 429)).alias("refused"), F.count_if(F.col("body").like("{%")).alias("error_bodies"))
    parts = [url.rlike(p) for p in ("[?&]symbol=[A-Z0-9]+", "[?&]interval=1d", "[?&]limit=[0-9]+")]
    of_url = lambda broken: F.when(broken, n)
    failures = {
        "url_unique": of_url(url.isNotNull() & (n > 1)),
        "status_in_set": F.col("unknown_status"),
        "status_not_in_set": F.col("refused"),
        "url_not_regex": of_url(url.rlike(":[0-9]+/")),
        "url_regex_all": of_url(~(parts[0] & parts[1] & parts[2])),
        "url_like": of_url(~url.like("https://%/klines?%")),
        "body_not_like": F.col("error_bodies"),
        "url_not_like_list": of_url(url.like("%startTime=%") | url.like("%endTime=%")),
    }
    totals = by_url.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in failures.items()])
    return totals.unpivot([], list(failures), "check_name", "failures").withColumn("passes", F.col("failures") == 0)


LANDED_RESPONSE_CHECKS_SQL = """
with checked as (select *, count(*) over (partition by request_url) as n_same from kline_responses),
failed as (select
  count(*) filter (where request_url is not null and n_same > 1) as url_unique,
  count(*) filter (where http_status not in (200, 400, 429)) as status_in_set,
  count(*) filter (where http_status in (418, 429)) as status_not_in_set,
  count(*) filter (where regexp_matches(request_url, ':[0-9]+/')) as url_not_regex,
  count(*) filter (where not (regexp_matches(request_url, '[?&]symbol=[A-Z0-9]+') and regexp_matches(request_url, '[?&]interval=1d')
                              and regexp_matches(request_url, '[?&]limit=[0-9]+'))) as url_regex_all,
  count(*) filter (where request_url not like 'https://%/klines?%') as url_like,
  count(*) filter (where body like '{%') as body_not_like,
  count(*) filter (where request_url like '%startTime=%' or request_url like '%endTime=%') as url_not_like_list
  from checked)
select check_name, failures, failures = 0 as passes from (unpivot failed on columns(*) into name check_name value failures)
"""


def ticker_snapshot_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each run's ticker snapshot is complete, fresh, free of repeats and has a
    sound 24-hour window. Rows are combined by symbol first, so that distinct symbols are
    counted without expanding the rows."""
    opened, closed = F.col("open_time"), F.col("close_time")
    in_millis = opened.between(10**12, 10**13 - 1) & closed.between(10**12, 10**13 - 1)
    true = lambda c: F.coalesce(c, F.lit(False))
    by_symbol = ticker_snapshots(spark, data_dir).groupBy("load_id", "symbol").agg(
        F.count("*").alias("n"), F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"),
        F.bool_and(true(in_millis)).alias("in_millis"), F.bool_and(true(closed == opened + 86399999)).alias("full_window"))
    snapshots = by_symbol.groupBy("load_id").agg(
        F.sum("n").alias("n_rows"), F.count("symbol").alias("n_symbols"), F.min("first_fetch").alias("first_fetch"),
        F.max("last_fetch").alias("last_fetch"), F.bool_and("in_millis").alias("in_millis"),
        F.bool_and("full_window").alias("full_window"))
    listed = trading_pairs(spark, data_dir).agg(F.count("*")).scalar()
    verdicts = {
        "complete": F.col("n_symbols") == listed, "no_repeats": F.col("n_rows") == F.col("n_symbols"),
        "one_fetch": ~true(F.col("first_fetch") < F.col("last_fetch")),
        "fresh": true(F.col("last_fetch") >= F.col("started_at") - F.expr("interval 1 day")),
        "in_millis": F.col("in_millis"), "full_window": F.col("full_window")}
    usable = F.lit(True)
    for check in verdicts.values():
        usable = usable & check
    return (snapshots.join(load_runs(spark, data_dir).select("load_id", "started_at"), "load_id", "left")
            .select("load_id", "n_rows", "n_symbols", *[c.alias(name) for name, c in verdicts.items()], usable.alias("usable")))


TICKER_SNAPSHOT_CHECKS_SQL = """
with s as (select load_id, count(*) as n_rows, count(distinct symbol) as n_symbols, count(distinct fetched_at) < 2 as one_fetch,
                  max(fetched_at) as last_fetch,
                  bool_and(length(cast(open_time as varchar)) = 13 and length(cast(close_time as varchar)) = 13) as in_millis,
                  bool_and(close_time = open_time + 86399999) as full_window
           from ticker_snapshots group by load_id),
c as (select s.load_id, n_rows, n_symbols, n_symbols = (select count(*) from trading_pairs) as complete,
             n_rows = n_symbols as no_repeats, one_fetch, coalesce(last_fetch >= started_at - interval 1 day, false) as fresh,
             in_millis, full_window
      from s left join load_runs r on r.load_id = s.load_id)
select *, complete and no_repeats and one_fetch and fresh and in_millis and full_window as usable from c
"""


def check_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: distinct symbols appended against bounds, the ticker's count
    for the same run, and the share of distinct values."""
    per = (candle_loads(spark, data_dir).groupBy("load_id")
           .agg(F.countDistinct("symbol").alias("distinct_symbols"),
                F.count("symbol").alias("non_null_symbols")))
    tick = ticker_snapshots(spark, data_dir).groupBy("load_id").agg(
        F.countDistinct("symbol").alias("ticker_symbols"))
    out = per.join(tick, "load_id", "left").withColumn(
        "ticker_symbols", F.coalesce(F.col("ticker_symbols"), F.lit(0)))
    d = F.col("distinct_symbols")
    return out.select(
        "load_id", "distinct_symbols", "non_null_symbols",
        F.try_divide(d, F.nullif(F.col("non_null_symbols"), F.lit(0))).cast("double").alias("unique_share"),
        "ticker_symbols", (d == 50).alias("equals_50"), d.between(40, 60).alias("between_40_60"),
        (d > F.col("ticker_symbols")).alias("greater_than_ticker"))


CHECK_DISTINCT_COUNTS_SQL = """
with per as (select load_id, count(distinct symbol) as distinct_symbols, count(symbol) as non_null_symbols
             from candle_loads group by load_id),
t as (select load_id, count(distinct symbol) as ticker_symbols from ticker_snapshots group by load_id)
select p.load_id, distinct_symbols, non_null_symbols,
       distinct_symbols / nullif(non_null_symbols, 0) as unique_share,
       coalesce(ticker_symbols, 0) as ticker_symbols, distinct_symbols = 50 as equals_50,
       distinct_symbols between 40 and 60 as between_40_60,
       distinct_symbols > coalesce(ticker_symbols, 0) as greater_than_ticker
from per p left join t on p.load_id = t.load_id
"""


def column_statistics(current: DataFrame, value: str) -> DataFrame:
    """Mean, exact median and 95th percentile, sample deviation, min, max and
    sum per symbol. Exact percentiles hold a group's values in one task; the
    group is one symbol's current candles, bounded by its days of history."""
    v = F.col(value)
    return current.groupBy("symbol").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"),
        F.percentile(v, F.lit(0.5)).alias("median"), F.percentile(v, F.lit(0.95)).alias("p95"),
        F.stddev_samp(v).alias("stddev"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.sum(v).alias("sum"))


def check_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of daily quote volume per symbol for the statistical expectations."""
    return column_statistics(current_candles(candle_loads(spark, data_dir)), "quote_asset_volume")


CHECK_COLUMN_STATISTICS_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL})
select symbol, count(quote_asset_volume) as n, avg(quote_asset_volume) as mean,
       quantile_cont(quote_asset_volume, 0.5) as median, quantile_cont(quote_asset_volume, 0.95) as p95,
       stddev_samp(quote_asset_volume) as stddev, min(quote_asset_volume) as min,
       max(quote_asset_volume) as max, sum(quote_asset_volume) as sum
from cur group by symbol
"""


def check_most_common_symbols(spark: SparkSession, data_dir: str, top_n: int = 3) -> DataFrame:
    """The top n symbols by lake rows and whether each is a trading USDT pair."""
    per = (candle_loads(spark, data_dir).where(F.col("symbol").isNotNull())
           .groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows")))
    top = per.orderBy(F.col("n_rows").desc(), F.col("symbol").asc()).limit(top_n)
    allowed = (trading_pairs(spark, data_dir)
               .where((F.col("quote_asset") == "USDT") & (F.col("status") == "TRADING"))
               .select(F.col("symbol").alias("_allowed")).distinct())
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("n_rows").desc(), F.col("symbol").asc())).cast("int"))
    return (ranked.join(allowed, F.col("symbol") == F.col("_allowed"), "left")
            .select("rank", "symbol", "n_rows", F.col("_allowed").isNotNull().alias("in_set")))


CHECK_MOST_COMMON_SYMBOLS_SQL = """
with per as (select symbol, count(*) as n_rows from candle_loads where symbol is not null group by symbol),
r as (select cast(row_number() over (order by n_rows desc, symbol) as integer) as rank, symbol, n_rows from per)
select rank, symbol, n_rows,
       symbol in (select symbol from trading_pairs where quote_asset = 'USDT' and status = 'TRADING') as in_set
from r where rank <= 3
"""


def _quote_class(quote):
    return F.when(quote == "USDT", F.lit("USDT")).otherwise(F.lit("OTHER"))


def check_column_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lake row: high at least close, taker-buy at most volume, and the
    (symbol, quote class) pair listed. A comparison with a NULL side passes."""
    lake = candle_loads(spark, data_dir)
    listed = (trading_pairs(spark, data_dir)
              .select(F.col("symbol").alias("_ls"), _quote_class(F.col("quote_asset")).alias("_lq")).distinct())
    rows = lake.select(*ROW_KEY, "high", "close", "taker_buy_base", "volume",
                       F.when(F.col("symbol").endswith("USDT"), F.lit("USDT")).otherwise(F.lit("OTHER")).alias("_q"))
    rows = rows.join(listed, (F.col("symbol") == F.col("_ls")) & (F.col("_q") == F.col("_lq")), "left")
    fails = F.array(
        F.when(F.col("high") < F.col("close"), F.lit("high_ge_close")),
        F.when(F.col("taker_buy_base") > F.col("volume"), F.lit("taker_le_volume")),
        F.when(F.col("symbol").isNotNull() & F.col("_ls").isNull(), F.lit("pair_listed")))
    return rows.select(*ROW_KEY, F.explode(F.filter(fails, lambda x: x.isNotNull())).alias("expectation"))


CHECK_COLUMN_PAIRS_SQL = """
with l as (select *, case when symbol like '%USDT' then 'USDT' else 'OTHER' end as q from candle_loads),
tp as (select distinct symbol as ls, case when quote_asset = 'USDT' then 'USDT' else 'OTHER' end as lq
       from trading_pairs)
select load_id, symbol, event_date, 'high_ge_close' as expectation from l where high < close
union all
select load_id, symbol, event_date, 'taker_le_volume' from l where taker_buy_base > volume
union all
select load_id, symbol, event_date, 'pair_listed' from l
  where symbol is not null and not exists (select 1 from tp where tp.ls = l.symbol and tp.lq = l.q)
"""


def check_unique_within_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles where two of open, high, low and close coincide; rows with all
    four NULL are skipped and other NULLs ignored."""
    present = F.filter(F.array("open", "high", "low", "close"), lambda x: x.isNotNull())
    rows = candle_loads(spark, data_dir).select(
        *ROW_KEY, F.size(present).alias("_n"), F.size(F.array_distinct(present)).cast("int").alias("n_distinct"))
    return rows.where((F.col("_n") > 0) & (F.col("n_distinct") < F.col("_n"))).drop("_n")


CHECK_UNIQUE_WITHIN_RECORD_SQL = """
with r as (select load_id, symbol, event_date, list_filter([open, high, low, close], lambda x: x is not null) as v
           from candle_loads)
select load_id, symbol, event_date, cast(len(list_distinct(v)) as integer) as n_distinct from r
where len(v) > 0 and len(list_distinct(v)) < len(v)
"""


def check_multicolumn_sum(spark: SparkSession, data_dir: str, rel_tol: float = 1e-6) -> DataFrame:
    """Symbols whose taker and maker base volumes do not add up to the volume."""
    rows = candle_loads(spark, data_dir).where(F.col("volume").isNotNull() & F.col("taker_buy_base").isNotNull())
    per = rows.groupBy("symbol").agg(
        F.sum("volume").alias("sum_total"),
        (F.sum("taker_buy_base") + F.sum(F.col("volume") - F.col("taker_buy_base"))).alias("sum_parts"))
    per = per.withColumn("diff", F.col("sum_parts") - F.col("sum_total"))
    return per.where(F.abs("diff") > F.lit(rel_tol) * F.abs("sum_total"))


CHECK_MULTICOLUMN_SUM_SQL = """
select * from (
  select symbol, sum(volume) as sum_total, sum(taker_buy_base) + sum(volume - taker_buy_base) as sum_parts,
         sum(taker_buy_base) + sum(volume - taker_buy_base) - sum(volume) as diff
  from candle_loads where volume is not null and taker_buy_base is not null group by symbol)
where abs(diff) > 1e-6 * abs(sum_total)
"""


def volume_outliers_n_stdevs(spark: SparkSession, data_dir: str, sigma: float = 3.0) -> DataFrame:
    """Symbol-days whose quote volume is more than sigma sample deviations from the symbol's mean."""
    cur = current_candles(candle_loads(spark, data_dir))
    return checks.outside_n_stdevs(cur, "quote_asset_volume", ["symbol"], sigma, keep=["event_date"])


VOLUME_OUTLIERS_N_STDEVS_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
s as (select symbol, avg(quote_asset_volume) as mean, stddev_samp(quote_asset_volume) as stddev
      from cur group by symbol),
z as (select c.symbol, c.event_date, c.quote_asset_volume as value, s.mean, s.stddev,
             (c.quote_asset_volume - s.mean) / nullif(s.stddev, 0) as z
      from cur c join s on c.symbol = s.symbol)
select * from z where abs(z) > 3
"""


def moving_stdev_anomalies(spark: SparkSession, data_dir: str, lookback_periods: int = 1,
                           trend_periods: int = 7, test_periods: int = 14, sigma: float = 3.0) -> DataFrame:
    """Days whose logged change in quote volume departs from the trailing trend."""
    cur = current_candles(candle_loads(spark, data_dir))
    out = checks.moving_stdev_outliers(cur, "quote_asset_volume", "event_date", ["symbol"],
                                       lookback_periods, trend_periods, test_periods, sigma)
    return out.select("symbol", "event_date", "d", "m", "s", "z")


MOVING_STDEV_ANOMALIES_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
x as (select symbol, event_date, case when quote_asset_volume > 0 then ln(quote_asset_volume) end as x from cur),
d as (select *, x - lag(x, 1) over (partition by symbol order by event_date) as d from x),
m as (select *, avg(d) over w as m, stddev_samp(d) over w as s,
             row_number() over (partition by symbol order by event_date desc) as from_end
      from d window w as (partition by symbol order by event_date rows between 7 preceding and 1 preceding)),
z as (select *, (d - m) / nullif(s, 0) as z from m where from_end <= 14)
select symbol, event_date, d, m, s, z from z where abs(z) > 3
"""


def missing_days(dated: DataFrame, key: str, date_col: str) -> DataFrame:
    """Per key, the days from its first date up to (not including) its last
    that have no row. The spine is one key's span, exploded in-row, and the
    anti join is on (key, day), so a hot key spreads over many tasks."""
    days = dated.select(key, date_col).distinct()
    spans = days.groupBy(key).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    spine = (spans.where(F.col("_hi") > F.col("_lo"))
             .select(key, F.explode(F.sequence("_lo", F.date_sub("_hi", 1))).alias("missing_date")))
    present = days.select(key, F.col(date_col).alias("missing_date"))
    return spine.join(present, [key, "missing_date"], "left_anti")


def missing_candle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days within each symbol's span that have no candle at all."""
    return missing_days(candle_loads(spark, data_dir), "symbol", "event_date")


MISSING_CANDLE_DAYS_SQL = """
with spans as (select symbol, min(event_date) as lo, max(event_date) as hi from candle_loads group by symbol),
spine as (select symbol, cast(unnest(generate_series(lo, hi - 1, interval 1 day)) as date) as missing_date
          from spans where hi > lo)
select s.symbol, s.missing_date from spine s
where not exists (select 1 from candle_loads c where c.symbol = s.symbol and c.event_date = s.missing_date)
"""


def check_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that finished with no end time, or are running with one."""
    runs = load_runs(spark, data_dir)
    fails = F.array(
        F.when(F.col("status").isin("success", "failed") & F.col("finished_at").isNull(), F.lit("not_null")),
        F.when((F.col("status") == "running") & F.col("finished_at").isNotNull(), F.lit("null")))
    return runs.select("load_id", "status", F.explode(F.filter(fails, lambda x: x.isNotNull())).alias("expectation"))


CHECK_NULL_COLUMNS_SQL = """
select load_id, status, 'not_null' as expectation from load_runs
  where status in ('success', 'failed') and finished_at is null
union all
select load_id, status, 'null' from load_runs where status = 'running' and finished_at is not null
"""


def duplicate_candle_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(symbol, event_date) keys with more than one lake row, with the number
    of loads and of distinct versions among them. Each key has few of either, so
    they are collected as sets: counting them as distinct would multiply the rows."""
    measures = [c for c in LAKE_COLUMNS if c not in ("symbol", "event_date")]
    return (candle_loads(spark, data_dir).groupBy("symbol", "event_date")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.size(F.collect_set("load_id")).cast("long").alias("n_loads"),
                 F.size(F.collect_set(F.struct(*measures))).cast("long").alias("n_versions"))
            .where(F.col("n_rows") > 1))


DUPLICATE_CANDLE_KEYS_SQL = """
select symbol, event_date, count(*) as n_rows, count(distinct load_id) as n_loads,
       count(distinct (open, high, low, close, volume, quote_asset_volume, number_of_trades,
                       taker_buy_base, taker_buy_quote)) as n_versions
from candle_loads group by symbol, event_date having count(*) > 1
"""


def ticker_compound_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """(load_id, symbol) keys of ticker rows occurring more than once."""
    return checks.duplicate_keys(ticker_snapshots(spark, data_dir), ["load_id", "symbol"], ignore_all_null=True)


TICKER_COMPOUND_KEY_UNIQUE_SQL = """
select load_id, symbol, count(*) as n_rows from ticker_snapshots
where load_id is not null or symbol is not null group by load_id, symbol having count(*) > 1
"""


def required_columns_report(models: dict[str, DataFrame], columns=LAKE_COLUMNS) -> DataFrame:
    """NULL counts of the required columns of each model, one fused scan per
    model: (model, column_name, failures, status)."""
    out = None
    for name, df in models.items():
        part = checks.null_counts(df, columns).select(F.lit(name).alias("model"), "column_name", "failures")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def enforce_required_columns(models: dict[str, DataFrame], failures_dir: str | None = None,
                             columns=LAKE_COLUMNS) -> DataFrame:
    """Run the not-null checks of each model, keep the NULL rows of every
    failing (model, column) under ``failures_dir/<model>/<column>``, and stop
    the run when any check fails. Returns the report when all pass. The
    report has one row per (model, column), so reading it back is small."""
    report = required_columns_report(models, columns)
    failing = [(r.model, r.column_name) for r in report.where(F.col("status") == "fail").collect()]
    if failures_dir:
        checks.keep_failures({f"{m}/{c}": models[m].where(F.col(c).isNull()) for m, c in failing}, failures_dir)
    if failing:
        raise RuntimeError("not-null checks failed: " + ", ".join(f"{m}.{c}" for m, c in failing))
    return report


def validate_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 not-null checks of the staging table and the fact."""
    lake = candle_loads(spark, data_dir)
    return required_columns_report({"staging": lake, "fact": current_candles(lake)})


VALIDATE_REQUIRED_COLUMNS_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
m as (select 'staging' as model, * exclude (load_id) from candle_loads union all select 'fact', * from cur),
u as (unpivot (select model, {', '.join(f'count_if({c} is null) as {c}' for c in LAKE_COLUMNS)}
               from m group by model)
      on {', '.join(LAKE_COLUMNS)} into name column_name value failures)
select model, column_name, failures, case when failures = 0 then 'pass' else 'fail' end as status from u
"""

# Severity of each not-null check of the lake: the grain and the load id are errors.
ERROR_COLUMNS = ("load_id", "symbol", "event_date")


def validation_checks(lake: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Report of the lake and fact checks and their severities. The lake's
    13 counts run in one fused scan; the fact's uniqueness is one aggregate."""
    counts = {f"not_null_{c}": F.col(c).isNull() for c in CANDLE_LOADS.fieldNames()}
    counts["high_at_least_low"] = F.col("high") < F.col("low")
    severity = {f"not_null_{c}": ("error" if c in ERROR_COLUMNS else "warn") for c in CANDLE_LOADS.fieldNames()}
    severity["high_at_least_low"] = "warn"
    severity["unique_symbol_event_date"] = "error"
    lake_part = checks.fused_counts(lake, counts)
    fact = current_candles(lake)
    dup = (checks.duplicate_keys(fact, ["symbol", "event_date"])
           .agg(F.count(F.lit(1)).alias("failures"))
           .select(F.lit("unique_symbol_event_date").alias("check_name"), "failures"))
    return lake_part.unionByName(dup), severity


def validation_violations(lake: DataFrame) -> dict[str, DataFrame]:
    """The violating rows behind each check of ``validation_checks``."""
    rows = {f"not_null_{c}": lake.where(F.col(c).isNull()) for c in CANDLE_LOADS.fieldNames()}
    rows["high_at_least_low"] = lake.where(F.col("high") < F.col("low"))
    rows["unique_symbol_event_date"] = checks.duplicate_keys(current_candles(lake), ["symbol", "event_date"])
    return rows


def build_validation_report(lake: DataFrame, warn_if: str = ">0", error_if: str = ">0",
                            failures_dir: str | None = None) -> DataFrame:
    """The report of the lake and fact checks: failures, severity and status
    (``warn_if`` and ``error_if`` are thresholds on the failure count). With
    ``failures_dir`` the violating rows of every failing check are kept
    there. The report has one row per check, so reading it back to pick the
    failing checks moves a handful of rows."""
    report, severity = validation_checks(lake)
    sev = F.create_map(*[x for k, v in severity.items() for x in (F.lit(k), F.lit(v))])
    out = report.select("check_name", sev[F.col("check_name")].alias("severity"), "failures")
    out = out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass"))
                         .otherwise(checks.check_status(F.col("failures"), F.col("severity"), warn_if, error_if)))
    if failures_dir:
        failing = [r.check_name for r in out.where(F.col("failures") > 0).select("check_name").collect()]
        rows = validation_violations(lake)
        checks.keep_failures({name: rows[name] for name in failing}, failures_dir)
    return out


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data check of the lake and fact: failures and status."""
    report = build_validation_report(candle_loads(spark, data_dir))
    # With the default thresholds a failing check takes its severity as status.
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


def assert_publishable(report: DataFrame) -> None:
    """Stop publication when any check has status ``error``."""
    bad = report.where(F.col("status") == "error").select("check_name").collect()
    if bad:
        raise RuntimeError("checks failed: " + ", ".join(r.check_name for r in bad))


def orphan_candle_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake rows since 2022 whose symbol is not a trading or delisted pair."""
    out = orphans(candle_loads(spark, data_dir), trading_pairs(spark, data_dir), "symbol", "symbol",
                  from_condition=F.col("event_date") >= F.lit(dt.date(2022, 1, 1)),
                  to_condition=F.col("status").isin("TRADING", "BREAK"))
    return out.select(*ROW_KEY)


ORPHAN_CANDLE_SYMBOLS_SQL = """
select load_id, symbol, event_date from candle_loads c
where event_date >= date '2022-01-01' and symbol is not null
  and not exists (select 1 from trading_pairs p where p.status in ('TRADING', 'BREAK') and p.symbol = c.symbol)
"""


def candles_from_unsuccessful_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake rows appended under a load id with no successful run record."""
    out = orphans(candle_loads(spark, data_dir), load_runs(spark, data_dir), "load_id", "load_id",
                  to_condition=F.col("status") == "success")
    return out.select(*ROW_KEY)


CANDLES_FROM_UNSUCCESSFUL_RUNS_SQL = """
select load_id, symbol, event_date from candle_loads c
where load_id is not null
  and not exists (select 1 from load_runs r where r.status = 'success' and r.load_id = c.load_id)
"""


VALIDATION_REPORT_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
c as (select {', '.join(f'count_if({c} is null) as not_null_{c}' for c in CANDLE_LOADS.fieldNames())},
             count_if(high < low) as high_at_least_low from candle_loads),
u as (unpivot c on {', '.join(f'not_null_{c}' for c in CANDLE_LOADS.fieldNames())}, high_at_least_low
      into name check_name value failures),
a as (select check_name, failures from u
      union all
      select 'unique_symbol_event_date', count(*) from (
        select symbol, event_date from cur group by 1, 2 having count(*) > 1)),
s as (select *, case when check_name in ('not_null_load_id', 'not_null_symbol', 'not_null_event_date',
                                         'unique_symbol_event_date') then 'error' else 'warn' end as severity from a)
select check_name, severity, failures, case when failures = 0 then 'pass' else severity end as status from s
"""


# The lake's column contract, in order: names and Spark type names.
LAKE_CONTRACT = [
    ("load_id", "bigint"), ("symbol", "string"), ("event_date", "date"), ("open", "double"),
    ("high", "double"), ("low", "double"), ("close", "double"), ("volume", "double"),
    ("quote_asset_volume", "double"), ("number_of_trades", "bigint"), ("taker_buy_base", "double"),
    ("taker_buy_quote", "double"),
]


def contract_checked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake's landed schema against its column contract (names upper-cased)."""
    landed = spark.read.parquet(table_path(data_dir, "candle_loads"))
    return checks.column_contract(landed, LAKE_CONTRACT)


def held_to_contract(df: DataFrame, contract=LAKE_CONTRACT) -> DataFrame:
    """The same table, once its columns are seen to meet the contract; otherwise this raises."""
    checks.assert_contract(checks.column_contract(df, contract))
    return df


def checked_write(df: DataFrame, path: str, contract=LAKE_CONTRACT, mode: str = "append") -> None:
    """Write a table only when its columns meet the contract."""
    held_to_contract(df, contract).write.mode(mode).parquet(path)


CONTRACT_CHECKED_LOAD_SQL = """
with expected as (select * from (values
  ('LOAD_ID', 1, 'bigint'), ('SYMBOL', 2, 'string'), ('EVENT_DATE', 3, 'date'), ('OPEN', 4, 'double'),
  ('HIGH', 5, 'double'), ('LOW', 6, 'double'), ('CLOSE', 7, 'double'), ('VOLUME', 8, 'double'),
  ('QUOTE_ASSET_VOLUME', 9, 'double'), ('NUMBER_OF_TRADES', 10, 'bigint'), ('TAKER_BUY_BASE', 11, 'double'),
  ('TAKER_BUY_QUOTE', 12, 'double')) t(column_name, expected_position, expected_type)),
actual as (select upper(column_name) as name, cast(ordinal_position as integer) as actual_position,
                  case data_type when 'BIGINT' then 'bigint' when 'VARCHAR' then 'string' when 'DATE' then 'date'
                                 when 'DOUBLE' then 'double' when 'INTEGER' then 'int' else lower(data_type) end
                    as actual_type
           from information_schema.columns where table_name = 'candle_loads')
select coalesce(e.column_name, a.name) as column_name, cast(e.expected_position as integer) as expected_position,
       a.actual_position, e.expected_type, a.actual_type,
       case when a.name is null then 'missing' when e.column_name is null then 'unexpected'
            when e.expected_type <> a.actual_type then 'type_mismatch'
            when e.expected_position <> a.actual_position then 'position_mismatch' else 'ok' end as status
from expected e full join actual a on e.column_name = a.name
"""


def delisted_volume_rising(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a pair's volume rose again after its delisting, where it should only
    fall. Days without a volume are passed over."""
    gone = trading_pairs(spark, data_dir).where(F.col("delisted_on").isNotNull()).select("symbol", "delisted_on")
    after = (current_candles(candle_loads(spark, data_dir)).join(gone, "symbol")
             .where((F.col("event_date") >= F.col("delisted_on")) & F.col("volume").isNotNull()))
    return expectations.values_increasing(after, "volume", "event_date", strictly=False, group_by=["symbol"], decreasing=True) \
        .select("symbol", "event_date", "previous_volume", "volume")


DELISTED_VOLUME_RISING_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
c as (select c.symbol, event_date, lag(volume) over (partition by c.symbol order by event_date) as previous_volume, volume
      from cur c join trading_pairs p on p.symbol = c.symbol where event_date >= delisted_on and volume is not null)
select * from c where volume > previous_volume
"""
