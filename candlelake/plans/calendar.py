"""Calendar jobs: series and spines sized by the lake, the date dimension,
fiscal calendars, and candles bucketed by day, week and month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.functions import dates as D
from candlelake.operators import calendar as C
from candlelake.operators.dedup import current_candles
from candlelake.plans.dashboards import CURRENT_CANDLES_SQL
from candlelake.sources.tables import candle_loads, ticker_snapshots


def _lake_span(lake: DataFrame) -> tuple:
    """First and last candle day of the lake: one aggregate row to the driver."""
    row = lake.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).first()
    return row.lo, row.hi


def _span_or_today(lake: DataFrame) -> tuple[dt.date, dt.date, bool]:
    """The span, with today standing in for that of a lake without candles, and
    whether there are any. Calendars of an empty lake keep their columns and
    lose their rows."""
    lo, hi = _lake_span(lake)
    return lo or dt.date.today(), hi or dt.date.today(), lo is not None


def generate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integers 1 to n, n being the longest candle history (distinct days) of any symbol."""
    lake = candle_loads(spark, data_dir)
    n = (lake.groupBy("symbol").agg(F.countDistinct("event_date").alias("n"))
         .agg(F.max("n")).first()[0])
    return C.generate_series(spark, int(n or 0))


GENERATE_SERIES_SQL = """
select generate_series as generated_number from generate_series(1, (
  select max(n) from (select count(distinct event_date) as n from candle_loads group by symbol)))
"""


def candle_date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the first candle day up to, not including, the last."""
    lo, hi = _lake_span(candle_loads(spark, data_dir))
    if lo is None:
        return spark.createDataFrame([], "date_day date")
    return C.date_spine(spark, lo, hi, "day")


CANDLE_DATE_SPINE_SQL = """
select cast(unnest(generate_series(min(event_date), max(event_date) - 1, interval 1 day)) as date) as date_day
from candle_loads having max(event_date) > min(event_date)
"""


def recent_base_dates(spark: SparkSession, data_dir: str, n_dateparts: int = 90) -> DataFrame:
    """Midnight timestamps of the n days before the as-of day up to its tomorrow."""
    _, as_of, known = _span_or_today(candle_loads(spark, data_dir))
    start = as_of - dt.timedelta(days=n_dateparts)
    days = C.date_spine(spark, start, as_of + dt.timedelta(days=1), "day")
    return days.where(F.lit(known)).select(F.col("date_day").cast("timestamp").alias("date_day"))


RECENT_BASE_DATES_SQL = """
select cast(unnest(generate_series(max(event_date) - 90, max(event_date), interval 1 day)) as timestamp) as date_day
from candle_loads
"""


def _year_days(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    return C.date_spine(spark, dt.date(first_year, 1, 1), dt.date(last_year + 1, 1, 1), "day")


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension over the calendar years the lake covers."""
    lo, hi, known = _span_or_today(candle_loads(spark, data_dir))
    return C.date_dimension(_year_days(spark, lo.year, hi.year)).where(F.lit(known))


DATE_DIMENSION_SQL = """
with d as (select cast(unnest(generate_series(make_date(year(min(event_date)), 1, 1),
                                             make_date(year(max(event_date)), 12, 31), interval 1 day)) as date) as date_day
           from candle_loads),
x as (select *, cast(date_day - interval 1 year as date) as py, date_day - 364 as pyoy from d)
select date_day, date_day - 1 as prior_date_day, date_day + 1 as next_date_day, py as prior_year_date_day,
  pyoy as prior_year_over_year_date_day, cast(dayofweek(date_day) + 1 as integer) as day_of_week,
  cast(isodow(date_day) as integer) as day_of_week_iso, dayname(date_day) as day_of_week_name,
  left(dayname(date_day), 3) as day_of_week_name_short, cast(day(date_day) as integer) as day_of_month,
  cast(dayofyear(date_day) as integer) as day_of_year,
  date_day - cast(dayofweek(date_day) as integer) as week_start_date,
  date_day - cast(dayofweek(date_day) as integer) + 6 as week_end_date,
  pyoy - cast(dayofweek(pyoy) as integer) as prior_year_week_start_date,
  pyoy - cast(dayofweek(pyoy) as integer) + 6 as prior_year_week_end_date,
  cast(weekofyear(date_day) as integer) as week_of_year,
  cast(date_trunc('week', date_day) as date) as iso_week_start_date,
  cast(date_trunc('week', date_day) as date) + 6 as iso_week_end_date,
  cast(date_trunc('week', pyoy) as date) as prior_year_iso_week_start_date,
  cast(date_trunc('week', pyoy) as date) + 6 as prior_year_iso_week_end_date,
  cast(weekofyear(date_day) as integer) as iso_week_of_year,
  cast(weekofyear(pyoy) as integer) as prior_year_week_of_year,
  cast(weekofyear(pyoy) as integer) as prior_year_iso_week_of_year,
  cast(month(date_day) as integer) as month_of_year, monthname(date_day) as month_name,
  left(monthname(date_day), 3) as month_name_short,
  cast(date_trunc('month', date_day) as date) as month_start_date, last_day(date_day) as month_end_date,
  cast(date_trunc('month', py) as date) as prior_year_month_start_date, last_day(py) as prior_year_month_end_date,
  cast(quarter(date_day) as integer) as quarter_of_year, cast(date_trunc('quarter', date_day) as date) as quarter_start_date,
  cast(date_trunc('quarter', date_day) + interval 3 month - interval 1 day as date) as quarter_end_date,
  cast(year(date_day) as integer) as year_number, make_date(year(date_day), 1, 1) as year_start_date,
  make_date(year(date_day), 12, 31) as year_end_date
from x
"""


def _fiscal_dates(spark: SparkSession, data_dir: str, year_end_month: int, week_start_day: int,
                  shift_year: int) -> DataFrame:
    lo, hi, known = _span_or_today(candle_loads(spark, data_dir))
    first, last = lo.year - 1, hi.year + 1
    return C.fiscal_year_dates(_year_days(spark, first, last), first, last, year_end_month,
                               week_start_day, shift_year).where(F.lit(known))


def fiscal_year_dates(spark: SparkSession, data_dir: str, year_end_month: int = 1,
                      week_start_day: int = 1, shift_year: int = 1) -> DataFrame:
    """52/53-week fiscal years over the lake's span, padded by a year on each side."""
    return _fiscal_dates(spark, data_dir, year_end_month, week_start_day, shift_year)


def fiscal_periods(spark: SparkSession, data_dir: str, year_end_month: int = 1, week_start_day: int = 1,
                   shift_year: int = 1) -> DataFrame:
    """4-5-4 retail periods and 13-week quarters of each fiscal day."""
    return C.fiscal_periods(_fiscal_dates(spark, data_dir, year_end_month, week_start_day, shift_year))


def fiscal_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current candle with its fiscal week, period and quarter.

    The fiscal attributes are column expressions of the day itself, so the
    candles are enriched in place: no calendar table is joined."""
    cur = current_candles(candle_loads(spark, data_dir)).select("symbol", "event_date", "quote_asset_volume")
    # The calendar has no edge here: any day lies in a complete fiscal year.
    return C.with_fiscal_attributes(cur, "event_date", dt.MINYEAR, dt.MAXYEAR, year_end_month=1, week_start_day=1,
                                    shift_year=1)


def _day_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(symbol, event_date) of the current candles: only the key is needed,
    so distinct keys stand in for the deduplicated rows."""
    return candle_loads(spark, data_dir).select("symbol", "event_date").distinct()


def candle_day_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week in both conventions, day of month and year, year and month of each candle."""
    c = F.col("event_date")
    return _day_keys(spark, data_dir).select(
        "symbol", "event_date", D.day_of_week(c).cast("int").alias("day_of_week"),
        D.day_of_week(c, iso=True).cast("int").alias("day_of_week_iso"),
        F.dayofmonth(c).alias("day_of_month"), F.dayofyear(c).alias("day_of_year"),
        F.year(c).alias("year"), F.month(c).alias("month_of_year"))


CANDLE_DAY_ATTRIBUTES_SQL = """
select distinct symbol, event_date, cast(dayofweek(event_date) + 1 as integer) as day_of_week,
  cast(isodow(event_date) as integer) as day_of_week_iso, cast(day(event_date) as integer) as day_of_month,
  cast(dayofyear(event_date) as integer) as day_of_year, cast(year(event_date) as integer) as year,
  cast(month(event_date) as integer) as month_of_year
from candle_loads
"""


def weekday_trade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades and candles by English weekday and month name."""
    cur = current_candles(candle_loads(spark, data_dir))
    return (cur.groupBy(D.day_name(F.col("event_date")).alias("day_name_short"),
                        D.month_name(F.col("event_date"), short=False).alias("month_name"))
            .agg(F.coalesce(F.sum("number_of_trades"), F.lit(0)).cast("bigint").alias("total_trades"),
                 F.count(F.lit(1)).alias("candles")))


WEEKDAY_TRADE_PROFILE_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL})
select left(dayname(event_date), 3) as day_name_short, monthname(event_date) as month_name,
       cast(coalesce(sum(number_of_trades), 0) as bigint) as total_trades, count(*) as candles
from cur group by 1, 2
"""


def sunday_week_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly quote volume per symbol, weeks Sunday to Saturday."""
    cur = current_candles(candle_loads(spark, data_dir))
    ws = D.week_start(F.col("event_date"))
    return (cur.groupBy("symbol", ws.alias("week_start_date"))
            .agg(F.sum("quote_asset_volume").alias("quote_volume"), F.count(F.lit(1)).alias("days"))
            .select("symbol", "week_start_date", F.date_add("week_start_date", 6).alias("week_end_date"),
                    D.week_of_year(F.col("week_start_date")).alias("week_of_year"), "quote_volume", "days"))


SUNDAY_WEEK_VOLUME_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
w as (select *, event_date - cast(dayofweek(event_date) as integer) as ws from cur)
select symbol, ws as week_start_date, ws + 6 as week_end_date, cast(weekofyear(ws) as integer) as week_of_year,
       sum(quote_asset_volume) as quote_volume, count(*) as days
from w group by symbol, ws
"""


def iso_week_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly quote volume per symbol, ISO weeks Monday to Sunday."""
    cur = current_candles(candle_loads(spark, data_dir))
    ws = D.iso_week_start(F.col("event_date"))
    return (cur.groupBy("symbol", ws.alias("iso_week_start_date"))
            .agg(F.sum("quote_asset_volume").alias("quote_volume"), F.count(F.lit(1)).alias("days"))
            .select("symbol", "iso_week_start_date", F.date_add("iso_week_start_date", 6).alias("iso_week_end_date"),
                    D.week_of_year(F.col("iso_week_start_date")).alias("iso_week_of_year"), "quote_volume", "days"))


ISO_WEEK_VOLUME_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
w as (select *, cast(date_trunc('week', event_date) as date) as ws from cur)
select symbol, ws as iso_week_start_date, ws + 6 as iso_week_end_date, cast(weekofyear(ws) as integer) as iso_week_of_year,
       sum(quote_asset_volume) as quote_volume, count(*) as days
from w group by symbol, ws
"""


def day_over_day_change(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Each current close against the same symbol's close n days earlier and one day later.

    The offsets are calendar days: a range frame over the day number picks
    exactly the row n days away, or nothing, so a missing day is never
    skipped over. One shuffle by symbol; a symbol's rows are its days."""
    cur = current_candles(candle_loads(spark, data_dir)).select("symbol", "event_date", "close")
    day = F.unix_date(F.col("event_date"))
    w = Window.partitionBy("symbol").orderBy(day)
    prior = F.max("close").over(w.rangeBetween(-n, -n))
    nxt = F.max("close").over(w.rangeBetween(1, 1))
    return cur.select("symbol", "event_date", "close", F.date_sub("event_date", n).alias("prior_date"),
                      prior.alias("prior_close"), F.date_add("event_date", 1).alias("next_date"),
                      nxt.alias("next_close"), (F.col("close") - prior).alias("change"))


DAY_OVER_DAY_CHANGE_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL})
select c.symbol, c.event_date, c.close, c.event_date - 1 as prior_date, p.close as prior_close,
       c.event_date + 1 as next_date, x.close as next_close, c.close - p.close as change
from cur c left join cur p on p.symbol = c.symbol and p.event_date = c.event_date - 1
left join cur x on x.symbol = c.symbol and x.event_date = c.event_date + 1
"""


def last_week_volume(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Quote volume per symbol in the Monday week n weeks before the as-of day
    (the latest candle day, a scalar subquery evaluated once)."""
    lake = candle_loads(spark, data_dir)
    as_of = lake.agg(F.max("event_date")).scalar()
    start = D.n_weeks_ago_start(as_of, n)
    cur = current_candles(lake.where(F.col("event_date").between(start, F.date_add(start, 6))))
    return (cur.groupBy("symbol")
            .agg(F.sum("quote_asset_volume").alias("quote_volume"), F.count(F.lit(1)).alias("days"))
            .select("symbol", start.alias("week_start"), "quote_volume", "days"))


LAST_WEEK_VOLUME_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
s as (select cast(date_trunc('week', max(event_date) - 7) as date) as ws from candle_loads)
select symbol, ws as week_start, sum(quote_asset_volume) as quote_volume, count(*) as days
from cur, s where event_date between ws and ws + 6 group by symbol, ws
"""


def last_month_volume(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Quote volume per symbol in the calendar month n months before the as-of day."""
    lake = candle_loads(spark, data_dir)
    as_of = lake.agg(F.max("event_date")).scalar()
    start = D.n_months_ago_start(as_of, n)
    cur = current_candles(lake.where(F.col("event_date").between(start, F.last_day(start))))
    return (cur.groupBy("symbol").agg(F.sum("quote_asset_volume").alias("quote_volume"))
            .select("symbol", start.alias("month_start"), D.month_name(start).alias("month_name_short"),
                    F.month(start).alias("month_number"), "quote_volume"))


LAST_MONTH_VOLUME_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
s as (select cast(date_trunc('month', max(event_date) - interval 1 month) as date) as ms from candle_loads)
select symbol, ms as month_start, left(monthname(ms), 3) as month_name_short, cast(month(ms) as integer) as month_number,
       sum(quote_asset_volume) as quote_volume
from cur, s where event_date between ms and last_day(ms) group by symbol, ms
"""


def localise_snapshot_times(spark: SparkSession, data_dir: str, zone: str = D.DEFAULT_ZONE) -> DataFrame:
    """Each snapshot's fetch time as wall-clock time and date in a zone."""
    snaps = ticker_snapshots(spark, data_dir).select("load_id", "fetched_at").distinct()
    local = D.to_wall_clock(F.col("fetched_at"), zone)
    return snaps.select("load_id", "fetched_at", local.alias("local_fetched_at"), F.to_date(local).alias("local_date"))


LOCALISE_SNAPSHOT_TIMES_SQL = """
select distinct load_id, fetched_at, timezone('America/Los_Angeles', fetched_at) as local_fetched_at,
       cast(timezone('America/Los_Angeles', fetched_at) as date) as local_date
from ticker_snapshots
"""


def epoch_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker window bounds from epoch milliseconds; fetch time to epoch seconds."""
    t = ticker_snapshots(spark, data_dir)
    return t.select("load_id", "symbol", D.from_epoch(F.col("open_time"), "milliseconds").alias("window_open"),
                    D.from_epoch(F.col("close_time"), "milliseconds").alias("window_close"),
                    D.to_epoch_seconds(F.col("fetched_at")).alias("fetched_epoch_seconds"))


EPOCH_NORMALISATION_SQL = """
select load_id, symbol, epoch_ms(open_time) as window_open, epoch_ms(close_time) as window_close,
       cast(floor(epoch_us(fetched_at) / 1000000) as bigint) as fetched_epoch_seconds
from ticker_snapshots
"""


def periods_since_last_candle(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Day, week and month boundaries crossed between each symbol's last candle and the as-of day."""
    lake = candle_loads(spark, data_dir)
    ref = F.lit(as_of).cast("date") if as_of is not None else lake.agg(F.max("event_date")).scalar()
    last = lake.groupBy("symbol").agg(F.max("event_date").alias("last_date"))
    return last.select("symbol", "last_date", D.days_between(F.col("last_date"), ref).alias("days_since"),
                       D.weeks_between(F.col("last_date"), ref).alias("weeks_since"),
                       D.months_between(F.col("last_date"), ref).alias("months_since"))


PERIODS_SINCE_LAST_CANDLE_SQL = """
with a as (select max(event_date) as as_of from candle_loads),
l as (select symbol, max(event_date) as last_date from candle_loads group by symbol)
select symbol, last_date, cast(as_of - last_date as integer) as days_since,
       cast((cast(date_trunc('week', as_of) as date) - cast(date_trunc('week', last_date) as date)) / 7 as integer) as weeks_since,
       cast((year(as_of) * 12 + month(as_of)) - (year(last_date) * 12 + month(last_date)) as integer) as months_since
from l, a
"""


def round_fetch_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker snapshots bucketed by the nearest midnight, with their row counts."""
    t = ticker_snapshots(spark, data_dir)
    return (t.groupBy("load_id", "fetched_at").agg(F.count(F.lit(1)).alias("rows"))
            .select("load_id", "fetched_at", D.nearest_midnight(F.col("fetched_at")).alias("nearest_day"), "rows"))


ROUND_FETCH_TIMES_SQL = """
select load_id, fetched_at, date_trunc('day', fetched_at + interval 12 hour) as nearest_day, count(*) as rows
from ticker_snapshots group by load_id, fetched_at
"""


def forward_filled_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily close per symbol: missing days carry the last known close.

    Per symbol a spine of its days is exploded in-row, joined to the current
    candles on (symbol, day), and the last non-NULL close is carried forward
    by a window over one symbol's days."""
    cur = current_candles(candle_loads(spark, data_dir)).select("symbol", "event_date", "close")
    spans = cur.groupBy("symbol").agg(F.min("event_date").alias("_lo"), F.max("event_date").alias("_hi"))
    spine = C.spine_between(spans, "_lo", "_hi", "date_day", keys=("symbol",), include_end=True)
    joined = spine.join(cur.withColumnRenamed("event_date", "date_day").withColumn("_has", F.lit(True)),
                        ["symbol", "date_day"], "left")
    w = Window.partitionBy("symbol").orderBy("date_day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("symbol", "date_day", F.last("close", ignorenulls=True).over(w).alias("close"),
                         (F.col("_has").isNull() | F.col("close").isNull()).alias("filled"))


FORWARD_FILLED_DAILY_CLOSE_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
spine as (select symbol, cast(unnest(generate_series(min(event_date), max(event_date), interval 1 day)) as date) as date_day
          from cur group by symbol),
j as (select s.symbol, s.date_day, c.close, c.symbol is null as missing
      from spine s left join cur c on c.symbol = s.symbol and c.event_date = s.date_day)
select symbol, date_day,
       last_value(close ignore nulls) over (partition by symbol order by date_day rows between unbounded preceding and current row) as close,
       missing or close is null as filled
from j
"""
