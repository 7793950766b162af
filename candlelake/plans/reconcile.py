"""Reconciliation of the lake (staging) against the published fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators import reconcile
from candlelake.operators.dedup import current_candles
from candlelake.plans.dashboards import CURRENT_CANDLES_SQL
from candlelake.plans.lake import LAKE_ROW, Paths
from candlelake.schema import LAKE_COLUMNS, MEASURES, TIE_BREAK
from candlelake.session import new_work_dir
from candlelake.sources import store
from candlelake.sources.tables import candle_loads, ticker_snapshots
from candlelake.sources.ticker import decimal_or_null


def reconcile_lake_and_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way set difference between staging candles and the fact."""
    lake = candle_loads(spark, data_dir)
    return reconcile.set_difference(lake.select(*LAKE_COLUMNS), current_candles(lake), LAKE_COLUMNS)


RECONCILE_LAKE_AND_FACT_SQL = f"""
with a as (select {', '.join(LAKE_COLUMNS)} from candle_loads), b as ({CURRENT_CANDLES_SQL})
select 'a_minus_b' as which_diff, * from (select * from a except select * from b)
union all
select 'b_minus_a', * from (select * from b except select * from a)
"""


def _fact_keys(lake: DataFrame) -> DataFrame:
    return lake.select("symbol", "event_date").distinct()


def symbol_histogram_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """(symbol, count) pairs that differ between the lake and the fact."""
    lake = candle_loads(spark, data_dir)
    return reconcile.histogram_difference(lake, _fact_keys(lake), "symbol")


SYMBOL_HISTOGRAM_EQUALITY_SQL = """
with a as (select symbol, count(*) as num_rows from candle_loads group by symbol),
b as (select symbol, count(*) as num_rows from (select distinct symbol, event_date from candle_loads) group by symbol)
select 'a_minus_b' as which_diff, * from (select * from a except select * from b)
union all
select 'b_minus_a', * from (select * from b except select * from a)
"""


def rowcount_lake_vs_fact_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per symbol in the lake and in the fact, and their difference."""
    lake = candle_loads(spark, data_dir)
    return reconcile.equal_rowcount(lake, _fact_keys(lake), ["symbol"])


ROWCOUNT_LAKE_VS_FACT_BY_SYMBOL_SQL = """
with a as (select symbol, count(*) as n from candle_loads group by symbol),
b as (select symbol, count(distinct event_date) as n from candle_loads group by symbol)
select coalesce(a.symbol, b.symbol) as symbol, coalesce(a.n, 0) as count_a, coalesce(b.n, 0) as count_b,
       abs(coalesce(a.n, 0) - coalesce(b.n, 0)) as diff_count
from a full join b on a.symbol is not distinct from b.symbol
"""


def fact_fewer_rows_than_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: fact rows it supplies must be strictly fewer than its lake rows."""
    lake = candle_loads(spark, data_dir)
    fact = current_candles(lake, keep_load_id=True)
    return reconcile.fewer_rows_than(fact, lake, ["load_id"])


FACT_FEWER_ROWS_THAN_LAKE_SQL = f"""
with cur as (select load_id from (
  select *, row_number() over (
    partition by symbol, event_date
    order by load_id desc, close desc nulls last, high desc nulls last, low desc nulls last,
             open desc nulls last, volume desc nulls last, quote_asset_volume desc nulls last,
             number_of_trades desc nulls last, taker_buy_base desc nulls last,
             taker_buy_quote desc nulls last) as rn
  from candle_loads) where rn = 1),
a as (select load_id, count(*) as n from cur group by load_id),
b as (select load_id, count(*) as n from candle_loads group by load_id)
select b.load_id, coalesce(a.n, 0) as count_a, b.n as count_b,
       case when coalesce(a.n, 0) > b.n then coalesce(a.n, 0) - b.n when coalesce(a.n, 0) = b.n then 1 else 0 end
         as row_count_delta
from b left join a on a.load_id = b.load_id
"""


def fact_completeness_by_symbol(spark: SparkSession, data_dir: str, tolerance: float = 0.0,
                                tolerance_percent: float | None = None) -> DataFrame:
    """Distinct lake days against fact rows per symbol, within a tolerance."""
    lake = candle_loads(spark, data_dir)
    return reconcile.compare_aggregates(lake, _fact_keys(lake), ["symbol"],
                                        F.countDistinct("event_date"), F.count(F.lit(1)),
                                        tolerance, tolerance_percent)


FACT_COMPLETENESS_BY_SYMBOL_SQL = """
with a as (select symbol, count(distinct event_date) as e from candle_loads group by symbol),
b as (select symbol, count(*) as c from (select distinct symbol, event_date from candle_loads) group by symbol)
select coalesce(a.symbol, b.symbol) as symbol, coalesce(e, 0) as expression, coalesce(c, 0) as compare_expression,
       coalesce(e, 0) - coalesce(c, 0) as diff, abs(coalesce(e, 0) - coalesce(c, 0)) <= 0 as passes
from a full join b on a.symbol is not distinct from b.symbol
"""


def lake_growth_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: rows it appended, days and symbols it touched, how many of
    its rows are current in the fact and how many later loads superseded.

    Every run re-fetches history, so the lake grows by a full window per run
    while the fact grows by the new days only; this tracks both for storage
    and upsert sizing. Two partial aggregates joined on the load id; a load has few
    days and symbols, which are collected as sets."""
    lake = candle_loads(spark, data_dir)
    appended = lake.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("rows"), F.size(F.collect_set("event_date")).cast("long").alias("days"),
        F.size(F.collect_set("symbol")).cast("long").alias("symbols"), F.min("event_date").alias("first_day"),
        F.max("event_date").alias("last_day"))
    current = (current_candles(lake, keep_load_id=True).groupBy("load_id")
               .agg(F.count(F.lit(1)).alias("current_rows")))
    out = appended.join(current, "load_id", "left").withColumn(
        "current_rows", F.coalesce(F.col("current_rows"), F.lit(0)))
    return out.select("load_id", "rows", "days", "symbols", "first_day", "last_day", "current_rows",
                      (F.col("rows") - F.col("current_rows")).alias("superseded_rows"))


LAKE_GROWTH_BY_LOAD_SQL = f"""
with cur as (select load_id from (
  select load_id, row_number() over (
    partition by symbol, event_date
    order by load_id desc, close desc nulls last, high desc nulls last, low desc nulls last,
             open desc nulls last, volume desc nulls last, quote_asset_volume desc nulls last,
             number_of_trades desc nulls last, taker_buy_base desc nulls last,
             taker_buy_quote desc nulls last) as rn
  from candle_loads) where rn = 1),
c as (select load_id, count(*) as current_rows from cur group by load_id),
a as (select load_id, count(*) as rows, count(distinct event_date) as days, count(distinct symbol) as symbols,
             min(event_date) as first_day, max(event_date) as last_day from candle_loads group by load_id)
select a.load_id, rows, days, symbols, first_day, last_day, coalesce(current_rows, 0) as current_rows,
       rows - coalesce(current_rows, 0) as superseded_rows
from a left join c on a.load_id = c.load_id
"""


def reconcile_closes_with_ticker(spark: SparkSession, data_dir: str, tolerance_percent: float = 0.05) -> DataFrame:
    """Each load's newest closes against the prices that its own ticker snapshot showed.

    Both sides shrink to one row per load and symbol before they are joined."""
    keys = ["load_id", "symbol"]
    newest = candle_loads(spark, data_dir).groupBy(*keys).agg(F.max(F.struct("event_date", "close"))["close"].alias("lake_close"))
    shown = ticker_snapshots(spark, data_dir).groupBy(*keys).agg(F.max(decimal_or_null(F.col("last_price"))).alias("ticker_price"))
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    difference = F.abs(zero(F.col("lake_close")) - zero(F.col("ticker_price")))
    allowed = tolerance_percent * F.abs(zero(F.col("lake_close")))
    return newest.join(shown, keys, "left").select(
        *keys, "lake_close", "ticker_price", difference.alias("difference"), (difference <= allowed).alias("passes"))


RECONCILE_CLOSES_WITH_TICKER_SQL = r"""
with newest as (select load_id, symbol, max(close) as lake_close from candle_loads c
                where event_date = (select max(event_date) from candle_loads d where d.load_id = c.load_id and d.symbol = c.symbol)
                group by 1, 2),
shown as (select load_id, symbol, max(cast(trim(last_price) as double)) as ticker_price from ticker_snapshots
          where regexp_full_match(trim(last_price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') group by 1, 2),
compared as (select *, abs(coalesce(lake_close, 0) - coalesce(ticker_price, 0)) as difference
             from newest left join shown using (load_id, symbol))
select load_id, symbol, lake_close, ticker_price, difference,
       difference <= 0.05::double * abs(coalesce(lake_close, 0)) as passes from compared
"""


def restated_months(old: DataFrame, new: DataFrame) -> DataFrame:
    """Months in which two copies of the daily fact differ, with the keys added and changed
    and the quote volume of both. Checksums find the months; only their rows are joined."""
    key, month = ["symbol", "event_date"], F.trunc("event_date", "month")
    old, new = (df.select(*LAKE_COLUMNS).withColumn("month", month) for df in (old, new))
    differing = reconcile.parts_that_differ(old, new, "month", LAKE_COLUMNS)
    rows = lambda df, side: df.join(differing, "month", "left_semi").select(*key, F.struct(*MEASURES).alias(side))
    both = rows(old, "old").join(rows(new, "new"), key, "full").withColumn("month", month)
    added = F.col("old").isNull()
    changed = ~added & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))
    volume = lambda side: F.coalesce(F.sum(f"{side}.quote_asset_volume"), F.lit(0.0)).alias(f"{side}_volume")
    return both.groupBy("month").agg(F.count_if(added).alias("added"), F.count_if(changed).alias("changed"), volume("old"), volume("new"))


def copies_differ_by_month(spark: SparkSession, data_dir: str, base: int | None = None) -> DataFrame:
    """The daily fact before and after the latest load (or all loads after ``base``), month
    by month, to know which published months were restated."""
    lake, folder = candle_loads(spark, data_dir), new_work_dir(spark, "copies")
    if base is None:
        last_two = lake.select("load_id").distinct().orderBy(F.desc("load_id")).limit(2).collect()
        base = last_two[-1].load_id if last_two else 0
    layout = Paths(folder).fact_layout
    copies = []
    for name, rows in (("old", lake.where(F.col("load_id") <= base)), ("new", lake)):
        store.overwrite(current_candles(rows, keep_load_id=True).select(*LAKE_ROW), f"{folder}/{name}", layout)
        copies.append(store.read_table(spark, f"{folder}/{name}", layout))
    return restated_months(*copies)


_CURRENT_AS_OF = f"""select * from candle_loads where load_id <= %s
  qualify row_number() over (partition by symbol, event_date
    order by load_id desc, {', '.join(f'{c} desc nulls last' for c in TIE_BREAK)}) = 1"""

COPIES_DIFFER_BY_MONTH_SQL = f"""
with ids as (select distinct load_id from candle_loads order by load_id desc limit 2),
o as ({_CURRENT_AS_OF % '(select min(load_id) from ids)'}),
n as ({_CURRENT_AS_OF % '(select max(load_id) from ids)'}),
b as (select cast(date_trunc('month', n.event_date) as date) as month, o.symbol is null as added,
             o.symbol is not null and row({', '.join(f'o.{c}' for c in MEASURES)})
               is distinct from row({', '.join(f'n.{c}' for c in MEASURES)}) as changed,
             o.quote_asset_volume as old_volume, n.quote_asset_volume as new_volume
      from n left join o on o.symbol = n.symbol and o.event_date = n.event_date)
select month, count_if(added) as added, count_if(changed) as changed, coalesce(sum(old_volume), 0) as old_volume,
       coalesce(sum(new_volume), 0) as new_volume
from b group by month having count_if(added or changed) > 0
"""
