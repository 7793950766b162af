"""Jobs over the history that the lake keeps: how candles were restated, what can be
pruned, how a bad load is taken back, and long-range views of the current candles."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake import schema as S
from candlelake.operators.dedup import current_candles
from candlelake.plans.dashboards import CURRENT_CANDLES_SQL
from candlelake.plans.lake import LAKE_ROW, WAREHOUSE, Paths, finish_compaction, merge_fact, upsert_fact
from candlelake.session import new_work_dir
from candlelake.sources import store
from candlelake.sources.tables import candle_loads, trading_pairs_history

KEY = ["symbol", "event_date"]
BEST_FIRST_SQL = ", ".join(f"{c} desc nulls last" for c in S.TIE_BREAK)


# --- restated candles -------------------------------------------------------------

def revisions(loads: DataFrame) -> DataFrame:
    """Every version of each (symbol, event_date), with the loads between which it held.

    Each load is first reduced to one candle per key, before the shuffle. The window then
    sees one row per key and load; it marks the loads that changed the candle, and
    numbers those in the same order, so one sort serves both steps."""
    by_load = Window.partitionBy(*KEY).orderBy("load_id")
    per_load = loads.groupBy(*KEY, "load_id").agg(F.max(F.struct(*S.TIE_BREAK)).alias("candle"))
    opened = per_load.withColumn("changed", (F.row_number().over(by_load) == 1)
                                 | ~F.col("candle").eqNullSafe(F.lag("candle").over(by_load))).where("changed")
    return opened.select(*KEY, F.row_number().over(by_load).alias("version"), F.col("load_id").alias("valid_from_load"),
                         F.lead("load_id").over(by_load).alias("valid_to_load"),
                         *[F.col(f"candle.{c}").alias(c) for c in S.MEASURES])


def extend_revisions(history: DataFrame, loads: DataFrame) -> DataFrame:
    """The history after further, later loads. A version stands for the load that opened
    it, so old loads need not be read again."""
    opened = history.withColumnRenamed("valid_from_load", "load_id").select(*LAKE_ROW)
    return revisions(opened.unionByName(loads.select(*LAKE_ROW)))


def candle_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of restated candles: all versions of every symbol's days."""
    return revisions(candle_loads(spark, data_dir))


CANDLE_REVISION_HISTORY_SQL = f"""
with per_load as (
  select * from candle_loads
  qualify row_number() over (partition by symbol, event_date, load_id order by {BEST_FIRST_SQL}) = 1),
marked as (
  select *, row({', '.join(S.MEASURES)}) as candle, lag(load_id) over w as earlier,
         lag(row({', '.join(S.MEASURES)})) over w as before
  from per_load window w as (partition by symbol, event_date order by load_id)),
opened as (select * from marked where earlier is null or candle is distinct from before)
select symbol, event_date, cast(row_number() over w as integer) as version, load_id as valid_from_load,
       lead(load_id) over w as valid_to_load, {', '.join(S.MEASURES)}
from opened window w as (partition by symbol, event_date order by load_id)
"""


# --- retention ----------------------------------------------------------------------

def needed_candles(lake: DataFrame, pin: int) -> DataFrame:
    """The lake without superseded candles: all rows up to the pinned load, and every
    current candle of a later one."""
    later = current_candles(lake, keep_load_id=True).where(F.col("load_id") > pin)
    return lake.where(F.col("load_id") <= pin).select(*LAKE_ROW).unionByName(later.select(*LAKE_ROW))


def prune_lake(spark: SparkSession, lake: DataFrame, path: str, layout: store.Layout, pin: int | None = None) -> DataFrame:
    """Write the pruned lake as a new table at ``path`` and return it. The old table stays
    as it is, so a stop on the way loses nothing; readers switch when this returns. The
    pin is the smallest load by default; an empty lake gives an empty table."""
    if pin is None:
        pin = lake.agg(F.min("load_id")).first()[0]
    store.overwrite(lake.limit(0) if pin is None else needed_candles(lake, pin), path, layout)
    return store.read_table(spark, path, layout)


def prune_superseded_candles(spark: SparkSession, data_dir: str, pin: int | None = None) -> DataFrame:
    """Lake retention: drop superseded candles, keeping the fact and the pinned state."""
    paths = Paths(new_work_dir(spark, "prune"))
    return prune_lake(spark, candle_loads(spark, data_dir), paths.lake, paths.lake_layout, pin)


PRUNE_SUPERSEDED_CANDLES_SQL = f"""
with pin as (select min(load_id) as pin from candle_loads),
ranked as (select *, row_number() over (partition by symbol, event_date
                                        order by load_id desc, {BEST_FIRST_SQL}) as place from candle_loads)
select {', '.join(LAKE_ROW)} from ranked, pin where load_id <= pin or place = 1
"""


# --- taking a load back -----------------------------------------------------------

def retraction_changes(lake: DataFrame, load_id: int) -> DataFrame:
    """What happens to the current candles that come from a load once it is gone: each
    falls back to the best of the other loads or disappears. One aggregate finds both."""
    row = F.struct("load_id", *S.TIE_BREAK)
    others = F.when(F.col("load_id") != load_id, row)
    return (lake.groupBy(*KEY).agg(F.max(row).alias("now"), F.max(others).alias("then"))
            .where(F.col("now.load_id") == load_id)
            .select(*KEY, F.when(F.col("then").isNull(), "removed").otherwise("restored").alias("action"),
                    F.col("then.load_id").alias("restored_load_id"),
                    *[F.col(f"then.{c}").alias(c) for c in S.MEASURES]))


def retract(spark: SparkSession, load_id: int, paths: Paths) -> DataFrame:
    """Take a load out of the lake, the warehouse and the fact, and return the changes.

    The fact may lag behind the lake, so it is repaired by what it holds itself: candles
    of the load give way to the best that other loads have for their keys, and all other
    rows stay. The load's rows leave the lake last. After a stop on the way the same call
    finds the same changes again; after a finished one it finds none. The ledger keeps the
    load, so that an ingest does not bring it back."""
    finish_compaction(spark, paths)
    lake = store.read_table(spark, paths.lake, paths.lake_layout)
    kept = f"{paths.retractions}/{load_id}-{uuid.uuid4().hex[:12]}"
    retraction_changes(lake, load_id).write.parquet(kept)
    changes = spark.read.parquet(kept)
    of_load = F.col("load_id").eqNullSafe(F.lit(load_id))
    fact = store.read_table(spark, paths.fact, paths.fact_layout)
    if fact is not None:
        freed = fact.where(of_load)
        others = lake.where(~of_load).join(freed.select(*KEY), KEY, "left_semi")
        # The load's own rows mark the partitions to rewrite and drop out in the merge.
        store.upsert_partitions(spark, paths.fact, paths.fact_layout, freed.unionByName(others.select(*freed.columns)),
                                lambda rows: merge_fact(rows.where(~of_load)), paths.stage)
        # A partition that lost all its rows was not rewritten and still holds them.
        store.delete_rows(spark, paths.fact, paths.fact_layout, of_load, paths.stage)
    if store.path_exists(spark, paths.warehouse):
        store.delete_rows(spark, paths.warehouse, WAREHOUSE, of_load, paths.stage)
    store.delete_rows(spark, paths.lake, paths.lake_layout, of_load, paths.stage)
    return changes


def retract_load(spark: SparkSession, data_dir: str, retracted: int | None = None) -> DataFrame:
    """Take a load (by default the last) back out of a fresh lake and repair its fact."""
    paths = Paths(new_work_dir(spark, "retract"))
    store.overwrite(candle_loads(spark, data_dir), paths.lake, paths.lake_layout)
    lake = store.read_table(spark, paths.lake, paths.lake_layout)
    if retracted is None:
        retracted = lake.agg(F.max("load_id")).first()[0]
    if retracted is None:
        return retraction_changes(lake, -1)
    upsert_fact(spark, lake, paths)
    return retract(spark, retracted, paths)


RETRACT_LOAD_SQL = f"""
with bad as (select max(load_id) as bad from candle_loads),
best as (select * from candle_loads
         qualify row_number() over (partition by symbol, event_date order by load_id desc, {BEST_FIRST_SQL}) = 1),
rest as (select c.* from candle_loads c, bad where load_id <> bad
         qualify row_number() over (partition by symbol, event_date order by load_id desc, {BEST_FIRST_SQL}) = 1)
select b.symbol, b.event_date, case when r.load_id is null then 'removed' else 'restored' end as action,
       r.load_id as restored_load_id, {', '.join(f'r.{c}' for c in S.MEASURES)}
from best b join bad on b.load_id = bad
left join rest r on r.symbol = b.symbol and r.event_date = b.event_date
"""


# --- long-range views ---------------------------------------------------------------

def weekly_and_monthly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily candles rolled up to weeks (from Monday) and calendar months."""
    day = F.col("event_date")
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc(day, p).alias("period_start")) for p in ("week", "month")])
    priced = lambda c: F.when(F.col(c).isNotNull(), day)
    summed = ["volume", "quote_asset_volume", "number_of_trades", "taker_buy_base", "taker_buy_quote"]
    return (current_candles(candle_loads(spark, data_dir)).withColumn("p", F.explode(periods))
            .groupBy("symbol", "p.period", "p.period_start")
            .agg(F.min_by("open", priced("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", priced("close")).alias("close"), *[F.sum(c).alias(c) for c in summed],
                 F.count("*").alias("days")))


WEEKLY_AND_MONTHLY_CANDLES_SQL = "\nunion all\n".join(f"""
select symbol, '{p}' as period, cast(date_trunc('{p}', event_date) as date) as period_start,
       arg_min(open, event_date) filter (where open is not null) as open, max(high) as high, min(low) as low,
       arg_max(close, event_date) filter (where close is not null) as close, sum(volume) as volume,
       sum(quote_asset_volume) as quote_asset_volume, cast(sum(number_of_trades) as bigint) as number_of_trades,
       sum(taker_buy_base) as taker_buy_base, sum(taker_buy_quote) as taker_buy_quote, count(*) as days
from ({CURRENT_CANDLES_SQL}) group by 1, 2, 3""" for p in ("week", "month"))


def price_trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily closes with their 7-day and 30-day averages and the fall from the peak.

    Frames count calendar days, not rows. A symbol's window holds one row per day of its
    history, however many loads fetched it."""
    by_day = Window.partitionBy("symbol").orderBy(F.unix_date("event_date"))
    out = current_candles(candle_loads(spark, data_dir)).select(
        *KEY, "close", F.avg("close").over(by_day.rangeBetween(-6, 0)).alias("avg_close_7d"),
        F.avg("close").over(by_day.rangeBetween(-29, 0)).alias("avg_close_30d"),
        F.max("close").over(by_day.rangeBetween(Window.unboundedPreceding, 0)).alias("peak_close"))
    return out.withColumn("drawdown", F.try_divide("close", F.nullif("peak_close", F.lit(0.0))) - 1)


PRICE_TREND_INDICATORS_SQL = f"""
select *, close / nullif(peak_close, 0) - 1 as drawdown from (
  select symbol, event_date, close,
    avg(close) over (partition by symbol order by event_date range between interval 6 day preceding and current row) as avg_close_7d,
    avg(close) over (partition by symbol order by event_date range between interval 29 day preceding and current row) as avg_close_30d,
    max(close) over (partition by symbol order by event_date) as peak_close
  from ({CURRENT_CANDLES_SQL}))
"""


# --- listings and gaps ----------------------------------------------------------------

def listing_changes(records: DataFrame) -> DataFrame:
    """One row per change of a pair's status, and when the next one came. Of several
    statuses recorded for one day, the last in text order counts."""
    in_order = Window.partitionBy("symbol").orderBy("changed_on")
    daily = records.groupBy("symbol", F.col("valid_from").alias("changed_on")).agg(F.max("status").alias("status"))
    changed = daily.withColumn("previous_status", F.lag("status").over(in_order)).where(
        ~F.col("status").eqNullSafe(F.col("previous_status")))
    change = (F.when(F.col("status") != "TRADING", "stopped").when(F.col("previous_status").isNull(), "listed")
              .otherwise("returned"))
    return changed.select("symbol", "changed_on", change.alias("change"), "status", "previous_status",
                          F.lead("changed_on").over(in_order).alias("until"))


def symbol_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When pairs were listed, stopped trading or returned to it."""
    return listing_changes(trading_pairs_history(spark, data_dir))


SYMBOL_LISTING_CHANGES_SQL = """
with daily as (select symbol, valid_from, max(status) as status from trading_pairs_history group by 1, 2),
steps as (select *, lag(status) over (partition by symbol order by valid_from) as previous_status from daily)
select symbol, valid_from as changed_on,
       case when status <> 'TRADING' then 'stopped' when previous_status is null then 'listed' else 'returned' end as change,
       status, previous_status, lead(valid_from) over (partition by symbol order by valid_from) as until
from steps where status is distinct from previous_status
"""


def candle_gaps(lake: DataFrame) -> DataFrame:
    """Unbroken runs of days without a candle, between two days that have one."""
    following = F.lead("event_date").over(Window.partitionBy("symbol").orderBy("event_date"))
    return (lake.select(*KEY).distinct().withColumn("next_day", following)
            .where(F.datediff("next_day", "event_date") > 1)
            .select("symbol", F.date_add("event_date", 1).alias("first_missing"), F.date_sub("next_day", 1).alias("last_missing"),
                    (F.datediff("next_day", "event_date") - 1).cast("long").alias("missing_days")))


def explain_candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gap in a symbol's candles, split by whether the pair was trading.

    Gaps and listing states are joined as spans and the days they share are counted, so
    no gap is expanded into days."""
    gaps = candle_gaps(candle_loads(spark, data_dir))
    states = listing_changes(trading_pairs_history(spark, data_dir)).select(
        F.col("symbol").alias("pair"), "changed_on", "status", "until")
    shared = F.datediff(F.least("last_missing", F.date_sub("until", 1)), F.greatest("first_missing", "changed_on")) + 1
    days = lambda state: F.coalesce(F.sum(F.when(state, shared)), F.lit(0)).cast("long")
    split = (gaps.join(states, (F.col("symbol") == F.col("pair")) & (F.col("changed_on") <= F.col("last_missing"))
                       & (F.col("until").isNull() | (F.col("until") > F.col("first_missing"))), "left")
             .groupBy("symbol", "first_missing", "last_missing", "missing_days")
             .agg(days(F.col("status") == "TRADING").alias("lost_days"), days(F.col("status") != "TRADING").alias("closed_days")))
    return split.withColumn("unknown_days", F.col("missing_days") - F.col("lost_days") - F.col("closed_days"))


EXPLAIN_CANDLE_GAPS_SQL = """
with days as (select distinct symbol, event_date from candle_loads),
gaps as (select symbol, event_date + 1 as first_missing, next_day - 1 as last_missing from (
           select *, lead(event_date) over (partition by symbol order by event_date) as next_day from days)
         where next_day > event_date + 1),
missing as (select *, cast(unnest(generate_series(first_missing, last_missing, interval 1 day)) as date) as day from gaps),
states as (select symbol, valid_from, max(status) as status from trading_pairs_history group by 1, 2),
known as (select m.*, s.status from missing m asof left join states s on m.symbol = s.symbol and m.day >= s.valid_from)
select symbol, first_missing, last_missing, count(*) as missing_days, count(*) filter (where status = 'TRADING') as lost_days,
       count(*) filter (where status <> 'TRADING') as closed_days, count(*) filter (where status is null) as unknown_days
from known group by 1, 2, 3
"""
