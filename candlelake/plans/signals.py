"""What traders and risk desks read from the daily candles: trend signals per symbol and
how closely symbols move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.operators.dedup import current_candles
from candlelake.plans.dashboards import CURRENT_CANDLES_SQL
from candlelake.sources.tables import candle_loads

# --- moving average convergence -----------------------------------------------------


def convergence(closes: DataFrame, fast: int = 12, slow: int = 26, smooth: int = 9, tolerance: float = 1e-6) -> DataFrame:
    """Moving average convergence of (symbol, event_date, close), one row per day.

    ``macd`` is the `fast`-day exponential average of the close minus the `slow`-day one,
    ``signal_line`` the `smooth`-day average of that. ``signal`` says 'buy' where the gap
    between them turns positive and 'sell' where it turns negative. Values within
    `tolerance` of the close are rounding and count as 0. Averages depend on all earlier
    days, so one task takes a symbol's whole series: at most one row for each day.
    """
    def of_symbol(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("event_date", ignore_index=True)
        average = lambda values, n: values.ewm(span=n, adjust=False).mean()
        macd = average(days["close"], fast) - average(days["close"], slow)
        line = average(macd, smooth)
        macd, line, gap = (v.mask(v.abs() <= tolerance * days["close"].abs(), 0.0) for v in (macd, line, macd - line))
        side = np.sign(gap)
        turned = (side != 0) & (side != side.shift()) & (days.index > 0)
        signal = side.map({1.0: "buy", -1.0: "sell"}).where(turned, None)
        return days.assign(macd=macd, signal_line=line, signal=signal.astype(object).where(signal.notna(), None))

    return closes.where("close is not null").select("symbol", "event_date", "close").groupBy("symbol").applyInPandas(
        of_symbol, "symbol string, event_date date, close double, macd double, signal_line double, signal string")


def trading_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy and sell marks where a symbol's moving average convergence crosses its signal line."""
    return convergence(current_candles(candle_loads(spark, data_dir)))


TRADING_SIGNALS_SQL = f"""
with recursive days as materialized (
  select symbol, event_date, close, row_number() over (partition by symbol order by event_date) as n
  from ({CURRENT_CANDLES_SQL}) where close is not null),
averages as (
  select symbol, n, close as fast, close as slow, cast(0 as double) as line from days where n = 1
  union all
  select symbol, n, fast, slow, line + 0.2e0 * (fast - slow - line) from (
    select d.symbol, d.n, a.line, a.fast + 2e0 / 13 * (d.close - a.fast) as fast, a.slow + 2e0 / 27 * (d.close - a.slow) as slow
    from averages a join days d on d.symbol = a.symbol and d.n = a.n + 1)),
found as (
  select symbol, n, event_date, close, case when abs(fast - slow) > 1e-6 * close then fast - slow else 0 end as macd,
         case when abs(line) > 1e-6 * close then line else 0 end as signal_line,
         case when abs(fast - slow - line) > 1e-6 * close then sign(fast - slow - line) else 0 end as side
  from averages join days using (symbol, n))
select symbol, event_date, close, macd, signal_line,
       case when n > 1 and side <> lag(side) over (partition by symbol order by n)
            then case side when 1 then 'buy' when -1 then 'sell' end end as signal
from found
"""

# --- correlation of returns -----------------------------------------------------------


def daily_returns(candles: DataFrame) -> DataFrame:
    """symbol, event_date and ``r``, the change of the close since the calendar day before;
    days without such a change have no row."""
    in_time = Window.partitionBy("symbol").orderBy("event_date")
    before = F.when(F.date_add(F.lag("event_date").over(in_time), 1) == F.col("event_date"), F.lag("close").over(in_time))
    return (candles.withColumn("before", before).where("before > 0 and close is not null and symbol is not null")
            .select("symbol", "event_date", (F.col("close") / F.col("before") - 1).alias("r")))


def correlations(returns: DataFrame, least_days: int = 30, block_symbols: int = 64) -> DataFrame:
    """Pearson correlation of every two symbols' returns over their common days, of which
    there must be at least `least_days`; NULL where a symbol's returns are all equal there.

    Symbols are dealt into blocks of about `block_symbols`, and each task gets two blocks'
    series. Rows move once for each block, not once for each partner, and days are matched
    inside the task as columns of numbers.
    """
    series = returns.groupBy("symbol").agg(F.collect_list(F.struct("event_date", "r")).alias("days"))
    blocks = F.ceil(returns.agg(F.count_distinct("symbol")).scalar() / block_symbols)
    dealt = series.withColumn("own", F.pmod(F.xxhash64("symbol"), blocks)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def of_blocks(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("symbol", ignore_index=True)
        dates = {day: k for k, day in enumerate({d["event_date"] for days in rows["days"] for d in days})}
        values = np.full((len(rows), len(dates)), np.nan)
        for k, days in enumerate(rows["days"]):
            values[k, [dates[d["event_date"]] for d in days]] = [d["r"] for d in days]
        own, within, found = rows["own"].to_numpy(), rows["low"][0] == rows["high"][0], []
        for k in range(len(rows) - 1):
            partners = np.arange(k + 1, len(rows))
            if not within:  # pairs inside a block belong to the task that has it alone
                partners = partners[own[partners] != own[k]]
            held = ~np.isnan(values[k])
            y = values[partners][:, held]
            common = ~np.isnan(y)
            n = common.sum(axis=1)
            partners, y, common, n = (v[n >= least_days] for v in (partners, y, common, n))
            if not len(n):
                continue
            x = np.where(common, values[k, held], np.nan)
            level = (np.nanmax(x, axis=1) == np.nanmin(x, axis=1)) | (np.nanmax(y, axis=1) == np.nanmin(y, axis=1))
            x, y = (np.where(common, v - np.nanmean(v, axis=1, keepdims=True), 0) for v in (x, y))
            spread = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
            r = np.divide((x * y).sum(axis=1), spread, out=np.full(len(n), np.nan), where=~level & (spread > 0))
            found.append((np.full(len(n), k), partners, n, r))
        a, b, n, r = map(np.concatenate, zip(*found)) if found else np.zeros((4, 0), dtype=int)
        symbols = rows["symbol"].to_numpy()
        return pd.DataFrame({"symbol_a": symbols[a], "symbol_b": symbols[b], "days": n, "correlation": r})

    pairs = dealt.groupBy("low", "high").applyInPandas(
        of_blocks, "symbol_a string, symbol_b string, days bigint, correlation double")
    return pairs.withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which symbols move together: how far a basket of them spreads risk."""
    return correlations(daily_returns(current_candles(candle_loads(spark, data_dir))))


RETURN_CORRELATIONS_SQL = f"""
with cur as ({CURRENT_CANDLES_SQL}),
r as (select c.symbol, c.event_date, c.close / p.close - 1 as r
      from cur c join cur p on p.symbol = c.symbol and p.event_date = c.event_date - 1
      where p.close > 0 and c.close is not null)
select a.symbol as symbol_a, b.symbol as symbol_b, count(*) as days,
       case when min(a.r) < max(a.r) and min(b.r) < max(b.r) then corr(a.r, b.r) end as correlation
from r a join r b on a.event_date = b.event_date and a.symbol < b.symbol
group by all having count(*) >= 30
"""
