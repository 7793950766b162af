"""Compaction and fetch planning on small tables that the tests build."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlelake import schema as S
from candlelake.plans import history, lake, signals, upkeep
from candlelake.sources import store
from tests.oracle import rows_of

DAY = dt.date(2024, 1, 31)


def candles(spark, loads, days=(0, 1, 40)):
    """Made-up candles of two pairs, each row twice."""
    rows = [(load, symbol, DAY + dt.timedelta(days=d), *[float(load + d)] * 6, 1, 1.0, 1.0)
            for load in loads for symbol in ("AUSDT", "BUSDT") for d in days]
    return spark.createDataFrame(rows * 2, S.CANDLE_LOADS)


def filled_lake(spark, root, grain="month"):
    paths = lake.Paths(root, grain)
    for load in (1, 2, 3):
        store.append(candles(spark, [load]), paths.lake, paths.lake_layout)
    return paths, rows_of(store.read_table(spark, paths.lake, paths.lake_layout))


@pytest.mark.parametrize("grain", ["month", "day"])
def test_compaction_keeps_all_rows_and_has_nothing_to_do_again(spark, workdir, grain):
    paths, before = filled_lake(spark, workdir, grain)
    pin = store.create_pin(spark, paths.pins, store.read_table(spark, paths.lake, paths.lake_layout))
    first = {r.month: r for r in upkeep.compact(spark, paths).collect()}
    now = store.read_table(spark, paths.lake, paths.lake_layout)
    assert rows_of(now) == before
    assert rows_of(store.as_of_pin(now, pin)) == [r for r in before if r[0] == 1]
    assert {m: r.n_rows for m, r in first.items()} == {dt.date(2024, 1, 1): 12, dt.date(2024, 2, 1): 12, dt.date(2024, 3, 1): 12}
    assert all(r.files_before >= 3 and r.files_after == 1 for r in first.values())
    again = upkeep.compact(spark, paths).collect()
    assert all(r.files_before == r.files_after == 1 for r in again)


def test_large_partitions_keep_several_files(spark, workdir):
    paths, before = filled_lake(spark, workdir)
    report = upkeep.compact(spark, paths, file_rows=7).collect()
    assert all(1 <= r.files_after <= 2 for r in report)
    assert rows_of(store.read_table(spark, paths.lake, paths.lake_layout)) == before
    assert all(r.files_before == r.files_after for r in upkeep.compact(spark, paths, file_rows=7).collect())


def test_appending_loads_apart_leaves_the_files_of_single_appends(spark, workdir):
    paths, before = filled_lake(spark, f"{workdir}/single")
    once = lake.Paths(f"{workdir}/once")
    rows = candles(spark, [3, 1, 2])
    assert store.append(rows, once.lake, once.lake_layout, apart="load_id") == {"rows": 36}
    assert rows_of(store.read_table(spark, once.lake, once.lake_layout)) == before
    assert rows_of(upkeep.file_counts(spark, once)) == rows_of(upkeep.file_counts(spark, paths))
    stored = spark.read.parquet(once.lake).groupBy("event_month", F.col("_metadata.file_name").alias("file"))
    loads = stored.agg(F.collect_set("load_id").alias("loads")).orderBy("event_month", "file").collect()
    assert [r.loads for r in loads] == [[1], [2], [3]] * 3


def test_values_with_many_rows_and_null_are_dealt_too(spark):
    rows = spark.range(90).select("id", F.when(F.col("id") < 80, F.col("id") % 2).alias("load_id"))
    dealt = store.one_value_a_task(rows, "load_id", task_rows=15)
    assert rows_of(dealt) == rows_of(rows)
    tasks = dealt.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct(F.coalesce("load_id", F.lit(-1))).alias("n"))
    assert {r.n for r in tasks.collect()} == {1} and tasks.count() == 7
    assert store.one_value_a_task(rows.limit(0), "load_id").count() == 0


def test_filling_the_lake_takes_no_more_jobs_for_more_loads(spark, workdir):
    def jobs(n):
        candles(spark, range(n)).write.parquet(f"{workdir}/{n}/candle_loads.parquet")
        spark.sparkContext.setJobGroup(f"{workdir}-{n}", "compaction")
        try:
            report = upkeep.compact_lake(spark, f"{workdir}/{n}").collect()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert [(r.n_rows, r.files_before, r.files_after) for r in report] == [(4 * n, n, 1)] * 3
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{workdir}-{n}"))

    assert jobs(12) <= jobs(2) + 5


@pytest.mark.parametrize("after_stop", ["compact", "retract"])
def test_a_stop_while_partitions_are_replaced_loses_nothing(spark, workdir, monkeypatch, after_stop):
    paths, before = filled_lake(spark, workdir)

    def stopped(spark, paths, stage):
        """Stop when one month is already gone from the lake."""
        gone = f"{paths.lake}/event_month=2024-01-01"
        spark.createDataFrame([], "symbol string").write.mode("overwrite").parquet(gone)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(upkeep, "publish_compacted", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            upkeep.compact(spark, paths)
    assert rows_of(store.read_table(spark, paths.lake, paths.lake_layout)) != before
    if after_stop == "compact":
        upkeep.compact(spark, paths)
    else:
        history.retract(spark, 2, paths)
        before = [r for r in before if r[0] != 2]
    assert rows_of(store.read_table(spark, paths.lake, paths.lake_layout)) == before


def test_next_fetch_starts_at_the_first_unsettled_day(spark):
    at = lambda day, hour=12: dt.datetime(2024, 3, day, hour)
    tickers = spark.createDataFrame(
        [(9, at(10), s, "1", "1", "1", v, 0, 1, 1) for s, v in
         [("AUSDT", "5"), ("BUSDT", "50"), ("NEWUSDT", "7"), ("LATEUSDT", "1"), ("AEUR", "99"), ("XUSDT", "much"), ("AUSDT", "4")]]
        + [(8, at(9), "OLDUSDT", "1", "1", "1", "9", 0, 1, 1)], S.TICKER_SNAPSHOTS)
    runs = spark.createDataFrame([(1, at(5), "success"), (2, at(9), "success")], "load_id long, started_at timestamp, status string")
    days = [(1, "AUSDT", d) for d in range(1, 6)] + [(2, "AUSDT", d) for d in (7, 8, 9)] + [(1, "BUSDT", 4), (2, "BUSDT", 8)]
    days += [(2, "LATEUSDT", 12)]  # a first candle after today
    loads = spark.createDataFrame([(n, s, dt.date(2024, 3, d)) for n, s, d in days], "load_id long, symbol string, event_date date")
    got = {r.symbol: tuple(r) for r in upkeep.next_fetch(tickers, loads, runs, history=8).collect()}
    march = lambda d: dt.date(2024, 3, d)
    assert got == {
        "BUSDT": (1, "BUSDT", march(5), 6, 5),        # days 4 and 8 are settled
        "NEWUSDT": (2, "NEWUSDT", march(3), 8, 8),    # never loaded: the whole history
        "AUSDT": (3, "AUSDT", march(5), 6, 4),        # day 5 was loaded on day 5, day 6 never, day 9 on day 9
        "LATEUSDT": (4, "LATEUSDT", march(10), 1, 1),
    }
    assert upkeep.next_fetch(tickers.limit(0), loads, runs).count() == 0


def test_series_jobs_accept_empty_and_level_series(spark):
    day = lambda k: dt.date(2024, 1, 1) + dt.timedelta(days=k)
    level = spark.createDataFrame([(s, day(k), 5.0) for s in "AB" for k in range(40)], "symbol string, event_date date, close double")
    assert {(r.macd, r.signal_line, r.signal) for r in signals.convergence(level).collect()} == {(0.0, 0.0, None)}
    assert rows_of(signals.correlations(signals.daily_returns(level))) == [("A", "B", 39, None)]
    assert signals.convergence(level.limit(0)).count() == 0
    assert signals.correlations(signals.daily_returns(level.limit(0))).count() == 0


def test_correlations_do_not_depend_on_how_symbols_are_dealt(spark, sf001):
    from candlelake.operators.dedup import current_candles
    from candlelake.sources.tables import candle_loads
    returns = signals.daily_returns(current_candles(candle_loads(spark, sf001)).where(F.col("symbol") < "M"))
    whole = rows_of(signals.correlations(returns, block_symbols=10_000))
    assert len(whole) > 50 and rows_of(signals.correlations(returns, block_symbols=5)) == whole
