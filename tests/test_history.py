"""Candle history: revisions, retention and retraction against each other."""

import datetime as dt

from pyspark.sql import functions as F

from candlelake import schema as S
from candlelake.plans import history
from candlelake.plans.lake import LAKE_ROW, Paths, merge_fact, upsert_fact
from candlelake.sources import store
from tests.oracle import rows_of


def candles(spark, *rows):
    """Rows of (load_id, symbol, day, close); the other values follow the close."""
    return spark.createDataFrame([(load, symbol, dt.date.fromisoformat(day), *[close] * 6, None if close is None else int(close), close, close)
                                  for load, symbol, day, close in rows], S.CANDLE_LOADS)


def sample(spark):
    return candles(spark, (1, "AB", "2024-01-01", 1.0), (1, "AB", "2024-01-01", 1.0), (2, "AB", "2024-01-01", 1.0),
                   (3, "AB", "2024-01-01", 2.0), (4, "AB", "2024-01-01", None), (4, "AB", "2024-02-01", 5.0),
                   (2, "CD", "2024-01-02", 3.0), (4, "CD", "2024-01-02", 3.0), (3, "EF", "2024-01-03", 7.0))


def test_versions_open_only_when_a_candle_changes(spark):
    got = history.revisions(sample(spark)).where("symbol = 'AB' and event_date = '2024-01-01'").orderBy("version")
    assert [(r.version, r.valid_from_load, r.valid_to_load, r.close) for r in got.collect()] == [
        (1, 1, 3, 1.0), (2, 3, 4, 2.0), (3, 4, None, None)]


def test_history_grows_load_by_load(spark):
    lake, grown = sample(spark), None
    for load in (1, 2, 3, 4):
        rows = lake.where(F.col("load_id") == load)
        grown = history.revisions(rows) if grown is None else history.extend_revisions(grown, rows)
    assert rows_of(grown) == rows_of(history.revisions(lake))


def test_pruning_keeps_the_fact_and_the_pin(spark, workdir):
    lake, paths = sample(spark), Paths(workdir)
    pruned = history.prune_lake(spark, lake, f"{workdir}/once", paths.lake_layout, pin=2)
    again = history.prune_lake(spark, pruned, f"{workdir}/twice", paths.lake_layout, pin=2)
    assert rows_of(again) == rows_of(pruned) and pruned.count() == lake.count() - 1
    assert rows_of(merge_fact(pruned)) == rows_of(merge_fact(lake))
    assert rows_of(pruned.where("load_id <= 2")) == rows_of(lake.where("load_id <= 2"))
    empty = history.prune_lake(spark, lake.limit(0), f"{workdir}/none", paths.lake_layout)
    assert empty.count() == 0


def test_a_retracted_load_leaves_no_trace(spark, workdir):
    lake, paths = sample(spark), Paths(workdir)
    store.overwrite(lake, paths.lake, paths.lake_layout)
    upsert_fact(spark, lake, paths)
    changes = {(r.symbol, str(r.event_date)): (r.action, r.restored_load_id, r.close)
               for r in history.retract(spark, 4, paths).collect()}
    assert changes == {("AB", "2024-01-01"): ("restored", 3, 2.0), ("AB", "2024-02-01"): ("removed", None, None),
                       ("CD", "2024-01-02"): ("restored", 2, 3.0)}
    left = lake.where("load_id <> 4")
    assert rows_of(store.read_table(spark, paths.lake, paths.lake_layout)) == rows_of(left)
    assert rows_of(store.read_table(spark, paths.fact, paths.fact_layout).select(*LAKE_ROW)) == rows_of(merge_fact(left))
    assert history.retract(spark, 4, paths).count() == 0
    assert rows_of(store.read_table(spark, paths.fact, paths.fact_layout).select(*LAKE_ROW)) == rows_of(merge_fact(left))


def test_retraction_spares_other_loads_where_the_fact_lags(spark, workdir):
    lake, paths = sample(spark), Paths(workdir)
    newer = candles(spark, (5, "AB", "2024-02-01", 6.0), (5, "GH", "2024-02-02", 1.0))
    other = candles(spark, (3, "ZZ", "2024-02-03", 9.0))
    store.overwrite(lake.union(newer).union(other), paths.lake, paths.lake_layout)
    upsert_fact(spark, lake.union(other), paths)  # load 5 has not reached the fact yet
    history.retract(spark, 4, paths)
    fact = {(r.symbol, str(r.event_date)): r.load_id for r in store.read_table(spark, paths.fact, paths.fact_layout).collect()}
    assert fact == {("AB", "2024-01-01"): 3, ("AB", "2024-02-01"): 5, ("CD", "2024-01-02"): 2, ("EF", "2024-01-03"): 3,
                    ("ZZ", "2024-02-03"): 3}
    assert rows_of(store.read_table(spark, paths.lake, paths.lake_layout)) == rows_of(
        lake.where("load_id <> 4").union(newer).union(other))


def test_gaps_are_split_by_listing_state(spark):
    day = dt.date.fromisoformat
    lake = candles(spark, (1, "AB", "2024-01-01", 1.0), (1, "AB", "2024-01-11", 1.0), (1, "AB", "2024-01-12", 1.0))
    assert [tuple(r) for r in history.candle_gaps(lake).collect()] == [("AB", day("2024-01-02"), day("2024-01-10"), 9)]
    records = spark.createDataFrame([("AB", "TRADING", day("2024-01-04")), ("AB", "BREAK", day("2024-01-08")),
                                     ("AB", "BREAK", day("2024-01-09")), ("AB", "HALT", day("2024-01-08"))], S.TRADING_PAIRS_HISTORY)
    assert [(r.change, r.status, str(r.until)) for r in history.listing_changes(records).orderBy("changed_on").collect()] == [
        ("listed", "TRADING", "2024-01-08"), ("stopped", "HALT", "2024-01-09"), ("stopped", "BREAK", "None")]
