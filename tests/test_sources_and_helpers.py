"""Readers of seeds, shards and landed JSON; small helpers."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from candlelake.functions import dates as D
from candlelake.operators import aggregates, calendar as C, reshape
from candlelake.sources import tables, ticker


def local(path: str) -> str:
    return path.replace("file:", "")


def test_read_seed(spark, workdir):
    folder = local(workdir) + "/seed"
    os.makedirs(folder)
    with open(folder + "/valid_domains.csv", "w") as f:
        f.write("valid_domain,rank\nexample.test,1\n,2\n")
    rows = tables.read_seed(spark, folder, "valid_domain string, rank int").collect()
    assert [tuple(r) for r in rows] == [("example.test", 1), (None, 2)]


def test_read_shards_unions_matching_tables(spark, workdir):
    for day, rows in [("20180101", [(1, "play")]), ("20180102", [(2, "pause"), (3, "play")]),
                      ("20180103", [(4, "stop")])]:
        spark.createDataFrame(rows, "user_id int, event string").write.parquet(f"{workdir}/data_events_{day}")
    spark.createDataFrame([(9,)], "x int").write.parquet(f"{workdir}/other_table")
    out = tables.read_shards(spark, f"{workdir}/data_events_*", exclude="20180103")
    assert out.columns == ["_source", "user_id", "event"]
    assert sorted(r._source for r in out.collect()) == ["data_events_20180101", "data_events_20180102",
                                                        "data_events_20180102"]


def test_read_landed_ticker_json(spark, workdir):
    folder = local(workdir) + "/ticker"
    os.makedirs(folder)
    # A made-up 24-hour ticker array as an exchange lands it.
    snapshot = [{"symbol": "AAAUSDT", "lastPrice": "1.5", "priceChangePercent": "-2.0", "volume": "10",
                 "quoteVolume": "15.0", "openTime": 1, "closeTime": 2, "count": 7, "extra": "x"},
                {"symbol": "BBBBTC", "lastPrice": "2", "quoteVolume": "", "openTime": 1, "closeTime": 2, "count": 1}]
    with open(folder + "/snapshot.json", "w") as f:
        json.dump(snapshot, f)
    rows = ticker.read_landed_json(spark, folder).orderBy("symbol").collect()
    assert [r.symbol for r in rows] == ["AAAUSDT", "BBBBTC"] and rows[1].quote_volume == ""
    parsed = ticker.parse(ticker.read_landed_json(spark, folder).withColumn("load_id", F.lit(1))
                          .withColumn("fetched_at", F.current_timestamp())).orderBy("symbol").collect()
    assert parsed[0].quote_volume == 15.0 and parsed[1].quote_volume is None


def test_value_frequencies_default_and_limit(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",)], "v string")
    assert [tuple(r) for r in reshape.value_frequencies(df, "v", max_records=1).collect()] == [(1, "b", 2)]
    empty = df.where("v = 'z'")
    assert [tuple(r) for r in reshape.value_frequencies(empty, "v", default=["none"]).collect()] == [(1, "none", 0)]


def test_aggregates_and_percentiles(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 2.0), ("x", 4.0), ("y", 10.0)], "g string, v double")
    got = {r.g: r.value for r in aggregates.grouped_aggregate(df, "sum(v)", ["g"], "v > 1").collect()}
    assert got == {"x": 6.0, "y": 10.0}
    med = {r.g: r["v_p0.5"] for r in aggregates.median(df, "v", ["g"]).collect()}
    assert med == {"x": 2.0, "y": 10.0}
    assert aggregates.percentile_cont(df, "v", 0.5).first()[0] == 3.0
    assert aggregates.group_by_first(df, 1, F.count(F.lit(1)).alias("n")).count() == 2


def test_base_dates_and_offsets(spark):
    got = C.base_dates(spark, n_dateparts=3, as_of=dt.date(2024, 3, 1)).collect()
    assert [r.date_day for r in got] == [dt.datetime(2024, 2, 27), dt.datetime(2024, 2, 28),
                                         dt.datetime(2024, 2, 29), dt.datetime(2024, 3, 1)]
    r = spark.range(1).select(D.yesterday(F.lit(dt.date(2024, 3, 1))).alias("y"),
                              D.tomorrow(F.lit(dt.date(2024, 2, 28))).alias("t"),
                              D.n_days_ago(7, F.lit(dt.date(2024, 1, 3))).alias("a"),
                              D.periods_since(F.lit(dt.date(2024, 1, 31)), F.lit(dt.date(2024, 2, 1)), "month").alias("m"),
                              D.periods_since(F.lit(dt.date(2024, 1, 31)), F.lit(dt.date(2024, 2, 1)), "year").alias("yr"),
                              ).first()
    assert (r.y, r.t, r.a, r.m, r.yr) == (dt.date(2024, 2, 29), dt.date(2024, 2, 29), dt.date(2023, 12, 27), 1, 0)


def test_tables_are_found_by_name_in_any_case(spark, workdir):
    for name in ("candles_2023", "Candles_2024", "old_candles"):
        spark.range(2).write.parquet(f"{workdir}/{name}")
    names = lambda df: {r.table_name: r["count"] for r in df.groupBy("table_name").count().collect()}
    assert names(tables.read_tables_like(spark, workdir, "CANDLES%")) == {"candles_2023": 2, "candles_2024": 2}
    assert names(tables.read_tables_like(spark, workdir, "%candles%", exclude="%_2_23")) == {"candles_2024": 2, "old_candles": 2}


def test_hourly_spines(spark):
    first = dt.datetime(2024, 3, 1, 22, tzinfo=dt.timezone.utc)
    hours = C.date_spine(spark, first, first + dt.timedelta(hours=2, minutes=30), "hour")
    assert [r.h for r in hours.selectExpr("date_format(date_hour, 'dd HH:mm') h").collect()] == ["01 22:00", "01 23:00", "02 00:00"]
    assert C.base_dates(spark, n_dateparts=3, as_of=dt.date(2024, 3, 1), datepart="hour").count() == 27
