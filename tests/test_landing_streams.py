"""Streams over landed files: the order of arrival, repeats and restarts change nothing."""

import datetime as dt

from candlelake import schema as S
from candlelake.streaming import answers, prices
from tests.oracle import rows_of

START = dt.datetime(2024, 1, 31, 22)


def land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def ticker(load, minutes, symbol, price="1", volume="1"):
    return load, START + dt.timedelta(minutes=minutes), symbol, price, "1", "1", volume, 0, 1, 1


def test_hours_are_current_after_every_batch(spark, workdir):
    """Made-up prices that land late, twice, and as text that is no number."""
    first = [ticker(1, 10, "A", "3"), ticker(1, 50, "A", "5"), ticker(1, 130, "A", "7"), ticker(1, 10, "B", "n/a")]
    second = [ticker(1, 10, "A", "3"), ticker(2, 5, "A", "4"), ticker(2, 50, "A", "6"), ticker(2, 20, "A", None)]
    hour = lambda h: START + dt.timedelta(hours=h)
    run = lambda: rows_of(prices.run_hourly_prices(spark, f"{workdir}/in", f"{workdir}/out", "ticker_snapshots*/*.parquet"))
    land(spark, first, S.TICKER_SNAPSHOTS, f"{workdir}/in", "ticker_snapshots_1")
    assert run() == [("A", hour(0), 3, 5, 3, 5, 2), ("A", hour(2), 7, 7, 7, 7, 1)]
    land(spark, second, S.TICKER_SNAPSHOTS, f"{workdir}/in", "ticker_snapshots_2")
    want = [("A", hour(0), 4, 6, 3, 6, 3), ("A", hour(2), 7, 7, 7, 7, 1)]
    assert run() == want
    prices.update_hours(spark, spark.createDataFrame(second, S.TICKER_SNAPSHOTS), f"{workdir}/out")  # a batch that runs again
    assert run() == want


def test_a_late_response_takes_its_pair_off_the_list(spark, workdir):
    """Made-up responses: unusable, empty, late, and for a pair that was not selected."""
    def response(n, load, symbol, body, status=200, minutes=1):
        return n, load, symbol, "https://api.example/klines", START + dt.timedelta(minutes=minutes), status, body

    def run(wait="0 hours"):
        return rows_of(answers.run_watch(spark, f"{workdir}/in", f"{workdir}/out", wait,
                                         "ticker_snapshots*/*.parquet", "kline_responses*/*.parquet"))

    land(spark, [response(1, 1, "AUSDT", "[[1]]"), response(2, 1, "AUSDT", None, 500), response(3, 1, "BUSDT", "[]")],
         S.KLINE_RESPONSES, f"{workdir}/in", "kline_responses_1")  # responses can land before the snapshot
    land(spark, [ticker(2, 600, "AUSDT")], S.TICKER_SNAPSHOTS, f"{workdir}/in", "ticker_snapshots_0")
    assert run() == [(2, "AUSDT", 0)]
    land(spark, [ticker(1, 0, s) for s in ("AUSDT", "BUSDT", "CUSDT", "CUSDT", "AEUR")],
         S.TICKER_SNAPSHOTS, f"{workdir}/in", "ticker_snapshots_1")
    assert run() == [(1, "AUSDT", 2), (1, "CUSDT", 0), (2, "AUSDT", 0)]
    assert run("1 hour") == [(1, "AUSDT", 2), (1, "CUSDT", 0)]  # the second run may still be answered
    land(spark, [response(4, 1, "CUSDT", "[]"), response(5, 1, "AEUR", "{}"), response(6, 2, "AUSDT", "[]")],
         S.KLINE_RESPONSES, f"{workdir}/in", "kline_responses_2")
    assert run() == [(1, "AUSDT", 2)]
    some = spark.read.schema(answers.FACTS).parquet(f"{workdir}/out/facts/batch=2").cache()
    some.count()
    answers.watch_batch(spark, some, f"{workdir}/out", 2)  # a batch that runs again
    assert run() == [(1, "AUSDT", 2)]
