"""Column helpers against goldens and brute-force Python."""

import datetime as dt
import math

from pyspark.sql import functions as F

from candlelake.functions import arith, dates as D, keys, text, urls


def one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


def test_surrogate_key_goldens(spark):
    got = one(spark, [("a", "b", "c"), ("a", None, "c")], "c1 string, c2 string, c3 string",
              keys.surrogate_key([F.col("c1"), F.col("c2"), F.col("c3")]).alias("k"))
    assert [r.k for r in got] == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_slugify_golden():
    assert text.slugify("0Hell0 world-hi") == "_0hell0_world_hi"
    assert text.slugify("Quote  Volume--USD") == "quote_volume_usd"


def test_url_parts(spark):
    rows = [("https://api.x.test:8443/api/v3/klines?symbol=A&limit=5",),
            ("api.x.test/path/?limit=",), ("android-app://com.app/p#frag",), ("host-only",),
            ("http://h/p?xlimit=3&limit=7",), (None,)]
    got = one(spark, rows, "u string", urls.url_host(F.col("u")).alias("h"), urls.url_path(F.col("u")).alias("p"),
              urls.url_parameter(F.col("u"), "limit").alias("v"))
    assert [tuple(r) for r in got] == [
        ("api.x.test:8443", "api/v3/klines", "5"), ("api.x.test", "path/", None),
        ("com.app", "/com.app/p#frag", None), ("host-only", "", None), ("h", "p", "7"), (None, None, None)]


def test_safe_arithmetic_goldens(spark):
    got = one(spark, [(1, None, 3), (None, None, 2), (None, None, None)], "a int, b int, c int",
              arith.safe_add([F.col("a"), F.col("b"), F.col("c")]).alias("add"),
              arith.safe_subtract([F.col("a"), F.col("b"), F.col("c")]).alias("sub"))
    assert [(r.add, r.sub) for r in got] == [(4, -2), (2, -2), (0, 0)]
    got = one(spark, [(6, 0), (0, 5), (None, 2), (3, None)], "n int, d int",
              arith.safe_divide(F.col("n"), F.col("d")).alias("r"))
    assert [r.r for r in got] == [None, 0.0, None, None]


def test_width_bucket_goldens(spark):
    got = one(spark, [(190000.0,), (399999.99,), (400000.0,), (610000.0,)], "x double",
              arith.width_bucket(F.col("x"), 200000, 600000, 4).alias("b"))
    assert [r.b for r in got] == [0, 2, 3, 5]


def test_haversine_goldens(spark):
    row = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    r = row.select(arith.haversine_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("mi"),
                   arith.haversine_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d"), "km").alias("km")).first()
    assert round(r.mi) == 267 and round(r.km) == 430


def test_convert_units_rounds_once(spark):
    got = one(spark, [(4_999_999.9999,), (-5_005_000.0,), (None,)], "x double",
              arith.convert_units(F.col("x"), 0.000001, 2).alias("m"))
    assert [None if r.m is None else float(r.m) for r in got] == [5.0, -5.01, None]


def test_calendar_goldens(spark):
    rows = [(dt.date(2020, 11, 29),), (dt.date(2020, 12, 1),)]
    c = F.col("d")
    got = one(spark, rows, "d date", D.day_name(c, short=False).alias("name"), D.day_of_week(c).alias("dow"),
              D.day_of_week(c, iso=True).alias("iso"), F.dayofyear(c).alias("doy"), D.week_start(c).alias("ws"),
              D.week_end(c).alias("we"), D.iso_week_start(c).alias("iws"), D.iso_week_end(c).alias("iwe"),
              D.week_of_year(c).alias("wk"))
    assert tuple(got[0]) == ("Sunday", 1, 7, 334, dt.date(2020, 11, 29), dt.date(2020, 12, 5),
                             dt.date(2020, 11, 23), dt.date(2020, 11, 29), 48)
    assert tuple(got[1]) == ("Tuesday", 3, 2, 336, dt.date(2020, 11, 29), dt.date(2020, 12, 5),
                             dt.date(2020, 11, 30), dt.date(2020, 12, 6), 49)


def test_epochs_zones_and_rounding(spark):
    df = spark.createDataFrame([(1623076520,)], "s bigint").select(D.from_epoch(F.col("s")).alias("ts"))
    r = df.select("ts", D.to_wall_clock(F.col("ts")).alias("la"), D.nearest_midnight(F.col("ts")).alias("utc_day"),
                  D.nearest_midnight(D.to_wall_clock(F.col("ts")).cast("timestamp")).alias("la_day"),
                  D.to_epoch_seconds(F.col("ts")).alias("back")).first()
    assert r.ts == dt.datetime(2021, 6, 7, 14, 35, 20)
    assert r.la == dt.datetime(2021, 6, 7, 7, 35, 20)
    assert r.utc_day == dt.datetime(2021, 6, 8) and r.la_day == dt.datetime(2021, 6, 7)
    assert r.back == 1623076520


def test_periods_crossed(spark):
    got = one(spark, [(dt.date(2021, 1, 31), dt.date(2021, 2, 1)), (dt.date(2021, 1, 3), dt.date(2021, 1, 4))],
              "a date, b date", D.months_between(F.col("a"), F.col("b")).alias("m"),
              D.weeks_between(F.col("a"), F.col("b")).alias("w"), D.days_between(F.col("a"), F.col("b")).alias("d"))
    assert [tuple(r) for r in got] == [(1, 1, 1), (0, 1, 1)]


def test_regexp_position_brute_force(spark):
    import re
    # Made-up bodies for the test, including a body with no match and a NULL.
    bodies = ['[[1234567890123,"1"],[1234567890124,"2"]]', '{"code":-1121,"msg":"x"}', "[]", "[[1234567890123,",
              None, 'aa"code":5 "code":6']
    df = spark.createDataFrame([(b,) for b in bodies], "b string")
    got = df.select(text.regexp_position(F.col("b"), r'"code":-?[0-9]+').alias("e"),
                    text.regexp_position(F.col("b"), r"\[[0-9]{13},", occurrence=2).alias("s"),
                    text.regexp_position(F.col("b"), r'"code":[0-9]', occurrence=2).alias("e2")).collect()

    def nth(s, pat, n):
        if s is None:
            return None
        found = list(re.finditer(pat, s))
        return found[n - 1].start() + 1 if len(found) >= n else 0

    for b, r in zip(bodies, got):
        assert (r.e, r.s, r.e2) == (nth(b, r'"code":-?[0-9]+', 1), nth(b, r"\[[0-9]{13},", 2),
                                    nth(b, r'"code":[0-9]', 2))


def test_positions_count_characters_beyond_the_basic_plane(spark):
    from candlelake.functions.text import regexp_position
    df = spark.createDataFrame([("\U0001F600\U0001F600ab ab",)], "t string")
    assert [r[0] for r in df.select(F.explode(F.array(
        regexp_position(F.col("t"), "ab"), regexp_position(F.col("t"), "ab", 2), regexp_position(F.col("t"), "x")))).collect()] == [3, 6, 0]
