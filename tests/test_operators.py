"""Operators on small rows built by the tests, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlelake.operators import calendar as C, checks, dedup, reconcile, reshape

LAKE_DDL = ("load_id bigint, symbol string, event_date date, open double, high double, low double, close double, "
            "volume double, quote_asset_volume double, number_of_trades bigint, taker_buy_base double, "
            "taker_buy_quote double")
D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def lake(spark, rows):
    return spark.createDataFrame(rows, LAKE_DDL)


def test_current_candles_latest_load_then_greatest_values(spark):
    rows = [
        (1, "AUSDT", D1, 1.0, 2.0, 0.5, 1.5, 10.0, 15.0, 3, 5.0, 7.0),
        (2, "AUSDT", D1, 1.0, 2.0, 0.5, 1.6, 10.0, 16.0, 3, 5.0, 8.0),   # later load wins
        (2, "AUSDT", D1, 1.0, 2.0, 0.5, None, 10.0, 99.0, 3, 5.0, 8.0),  # NULL close ranks lowest
        (1, "AUSDT", D2, 1.0, 2.0, 0.5, 1.5, 10.0, 15.0, 3, 5.0, 7.0),
        (1, "AUSDT", D2, 1.0, 2.0, 0.5, 1.5, 10.0, 15.0, 3, 5.0, 7.0),   # repeated row
        (1, "ausdt ", D2, 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, 9, 9.0, 9.0),   # case and space distinguish
    ]
    got = {(r.symbol, r.event_date): r for r in dedup.current_candles(lake(spark, rows), keep_load_id=True).collect()}
    assert len(got) == 3
    assert got[("AUSDT", D1)].load_id == 2 and got[("AUSDT", D1)].close == 1.6
    assert got[("AUSDT", D2)].close == 1.5 and got[("ausdt ", D2)].close == 9.0


def test_first_row_per_key_keeps_nulls(spark):
    df = spark.createDataFrame([(1, "a", 2), (1, "b", None), (2, None, 1)], "k int, e string, v int")
    got = dedup.first_row_per_key(df, ["k"], [F.col("v").desc_nulls_last()]).orderBy("k").collect()
    assert [tuple(r) for r in got] == [(1, "a", 2), (2, None, 1)]


def test_pivot_else_value_counts_zero(spark):
    # One value carries an apostrophe, as a pivot over free text must allow.
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red"), ("M", "bl'ue")], "size string, color string")
    got = {r.size: r for r in reshape.pivot(df, ["size"], F.col("color"), ["red", "blue"]).collect()}
    assert (got["S"].red, got["S"].blue, got["M"].red, got["M"].blue) == (1, 1, 1, 0)


def test_unpivot_keeps_nulls_and_lowercases_booleans(spark):
    df = spark.createDataFrame([(1, "a", True, 2.5), (2, None, None, None), (3, "c", False, 1e7)],
                               "id int, s string, b boolean, x double")
    got = reshape.unpivot_text(df, ["id"]).collect()
    assert len(got) == 9
    vals = {(r.id, r.field_name): r.value for r in got}
    assert vals[(1, "b")] == "true" and vals[(3, "b")] == "false" and vals[(2, "s")] is None
    assert vals[(3, "x")] == "10000000.0000000000"


def test_union_by_name_superset_and_first_type(spark):
    a = spark.createDataFrame([(1, "x", "3")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "red", 7)], "ID int, favorite_color string, favorite_number int")
    out = reshape.union_by_name({"t1": a, "t2": b})
    assert out.columns == ["_source", "id", "name", "favorite_number", "favorite_color"]
    assert dict(out.dtypes)["favorite_number"] == "string"
    rows = {r._source: r for r in out.collect()}
    assert rows["t2"].favorite_number == "7" and rows["t1"].favorite_color is None
    with pytest.raises(ValueError):
        reshape.union_by_name({"t1": a}, include=["id"], exclude=["name"])


def test_star_and_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "field_1 int, field_2 int, FIELD_3 int")
    assert reshape.star(df, ["field_3"]).columns == ["field_1", "field_2"]
    assert reshape.star(df, prefix="p_", suffix="_s").columns == ["p_field_1_s", "p_field_2_s", "p_FIELD_3_s"]
    with pytest.raises(ValueError):
        reshape.normalise_names(spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int"))


def test_value_frequencies_golden(spark):
    rows = [(c,) for c in "abcdef"] + [("g",)] * 5 + [(None,)]
    got = reshape.value_frequencies(spark.createDataFrame(rows, "field string"), "field").collect()
    assert got[0].field == "g" and got[0].n_rows == 5 and len(got) == 8


def test_set_difference_and_counts(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "k int, v string")
    got = sorted(tuple(r) for r in reconcile.set_difference(a, b).collect())
    assert got == [("a_minus_b", 2, "x"), ("b_minus_a", 3, "y")]
    c = {r.v: r for r in reconcile.equal_rowcount(a, b, ["v"]).collect()}
    assert (c[None].count_a, c[None].count_b, c[None].diff_count) == (2, 1, 1)
    assert (c["y"].count_a, c["y"].count_b) == (0, 1)
    f = {r.v: r.row_count_delta for r in reconcile.fewer_rows_than(a, b, ["v"]).collect()}
    assert f == {None: 1, "x": 1, "y": 0}


def test_compare_aggregates_percent_tolerance(spark):
    a = spark.createDataFrame([("s", 100.0), ("z", 0.0)], "g string, v double")
    b = spark.createDataFrame([("s", 95.0), ("z", 1.0)], "g string, v double")
    got = {r.g: r.passes for r in reconcile.compare_aggregates(a, b, ["g"], F.sum("v"), tolerance_percent=0.1).collect()}
    assert got == {"s": True, "z": False}


def test_checks_pass_and_fail(spark):
    df = spark.createDataFrame([(-1, "a"), (11, "b"), (5, ""), (None, "  ")], "id int, s string")
    assert checks.accepted_range(df, "id", -1, 11).count() == 0
    assert checks.accepted_range(df, "id", -1, 11, inclusive=False).count() == 2
    assert checks.empty_strings(df, "s").count() == 2
    assert checks.empty_strings(df, "s", trim_whitespace=False).count() == 1
    assert checks.expression_is_false(df, "id > 0").count() == 1  # NULL passes
    assert checks.not_accepted_values(df, "s", ["a", "zz"]).count() == 1


def test_not_null_proportion_and_at_least_one(spark):
    rows = [(1, i if i < 5 else None) for i in range(10)] + [(2, None)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r.proportion for r in checks.not_null_proportion(df, "v", ["g"], 0.6).collect()}
    assert got == {1: 0.5, 2: 0.0}
    assert [r.g for r in checks.at_least_one(df, "v", ["g"]).collect()] == [2]


def test_sequence_breaks_and_ranges(spark):
    df = spark.createDataFrame([("a", D1), ("a", D1), ("a", dt.date(2024, 1, 4)), ("b", D2)], "s string, d date")
    got = [tuple(r) for r in checks.sequence_breaks(df, "d", ["s"]).select("s", "d", "previous_d").collect()]
    assert got == [("a", dt.date(2024, 1, 4), D1)]
    ranges = spark.createDataFrame([(1, 1, 3), (1, 3, 5), (1, 4, 6), (2, 5, 5), (2, None, 9)], "p int, lo int, hi int")
    bad = sorted(((r.p, r.lo) for r in checks.ranges_overlap(ranges, "lo", "hi", ["p"]).collect()), key=str)
    assert bad == sorted([(1, 3), (2, None), (2, 5)], key=str)


def test_outliers_brute_force(spark):
    vals = [10.0] * 30 + [1000.0]
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(vals)], "g string, i int, v double")
    got = checks.outside_n_stdevs(df, "v", ["g"], 3.0, keep=["i"]).collect()
    import statistics
    m, s = statistics.mean(vals), statistics.stdev(vals)
    assert [r.i for r in got] == [i for i, v in enumerate(vals) if abs((v - m) / s) > 3]


def test_date_spine_golden(spark):
    got = C.date_spine(spark, dt.date(2018, 1, 1), dt.date(2018, 1, 10)).collect()
    assert len(got) == 9 and got[-1].date_day == dt.date(2018, 1, 9)
    assert C.date_spine(spark, D1, D1).count() == 0
    with pytest.raises(ValueError):
        C.generate_series(spark, 0)


def test_fiscal_years_have_52_or_53_weeks(spark):
    days = C.date_spine(spark, dt.date(2014, 1, 1), dt.date(2024, 1, 1))
    fy = C.fiscal_year_dates(days, 2014, 2023, year_end_month=1, week_start_day=1)
    sizes = fy.groupBy("fiscal_year_number").agg(F.count(F.lit(1)).alias("n"),
                                                  F.max("fiscal_week_of_year").alias("w")).collect()
    assert {r.n for r in sizes} <= {364, 371} and {r.w for r in sizes} <= {52, 53}
    assert any(r.w == 53 for r in sizes)
    ends = fy.select("fiscal_year_end_date").distinct().collect()
    assert all(r.fiscal_year_end_date.weekday() == 5 for r in ends)  # Saturday
    periods = C.fiscal_periods(fy).where(F.col("fiscal_week_of_year") == 53).select(
        "fiscal_period_number", "fiscal_quarter_number", "fiscal_period_of_quarter").distinct().collect()
    assert [tuple(r) for r in periods] == [(12, 4, 3)]


def test_column_contract_statuses(spark, workdir):
    from candlelake.plans.quality import checked_write
    df = spark.createDataFrame([(1, "a", 2.0)], "Load_Id bigint, extra string, symbol double")
    got = {r.column_name: r.status for r in checks.column_contract(
        df, [("load_id", "bigint"), ("symbol", "string"), ("event_date", "date")]).collect()}
    assert got == {"LOAD_ID": "ok", "SYMBOL": "type_mismatch", "EVENT_DATE": "missing", "EXTRA": "unexpected"}
    moved = spark.createDataFrame([("a", 1)], "symbol string, load_id bigint")
    got = {r.column_name: r.status for r in checks.column_contract(
        moved, [("load_id", "bigint"), ("symbol", "string")]).collect()}
    assert got == {"LOAD_ID": "position_mismatch", "SYMBOL": "position_mismatch"}
    with pytest.raises(ValueError):
        checked_write(df, workdir + "/refused")


def test_check_status_thresholds_and_kept_failures(spark, sf0001, workdir):
    from candlelake.plans.quality import build_validation_report
    from candlelake.sources.tables import candle_loads
    df = spark.createDataFrame([(0, "error"), (3, "error"), (3, "warn"), (20, "error")], "n int, sev string")
    got = [r.s for r in df.select(checks.check_status(F.col("n"), F.col("sev"), ">0", ">=10").alias("s")).collect()]
    assert got == ["pass", "warn", "warn", "error"]
    report = build_validation_report(candle_loads(spark, sf0001), failures_dir=workdir + "/failures")
    failing = {r.check_name: r.failures for r in report.where("failures > 0").collect()}
    for name, n in failing.items():
        assert spark.read.parquet(f"{workdir}/failures/{name}").count() == n


def test_ungrouped_neighbours_match_brute_force(spark):
    import random
    random.seed(3)
    keys = random.sample(range(100000), 2500) + [None, None]
    df = spark.createDataFrame([(k, k if k is None else k * 2) for k in keys], "k int, v int")
    prev = {r.k: r.previous_v for r in checks.neighbour_in_order(df, "v", ["k"], buckets=8).collect()
            if r.k is not None}
    nxt = {r.k: r.next_v for r in checks.neighbour_in_order(df, "v", ["k"], following=True, buckets=8).collect()
           if r.k is not None}
    ordered = sorted(k for k in keys if k is not None)
    assert prev == {k: (None if i == 0 else ordered[i - 1] * 2) for i, k in enumerate(ordered)}
    assert nxt == {k: (ordered[i + 1] * 2 if i + 1 < len(ordered) else None) for i, k in enumerate(ordered)}


def test_ungrouped_sequence_and_ranges(spark):
    days = [D1 + dt.timedelta(days=i) for i in range(300) if i not in (50, 51, 200)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = sorted(r.d for r in checks.sequence_breaks(df, "d", []).collect())
    assert got == [D1 + dt.timedelta(days=52), D1 + dt.timedelta(days=201)]
    ranges = spark.createDataFrame([(i * 10, i * 10 + 10) for i in range(200)] + [(5, 8)], "lo int, hi int")
    bad = sorted(r.lo for r in checks.ranges_overlap(ranges, "lo", "hi", []).collect())
    assert bad == [0]


def test_equality_failures_and_filtered_union(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (3, "z")], "k int, v string")
    assert reconcile.equality_failures(a, b).first().failures == 2 + 1
    u = reshape.union_by_name({"a": a, "b": b}, where="k > 1")
    assert sorted((r._source, r.k) for r in u.collect()) == [("a", 2), ("b", 3)]


def test_enforce_required_columns_keeps_rows_and_fails(spark, workdir):
    from candlelake.plans.quality import enforce_required_columns
    good = lake(spark, [(1, "AUSDT", D1, 1.0, 2.0, 0.5, 1.5, 10.0, 15.0, 3, 5.0, 7.0)])
    assert enforce_required_columns({"staging": good}).where("status = 'fail'").count() == 0
    bad = lake(spark, [(1, "AUSDT", D1, None, 2.0, 0.5, 1.5, 10.0, 15.0, 3, 5.0, 7.0),
                       (1, "AUSDT", D2, 1.0, 2.0, 0.5, 1.5, 10.0, 15.0, 3, 5.0, 7.0)])
    with pytest.raises(RuntimeError):
        enforce_required_columns({"staging": bad}, failures_dir=workdir + "/nulls")
    assert spark.read.parquet(workdir + "/nulls/staging/open").count() == 1


def test_equal_ranges_overlap_with_and_without_a_group(spark):
    df = spark.createDataFrame([("g", 1, 5), ("g", 1, 5), ("g", 5, 9), ("g", 20, 30)], "g string, lo int, hi int")
    for group in ([], ["g"]):
        assert [(r.lo, r.hi) for r in checks.ranges_overlap(df, "lo", "hi", group).collect()] == [(1, 5)]


def test_text_keys_are_ordered_in_buckets(spark):
    words = sorted({f"{k * 7919 % 1000:03d}-{chr(97 + k % 26)}" for k in range(300)} | {"", "é", "zz"}, key=lambda w: w.encode())
    df = spark.createDataFrame([(w, k) for k, w in enumerate(words)], "w string, k int")
    got = {r.k: r.previous_k for r in checks.neighbour_in_order(df, "k", ["w"], buckets=7).collect()}
    assert got == {k: k - 1 if k else None for k in range(len(words))}


def test_fractional_aggregates_are_compared_as_they_are(spark):
    a = spark.createDataFrame([("x", 100.9)], "g string, v double")
    b = spark.createDataFrame([("x", 100.1)], "g string, v double")
    assert not reconcile.compare_aggregates(a, b, ["g"], F.sum("v")).first().passes
    assert reconcile.compare_aggregates(a, b, ["g"], F.sum("v"), tolerance=1.0).first().passes


def test_fiscal_years_worked_out_by_hand(spark):
    """Weeks run Sunday to Saturday and the year ends on the Saturday nearest 31 January:
    3 Feb 2024 closes 53 weeks from 29 Jan 2023, 1 Feb 2025 closes 52 weeks."""
    import datetime as dt
    from candlelake.operators import calendar as C
    days = C.date_spine(spark, dt.date(2022, 1, 1), dt.date(2027, 1, 1), "day")
    rows = C.fiscal_year_dates(days, 2022, 2026, 1, 1, 1).collect()
    years = {r.fiscal_year_number: (r.fiscal_year_start_date, r.fiscal_year_end_date) for r in rows}
    assert years[2023] == (dt.date(2023, 1, 29), dt.date(2024, 2, 3))
    assert years[2024] == (dt.date(2024, 2, 4), dt.date(2025, 2, 1))
    assert max(r.fiscal_week_of_year for r in rows if r.fiscal_year_number == 2023) == 53
    assert max(r.fiscal_week_of_year for r in rows if r.fiscal_year_number == 2024) == 52
