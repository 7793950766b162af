"""Expectations: a passing and a failing case each, on rows built here."""

import datetime as dt
import random

from pyspark.sql import functions as F

from candlelake.operators import expectations as X


def frame(spark):
    rows = [(1, "a", 0.0, 1.0, dt.date(2024, 1, 1)), (2, "b", 1.0, 0.0, dt.date(2024, 1, 2)),
            (3, "c", 0.5, 0.5, dt.date(2024, 1, 2)), (4, "c", 0.5, 0.5, dt.date(2024, 1, 5)),
            (5, None, None, None, None)]
    return spark.createDataFrame(rows, "idx int, s string, a double, b double, d date")


def test_row_counts_and_values(spark):
    df = frame(spark)
    assert X.row_count_between(df, 1, 5).count() == 0 and X.row_count_between(df, 6).count() == 1
    assert X.row_count_equal(df, 5).count() == 0
    assert X.values_unique(df, "s").count() == 1
    assert X.values_not_null(df, "s").count() == 1 and X.values_not_null(df, "s", "idx < 5").count() == 0
    assert X.values_null(df, "a", "idx = 5").count() == 0
    assert X.values_in_set(df, "s", ["a", "b", "c"]).count() == 0 and X.values_in_set(df, "s", ["a"]).count() == 3
    assert X.values_not_in_set(df, "s", ["z"]).count() == 0
    assert X.values_between(df, "a", 0, 1).count() == 0 and X.values_between(df, "a", 0, 1, strictly=True).count() == 2
    assert X.lengths_equal(df, "s", 1).count() == 0


def test_patterns(spark):
    # Made-up addresses and postal codes for the test.
    df = spark.createDataFrame([("ab@x.test", "12345"), ("no-at", "1234")], "email string, zip string")
    assert X.match_patterns(df, "email", ["@"]).count() == 1
    assert X.match_patterns(df, "zip", [r"^\d{5}$", "^1"], match_on="all").count() == 1
    assert X.not_match_patterns(df, "email", ["@", "x"], match_on="any").count() == 1
    assert X.not_match_patterns(df, "email", ["@", "zz"], match_on="all").count() == 1
    assert X.match_patterns(df, "email", ["%@%"], like=True).count() == 1
    assert X.match_patterns(df, "email", ["AB@"], flags="i").count() == 1


def test_distinct_and_statistics(spark):
    df = frame(spark)
    assert X.distinct_count_equal(df, "s", 3).count() == 0 and X.distinct_count_greater_than(df, "s", 3).count() == 1
    assert X.distinct_values_vs_set(df, "s", ["a", "b", "c", "c"], "equal").count() == 0
    assert [r.value for r in X.distinct_values_vs_set(df, "s", ["a", "z"], "contain").collect()] == ["z"]
    assert X.unique_share_between(df, "s", 0.75, 0.75).count() == 0
    assert X.mean_between(df, "a", 0.5, 0.5).count() == 0 and X.median_between(df, "a", 0.6).count() == 1
    assert X.quantile_between(df, "a", 0.5, 0.5, 0.5).count() == 0
    assert X.sum_between(df, "a", 2, 2).count() == 0 and X.max_between(df, "a", max_value=0.9).count() == 1
    assert X.most_common_in_set(df, "s", ["c"]).count() == 0 and X.most_common_in_set(df, "s", ["a"]).count() == 1


def test_pairs_records_and_sums(spark):
    df = frame(spark)
    assert X.pair_greater_than(df, "a", "b", or_equal=True).count() == 1
    assert X.pair_equal(df, "a", "b").count() == 2
    assert X.pair_in_set(df, "s", "a", [("a", 0.0), ("b", 1.0), ("c", 0.5)]).count() == 0
    assert X.unique_within_record(df, ["a", "b"]).count() == 2
    assert X.multicolumn_sum_equal(df, ["a", "b"], 4.0).count() == 0
    assert X.multicolumn_sum_equal(df, ["a", "b"], 4.0, group_by=["s"]).count() == 4
    assert X.compound_unique(df, ["s", "a"]).count() == 1


def test_ordered_checks_ungrouped_match_brute_force(spark):
    random.seed(7)
    vals = [(i, random.choice([random.random(), None]) if i % 11 == 0 else random.random()) for i in range(3000)]
    df = spark.createDataFrame(vals, "k int, v double")
    got = {r.k: r.previous_v for r in X.previous_in_order(df, "v", "k", buckets=16).collect()}
    expected = {k: (vals[k - 1][1] if k > 0 else None) for k, _ in vals}
    assert got == expected
    inc = spark.createDataFrame([(i, float(i // 2)) for i in range(100)], "k int, v double")
    assert X.values_increasing(inc, "v", "k", strictly=False).count() == 0
    assert X.values_increasing(inc, "v", "k").count() == 50
    assert X.values_increasing(inc, "v", "k", strictly=False, decreasing=True).count() == 49


def test_recency_and_completeness(spark):
    df = frame(spark)
    as_of = F.lit(dt.datetime(2024, 1, 6))
    assert X.recent_data(df, "d", as_of, "day", 2).count() == 0
    assert X.recent_data(df, "d", F.lit(dt.datetime(2024, 1, 6, 12)), "day", 1).count() == 1
    assert X.recent_data(df.where("idx > 10"), "d", as_of).count() == 1
    missing = sorted(r.period for r in X.data_for_every_period(df, "d").collect())
    assert missing == [dt.date(2024, 1, 3), dt.date(2024, 1, 4)]
    assert [r.period for r in X.data_for_every_period(df, "d", interval=2).collect()] == [dt.date(2024, 1, 3)]
    per = X.data_for_every_period(df, "d", group_by=["s"]).collect()
    assert [(r.s, r.period) for r in per] == [("c", dt.date(2024, 1, 2) + dt.timedelta(days=i)) for i in (1, 2)]


def test_table_shape_and_cross_table(spark):
    df = frame(spark)
    assert X.column_exists(df, "IDX", 1) and not X.column_exists(df, "idx", 2)
    assert X.column_count_between(df, 5, 5) and X.columns_match(df, ["idx", "s", "a", "b", "d"], "ordered")
    assert X.columns_match(df, ["zz"], "not_contain") and X.column_type_in(df, "a", ["DOUBLE", "float"])
    other = df.where("idx <= 3")
    assert X.row_count_equal_other(df, other).count() == 1
    assert X.row_count_equal_other(df, df.union(df), factor=0.5).count() == 0
    short = abs(df.agg(F.sum("a")).first()[0] - other.agg(F.sum("a")).first()[0])
    assert X.aggregate_equal_other(df, other, F.sum("a"), tolerance=short).count() == 0
    assert X.aggregate_equal_other(df, other, F.sum("a"), tolerance=short - 0.25).count() == 1
    assert X.distinct_count_equal_other(df, other, "s").count() == 0
