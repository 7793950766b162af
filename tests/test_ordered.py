"""Global order over several parts, against plain Python on the same rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlelake.operators import ordered, reconcile


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    # a third of the values are equal, and one group holds most rows
    return [(k, "b" if k % 10 else "a", 0.0 if k % 3 == 0 else round(rng.gauss(0, 1), 3), None if k % 7 == 0 else rng.randint(0, 99))
            for k in range(900)]


@pytest.fixture(scope="module")
def table(spark, rows):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.createDataFrame(rows, "k int, g string, v double, w int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_ranks_cover_all_rows_in_order(table, rows):
    parts = ordered.sorted_parts(table, F.col("v"))
    sizes = [r["count"] for r in parts.groupBy("part").count().collect()]
    assert len(sizes) > 2 and max(sizes) < 500  # ties do not fill one part
    got = sorted(ordered.numbered(table, F.col("v")).select("rank", "v").collect())
    assert [tuple(r) for r in got] == list(enumerate(sorted(r[2] for r in rows), 1))


def test_quantiles_equal_those_of_the_whole_group(table, rows):
    got = {r["g"]: r for r in ordered.exact_quantiles(table, "v", "g", {"low": 0.05, "mid": 0.5, "top": 1.0}, ("worst", 20)).collect()}
    for g in "ab":
        v = np.sort([r[2] for r in rows if r[1] == g])
        assert got[g]["n"] == len(v)
        assert [got[g][c] for c in ("low", "mid", "top")] == pytest.approx(np.quantile(v, [0.05, 0.5, 1.0]))
        assert got[g]["worst"] == pytest.approx(v[:-(-len(v) // 20)].mean())
    assert ordered.exact_quantiles(table.limit(0), "v", "g", {"mid": 0.5}).count() == 0


def test_greatest_before_is_carried_across_parts(table, rows):
    got = {r["k"]: r["top"] for r in ordered.greatest_before(table, F.col("w"), [F.col("k")], "top").collect()}
    top = None
    for k, _, _, w in rows:
        assert got[k] == top, k
        top = w if top is None else top if w is None else max(top, w)


def test_checksums_find_the_parts_that_differ(spark):
    schema = "part int, x double, y double"
    left = spark.createDataFrame([(1, 1.0, None), (2, 1.0, 2.0), (2, 3.0, 4.0), (3, 1.0, 1.0), (None, 1.0, 1.0)], schema)
    right = spark.createDataFrame([(1, None, 1.0), (2, 3.0, 4.0), (2, 1.0, 2.0), (4, 1.0, 1.0), (None, 1.0, 1.0)], schema)
    assert {r["part"] for r in reconcile.parts_that_differ(left, right, "part", ["x", "y"]).collect()} == {1, 3, 4}
