"""Approximate jobs against brute-force exact answers."""

import os

from pyspark.sql import functions as F

from candlelake.operators.dedup import current_candles
from candlelake.plans import reshape
from candlelake.sources.tables import candle_loads


def test_approx_quantiles_are_actual_values_within_rank_error(spark, sf001):
    got = {r.symbol: r for r in reshape.approx_close_quantiles(spark, sf001).collect()}
    closes = {}
    for r in current_candles(candle_loads(spark, sf001)).select("symbol", "close").collect():
        if r.close is not None:
            closes.setdefault(r.symbol, []).append(r.close)
    for sym, row in got.items():
        vals = sorted(closes.get(sym, []))
        assert row.n == len(vals)
        if not vals:
            assert row.approx_median is None and row.approx_p90 is None
            continue
        for q, v in ((0.5, row.approx_median), (0.9, row.approx_p90)):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - q * len(vals)) for k in ranks) <= max(1, 0.01 * len(vals))


def test_approx_distinct_symbols_within_tolerance(spark):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        got = {r.month: r for r in reshape.approx_distinct_symbols_per_month(spark, d).collect()}
        exact = (candle_loads(spark, d).groupBy(F.trunc("event_date", "month").alias("month"))
                 .agg(F.countDistinct("symbol").alias("n"), F.count(F.lit(1)).alias("rows")).collect())
        assert len(exact) == len(got)
        for e in exact:
            g = got[e.month]
            assert g.rows == e.rows
            assert abs(g.approx_symbols - e.n) <= (1 if e.n < 20 else 0.05 * e.n)
