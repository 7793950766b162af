"""Plan properties: no Python in the hot path, filters reach the scan."""

import importlib

import pytest

from tests.test_reference_sql import CASES


@pytest.mark.parametrize("module,name", [c.values for c in CASES if not c.values[0].endswith(".lake")
                                          and ".streaming." not in c.values[0]])
def test_no_python_udf_or_cross_join_in_plan(spark, sf0001, module, name):
    df = getattr(importlib.import_module(module), name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_dashboard_slice_pushes_date_ranges(spark, sf0001):
    from candlelake.plans.dashboards import dashboard_slice
    plan = dashboard_slice(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_date,2024-01-01)" in plan


def test_dedup_combines_before_the_shuffle(spark, sf0001):
    from candlelake.operators.dedup import current_candles
    from candlelake.sources.tables import candle_loads
    plan = current_candles(candle_loads(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan


def test_catalogue_lists_every_job_with_a_summary():
    from candlelake.jobs import catalogue
    jobs = catalogue()
    assert len(jobs) >= 100
    assert {"market_share_top10", "daily_refresh", "stream_klines_to_fact", "top_pairs_churn"} <= set(jobs)
    assert all((fn.__doc__ or "").strip() for fn in jobs.values())


def test_each_landed_table_is_read_once(spark, sf0001):
    from candlelake.plans import landing, reshape

    def scans(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Relation [")

    assert scans(landing.ingest_run_report(spark, sf0001)) == 3
    assert scans(landing.top_pairs_churn(spark, sf0001)) == 2
    assert scans(reshape.pivot_candles_by_quote_asset(spark, sf0001)) == 2
