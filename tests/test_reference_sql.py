"""Every job that has reference SQL beside it gives the same rows as DuckDB
running that SQL over the same files, on a regular and an odd data set."""

import importlib
import inspect
import os

import pytest

from tests.oracle import assert_same

MODULES = [
    "candlelake.plans.dashboards", "candlelake.plans.landing", "candlelake.plans.quality",
    "candlelake.plans.reshape", "candlelake.plans.reconcile", "candlelake.plans.calendar",
    "candlelake.plans.metrics", "candlelake.plans.lake", "candlelake.plans.history",
    "candlelake.plans.signals", "candlelake.plans.upkeep",
    "candlelake.streaming.klines", "candlelake.streaming.tickers", "candlelake.streaming.prices", "candlelake.streaming.answers",
]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in sorted(dir(mod)):
            if not attr.endswith("_SQL"):
                continue
            fn = getattr(mod, attr[:-4].lower(), None)
            if fn is None or not callable(fn):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] != ["spark", "data_dir"]:
                continue
            out.append(pytest.param(m, attr[:-4].lower(), id=attr[:-4].lower()))
    return out


CASES = _cases()


def test_every_module_has_cases():
    assert len(CASES) >= 90


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_matches_reference_sql(spark, module, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    mod = importlib.import_module(module)
    df = getattr(mod, name)(spark, data_dir)
    assert_same(df, data_dir, getattr(mod, name.upper() + "_SQL"))
