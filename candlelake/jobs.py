"""Catalogue of the jobs: every public ``(spark, data_dir)`` function of the
plan and streaming modules, by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

JOB_MODULES = [
    "candlelake.plans.dashboards", "candlelake.plans.landing", "candlelake.plans.quality",
    "candlelake.plans.reshape", "candlelake.plans.reconcile", "candlelake.plans.calendar",
    "candlelake.plans.metrics", "candlelake.plans.lake", "candlelake.plans.history",
    "candlelake.plans.signals", "candlelake.plans.upkeep",
    "candlelake.streaming.klines", "candlelake.streaming.tickers", "candlelake.streaming.prices", "candlelake.streaming.answers",
]


def catalogue() -> dict[str, Callable]:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                jobs[attr] = fn
    return jobs
