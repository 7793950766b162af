"""Invariants and property checks against brute force."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlelake.operators.dedup import current_candles
from candlelake.plans import dashboards
from candlelake.schema import LAKE_COLUMNS, TIE_BREAK

LAKE_DDL = ("load_id bigint, symbol string, event_date date, open double, high double, low double, close double, "
            "volume double, quote_asset_volume double, number_of_trades bigint, taker_buy_base double, "
            "taker_buy_quote double")

value = st.one_of(st.none(), st.sampled_from([0.0, 1.0, 1.5, 2.0, -1.0]))
row = st.tuples(st.integers(1, 3), st.sampled_from(["AUSDT", "BUSDT", "busdt"]),
                st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 1, 2)]),
                value, value, value, value, value, value, st.one_of(st.none(), st.integers(0, 3)), value, value)


def brute_force(rows):
    """Largest load id, then the greatest values in tie-break order, NULL lowest."""
    order = ["load_id", *TIE_BREAK]
    names = ["load_id", *LAKE_COLUMNS]
    best = {}
    for r in rows:
        rec = dict(zip(names, r))
        key = (rec["symbol"], rec["event_date"])
        rank = tuple((rec[c] is not None, rec[c] if rec[c] is not None else 0) for c in order)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, rec)
    return sorted(tuple(rec[c] for c in LAKE_COLUMNS) for _, rec in best.values())


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_current_candles_matches_brute_force(spark, rows):
    got = sorted(tuple(r) for r in current_candles(spark.createDataFrame(rows, LAKE_DDL)).collect())
    assert got == brute_force(rows)


def test_top10_shares_add_up(spark, sf001):
    rows = dashboards.market_share_top10(spark, sf001).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert math.isclose(sum(r.share_of_top10 for r in rows), 1.0, rel_tol=1e-9)
    assert all(r.share_of_market <= r.share_of_top10 + 1e-12 for r in rows)
    assert all(a.quote_volume >= b.quote_volume for a, b in zip(rows, rows[1:]))
