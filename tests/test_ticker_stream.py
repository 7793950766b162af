"""Volume alerts from snapshots that land one file at a time."""

import datetime as dt
import math
import random
import statistics

from candlelake import schema as S
from candlelake.streaming import tickers
from tests.oracle import rows_of


def snapshots():
    """Made-up snapshots of three pairs, with a jump now and then and some unusable volumes."""
    rng, out = random.Random(3), []
    for k in range(30):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(days=k)
        for symbol in "ABC":
            v = 1000 * math.exp(rng.gauss(0, 0.1)) * (50 if rng.random() < 0.1 else 1)
            text = rng.choice(["", None, "-5"]) if rng.random() < 0.1 else repr(v)
            out.append((k, at, symbol, "1", "1", "1", text, 0, 1, 1))
    return out


def expected(rows):
    alerts = []
    for symbol in "ABC":
        v = [(r[1], float(r[6])) for r in rows if r[2] == symbol and r[6] and float(r[6]) > 0]
        d = [math.log(b[1]) - math.log(a[1]) for a, b in zip(v, v[1:])]
        for k in range(7, len(d)):
            m, s = statistics.mean(d[k - 7:k]), statistics.stdev(d[k - 7:k])
            if abs(d[k] - m) > 3 * s:
                alerts.append((symbol, v[k + 1][0]))
    return sorted(alerts)


def test_alerts_do_not_depend_on_batches_or_restarts(spark, workdir):
    rows = snapshots()
    for k, (low, high) in enumerate([(0, 5), (5, 16), (14, 30)]):  # the last file repeats two snapshots
        some = spark.createDataFrame([r for r in rows if low <= r[0] < high], S.TICKER_SNAPSHOTS)
        some.coalesce(1).write.parquet(f"{workdir}/in/ticker_snapshots_{k}.parquet")
        got = tickers.run_alerts(spark, f"{workdir}/in", f"{workdir}/out", "ticker_snapshots*.parquet/*.parquet")
    want = expected(rows)
    assert len(want) > 2 and sorted((r.symbol, r.fetched_at) for r in got.collect()) == want
    before = rows_of(got)
    tickers.alert_batch(spark, some, f"{workdir}/out", 2)  # a batch that runs again replaces what it wrote
    assert rows_of(tickers.run_alerts(spark, f"{workdir}/in", f"{workdir}/out", "ticker_snapshots*.parquet/*.parquet")) == before
