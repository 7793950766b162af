"""Writers and incremental jobs: idempotence, restarts and pins."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlelake import schema as S
from candlelake.operators.dedup import current_candles
from candlelake.plans import lake as L
from candlelake.sources import store
from candlelake.sources.tables import candle_loads, kline_responses, load_runs, ticker_snapshots
from candlelake.streaming import klines as stream
from tests.oracle import rows_of


def inputs(spark, d):
    return ticker_snapshots(spark, d), kline_responses(spark, d), load_runs(spark, d)


def test_ingest_is_idempotent_and_pins_once(spark, sf001, workdir):
    paths = L.Paths(workdir)
    first = L.run_ingest(spark, *inputs(spark, sf001), paths)
    assert first["rows"] > 0 and first["pin"] is not None
    before = rows_of(store.read_table(spark, paths.lake, paths.lake_layout))
    again = L.run_ingest(spark, *inputs(spark, sf001), paths)
    assert again["rows"] == 0 and again["pin"] is None
    assert rows_of(store.read_table(spark, paths.lake, paths.lake_layout)) == before
    assert store.create_pin(spark, paths.pins, candle_loads(spark, sf001)) == first["pin"]
    lake = store.read_table(spark, paths.lake, paths.lake_layout)
    assert lake.count() == store.as_of_pin(lake, first["pin"]).count() + store.since_pin(lake, first["pin"]).count()


def test_day_grain_lake_matches_month_grain(spark, sf0001, workdir):
    month, day = L.Paths(workdir + "-m"), L.Paths(workdir + "-d", grain="day")
    L.run_ingest(spark, *inputs(spark, sf0001), month)
    L.run_ingest(spark, *inputs(spark, sf0001), day)
    assert rows_of(store.read_table(spark, month.lake, month.lake_layout)) == \
        rows_of(store.read_table(spark, day.lake, day.lake_layout))
    assert glob.glob(day.lake.replace("file:", "") + "/event_date=*/*.parquet")


def test_pin_on_empty_lake_fails(spark, workdir):
    empty = spark.createDataFrame([], S.CANDLE_LOADS)
    with pytest.raises(RuntimeError):
        store.create_pin(spark, workdir + "/pins", empty)


def test_upsert_one_load_at_a_time_equals_batch_and_repeats_change_nothing(spark, sf001, workdir):
    lake = candle_loads(spark, sf001)
    ids = sorted(r.load_id for r in lake.select("load_id").distinct().collect())
    paths = L.Paths(workdir)
    for i in ids:
        L.upsert_fact(spark, lake.where(F.col("load_id") == i), paths)
    one_by_one = rows_of(L.fact_view(store.read_table(spark, paths.fact, paths.fact_layout)))
    L.upsert_fact(spark, lake.where(F.col("load_id") == ids[0]), paths)
    L.upsert_fact(spark, lake, paths)
    assert rows_of(L.fact_view(store.read_table(spark, paths.fact, paths.fact_layout))) == one_by_one
    expected = rows_of(current_candles(lake).select(*S.LAKE_COLUMNS, F.lit(1).cast("int").alias("row_num")))
    assert one_by_one == expected


def test_upsert_refuses_keyless_rows(spark, sf0001, workdir):
    bad = candle_loads(spark, sf0001).limit(3).withColumn("symbol", F.lit(None).cast("string"))
    with pytest.raises(RuntimeError):
        L.upsert_fact(spark, bad, L.Paths(workdir))


def test_sync_appends_only_new_loads(spark, sf001, workdir):
    lake = candle_loads(spark, sf001)
    ids = sorted(r.load_id for r in lake.select("load_id").distinct().collect())
    paths = L.Paths(workdir)
    _, n1 = L.sync_to_warehouse(spark, lake.where(F.col("load_id") == ids[0]), paths)
    appended, n2 = L.sync_to_warehouse(spark, lake, paths)
    _, n3 = L.sync_to_warehouse(spark, lake, paths)
    assert n1 + n2 == lake.count() and n3 == 0
    assert rows_of(appended) == rows_of(lake.where(F.col("load_id") != ids[0]))


def test_source_without_event_date_uses_open_time(spark):
    src = spark.createDataFrame([(1, "AUSDT", 1704067199999, 1.0)], "load_id bigint, symbol string, open_time bigint, open double")
    row = L.conform_source(src).first()
    assert str(row.event_date) == "2023-12-31" and row.high is None


def test_staging_rebuild_replaces(spark, sf0001, workdir):
    paths = L.Paths(workdir)
    lake = candle_loads(spark, sf0001)
    L.rebuild_staging(spark, lake, paths)
    again = L.rebuild_staging(spark, lake, paths)
    assert rows_of(again) == rows_of(lake)


def test_refresh_resumes_after_a_stop(spark, sf001, workdir):
    one_pass = L.Paths(workdir + "-a")
    L.refresh(spark, *inputs(spark, sf001), one_pass)
    stopped = L.Paths(workdir + "-b")
    assert L.refresh(spark, *inputs(spark, sf001), stopped, max_runs=1) == 1
    assert L.refresh(spark, *inputs(spark, sf001), stopped) >= 1
    assert L.refresh(spark, *inputs(spark, sf001), stopped) == 0
    def read(p):
        return rows_of(store.read_table(spark, p.fact, p.fact_layout))

    assert read(one_pass) == read(stopped)
    reports = spark.read.parquet(stopped.reports)
    assert reports.select("model", "column_name").distinct().count() == 22


def test_export_writes_one_csv_with_header(spark, sf001, workdir):
    path = workdir + "/csv"
    L.export_csv(L.latest_history(*inputs(spark, sf001)), path)
    parts = glob.glob(path.replace("file:", "") + "/part-*.csv")
    assert len(parts) == 1
    with open(parts[0]) as f:
        assert f.readline().strip().split(",") == L.EXPORT_COLUMNS


def _land(src_file, folder, pieces):
    """Split one landed responses file into several files of the same layout."""
    table = pq.read_table(src_file)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // pieces)
    names = []
    for i in range(pieces):
        name = os.path.join(folder, f"kline_responses-{i}.parquet")
        names.append((name, table.slice(i * size, size)))
    return names


def test_stream_restart_and_batching_do_not_change_the_result(spark, sf001, workdir):
    local = workdir.replace("file:", "")
    landing = local + "/landing"
    files = _land(os.path.join(sf001, "kline_responses.parquet"), landing, 3)
    pq.write_table(files[0][1], files[0][0])
    paths = stream.StreamPaths(workdir + "/s1")
    stream.run_stream(spark, landing, paths)
    for name, t in files[1:]:
        pq.write_table(t, name)
    stream.run_stream(spark, landing, paths)
    stream.run_stream(spark, landing, paths)
    restarted = rows_of(stream.read_candles(spark, paths))
    single = stream.StreamPaths(workdir + "/s2")
    stream.run_stream(spark, landing, single, max_files_per_trigger=1)
    assert rows_of(stream.read_candles(spark, single)) == restarted
    from tests.oracle import sql_rows
    assert restarted == sql_rows(sf001, stream.STREAM_KLINES_TO_FACT_SQL)


def test_ledger_bootstraps_from_an_existing_lake(spark, sf0001, workdir):
    paths = L.Paths(workdir)
    rows = L.ingest_rows(*inputs(spark, sf0001))
    store.create_if_absent(spark, paths.lake, paths.lake_layout)
    before = store.append(rows, paths.lake, paths.lake_layout)["rows"]
    assert before > 0 and not store.path_exists(spark, paths.ledger)
    again = L.run_ingest(spark, *inputs(spark, sf0001), paths)
    assert again["rows"] == 0
    assert store.read_table(spark, paths.lake, paths.lake_layout).count() == before


def _tables(spark, p):
    return {name: rows_of(store.read_table(spark, getattr(p, name), layout)) for name, layout in (
        ("lake", p.lake_layout), ("warehouse", L.WAREHOUSE), ("fact", p.fact_layout), ("quarantine", L.QUARANTINE))
    } | {"pin": spark.read.parquet(p.pins).select("load_id").first()[0]}


@pytest.mark.parametrize("step", ["create_pin", "sync_to_warehouse", "rebuild_staging", "upsert_fact"])
def test_refresh_repairs_a_stop_after_any_step(spark, sf0001, workdir, monkeypatch, step):
    whole, stopped = L.Paths(workdir + "-a"), L.Paths(workdir + "-b")
    L.refresh(spark, *inputs(spark, sf0001), whole)
    owner = store if step == "create_pin" else L
    original = getattr(owner, step)

    def stop(*args, **kwargs):
        original(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(owner, step, stop)
        with pytest.raises(KeyboardInterrupt):
            L.refresh(spark, *inputs(spark, sf0001), stopped)
    L.refresh(spark, *inputs(spark, sf0001), stopped)
    assert _tables(spark, stopped) == _tables(spark, whole)


def test_failed_checks_leave_the_fact_alone(spark, sf0001, workdir, monkeypatch):
    paths = L.Paths(workdir)
    ticker, responses, runs = inputs(spark, sf0001)
    L.refresh(spark, ticker, responses, runs, paths)
    before = rows_of(store.read_table(spark, paths.fact, paths.fact_layout))
    paths.progress += "-again"  # the same loads once more
    original = L.rebuild_staging

    def spoiled(spark, source, paths):  # the NULL is made up for the test
        return original(spark, source.withColumn("close", F.lit(None).cast("double")), paths)

    monkeypatch.setattr(L, "rebuild_staging", spoiled)
    with pytest.raises(RuntimeError, match="not-null"):
        L.refresh(spark, ticker, responses, runs, paths)
    assert rows_of(store.read_table(spark, paths.fact, paths.fact_layout)) == before
    assert glob.glob(paths.failures.replace("file:", "") + "/*/staging/close/*.parquet")


def test_large_partitions_are_written_by_several_tasks(spark, workdir):
    rows = spark.range(400_000, numPartitions=4).select(
        F.lit(1).cast("bigint").alias("load_id"), F.sha2(F.col("id").cast("string"), 256).alias("symbol"),
        F.lit("2024-01-05").cast("date").alias("event_date"), *[F.rand(k).alias(c) for k, c in enumerate(S.LAKE_COLUMNS[2:])])
    rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in S.CANDLE_LOADS.fields])
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    try:
        for name, layout in (("month", store.dated(S.CANDLE_LOADS)), ("load", L.WAREHOUSE)):
            store.append(rows, f"{workdir}/{name}", layout)
            assert len(glob.glob(f"{workdir}/{name}/*/*.parquet".replace("file:", ""))) > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_stream_reads_a_folder_table_and_repeats_a_batch(spark, sf001, workdir):
    landing = workdir + "/landing"
    responses = kline_responses(spark, sf001)
    responses.repartition(3).write.parquet(f"{landing}/kline_responses.parquet")
    paths = stream.StreamPaths(workdir + "/s")
    stream.run_stream(spark, landing, paths)
    assert rows_of(stream.read_candles(spark, paths)) == rows_of(stream.stream_klines_to_fact(spark, sf001))
    kept = spark.read.parquet(paths.quarantine).count()
    stream.upsert_batch(spark, spark.read.parquet(f"{landing}/kline_responses.parquet"), paths, 0)
    assert spark.read.parquet(paths.quarantine).count() == kept > 0


def test_an_append_stopped_half_way_is_repeated_whole(spark, sf0001, workdir, monkeypatch):
    whole, stopped = L.Paths(workdir + "-a"), L.Paths(workdir + "-b")
    L.run_ingest(spark, *inputs(spark, sf0001), whole)

    def some_rows(rows, paths):
        store.append(rows.where("symbol < 'M'"), paths.lake, paths.lake_layout)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(L, "append_to_lake", some_rows)
        with pytest.raises(RuntimeError):
            L.run_ingest(spark, *inputs(spark, sf0001), stopped)
    assert store.read_table(spark, stopped.lake, stopped.lake_layout).count() > 0
    L.run_ingest(spark, *inputs(spark, sf0001), stopped)
    read = lambda p: rows_of(store.read_table(spark, p.lake, p.lake_layout))
    assert read(stopped) == read(whole)


def test_the_lake_refuses_a_table_that_breaks_its_contract(spark, sf0001, workdir):
    from candlelake.sources.tables import candle_loads
    paths, rows = L.Paths(workdir), candle_loads(spark, sf0001)
    for wrong in (rows.withColumn("close", rows.close.cast("string")), rows.drop("volume"), rows.withColumnRenamed("open", "first")):
        with pytest.raises(ValueError):
            L.append_to_lake(wrong, paths)
    assert not store.path_exists(spark, paths.lake)


def test_incomplete_candles_are_set_aside_and_never_replace_complete_ones(spark, workdir):
    day = dt.date(2024, 1, 1)
    row = lambda load, close, volume=1.0: (load, "AB", day, 1.0, 1.0, 1.0, close, volume, 1.0, 1, 1.0, 1.0)
    paths = L.Paths(workdir)
    for load in ([row(1, 2.0), row(1, None)], [row(2, None, None)], [row(3, 4.0)]):
        L.publish_complete(spark, spark.createDataFrame(load, S.CANDLE_LOADS), paths)
    assert [(r.load_id, r.close) for r in store.read_table(spark, paths.fact, paths.fact_layout).collect()] == [(3, 4.0)]
    assert sorted((r.load_id, r.missing) for r in store.read_table(spark, paths.incomplete, L.INCOMPLETE).collect()) == [
        (1, ["close"]), (2, ["close", "volume"])]
