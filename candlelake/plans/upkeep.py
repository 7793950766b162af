"""Jobs that keep the lake complete and in few files: what to fetch next, and compaction."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.plans.lake import Paths, finish_compaction, note_compaction, publish_compacted
from candlelake.session import new_work_dir
from candlelake.sources import store, ticker
from candlelake.sources.tables import candle_loads, load_runs, ticker_snapshots

# --- the next fetch -------------------------------------------------------------------


def next_fetch(tickers: DataFrame, lake: DataFrame, runs: DataFrame, n: int = 50, history: int = 730) -> DataFrame:
    """For each of the latest snapshot's top `n` pairs the earliest day to request candles
    from, the candles that takes (``candles``) and how many of them are missing (``needed``).

    A day is settled once a run that started on a later day has loaded it; a candle loaded
    on its own day is unfinished. Only the last `history` days count, and none before the
    symbol's first candle. Settled days are gathered per chosen symbol, at most `history`."""
    snapshot = tickers.where(F.col("load_id") == tickers.agg(F.max("load_id")).scalar())
    today = snapshot.agg(F.max(F.to_date("fetched_at"))).scalar()
    started = runs.groupBy("load_id").agg(F.max(F.to_date("started_at")).alias("started"))
    top = ticker.top_pairs(snapshot, n).select("rank", "symbol").withColumn("today", today)
    earliest = F.date_sub("today", history - 1)
    settled = (F.col("started") > F.col("event_date")) & (F.col("event_date") >= earliest) & (F.col("event_date") < F.col("today"))
    known = (lake.select("load_id", "symbol", "event_date").join(top.select("symbol", "today"), "symbol")
             .join(started, "load_id", "left").groupBy("symbol")
             .agg(F.min("event_date").alias("first"), F.collect_set(F.when(settled, F.col("event_date"))).alias("settled")))
    start = F.least("today", F.greatest(earliest, "first"))
    missing = F.array_except(F.sequence(start, "today"), F.coalesce("settled", F.array().cast("array<date>")))
    return (top.join(known, "symbol", "left").withColumn("missing", missing)
            .select("rank", "symbol", F.array_min("missing").alias("fetch_from"),
                    (F.date_diff("today", F.array_min("missing")) + 1).alias("candles"), F.size("missing").alias("needed")))


def plan_next_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many candles the next run must request per top pair to fill gaps and unfinished days."""
    return next_fetch(ticker_snapshots(spark, data_dir), candle_loads(spark, data_dir), load_runs(spark, data_dir))


PLAN_NEXT_FETCH_SQL = r"""
with snap as (select * from ticker_snapshots where load_id = (select max(load_id) from ticker_snapshots)),
t as (select cast(max(fetched_at) as date) as today from snap),
v as (select symbol, max(cast(trim(quote_volume, ' ') as double)) as v from snap
      where symbol like '%USDT' and regexp_full_match(trim(quote_volume, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') group by symbol),
top as (select symbol, row_number() over (order by v desc, symbol) as rank from v qualify rank <= 50),
span as (select rank, top.symbol, today, least(today, greatest(today - 729, (select min(event_date) from candle_loads c where c.symbol = top.symbol))) as start
         from top, t),
days as (select rank, symbol, today, cast(unnest(generate_series(start, today, interval 1 day)) as date) as day from span),
open as (select * from days d where day = today or not exists (
           select 1 from candle_loads c join load_runs r using (load_id)
           where c.symbol = d.symbol and c.event_date = d.day and cast(r.started_at as date) > d.day))
select cast(rank as integer) as rank, symbol, min(day) as fetch_from, cast(today - min(day) + 1 as integer) as candles,
       cast(count(*) as integer) as needed from open group by rank, symbol, today
"""

# --- compaction -----------------------------------------------------------------------


def file_counts(spark: SparkSession, paths: Paths) -> DataFrame:
    """Rows and data files of every partition of the lake. Only file footers are read."""
    key = paths.lake_layout.partition
    stored = spark.read.schema(paths.lake_layout.stored()).parquet(paths.lake)
    return (stored.groupBy(key, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy(key).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("files")))


def compact(spark: SparkSession, paths: Paths, file_rows: int = 2_000_000) -> DataFrame:
    """Rewrite the lake's partitions that have more files than `file_rows` rows a file take.

    Returns month, n_rows, files_before and files_after. Rows keep their load ids, so the
    pinned state reads as before. The due partitions are first copied aside and noted, then
    put back in few files. After a stop, the next compaction, ingest or retraction puts the
    copy back before it does anything else, so no row is lost or doubled. A second call
    finds nothing due, as that depends on rows and not on bytes."""
    finish_compaction(spark, paths)
    key, counted = paths.lake_layout.partition, f"{paths.compactions}-counts/{uuid.uuid4().hex[:12]}"
    wanted = F.ceil(F.col("n_rows") / file_rows)
    file_counts(spark, paths).withColumn("wanted", wanted).write.parquet(counted)
    before = spark.read.parquet(counted)
    due = before.where("files > wanted").select(F.col(key).alias("due"), "wanted")
    if not due.isEmpty():
        stage = f"{paths.stage}/compact-{uuid.uuid4().hex[:12]}"
        stored = spark.read.schema(paths.lake_layout.stored()).parquet(paths.lake)
        stored.join(F.broadcast(due), F.col(key).eqNullSafe(F.col("due"))).drop("due").write.parquet(stage)
        note_compaction(spark, paths, stage, "copied")
        publish_compacted(spark, paths, stage)
        store.remove_own_folder(spark, stage)
    after = file_counts(spark, paths).select(F.col(key).alias("part"), F.col("files").alias("now"))
    return (before.join(after, F.col(key).eqNullSafe(F.col("part"))).groupBy(F.trunc(key, "month").alias("month"))
            .agg(F.sum("n_rows").alias("n_rows"), F.sum("files").alias("files_before"), F.sum("now").alias("files_after")))


def compact_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the small files that one append per load leaves in a fresh lake. Every load
    gets its own files, but all are written at once, so the table is not read once per load."""
    paths = Paths(new_work_dir(spark, "compact"))
    store.create_if_absent(spark, paths.lake, paths.lake_layout)
    store.append(candle_loads(spark, data_dir), paths.lake, paths.lake_layout, apart="load_id")
    return compact(spark, paths)
