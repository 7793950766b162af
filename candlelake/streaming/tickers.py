"""Alerts on traded volume as ticker snapshots land.

Snapshots are read as a file stream. Each micro-batch continues from a small table with
every symbol's last volumes, computes the changes in one window per symbol, and writes its
alerts and the next such table to folders of its own. A batch that runs again after a stop
starts from the same table and replaces its own folders, so no alert is raised twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake import schema as S
from candlelake.session import configure, new_work_dir
from candlelake.sources.store import path_exists
from candlelake.sources.ticker import decimal_or_null

VOLUMES = "symbol string, fetched_at timestamp, v double"
ALERTS = "symbol string, fetched_at timestamp, d double, m double, s double, z double"


def snapshot_volumes(rows: DataFrame) -> DataFrame:
    """One volume per symbol and snapshot: the largest that is decimal text above 0."""
    return (rows.select("symbol", "fetched_at", decimal_or_null(F.col("quote_volume")).alias("v")).where("v > 0")
            .groupBy("symbol", "fetched_at").agg(F.max("v").alias("v")))


def volume_changes(volumes: DataFrame, n: int = 7) -> DataFrame:
    """Each volume's logged change ``d``, the mean ``m`` and sample deviation ``s`` of the
    `n` changes before it (null if there are fewer), and ``z``, how many deviations it departs."""
    in_time = Window.partitionBy("symbol").orderBy("fetched_at")
    earlier = in_time.rowsBetween(-n, -1)
    whole = lambda c: F.when(F.count("d").over(earlier) == n, c)
    return (volumes.withColumn("d", F.ln("v") - F.lag(F.ln("v")).over(in_time))
            .withColumns({"m": whole(F.avg("d").over(earlier)), "s": whole(F.stddev_samp("d").over(earlier))})
            .withColumn("z", F.when(F.col("s") > 0, (F.col("d") - F.col("m")) / F.col("s"))))


def alert_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int, n: int = 7, limit: float = 3.0) -> None:
    """Write the batch's alerts and every symbol's last volumes. Snapshots not newer than
    the last one known of their symbol are repeats and change nothing."""
    before = f"{root}/volumes/{batch_id - 1}"
    known = spark.read.schema(VOLUMES).parquet(before) if path_exists(spark, before) else spark.createDataFrame([], VOLUMES)
    last = known.groupBy("symbol").agg(F.max("fetched_at").alias("last"))
    new = snapshot_volumes(batch).join(last, "symbol", "left").where("last is null or fetched_at > last").drop("last")
    volumes = known.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True))).persist()
    try:
        alerts = volume_changes(volumes, n).where(F.col("new") & (F.abs("z") > limit))
        alerts.select("symbol", "fetched_at", "d", "m", "s", "z").write.mode("overwrite").parquet(f"{root}/alerts/batch={batch_id}")
        newest = Window.partitionBy("symbol").orderBy(F.desc("fetched_at"))
        (volumes.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= n + 1)
         .select("symbol", "fetched_at", "v").write.mode("overwrite").parquet(f"{root}/volumes/{batch_id}"))
    finally:
        volumes.unpersist()


def run_alerts(spark: SparkSession, source_dir: str, root: str, glob: str = "ticker_snapshots*.parquet") -> DataFrame:
    """Process every landed snapshot file not yet processed, then return all alerts so far."""
    source = spark.readStream.schema(S.TICKER_SNAPSHOTS).parquet(f"{source_dir.rstrip('/')}/{glob}")
    query = (source.writeStream.foreachBatch(lambda df, batch_id: alert_batch(spark, df, root, batch_id))
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if not path_exists(spark, f"{root}/alerts"):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts").select("symbol", "fetched_at", "d", "m", "s", "z")


def volume_anomalies_as_they_arrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose traded volume jumps or collapses against their own recent changes."""
    configure(spark)
    return run_alerts(spark, data_dir, new_work_dir(spark, "alerts"))


VOLUME_ANOMALIES_AS_THEY_ARRIVE_SQL = """
with t as (select symbol, fetched_at, max(cast(trim(quote_volume, ' ') as double)) as v from ticker_snapshots
           where regexp_full_match(trim(quote_volume, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
             and try_cast(trim(quote_volume, ' ') as double) > 0 group by all),
c as (select *, ln(v) - lag(ln(v)) over (partition by symbol order by fetched_at) as d from t),
w as (select symbol, fetched_at, d, avg(d) over e as m, stddev_samp(d) over e as s, count(d) over e as n from c
      window e as (partition by symbol order by fetched_at rows between 7 preceding and 1 preceding))
select symbol, fetched_at, d, m, s, (d - m) / s as z from w where n = 7 and s > 0 and abs((d - m) / s) > 3
"""
