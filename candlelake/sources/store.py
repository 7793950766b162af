"""Path-based Parquet tables: create if absent, guarded appends,
partition-scoped upserts and a pinned audit state.

Tables live under a shared folder (on a cluster, the one named by
``spark.checkpoint.dir`` or given by the caller). A ``Layout`` names a
table's logical columns and how it is partitioned on disk; readers always
get the declared columns in declared order.

Partition grain matters at scale: a daily load touches up to 730 days, so
one folder per day means 730 tiny files per load. Dated tables therefore
take a grain: ``month`` (default; a derived ``event_month`` partition with
rows sorted by day inside, so a day filter still prunes row groups) or
``day`` (one ``event_date`` folder per day).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fs_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object, or None for a session
    without a JVM handle (a remote client)."""
    try:
        sc = spark.sparkContext
        jvm = sc._jvm
    except Exception:
        return None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    found = fs_path(spark, path)
    if found is not None:
        return bool(found[0].exists(found[1]))
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException as error:
        # Only a missing path means an absent table; anything else must surface.
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run (left
    in place when the session has no file-system handle)."""
    found = fs_path(spark, path)
    if found is not None:
        found[0].delete(found[1], True)


@dataclass
class Layout:
    """Logical schema of a table and its partitioning on disk."""

    schema: T.StructType
    partition: str | None = None
    derive: Callable[[], Column] | None = field(default=None, repr=False)
    sort_by: Sequence[str] = ()

    def stored(self) -> T.StructType:
        if self.partition and self.partition not in self.schema.fieldNames():
            return T.StructType(list(self.schema.fields) + [T.StructField(self.partition, T.DateType())])
        return self.schema

    def prepare(self, df: DataFrame, dealt: bool = False) -> DataFrame:
        """Declared columns, the derived partition column, and rows clustered
        by partition so each task writes few folders. Clustering is a hint:
        a partition too large for one task is split over several. Rows already
        ``dealt`` to tasks stay in them."""
        out = df.select(*self.schema.fieldNames())
        if self.partition and self.derive is not None:
            out = out.withColumn(self.partition, self.derive())
        if self.partition:
            out = out if dealt else out.hint("rebalance", self.partition)
            if self.sort_by:
                out = out.sortWithinPartitions(*self.sort_by)
        return out

    def writer(self, df: DataFrame, mode: str, dealt: bool = False):
        w = self.prepare(df, dealt).write.mode(mode)
        return w.partitionBy(self.partition) if self.partition else w


def dated(schema: T.StructType, grain: str = "month") -> Layout:
    """Layout of a table keyed by ``event_date`` at a day or month grain."""
    if grain == "day":
        return Layout(schema, "event_date")
    if grain == "month":
        return Layout(schema, "event_month", lambda: F.trunc(F.col("event_date"), "month"), ("event_date",))
    raise ValueError("grain is 'day' or 'month'")


def plain(schema: T.StructType, partition: str | None = None) -> Layout:
    return Layout(schema, partition)


def read_table(spark: SparkSession, path: str, layout: Layout) -> DataFrame | None:
    """The table at ``path`` with its declared columns, or None when absent."""
    if not path_exists(spark, path):
        return None
    return spark.read.schema(layout.stored()).parquet(path).select(*layout.schema.fieldNames())


def create_if_absent(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Create an empty table unless one exists; return it."""
    if not path_exists(spark, path):
        layout.writer(spark.createDataFrame([], layout.schema), "errorifexists").parquet(path)
    return read_table(spark, path, layout)


def _observed(obs: Observation) -> dict:
    """Metrics of a finished write. When the adaptive planner finds that there
    are no rows, it drops the observation with them, and reading it fails."""
    try:
        return dict(obs.get)
    except Py4JJavaError:
        return {"rows": 0}


def one_value_a_task(df: DataFrame, column: str, task_rows: int = 2_000_000) -> DataFrame:
    """Deal the rows so that no task holds two values of ``column``; tasks follow the order
    of the values. A value with more than ``task_rows`` rows is spread over several tasks.
    Only the values and their row counts come to the driver."""
    tasks, total = [], 0
    for value, n in df.groupBy(column).count().orderBy(column).collect():
        tasks.append((value, total, -(-n // task_rows)))
        total += tasks[-1][-1]
    shares = df.sparkSession.createDataFrame(tasks, T.StructType([
        T.StructField("_value", df.schema[column].dataType), T.StructField("_first", T.LongType()), T.StructField("_tasks", T.LongType())]))
    task = (F.col("_first") + F.pmod(F.xxhash64(*df.columns), "_tasks")).cast("int")
    return (df.join(F.broadcast(shares), F.col(column).eqNullSafe(F.col("_value")))
            .repartitionById(max(total, 1), task).select(*df.columns))


def append(df: DataFrame, path: str, layout: Layout, metrics: dict[str, Column] | None = None,
           replace: bool = False, apart: str | None = None) -> dict:
    """Append rows; returns ``rows`` and any extra metrics, observed during
    the write so that the rows are computed once. With ``replace`` the folders
    that the rows belong to are replaced and all others kept, so an append
    that was stopped can be repeated. With ``apart`` one write leaves the files
    that an append for each value of that column, in ascending order, would."""
    if apart is not None:
        df = one_value_a_task(df, apart)
    obs = Observation(f"append-{uuid.uuid4().hex[:8]}")
    extra = [c.alias(n) for n, c in (metrics or {}).items()]
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra)
    if replace:
        layout.writer(observed, "overwrite", apart is not None).option("partitionOverwriteMode", "dynamic").parquet(path)
    else:
        layout.writer(observed, "append", apart is not None).parquet(path)
    return _observed(obs)


def overwrite(df: DataFrame, path: str, layout: Layout) -> None:
    """Replace the whole table."""
    layout.writer(df, "overwrite").option("partitionOverwriteMode", "static").parquet(path)


def touched_partitions(spark: SparkSession, path: str, layout: Layout, batch: DataFrame) -> DataFrame:
    """The stored rows of the partitions a batch touches. The semi join is on
    the partition column itself, so only those folders are read (dynamic
    partition pruning)."""
    key = layout.partition
    stored = spark.read.schema(layout.stored()).parquet(path)
    keyed = batch.withColumn(key, layout.derive()) if layout.derive is not None else batch
    return stored.join(keyed.select(key).distinct(), key, "left_semi").select(*layout.schema.fieldNames())


def upsert_partitions(spark: SparkSession, path: str, layout: Layout, batch: DataFrame,
                      merge: Callable[[DataFrame], DataFrame], stage_root: str,
                      reject_if: Column | None = None,
                      validate: Callable[[DataFrame], None] | None = None) -> dict:
    """Replace matching keys, insert new keys and keep the rest, rewriting
    only the partitions the batch touches.

    ``merge`` turns the union of a touched partition's old rows and the
    batch into the partition's new contents; it must be idempotent. The
    touched partitions are read (pruned through a semi join on the partition
    column), merged and staged in a folder of their own; rows matching
    ``reject_if`` are counted while staging, and if there are any nothing is
    published. ``validate`` gets the staged rows and raises to stop
    publication. Then the staged partitions are swapped in by a dynamic
    partition overwrite, which also creates the table on first use. Staging
    keeps the read and the overwrite in separate jobs, so a partition is never
    read while it is replaced. The swap is per partition, not atomic across
    partitions; re-running the batch repairs a stop half way. Returns the
    staged row count."""
    batch = batch.select(*layout.schema.fieldNames())
    exists = path_exists(spark, path)
    if exists:
        merged = merge(touched_partitions(spark, path, layout, batch).unionByName(batch))
    else:
        merged = merge(batch)
    stage = f"{stage_root.rstrip('/')}/_stage-{uuid.uuid4().hex[:12]}"
    obs = Observation(f"upsert-{uuid.uuid4().hex[:8]}")
    rejected = F.count_if(F.coalesce(reject_if, F.lit(False))) if reject_if is not None else F.lit(0)
    observed = merged.observe(obs, F.count(F.lit(1)).alias("rows"), rejected.alias("rejected"))
    layout.writer(observed, "overwrite").parquet(stage)
    metrics = _observed(obs)
    if metrics.get("rejected", 0):
        remove_own_folder(spark, stage)
        raise RuntimeError(f"{metrics['rejected']} rows failed validation; nothing published to {path}")
    staged = spark.read.schema(layout.stored()).parquet(stage)
    if validate is not None:
        try:
            validate(staged)
        except Exception:
            remove_own_folder(spark, stage)
            raise
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(layout.partition).parquet(path))
    remove_own_folder(spark, stage)
    return metrics


def delete_rows(spark: SparkSession, path: str, layout: Layout, condition: Column, stage_root: str) -> None:
    """Delete the rows that meet ``condition`` from a partitioned table, rewriting only the
    partitions that hold any. What stays is staged first, so a partition is never read
    while it is replaced; repeating the call after a stop finishes it."""
    key, stored = F.col(layout.partition), spark.read.schema(layout.stored()).parquet(path)
    touched = {row[0] for row in stored.where(condition).select(key).distinct().collect()}
    if not touched:
        return
    stage = f"{stage_root.rstrip('/')}/_stage-{uuid.uuid4().hex[:12]}"
    inside = key.isin([k for k in touched if k is not None]) | (key.isNull() if None in touched else F.lit(False))
    layout.writer(stored.where(inside & ~F.coalesce(condition, F.lit(False))), "overwrite").parquet(stage)
    staged = spark.read.schema(layout.stored()).parquet(stage)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(layout.partition).parquet(path))
    # A dynamic overwrite leaves partitions alone for which it has no rows.
    empty = spark.createDataFrame([], T.StructType([f for f in layout.stored().fields if f.name != layout.partition]))
    for value in touched - {row[0] for row in staged.select(key).distinct().collect()}:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        empty.write.mode("overwrite").parquet(f"{path}/{layout.partition}={folder}")
    remove_own_folder(spark, stage)


PIN = plain(T.StructType([
    T.StructField("pin_name", T.StringType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("pinned_at", T.TimestampType()),
]))


def create_pin(spark: SparkSession, pin_path: str, lake: DataFrame, name: str = "audit",
               load_id: int | None = None) -> int:
    """Pin the lake state once: the pin is a load id, by default the
    smallest in the lake (the state after the first append). An existing
    pin is never moved; pinning an empty lake fails."""
    pins = read_table(spark, pin_path, PIN)
    if pins is not None:
        row = pins.where(F.col("pin_name") == name).select("load_id").first()
        if row is not None:
            return int(row.load_id)
    if load_id is None:
        load_id = lake.agg(F.min("load_id")).first()[0]
    if load_id is None:
        raise RuntimeError("cannot pin a lake with no loaded state")
    pin = spark.createDataFrame([(name, int(load_id))], "pin_name string, load_id bigint") \
        .withColumn("pinned_at", F.current_timestamp())
    pin.write.mode("append").parquet(pin_path)
    return int(load_id)


def as_of_pin(lake: DataFrame, pin: int) -> DataFrame:
    """The lake as it stood at the pin."""
    return lake.where(F.col("load_id") <= F.lit(pin))


def since_pin(lake: DataFrame, pin: int) -> DataFrame:
    """Rows appended after the pin; pinned state plus these is the current lake."""
    return lake.where(F.col("load_id") > F.lit(pin))
