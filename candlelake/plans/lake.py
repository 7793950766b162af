"""The stateful jobs: ingest landed responses into the lake, export a CSV
history, sync the lake to the warehouse source, rebuild staging, upsert the
deduplicated fact, pin and diff the audit state, and the daily refresh that
chains them and resumes after a stop.

Each job takes a root folder for its tables. The registered entry points
(``*(spark, data_dir)``) give each call a fresh folder under the session's
checkpoint root, so they can run side by side and be repeated.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlelake import schema as S
from candlelake.operators.dedup import current_candles
from candlelake.plans.quality import assert_publishable, build_validation_report, enforce_required_columns, held_to_contract
from candlelake.session import new_work_dir
from candlelake.sources import klines, store, ticker
from candlelake.sources.tables import candle_loads, kline_responses, load_runs, ticker_snapshots

LOG = logging.getLogger(__name__)

# One folder per load, which a repeated load replaces.
QUARANTINE = store.plain(T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("load_id", T.LongType()),
    T.StructField("symbol", T.StringType()), T.StructField("reason", T.StringType()),
]), "load_id")
# Candles set aside because a column is NULL, with the names of such columns.
INCOMPLETE = store.plain(T.StructType([*S.CANDLE_LOADS.fields, T.StructField("missing", T.ArrayType(T.StringType()))]), "load_id")
# Loads already appended to the lake, so a run can tell what is new without
# scanning the lake's load ids.
LEDGER = store.plain(T.StructType([T.StructField("load_id", T.LongType()),
                                   T.StructField("appended_at", T.TimestampType())]))
SYNC_LOG = store.plain(T.StructType([T.StructField("sync_id", T.StringType()), T.StructField("load_id", T.LongType())]))
PROGRESS = store.plain(T.StructType([T.StructField("load_id", T.LongType()),
                                     T.StructField("finished_at", T.TimestampType())]))
REPORTS = store.plain(T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
]), "load_id")
# The warehouse source: one folder per load, so syncing a load is one append.
WAREHOUSE = store.plain(S.CANDLE_LOADS, "load_id")
STAGING = store.plain(S.CANDLE_LOADS)
COMPACTIONS = store.plain(T.StructType([T.StructField("stage", T.StringType()), T.StructField("state", T.StringType())]))
LAKE_ROW = ["load_id", *S.LAKE_COLUMNS]


class Paths:
    """Folders and layouts of one deployment's tables under a root.

    The lake and the fact are dated tables at ``grain`` (see ``store``). The
    fact keeps the surviving candle's load id so later loads can be merged
    in; readers see the 11 lake columns and row_num."""

    def __init__(self, root: str, grain: str = "month"):
        self.root = root.rstrip("/")
        self.lake_layout = store.dated(S.CANDLE_LOADS, grain)
        self.fact_layout = store.dated(S.CANDLE_LOADS, grain)
        self.lake = f"{self.root}/lake"
        self.quarantine = f"{self.root}/quarantine"
        self.incomplete = f"{self.root}/incomplete"
        self.pins = f"{self.root}/pins"
        self.ledger = f"{self.root}/ledger"
        self.started = f"{self.root}/started"
        self.warehouse = f"{self.root}/warehouse"
        self.sync_log = f"{self.root}/sync_log"
        self.staging = f"{self.root}/staging"
        self.fact = f"{self.root}/fact"
        self.reports = f"{self.root}/reports"
        self.failures = f"{self.root}/failures"
        self.progress = f"{self.root}/progress"
        self.retractions = f"{self.root}/retractions"
        self.compactions = f"{self.root}/compactions"
        self.stage = f"{self.root}/_stage"


# --- compaction -------------------------------------------------------------

def note_compaction(spark: SparkSession, paths: Paths, stage: str, state: str) -> None:
    """Record that a copy of lake partitions is complete ('copied') or back in place ('done')."""
    spark.createDataFrame([(stage, state)], COMPACTIONS.schema).coalesce(1).write.mode("append").parquet(paths.compactions)


def publish_compacted(spark: SparkSession, paths: Paths, stage: str) -> None:
    """Replace the lake partitions that a copy holds by the copy, each in the number of files
    noted in its column ``wanted``. Repeating the call gives the same lake."""
    key, layout = paths.lake_layout.partition, paths.lake_layout
    copied = spark.read.parquet(stage)
    part = F.pmod(F.xxhash64("load_id", *S.LAKE_COLUMNS), F.col("wanted"))
    (copied.withColumn("part", part).repartition(key, "part").sortWithinPartitions(key, *layout.sort_by)
     .select(*layout.stored().fieldNames())
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(paths.lake))
    note_compaction(spark, paths, stage, "done")


def finish_compaction(spark: SparkSession, paths: Paths) -> None:
    """Put back the copy of a compaction that was stopped on the way. Jobs that write to the
    lake call this first, so a copy never replaces rows newer than itself."""
    noted = store.read_table(spark, paths.compactions, COMPACTIONS)
    if noted is not None:
        for row in noted.groupBy("stage").agg(F.max("state").alias("state")).where("state <> 'done'").collect():
            publish_compacted(spark, paths, row.stage)


# --- ingest ---------------------------------------------------------------

def chosen_candles(tickers: DataFrame, responses: DataFrame, runs: DataFrame, n: int = 50,
                   limit: int = 730, decoded: DataFrame | None = None, one_per_day: bool = True) -> DataFrame:
    """Per successful run, its top n USDT pairs and, per pair, the latest
    ``limit`` candles of its latest usable response (one array per pair,
    newest first). The lake is keyed by day, so ``one_per_day`` keeps the
    newest candle of each UTC day. ``decoded`` may pass the responses already
    decoded."""
    success = runs.where(F.col("status") == "success").select("load_id")
    top = ticker.top_pairs(tickers.join(success, "load_id", "left_semi"), n).select("load_id", "symbol")
    if decoded is None:
        decoded = klines.decode(responses)
    decoded = decoded.join(success, "load_id", "left_semi")
    chosen = klines.latest_response_per_symbol(decoded).join(top, ["load_id", "symbol"], "left_semi")
    latest = chosen.select("load_id", "symbol", "response_id",
                           klines.keep_latest(F.col("candles"), limit).alias("c"))
    if not one_per_day:
        return latest.withColumnRenamed("c", "candles")
    daily = F.filter(F.col("c"), lambda x, i: (i == 0) | (
        klines.epoch_ms_to_date(x["open_time_ms"])
        != klines.epoch_ms_to_date(F.get(F.col("c"), i - 1)["open_time_ms"])))
    return latest.select("load_id", "symbol", "response_id", daily.alias("candles"))


def ingest_rows(tickers: DataFrame, responses: DataFrame, runs: DataFrame, n: int = 50,
                limit: int = 730, decoded: DataFrame | None = None) -> DataFrame:
    """Lake rows of every successful run: (load_id, symbol, event_date) and the measures."""
    chosen = chosen_candles(tickers, responses, runs, n, limit, decoded)
    exploded = (chosen.select("load_id", "symbol", F.explode_outer("candles").alias("c"))
                .where(F.col("c").isNotNull()).select("load_id", "symbol", "c.*"))
    return klines.conform(exploded).select(*LAKE_ROW)


def append_to_lake(rows: DataFrame, paths: Paths) -> dict:
    """Append candles to the lake; a table whose columns break the lake's contract is
    refused before anything is written."""
    return store.append(held_to_contract(rows), paths.lake, paths.lake_layout, {"first_load": F.min("load_id")})


def note(spark: SparkSession, load_ids: list[int], when: str, path: str) -> None:
    """Record loads with the present time in a small table."""
    rows = spark.createDataFrame([(x,) for x in load_ids], "load_id bigint").coalesce(1)
    rows.withColumn(when, F.current_timestamp()).write.mode("append").parquet(path)


def run_ingest(spark: SparkSession, tickers: DataFrame, responses: DataFrame, runs: DataFrame,
               paths: Paths, n: int = 50, limit: int = 730) -> dict:
    """Append the candles of successful runs not yet in the lake.

    Creates the date-partitioned lake if absent; a load id recorded in the
    ledger is skipped, so re-running changes nothing; a run with no usable
    response writes nothing. Unusable responses of the processed runs are kept
    in the quarantine table with their reason. After the first append the
    audit pin is set to the first load id appended, and never moved.

    Loads are noted as started before the append and recorded in the ledger
    last. After a stop in between, the next call first deletes what those
    loads left in the lake, then repeats them. Appends thus share the lake's
    date folders, with few files. Runs not yet successful are left for a
    later call."""
    finish_compaction(spark, paths)
    lake = store.create_if_absent(spark, paths.lake, paths.lake_layout)
    if not store.path_exists(spark, paths.ledger):
        # A lake without a ledger (or a new one): record its loads once.
        lake.select("load_id").distinct().withColumn("appended_at", F.current_timestamp()) \
            .write.mode("append").parquet(paths.ledger)
    done = store.read_table(spark, paths.ledger, LEDGER).select("load_id")
    # The runs still to append are fixed before anything is written, so the
    # plan is not re-evaluated after the append. Run ids are few (one per run).
    pending = [r.load_id for r in runs.where(F.col("status") == "success").join(done, "load_id", "left_anti")
               .select("load_id").distinct().collect()]
    if not pending:
        return {"rows": 0, "quarantined": 0, "pin": None}
    keep = F.col("load_id").isin(pending)
    started = store.create_if_absent(spark, paths.started, LEDGER)
    stopped = [r.load_id for r in started.where(keep).select("load_id").distinct().collect()]
    if stopped:
        store.delete_rows(spark, paths.lake, paths.lake_layout, F.col("load_id").isin(stopped), paths.stage)
    note(spark, pending, "appended_at", paths.started)
    new_runs = runs.where(keep)
    new_responses = responses.where(keep)
    # The decoded responses feed both the lake rows and the quarantine; they
    # are cached for this call (memory and disk; a lost block is recomputed).
    decoded = klines.decode(new_responses).persist()
    try:
        rows = ingest_rows(tickers, new_responses, new_runs, n, limit, decoded)
        metrics = append_to_lake(rows, paths)
        store.create_if_absent(spark, paths.quarantine, QUARANTINE)
        quarantined = store.append(klines.quarantine(decoded), paths.quarantine, QUARANTINE, replace=True)["rows"]
    finally:
        decoded.unpersist()
    pin = None
    if metrics.get("rows", 0):
        pin = store.create_pin(spark, paths.pins, store.read_table(spark, paths.lake, paths.lake_layout),
                               load_id=metrics["first_load"])
    note(spark, pending, "appended_at", paths.ledger)
    return {"rows": int(metrics.get("rows", 0)), "quarantined": int(quarantined), "pin": pin}


def ingest_top_pairs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingest: each successful run's top 50 USDT pairs' latest daily
    candles appended to a fresh lake, which is returned."""
    paths = Paths(new_work_dir(spark, "ingest"))
    run_ingest(spark, ticker_snapshots(spark, data_dir), kline_responses(spark, data_dir),
               load_runs(spark, data_dir), paths)
    return store.read_table(spark, paths.lake, paths.lake_layout)


# --- CSV export -------------------------------------------------------------

EXPORT_COLUMNS = ["open_time", "open", "high", "low", "close", "volume", "close_time", "quote_asset_volume",
                  "number_of_trades", "taker_buy_base", "taker_buy_quote", "ignore", "symbol"]


def latest_history(tickers: DataFrame, responses: DataFrame, runs: DataFrame, n: int = 50,
                   limit: int = 730) -> DataFrame:
    """The 13-field candle history of the latest successful run that has a
    snapshot (a scalar subquery), for its top n USDT pairs."""
    with_snapshot = runs.where(F.col("status") == "success").join(
        tickers.select("load_id").distinct(), "load_id", "left_semi")
    latest = with_snapshot.agg(F.max("load_id")).scalar()
    chosen = chosen_candles(*[df.where(F.col("load_id") == latest) for df in (tickers, responses, runs)],
                            n, limit, one_per_day=False)
    c = (chosen.select("symbol", F.explode_outer("candles").alias("c"))
         .where(F.col("c").isNotNull()))
    return c.select(klines.epoch_ms_to_timestamp(F.col("c.open_time_ms")).alias("open_time"),
                    "c.open", "c.high", "c.low", "c.close", "c.volume",
                    klines.epoch_ms_to_timestamp(F.col("c.close_time_ms")).alias("close_time"),
                    "c.quote_asset_volume", "c.number_of_trades", "c.taker_buy_base", "c.taker_buy_quote",
                    "c.ignore", "symbol")


def export_csv(df: DataFrame, path: str) -> None:
    """One CSV file with a header, replacing the previous export. The
    history is bounded (n pairs by at most ``limit`` candles), so it is
    gathered into a single task to make one file."""
    df.repartition(1).write.mode("overwrite").option("header", True).csv(path)


def export_top_pairs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-alone export of the latest run's top 50 USDT pairs as one CSV file."""
    path = f"{new_work_dir(spark, 'export')}/top_pairs_csv"
    hist = latest_history(ticker_snapshots(spark, data_dir), kline_responses(spark, data_dir),
                          load_runs(spark, data_dir))
    export_csv(hist, path)
    schema = ", ".join(f"{c} {t}" for c, t in [
        ("open_time", "timestamp"), ("open", "double"), ("high", "double"), ("low", "double"),
        ("close", "double"), ("volume", "double"), ("close_time", "timestamp"),
        ("quote_asset_volume", "double"), ("number_of_trades", "bigint"), ("taker_buy_base", "double"),
        ("taker_buy_quote", "double"), ("ignore", "string"), ("symbol", "string")])
    return spark.read.schema(schema).option("header", True).csv(path)


# --- warehouse sync and staging ---------------------------------------------

def conform_source(df: DataFrame) -> DataFrame:
    """The 12 warehouse columns of a lake source. A source without
    ``event_date`` but with an epoch-millisecond ``open_time`` gets the UTC
    day of that time."""
    if "event_date" not in df.columns and "open_time" in df.columns:
        df = df.withColumn("event_date", klines.epoch_ms_to_date(F.col("open_time").cast("bigint")))
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in S.CANDLE_LOADS.fields])


def sync_to_warehouse(spark: SparkSession, lake: DataFrame, paths: Paths) -> tuple[DataFrame, int]:
    """Append to the warehouse source the loads it does not hold yet.

    The warehouse table (64-bit floats and integers, partitioned by load id)
    is its own record of what was synced: a load id present there is never
    appended again. The loads of this sync are logged first under a sync id,
    so the rows appended by this run can be returned; a stop between the log
    and the append is repaired by the next sync. Rows without a load id count
    as one load. Returns the appended rows and their count."""
    wh = store.create_if_absent(spark, paths.warehouse, WAREHOUSE)
    store.create_if_absent(spark, paths.sync_log, SYNC_LOG)
    sync_id = uuid.uuid4().hex
    source = conform_source(lake)

    def of_loads(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        ids = ids.select(F.col("load_id").alias("_load"))
        return rows.join(ids, F.col("load_id").eqNullSafe(F.col("_load")), how)

    new_ids = of_loads(source.select("load_id").distinct(), wh.select("load_id").distinct(), "left_anti")
    new_ids.select(F.lit(sync_id).alias("sync_id"), "load_id").write.mode("append").parquet(paths.sync_log)
    mine = store.read_table(spark, paths.sync_log, SYNC_LOG).where(F.col("sync_id") == sync_id).select("load_id")
    count = store.append(of_loads(source, mine, "left_semi"), paths.warehouse, WAREHOUSE, replace=True)["rows"]
    appended = of_loads(store.read_table(spark, paths.warehouse, WAREHOUSE), mine, "left_semi")
    LOG.info("appended %d rows to the warehouse", count)
    return appended, int(count)


def sync_lake_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy lake candles into a fresh warehouse source; returns the rows appended."""
    paths = Paths(new_work_dir(spark, "sync"))
    appended, _ = sync_to_warehouse(spark, candle_loads(spark, data_dir), paths)
    return appended


def rebuild_staging(spark: SparkSession, source: DataFrame, paths: Paths) -> DataFrame:
    """Replace the staging table with the source's 11 candle columns and the
    load id, values untouched."""
    store.overwrite(source.select(*LAKE_ROW), paths.staging, STAGING)
    return store.read_table(spark, paths.staging, STAGING)


def build_staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging table from the warehouse source."""
    paths = Paths(new_work_dir(spark, "staging"))
    return rebuild_staging(spark, candle_loads(spark, data_dir), paths)


# --- the fact -----------------------------------------------------------------

def merge_fact(rows: DataFrame) -> DataFrame:
    """Latest load per (symbol, event_date), ties by the candle values."""
    return current_candles(rows, keep_load_id=True).select(*LAKE_ROW)


def fact_view(fact: DataFrame) -> DataFrame:
    """The published fact: the 11 lake columns and row_num, always 1."""
    return fact.select(*S.LAKE_COLUMNS, F.lit(1).cast("int").alias("row_num"))


def upsert_fact(spark: SparkSession, batch: DataFrame, paths: Paths,
                validate: Callable[[DataFrame], None] | None = None) -> None:
    """Upsert lake rows into the fact, rewriting only touched date partitions.

    The merged partitions are validated while they are staged: a row with a
    NULL symbol or day cannot be keyed, and if any exists nothing is
    published. A NULL load id ranks below all others. ``validate`` may hold
    the staged rows to further checks before they are published."""
    keyless = F.col("symbol").isNull() | F.col("event_date").isNull()
    store.upsert_partitions(spark, paths.fact, paths.fact_layout, batch.select(*LAKE_ROW), merge_fact,
                            paths.stage, reject_if=keyless, validate=validate)


def upsert_daily_fact(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Maintain the fact incrementally: the lake's loads are applied in load
    id order in ``batches`` consecutive groups, the first creating the fact
    and the rest merging into it. Rows without a load id go with the first."""
    paths = Paths(new_work_dir(spark, "fact"))
    lake = candle_loads(spark, data_dir)
    ids = [r.load_id for r in lake.select("load_id").where("load_id is not null").distinct().orderBy("load_id").collect()]
    size = max(1, -(-len(ids) // max(batches, 1)))
    for i in range(0, max(len(ids), 1), size):
        group = ids[i:i + size]
        member = F.col("load_id").between(group[0], group[-1]) if group else F.lit(False)
        upsert_fact(spark, lake.where(member if i else member | F.col("load_id").isNull()), paths)
    fact = store.read_table(spark, paths.fact, paths.fact_layout)
    if fact is None:
        return spark.createDataFrame([], S.LAKE).withColumn("row_num", F.lit(1).cast("int"))
    return fact_view(fact)


def publish_complete(spark: SparkSession, batch: DataFrame, paths: Paths) -> None:
    """Upsert the batch's complete candles into the fact. Rows with a NULL in a lake column
    are set aside with the names of those columns and never replace a complete candle. The
    fact's not-null tests run on the staged rows; if one fails, nothing is published."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in S.LAKE_COLUMNS]))
    marked = batch.select(*LAKE_ROW).withColumn("missing", missing)
    store.append(marked.where(F.size("missing") > 0), paths.incomplete, INCOMPLETE, replace=True)

    def validate(fact: DataFrame) -> None:
        enforce_required_columns({"fact": fact}, f"{paths.failures}/{uuid.uuid4().hex[:12]}")

    upsert_fact(spark, marked.where(F.size("missing") == 0), paths, validate)


def publish_tested_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily fact that passes its own not-null tests: the newest complete candle of each
    symbol and day, with the load it comes from."""
    paths = Paths(new_work_dir(spark, "publish"))
    publish_complete(spark, candle_loads(spark, data_dir), paths)
    fact = store.read_table(spark, paths.fact, paths.fact_layout)
    return spark.createDataFrame([], S.CANDLE_LOADS) if fact is None else fact.select(*LAKE_ROW)


PUBLISH_TESTED_FACT_SQL = f"""
select {', '.join(LAKE_ROW)} from candle_loads where {' and '.join(f'{c} is not null' for c in S.LAKE_COLUMNS)}
qualify row_number() over (partition by symbol, event_date
  order by load_id desc, {', '.join(f'{c} desc' for c in S.TIE_BREAK)}) = 1
"""


# --- audit pin ----------------------------------------------------------------

def audit_pin_diff(spark: SparkSession, data_dir: str, pin: int | None = None) -> DataFrame:
    """Rows appended since the audit pin (by default the first load)."""
    paths = Paths(new_work_dir(spark, "audit"))
    lake = candle_loads(spark, data_dir)
    pinned = store.create_pin(spark, paths.pins, lake, load_id=pin)
    return store.since_pin(lake, pinned)


AUDIT_PIN_DIFF_SQL = "select * from candle_loads where load_id > (select min(load_id) from candle_loads)"


# --- daily refresh ------------------------------------------------------------

def refresh(spark: SparkSession, tickers: DataFrame, responses: DataFrame, runs: DataFrame, paths: Paths,
            max_runs: int | None = None, runs_per_cycle: int | None = None) -> int:
    """Process newly landed successful runs: ingest, sync, staging, checks,
    fact upsert, then record progress. Staging holds the cycle's loads as the
    warehouse has them, whether this call copied them or one that was stopped.

    The checks run before anything is published, on the staging table and on
    the fact's merged partitions: when a required column holds a NULL or the
    validation report has an error, the failing rows are kept under
    ``paths.failures``, the fact stays as it was, and the call raises.

    Runs not in the progress table are picked up in load id order, at most
    ``max_runs`` in this call (to stop early), ``runs_per_cycle`` per cycle
    (all at once by default). Every step is idempotent for a given load id,
    so a stop anywhere in a cycle is repaired by re-running it; progress is
    recorded only after the cycle's checks. Returns the runs processed."""
    store.create_if_absent(spark, paths.progress, PROGRESS)
    done = store.read_table(spark, paths.progress, PROGRESS).select("load_id")
    pending = (runs.where(F.col("status") == "success").select("load_id").distinct()
               .join(done, "load_id", "left_anti").orderBy("load_id"))
    ids = [r.load_id for r in (pending.limit(max_runs) if max_runs else pending).collect()]
    step = runs_per_cycle or max(len(ids), 1)
    for i in range(0, len(ids), step):
        cycle = ids[i:i + step]
        keep = F.col("load_id").isin(cycle)
        run_ingest(spark, tickers.where(keep), responses.where(keep), runs.where(keep), paths)
        lake = store.read_table(spark, paths.lake, paths.lake_layout)
        sync_to_warehouse(spark, lake.where(keep), paths)
        staging = rebuild_staging(spark, store.read_table(spark, paths.warehouse, WAREHOUSE).where(keep), paths)
        last = cycle[-1]

        def validate(fact: DataFrame) -> None:
            failures = f"{paths.failures}/{last}-{uuid.uuid4().hex[:8]}"
            report = enforce_required_columns({"staging": staging, "fact": fact}, failures)
            assert_publishable(build_validation_report(staging, failures_dir=f"{failures}/report"))
            store.append(report.select(F.lit(last).cast("bigint").alias("load_id"), "*"), paths.reports, REPORTS,
                         replace=True)

        upsert_fact(spark, staging, paths, validate)
        note(spark, cycle, "finished_at", paths.progress)
    return len(ids)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh over all landed runs into fresh tables; returns the fact."""
    paths = Paths(new_work_dir(spark, "refresh"))
    refresh(spark, ticker_snapshots(spark, data_dir), kline_responses(spark, data_dir),
            load_runs(spark, data_dir), paths)
    fact = store.read_table(spark, paths.fact, paths.fact_layout)
    if fact is None:
        return spark.createDataFrame([], S.LAKE)
    return fact.select(*S.LAKE_COLUMNS)


# --- reference SQL ------------------------------------------------------------

# Lake rows of every successful run as the ingest defines them, in DuckDB.
INGEST_TOP_PAIRS_HISTORY_SQL = """
with success as (select load_id from load_runs where status = 'success'),
tick as (select load_id, symbol,
                max(case when regexp_full_match(trim(quote_volume, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                         then cast(trim(quote_volume, ' ') as double) end) as qv
         from ticker_snapshots where symbol like '%USDT' and load_id in (select load_id from success)
         group by load_id, symbol having qv is not null),
top as (select load_id, symbol from tick
        qualify row_number() over (partition by load_id order by qv desc, symbol) <= 50),
dec as (select *, case when http_status = 200 and json_valid(body) then try(from_json(body, '[["VARCHAR"]]')) end as arr
        from kline_responses where load_id in (select load_id from success)),
ok as (select * from dec where body is not null and http_status = 200 and arr is not null and len(arr) > 0
         and coalesce(list_bool_and(list_transform(arr, lambda x: x is not null and len(x) >= 11
            and try_cast(x[1] as double) is not null and try_cast(x[2] as double) is not null
            and try_cast(x[3] as double) is not null and try_cast(x[4] as double) is not null
            and try_cast(x[5] as double) is not null and try_cast(x[6] as double) is not null
            and try_cast(x[8] as double) is not null and try_cast(x[9] as double) is not null
            and try_cast(x[10] as double) is not null and try_cast(x[11] as double) is not null)), true)),
chosen as (select ok.* from ok join top using (load_id, symbol)
           qualify row_number() over (partition by load_id, symbol
                                      order by requested_at desc nulls last, response_id desc) = 1),
c as (select load_id, symbol, unnest(arr) as c from chosen),
t as (select load_id, symbol, cast(cast(c[1] as double) as bigint) as ot, c from c
      qualify row_number() over (partition by load_id, symbol order by ot desc) <= 730),
d as (select *, cast(epoch_ms(ot) as date) as event_date from t
      qualify row_number() over (partition by load_id, symbol, cast(epoch_ms(ot) as date) order by ot desc) = 1)
select load_id, symbol, event_date, cast(c[2] as double) as open, cast(c[3] as double) as high,
       cast(c[4] as double) as low, cast(c[5] as double) as close, cast(c[6] as double) as volume,
       cast(c[8] as double) as quote_asset_volume, cast(cast(c[9] as double) as bigint) as number_of_trades,
       cast(c[10] as double) as taker_buy_base, cast(c[11] as double) as taker_buy_quote
from d
"""

DAILY_REFRESH_SQL = f"""
select symbol, event_date, open, high, low, close, volume, quote_asset_volume, number_of_trades,
       taker_buy_base, taker_buy_quote
from ({INGEST_TOP_PAIRS_HISTORY_SQL})
qualify row_number() over (partition by symbol, event_date
  order by load_id desc, close desc nulls last, high desc nulls last, low desc nulls last, open desc nulls last,
           volume desc nulls last, quote_asset_volume desc nulls last, number_of_trades desc nulls last,
           taker_buy_base desc nulls last, taker_buy_quote desc nulls last) = 1
"""

SYNC_LAKE_TO_WAREHOUSE_SQL = "select * from candle_loads"
BUILD_STAGING_TABLE_SQL = "select * from candle_loads"

UPSERT_DAILY_FACT_SQL = """
select symbol, event_date, open, high, low, close, volume, quote_asset_volume, number_of_trades,
       taker_buy_base, taker_buy_quote, cast(1 as integer) as row_num
from candle_loads
qualify row_number() over (partition by symbol, event_date
  order by load_id desc, close desc nulls last, high desc nulls last, low desc nulls last, open desc nulls last,
           volume desc nulls last, quote_asset_volume desc nulls last, number_of_trades desc nulls last,
           taker_buy_base desc nulls last, taker_buy_quote desc nulls last) = 1
"""

_EXPORT_BASE = INGEST_TOP_PAIRS_HISTORY_SQL.replace(
    "with success as (select load_id from load_runs where status = 'success'),",
    "with success as (select max(load_id) as load_id from load_runs\n"
    "                 where status = 'success' and load_id in (select load_id from ticker_snapshots)),")
# The export's rows: the chosen candles of the latest run with all 13 fields.
EXPORT_TOP_PAIRS_CSV_SQL = _EXPORT_BASE[:_EXPORT_BASE.rindex(",\nd as (select *")] + """
select epoch_ms(ot) as open_time, cast(c[2] as double) as open, cast(c[3] as double) as high,
       cast(c[4] as double) as low, cast(c[5] as double) as close, cast(c[6] as double) as volume,
       epoch_ms(try_cast(try_cast(c[7] as double) as bigint)) as close_time,
       cast(c[8] as double) as quote_asset_volume, cast(cast(c[9] as double) as bigint) as number_of_trades,
       cast(c[10] as double) as taker_buy_base, cast(c[11] as double) as taker_buy_quote, c[12] as ignore, symbol
from t
"""
