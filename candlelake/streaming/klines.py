"""Stream landed klines responses into a current daily candle table.

Responses are read as a file stream with an explicit schema. Each
micro-batch is decoded, its unusable responses are kept aside with a reason,
and its candles are upserted by (symbol, event_date) into a dated table:
the candle from the latest request (then the largest response id) wins.
The merge is a maximum, so arrival order and batch boundaries do not change
the result, and re-running a batch after a failure is harmless. Progress is
the stream checkpoint: a restart picks up only files not yet processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlelake import schema as S
from candlelake.operators.dedup import last_version
from candlelake.session import new_work_dir
from candlelake.sources import klines, store

CANDLES = T.StructType(list(S.LAKE.fields) + [
    T.StructField("requested_at", T.TimestampType()), T.StructField("response_id", T.LongType())])
QUARANTINE = store.plain(T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("load_id", T.LongType()),
    T.StructField("symbol", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("batch_id", T.LongType())]), "batch_id")


class StreamPaths:
    def __init__(self, root: str, grain: str = "month"):
        self.root = root.rstrip("/")
        self.table = f"{self.root}/candles"
        self.layout = store.dated(CANDLES, grain)
        self.quarantine = f"{self.root}/quarantine"
        self.checkpoint = f"{self.root}/_checkpoint"
        self.stage = f"{self.root}/_stage"


def candle_rows(decoded: DataFrame) -> DataFrame:
    """Candles of loadable responses with the request that carried them."""
    c = klines.explode_candles(decoded, keep=["response_id", "symbol", "requested_at"])
    return c.select("symbol", klines.epoch_ms_to_date(F.col("open_time_ms")).alias("event_date"),
                    *klines.MEASURE_FIELDS, "requested_at", "response_id")


def latest_request(rows: DataFrame) -> DataFrame:
    return last_version(rows, ["symbol", "event_date"], ["requested_at", "response_id"])


def upsert_batch(spark: SparkSession, batch: DataFrame, paths: StreamPaths, batch_id: int) -> None:
    """Quarantine the batch's unusable responses and upsert its candles. The
    decoded batch feeds both, so it is cached for the duration of the batch
    (a lost cache block is recomputed from the batch's files). A batch that
    runs again replaces its own quarantine folder."""
    decoded = klines.decode(batch).persist()
    try:
        store.create_if_absent(spark, paths.quarantine, QUARANTINE)
        bad = klines.quarantine(decoded).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        store.append(bad, paths.quarantine, QUARANTINE, replace=True)
        store.upsert_partitions(spark, paths.table, paths.layout, candle_rows(decoded), latest_request,
                                paths.stage)
    finally:
        decoded.unpersist()


def run_stream(spark: SparkSession, source_dir: str, paths: StreamPaths,
               glob: str = "kline_responses*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Process every landed response file not yet processed, then stop.
    ``glob`` names files, or folders of part files, in ``source_dir``."""
    reader = spark.readStream.schema(S.KLINE_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(f"{source_dir.rstrip('/')}/{glob}")
    query = (source.writeStream
             .foreachBatch(lambda df, batch_id: upsert_batch(spark, df, paths, batch_id))
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_candles(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    table = store.read_table(spark, paths.table, paths.layout)
    if table is None:
        return spark.createDataFrame([], S.LAKE)
    return table.select(*S.LAKE_COLUMNS)


def stream_klines_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed klines responses of a folder into a fresh candle table; return it."""
    paths = StreamPaths(new_work_dir(spark, "stream"))
    run_stream(spark, data_dir, paths, glob="kline_responses*.parquet")
    return read_candles(spark, paths)


STREAM_KLINES_TO_FACT_SQL = """
with dec as (select *, case when http_status = 200 and json_valid(body) then try(from_json(body, '[["VARCHAR"]]')) end as arr
             from kline_responses),
ok as (select * from dec where body is not null and http_status = 200 and arr is not null
         and coalesce(list_bool_and(list_transform(arr, lambda x: x is not null and len(x) >= 11
            and try_cast(x[1] as double) is not null and try_cast(x[2] as double) is not null
            and try_cast(x[3] as double) is not null and try_cast(x[4] as double) is not null
            and try_cast(x[5] as double) is not null and try_cast(x[6] as double) is not null
            and try_cast(x[8] as double) is not null and try_cast(x[9] as double) is not null
            and try_cast(x[10] as double) is not null and try_cast(x[11] as double) is not null)), true)),
c as (select symbol, requested_at, response_id, unnest(arr) as c from ok),
t as (select symbol, cast(epoch_ms(cast(cast(c[1] as double) as bigint)) as date) as event_date,
             cast(c[2] as double) as open, cast(c[3] as double) as high, cast(c[4] as double) as low,
             cast(c[5] as double) as close, cast(c[6] as double) as volume, cast(c[8] as double) as quote_asset_volume,
             cast(cast(c[9] as double) as bigint) as number_of_trades, cast(c[10] as double) as taker_buy_base,
             cast(c[11] as double) as taker_buy_quote, requested_at, response_id from c)
select * exclude (requested_at, response_id) from t
qualify row_number() over (partition by symbol, event_date
  order by requested_at desc nulls last, response_id desc, close desc nulls last, high desc nulls last,
           low desc nulls last, open desc nulls last, volume desc nulls last, quote_asset_volume desc nulls last,
           number_of_trades desc nulls last, taker_buy_base desc nulls last, taker_buy_quote desc nulls last) = 1
"""
