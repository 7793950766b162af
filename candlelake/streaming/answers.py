"""A watch on the ingest: pairs that a run selected but got no usable response for.

Ticker snapshots and klines responses are read as one stream of small facts. A batch writes
its facts to a folder of its own and then looks again at the runs that it concerns, in all
facts so far. Each run's selected pairs are one folder, which is replaced as a whole. So a
pair stands there once, a late response takes it off the list, and a batch that runs again
after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlelake import schema as S
from candlelake.plans.landing import DECODED_RESPONSES_SQL, TOP_USDT_PAIRS_PER_SNAPSHOT_SQL
from candlelake.session import configure, new_work_dir
from candlelake.sources import klines, store, ticker

FACTS = "load_id bigint, symbol string, quote_volume string, at timestamp, responses bigint, answered boolean"
PAIRS = store.plain(T.StructType([
    T.StructField("load_id", T.LongType()), T.StructField("symbol", T.StringType()),
    T.StructField("selected_at", T.TimestampType()), T.StructField("responses", T.LongType()),
    T.StructField("answered", T.BooleanType())]), "load_id")


def listed(tickers: DataFrame) -> DataFrame:
    """Snapshot rows as facts."""
    return tickers.select("load_id", "symbol", "quote_volume", F.col("fetched_at").alias("at"),
                          F.lit(0).cast("long").alias("responses"), F.lit(False).alias("answered"))


def answers(responses: DataFrame) -> DataFrame:
    """Responses as facts; an empty array answers, too."""
    return klines.decode(responses).select(
        "load_id", "symbol", F.lit(None).cast("string").alias("quote_volume"), F.col("requested_at").alias("at"),
        F.lit(1).cast("long").alias("responses"), (F.coalesce("reason", F.lit("empty")) == "empty").alias("answered"))


def selected_pairs(facts: DataFrame, n: int = 50) -> DataFrame:
    """Each run's top `n` pairs with its number of responses and whether one is usable."""
    pairs = facts.groupBy("load_id", "symbol").agg(F.sum("responses").alias("responses"), F.max("answered").alias("answered"))
    snapshots = facts.where("responses = 0")
    runs = snapshots.groupBy("load_id").agg(F.max("at").alias("selected_at"))
    return (ticker.top_pairs(snapshots, n).select("load_id", "symbol").join(pairs, ["load_id", "symbol"])
            .join(runs, "load_id").select(*PAIRS.schema.fieldNames()))


def watch_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int, n: int = 50) -> None:
    """Keep the batch's facts and renew the pairs of the runs that they concern."""
    own = f"{root}/facts/batch={batch_id}"
    batch.where("load_id is not null").write.mode("overwrite").parquet(own)
    runs = spark.read.schema(FACTS).parquet(own).select("load_id").distinct()
    # Batches after this one exist only if it ran before; their facts are as good as any.
    facts = spark.read.schema(FACTS).parquet(f"{root}/facts").join(runs, "load_id", "left_semi")
    store.append(selected_pairs(facts, n), f"{root}/pairs", PAIRS, replace=True)


def run_watch(spark: SparkSession, source_dir: str, root: str, wait: str = "0 hours",
              tickers: str = "ticker_snapshots*.parquet", responses: str = "kline_responses*.parquet") -> DataFrame:
    """Process all landed files not yet processed, then return the pairs to fetch again:
    load_id, symbol and responses, of which none was usable.

    A run's pairs are overdue once something that landed is at least `wait` younger than
    its snapshot. Without a wait every run is reported as soon as all landed files are read."""
    folder = source_dir.rstrip("/")
    facts = listed(spark.readStream.schema(S.TICKER_SNAPSHOTS).parquet(f"{folder}/{tickers}")).unionByName(
        answers(spark.readStream.schema(S.KLINE_RESPONSES).parquet(f"{folder}/{responses}")))
    query = (facts.writeStream.foreachBatch(lambda df, batch_id: watch_batch(spark, df, root, batch_id))
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    pairs = store.create_if_absent(spark, f"{root}/pairs", PAIRS)
    if store.path_exists(spark, f"{root}/facts"):
        newest = spark.read.schema(FACTS).parquet(f"{root}/facts").agg(F.max("at")).scalar()
        pairs = pairs.where(F.col("selected_at") + F.expr(f"interval {wait}") <= newest)
    return pairs.where(~F.col("answered")).select("load_id", "symbol", "responses")


def pairs_without_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected pairs that a run got no usable klines response for, to be fetched again."""
    configure(spark)
    return run_watch(spark, data_dir, new_work_dir(spark, "watch"))


PAIRS_WITHOUT_RESPONSE_SQL = f"""
select t.load_id, t.symbol, count(r.symbol) as responses
from ({TOP_USDT_PAIRS_PER_SNAPSHOT_SQL}) t left join ({DECODED_RESPONSES_SQL}) r using (load_id, symbol)
group by t.load_id, t.symbol having count(*) filter (r.symbol is not null and coalesce(r.reason, 'empty') = 'empty') = 0
"""
