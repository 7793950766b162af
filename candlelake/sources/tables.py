"""Read the landed tables with their declared schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake import schema as S
from candlelake.session import configure
from candlelake.sources.store import fs_path
from candlelake.operators.reshape import union_by_name


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table and hold it to its declared schema.

    Columns are selected in declared order and cast to the declared types, so
    a file written with wider or reordered columns reads the same way.
    """
    configure(spark)
    declared = S.TABLES[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def candle_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candle_loads")


def trading_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trading_pairs")


def trading_pairs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trading_pairs_history")


def host_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "host_locations")


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_runs")


def kline_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kline_responses")


def ticker_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticker_snapshots")


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A small CSV lookup with a header and a declared schema; an empty
    field is NULL."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


def shard_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Table folders or files whose path matches a glob pattern (``*`` and
    ``?``, case as given), sorted. Only names come back to the driver."""
    fs_and_path = fs_path(spark, pattern)
    if fs_and_path is None:
        raise RuntimeError("listing tables by pattern needs a session with a file-system handle")
    found = fs_and_path[0].globStatus(fs_and_path[1]) or []
    return sorted(str(s.getPath().toString()) for s in found)


def read_shards(spark: SparkSession, pattern: str, exclude: str | None = None,
                source_column: str = "_source") -> DataFrame:
    """One scan over every Parquet table matching a pattern (say, daily
    shards ``events_2018*``), unioned by column name over their superset and
    tagged with the shard name; ``exclude`` drops names containing it."""
    paths = [p for p in shard_paths(spark, pattern) if not exclude or exclude not in p.rsplit("/", 1)[-1]]
    if not paths:
        raise ValueError(f"no table matches {pattern!r}")
    return union_by_name({table_name(p): spark.read.parquet(p) for p in paths}, source_column)


def table_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")


def _like(pattern: str) -> re.Pattern:
    """A LIKE pattern for whole names in any letter case."""
    signs = {"%": ".*", "_": "."}
    return re.compile("".join(signs.get(c) or re.escape(c) for c in pattern), re.IGNORECASE | re.DOTALL)


def read_tables_like(spark: SparkSession, folder: str, pattern: str, exclude: str = "",
                     source_column: str = "table_name") -> DataFrame:
    """All tables of a folder whose name is LIKE ``pattern`` and not LIKE ``exclude``, in
    any letter case, read as one; ``source_column`` holds each row's table in lower case."""
    wanted, unwanted = _like(pattern), _like(exclude)
    found = {name.lower(): spark.read.parquet(path) for path in shard_paths(spark, f"{folder.rstrip('/')}/*")
             if wanted.fullmatch(name := table_name(path)) and not unwanted.fullmatch(name)}
    if not found:
        raise ValueError(f"no table in {folder!r} is like {pattern!r}")
    return union_by_name(found, source_column)
