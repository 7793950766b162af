"""Readers and small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from candlelake.session import configure, new_work_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    configure(spark)
    # Texts can be long: small batches bound what a Python worker holds at once.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared working folder and read it back, so that later
    steps neither compute it again nor depend on the executors that made it."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


KNOWN = ("doc_id", "text", "lang", "source", "n_chars")


def keeps_columns(*added: str) -> Callable:
    """For an operator that returns its documents with all their columns, plus `added`.

    Inside the operator, columns beyond the corpus's own travel in one struct, so none can
    clash with a name that the operator uses. They come back in their old places. An
    added column replaces one of the same name, whatever its letter case."""
    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def whole(docs: DataFrame, *args, **kwargs) -> DataFrame:
            names = [c for c in docs.columns if c.lower() not in added]
            further = [c for c in names if c not in KNOWN]
            if not further:
                return operator(docs.select(*names), *args, **kwargs)
            packed = docs.select(*[c for c in names if c in KNOWN],
                                 F.struct(*[F.col(f"`{c}`") for c in further]).alias("further"))
            return operator(packed, *args, **kwargs).select(
                *[F.col("further")[c].alias(c) if c in further else c for c in names], *added)
        return whole
    return wrap


def with_result(docs: DataFrame, name: str, kind: str, compute: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """Add a column worked out in Python from whole batches of rows; all other columns
    pass through untouched. `compute` runs once a task and returns the function that
    gives a batch's values. `kind` is the column's type as DDL."""
    value_type = DataType.fromDDL(kind)
    arrow_type = to_arrow_type(value_type)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = compute()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values(batch), arrow_type)],
                                             names=[*batch.schema.names, name])

    return docs.mapInArrow(rows, StructType([*docs.schema.fields, StructField(name, value_type)]))


def cut_spans(docs: DataFrame, spans: str) -> DataFrame:
    """Cut character ranges out of each row's text. `spans` names a column of arrays of
    structs with start and end, or null for rows that stay as they are; it is dropped.
    ``n_chars`` follows the text where the table has it."""
    def compute():
        def texts(batch: pa.RecordBatch) -> list[str | None]:
            out = []
            for text, cuts in zip(batch.column("text").to_pylist(), batch.column(spans).to_pylist()):
                if cuts:
                    kept, at = [], 0
                    for cut in sorted(cuts, key=lambda c: c["start"]):
                        kept.append(text[at:cut["start"]])
                        at = max(at, cut["end"])
                    text = "".join([*kept, text[at:]])
                out.append(text)
            return out

        return texts

    cut = with_result(docs, f"{spans}_text", "string", compute)
    changed = F.size(F.coalesce(F.col(spans), F.array())) > 0
    out = {"text": F.col(f"{spans}_text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out["n_chars"] = F.when(changed, F.length(f"{spans}_text").cast(kind)).otherwise(F.col("n_chars"))
    return cut.withColumns(out).select(*[F.col(f"`{c}`") for c in docs.columns if c != spans])
