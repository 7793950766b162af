"""Reshaping: column selection and renaming, empty strings, pivot, unpivot,
union by name and value frequencies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlelake.functions.text import slugify
from candlelake.operators.ordered import numbered


def star(df: DataFrame, except_: Sequence[str] = (), prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but some (matched ignoring case), renamed prefix + name + suffix."""
    drop = {c.lower() for c in except_}
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in drop])


def empty_to_null(df: DataFrame) -> DataFrame:
    """In every string column an empty string becomes NULL; no trimming."""
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def normalise_names(df: DataFrame) -> DataFrame:
    """Rename every column to its slug; two columns mapping to one name fail."""
    names = [slugify(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return df.toDF(*names)


def pivot(df: DataFrame, group_by: Sequence[str], column: Column, values: Sequence,
          agg: str = "sum", cmp: str = "=", then_value=1, else_value=0, prefix: str = "",
          suffix: str = "", alias: Mapping | None = None) -> DataFrame:
    """One conditional aggregate per value: agg(when column cmp value then
    then_value else else_value). The else value takes part in the aggregate,
    so an absent combination gives ``else_value`` under ``sum``, never NULL."""
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b,
           "<=": lambda a, b: a <= b, ">": lambda a, b: a > b, ">=": lambda a, b: a >= b}
    fn = getattr(F, agg)
    cols = []
    for v in values:
        name = (alias or {}).get(v, f"{prefix}{v}{suffix}")
        cond = F.coalesce(ops[cmp](column, F.lit(v)), F.lit(False))
        cols.append(fn(F.when(cond, F.lit(then_value)).otherwise(F.lit(else_value))).alias(name))
    return df.groupBy(*group_by).agg(*cols)


def unpivot_text(df: DataFrame, ids: Sequence[str], exclude: Sequence[str] = (),
                 field_name: str = "field_name", value_name: str = "value") -> DataFrame:
    """Wide to long: every column not kept or removed becomes rows of
    (field_name, value as text). Doubles are rendered as plain decimal text
    (decimal(38,10), or as they are when too large for it), booleans in lower
    case; NULL values stay as rows. One scan, expanded per row."""
    keep = set(ids) | set(exclude)
    fields = [f for f in df.schema.fields if f.name not in keep]

    def as_text(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return F.coalesce(c.try_cast("decimal(38,10)").cast("string"), c.cast("string"))
        if isinstance(f.dataType, T.BooleanType):
            return F.lower(c.cast("string"))
        return c.cast("string")

    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias(field_name), as_text(f).alias(value_name))
                               for f in fields]))
    return df.select(*ids, cells.alias("_c")).select(*ids, f"_c.{field_name}", f"_c.{value_name}")


def union_by_name(relations: Mapping[str, DataFrame], source_column: str = "_source",
                  column_override: Mapping[str, str] | None = None,
                  include: Sequence[str] = (), exclude: Sequence[str] = (),
                  where: Column | str | None = None) -> DataFrame:
    """UNION ALL by name over the superset of columns, names matched ignoring
    case. A column missing from a relation is NULL there; the first type seen
    wins unless overridden; ``source_column`` names each row's relation;
    ``where`` filters every relation before the union (so it reaches each
    scan)."""
    if include and exclude:
        raise ValueError("give include or exclude, not both")
    order: list[str] = []
    types: dict[str, T.DataType] = {}
    spelled: dict[str, str] = {}
    for df in relations.values():
        for f in df.schema.fields:
            k = f.name.lower()
            if include and k not in {c.lower() for c in include}:
                continue
            if k in {c.lower() for c in exclude}:
                continue
            if k not in types:
                order.append(k)
                types[k] = f.dataType
                spelled[k] = f.name
    overrides = {k.lower(): v for k, v in (column_override or {}).items()}
    out = None
    for name, df in relations.items():
        if where is not None:
            df = df.where(F.expr(where) if isinstance(where, str) else where)
        present = {c.lower(): c for c in df.columns}
        cols = [F.lit(name).alias(source_column)]
        for k in order:
            target = overrides.get(k, types[k])
            src = F.col(f"`{present[k]}`") if k in present else F.lit(None)
            cols.append(src.cast(target).alias(spelled[k]))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def value_frequencies(df: DataFrame, column: str, max_records: int | None = None,
                      where: Column | None = None, default: list | None = None) -> DataFrame:
    """Distinct values, most frequent first, NULL included, ranked from 1;
    ``default`` values (count 0) when there are none.

    Counting is a partial aggregate. With ``max_records`` the top values are
    a distributed top-k; without it all values are sorted and ranked in parts,
    so a column may have any number of them."""
    src = df if where is None else df.where(where)
    counts = src.groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    order = [F.col("n_rows").desc(), F.col(column).asc_nulls_last()]
    if max_records is not None:
        counts = counts.orderBy(*order).limit(max_records)
        ranked = counts.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = numbered(counts, *order)
    out = ranked.select(F.col("rank").cast("int").alias("rank"), column, "n_rows")
    if default:
        fallback = df.sparkSession.createDataFrame(
            [(i + 1, v, 0) for i, v in enumerate(default)],
            f"rank int, {column} {df.schema[column].dataType.simpleString()}, n_rows bigint")
        out = out.unionByName(fallback.where(out.agg(F.count(F.lit(1))).scalar() == 0))
    return out
