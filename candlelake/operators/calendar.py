"""Series, spines, the date dimension and the 52/53-week fiscal calendar.

Calendars are small: one row per day over a span of years. They are built
from ``spark.range`` or an in-row ``sequence``, with every attribute a column
expression, so no calendar needs a join or a window of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.functions import dates as D


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` from 1 to n; n <= 0 is an error."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be at least 1")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, datepart: str = "day") -> DataFrame:
    """``date_<part>`` = start + i parts for every i with the result before
    ``end``: the end itself is excluded; equal bounds give no rows. Hours are
    timestamps; dates as bounds stand for their midnights."""
    if datepart == "hour":
        first, last = (d if isinstance(d, dt.datetime) else dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
                       for d in (start, end))
        n = -((first - last) // dt.timedelta(hours=1))
        return spark.range(0, max(n, 0)).select(F.timestamp_add("hour", F.col("id").cast("int"), F.lit(first)).alias("date_hour"))
    if datepart == "day":
        n = (end - start).days
        return spark.range(0, max(n, 0)).select(
            F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_day"))
    if datepart == "week":
        n = -(-(end - start).days // 7)
        return spark.range(0, max(n, 0)).select(
            F.date_add(F.lit(start), (F.col("id") * 7).cast("int")).alias("date_week"))
    if datepart in ("month", "quarter", "year"):
        step = {"month": 1, "quarter": 3, "year": 12}[datepart]
        months = (end.year - start.year) * 12 + end.month - start.month
        n = max(-(-months // step), 0) + 1
        out = spark.range(0, n).select(F.add_months(F.lit(start), (F.col("id") * step).cast("int")).alias(f"date_{datepart}"))
        return out.where(F.col(f"date_{datepart}") < F.lit(end))
    raise ValueError(f"unsupported datepart {datepart!r}")


def base_dates(spark: SparkSession, start_date: dt.date | None = None, end_date: dt.date | None = None,
               n_dateparts: int | None = None, as_of: dt.date | None = None, datepart: str = "day") -> DataFrame:
    """Timestamps of a spine of days (or hours): from start to end (end
    excluded), or from ``n_dateparts`` parts before ``as_of`` up to its
    tomorrow. ``as_of`` stands in for today and must be given."""
    if start_date is None or end_date is None:
        if n_dateparts is None or as_of is None:
            raise ValueError("give start_date and end_date, or n_dateparts and as_of")
        end_date = as_of + dt.timedelta(days=1)
        if datepart == "hour":
            as_of = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)
            end_date = as_of + dt.timedelta(days=1)
        start_date = as_of - dt.timedelta(**{f"{datepart}s": n_dateparts})
    name = f"date_{datepart}"
    return date_spine(spark, start_date, end_date, datepart).select(F.col(name).cast("timestamp").alias(name))


def spine_between(bounds: DataFrame, lo: str, hi: str, name: str = "date_day", keys: tuple[str, ...] = (),
                  include_end: bool = False, datepart: str = "day") -> DataFrame:
    """Spine of days or hours for each row of ``bounds`` from ``lo`` up to ``hi``
    (excluded unless ``include_end``), exploded in-row."""
    step = F.expr(f"interval 1 {datepart}")
    last = F.col(hi) if include_end else (F.col(hi) - step).cast(bounds.schema[hi].dataType)
    ok = (F.col(hi) >= F.col(lo)) if include_end else (F.col(hi) > F.col(lo))
    return bounds.where(ok).select(*keys, F.explode(F.sequence(F.col(lo), last, step)).alias(name))


def _int(e: Column) -> Column:
    return e.cast("int")


def date_dimension(days: DataFrame, d: str = "date_day") -> DataFrame:
    """Day, week, ISO week, month, quarter and year attributes of each day,
    with prior-year counterparts: prior-year week columns go back 364 days,
    prior-year month columns one calendar year."""
    c = F.col(d)
    py = F.add_months(c, -12)
    pyoy = F.date_sub(c, 364)
    return days.select(
        c.alias("date_day"), F.date_sub(c, 1).alias("prior_date_day"), F.date_add(c, 1).alias("next_date_day"),
        py.alias("prior_year_date_day"), pyoy.alias("prior_year_over_year_date_day"),
        _int(D.day_of_week(c)).alias("day_of_week"), _int(D.day_of_week(c, iso=True)).alias("day_of_week_iso"),
        D.day_name(c, short=False).alias("day_of_week_name"), D.day_name(c).alias("day_of_week_name_short"),
        _int(F.dayofmonth(c)).alias("day_of_month"), _int(F.dayofyear(c)).alias("day_of_year"),
        D.week_start(c).alias("week_start_date"), D.week_end(c).alias("week_end_date"),
        D.week_start(pyoy).alias("prior_year_week_start_date"), D.week_end(pyoy).alias("prior_year_week_end_date"),
        _int(D.week_of_year(c)).alias("week_of_year"),
        D.iso_week_start(c).alias("iso_week_start_date"), D.iso_week_end(c).alias("iso_week_end_date"),
        D.iso_week_start(pyoy).alias("prior_year_iso_week_start_date"),
        D.iso_week_end(pyoy).alias("prior_year_iso_week_end_date"),
        _int(D.week_of_year(c)).alias("iso_week_of_year"),
        _int(D.week_of_year(pyoy)).alias("prior_year_week_of_year"),
        _int(D.week_of_year(pyoy)).alias("prior_year_iso_week_of_year"),
        _int(F.month(c)).alias("month_of_year"), D.month_name(c, short=False).alias("month_name"),
        D.month_name(c).alias("month_name_short"),
        D.month_start(c).alias("month_start_date"), F.last_day(c).alias("month_end_date"),
        D.month_start(py).alias("prior_year_month_start_date"), F.last_day(py).alias("prior_year_month_end_date"),
        _int(F.quarter(c)).alias("quarter_of_year"), D.quarter_start(c).alias("quarter_start_date"),
        F.date_sub(F.add_months(D.quarter_start(c), 3), 1).alias("quarter_end_date"),
        _int(F.year(c)).alias("year_number"), D.year_start(c).alias("year_start_date"),
        F.make_date(F.year(c), F.lit(12), F.lit(31)).alias("year_end_date"),
    )


def fiscal_year_end(year: Column, year_end_month: int = 12, week_start_day: int = 1) -> Column:
    """Last day of the fiscal year that ends in ``year``: the week end nearest
    the last day of the year-end month, among weeks starting in that month.

    ``week_start_day`` counts from Sunday = 1, so the week ends on the day
    before it. The candidates are the last week end on or before the month's
    last day and the one a week later (whose week still starts in the
    month); the nearer wins."""
    end_dow = (week_start_day + 5) % 7 + 1
    last = F.last_day(F.make_date(year, F.lit(year_end_month), F.lit(1)))
    back = (F.dayofweek(last) - F.lit(end_dow) + 7) % 7
    on_or_before = F.date_sub(last, back)
    return F.when(back <= 3, on_or_before).otherwise(F.date_add(on_or_before, 7))


def fiscal_year_columns(c: Column, first_year: int, last_year: int, year_end_month: int = 12,
                        week_start_day: int = 1, shift_year: int = 1) -> dict[str, Column]:
    """Fiscal-year attributes of a day, for days of calendar years
    first_year to last_year; NULL outside a complete fiscal year.

    A year ends on ``fiscal_year_end`` and starts the day after the previous
    one; the first year has no start and is left out, as are days after the
    last year end. Each day's year is the first year end on or after it,
    found among the ends of its calendar year and its neighbours, per row."""
    y = F.year(c)
    ends = {k: fiscal_year_end(y + k, year_end_month, week_start_day) for k in (-2, -1, 0, 1)}
    k = F.when(c <= ends[-1], -1).when(c <= ends[0], 0).otherwise(1)
    end_year = y + k
    fy_end = F.when(k == -1, ends[-1]).when(k == 0, ends[0]).otherwise(ends[1])
    fy_start = F.date_add(F.when(k == -1, ends[-2]).when(k == 0, ends[-1]).otherwise(ends[0]), 1)
    wk_start = F.date_sub(c, (F.dayofweek(c) - F.lit(week_start_day) + 7) % 7)
    inside = ((end_year > first_year) & (end_year <= last_year)
              & (c >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1)))
              & (c <= F.make_date(F.lit(last_year), F.lit(12), F.lit(31))))
    cols = {
        "fiscal_year_number": (end_year - shift_year).cast("int"),
        "fiscal_year_start_date": fy_start,
        "fiscal_year_end_date": fy_end,
        "week_start_date": wk_start,
        "week_end_date": F.date_add(wk_start, 6),
        "fiscal_week_of_year": (F.floor(F.datediff(c, fy_start) / 7) + 1).cast("int"),
    }
    return {name: F.when(inside, e) for name, e in cols.items()}


def fiscal_period_columns(week_of_year: Column) -> dict[str, Column]:
    """4-5-4 periods in 13-week quarters; week 53 joins period 3 of quarter 4."""
    w = week_of_year
    quarter = F.least(F.floor((w - 1) / 13), F.lit(3)) + 1
    wq = w - 13 * (quarter - 1)
    poq = F.when(wq <= 4, 1).when(wq <= 9, 2).when(wq.isNotNull(), 3)
    first_week = F.when(poq == 1, 1).when(poq == 2, 5).otherwise(10)
    return {
        "fiscal_week_of_period": (wq - first_week + 1).cast("int"),
        "fiscal_period_number": (3 * (quarter - 1) + poq).cast("int"),
        "fiscal_quarter_number": quarter.cast("int"),
        "fiscal_period_of_quarter": poq.cast("int"),
    }


def fiscal_year_dates(days: DataFrame, first_year: int, last_year: int, year_end_month: int = 12,
                      week_start_day: int = 1, shift_year: int = 1, d: str = "date_day") -> DataFrame:
    """One row per day inside a complete 52/53-week fiscal year."""
    cols = fiscal_year_columns(F.col(d), first_year, last_year, year_end_month, week_start_day, shift_year)
    return (days.select(F.col(d).alias("date_day"), *[e.alias(n) for n, e in cols.items()])
            .where(F.col("fiscal_year_number").isNotNull()))


def fiscal_periods(fiscal_dates: DataFrame) -> DataFrame:
    """4-5-4 periods of each fiscal day."""
    periods = fiscal_period_columns(F.col("fiscal_week_of_year"))
    return fiscal_dates.select("date_day", "fiscal_year_number", "week_start_date", "week_end_date",
                               "fiscal_week_of_year", *[e.alias(n) for n, e in periods.items()])


def with_fiscal_attributes(df: DataFrame, d: str, first_year: int, last_year: int, year_end_month: int = 12,
                           week_start_day: int = 1, shift_year: int = 1) -> DataFrame:
    """Add fiscal week, period and quarter attributes to a dated table in
    place; a day outside a complete fiscal year gets NULL."""
    week = fiscal_year_columns(F.col(d), first_year, last_year, year_end_month, week_start_day,
                               shift_year)["fiscal_week_of_year"]
    with_week = df.withColumn("fiscal_week_of_year", week)
    return with_week.withColumns(fiscal_period_columns(F.col("fiscal_week_of_year")))
