"""Jobs over the landed exchange responses: decoding, choosing pairs,
quarantine, request statistics and in-response order checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlelake.functions.arith import haversine_distance
from candlelake.functions.text import regexp_position
from candlelake.functions.urls import url_host, url_parameter, url_path
from candlelake.operators.calendar import spine_between
from candlelake.operators.ordered import greatest_before
from candlelake.sources import klines, ticker
from candlelake.sources.tables import host_locations, kline_responses, load_runs, ticker_snapshots, trading_pairs

# DuckDB statement that decodes klines responses the same way: the reason a
# response cannot load (NULL when it can) and its candles as text arrays.
DECODED_RESPONSES_SQL = """
select response_id, load_id, symbol, request_url, requested_at, http_status, body, arr,
  case when body is null then 'no_body'
       when http_status is null or http_status <> 200 then 'http_error'
       when arr is null or not coalesce(list_bool_and(list_transform(arr, lambda x:
            x is not null and len(x) >= 11
            and try_cast(x[1] as double) is not null and try_cast(x[2] as double) is not null
            and try_cast(x[3] as double) is not null and try_cast(x[4] as double) is not null
            and try_cast(x[5] as double) is not null and try_cast(x[6] as double) is not null
            and try_cast(x[8] as double) is not null and try_cast(x[9] as double) is not null
            and try_cast(x[10] as double) is not null and try_cast(x[11] as double) is not null)), true)
            then 'malformed'
       when len(arr) = 0 then 'empty'
  end as reason
from (select *, case when http_status = 200 and json_valid(body)
                     then try(from_json(body, '[["VARCHAR"]]')) end as arr
      from kline_responses)
"""

# One row per candle of a loadable response, with its 1-based body position.
CANDLE_ROWS_SQL = f"""
select response_id, load_id, symbol, requested_at, pos as position, c
from (select *, unnest(arr) as c, unnest(generate_series(1, len(arr))) as pos
      from ({DECODED_RESPONSES_SQL}) where reason is null)
"""


def quarantine_bad_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed klines response that cannot be loaded, with the reason."""
    return klines.quarantine(klines.decode(kline_responses(spark, data_dir)))


QUARANTINE_BAD_RESPONSES_SQL = f"""
select response_id, load_id, symbol, reason from ({DECODED_RESPONSES_SQL}) where reason is not null
"""


def parse_kline_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loadable klines body as typed candle rows with named fields."""
    return klines.parsed_candles(klines.decode(kline_responses(spark, data_dir)))


PARSE_KLINE_BODIES_SQL = f"""
select response_id, load_id, symbol,
  epoch_ms(cast(cast(c[1] as double) as bigint)) as open_time,
  cast(c[2] as double) as open, cast(c[3] as double) as high, cast(c[4] as double) as low,
  cast(c[5] as double) as close, cast(c[6] as double) as volume,
  epoch_ms(try_cast(try_cast(c[7] as double) as bigint)) as close_time,
  cast(c[8] as double) as quote_asset_volume, cast(cast(c[9] as double) as bigint) as number_of_trades,
  cast(c[10] as double) as taker_buy_base, cast(c[11] as double) as taker_buy_quote,
  c[12] as ignore
from ({CANDLE_ROWS_SQL})
"""


def conform_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loadable candle in lake shape: day key from the open time."""
    decoded = klines.decode(kline_responses(spark, data_dir))
    return klines.conform(klines.explode_candles(decoded))


CONFORM_CANDLES_SQL = f"""
select load_id, symbol, cast(epoch_ms(cast(cast(c[1] as double) as bigint)) as date) as event_date,
  cast(c[2] as double) as open, cast(c[3] as double) as high, cast(c[4] as double) as low,
  cast(c[5] as double) as close, cast(c[6] as double) as volume,
  cast(c[8] as double) as quote_asset_volume, cast(cast(c[9] as double) as bigint) as number_of_trades,
  cast(c[10] as double) as taker_buy_base, cast(c[11] as double) as taker_buy_quote
from ({CANDLE_ROWS_SQL})
"""


def latest_candles(decoded: DataFrame, limit: int = 730) -> DataFrame:
    """Per (load_id, symbol): the latest ``limit`` candles of its chosen response."""
    chosen = klines.latest_response_per_symbol(decoded)
    return (chosen.select("load_id", "symbol", "response_id",
                          F.explode_outer(klines.keep_latest(F.col("candles"), limit)).alias("c"))
            .where(F.col("c").isNotNull())
            .select("load_id", "symbol", "response_id", "c.*"))


def latest_candles_per_symbol(spark: SparkSession, data_dir: str, limit: int = 730) -> DataFrame:
    """Per run and symbol, the latest N candles of its chosen response."""
    rows = latest_candles(klines.decode(kline_responses(spark, data_dir)), limit)
    return rows.select("load_id", "symbol", klines.epoch_ms_to_timestamp(F.col("open_time_ms")).alias("open_time"),
                       "response_id", "close", "volume", "quote_asset_volume")


LATEST_CANDLES_PER_SYMBOL_SQL = f"""
with chosen as (
  select * from ({DECODED_RESPONSES_SQL}) where reason is null
  qualify row_number() over (partition by load_id, symbol
                             order by requested_at desc nulls last, response_id desc) = 1),
rows as (select load_id, symbol, response_id, unnest(arr) as c from chosen),
typed as (select load_id, symbol, response_id, cast(cast(c[1] as double) as bigint) as ot,
                 cast(c[5] as double) as close, cast(c[6] as double) as volume,
                 cast(c[8] as double) as quote_asset_volume from rows)
select load_id, symbol, epoch_ms(ot) as open_time, response_id, close, volume, quote_asset_volume
from typed
qualify row_number() over (partition by load_id, symbol order by ot desc) <= 730
"""


def parse_ticker_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ticker rows with their decimal-text fields typed as numbers."""
    return ticker.parse(ticker_snapshots(spark, data_dir))


def _duck_decimal(col: str) -> str:
    return (f"case when regexp_full_match(trim({col}, ' '), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"then cast(trim({col}, ' ') as double) end")


PARSE_TICKER_SNAPSHOTS_SQL = f"""
select load_id, fetched_at, symbol, {_duck_decimal('last_price')} as last_price,
  {_duck_decimal('price_change_percent')} as price_change_percent, {_duck_decimal('volume')} as volume,
  {_duck_decimal('quote_volume')} as quote_volume, epoch_ms(open_time) as open_time,
  epoch_ms(close_time) as close_time, trade_count
from ticker_snapshots
"""


def top_usdt_pairs_per_snapshot(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Per snapshot, the n USDT pairs with the highest numeric quote volume."""
    return ticker.top_pairs(ticker_snapshots(spark, data_dir), n)


TOP_USDT_PAIRS_PER_SNAPSHOT_SQL = f"""
with c as (select load_id, symbol, max({_duck_decimal('quote_volume')}) as quote_volume
           from ticker_snapshots where symbol like '%USDT' and {_duck_decimal('quote_volume')} is not null
           group by load_id, symbol)
select load_id, cast(rank as integer) as rank, symbol, quote_volume from (
  select *, row_number() over (partition by load_id order by quote_volume desc, symbol) as rank from c)
where rank <= 50
"""


def load_pair_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pair listing with its declared schema, values untouched."""
    return trading_pairs(spark, data_dir)


LOAD_PAIR_LOOKUP_SQL = "select * from trading_pairs"


def requests_by_url_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Klines requests and their outcomes per API host."""
    r = kline_responses(spark, data_dir)
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    return (r.groupBy(url_host(F.col("request_url")).alias("host"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(ok).alias("ok"),
                 F.count_if(~ok).alias("failed")))


REQUESTS_BY_URL_HOST_SQL = """
select split_part(split_part(regexp_replace(request_url, '^(android-app://|https?://)', ''), '/', 1), '?', 1) as host,
       count(*) as requests, count(*) filter (where http_status = 200) as ok,
       count(*) filter (where http_status is null or http_status <> 200) as failed
from kline_responses group by 1
"""


def requests_by_url_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Klines requests and distinct symbols per URL path."""
    r = kline_responses(spark, data_dir)
    return (r.groupBy(url_path(F.col("request_url")).alias("path"))
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("symbol").alias("symbols")))


REQUESTS_BY_URL_PATH_SQL = """
with s as (select *, regexp_replace(request_url, '^https?://', '') as rest from kline_responses)
select case when rest is null then null when instr(rest, '/') = 0 then ''
            else split_part(substr(rest, instr(rest, '/') + 1), '?', 1) end as path,
       count(*) as requests, count(distinct symbol) as symbols
from s group by 1
"""


def requests_by_url_parameter(spark: SparkSession, data_dir: str, name: str = "limit") -> DataFrame:
    """Klines requests attributed to the value of one query parameter."""
    r = kline_responses(spark, data_dir)
    return (r.groupBy(url_parameter(F.col("request_url"), name).alias("value"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("ok")))


REQUESTS_BY_URL_PARAMETER_SQL = """
select nullif(regexp_extract(request_url, '[?&]limit=([^&]*)', 1), '') as value,
       count(*) as requests, count(*) filter (where http_status = 200) as ok
from kline_responses group by 1
"""


def hourly_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Klines requests, throttled and failed ones for every hour of the landed span,
    with zeros for hours without requests."""
    status = F.col("http_status")
    hours = (kline_responses(spark, data_dir).groupBy(F.date_trunc("hour", "requested_at").alias("date_hour"))
             .agg(F.count("*").alias("requests"), F.count_if(status == 429).alias("throttled"),
                  F.count_if(~status.eqNullSafe(F.lit(200))).alias("failed")))
    bounds = hours.agg(F.min("date_hour").alias("lo"), F.max("date_hour").alias("hi"))
    return (spine_between(bounds, "lo", "hi", "date_hour", include_end=True, datepart="hour")
            .join(hours, "date_hour", "left").na.fill(0))


HOURLY_REQUEST_RATE_SQL = """
with spine as (select unnest(generate_series(date_trunc('hour', min(requested_at)), date_trunc('hour', max(requested_at)),
                                             interval 1 hour)) as date_hour from kline_responses)
select date_hour, count(response_id) as requests, count(*) filter (where http_status = 429) as throttled,
       count(response_id) filter (where http_status is distinct from 200) as failed
from spine left join kline_responses on date_trunc('hour', requested_at) = date_hour group by 1
"""


def great_circle_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the API hosts lie that a run's successive requests went to, and how
    often it switched between them. Distances are NULL where a place is unknown.

    Switches are counted first, so only one row per pair of hosts meets the locations."""
    host = F.split_part(url_host(F.col("request_url")), F.lit(":"), F.lit(1))
    in_order = Window.partitionBy("load_id").orderBy("requested_at", "response_id")
    hops = kline_responses(spark, data_dir).select(
        F.lag(host).over(in_order).alias("from_host"), host.alias("to_host"))
    switches = hops.where(F.col("from_host") != F.col("to_host")).groupBy("from_host", "to_host").agg(
        F.count("*").alias("switches"))
    places = host_locations(spark, data_dir)
    for side in ("from", "to"):
        switches = switches.join(places.toDF(f"{side}_host", f"{side}_lat", f"{side}_lon"), f"{side}_host", "left")
    ends = [F.col(c) for c in ("from_lat", "from_lon", "to_lat", "to_lon")]
    return switches.select("from_host", "to_host", "switches", haversine_distance(*ends).alias("distance_miles"),
                           haversine_distance(*ends, unit="km").alias("distance_km"))


GREAT_CIRCLE_DISTANCE_SQL = """
with hosts as (select load_id, requested_at, response_id, regexp_extract(request_url, '//([^/:?]+)', 1) as host from kline_responses),
hops as (select lag(host) over (partition by load_id order by requested_at, response_id) as from_host, host as to_host from hosts),
switches as (select from_host, to_host, count(*) as switches from hops where from_host <> to_host group by 1, 2),
angles as (select s.*, acos(sin(radians(a.latitude)) * sin(radians(b.latitude))
                            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * cos(radians(b.longitude - a.longitude))) as angle
           from switches s left join host_locations a on a.host = from_host left join host_locations b on b.host = to_host)
select from_host, to_host, switches, 3961 * angle as distance_miles, 3961 * angle * 1.60934 as distance_km from angles
"""


def body_pattern_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where an error code appears in each body, and where its second candle starts."""
    r = kline_responses(spark, data_dir).where(F.col("body").isNotNull())
    return r.select(
        "response_id",
        regexp_position(F.col("body"), r'"code":-?[0-9]+').alias("error_code_pos"),
        regexp_position(F.col("body"), r"\[[0-9]{13},", occurrence=2).alias("second_candle_pos"))


BODY_PATTERN_POSITIONS_SQL = """
with m as (select response_id, body, regexp_extract(body, '"code":-?[0-9]+') as e,
                  regexp_extract(body, '\\[[0-9]{13},') as m1 from kline_responses where body is not null),
p as (select *, case when e = '' then 0 else strpos(body, e) end as error_code_pos,
             case when m1 = '' then 0 else strpos(body, m1) end as p1 from m),
q as (select *, substr(body, p1 + length(m1)) as rest from p),
r as (select *, regexp_extract(rest, '\\[[0-9]{13},') as m2 from q)
select response_id, cast(error_code_pos as integer) as error_code_pos,
       cast(case when p1 = 0 or m2 = '' then 0 else p1 + length(m1) - 1 + strpos(rest, m2) end as integer)
         as second_candle_pos
from r
"""


def check_open_times_increasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles whose open time does not exceed the previous one in body order.

    Compared inside each response's candle array, so no rows are shuffled."""
    d = klines.decode(kline_responses(spark, data_dir))
    times = d.select("response_id", F.transform("candles", lambda c: c["open_time_ms"]).alias("t"))
    t = F.col("t")
    pairs = F.zip_with(F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))), t,
                       lambda cur, prev: F.struct(cur.alias("open_time"), prev.alias("previous_open_time")))
    numbered = F.transform(pairs, lambda p, i: F.struct(
        (i + 2).cast("int").alias("position"), p["open_time"].alias("open_time"),
        p["previous_open_time"].alias("previous_open_time")))
    bad = F.filter(numbered, lambda p: p["open_time"].isNotNull() & p["previous_open_time"].isNotNull()
                   & (p["open_time"] <= p["previous_open_time"]))
    return (times.select("response_id", F.explode_outer(bad).alias("v")).where(F.col("v").isNotNull())
            .select("response_id", "v.position", "v.open_time", "v.previous_open_time"))


CHECK_OPEN_TIMES_INCREASING_SQL = f"""
select response_id, cast(position as integer) as position, ot as open_time, prev as previous_open_time from (
  select response_id, position, cast(cast(c[1] as double) as bigint) as ot,
         lag(cast(cast(c[1] as double) as bigint)) over (partition by response_id order by position) as prev
  from ({CANDLE_ROWS_SQL}))
where prev is not null and ot <= prev
"""


def check_candle_ranges_exclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles of one response whose open-close range is invalid or overlaps the next.

    Ranges are sorted by (lower, upper) inside the response's array and each
    is paired with its successor in-row; the last range is exempt from the
    overlap rule."""
    d = klines.decode(kline_responses(spark, data_dir))
    sorted_ranges = d.select("response_id", F.array_sort(F.transform("candles", lambda c: F.struct(
        c["open_time_ms"].alias("lower_bound"), c["close_time_ms"].alias("upper_bound")))).alias("r"))
    r = F.col("r")
    # zip_with pads the shorter (shifted) array with NULL, so the last range has no successor.
    with_next = F.zip_with(r, F.slice(r, 2, F.greatest(F.size(r) - 1, F.lit(0))), lambda a, b: F.struct(
        a["lower_bound"].alias("lower_bound"), a["upper_bound"].alias("upper_bound"),
        b["lower_bound"].alias("next_lower_bound")))
    bad = F.filter(with_next, lambda x: (
        x["lower_bound"].isNull() | x["upper_bound"].isNull()
        | F.coalesce(x["lower_bound"] >= x["upper_bound"], F.lit(True))
        | F.coalesce(x["upper_bound"] > x["next_lower_bound"], F.lit(False))))
    return (sorted_ranges.select("response_id", F.explode_outer(bad).alias("v")).where(F.col("v").isNotNull())
            .select("response_id", "v.lower_bound", "v.upper_bound", "v.next_lower_bound"))


CHECK_CANDLE_RANGES_EXCLUSIVE_SQL = f"""
with r as (select response_id, cast(cast(c[1] as double) as bigint) as lower_bound,
                  try_cast(try_cast(c[7] as double) as bigint) as upper_bound
           from ({CANDLE_ROWS_SQL})),
n as (select *, lead(lower_bound) over (partition by response_id
                 order by lower_bound asc nulls first, upper_bound asc nulls first) as next_lower_bound from r)
select response_id, lower_bound, upper_bound, next_lower_bound from n
where lower_bound is null or upper_bound is null or lower_bound >= upper_bound
   or coalesce(upper_bound > next_lower_bound, false)
"""


def ingest_run_report(spark: SparkSession, data_dir: str, n: int = 50, limit: int = 730) -> DataFrame:
    """Per ingest run: responses landed and loadable, pairs chosen and covered,
    and the candles available to load."""
    loadable = F.col("reason").isNull()
    # The loadable response requested last supplies a pair's candles.
    last = F.max(F.when(loadable, F.struct("requested_at", "response_id", F.size("candles").alias("n"))))["n"]
    per_pair = klines.decode(kline_responses(spark, data_dir)).groupBy("load_id", "symbol").agg(
        F.count("*").alias("responses"), F.count_if(loadable).alias("loadable"), last.alias("n"))
    top = ticker.top_pairs(ticker_snapshots(spark, data_dir), n).select("load_id", "symbol", F.lit(1).alias("chosen"))
    usable = F.when((F.col("chosen") == 1) & F.col("n").isNotNull(), F.least("n", F.lit(limit)))
    counts = {"responses": F.sum("responses"), "loadable": F.sum("loadable"), "selected": F.count("chosen"),
              "covered": F.count(usable), "candles": F.sum(usable)}
    per_run = per_pair.join(top, ["load_id", "symbol"], "full").groupBy("load_id").agg(
        *[c.alias(name) for name, c in counts.items()])
    return load_runs(spark, data_dir).select("load_id", "status").join(per_run, "load_id", "left").select(
        "load_id", "status", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


INGEST_RUN_REPORT_SQL = f"""
with dec as ({DECODED_RESPONSES_SQL}),
per as (select load_id, count(*) as responses, count(*) filter (where reason is null) as loadable
        from dec group by load_id),
tick as (select load_id, symbol, max({_duck_decimal('quote_volume')}) as qv from ticker_snapshots
         where symbol like '%USDT' group by load_id, symbol having qv is not null),
top as (select load_id, symbol from tick qualify row_number() over (partition by load_id order by qv desc, symbol) <= 50),
sel as (select load_id, count(*) as selected from top group by load_id),
chosen as (select load_id, symbol, least(len(arr), 730) as n from dec where reason is null
           qualify row_number() over (partition by load_id, symbol order by requested_at desc nulls last,
                                      response_id desc) = 1),
cov as (select t.load_id, count(*) as covered, sum(n) as candles from top t join chosen c using (load_id, symbol)
        group by t.load_id)
select r.load_id, r.status, coalesce(responses, 0) as responses, coalesce(loadable, 0) as loadable,
       coalesce(selected, 0) as selected, coalesce(covered, 0) as covered, cast(coalesce(candles, 0) as bigint) as candles
from load_runs r left join per using (load_id) left join sel using (load_id) left join cov using (load_id)
"""


def top_pairs_churn(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Pairs entering or leaving the top-n selection between consecutive
    successful runs with a snapshot. A pair that drops out stops getting new
    candles in the lake, so churn explains where a symbol's history ends.

    Each run's selection becomes one row, and the window that sets it beside the
    one before sees only those. ``entered`` is reported at the run where the pair
    appears (not for the first run), ``left`` at the first run without it, with
    the pair's last rank."""
    runs = load_runs(spark, data_dir).where(F.col("status") == "success").select("load_id")
    top = ticker.top_pairs(ticker_snapshots(spark, data_dir).join(runs, "load_id", "left_semi"), n)
    selections = top.groupBy("load_id").agg(F.collect_list(F.struct("symbol", "rank")).alias("now"))
    compared = selections.withColumn("before", F.lag("now").over(Window.orderBy("load_id"))).where("before is not null")

    def only_in(some: str, other: str, change: str) -> Column:
        extra = F.filter(some, lambda p: ~F.array_contains(F.col(other)["symbol"], p["symbol"]))
        return F.transform(extra, lambda p: F.struct(p["symbol"].alias("symbol"), F.lit(change).alias("change"),
                                                     p["rank"].alias("rank")))

    changes = F.concat(only_in("now", "before", "entered"), only_in("before", "now", "left"))
    return compared.select("load_id", F.explode(changes).alias("c")).select("load_id", "c.*")


TOP_PAIRS_CHURN_SQL = f"""
with c as (select t.load_id, t.symbol, max({_duck_decimal('quote_volume')}) as qv from ticker_snapshots t
           where t.symbol like '%USDT' and t.load_id in (select load_id from load_runs where status = 'success')
           group by 1, 2 having qv is not null),
top as (select load_id, symbol, cast(row_number() over (partition by load_id order by qv desc, symbol) as integer) as rank
        from c qualify rank <= 50),
runs as (select load_id, row_number() over (order by load_id) as run_no from (select distinct load_id from top)),
m as (select t.*, r.run_no from top t join runs r using (load_id)),
s as (select *, lag(run_no) over (partition by symbol order by run_no) as prev,
             lead(run_no) over (partition by symbol order by run_no) as nxt from m)
select load_id, symbol, 'entered' as change, rank from s where run_no > 1 and (prev is null or prev < run_no - 1)
union all
select r.load_id, s.symbol, 'left', s.rank from s join runs r on r.run_no = s.run_no + 1
where s.run_no < (select max(run_no) from runs) and (s.nxt is null or s.nxt > s.run_no + 1)
"""


def ranges_covered_by_earlier_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest runs that started while an earlier run was still going, however far back it
    began. One pass in start order carries the latest end seen so far."""
    runs = load_runs(spark, data_dir).select("load_id", "started_at", "finished_at")
    end = F.when(F.col("finished_at").isNotNull(), F.struct("finished_at", "load_id"))
    seen = greatest_before(runs, end, [F.col("started_at"), F.col("load_id")], "cover")
    return seen.where(F.col("cover.finished_at") > F.col("started_at")).select(
        "load_id", "started_at", F.col("cover.load_id").alias("covered_by"), F.col("cover.finished_at").alias("covered_until"))


RANGES_COVERED_BY_EARLIER_ONES_SQL = """
select r.load_id, r.started_at, e.load_id as covered_by, e.finished_at as covered_until
from load_runs r join load_runs e
  on (e.started_at, e.load_id) < (r.started_at, r.load_id) and e.finished_at > r.started_at
qualify row_number() over (partition by r.load_id order by e.finished_at desc, e.load_id desc) = 1
"""
