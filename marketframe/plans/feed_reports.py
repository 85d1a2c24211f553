"""Reports on the landed feeds themselves: repeats, revisions, late rows,
gaps, missing values and codes the stock master does not know.

They read the raw feeds (``Feeds``) and compare codes and dates as delivered
text unless a report says otherwise. Each is a handful of aggregations and
equi-joins keyed by (code, date), so a stock whose history is re-delivered
many times spreads over many keys instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import forecast_subject, is_nan_value, nan_to_null, parse_date, to_stock_id
from ..operators.dedup import keep_last_version
from ..operators.incremental import max_before
from . import loads

DAILY_FEEDS = ("daily_prices", "daily_basics", "money_flow")
STATEMENT_FEEDS = ("balance_sheets", "income_statements", "cash_flows")
# Which feed column holds the version the financials load ranks by.
VERSION_COLUMN = {
    "balance_sheets": "update_flag", "income_statements": "update_flag",
    "cash_flows": "update_flag", "express_reports": "is_audit",
}


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ repeats, revisions
def feed_key_duplicates(feeds) -> DataFrame:
    """Stock-days held by several rows of a daily feed, with copy and version counts."""
    parts = []
    for name in DAILY_FEEDS:
        g = feeds.read(name).groupBy("ts_code", "trade_date").agg(
            F.count(F.lit(1)).alias("copies"), F.count_distinct("_seq").alias("versions"))
        parts.append(g.where(F.col("copies") > 1).select(
            F.lit(name).alias("feed"), "ts_code", "trade_date", "copies", "versions"))
    return _union_all(parts)


FEED_KEY_DUPLICATES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, ts_code, trade_date, count(*) AS copies,
           count(DISTINCT _seq) AS versions
      FROM {t} GROUP BY ts_code, trade_date HAVING count(*) > 1"""
    for t in DAILY_FEEDS
)


def price_revision_diffs(feeds) -> DataFrame:
    """First against last delivery of each re-delivered price stock-day."""
    p = feeds.prices()
    g = p.groupBy("ts_code", "trade_date").agg(
        F.min("_seq").alias("first_seq"), F.max("_seq").alias("last_seq"),
        F.min_by(F.struct("close", "vol", "amount"), F.col("_seq")).alias("f"),
        F.max_by(F.struct("close", "vol", "amount"), F.col("_seq")).alias("l"))
    return g.where(F.col("first_seq") < F.col("last_seq")).select(
        "ts_code", "trade_date", "first_seq", "last_seq",
        F.col("f.close").alias("close_first"), F.col("l.close").alias("close_last"),
        F.col("f.vol").alias("vol_first"), F.col("l.vol").alias("vol_last"),
        F.col("f.amount").alias("amount_first"), F.col("l.amount").alias("amount_last"))


PRICE_REVISION_DIFFS_SQL = """
WITH k AS (SELECT ts_code, trade_date, min(_seq) AS first_seq, max(_seq) AS last_seq
           FROM daily_prices GROUP BY ts_code, trade_date HAVING min(_seq) < max(_seq)),
     d AS (SELECT DISTINCT ts_code, trade_date, _seq, close, vol, amount FROM daily_prices)
SELECT k.ts_code, k.trade_date, k.first_seq, k.last_seq,
       f.close AS close_first, l.close AS close_last, f.vol AS vol_first, l.vol AS vol_last,
       f.amount AS amount_first, l.amount AS amount_last
FROM k JOIN d f ON f.ts_code = k.ts_code AND f.trade_date = k.trade_date AND f._seq = k.first_seq
       JOIN d l ON l.ts_code = k.ts_code AND l.trade_date = k.trade_date AND l._seq = k.last_seq
"""


def late_price_rows(feeds, bucket_width: int = 1 << 20) -> DataFrame:
    """Price rows that arrived after a later day of the same code.

    The latest day that arrived earlier is a running maximum in arrival order,
    computed with ``max_before`` so a hot code is split into arrival ranges.
    """
    p = feeds.prices().select("_seq", "ts_code", "trade_date").dropDuplicates(["_seq"])
    p = p.withColumn("day", parse_date("trade_date", "trade_date"))
    m = max_before(p, "ts_code", "_seq", "day", bucket_width, alias="seen")
    late = m.where(F.col("seen") > F.col("day"))
    return late.select("_seq", "ts_code", "trade_date",
                       F.datediff("seen", "day").alias("lag_days"))


LATE_PRICE_ROWS_SQL = """
WITH d AS (SELECT DISTINCT _seq, ts_code, trade_date, strptime(trade_date, '%Y%m%d')::DATE AS day
           FROM daily_prices),
     s AS (SELECT a._seq, a.ts_code, a.trade_date, a.day,
                  (SELECT max(b.day) FROM d b WHERE b.ts_code = a.ts_code AND b._seq < a._seq) AS seen
           FROM d a)
SELECT _seq, ts_code, trade_date, CAST(date_diff('day', day, seen) AS INTEGER) AS lag_days
FROM s WHERE seen > day
"""


def price_gaps(feeds) -> DataFrame:
    """Per code, open days of its exchange between its first and last price
    row, how many of them have a price row, and how many are missing.

    Open days in a range come from a running count of open days per exchange
    over the (fixed-size) calendar, into which the first and last days are
    merged. So no range join is needed, nor a calendar row for those days.
    """
    from pyspark.sql import Window

    stocks = loads.build_stocks(feeds.read("listings")) \
        .where(F.col("exchange_id").isin("SSE", "SZSE")).select("stock_id", "exchange_id")
    cal = loads.counted_calendar(feeds.calendar()) \
        .where(F.col("exchange").isin("SSE", "SZSE")) \
        .select(F.col("exchange").alias("exchange_id"),
                parse_date("cal_date", "cal_date").alias("day"),
                (F.col("is_open") == "1").alias("open"))
    # One row per stock and day, combined before any shuffle, so that re-deliveries never meet.
    prices = feeds.prices().select("ts_code", "trade_date").distinct() \
        .select("ts_code", parse_date("trade_date", "trade_date").alias("day")) \
        .withColumn("stock_id", to_stock_id("ts_code")) \
        .join(stocks, "stock_id")
    span = prices.groupBy("ts_code", "exchange_id").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"))
    # At one day, a first day counts before the calendar's row and a last day after it.
    ends = span.select("exchange_id", "ts_code", F.explode(F.array(
        F.struct(F.col("first_date").alias("day"), F.lit(0).alias("place")),
        F.struct(F.col("last_date").alias("day"), F.lit(2).alias("place")))).alias("end")) \
        .select("exchange_id", "ts_code", "end.*", F.lit(0).alias("opens"))
    merged = ends.unionByName(cal.select(
        "exchange_id", F.lit(None).cast("string").alias("ts_code"), "day", F.lit(1).alias("place"),
        F.coalesce(F.col("open").cast("int"), F.lit(0)).alias("opens")))
    w = Window.partitionBy("exchange_id").orderBy("day", "place") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = merged.withColumn("opened", F.sum("opens").over(w)).where("ts_code is not null") \
        .groupBy("ts_code").agg((F.max("opened") - F.min("opened")).cast("long").alias("open_days"))
    ranged = span.join(opened, "ts_code").select("ts_code", "first_date", "last_date", "open_days")
    traded = prices.select("ts_code", "exchange_id", "day") \
        .join(cal.where("open").select("exchange_id", "day"), ["exchange_id", "day"]) \
        .groupBy("ts_code").agg(F.count(F.lit(1)).alias("traded_days"))
    out = ranged.join(traded, "ts_code", "left") \
        .withColumn("traded_days", F.coalesce("traded_days", F.lit(0)).cast("long"))
    return out.select("ts_code", "first_date", "last_date", "open_days", "traded_days",
                      (F.col("open_days") - F.col("traded_days")).alias("missing_days"))


# ---------------------------------------------------------------- missing values
NAN_COUNT_FEEDS = (
    "daily_prices", "daily_basics", "money_flow", "balance_sheets", "income_statements",
    "cash_flows", "express_reports", "forecast_notices", "index_weights", "index_catalog",
)


def feed_nan_counts(feeds) -> DataFrame:
    """NULL and NaN counts of every floating-point column; one scan per feed."""
    parts = []
    for name in NAN_COUNT_FEEDS:
        df = feeds.read(name)
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in cols:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                     F.count_if(is_nan_value(c)).alias(f"{c}__nans")]
        one = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                     F.col(f"{c}__nans").alias("nans")) for c in cols]))
        parts.append(one.select(F.lit(name).alias("table_name"), "rows", stacked.alias("s"))
                     .select("table_name", F.col("s.column_name").alias("column_name"), "rows",
                             F.col("s.nulls").alias("nulls"), F.col("s.nans").alias("nans")))
    return _union_all(parts)


# --------------------------------------------------------------------- indexes
def index_weight_totals(feeds) -> DataFrame:
    c = loads.counted_weights(feeds.index_weights())
    has = F.col("weight").isNotNull() & ~F.isnan("weight")
    return c.groupBy("index_code", "trade_date").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(has).alias("weighted"),
        F.sum(F.when(has, F.col("weight"))).alias("total_weight"))


INDEX_WEIGHT_TOTALS_SQL = """
WITH c AS (SELECT * FROM index_weights w
           WHERE NOT EXISTS (SELECT 1 FROM index_weights x WHERE x.index_code = w.index_code
                             AND x.con_code = w.con_code AND x.trade_date = w.trade_date
                             AND x._seq > w._seq)),
     d AS (SELECT DISTINCT index_code, con_code, trade_date, weight, _seq FROM c)
SELECT index_code, trade_date, count(*) AS members,
       count(*) FILTER (WHERE weight IS NOT NULL AND CAST(weight AS VARCHAR) NOT ILIKE '%nan') AS weighted,
       sum(weight) FILTER (WHERE weight IS NOT NULL AND CAST(weight AS VARCHAR) NOT ILIKE '%nan') AS total_weight
FROM d GROUP BY index_code, trade_date
"""


# ------------------------------------------------------------------- forecasts
def forecast_revision_counts(feeds) -> DataFrame:
    f = feeds.forecasts()
    ann = parse_date("ann_date", "ann_date")
    return f.groupBy("ts_code", "end_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ann_date").alias("notices"),
        F.min(ann).alias("first_ann"), F.max(ann).alias("last_ann"))


FORECAST_REVISION_COUNTS_SQL = """
SELECT ts_code, end_date, count(*) AS rows, count(DISTINCT ann_date) AS notices,
       min(strptime(ann_date, '%Y%m%d')::DATE) AS first_ann,
       max(strptime(ann_date, '%Y%m%d')::DATE) AS last_ann
FROM forecast_notices GROUP BY ts_code, end_date
"""


def forecast_subjects(feeds) -> DataFrame:
    f = feeds.forecasts().dropDuplicates(["_seq"])
    return f.select("ts_code", "end_date", "ann_date", "_seq",
                    forecast_subject("type", "p_change_min", "p_change_max").alias("subject"))


# ------------------------------------------------------------------ statements
def statement_versions(feeds) -> DataFrame:
    """Statement periods delivered in several versions, with the kept version."""
    parts = []
    for name, version in VERSION_COLUMN.items():
        df = feeds.read(name)
        v = F.col(version)
        g = df.groupBy("ts_code", "end_date").agg(
            F.count_distinct("_seq").alias("versions"),
            F.max_by(F.col("_seq"), F.struct(v.isNull(), v, F.col("_seq"))).alias("chosen_seq"))
        parts.append(g.where(F.col("versions") > 1).select(
            F.lit(name).alias("feed"), "ts_code", "end_date", "versions", "chosen_seq"))
    return _union_all(parts)


STATEMENT_VERSIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, ts_code, end_date, count(DISTINCT _seq) AS versions,
           (SELECT x._seq FROM {t} x WHERE x.ts_code = g.ts_code AND x.end_date = g.end_date
            ORDER BY x.{v} DESC NULLS FIRST, x._seq DESC LIMIT 1) AS chosen_seq
      FROM {t} g GROUP BY ts_code, end_date HAVING count(DISTINCT _seq) > 1"""
    for t, v in VERSION_COLUMN.items()
)


def latest_income_versions(feeds) -> DataFrame:
    return keep_last_version(feeds.income(), ["ts_code", "end_date"], "update_flag").select(
        "ts_code", "end_date", "ann_date", "update_flag", "revenue", "n_income_attr_p", "_seq")


LATEST_INCOME_VERSIONS_SQL = """
SELECT DISTINCT ts_code, end_date, ann_date, update_flag, revenue, n_income_attr_p, _seq
FROM (SELECT *, row_number() OVER (PARTITION BY ts_code, end_date
                                   ORDER BY update_flag DESC NULLS FIRST, _seq DESC) AS rn
      FROM income_statements) WHERE rn = 1
"""


def statement_coverage(feeds) -> DataFrame:
    """Which statements each (code, period end) has; complete ones can become actuals."""
    keys = [feeds.read(n).select("ts_code", "end_date", F.lit(n).alias("feed")) for n in STATEMENT_FEEDS]
    g = _union_all(keys).groupBy("ts_code", "end_date").agg(
        *[F.max(F.col("feed") == n).alias(c) for n, c in
          zip(STATEMENT_FEEDS, ("has_balance", "has_income", "has_cash"))])
    return g.select("*", (F.col("has_balance") & F.col("has_income") & F.col("has_cash")).alias("complete"))


STATEMENT_COVERAGE_SQL = """
WITH k AS (SELECT ts_code, end_date FROM balance_sheets UNION SELECT ts_code, end_date FROM income_statements
           UNION SELECT ts_code, end_date FROM cash_flows),
     h AS (SELECT k.ts_code, k.end_date,
  EXISTS (SELECT 1 FROM balance_sheets b WHERE b.ts_code = k.ts_code AND b.end_date = k.end_date) AS has_balance,
  EXISTS (SELECT 1 FROM income_statements b WHERE b.ts_code = k.ts_code AND b.end_date = k.end_date) AS has_income,
  EXISTS (SELECT 1 FROM cash_flows b WHERE b.ts_code = k.ts_code AND b.end_date = k.end_date) AS has_cash
  FROM k)
SELECT *, has_balance AND has_income AND has_cash AS complete FROM h
"""


def _gap(a, b):
    """a / b - 1, NULL when either is NULL or b is 0."""
    return F.try_divide(a, b) - 1


def express_revision_gap(feeds) -> DataFrame:
    """Express (preliminary) figures against the actual statements of the same period end."""
    stocks = loads.build_stocks(feeds.read("listings")).select("stock_id")
    b = loads.statement_versions(feeds.balance_sheets(), "update_flag") \
        .select("ts_code", "end_date", F.col("total_hldr_eqy_exc_min_int").alias("actual_net_assets"))
    i = loads.statement_versions(feeds.income(), "update_flag") \
        .select("ts_code", "end_date", F.col("revenue").alias("actual_revenue"))
    c = loads.statement_versions(feeds.cash_flows(), "update_flag").select("ts_code", "end_date")
    e = loads.statement_versions(feeds.express(), "is_audit").select(
        "ts_code", "end_date", F.col("revenue").alias("express_revenue"),
        F.col("total_hldr_eqy_exc_min_int").alias("express_net_assets"))
    j = e.join(b, ["ts_code", "end_date"]).join(i, ["ts_code", "end_date"]) \
        .join(c, ["ts_code", "end_date"])
    j = j.withColumn("stock_id", to_stock_id("ts_code")).join(stocks, "stock_id", "left_semi")
    vals = {c: nan_to_null(c) for c in ("express_revenue", "actual_revenue",
                                        "express_net_assets", "actual_net_assets")}
    return j.select(
        "stock_id", parse_date("end_date", "end_date").alias("end_date"),
        vals["express_revenue"].alias("express_revenue"), vals["actual_revenue"].alias("actual_revenue"),
        _gap(vals["express_revenue"], vals["actual_revenue"]).alias("revenue_gap"),
        vals["express_net_assets"].alias("express_net_assets"),
        vals["actual_net_assets"].alias("actual_net_assets"),
        _gap(vals["express_net_assets"], vals["actual_net_assets"]).alias("net_assets_gap"))


# ------------------------------------------------------------------- calendars
def trading_calendar_mismatch(feeds) -> DataFrame:
    c = loads.counted_calendar(feeds.calendar()).where(F.col("exchange").isin("SSE", "SZSE"))
    g = c.groupBy("cal_date").agg(
        F.max(F.when(F.col("exchange") == "SSE", F.col("is_open") == "1")).alias("sse_open"),
        F.max(F.when(F.col("exchange") == "SZSE", F.col("is_open") == "1")).alias("szse_open"))
    differ = F.col("sse_open").isNull() | F.col("szse_open").isNull() | \
        (F.col("sse_open") != F.col("szse_open"))
    return g.where(differ).select(parse_date("cal_date", "cal_date").alias("cal_date"),
                                  "sse_open", "szse_open")


TRADING_CALENDAR_MISMATCH_SQL = """
WITH c AS (SELECT exchange, cal_date, is_open FROM trade_calendar t
           WHERE exchange IN ('SSE', 'SZSE') AND NOT EXISTS (
             SELECT 1 FROM trade_calendar x WHERE x.exchange = t.exchange
             AND x.cal_date = t.cal_date AND x._seq > t._seq)),
     s AS (SELECT cal_date, is_open = '1' AS o FROM c WHERE exchange = 'SSE'),
     z AS (SELECT cal_date, is_open = '1' AS o FROM c WHERE exchange = 'SZSE')
SELECT DISTINCT strptime(coalesce(s.cal_date, z.cal_date), '%Y%m%d')::DATE AS cal_date,
       s.o AS sse_open, z.o AS szse_open
FROM s FULL OUTER JOIN z ON s.cal_date = z.cal_date
WHERE s.o IS NULL OR z.o IS NULL OR s.o <> z.o
"""


# ----------------------------------------------------------------- known codes
# Feed, code column and date column of every feed checked against the listings.
CODED_FEEDS = (
    ("daily_prices", "ts_code", "trade_date"), ("daily_basics", "ts_code", "trade_date"),
    ("money_flow", "ts_code", "trade_date"), ("balance_sheets", "ts_code", "end_date"),
    ("income_statements", "ts_code", "end_date"), ("cash_flows", "ts_code", "end_date"),
    ("express_reports", "ts_code", "end_date"), ("forecast_notices", "ts_code", "end_date"),
    ("index_weights", "con_code", "trade_date"),
)


def unknown_feed_codes(feeds) -> DataFrame:
    known = feeds.read("listings").select(F.col("ts_code").alias("code")).distinct()
    parts = []
    for name, code, day in CODED_FEEDS:
        g = feeds.read(name).groupBy(F.col(code).alias("code")).agg(
            F.count(F.lit(1)).alias("rows"), F.min(day).alias("first_date"),
            F.max(day).alias("last_date"))
        parts.append(g.join(known, "code", "left_anti").select(
            F.lit(name).alias("feed"), "code", "rows", "first_date", "last_date"))
    return _union_all(parts)


UNKNOWN_FEED_CODES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS feed, {c} AS code, count(*) AS rows, min({d}) AS first_date,
           max({d}) AS last_date
      FROM {t} WHERE {c} NOT IN (SELECT ts_code FROM listings) GROUP BY {c}"""
    for t, c, d in CODED_FEEDS
)


def rows_after_delisting(feeds) -> DataFrame:
    stocks = loads.build_stocks(feeds.read("listings")).where(F.col("delisted_on").isNotNull()) \
        .select("stock_id", "delisted_on")
    p = feeds.prices().groupBy("ts_code", "trade_date").agg(F.count(F.lit(1)).alias("rows")) \
        .select("ts_code", parse_date("trade_date", "trade_date").alias("trade_date"), "rows") \
        .withColumn("stock_id", to_stock_id("ts_code"))
    j = p.join(stocks, "stock_id").where(F.col("trade_date") >= F.col("delisted_on"))
    return j.select("ts_code", "trade_date", "delisted_on", "rows")


PRICE_GAPS_SQL = f"""
WITH s AS (SELECT stock_id, exchange_id FROM ({loads.STOCKS_SQL}) WHERE exchange_id IN ('SSE', 'SZSE')),
c AS (SELECT exchange AS exchange_id, strptime(cal_date, '%Y%m%d')::DATE AS day, is_open = '1' AS open
      FROM ({loads.COUNTED_CALENDAR_SQL}) WHERE exchange IN ('SSE', 'SZSE')),
p AS (SELECT DISTINCT d.ts_code, s.exchange_id, strptime(d.trade_date, '%Y%m%d')::DATE AS day
      FROM daily_prices d JOIN s ON s.stock_id = replace(d.ts_code, '.', '-')),
r AS (SELECT ts_code, exchange_id, min(day) AS first_date, max(day) AS last_date FROM p GROUP BY ALL),
n AS (SELECT r.ts_code, r.first_date, r.last_date,
       (SELECT count(*) FROM c WHERE c.exchange_id = r.exchange_id AND c.open
          AND c.day BETWEEN r.first_date AND r.last_date) AS open_days,
       (SELECT count(*) FROM p JOIN c ON c.exchange_id = p.exchange_id AND c.day = p.day AND c.open
          WHERE p.ts_code = r.ts_code) AS traded_days
      FROM r)
SELECT *, open_days - traded_days AS missing_days FROM n
"""

ROWS_AFTER_DELISTING_SQL = f"""
WITH s AS (SELECT stock_id, delisted_on FROM ({loads.STOCKS_SQL}) WHERE delisted_on IS NOT NULL)
SELECT d.ts_code, strptime(d.trade_date, '%Y%m%d')::DATE AS trade_date, s.delisted_on, count(*) AS rows
FROM daily_prices d JOIN s ON s.stock_id = replace(d.ts_code, '.', '-')
WHERE strptime(d.trade_date, '%Y%m%d')::DATE >= s.delisted_on
GROUP BY ALL
"""


def _fixed4_sql(c: str) -> str:
    return (f"(CASE WHEN {c} IS NULL OR CAST({c} AS VARCHAR) ILIKE '%nan' THEN 'nan' "
            f"ELSE printf('%.4f', {c}) END)")


FORECAST_SUBJECTS_SQL = f"""
SELECT DISTINCT ts_code, end_date, ann_date, _seq,
       coalesce(type, 'None') || ' (' || {_fixed4_sql('p_change_min')} || '% - '
       || {_fixed4_sql('p_change_max')} || '%)' AS subject
FROM forecast_notices
"""

EXPRESS_REVISION_GAP_SQL = f"""
WITH b AS {loads._chosen_sql('balance_sheets', 'update_flag')},
i AS {loads._chosen_sql('income_statements', 'update_flag')},
c AS {loads._chosen_sql('cash_flows', 'update_flag')},
e AS {loads._chosen_sql('express_reports', 'is_audit')},
j AS (SELECT replace(e.ts_code, '.', '-') AS stock_id, strptime(e.end_date, '%Y%m%d')::DATE AS end_date,
             {loads._clean_sql('e.revenue')} AS express_revenue, {loads._clean_sql('i.revenue')} AS actual_revenue,
             {loads._clean_sql('e.total_hldr_eqy_exc_min_int')} AS express_net_assets,
             {loads._clean_sql('b.total_hldr_eqy_exc_min_int')} AS actual_net_assets
      FROM e JOIN b ON b.ts_code = e.ts_code AND b.end_date = e.end_date
             JOIN i ON i.ts_code = e.ts_code AND i.end_date = e.end_date
             JOIN c ON c.ts_code = e.ts_code AND c.end_date = e.end_date)
SELECT stock_id, end_date, express_revenue, actual_revenue,
       CASE WHEN actual_revenue = 0 THEN NULL ELSE express_revenue / actual_revenue - 1 END AS revenue_gap,
       express_net_assets, actual_net_assets,
       CASE WHEN actual_net_assets = 0 THEN NULL ELSE express_net_assets / actual_net_assets - 1 END AS net_assets_gap
FROM j WHERE stock_id IN (SELECT stock_id FROM ({loads.STOCKS_SQL}))
"""
