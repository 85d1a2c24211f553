"""Each building block of the loads, run on its own over a folder of landed feeds.

These functions take ``(spark, feed_dir)`` like the jobs in ``jobs``, and
return what one operator produces on the whole feed: a scan with its request
filter, a join, a version choice, a column transform, a cursor. They are the
pieces ``plans.loads`` composes, exposed so each can be inspected and checked
separately on real data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import jobs
from .functions import columns as C
from .operators import dedup, incremental, tables
from .plans import loads, valuation
from .plans.loads import read_stored
from .schemas import FLOW_FEED_COLUMNS, MULTIPLES, STORED_SCHEMAS

RUN_DATE = jobs.RUN_DATE


def _feeds(spark, feed_dir):
    return jobs.feeds_of(spark, feed_dir)


def _windows(feeds, date_col="trade_date"):
    return incremental.load_windows(jobs.known_stocks(feeds), None, date_col, RUN_DATE)


def _in_window(feeds, name, cols, date_col="trade_date"):
    f = feeds.read(name).withColumn("stock_id", C.to_stock_id("ts_code"))
    f = f.withColumn("day", C.parse_date(date_col, date_col))
    return incremental.filter_load_window(f, _windows(feeds), F.col("day")) \
        .select("stock_id", "ts_code", date_col, *cols, "_seq")


# ----------------------------------------------------------------- scans
def scan_listings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Listing rows with status L, P or D."""
    return _feeds(spark, feed_dir).listings().select(
        "ts_code", "exchange", "symbol", "name", "list_date", "delist_date", "list_status", "_seq")


def scan_calendar(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Open days of SSE and SZSE from 1990-01-01, latest delivery per day."""
    days = loads.open_days(_feeds(spark, feed_dir).calendar())
    return days.where(F.col("trade_date") >= F.lit(loads.EARLIEST_START))


def scan_index_catalog(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Catalogue rows of the seven requested index markets."""
    return _feeds(spark, feed_dir).index_catalog().select("ts_code", "name", "market", "_seq")


def scan_index_weights(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Constituent weights of the snapshot day, as delivered."""
    feeds = _feeds(spark, feed_dir)
    day = loads.snapshot_day(feeds.calendar(), RUN_DATE).strftime("%Y%m%d")
    return feeds.index_weights().where(F.col("trade_date") == day) \
        .select("index_code", "con_code", "trade_date", "weight", "_seq")


def scan_prices(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Price rows inside each known stock's load window."""
    return _in_window(_feeds(spark, feed_dir), "daily_prices",
                      ["open", "close", "high", "low", "vol", "amount"])


def scan_adj_factors(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _in_window(_feeds(spark, feed_dir), "daily_basics", ["adj_factor"])


def scan_share_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _in_window(_feeds(spark, feed_dir), "daily_basics", ["total_share", "float_share"])


def scan_money_flow(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _in_window(_feeds(spark, feed_dir), "money_flow", list(FLOW_FEED_COLUMNS))


def _known_rows(feeds, name):
    f = feeds.read(name).withColumn("stock_id", C.to_stock_id("ts_code"))
    return f.join(jobs.known_stocks(feeds).select("stock_id"), "stock_id", "left_semi")


def scan_balance_sheets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The whole balance-sheet history of known stocks."""
    return _known_rows(_feeds(spark, feed_dir), "balance_sheets")


def scan_income(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _known_rows(_feeds(spark, feed_dir), "income_statements")


def scan_cash_flows(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _known_rows(_feeds(spark, feed_dir), "cash_flows")


def scan_express(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _known_rows(_feeds(spark, feed_dir), "express_reports")


def scan_forecasts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Forecast notices announced inside each known stock's window."""
    feeds = _feeds(spark, feed_dir)
    f = feeds.forecasts().where(F.col("ann_date").isNotNull()) \
        .withColumn("stock_id", C.to_stock_id("ts_code")) \
        .withColumn("ann", C.parse_date("ann_date", "ann_date"))
    return incremental.filter_load_window(f, _windows(feeds, "published_on"), F.col("ann"))


def scan_table(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Chosen columns of a stored table: the stock list a load reads back."""
    feeds = _feeds(spark, feed_dir)
    store = jobs.new_store(spark, "scan_table")
    loads.run_load_stocks(store, feeds)
    return read_stored(store, "stocks").select("stock_id", "listed_on", "delisted_on")


# --------------------------------------------------- sinks and maintenance
def append_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """A calendar stored up to 2020 with the later open days appended, without
    a duplicate check."""
    days = loads.open_days(_feeds(spark, feed_dir).calendar())
    stored = days.where(F.col("trade_date") <= F.lit(dt.date(2020, 12, 31)))
    return tables.append_rows(stored, incremental.calendar_delta(days, stored, loads.EARLIEST_START))


def upsert_by_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stocks upserted onto a table holding those of SSE with valuation columns:
    incoming values replace stored ones, the valuation columns survive, and the
    stocks of SZSE are inserted."""
    feeds = _feeds(spark, feed_dir)
    incoming = jobs.known_stocks(feeds)
    stored = incoming.where("exchange_id = 'SSE'").select(
        "stock_id", F.lit("OLD").alias("name"), F.lit(1.5).alias("pb_rate"))
    return tables.upsert_by_key(stored, incoming, ["stock_id"])


def upsert_by_period(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Preliminary rows upserted by (stock, year, period) onto the actuals."""
    feeds = _feeds(spark, feed_dir)
    stocks = jobs.known_stocks(feeds)
    empty = spark.createDataFrame([], STORED_SCHEMAS["financials"])
    return loads.apply_financials(empty, feeds, stocks)


def replace_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Index membership replaced whole, twice: the second replace leaves only its rows."""
    feeds = _feeds(spark, feed_dir)
    store = jobs.new_store(spark, "replace_snapshot")
    loads.run_load_index_members(store, feeds, dt.date(2025, 6, 30))
    loads.run_load_index_members(store, feeds, RUN_DATE)
    return read_stored(store, "index_members")


def update_columns(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Valuation columns set on every stock, NULLs included."""
    feeds = _feeds(spark, feed_dir)
    stocks = jobs.known_stocks(feeds)
    values = valuation.valuation_snapshot(jobs.daily_bars(feeds, measures=MULTIPLES), stocks)
    cols = [c for c in values.columns if c != "stock_id"]
    return tables.update_columns(stocks, values, ["stock_id"], cols)


def assign_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Unique positive ids for the bars a load appends."""
    return tables.assign_ids(jobs.daily_bars(_feeds(spark, feed_dir), measures=("close",)), 0)


# ------------------------------------------------- projections and filters
def project_rename(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Catalogue rows mapped to index columns with the constant kind 'X'."""
    return loads.build_indexes(_feeds(spark, feed_dir).read("index_catalog"))


def filter_equals(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stored financials of one status: the actual ('A') rows."""
    fin = jobs._financials(_feeds(spark, feed_dir))
    return fin.where(F.col("status") == "A")


def filter_positive(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Bar days with a positive PE."""
    bars = jobs.daily_bars(_feeds(spark, feed_dir), measures=("pe",))
    return bars.where(F.col("pe") > 0)


def filter_before_as_of(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Open days strictly before the run date."""
    days = loads.open_days(_feeds(spark, feed_dir).calendar())
    return days.where(F.col("trade_date") < F.lit(RUN_DATE))


# ------------------------------------------------------------------- joins
def join_daily_inner(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Prices joined with factors and share counts; days missing from either drop."""
    return jobs.daily_bars(_feeds(spark, feed_dir), measures=(
        "open", "close", "high", "low", "volume", "amount", "adj_factor", "total_shares",
        "float_shares"))


def join_flow_left(spark: SparkSession, feed_dir: str) -> DataFrame:
    return jobs.daily_bars(_feeds(spark, feed_dir))


def join_statements(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Actual periods: the three chosen statements joined on period end."""
    feeds = _feeds(spark, feed_dir)
    return loads.build_actuals(feeds.balance_sheets(), feeds.income(), feeds.cash_flows(),
                               jobs.known_stocks(feeds))


def latest_row(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each stock's latest bar day and its PS, PE and PCF, NULLs kept."""
    bars = jobs.daily_bars(_feeds(spark, feed_dir), measures=("ps", "pe", "pcf"))
    return bars.groupBy("stock_id").agg(
        F.max("trade_date").alias("trade_date"),
        *[dedup.latest_value(m, "trade_date").alias(m) for m in ("ps", "pe", "pcf")])


def latest_non_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each stock's PB on its latest day with a PB."""
    bars = jobs.daily_bars(_feeds(spark, feed_dir), measures=("pb",))
    return bars.groupBy("stock_id").agg(dedup.latest_non_null("pb", "trade_date").alias("pb"))


def match_existing(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Second-run financial rows marked by whether the first run stored their key."""
    feeds = _feeds(spark, feed_dir)
    stocks = jobs.known_stocks(feeds)
    early = feeds.restricted({n: F.col("ann_date") <= "20241231" for n in (
        "balance_sheets", "income_statements", "cash_flows", "express_reports")})
    empty = spark.createDataFrame([], STORED_SCHEMAS["financials"])
    first = loads.apply_financials(empty, early, stocks)
    incoming = loads.build_actuals(feeds.balance_sheets(), feeds.income(), feeds.cash_flows(), stocks)
    keys = ["stock_id", "year", "period"]
    hit = first.select(*keys, F.lit(True).alias("matched"))
    return incoming.join(hit, keys, "left").withColumn("matched", F.coalesce("matched", F.lit(False)))


def attach_cursor(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every stock with the last bar day a load at mid-2025 stored (NULL if none)."""
    feeds = _feeds(spark, feed_dir)
    bars = loads.bars_from_feeds(feeds, jobs.known_stocks(feeds), None, dt.date(2025, 6, 30),
                                 ("close",))
    cursors = incremental.max_date_per_key(bars, "stock_id", "trade_date")
    return jobs.known_stocks(feeds).select("stock_id").join(cursors, "stock_id", "left")


# ------------------------------------------------------------ aggregations
def max_date_per_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Latest price day per code, as delivered."""
    p = _feeds(spark, feed_dir).prices().select("ts_code", C.parse_date("trade_date").alias("d"))
    return incremental.max_date_per_key(p, "ts_code", "d")


def last_trading_day(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The latest day before the run date open on either exchange (one row)."""
    days = loads.open_days(_feeds(spark, feed_dir).calendar())
    return days.where(F.col("trade_date") < F.lit(RUN_DATE)) \
        .agg(F.max("trade_date").alias("last_trading_day"))


def positive_median(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per stock, the discrete median of its positive PB, PS, PE and PCF."""
    bars = jobs.daily_bars(_feeds(spark, feed_dir), measures=MULTIPLES)
    return bars.groupBy("stock_id").agg(
        *[valuation.exact_positive_median(m).alias(f"{m}_median") for m in MULTIPLES])


def history_percent_rank(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Percent rank of each day's PE within the stock's whole history, NULLs last."""
    from pyspark.sql import Window

    bars = jobs.daily_bars(_feeds(spark, feed_dir), measures=("pe",))
    w = Window.partitionBy("stock_id").orderBy(F.col("pe").asc_nulls_last())
    return bars.select("stock_id", "trade_date", "pe", F.percent_rank().over(w).alias("pe_rank"))


def sort_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Income rows ordered within each partition by key, end date and version."""
    inc = _feeds(spark, feed_dir).income()
    return inc.repartition("ts_code").sortWithinPartitions(
        "ts_code", "end_date", F.col("update_flag").asc_nulls_last(), "_seq")


def first_or_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every stock with its first bar day, NULL for a stock without bars."""
    feeds = _feeds(spark, feed_dir)
    bars = jobs.daily_bars(feeds, measures=("close",))
    first = bars.groupBy("stock_id").agg(F.min("trade_date").alias("first_bar"))
    return jobs.known_stocks(feeds).select("stock_id").join(first, "stock_id", "left")


def union_all(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The listing pulls in request order, each tagged with its position."""
    listings = _feeds(spark, feed_dir).listings()
    parts = [listings.where(F.col("list_status") == s).withColumn("pull", F.lit(i))
             for i, s in enumerate(("L", "P", "D"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ------------------------------------------------------- column transforms
def _listing_columns(spark, feed_dir, *cols):
    return _feeds(spark, feed_dir).read("listings").select(*cols)


def normalize_codes(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _listing_columns(spark, feed_dir, "ts_code", C.to_stock_id("ts_code").alias("stock_id"))


def feed_codes(spark: SparkSession, feed_dir: str) -> DataFrame:
    ids = jobs.known_stocks(_feeds(spark, feed_dir)).select("stock_id")
    return ids.select("stock_id", C.to_feed_code("stock_id").alias("ts_code"))


def parse_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _listing_columns(spark, feed_dir, "ts_code", "list_date",
                            C.parse_date("list_date", "list_date").alias("listed_on"))


def format_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    days = loads.open_days(_feeds(spark, feed_dir).calendar())
    return days.select("exchange_id", "trade_date", C.format_date("trade_date").alias("text"))


def _period_ends(spark, feed_dir):
    inc = _feeds(spark, feed_dir).income()
    return inc.select("ts_code", C.parse_date("end_date", "end_date").alias("end_date")).distinct()


def report_year(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _period_ends(spark, feed_dir).withColumn("year", F.year("end_date"))


def report_period(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _period_ends(spark, feed_dir).withColumn("period", C.report_period("end_date"))


def period_end_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Period ends rebuilt from (year, period); months 7, 10 and 11 move."""
    e = _period_ends(spark, feed_dir)
    return e.select("ts_code", "end_date",
                    C.period_end_date(F.year("end_date"), C.report_period("end_date")).alias("period_end"))


def shift_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    stocks = jobs.known_stocks(_feeds(spark, feed_dir))
    return stocks.select("stock_id", "listed_on", F.date_add("listed_on", 1).alias("next_day"),
                         F.date_sub("delisted_on", 1).alias("last_day"))


def as_of_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The load windows ending at the run date (or the day before delisting)."""
    return _windows(_feeds(spark, feed_dir))


def earliest_announcement(spark: SparkSession, feed_dir: str) -> DataFrame:
    return join_statements(spark, feed_dir).select("stock_id", "year", "period", "published_on")


def default_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Express announcement days, the period end standing in for a missing one."""
    e = _feeds(spark, feed_dir).express()
    end = C.parse_date("end_date", "end_date")
    return e.select("ts_code", "end_date", "ann_date",
                    F.coalesce(C.parse_date("ann_date", "ann_date"), end).alias("published_on"))


def nan_to_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    flow = _feeds(spark, feed_dir).money_flow()
    return flow.select("ts_code", "trade_date", "_seq",
                       *[C.nan_to_null(c).alias(c) for c in FLOW_FEED_COLUMNS])


def scale_units(spark: SparkSession, feed_dir: str) -> DataFrame:
    return jobs.daily_bars(_feeds(spark, feed_dir), measures=(
        "volume", "amount", "total_shares", "float_shares"))


def ratio_to_median(spark: SparkSession, feed_dir: str) -> DataFrame:
    return jobs.valuation_snapshot(spark, feed_dir).select(
        "stock_id", *[f"{m}_rate" for m in MULTIPLES])


# ------------------------------------------------------------- incremental

def calendar_delta(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Open days after each exchange's last day stored by a first load of 2016-2020."""
    days = loads.open_days(_feeds(spark, feed_dir).calendar())
    stored = days.where(F.col("trade_date") <= F.lit(dt.date(2020, 12, 31)))
    return incremental.calendar_delta(days, stored, loads.EARLIEST_START)
