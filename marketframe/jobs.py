"""Runnable jobs: each takes a session and the folder of landed feeds.

Every function here reads the feed folder (one Parquet file or folder per
feed), runs one load, report or stream over the whole of it and returns the
result as a DataFrame. Loads that maintain stored tables write them to a fresh
folder under the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.columns import parse_date
from .operators.tables import assign_ids, max_id
from .plans import loads
from .plans.loads import read_stored
from .schemas import BAR_COLUMNS, FLOW_BAR_COLUMNS, MULTIPLES, VALUATION_COLUMNS
from .session import new_run_folder
from .sources.feeds import CALENDAR_EXCHANGES, Feeds
from .sources.store import TableStore
from .streaming.latest import is_stored, publish, read_latest, stream_batch

# The run date the landed feeds were prepared for.
RUN_DATE = dt.date(2025, 12, 31)


def feeds_of(spark: SparkSession, feed_dir: str) -> Feeds:
    return Feeds(spark, feed_dir)


def new_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, purpose))


def known_stocks(feeds: Feeds) -> DataFrame:
    """The stock master a load from an empty store writes."""
    return loads.build_stocks(feeds.read("listings"))


def daily_bars(feeds: Feeds, as_of: dt.date = RUN_DATE, measures=None) -> DataFrame:
    """Bars (with multiples and ``has_flow``) a load from an empty store builds;
    ``measures`` limits them to the bar columns a report reads."""
    return loads.bars_from_feeds(feeds, known_stocks(feeds), None, as_of,
                                 measures or loads.ALL_BAR_MEASURES)


# ------------------------------------------------------------------ the loads
def load_stocks(spark: SparkSession, feed_dir: str) -> DataFrame:
    store = new_store(spark, "load_stocks")
    loads.run_load_stocks(store, feeds_of(spark, feed_dir))
    return read_stored(store, "stocks").select(
        "stock_id", "exchange_id", "symbol", "name", "listed_on", "delisted_on")


def load_trading_days(spark: SparkSession, feed_dir: str) -> DataFrame:
    store = new_store(spark, "load_trading_days")
    loads.run_load_trading_days(store, feeds_of(spark, feed_dir))
    return read_stored(store, "trading_days")


def load_indexes(spark: SparkSession, feed_dir: str) -> DataFrame:
    store = new_store(spark, "load_indexes")
    loads.run_load_indexes(store, feeds_of(spark, feed_dir))
    return read_stored(store, "indexes")


def load_index_members(spark: SparkSession, feed_dir: str) -> DataFrame:
    store = new_store(spark, "load_index_members")
    loads.run_load_index_members(store, feeds_of(spark, feed_dir), RUN_DATE)
    return read_stored(store, "index_members")


def _store_with_stocks(spark: SparkSession, feeds: Feeds, purpose: str) -> TableStore:
    store = new_store(spark, purpose)
    loads.run_load_stocks(store, feeds)
    return store


def load_daily_bars(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = feeds_of(spark, feed_dir)
    store = _store_with_stocks(spark, feeds, "load_daily_bars")
    loads.run_load_daily_bars(store, feeds, RUN_DATE)
    return read_stored(store, "daily_bars").select(*BAR_COLUMNS)


def load_financials(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = feeds_of(spark, feed_dir)
    store = _store_with_stocks(spark, feeds, "load_financials")
    loads.run_load_financials(store, feeds)
    return read_stored(store, "financials")


def load_forecasts(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = feeds_of(spark, feed_dir)
    store = _store_with_stocks(spark, feeds, "load_forecasts")
    loads.run_load_forecasts(store, feeds, RUN_DATE)
    return read_stored(store, "forecasts")


def valuation_snapshot(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Valuation columns written onto every stored stock, from the bars a daily load
    would store."""
    feeds = feeds_of(spark, feed_dir)
    store = _store_with_stocks(spark, feeds, "valuation_snapshot")
    loads.run_valuation_snapshot(store, daily_bars(feeds, measures=MULTIPLES))
    return read_stored(store, "stocks").select("stock_id", *VALUATION_COLUMNS)


def refresh_all(spark: SparkSession, feed_dir: str) -> DataFrame:
    store = new_store(spark, "refresh_all")
    return loads.refresh_all(store, feeds_of(spark, feed_dir), RUN_DATE)


# ------------------------------------------------------------- loads, twice
def load_daily_bars_two_runs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """A first run at 2025-06-30 on feeds missing March 2025, then a second run
    at 2025-12-31 on the full feeds: cursors only move forward, so March stays
    missing for every stock the first run carried past it."""
    feeds = feeds_of(spark, feed_dir)
    hole = ~F.col("trade_date").between("20250301", "20250331")
    early = feeds.restricted({"daily_prices": hole, "daily_basics": hole, "money_flow": hole})
    store = _store_with_stocks(spark, feeds, "load_daily_bars_two_runs")
    loads.run_load_daily_bars(store, early, dt.date(2025, 6, 30))
    loads.run_load_daily_bars(store, feeds, RUN_DATE)
    return read_stored(store, "daily_bars").select(*BAR_COLUMNS)


def load_forecasts_two_runs(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = feeds_of(spark, feed_dir)
    store = _store_with_stocks(spark, feeds, "load_forecasts_two_runs")
    loads.run_load_forecasts(store, feeds, dt.date(2024, 12, 31))
    loads.run_load_forecasts(store, feeds, RUN_DATE)
    return read_stored(store, "forecasts")


def load_financials_two_runs(spark: SparkSession, feed_dir: str) -> DataFrame:
    """A first run on what had been announced by 2024-12-31, then a run on all
    rows: later statements promote preliminary rows and keep their ids."""
    feeds = feeds_of(spark, feed_dir)
    announced = F.col("ann_date").isNotNull() & (F.col("ann_date") <= "20241231")
    early = feeds.restricted({n: announced for n in (
        "balance_sheets", "income_statements", "cash_flows", "express_reports")})
    store = _store_with_stocks(spark, feeds, "load_financials_two_runs")
    loads.run_load_financials(store, early)
    loads.run_load_financials(store, feeds)
    return read_stored(store, "financials")


# ------------------------------------------------------- windows and chunks
def pending_load_windows(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What a daily load at 2025-12-31 still has to fetch after one at 2024-12-31."""
    from .operators.incremental import load_windows

    feeds = feeds_of(spark, feed_dir)
    store = _store_with_stocks(spark, feeds, "pending_load_windows")
    loads.run_load_daily_bars(store, feeds, dt.date(2024, 12, 31))
    w = load_windows(read_stored(store, "stocks"), loads.bar_cursors(store), "trade_date", RUN_DATE)
    return w.where(F.col("from_date") <= F.col("to_date"))


def plan_backfill_chunks(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .operators.incremental import load_windows, split_date_ranges

    feeds = feeds_of(spark, feed_dir)
    w = load_windows(known_stocks(feeds), None, "trade_date", RUN_DATE)
    return split_date_ranges(w, BACKFILL_CHUNK_DAYS).select(
        "stock_id", "chunk_no", "chunk_start", "chunk_end")


# Longest date range one backfill pass requests per stock.
BACKFILL_CHUNK_DAYS = 5000


def backfill_daily_bars(store: TableStore, feeds: Feeds, as_of: dt.date,
                        days: int = BACKFILL_CHUNK_DAYS) -> None:
    """Load bars chunk by chunk: pass k appends every stock's k-th chunk.

    Each pass recomputes the cursors from the store and starts every chunk
    after the stock's last stored day, so a stop between passes and a restart
    resume at the first chunk not yet stored. Only the pass count (a scalar)
    reaches the driver.
    """
    from .operators.incremental import load_windows, split_date_ranges

    stocks = read_stored(store, "stocks")
    plan = split_date_ranges(load_windows(stocks, None, "trade_date", as_of), days)
    plan = plan.select("stock_id", "chunk_no", "chunk_start", "chunk_end").checkpoint(eager=True)
    passes = plan.agg(F.max("chunk_no")).first()[0]
    for k in range(0 if passes is None else passes + 1):
        cursors = loads.bar_cursors(store).withColumnRenamed("trade_date", "last_date")
        chunk = plan.where(F.col("chunk_no") == k).join(cursors, "stock_id", "left")
        start = F.greatest(F.col("chunk_start"), F.date_add(F.col("last_date"), 1))
        windows = chunk.select("stock_id", F.coalesce(start, F.col("chunk_start")).alias("from_date"),
                               F.col("chunk_end").alias("to_date")) \
            .where(F.col("from_date") <= F.col("to_date"))
        loads.run_load_daily_bars(store, feeds, as_of, windows=windows)


def backfill_in_chunks(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = feeds_of(spark, feed_dir)
    store = _store_with_stocks(spark, feeds, "backfill_in_chunks")
    backfill_daily_bars(store, feeds, RUN_DATE)
    return read_stored(store, "daily_bars").select(*BAR_COLUMNS)


# ------------------------------------------------------------------- audit
def audit_constraints(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Key, parent and length violations in the tables a full refresh writes."""
    from .operators.tables import audit_constraints as audit
    from .schemas import FOREIGN_KEYS, KEYS, LENGTH_LIMITS, STORED_TABLES

    store = new_store(spark, "audit_constraints")
    loads.refresh_all(store, feeds_of(spark, feed_dir), RUN_DATE)
    tables = {t: read_stored(store, t) for t in STORED_TABLES}
    # Forecasts have no declared key (a revision adds a row for the same period), so only
    # their parents and lengths are checked; length rows still name the key.
    keyed = {t: k for t, k in KEYS.items() if t != "forecasts"}
    return audit(tables, keyed, FOREIGN_KEYS, LENGTH_LIMITS, row_keys=KEYS)


# ------------------------------------------------------------ feed reports
def feed_key_duplicates(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.feed_key_duplicates(feeds_of(spark, feed_dir))


def price_revision_diffs(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.price_revision_diffs(feeds_of(spark, feed_dir))


def late_price_rows(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.late_price_rows(feeds_of(spark, feed_dir))


def price_gaps(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.price_gaps(feeds_of(spark, feed_dir))


def feed_nan_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.feed_nan_counts(feeds_of(spark, feed_dir))


def index_weight_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.index_weight_totals(feeds_of(spark, feed_dir))


def forecast_revision_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.forecast_revision_counts(feeds_of(spark, feed_dir))


def forecast_subjects(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.forecast_subjects(feeds_of(spark, feed_dir))


def statement_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.statement_versions(feeds_of(spark, feed_dir))


def latest_income_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.latest_income_versions(feeds_of(spark, feed_dir))


def statement_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.statement_coverage(feeds_of(spark, feed_dir))


def express_revision_gap(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.express_revision_gap(feeds_of(spark, feed_dir))


def trading_calendar_mismatch(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.trading_calendar_mismatch(feeds_of(spark, feed_dir))


def unknown_feed_codes(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.unknown_feed_codes(feeds_of(spark, feed_dir))


def rows_after_delisting(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import feed_reports
    return feed_reports.rows_after_delisting(feeds_of(spark, feed_dir))


def reconcile_daily_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """What became of every row of the daily feeds; rows with a bad date are set aside in a
    stored table."""
    from .plans import reconcile
    feeds = feeds_of(spark, feed_dir)
    store = new_store(spark, "reconcile_daily_feeds")
    store.replace(reconcile.QUARANTINE, reconcile.bad_date_rows(feeds))
    return reconcile.feed_row_fates(feeds, known_stocks(feeds), RUN_DATE)


# ------------------------------------------------------------- bar reports
def _bars(spark: SparkSession, feed_dir: str, *measures: str) -> DataFrame:
    return daily_bars(feeds_of(spark, feed_dir), measures=measures or None)


def adjusted_daily_returns(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import bar_reports
    return bar_reports.adjusted_daily_returns(_bars(spark, feed_dir, "close", "adj_factor"))


def adjusted_prices(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import bar_reports
    return bar_reports.adjusted_prices(_bars(spark, feed_dir, "close", "adj_factor"))


def daily_market_value(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import bar_reports
    return bar_reports.daily_market_value(
        _bars(spark, feed_dir, "close", "total_shares", "float_shares"))


def turnover_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import bar_reports
    return bar_reports.turnover_rate(_bars(spark, feed_dir, "volume", "float_shares"))


def main_net_inflow(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import bar_reports
    return bar_reports.main_net_inflow(_bars(
        spark, feed_dir, "buy_sm", "sell_sm", "buy_lg", "sell_lg", "buy_elg", "sell_elg", "has_flow"))


def market_money_flow_daily(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import bar_reports
    return bar_reports.market_money_flow_daily(_bars(spark, feed_dir, *FLOW_BAR_COLUMNS))


def monthly_bars(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import bar_reports
    return bar_reports.monthly_bars(
        _bars(spark, feed_dir, "open", "high", "low", "close", "volume", "amount"))


def top_turnover_per_day(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import bar_reports
    return bar_reports.top_turnover_per_day(_bars(spark, feed_dir, "amount"))


def latest_bars(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import bar_reports
    return bar_reports.latest_bars(_bars(spark, feed_dir), list(BAR_COLUMNS[1:]))


def bar_join_coverage(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import bar_reports
    feeds = feeds_of(spark, feed_dir)
    return bar_reports.bar_join_coverage(feeds, known_stocks(feeds), RUN_DATE)


# ----------------------------------------------------------- valuation jobs
def valuation_snapshot_latest_non_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans.valuation import valuation_snapshot as score
    feeds = feeds_of(spark, feed_dir)
    return score(daily_bars(feeds, measures=MULTIPLES), known_stocks(feeds), skip_nulls=MULTIPLES,
                 rank_latest_non_null=True)


def valuation_snapshot_approx(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans.valuation import valuation_snapshot_approx as score
    feeds = feeds_of(spark, feed_dir)
    return score(daily_bars(feeds, measures=MULTIPLES), known_stocks(feeds))


def valuation_percentile_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans.valuation import pe_percentile_history
    return pe_percentile_history(_bars(spark, feed_dir, "pe"))


def _month_ends(feeds: Feeds, first: str, last: str) -> list[dt.date]:
    """Last SSE open day per month: at most one date per month reaches the driver."""
    from .plans.index_reports import month_end_open_days
    return sorted(r[0] for r in month_end_open_days(feeds.calendar(), first, last).collect())


def monthly_valuation_snapshots(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans.valuation import monthly_snapshots
    feeds = feeds_of(spark, feed_dir)
    return monthly_snapshots(daily_bars(feeds, measures=MULTIPLES),
                             _month_ends(feeds, "2017-01", "2025-12"))


def valuation_backtest(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Next-month growth of stocks grouped from cheap to dear against their own history."""
    from .plans.backtests import valuation_backtest as backtest
    feeds = feeds_of(spark, feed_dir)
    return backtest(daily_bars(feeds, measures=(*MULTIPLES, "close", "adj_factor")),
                    _month_ends(feeds, "2017-01", "2025-12"))


def valuation_strategies(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Value over time of portfolios of the stocks cheapest against their own history."""
    from .plans.backtests import valuation_strategies as strategies
    feeds = feeds_of(spark, feed_dir)
    return strategies(daily_bars(feeds, measures=(*MULTIPLES, "close", "adj_factor")),
                      _month_ends(feeds, "2017-01", "2025-12"))


def monthly_stock_features(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Valuation, price, money flow and results of every stock and month, without look-ahead."""
    from .plans import features
    feeds = feeds_of(spark, feed_dir)
    return features.monthly_stock_features(
        daily_bars(feeds, measures=features.FEATURE_MEASURES), _month_ends(feeds, "2016-01", "2025-12"),
        dt.date(2017, 1, 1), feeds.balance_sheets(), feeds.income(), feeds.cash_flows(), feeds.express())


# --------------------------------------------------------- financial jobs
def _financials(feeds: Feeds) -> DataFrame:
    """The financials a load from an empty store writes, checkpointed once so
    reports that join it with itself (a year earlier, the full year) read one
    fixed table instead of re-running the load per join side."""
    from .schemas import STORED_SCHEMAS
    empty = feeds.spark.createDataFrame([], STORED_SCHEMAS["financials"])
    return loads.apply_financials(empty, feeds, known_stocks(feeds)).checkpoint(eager=True)


def last_actual_periods(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import financial_reports
    return financial_reports.last_actual_periods(_financials(feeds_of(spark, feed_dir)))


def financials_ttm(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import financial_reports
    return financial_reports.financials_ttm(_financials(feeds_of(spark, feed_dir)))


def financials_yoy_growth(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import financial_reports
    return financial_reports.financials_yoy_growth(_financials(feeds_of(spark, feed_dir)))


def forecast_accuracy(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .operators.incremental import load_windows
    from .plans import financial_reports
    feeds = feeds_of(spark, feed_dir)
    windows = load_windows(known_stocks(feeds), None, "published_on", RUN_DATE)
    kept = loads.kept_forecast_notices(feeds.forecasts(), windows)
    return financial_reports.forecast_accuracy(kept, _financials(feeds))


def pending_preliminary_reports(spark: SparkSession, feed_dir: str) -> DataFrame:
    feeds = feeds_of(spark, feed_dir)
    stocks = known_stocks(feeds)
    actuals = loads.build_actuals(feeds.balance_sheets(), feeds.income(), feeds.cash_flows(), stocks)
    return loads.pending_preliminary(feeds.express(), stocks, actuals)


def point_in_time_financials(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every daily bar with the latest results announced by that day."""
    from .plans.backtests import point_in_time_financials as known
    feeds = feeds_of(spark, feed_dir)
    return known(daily_bars(feeds, measures=("close",)), feeds.balance_sheets(), feeds.income(),
                 feeds.cash_flows(), feeds.express())


def forecast_price_reaction(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Price moves on and after the announcement of each kept earnings forecast."""
    from .operators.incremental import load_windows
    from .plans.backtests import forecast_price_reaction as reaction
    feeds = feeds_of(spark, feed_dir)
    windows = load_windows(known_stocks(feeds), None, "published_on", RUN_DATE)
    return reaction(loads.kept_forecast_notices(feeds.forecasts(), windows),
                    daily_bars(feeds, measures=("close", "adj_factor")))


def daily_multiples(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Load the daily bars, work out their multiples from announced results, and store them on
    the bars, where the valuation snapshot reads them."""
    from .operators.tables import update_columns
    from .plans.research import daily_multiples as multiples
    feeds = feeds_of(spark, feed_dir)
    store = _store_with_stocks(spark, feeds, "daily_multiples")
    loads.run_load_daily_bars(store, feeds, RUN_DATE)
    bars = read_stored(store, "daily_bars")
    found = multiples(bars, feeds.balance_sheets(), feeds.income(), feeds.cash_flows(), feeds.express()).checkpoint()
    loads.replace_with_ids(store, "daily_bars",
                           update_columns(bars, found, ["stock_id", "trade_date"], list(MULTIPLES)))
    return found


def stock_peers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The ten stocks that move most closely with each stock."""
    from .plans.research import stock_peers as peers
    return peers(_bars(spark, feed_dir, "close", "adj_factor"))


def estimate_full_year_results(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Full-year revenue and profit estimated from nine months and earlier years."""
    from .plans.research import estimate_full_year_results as estimate
    return estimate(_financials(feeds_of(spark, feed_dir)))


# ------------------------------------------------------------- index jobs
def index_beta(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How each stock moved with the indexes it belongs to over the last 120 days."""
    from .plans.research import index_beta as beta
    feeds = feeds_of(spark, feed_dir)
    return beta(feeds.index_weights(), daily_bars(feeds, measures=("close", "adj_factor")))


def index_performance(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Daily course of each index, rebuilt from its members' adjusted prices."""
    from .plans.backtests import index_performance as performance
    feeds = feeds_of(spark, feed_dir)
    return performance(feeds.index_weights(), daily_bars(feeds, measures=("close", "adj_factor")))


def index_membership_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the weight history partitioned by date and read it back."""
    from .plans.index_reports import membership_history, write_membership_history
    path = new_run_folder(spark, "index_membership_history")
    write_membership_history(membership_history(feeds_of(spark, feed_dir).index_weights()), path)
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("index_id", T.StringType()),
                           T.StructField("stock_id", T.StringType()),
                           T.StructField("weight", T.DoubleType()),
                           T.StructField("trade_date", T.DateType())])
    return spark.read.schema(schema).parquet(path).select("index_id", "stock_id", "trade_date", "weight")


def index_membership_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans.index_reports import membership_changes
    return membership_changes(feeds_of(spark, feed_dir).index_weights())


def index_valuation_pe(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans.index_reports import index_valuation_pe as pe
    return pe(feeds_of(spark, feed_dir), RUN_DATE)


def index_valuation_rate(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans.index_reports import index_valuation_rate as rate
    from .plans.valuation import valuation_snapshot as score
    feeds = feeds_of(spark, feed_dir)
    day = loads.snapshot_day(feeds.calendar(), RUN_DATE)
    members = loads.build_index_members(feeds.index_weights(), day)
    return rate(members, score(daily_bars(feeds, measures=MULTIPLES), known_stocks(feeds)))


def listed_stock_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans.index_reports import listed_stock_counts as counts
    feeds = feeds_of(spark, feed_dir)
    return counts(known_stocks(feeds), _month_ends(feeds, "2016-01", "2025-12"))


def approx_market_pe_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans.index_reports import approx_market_pe_quantiles as q
    return q(feeds_of(spark, feed_dir).basics())


def approx_active_stocks_per_month(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans.index_reports import approx_active_stocks_per_month as a
    return a(feeds_of(spark, feed_dir).prices())


# ---------------------------------------------------------------- streams
def _stream_store(spark: SparkSession, purpose: str) -> tuple[TableStore, str]:
    root = new_run_folder(spark, purpose)
    return TableStore(spark, root), f"{root}/_stream_checkpoints"


def _run_latest(spark, feed_dir, feed, keys, order, purpose, table, transform=None, where=None):
    from .schemas import FEED_SCHEMAS
    from .streaming.latest import read_feed_stream, start_latest

    feeds = feeds_of(spark, feed_dir)
    store, ckpt = _stream_store(spark, purpose)
    stream = read_feed_stream(spark, feeds.stream_path(feed), FEED_SCHEMAS[feed])
    if where is not None:
        stream = stream.where(where)
    q = start_latest(stream, keys, order, store, table, f"{ckpt}/{feed}", transform,
                     available_now=True)
    q.awaitTermination()
    return store


def _latest_of(store: TableStore, table: str, keys) -> DataFrame:
    from .streaming.latest import read_latest
    return read_latest(store, table, None, keys)


def stream_daily_prices_latest(spark: SparkSession, feed_dir: str) -> DataFrame:
    keys = ["ts_code", "trade_date"]
    store = _run_latest(spark, feed_dir, "daily_prices", keys, [F.col("_seq")],
                        "stream_daily_prices_latest", "daily_prices_changes")
    return publish(store, "daily_prices_changes", "daily_prices_latest", keys).select(
        "ts_code", "trade_date", "open", "high", "low", "close", "vol", "amount", "_seq")


def stream_balance_sheet_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    keys = ["ts_code", "end_date"]
    v = F.col("update_flag")
    store = _run_latest(spark, feed_dir, "balance_sheets", keys, [v.isNull(), v, F.col("_seq")],
                        "stream_balance_sheet_versions", "balance_sheet_versions")
    return _latest_of(store, "balance_sheet_versions", keys).select(
        "ts_code", "end_date", "ann_date", "update_flag", "total_hldr_eqy_exc_min_int", "_seq")


def _listing_rows_to_stocks(rows: DataFrame) -> DataFrame:
    from .functions.columns import parse_date, to_stock_id
    return rows.select(
        to_stock_id("ts_code").alias("stock_id"), F.col("exchange").alias("exchange_id"),
        "symbol", "name", parse_date("list_date", "list_date").alias("listed_on"),
        parse_date("delist_date", "delist_date").alias("delisted_on"))


def stream_listings_to_stocks(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Listing pulls as a stream, each batch's winning rows upserted into the
    stored stocks table (status D over P over L, then the latest delivery)."""
    from .schemas import FEED_SCHEMAS, STORED_SCHEMAS
    from .sources.feeds import LISTING_STATUSES
    from .streaming.latest import latest_per_key, read_feed_stream, upsert_batches

    feeds = feeds_of(spark, feed_dir)
    store, ckpt = _stream_store(spark, "stream_listings_to_stocks")
    s = F.col("list_status")
    stream = read_feed_stream(spark, feeds.stream_path("listings"), FEED_SCHEMAS["listings"]) \
        .where(s.isin(*LISTING_STATUSES))
    prio = F.when(s == "D", 2).when(s == "P", 1).otherwise(0)
    agg = latest_per_key(stream, ["ts_code"], [prio, F.col("_seq")])
    q = agg.writeStream.outputMode("update").option("checkpointLocation", f"{ckpt}/listings") \
        .foreachBatch(upsert_batches(store, "stocks", ["stock_id"], _listing_rows_to_stocks,
                                     STORED_SCHEMAS["stocks"])) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    return read_stored(store, "stocks").select(
        "stock_id", "exchange_id", "symbol", "name", "listed_on", "delisted_on")


def stream_trading_days(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Calendar files as a stream that keeps the stored trading days up to date."""
    from .schemas import FEED_SCHEMAS
    from .streaming.latest import latest_per_key, read_feed_stream

    feeds = feeds_of(spark, feed_dir)
    store, ckpt = _stream_store(spark, "stream_trading_days")
    stream = read_feed_stream(spark, feeds.stream_path("trade_calendar"), FEED_SCHEMAS["trade_calendar"])
    latest_per_key(stream, ["exchange", "cal_date"], [F.col("_seq")]) \
        .writeStream.outputMode("update").option("checkpointLocation", f"{ckpt}/calendar") \
        .foreachBatch(TradingDayBatches(store)).trigger(availableNow=True).start() \
        .awaitTermination()
    return read_stored(store, "trading_days").select("exchange_id", "trade_date")


def stream_index_weights_latest(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .functions.columns import nan_to_null, parse_date, to_stock_id
    keys = ["index_code", "con_code", "trade_date"]
    store = _run_latest(spark, feed_dir, "index_weights", keys, [F.col("_seq")],
                        "stream_index_weights_latest", "index_weights")
    rows = _latest_of(store, "index_weights", keys)
    newest = rows.groupBy("index_code").agg(F.max("trade_date").alias("trade_date"))
    snap = rows.join(newest, ["index_code", "trade_date"], "left_semi")
    return snap.select(to_stock_id("index_code").alias("index_id"),
                       to_stock_id("con_code").alias("stock_id"),
                       parse_date("trade_date", "trade_date").alias("trade_date"),
                       nan_to_null("weight").alias("weight"))


def stream_money_flow_daily_totals(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .functions.columns import nan_to_null
    keys = ["ts_code", "trade_date"]
    store = _run_latest(spark, feed_dir, "money_flow", keys, [F.col("_seq")],
                        "stream_money_flow_daily_totals", "money_flow_latest")
    rows = _latest_of(store, "money_flow_latest", keys)
    sizes = ("sm", "md", "lg", "elg")

    def total(side: str):
        vals = [nan_to_null(f"{side}_{s}_vol") for s in sizes]
        present = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in vals), F.lit(0))
        return F.sum(sum((F.coalesce(v, F.lit(0.0)) for v in vals), F.lit(0.0))), F.sum(present)

    buy, nbuy = total("buy")
    sell, nsell = total("sell")
    g = rows.groupBy("trade_date").agg(F.count(F.lit(1)).alias("stocks"), buy.alias("buy"),
                                       nbuy.alias("nb"), sell.alias("sell"), nsell.alias("ns"))
    return g.select("trade_date", "stocks", F.when(F.col("nb") > 0, F.col("buy")).alias("buy"),
                    F.when(F.col("ns") > 0, F.col("sell")).alias("sell"))


def stream_daily_bars(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .operators.incremental import load_windows
    from .schemas import FEED_SCHEMAS
    from .streaming.bars import start_daily_bars
    from .streaming.latest import read_feed_stream

    feeds = feeds_of(spark, feed_dir)
    store, ckpt = _stream_store(spark, "stream_daily_bars")
    from .operators.tables import broadcast_if_small
    windows = broadcast_if_small(load_windows(known_stocks(feeds), None, "trade_date", RUN_DATE))
    streams = [read_feed_stream(spark, feeds.stream_path(n), FEED_SCHEMAS[n])
               for n in ("daily_prices", "daily_basics", "money_flow")]
    q = start_daily_bars(*streams, windows, store, "daily_bars_changes", f"{ckpt}/bars",
                         available_now=True)
    q.awaitTermination()
    keys = ["stock_id", "trade_date"]
    loads.upsert_bars(store, read_latest(store, "daily_bars_changes", None, keys))
    return read_stored(store, "daily_bars").select(*BAR_COLUMNS[1:])


def stream_forecasts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Append forecasts as notices land: each micro-batch adds the announcements that
    are not stored yet, in one commit with its batch id."""
    from .schemas import FEED_SCHEMAS
    from .streaming.latest import read_feed_stream

    feeds = feeds_of(spark, feed_dir)
    store, ckpt = _stream_store(spark, "stream_forecasts")
    loads.run_load_stocks(store, feeds)
    stream = read_feed_stream(spark, feeds.stream_path("forecast_notices"),
                              FEED_SCHEMAS["forecast_notices"])
    q = stream.writeStream.option("checkpointLocation", f"{ckpt}/forecasts") \
        .foreachBatch(ForecastBatches(store, RUN_DATE)).trigger(availableNow=True).start()
    q.awaitTermination()
    return read_stored(store, "forecasts")


def stream_missing_prices(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Alerts for every stretch of five or more open days on which a listed stock has no prices."""
    from .schemas import FEED_SCHEMAS
    from .streaming.latest import read_feed_stream
    from .streaming.missing_prices import ALERTS, MissingPriceBatches

    feeds = feeds_of(spark, feed_dir)
    store, ckpt = _stream_store(spark, "stream_missing_prices")
    watch = MissingPriceBatches(store, known_stocks(feeds), loads.open_days(feeds.calendar()))
    stream = read_feed_stream(spark, feeds.stream_path("daily_prices"), FEED_SCHEMAS["daily_prices"])
    q = stream.writeStream.option("checkpointLocation", f"{ckpt}/prices") \
        .foreachBatch(watch).trigger(availableNow=True).start()
    q.awaitTermination()
    return store.read(ALERTS)


class ForecastBatches:
    """``foreachBatch`` target: adds the announcements of each micro-batch once."""

    def __init__(self, store: TableStore, as_of: dt.date):
        self.store, self.as_of = store, as_of

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        source = stream_batch(batch, batch_id)
        if not is_stored(self.store, "forecasts", source):
            loads.add_forecasts(self.store, batch, self.as_of, batch=source)


class TradingDayBatches:
    """``foreachBatch`` target: keeps the stored trading days in step with the latest
    calendar rows. Open days are added once; a day later marked closed goes."""

    def __init__(self, store: TableStore):
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        source = stream_batch(batch, batch_id)
        if is_stored(self.store, "trading_days", source):
            return
        keys = ["exchange_id", "trade_date"]
        stored = read_stored(self.store, "trading_days")
        changed = batch.select(F.col("exchange").alias("exchange_id"),
                               parse_date("cal_date", "cal_date").alias("trade_date"),
                               (F.col("is_open") == "1").alias("open")) \
            .where(F.col("exchange_id").isin(*CALENDAR_EXCHANGES)).checkpoint()
        closed = changed.where("open is null or not open").select(*keys)
        added = changed.where("open").select(*keys).join(stored.select(*keys), keys, "left_anti")
        added = assign_ids(added, max_id(stored))
        kept = stored.join(closed, keys, "left_anti")
        self.store.replace("trading_days", kept.unionByName(added.select(*kept.columns)), batch=source)


# DuckDB statements of the streamed results, which equal the batch choices.
STREAM_DAILY_PRICES_LATEST_SQL = (
    "SELECT ts_code, trade_date, open, high, low, close, vol, amount, _seq FROM "
    + loads._latest_rows_sql("daily_prices"))
STREAM_BALANCE_SHEET_VERSIONS_SQL = (
    "SELECT ts_code, end_date, ann_date, update_flag, total_hldr_eqy_exc_min_int, _seq FROM "
    + loads._chosen_sql("balance_sheets", "update_flag"))


def rolling_volatility(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import bar_reports
    return bar_reports.rolling_volatility(_bars(spark, feed_dir, "close", "adj_factor"))


def valuation_history_depth(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans.valuation import history_depth
    feeds = feeds_of(spark, feed_dir)
    return history_depth(daily_bars(feeds, measures=MULTIPLES), known_stocks(feeds))


def max_drawdown(spark: SparkSession, feed_dir: str) -> DataFrame:
    from .plans import bar_reports
    return bar_reports.max_drawdown(_bars(spark, feed_dir, "close", "adj_factor"))


def compact_daily_bars(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Two daily loads (mid-2025, then the run date), then the stored bars
    compacted into one date-ordered segment; returns the bars as stored."""
    feeds = feeds_of(spark, feed_dir)
    store = _store_with_stocks(spark, feeds, "compact_daily_bars")
    loads.run_load_daily_bars(store, feeds, dt.date(2025, 6, 30))
    loads.run_load_daily_bars(store, feeds, RUN_DATE)
    loads.compact_daily_bars(store)
    return read_stored(store, "daily_bars").select(*BAR_COLUMNS)
