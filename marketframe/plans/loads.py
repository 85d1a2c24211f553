"""The nine loads that maintain the stored market tables.

Each load is split in two: a ``build_*`` function that turns feeds (and the
current stored table, when the load is incremental) into the rows to write,
as one lazy DataFrame plan over all stocks at once; and a ``run_*`` function
that reads the store, builds, and commits the result. Builders never loop
over stocks and never collect fact data; ``run_*`` functions only pull single
scalars (a maximum id, the snapshot day) to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    earliest_date, forecast_subject, nan_to_null, parse_date, period_end_date,
    report_period, to_stock_id,
)
from ..operators.dedup import keep_by_priority, keep_last_version, keep_latest_seq, keep_max_by
from ..operators.incremental import after_last_actual, calendar_delta, filter_load_window, load_windows
from ..operators.tables import BROADCAST_MAX_ROWS, assign_ids, max_id, update_columns, upsert_by_key
from ..schemas import FLOW_BAR_COLUMNS, FLOW_FEED_COLUMNS, KEYS, MULTIPLES, STORED_SCHEMAS, VALUATION_COLUMNS
from ..sources.feeds import CALENDAR_EXCHANGES, INDEX_MARKETS, LISTING_STATUSES, exchange_rows
from ..sources.store import TableStore

PERIOD_KEY = ("ts_code", "end_date")
# Where a stock or calendar has no start date of its own, loads start here.
EARLIEST_START = dt.date(1990, 1, 1)


def read_stored(store: TableStore, table: str) -> DataFrame:
    return store.read(table, STORED_SCHEMAS[table])


def stored_max_id(store: TableStore, table: str, id_col: str = "id") -> int:
    """Greatest id of a stored table: the commit records it, so an append costs
    no scan of the table; tables written without that fact are scanned once."""
    if store.version(table) == 0:
        return 0
    recorded = store.meta(table).get("max_id")
    return int(recorded) if recorded is not None else max_id(read_stored(store, table), id_col)


def _max_id_fact(after: int, id_col: str = "id"):
    """Commit fact: the greatest id after this write, from the new segment only."""
    def facts(segment: DataFrame, previous: dict) -> dict:
        top = segment.agg(F.max(id_col)).first()[0]
        return {"max_id": str(max(after, top or 0))}
    return facts


def append_with_ids(store: TableStore, table: str, rows: DataFrame, batch: int | None = None) -> str:
    """Append rows with fresh ids after the stored maximum, recording the new maximum."""
    after = stored_max_id(store, table)
    return store.append(table, _conform(assign_ids(rows, after), table), batch=batch,
                        meta=_max_id_fact(after))


def replace_with_ids(store: TableStore, table: str, rows: DataFrame) -> None:
    """Replace a table whose rows carry ids, recording their maximum."""
    store.replace(table, _conform(rows, table), meta=_max_id_fact(0))


def rewrite_bars(store: TableStore, segments: list[str], rows: DataFrame, after: int) -> list[str]:
    """Put bars that carry ids in the place of some segments, one new segment per year.

    Beside the stored bars, ``rows`` holds inserted ones and new versions of stored ones, under
    the same id. Both have an ``action``, which the new segments keep; a stored bar has none and
    gives way to its new version. ``after`` is the greatest id stored so far. Ordered by day,
    each file covers few of them, and the versions of a bar meet without another shuffle.
    Returns the new segments' names.
    """
    versions = Window.partitionBy("trade_date", "stock_id", "id").orderBy(F.desc_nulls_last("action"))
    by_day = rows.repartitionByRange("trade_date").withColumn("version", F.row_number().over(versions)) \
        .where("version = 1").sortWithinPartitions("trade_date", "stock_id")
    by_day = by_day.select(*[f.name for f in STORED_SCHEMAS["daily_bars"].fields], "action",
                           F.year("trade_date").alias("year"))
    return store.rewrite("daily_bars", segments, by_day, "year", meta=_max_id_fact(after))


def upsert_bars(store: TableStore, bars: DataFrame) -> None:
    """Bring stored bars up to date by stock and day: known ones keep their ids, new ones get one."""
    stored = read_stored(store, "daily_bars")
    replace_with_ids(store, "daily_bars", upsert_by_key(stored, bars, ["stock_id", "trade_date"]))


# Per-stock cursors of the stored bars, kept next to them so a daily run reads
# one row per stock instead of scanning the whole bar history.
BAR_CURSORS = "daily_bars_cursors"


def _cursor_schema():
    from pyspark.sql import types as T
    return T.StructType([T.StructField("stock_id", T.StringType()),
                         T.StructField("trade_date", T.DateType())])


def bar_cursors(store: TableStore) -> DataFrame:
    """Latest stored bar day per stock.

    The cursor table names the bar segment it was last brought up to date
    with. If that is not the bars' newest segment (a run stopped between the
    two commits, or the bars were written another way) the cursors are rebuilt
    from the whole bar table, so they are never behind the bars.
    """
    bars_segments = store.segments("daily_bars")
    if not bars_segments:
        return store.spark.createDataFrame([], _cursor_schema())
    if store.meta(BAR_CURSORS).get("of_segment") != bars_segments[-1]:
        full = read_stored(store, "daily_bars").groupBy("stock_id") \
            .agg(F.max("trade_date").alias("trade_date"))
        store.replace(BAR_CURSORS, full, meta={"of_segment": bars_segments[-1]})
    return store.read(BAR_CURSORS, _cursor_schema())


def _advance_bar_cursors(store: TableStore, segment: str, previous: DataFrame) -> None:
    """Fold the per-stock maxima of one appended bar segment into the cursors."""
    added = store.spark.read.parquet(f"{store.root}/daily_bars/{segment}") \
        .groupBy("stock_id").agg(F.max("trade_date").alias("trade_date"))
    merged = previous.unionByName(added).groupBy("stock_id").agg(F.max("trade_date").alias("trade_date"))
    store.replace(BAR_CURSORS, merged, meta={"of_segment": segment})


def compact_daily_bars(store: TableStore) -> None:
    """Rewrite the stored bars, one segment per daily append, as a single segment
    range-partitioned and sorted by trade date.

    Each file then covers a narrow span of days, so a date-range read skips
    most row groups by their statistics. Ids, the recorded maximum id and the
    cursors are unchanged; the cursor table is re-pointed at the new segment.
    """
    segments = store.segments("daily_bars")
    if len(segments) <= 1:
        return
    cursors_current = store.meta(BAR_CURSORS).get("of_segment") == segments[-1]
    facts = {k: v for k, v in store.meta("daily_bars").items()}
    bars = read_stored(store, "daily_bars")
    ordered = bars.repartitionByRange("trade_date").sortWithinPartitions("trade_date", "stock_id")
    segment = store.replace("daily_bars", ordered, meta=facts)
    if cursors_current:
        store.replace(BAR_CURSORS, store.read(BAR_CURSORS, _cursor_schema()),
                      meta={"of_segment": segment})


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Columns in the stored order and types; stored columns the rows lack are NULL."""
    schema = STORED_SCHEMAS[table]
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


# --------------------------------------------------------------------- exchanges
def run_load_exchanges(store: TableStore) -> None:
    """Seed the two exchanges (upsert; a re-run changes nothing)."""
    rows = exchange_rows(store.spark)
    store.replace("exchanges", upsert_by_key(read_stored(store, "exchanges"), rows, ["exchange_id"]))


# ------------------------------------------------------------------ trading days
def counted_calendar(calendar: DataFrame) -> DataFrame:
    """One row per (exchange, cal_date): the latest delivery."""
    # Parsed before any choice of rows, so that an invalid day fails even if it is closed.
    day = parse_date("cal_date", "cal_date").alias("trade_date")
    return keep_latest_seq(calendar.select("exchange", "cal_date", "is_open", "_seq", day),
                           ["exchange", "cal_date"])


def open_days(calendar: DataFrame) -> DataFrame:
    """Open days of SSE and SZSE: exchange_id, trade_date (parsed)."""
    c = counted_calendar(calendar)
    return c.where(F.col("exchange").isin(*CALENDAR_EXCHANGES) & (F.col("is_open") == "1")) \
        .select(F.col("exchange").alias("exchange_id"), "trade_date")


def build_trading_days(calendar: DataFrame, stored: DataFrame) -> DataFrame:
    """Open days after each exchange's latest stored day (from 1990-01-01)."""
    return calendar_delta(open_days(calendar), stored, EARLIEST_START)


def run_load_trading_days(store: TableStore, feeds) -> None:
    stored = read_stored(store, "trading_days")
    append_with_ids(store, "trading_days", build_trading_days(feeds.calendar(), stored))


# ------------------------------------------------------------------------ stocks
def build_stocks(listings: DataFrame) -> DataFrame:
    """One row per listed code, the highest-priority status winning, then the
    latest delivery. Names are kept exactly as delivered."""
    # Parsed before the choice, so that an invalid date fails even on a superseded row.
    rows = listings.where(F.col("list_status").isin(*LISTING_STATUSES)) \
        .withColumn("listed_on", parse_date("list_date", "list_date")) \
        .withColumn("delisted_on", parse_date("delist_date", "delist_date"))
    prio = F.when(F.col("list_status") == "D", 2).when(F.col("list_status") == "P", 1).otherwise(0)
    best = keep_by_priority(rows, ["ts_code"], prio)
    return best.select(
        to_stock_id("ts_code").alias("stock_id"),
        F.col("exchange").alias("exchange_id"),
        "symbol", "name", "listed_on", "delisted_on",
    )


def apply_stocks(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by stock_id; valuation columns the feed lacks keep their values."""
    return upsert_by_key(stored, incoming, ["stock_id"])


def run_load_stocks(store: TableStore, feeds) -> None:
    stored = read_stored(store, "stocks")
    store.replace("stocks", _conform(apply_stocks(stored, build_stocks(feeds.read("listings"))), "stocks"))


# ----------------------------------------------------------------------- indexes
def build_indexes(catalog: DataFrame) -> DataFrame:
    """One row per index code: the market latest in the request order wins."""
    rows = catalog.where(F.col("market").isin(*INDEX_MARKETS))
    prio = F.array_position(F.array(*[F.lit(m) for m in INDEX_MARKETS]), F.col("market"))
    best = keep_by_priority(rows, ["ts_code"], prio)
    return best.select(to_stock_id("ts_code").alias("index_id"), "name", F.lit("X").alias("kind"))


def run_load_indexes(store: TableStore, feeds) -> None:
    stored = read_stored(store, "indexes")
    store.replace("indexes", _conform(
        upsert_by_key(stored, build_indexes(feeds.read("index_catalog")), ["index_id"]), "indexes"))


# ----------------------------------------------------------------- index members
def snapshot_day(calendar: DataFrame, as_of: dt.date) -> dt.date:
    """The latest day strictly before ``as_of`` open on SSE or SZSE.

    Fails when there is none. Only this one date reaches the driver; it then
    becomes a literal filter that Parquet can push down.
    """
    days = open_days(calendar).where(F.col("trade_date") < F.lit(as_of))
    day = days.agg(F.max("trade_date")).first()[0]
    if day is None:
        raise ValueError(f"the trading calendar has no open day before {as_of}")
    return day


def counted_weights(weights: DataFrame) -> DataFrame:
    return keep_latest_seq(weights.select("index_code", "con_code", "trade_date", "weight", "_seq"),
                           ["index_code", "con_code", "trade_date"])


def build_index_members(weights: DataFrame, day: dt.date) -> DataFrame:
    """Weights of exactly ``day``; no fallback to older days."""
    on_day = weights.where(F.col("trade_date") == F.lit(day.strftime("%Y%m%d")))
    c = counted_weights(on_day)
    return c.select(
        to_stock_id("index_code").alias("index_id"),
        to_stock_id("con_code").alias("stock_id"),
        nan_to_null("weight").alias("weight"),
    )


def run_load_index_members(store: TableStore, feeds, as_of: dt.date) -> None:
    """Replace membership whole; the commit switches to the new rows atomically."""
    day = snapshot_day(feeds.calendar(), as_of)
    members = assign_ids(build_index_members(feeds.index_weights(), day), 0)
    replace_with_ids(store, "index_members", members)


# -------------------------------------------------------------------- daily bars
def _with_stock_id(feed: DataFrame) -> DataFrame:
    return feed.withColumn("stock_id", to_stock_id("ts_code"))


def counted_in_window(feed: DataFrame, windows: DataFrame, cols: list[str]) -> DataFrame:
    """Feed rows inside the stock's window, then the latest delivery per stock-day.

    Filtering first means re-deliveries outside every window never reach the
    shuffle; the aggregation combines copies map-side, so a stock whose history
    is sent again and again shrinks before it is exchanged.
    """
    f = _with_stock_id(feed.select("ts_code", "trade_date", *cols, "_seq"))
    f = f.withColumn("day", parse_date("trade_date", "trade_date"))
    f = filter_load_window(f, windows, F.col("day"))
    return keep_latest_seq(f.drop("ts_code", "trade_date"), ["stock_id", "day"])


# Each bar column: the feed it comes from, the feed column and the unit factor.
BAR_SOURCES = {
    "open": ("p", "open", None), "close": ("p", "close", None),
    "high": ("p", "high", None), "low": ("p", "low", None),
    "volume": ("p", "vol", 100), "amount": ("p", "amount", 1000),
    "total_shares": ("b", "total_share", 10000), "float_shares": ("b", "float_share", 10000),
    "adj_factor": ("b", "adj_factor", None),
    **{bc: ("m", fc, 100) for fc, bc in zip(FLOW_FEED_COLUMNS, FLOW_BAR_COLUMNS)},
    **{m: ("b", m, None) for m in MULTIPLES},
}
ALL_BAR_MEASURES = tuple(BAR_SOURCES) + ("has_flow",)


def build_daily_bars(prices: DataFrame, basics: DataFrame, flow: DataFrame,
                     windows: DataFrame, measures=ALL_BAR_MEASURES) -> DataFrame:
    """Bars for every window day with a counted price row and basics row.

    Money flow is optional (NULLs and ``has_flow`` false without it). Units are
    scaled to yuan and single shares and NaN becomes NULL in every measure.
    Only the feed columns behind ``measures`` are read, and the money-flow
    feed is not read at all when no flow column is asked for (its left join
    never changes the row count). The three de-duplications share the
    partitioning on (stock_id, day), so the joins need no further exchange.
    """
    need = {"p": [], "b": [], "m": []}
    for c in measures:
        if c in BAR_SOURCES:
            feed, col, _ = BAR_SOURCES[c]
            need[feed].append(col)
    p = counted_in_window(prices, windows, need["p"])
    b = counted_in_window(basics, windows, need["b"])
    j = p.drop("_seq").join(b.drop("_seq"), ["stock_id", "day"], "inner")
    if need["m"] or "has_flow" in measures:
        m = counted_in_window(flow, windows, need["m"]).withColumn("has_flow", F.lit(True))
        j = j.join(m.drop("_seq"), ["stock_id", "day"], "left")
    return scale_bar_columns(j, measures)


def scale_bar_columns(j: DataFrame, measures=ALL_BAR_MEASURES) -> DataFrame:
    """Joined feed columns (keyed by stock_id and day) to stored bar columns."""
    out = [F.col("stock_id"), F.col("day").alias("trade_date")]
    for c in measures:
        if c == "has_flow":
            out.append(F.coalesce(F.col("has_flow"), F.lit(False)).alias("has_flow"))
            continue
        _, col, factor = BAR_SOURCES[c]
        v = nan_to_null(col)
        out.append((v if factor is None else v * factor).alias(c))
    return j.select(*out)


def bars_from_feeds(feeds, stocks: DataFrame, stored_bars: DataFrame | None,
                    as_of: dt.date, measures=ALL_BAR_MEASURES) -> DataFrame:
    windows, _ = _stage_windows(load_windows(stocks, stored_bars, "trade_date", as_of))
    return build_daily_bars(feeds.prices(), feeds.basics(), feeds.money_flow(), windows, measures)


def _stage_windows(windows: DataFrame) -> tuple[DataFrame, dt.date | None]:
    """Checkpoint the load windows (one row per stock) and, in one pass, count
    them and find the earliest start. They are broadcast when the count is
    within ``BROADCAST_MAX_ROWS``; otherwise the feed joins them by shuffle."""
    staged = windows.checkpoint(eager=True)
    n, lo = staged.agg(F.count(F.lit(1)), F.min("from_date")).first()
    return (F.broadcast(staged) if n <= BROADCAST_MAX_ROWS else staged), lo


def _from_earliest_window(feeds, lo: dt.date | None, names, date_col: str):
    """Feeds limited to rows dated from the earliest window start ``lo`` on.

    The per-stock windows are join conditions, which prune no files; this one
    literal bound reaches the Parquet scan, so a daily run over date-organised
    feeds reads recent row groups instead of the whole history. ``yyyyMMdd``
    text sorts like the dates it spells. Other text may sort below the bound, so
    the date column is first checked alone: an invalid date fails the run.
    """
    for name in names:
        feeds.read(name).agg(F.max(parse_date(date_col, date_col))).collect()
    if lo is None:
        return feeds
    bound = lo.strftime("%Y%m%d")
    return feeds.restricted({n: F.col(date_col) >= F.lit(bound) for n in names})


def run_load_daily_bars(store: TableStore, feeds, as_of: dt.date,
                        windows: DataFrame | None = None) -> None:
    """Append the bars after each stock's cursor.

    The append is one commit: a run stopped before it leaves the cursors where
    they were, so a restart appends no day twice. ``windows`` overrides the
    computed load windows (used by chunked backfills).
    """
    cursors = bar_cursors(store)
    stocks = read_stored(store, "stocks")
    if windows is None:
        windows = load_windows(stocks, cursors, "trade_date", as_of)
    windows, lo = _stage_windows(windows)
    feeds = _from_earliest_window(feeds, lo, ("daily_prices", "daily_basics", "money_flow"),
                                  "trade_date")
    bars = build_daily_bars(feeds.prices(), feeds.basics(), feeds.money_flow(), windows)
    segment = append_with_ids(store, "daily_bars", bars)
    _advance_bar_cursors(store, segment, cursors)


# -------------------------------------------------------------------- financials
def statement_versions(df: DataFrame, version: str) -> DataFrame:
    """The version the financials load keeps per (ts_code, end_date)."""
    return keep_last_version(df, list(PERIOD_KEY), version)


def _known(df: DataFrame, stocks: DataFrame) -> DataFrame:
    return _with_stock_id(df).join(stocks.select("stock_id"), "stock_id", "left_semi")


def build_actuals(balance: DataFrame, income: DataFrame, cash: DataFrame,
                  stocks: DataFrame) -> DataFrame:
    """Actual periods: end dates present in all three chosen statements."""
    b = statement_versions(balance, "update_flag").select(
        *PERIOD_KEY, F.col("ann_date").alias("ann_b"), "total_hldr_eqy_exc_min_int")
    i = statement_versions(income, "update_flag").select(
        *PERIOD_KEY, F.col("ann_date").alias("ann_i"), "revenue", "n_income_attr_p")
    c = statement_versions(cash, "update_flag").select(
        *PERIOD_KEY, F.col("ann_date").alias("ann_c"), "n_cashflow_act")
    j = _known(b.join(i, list(PERIOD_KEY)).join(c, list(PERIOD_KEY)), stocks)
    end = parse_date("end_date", "end_date")
    rows = j.select(
        "stock_id", end.alias("end"),
        earliest_date(parse_date("ann_b", "ann_date"), parse_date("ann_i", "ann_date"),
                      parse_date("ann_c", "ann_date"), default=end).alias("published_on"),
        nan_to_null("total_hldr_eqy_exc_min_int").alias("net_assets"),
        nan_to_null("revenue").alias("revenue"),
        nan_to_null("n_income_attr_p").alias("net_profit"),
        nan_to_null("n_cashflow_act").alias("operating_cash_flow"),
    )
    return _period_rows(rows, "A")


def _period_rows(rows: DataFrame, status: str) -> DataFrame:
    """Key rows by (stock, year, period); the latest end date in a period wins."""
    keyed = rows.select(
        "*", F.year("end").alias("year"), report_period("end").alias("period"),
        F.lit(status).alias("status"))
    best = keep_max_by(keyed, ["stock_id", "year", "period"], [F.col("end")])
    return best.drop("end")


def last_actual_ends(financials: DataFrame) -> DataFrame:
    """Per stock, the end of its greatest actual (year, period)."""
    a = financials.where(F.col("status") == "A") \
        .groupBy("stock_id").agg(F.max(F.struct("year", "period")).alias("yp"))
    return a.select("stock_id", F.col("yp.year").alias("year"), F.col("yp.period").alias("period"),
                    period_end_date(F.col("yp.year"), F.col("yp.period")).alias("last_actual_end"))


def pending_preliminary(express: DataFrame, stocks: DataFrame, financials: DataFrame) -> DataFrame:
    """Chosen express versions of known stocks ending after the last actual end."""
    e = _known(statement_versions(express, "is_audit"), stocks)
    e = e.select("stock_id", parse_date("end_date", "end_date").alias("end_date"),
                 parse_date("ann_date", "ann_date").alias("ann_date"),
                 nan_to_null("revenue").alias("revenue"),
                 nan_to_null("total_hldr_eqy_exc_min_int").alias("net_assets"), "is_audit")
    last = last_actual_ends(financials).select("stock_id", "last_actual_end")
    return after_last_actual(e, last)


def build_preliminary(express: DataFrame, stocks: DataFrame, financials: DataFrame) -> DataFrame:
    p = pending_preliminary(express, stocks, financials)
    rows = p.select(
        "stock_id", F.col("end_date").alias("end"),
        F.coalesce("ann_date", "end_date").alias("published_on"), "net_assets", "revenue",
        F.lit(None).cast("double").alias("net_profit"),
        F.lit(None).cast("double").alias("operating_cash_flow"))
    return _period_rows(rows, "F")


def apply_financials(target: DataFrame, feeds, stocks: DataFrame) -> DataFrame:
    """Upsert actuals, then read the last actuals, then upsert preliminary rows.

    The first upsert is checkpointed so the second phase and its last-actual
    lookup read one fixed result rather than re-running the first plan.
    """
    actuals = build_actuals(feeds.balance_sheets(), feeds.income(), feeds.cash_flows(), stocks)
    phase1 = upsert_by_key(target, actuals, ["stock_id", "year", "period"], id_col="id")
    phase1 = _conform(phase1, "financials").checkpoint(eager=True)
    prelim = build_preliminary(feeds.express(), stocks, phase1)
    return upsert_by_key(phase1, prelim, ["stock_id", "year", "period"], id_col="id")


def run_load_financials(store: TableStore, feeds) -> None:
    stocks = read_stored(store, "stocks")
    target = read_stored(store, "financials")
    replace_with_ids(store, "financials", apply_financials(target, feeds, stocks))


# --------------------------------------------------------------------- forecasts
def kept_forecast_notices(notices: DataFrame, windows: DataFrame) -> DataFrame:
    """Per (stock, end_date) the newest notice announced inside the window, as
    delivered, with ``stock_id`` and the parsed announcement day ``ann``."""
    f = _with_stock_id(notices).where(F.col("ann_date").isNotNull())
    f = f.withColumn("ann", parse_date("ann_date", "ann_date"))
    f = filter_load_window(f, windows, F.col("ann"))
    return keep_max_by(f, ["stock_id", "end_date"], [F.col("ann"), F.col("_seq")])


def build_forecasts(notices: DataFrame, windows: DataFrame) -> DataFrame:
    """Forecast rows to append: the kept notices with period, subject and content."""
    return _forecast_rows(kept_forecast_notices(notices, windows))


def _forecast_rows(notices: DataFrame, *more: str) -> DataFrame:
    end = parse_date("end_date", "end_date")
    return notices.select(
        "stock_id", F.year(end).alias("year"), report_period(end).alias("period"),
        F.lit(0).alias("seq"), F.col("ann").alias("published_on"),
        forecast_subject("type", "p_change_min", "p_change_max").alias("subject"),
        F.col("change_reason").alias("content"), *more,
    )




def run_load_forecasts(store: TableStore, feeds, as_of: dt.date) -> None:
    stored = read_stored(store, "forecasts")
    stocks = read_stored(store, "stocks")
    windows, lo = _stage_windows(load_windows(stocks, stored, "published_on", as_of))
    notices = _from_earliest_window(feeds, lo, ("forecast_notices",), "ann_date").forecasts()
    append_with_ids(store, "forecasts", build_forecasts(notices, windows))


#: When each notice stored by the stream arrived, by the key of its forecast.
FORECAST_ARRIVALS = "forecast_arrivals"


def add_forecasts(store: TableStore, notices: DataFrame, as_of: dt.date,
                  batch: tuple[str, int] | None = None) -> None:
    """Store each announcement, whatever day it carries; of several for one stock, period and
    day, the latest to arrive stays.

    Unlike the daily load there is no date cursor and no choice among the days of a period. The
    arrival of each stored notice is kept beside the forecasts and committed first, so neither
    the order of batches nor a stop and restart changes the result.
    """
    windows, _ = _stage_windows(
        load_windows(read_stored(store, "stocks"), None, "published_on", as_of))
    f = _with_stock_id(notices).where(F.col("ann_date").isNotNull())
    f = f.withColumn("ann", parse_date("ann_date", "ann_date"))
    rows = _forecast_rows(filter_load_window(f, windows, F.col("ann")), "_seq")
    keys = list(KEYS["forecasts"])
    latest = keep_max_by(rows, keys, [F.col("_seq")])
    arrived = store.read(FORECAST_ARRIVALS)
    if arrived is not None:
        latest = latest.join(arrived.withColumnRenamed("_seq", "stored_seq"), keys, "left") \
            .where("stored_seq is null or _seq >= stored_seq").drop("stored_seq")
    latest = latest.checkpoint()
    new = latest.select(*keys, "_seq")
    arrived = new if arrived is None else arrived.unionByName(new).groupBy(*keys).agg(F.max("_seq").alias("_seq"))
    store.replace(FORECAST_ARRIVALS, arrived)
    stored, latest = read_stored(store, "forecasts"), latest.drop("_seq")
    if latest.join(stored, keys, "left_semi").isEmpty():
        append_with_ids(store, "forecasts", latest, batch=batch)
    else:
        store.replace("forecasts", _conform(upsert_by_key(stored, latest, keys), "forecasts"), batch=batch,
                      meta=_max_id_fact(0))


# --------------------------------------------------------------------- valuation
def run_valuation_snapshot(store: TableStore, bars: DataFrame | None = None) -> None:
    """Write the eight valuation columns onto every stored stock, from the stored
    bars or those given."""
    from .valuation import valuation_snapshot

    stocks = read_stored(store, "stocks")
    bars = read_stored(store, "daily_bars") if bars is None else bars
    values = valuation_snapshot(bars.select("stock_id", "trade_date", *MULTIPLES), stocks)
    updated = update_columns(stocks, values, ["stock_id"], list(VALUATION_COLUMNS))
    store.replace("stocks", _conform(updated, "stocks"))


# ------------------------------------------------------------------- refresh all
LOAD_ORDER = (
    "load_exchanges", "load_trading_days", "load_stocks", "load_indexes", "load_index_members",
    "load_daily_bars", "load_financials", "load_forecasts", "valuation_snapshot",
)


def refresh_all(store: TableStore, feeds, as_of: dt.date) -> DataFrame:
    """Run the nine loads in dependency order; one row per stored table with its size.

    Every load commits on its own and is safe to repeat, so a run stopped
    midway and restarted ends with the same tables.
    """
    run_load_exchanges(store)
    run_load_trading_days(store, feeds)
    run_load_stocks(store, feeds)
    run_load_indexes(store, feeds)
    run_load_index_members(store, feeds, as_of)
    run_load_daily_bars(store, feeds, as_of)
    run_load_financials(store, feeds)
    run_load_forecasts(store, feeds, as_of)
    run_valuation_snapshot(store)
    return table_sizes(store)


def table_sizes(store: TableStore) -> DataFrame:
    from ..schemas import STORED_TABLES

    # A global aggregate yields one row even for an empty table.
    parts = [read_stored(store, t).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in STORED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statement of the bars a daily load from an empty store builds at
# 2025-12-31, written with NOT EXISTS instead of aggregates, as an independent
# check of ``build_daily_bars``. Its columns are the stored ones without id.
def _latest_rows_sql(table: str) -> str:
    return (f"(SELECT DISTINCT * FROM {table} x WHERE NOT EXISTS (SELECT 1 FROM {table} y "
            f"WHERE y.ts_code = x.ts_code AND y.trade_date = x.trade_date AND y._seq > x._seq))")


def _clean_sql(expr: str) -> str:
    # DuckDB's isnan misses NaN read from some Parquet files; its text form does not.
    return f"(CASE WHEN CAST({expr} AS VARCHAR) ILIKE '%nan' THEN NULL ELSE {expr} END)"


STOCKS_SQL = """
SELECT replace(ts_code, '.', '-') AS stock_id, exchange AS exchange_id, symbol, name,
       strptime(list_date, '%Y%m%d')::DATE AS listed_on,
       strptime(delist_date, '%Y%m%d')::DATE AS delisted_on
FROM (SELECT *, row_number() OVER (PARTITION BY ts_code ORDER BY
        CASE list_status WHEN 'D' THEN 2 WHEN 'P' THEN 1 ELSE 0 END DESC, _seq DESC) AS rn
      FROM listings WHERE list_status IN ('L', 'P', 'D')) WHERE rn = 1
"""

DAILY_BARS_SQL = f"""
WITH s AS ({STOCKS_SQL}),
w AS (SELECT stock_id, listed_on AS from_date,
             coalesce(delisted_on - INTERVAL 1 DAY, DATE '2025-12-31')::DATE AS to_date
      FROM s WHERE listed_on IS NOT NULL),
p AS (SELECT *, replace(ts_code, '.', '-') AS stock_id,
             strptime(trade_date, '%Y%m%d')::DATE AS day FROM {_latest_rows_sql('daily_prices')}),
b AS (SELECT *, replace(ts_code, '.', '-') AS stock_id,
             strptime(trade_date, '%Y%m%d')::DATE AS day FROM {_latest_rows_sql('daily_basics')}),
m AS (SELECT *, replace(ts_code, '.', '-') AS stock_id,
             strptime(trade_date, '%Y%m%d')::DATE AS day FROM {_latest_rows_sql('money_flow')})
SELECT p.stock_id, p.day AS trade_date,
       {_clean_sql('p.open')} AS open, {_clean_sql('p.close')} AS close,
       {_clean_sql('p.high')} AS high, {_clean_sql('p.low')} AS low,
       {_clean_sql('p.vol')} * 100 AS volume, {_clean_sql('p.amount')} * 1000 AS amount,
       {_clean_sql('b.total_share')} * 10000 AS total_shares,
       {_clean_sql('b.float_share')} * 10000 AS float_shares,
       {_clean_sql('b.adj_factor')} AS adj_factor,
       {', '.join(f"{_clean_sql('m.' + side + '_' + size + '_vol')} * 100 AS {side}_{size}"
                  for size in ('sm', 'md', 'lg', 'elg') for side in ('buy', 'sell'))},
       {_clean_sql('b.pe')} AS pe, {_clean_sql('b.pb')} AS pb,
       {_clean_sql('b.ps')} AS ps, {_clean_sql('b.pcf')} AS pcf,
       m.stock_id IS NOT NULL AS has_flow
FROM p JOIN w ON p.stock_id = w.stock_id AND p.day BETWEEN w.from_date AND w.to_date
       JOIN b ON b.stock_id = p.stock_id AND b.day = p.day
       LEFT JOIN m ON m.stock_id = p.stock_id AND m.day = p.day
"""


# DuckDB statements of the other loads from an empty store (ids left out).
COUNTED_CALENDAR_SQL = """
SELECT DISTINCT exchange, cal_date, is_open FROM trade_calendar t
WHERE NOT EXISTS (SELECT 1 FROM trade_calendar x WHERE x.exchange = t.exchange
                  AND x.cal_date = t.cal_date AND x._seq > t._seq)
"""

TRADING_DAYS_SQL = f"""
SELECT exchange AS exchange_id, strptime(cal_date, '%Y%m%d')::DATE AS trade_date
FROM ({COUNTED_CALENDAR_SQL}) WHERE exchange IN ('SSE', 'SZSE') AND is_open = '1'
"""

INDEXES_SQL = """
SELECT replace(ts_code, '.', '-') AS index_id, name, 'X' AS kind
FROM (SELECT *, row_number() OVER (PARTITION BY ts_code ORDER BY
        list_position(['MSCI', 'CSI', 'SSE', 'SZSE', 'CICC', 'SW', 'OTH'], market) DESC, _seq DESC) AS rn
      FROM index_catalog WHERE market IN ('MSCI', 'CSI', 'SSE', 'SZSE', 'CICC', 'SW', 'OTH'))
WHERE rn = 1
"""

SNAPSHOT_DAY_SQL = f"""
SELECT max(trade_date) AS day FROM ({TRADING_DAYS_SQL}) WHERE trade_date < DATE '2025-12-31'
"""

COUNTED_WEIGHTS_SQL = """
SELECT DISTINCT index_code, con_code, trade_date, weight FROM index_weights w
WHERE NOT EXISTS (SELECT 1 FROM index_weights x WHERE x.index_code = w.index_code
                  AND x.con_code = w.con_code AND x.trade_date = w.trade_date AND x._seq > w._seq)
"""

INDEX_MEMBERS_SQL = f"""
SELECT replace(index_code, '.', '-') AS index_id, replace(con_code, '.', '-') AS stock_id,
       {_clean_sql('weight')} AS weight
FROM ({COUNTED_WEIGHTS_SQL}) WHERE trade_date = strftime(({SNAPSHOT_DAY_SQL}), '%Y%m%d')
"""


def _chosen_sql(table: str, version: str) -> str:
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ts_code, end_date "
            f"ORDER BY {version} DESC NULLS FIRST, _seq DESC) AS rn FROM {table}) WHERE rn = 1)")


_FINANCIAL_CTES = f"""
WITH s AS ({STOCKS_SQL}),
b AS {_chosen_sql('balance_sheets', 'update_flag')},
i AS {_chosen_sql('income_statements', 'update_flag')},
c AS {_chosen_sql('cash_flows', 'update_flag')},
e AS {_chosen_sql('express_reports', 'is_audit')},
a0 AS (SELECT replace(b.ts_code, '.', '-') AS stock_id, strptime(b.end_date, '%Y%m%d')::DATE AS e,
              coalesce(least(strptime(b.ann_date, '%Y%m%d'), strptime(i.ann_date, '%Y%m%d'),
                             strptime(c.ann_date, '%Y%m%d')), strptime(b.end_date, '%Y%m%d'))::DATE AS published_on,
              {_clean_sql('b.total_hldr_eqy_exc_min_int')} AS net_assets, {_clean_sql('i.revenue')} AS revenue,
              {_clean_sql('i.n_income_attr_p')} AS net_profit, {_clean_sql('c.n_cashflow_act')} AS operating_cash_flow
       FROM b JOIN i ON i.ts_code = b.ts_code AND i.end_date = b.end_date
              JOIN c ON c.ts_code = b.ts_code AND c.end_date = b.end_date
       WHERE replace(b.ts_code, '.', '-') IN (SELECT stock_id FROM s)),
a AS (SELECT stock_id, year(e) AS year, CAST(floor(month(e) / 4) + 1 AS INTEGER) AS period, 'A' AS status,
             published_on, net_assets, revenue, net_profit, operating_cash_flow
      FROM (SELECT *, row_number() OVER (PARTITION BY stock_id, year(e), floor(month(e) / 4)
                                         ORDER BY e DESC) AS rn FROM a0) WHERE rn = 1),
l AS (SELECT stock_id, max(year * 10 + period) AS yp FROM a GROUP BY stock_id),
le AS (SELECT stock_id, CASE WHEN yp % 10 IN (1, 2, 3)
         THEN last_day(make_date(CAST(yp // 10 AS INTEGER), CAST((yp % 10) * 3 AS INTEGER), 1))
         ELSE make_date(CAST(yp // 10 AS INTEGER), 12, 31) END AS last_end FROM l),
f0 AS (SELECT replace(e.ts_code, '.', '-') AS stock_id, strptime(e.end_date, '%Y%m%d')::DATE AS e,
              strptime(e.ann_date, '%Y%m%d')::DATE AS ann_date, e.is_audit,
              coalesce(strptime(e.ann_date, '%Y%m%d'), strptime(e.end_date, '%Y%m%d'))::DATE AS published_on,
              {_clean_sql('e.total_hldr_eqy_exc_min_int')} AS net_assets, {_clean_sql('e.revenue')} AS revenue
       FROM e WHERE replace(e.ts_code, '.', '-') IN (SELECT stock_id FROM s)),
f1 AS (SELECT f0.*, le.last_end FROM f0 LEFT JOIN le ON le.stock_id = f0.stock_id
       WHERE le.last_end IS NULL OR f0.e > le.last_end),
f AS (SELECT stock_id, year(e) AS year, CAST(floor(month(e) / 4) + 1 AS INTEGER) AS period, 'F' AS status,
             published_on, net_assets, revenue, NULL::DOUBLE AS net_profit, NULL::DOUBLE AS operating_cash_flow
      FROM (SELECT *, row_number() OVER (PARTITION BY stock_id, year(e), floor(month(e) / 4)
                                         ORDER BY e DESC) AS rn FROM f1) WHERE rn = 1)
"""

FINANCIALS_SQL = _FINANCIAL_CTES + """
SELECT * FROM f
UNION ALL
SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.stock_id = a.stock_id
                                  AND f.year = a.year AND f.period = a.period)
"""


def _fixed4_sql(c: str) -> str:
    return (f"(CASE WHEN {c} IS NULL OR CAST({c} AS VARCHAR) ILIKE '%nan' THEN 'nan' "
            f"ELSE printf('%.4f', {c}) END)")


KEPT_NOTICES_SQL = f"""
WITH s AS ({STOCKS_SQL}),
w AS (SELECT stock_id, listed_on AS from_date,
             coalesce(delisted_on - INTERVAL 1 DAY, DATE '2025-12-31')::DATE AS to_date
      FROM s WHERE listed_on IS NOT NULL),
f AS (SELECT n.*, replace(n.ts_code, '.', '-') AS stock_id, strptime(n.ann_date, '%Y%m%d')::DATE AS ann
      FROM forecast_notices n WHERE n.ann_date IS NOT NULL),
k AS (SELECT f.* FROM f JOIN w ON w.stock_id = f.stock_id AND f.ann BETWEEN w.from_date AND w.to_date)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stock_id, end_date
                                            ORDER BY ann DESC, _seq DESC) AS rn FROM k)
WHERE rn = 1
"""

FORECASTS_SQL = f"""
SELECT stock_id, year(strptime(end_date, '%Y%m%d')) AS year,
       CAST(floor(month(strptime(end_date, '%Y%m%d')) / 4) + 1 AS INTEGER) AS period,
       0 AS seq, ann AS published_on,
       coalesce(type, 'None') || ' (' || {_fixed4_sql('p_change_min')} || '% - '
         || {_fixed4_sql('p_change_max')} || '%)' AS subject,
       change_reason AS content
FROM ({KEPT_NOTICES_SQL})
"""

PENDING_PRELIMINARY_SQL = _FINANCIAL_CTES + """
SELECT stock_id, e AS end_date, ann_date, revenue, net_assets, is_audit, last_end AS last_actual_end
FROM f1
"""
