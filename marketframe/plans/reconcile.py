"""Accounts for landed rows of the daily feeds, and repairs stored bars from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import date_or_null, to_stock_id
from ..operators.incremental import load_windows
from ..operators.tables import assign_ids, broadcast_if_small
from ..schemas import BAR_COLUMNS, STORED_SCHEMAS
from ..sources.store import TableStore
from . import loads

DAILY_FEEDS = ("daily_prices", "daily_basics", "money_flow")

#: Stored table of the feed rows whose date is no day.
QUARANTINE = "quarantined_rows"


def bad_date_rows(feeds) -> DataFrame:
    """Rows of the daily feeds without a valid ``yyyyMMdd`` date, each whole as JSON."""
    parts = [
        feeds.read(name).where(date_or_null("trade_date").isNull()).select(
            F.lit(name).alias("feed"), "ts_code", "trade_date", "_seq", F.to_json(F.struct("*")).alias("row"))
        for name in DAILY_FEEDS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def feed_row_fates(feeds, stocks: DataFrame, as_of: dt.date) -> DataFrame:
    """Per feed and code, how many rows a first daily load stores, and why not the rest.

    Only the newest delivery of a stock's day can be loaded, so a day's rows are counted
    first, copies map-side, and the fates follow from the counts. A feed row is never joined.
    """
    rows = None
    for name in DAILY_FEEDS:
        part = feeds.read(name).select(F.lit(name).alias("feed"), "ts_code", "trade_date", "_seq")
        rows = part if rows is None else rows.unionByName(part)
    copies = rows.groupBy("ts_code", "trade_date", "feed", "_seq").agg(F.count("*").alias("copies"))

    def of(name: str):
        own = F.col("feed") == name
        newest = F.max(F.when(own, F.struct("_seq", "copies")))["copies"]
        return F.struct(F.lit(name).alias("feed"), F.sum(F.when(own, F.col("copies"))).alias("rows"),
                        newest.alias("newest")).alias(name)

    days = copies.groupBy("ts_code", "trade_date").agg(*[of(name) for name in DAILY_FEEDS])
    windows = load_windows(stocks, None, "trade_date", as_of)
    known = broadcast_if_small(
        stocks.select("stock_id", F.lit(True).alias("known")).join(windows, "stock_id", "left"))
    day = date_or_null("trade_date")
    in_window = F.coalesce(day.between(F.col("from_date"), F.col("to_date")), F.lit(False))
    has_bar = F.expr("daily_prices.rows is not null and daily_basics.rows is not null")
    days = days.withColumn("stock_id", to_stock_id("ts_code")).join(known, "stock_id", "left").select(
        "ts_code",
        F.when(day.isNull(), "bad_date").when(F.col("known").isNull(), "unknown_stock").alias("all_rows"),
        F.when(~in_window, "outside_window").when(~has_bar, "no_partner").otherwise("loaded").alias("one_row"),
        F.explode(F.array(*DAILY_FEEDS)).alias("of"))

    def fate(name, count):
        return F.struct(name.alias("fate"), count.cast("long").alias("rows"))

    usable = F.array(
        fate(F.lit("superseded"), F.col("of.rows") - F.col("of.newest")),
        fate(F.lit("repeat"), F.col("of.newest") - 1),
        fate(F.col("one_row"), F.lit(1)))
    fates = F.when(F.col("all_rows").isNull(), usable).otherwise(F.array(fate(F.col("all_rows"), F.col("of.rows"))))
    return days.where("of.rows is not null").select("ts_code", "of.feed", F.explode(fates).alias("f")) \
        .where("f.rows > 0").groupBy("feed", "ts_code", "f.fate").agg(F.sum("f.rows").alias("rows"))


_DATE_SQL = ("(CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') "
             "THEN try_strptime(trade_date, '%Y%m%d')::DATE END)")

FEED_ROW_FATES_SQL = f"""
WITH s AS ({loads.STOCKS_SQL}),
r AS ({" UNION ALL ".join(f"SELECT '{name}' AS feed, ts_code, trade_date, _seq FROM {name}" for name in DAILY_FEEDS)}),
n AS (SELECT *, {_DATE_SQL} AS day, max(_seq) OVER (PARTITION BY feed, ts_code, trade_date) AS newest,
             row_number() OVER (PARTITION BY feed, ts_code, trade_date, _seq) AS copy FROM r),
b AS (SELECT DISTINCT p.ts_code, p.trade_date FROM daily_prices p
      JOIN daily_basics q ON q.ts_code = p.ts_code AND q.trade_date = p.trade_date)
SELECT n.feed, n.ts_code,
       CASE WHEN n.day IS NULL THEN 'bad_date' WHEN s.stock_id IS NULL THEN 'unknown_stock'
            WHEN n._seq < n.newest THEN 'superseded' WHEN n.copy > 1 THEN 'repeat'
            WHEN s.listed_on IS NULL OR n.day < s.listed_on
                 OR n.day > coalesce(s.delisted_on - INTERVAL 1 DAY, DATE '2025-12-31') THEN 'outside_window'
            WHEN b.ts_code IS NULL THEN 'no_partner' ELSE 'loaded' END AS fate,
       count(*) AS rows
FROM n LEFT JOIN s ON s.stock_id = replace(n.ts_code, '.', '-')
       LEFT JOIN b ON b.ts_code = n.ts_code AND b.trade_date = n.trade_date
GROUP BY ALL
"""


def repair_daily_bars(store: TableStore, feeds, as_of: dt.date) -> DataFrame:
    """Bring the stored bars in line with the full feeds, whatever the cursors say.

    Bars that no load stored are inserted, and those with revised or late values updated in
    place, keeping their ids; bars that the feeds no longer hold stay. Only segments with an
    updated bar are written anew, cut by year, so later repairs rewrite the years that changed.
    The table changes in one commit, or not at all when nothing differs. Returns the stored
    bars with ``action``: inserted, updated (one of the returned measures changed) or unchanged.
    """
    keys = ["stock_id", "trade_date"]
    schema, no_text = STORED_SCHEMAS["daily_bars"], F.lit(None).cast("string")
    measures = [f.name for f in schema.fields if f.name not in ("id", *keys)]
    full = loads.bars_from_feeds(feeds, loads.read_stored(store, "stocks"), None, as_of)
    full = full.select(*keys, F.struct(*measures).alias("new"))
    stored_in = store.segment_of_row() if store.segments("daily_bars") else no_text
    stored = loads.read_stored(store, "daily_bars").select(
        *keys, "id", stored_in.alias("segment"), F.struct(*measures).alias("old"))

    def differs(columns):
        same = F.lit(True)
        for c in columns:
            same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
        return ~same

    published = [c for c in measures if c in BAR_COLUMNS]
    action = F.when(F.col("id").isNull(), "inserted").when(differs(published), "updated").otherwise("unchanged")
    changed = full.join(stored, keys, "left").where(F.col("id").isNull() | differs(measures)) \
        .select("id", *keys, "segment", "new", action.alias("action"))
    after = loads.stored_max_id(store, "daily_bars")
    changed = assign_ids(changed, after, "new_id").withColumn("id", F.coalesce("id", "new_id")).checkpoint()
    rewritten = []
    if not changed.isEmpty():
        touched = [row[0] for row in changed.where("segment is not null").select("segment").distinct().collect()]
        before = store.read_segments("daily_bars", touched, schema).select("id", *keys, *measures, no_text.alias("action"))
        rewritten = loads.rewrite_bars(
            store, touched, before.union(changed.select("id", *keys, "new.*", "action")), after)
    others = [name for name in store.segments("daily_bars") if name not in rewritten]
    # The new segments tell what was done to their bars; no action of an earlier repair is read.
    done = store.read_segments("daily_bars", rewritten, T.StructType([*schema, T.StructField("action", T.StringType())]))
    return done.unionByName(store.read_segments("daily_bars", others, schema).withColumn("action", no_text)) \
        .select(*BAR_COLUMNS, F.coalesce("action", F.lit("unchanged")).alias("action"))
