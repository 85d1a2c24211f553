"""Streams over feeds landed as several files, compared with the batch loads."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketframe.jobs import ForecastBatches, TradingDayBatches
from marketframe.operators.incremental import load_windows
from marketframe.plans import loads
from marketframe.schemas import FEED_SCHEMAS
from marketframe.session import new_run_folder
from marketframe.sources.feeds import Feeds
from marketframe.sources.store import TableStore
from marketframe.streaming.bars import start_daily_bars
from marketframe.streaming.latest import (
    latest_per_key, publish, read_feed_stream, read_latest, start_latest,
)

FEEDS = ("daily_prices", "daily_basics", "money_flow")


def _batches(store, table):
    """Last batch of each stream that wrote to a table."""
    return list(store._latest_commit(table)[1]["batches"].values())


def _land_in_parts(spark, src_dir, folder, name, parts):
    """Land a feed as ``parts`` files cut by _seq, oldest first."""
    df = spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{src_dir}/{name}.parquet")
    df = df.withColumn("__part", F.ntile(parts).over(Window.orderBy("_seq")))
    for p in range(1, parts + 1):
        df.where(F.col("__part") == p).drop("__part").coalesce(1).write \
            .parquet(f"{folder}/{name}.parquet/part={p:03d}")


def test_streamed_latest_rows_equal_batch_choice(spark, small_dir):
    root = new_run_folder(spark, "stream-test")
    _land_in_parts(spark, small_dir, f"{root}/landed", "daily_prices", 4)
    store = TableStore(spark, f"{root}/store")
    path = f"{root}/landed/daily_prices.parquet/*"
    keys = ["ts_code", "trade_date"]
    for _ in range(2):  # a second start over the same files adds nothing
        s = read_feed_stream(spark, path, FEED_SCHEMAS["daily_prices"], max_files_per_trigger=1)
        q = start_latest(s, keys, [F.col("_seq")], store, "log", f"{root}/ckpt",
                         available_now=True, compact_every=2)
        q.awaitTermination()
    # Compacted after batches 1 and 3: one segment, one row per key.
    assert len(store.segments("log")) == 1
    got = read_latest(store, "log", None, keys).select("ts_code", "trade_date", "_seq")
    want = loads.keep_latest_seq(Feeds(spark, small_dir).prices(), keys) \
        .select("ts_code", "trade_date", "_seq")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert _batches(store, "log") == [3]


def test_streamed_bars_equal_batch_bars(spark, small_dir):
    root = new_run_folder(spark, "stream-bars")
    for name in FEEDS:
        _land_in_parts(spark, small_dir, f"{root}/landed", name, 3)
    feeds = Feeds(spark, small_dir)
    stocks = loads.build_stocks(feeds.read("listings"))
    windows = load_windows(stocks, None, "trade_date", dt.date(2025, 12, 31))
    store = TableStore(spark, f"{root}/store")
    streams = [read_feed_stream(spark, f"{root}/landed/{n}.parquet/*", FEED_SCHEMAS[n], 1)
               for n in FEEDS]
    start_daily_bars(*streams, windows, store, "log", f"{root}/ckpt", available_now=True,
                     compact_every=2).awaitTermination()
    got = read_latest(store, "log", None, ["stock_id", "trade_date"])
    want = loads.bars_from_feeds(feeds, stocks, None, dt.date(2025, 12, 31))
    cols = want.columns
    assert got.select(*cols).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(*cols)).count() == 0


def test_restart_picks_up_later_files_without_repeats(spark, small_dir):
    root = new_run_folder(spark, "stream-restart")
    src = spark.read.schema(FEED_SCHEMAS["daily_prices"]).parquet(f"{small_dir}/daily_prices.parquet") \
        .withColumn("__part", F.ntile(4).over(Window.orderBy("_seq")))
    store = TableStore(spark, f"{root}/store")
    keys = ["ts_code", "trade_date"]
    path = f"{root}/landed/daily_prices.parquet/*"
    for first, last in ((1, 2), (3, 4)):
        for p in range(first, last + 1):
            src.where(F.col("__part") == p).drop("__part").coalesce(1).write \
                .parquet(f"{root}/landed/daily_prices.parquet/part={p:03d}")
        s = read_feed_stream(spark, path, FEED_SCHEMAS["daily_prices"], max_files_per_trigger=1)
        start_latest(s, keys, [F.col("_seq")], store, "log", f"{root}/ckpt",
                     available_now=True).awaitTermination()
    got = read_latest(store, "log", None, keys).select("ts_code", "trade_date", "_seq")
    want = loads.keep_latest_seq(Feeds(spark, small_dir).prices(), keys) \
        .select("ts_code", "trade_date", "_seq")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert _batches(store, "log") == [3]


def test_listing_stream_keeps_delisting_across_batches(spark):
    """Made-up listing pulls: a delisting lands first, an older-style 'L' pull later."""
    from marketframe.jobs import _listing_rows_to_stocks
    from marketframe.schemas import STORED_SCHEMAS
    from marketframe.streaming.latest import latest_per_key, upsert_batches

    root = new_run_folder(spark, "stream-listings")
    pulls = [[("600001.SH", "SSE", "600001", "Made Up", "20200102", "20210105", "D", 1)],
             [("600001.SH", "SSE", "600001", "Made Up", "20200102", None, "L", 2),
              ("600002.SH", "SSE", "600002", "Also Made Up", "20200102", None, "L", 3)]]
    for i, rows in enumerate(pulls):
        spark.createDataFrame(rows, FEED_SCHEMAS["listings"]).coalesce(1).write \
            .parquet(f"{root}/landed/listings.parquet/part={i}")
    store = TableStore(spark, f"{root}/store")
    s = F.col("list_status")
    stream = read_feed_stream(spark, f"{root}/landed/listings.parquet/*", FEED_SCHEMAS["listings"], 1)
    prio = F.when(s == "D", 2).when(s == "P", 1).otherwise(0)
    agg = latest_per_key(stream, ["ts_code"], [prio, F.col("_seq")])
    agg.writeStream.outputMode("update").option("checkpointLocation", f"{root}/ckpt") \
        .foreachBatch(upsert_batches(store, "stocks", ["stock_id"], _listing_rows_to_stocks,
                                     STORED_SCHEMAS["stocks"])) \
        .trigger(availableNow=True).start().awaitTermination()
    got = {r.stock_id: r.delisted_on for r in store.read("stocks", STORED_SCHEMAS["stocks"]).collect()}
    assert got == {"600001-SH": dt.date(2021, 1, 5), "600002-SH": None}
    assert _batches(store, "stocks") == [1]


def test_a_new_checkpoint_loses_nothing(spark):
    """Made-up prices: a second stream, started anew, brings a revision and a new day."""
    from helpers import price

    root = new_run_folder(spark, "stream-anew")
    store, keys = TableStore(spark, f"{root}/store"), ["ts_code", "trade_date"]
    landed = [[price("600001.SH", "20200102", 1), price("600001.SH", "20200103", 2)],
              [price("600001.SH", "20200103", 3, close=12.0), price("600001.SH", "20200106", 4)]]
    for i, rows in enumerate(landed):
        for row in rows:
            spark.createDataFrame([row], FEED_SCHEMAS["daily_prices"]).coalesce(1).write.mode("append") \
                .parquet(f"{root}/landed{i}")
        s = read_feed_stream(spark, f"{root}/landed{i}", FEED_SCHEMAS["daily_prices"], 1)
        start_latest(s, keys, [F.col("_seq")], store, "log", f"{root}/ckpt{i}",
                     available_now=True).awaitTermination()
    got = {(r.trade_date, r.close) for r in publish(store, "log", "latest", keys).collect()}
    assert got == {("20200102", 10.0), ("20200103", 12.0), ("20200106", 10.0)}
    assert "_batch" not in store.read("latest").columns


def _stream(spark, root, name, batches, target):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}/part={i}")
        s = read_feed_stream(spark, f"{root}/{name}/*", FEED_SCHEMAS[name], 1)
        if name == "trade_calendar":
            s = latest_per_key(s, ["exchange", "cal_date"], [F.col("_seq")])
            writer = s.writeStream.outputMode("update")
        else:
            writer = s.writeStream
        writer.option("checkpointLocation", f"{root}/ckpt").foreachBatch(target) \
            .trigger(availableNow=True).start().awaitTermination()


def test_notices_may_land_in_any_order(spark):
    """Made-up notices: the rows do not depend on how they are cut into batches, and of two for
    one stock, period and day the latest to arrive stays."""
    from helpers import land, listing

    first = ("600001.SH", "20200110", "20191231", "预增", 10.0, 20.0, "a", 1)
    second = ("600001.SH", "20200410", "20200331", "预增", 30.0, 40.0, "b", 2)
    revised = ("600001.SH", "20200110", "20191231", "预增", 11.0, 21.0, "corrected", 3)
    results = []
    for batches in ([[first, second, revised]], [[second, revised], [first]], [[first], [second], [revised], [first]]):
        root = new_run_folder(spark, "stream-notices")
        feeds = land(spark, f"{root}/feeds", {"listings": [listing("600001.SH", "L", 1, "20190102")]})
        store = TableStore(spark, f"{root}/store")
        loads.run_load_stocks(store, feeds)
        _stream(spark, root, "forecast_notices", batches, ForecastBatches(store, dt.date(2025, 12, 31)))
        rows = loads.read_stored(store, "forecasts").drop("id").collect()
        results.append(sorted(map(str, rows)))
    assert len(results[0]) == 2 and results[0] == results[1] == results[2]
    assert "corrected" in results[0][0] + results[0][1]


def test_calendar_stream_keeps_the_stored_days(spark):
    """Made-up calendar: a late day is added, a day later marked closed goes."""
    root = new_run_folder(spark, "stream-calendar")
    store = TableStore(spark, f"{root}/store")
    batches = [[("SSE", "20200103", "1", None, 1), ("SSE", "20200106", "1", None, 2)],
               [("SSE", "20200102", "1", None, 3), ("SSE", "20200106", "0", None, 4),
                ("OTHER", "20200102", "1", None, 5)]]
    _stream(spark, root, "trade_calendar", batches, TradingDayBatches(store))
    rows = loads.read_stored(store, "trading_days").collect()
    assert sorted(str(r.trade_date) for r in rows) == ["2020-01-02", "2020-01-03"]
    assert len({r.id for r in rows}) == 2 and {r.exchange_id for r in rows} == {"SSE"}


def test_bars_upserted_twice_stay_single(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    row = "'600000-SH' as stock_id, date'2024-01-0{}' as trade_date, {}D as close"
    first = spark.range(1).selectExpr(*row.format(2, 1.5).split(", ")).union(
        spark.range(1).selectExpr(*row.format(3, 2.5).split(", ")))
    loads.upsert_bars(store, first)
    ids = {r.trade_date.day: r.id for r in loads.read_stored(store, "daily_bars").collect()}
    later = first.where("close > 2").selectExpr("stock_id", "trade_date", "close + 1 as close").union(
        spark.range(1).selectExpr(*row.format(4, 9.0).split(", ")))
    for _ in range(2):
        loads.upsert_bars(store, later)
    found = {r.trade_date.day: (r.id, r.close) for r in loads.read_stored(store, "daily_bars").collect()}
    assert loads.read_stored(store, "daily_bars").count() == 3
    assert {day: close for day, (_, close) in found.items()} == {2: 1.5, 3: 3.5, 4: 9.0}
    assert {day: found[day][0] for day in ids} == ids
