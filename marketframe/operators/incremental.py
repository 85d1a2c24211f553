"""Incremental loading: per-key cursors, load windows and date chunks.

Cursors are never stored; each run recomputes them as the greatest date per
key of the stored table, so a run that did not commit leaves them unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def max_date_per_key(df: DataFrame, key: str, date: str, alias: str = "last_date") -> DataFrame:
    """Latest stored date per key (partial and final aggregate)."""
    return df.groupBy(key).agg(F.max(date).alias(alias))


def load_windows(stocks: DataFrame, stored: DataFrame | None, date_col: str,
                 as_of: dt.date) -> DataFrame:
    """Per stock, the range still to load, both ends inclusive.

    from_date: the day after the stock's latest stored ``date_col``, else its
    listing day. to_date: the day before delisting, else ``as_of`` (the
    delisting bound is not capped at ``as_of``). Stocks without a start are
    left out; gaps before the latest stored day are never revisited.
    """
    w = stocks.select("stock_id", "listed_on", "delisted_on")
    if stored is not None:
        w = w.join(max_date_per_key(stored, "stock_id", date_col), "stock_id", "left")
        start = F.coalesce(F.date_add("last_date", 1), F.col("listed_on"))
    else:
        start = F.col("listed_on")
    end = F.coalesce(F.date_sub("delisted_on", 1), F.lit(as_of))
    return (w.select("stock_id", start.alias("from_date"), end.alias("to_date"))
            .where(F.col("from_date").isNotNull()))


def filter_load_window(feed: DataFrame, windows: DataFrame, date: Column) -> DataFrame:
    """Feed rows of known stocks whose date falls in that stock's window.

    ``feed`` must carry ``stock_id``. ``windows`` holds one row per stock, so
    it is dimension-sized: Spark broadcasts it when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks the measured
    size at run time); beyond that the join shuffles. The window bounds stay a
    join condition, so the feed is never shuffled just to be filtered.
    """
    win = windows.select("stock_id", "from_date", "to_date")
    joined = feed.join(win, "stock_id", "inner")
    return joined.where(date.between(F.col("from_date"), F.col("to_date"))) \
        .drop("from_date", "to_date")


def calendar_delta(open_days: DataFrame, stored: DataFrame,
                   start: dt.date = dt.date(1990, 1, 1)) -> DataFrame:
    """Open days after each exchange's latest stored day, else from ``start``."""
    cursors = max_date_per_key(stored, "exchange_id", "trade_date")
    joined = open_days.join(F.broadcast(cursors), "exchange_id", "left")
    keep = F.when(F.col("last_date").isNull(), F.col("trade_date") >= F.lit(start)) \
        .otherwise(F.col("trade_date") > F.col("last_date"))
    return joined.where(keep).drop("last_date")


def split_date_ranges(windows: DataFrame, days: int = 5000,
                      start: str = "from_date", end: str = "to_date") -> DataFrame:
    """Cut each range into consecutive chunks of at most ``days`` days.

    Chunk k starts at start + days*k and ends at the earlier of
    start + days*k + days - 1 and the range end; an empty range gives none.
    """
    valid = windows.where(F.col(start) <= F.col(end))
    n = F.floor(F.datediff(F.col(end), F.col(start)) / days).cast("int")
    exploded = valid.select("*", F.explode(F.sequence(F.lit(0), n)).alias("chunk_no"))
    chunk_start = F.date_add(F.col(start), F.col("chunk_no") * days)
    chunk_end = F.least(F.date_add(chunk_start, days - 1), F.col(end))
    return exploded.select(
        "*", chunk_start.alias("chunk_start"), chunk_end.alias("chunk_end")
    )


def after_last_actual(reports: DataFrame, last_actual: DataFrame) -> DataFrame:
    """Reports ending strictly after the stock's last actual period end; all of
    them when the stock has no actual."""
    j = reports.join(last_actual, "stock_id", "left")
    return j.where(F.col("last_actual_end").isNull() | (F.col("end_date") > F.col("last_actual_end")))


def max_before(df: DataFrame, key: str, order: str, value: str,
               bucket_width: int = 1 << 20, alias: str = "max_before") -> DataFrame:
    """Add, per row, the greatest ``value`` among rows of the same ``key`` whose
    ``order`` (a long) is smaller.

    A plain window partitioned by ``key`` would put a hot key's whole history
    into one task. Rows are instead cut into buckets of ``order`` ranges: each
    bucket's maximum comes from a partial aggregate, a small window over those
    per-bucket maxima gives the maximum of all earlier buckets, and a window
    partitioned by (key, bucket) covers the rows of the current bucket. No task
    holds more than one bucket of one key.
    """
    from pyspark.sql import Window

    b = F.floor(F.col(order) / F.lit(bucket_width)).cast("long")
    d = df.withColumn("__bucket", b)
    per_bucket = d.groupBy(key, "__bucket").agg(F.max(value).alias("__bmax"))
    earlier = Window.partitionBy(key).orderBy("__bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(key, "__bucket", F.max("__bmax").over(earlier).alias("__prior"))
    within = Window.partitionBy(key, "__bucket").orderBy(order) \
        .rangeBetween(Window.unboundedPreceding, -1)
    rows = d.select("*", F.max(value).over(within).alias("__within"))
    out = rows.join(prior, [key, "__bucket"], "left")
    return out.select(
        *[F.col(c) for c in df.columns],
        F.greatest(F.col("__prior"), F.col("__within")).alias(alias),
    )
