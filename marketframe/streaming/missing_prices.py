"""Alerts for stretches in which a listed stock delivers no prices, kept while the feed streams.

Open days are numbered per exchange. Of each stock only its first and last day with prices are
kept and the numbers of the days missing between them. A batch changes these sets, whatever
order days arrive in, so neither the price history nor earlier batches are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import parse_date, to_stock_id
from ..sources.store import TableStore
from .latest import is_stored, stream_batch

#: Open days without prices in a row that raise an alert.
ALERT_DAYS = 5

WATCHED, ALERTS = "watched_prices", "missing_prices"

_WATCHED_SCHEMA = "stock_id string, first int, last int, missing array<int>"


def number_open_days(open_days: DataFrame) -> DataFrame:
    """Open days (exchange_id, trade_date) with their number n in the exchange's calendar."""
    by_day = Window.partitionBy("exchange_id").orderBy("trade_date")
    return open_days.select("exchange_id", "trade_date", F.row_number().over(by_day).alias("n"))


def add_days(watched: DataFrame, days: DataFrame) -> DataFrame:
    """The watched stocks after further days with prices (stock_id, n), in any order."""
    new = days.groupBy("stock_id").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.collect_set("n").alias("came"))
    both = watched.join(new, "stock_id", "full")
    low, high = F.least("first", "low"), F.greatest("last", "high")
    nothing = F.array().cast("array<int>")

    def between(start, end):
        return F.when(start <= end, F.sequence(start, end)).otherwise(nothing)

    first = F.coalesce("first", "low")
    last = F.coalesce("last", first - 1)
    open_ = F.concat(F.coalesce("missing", nothing), between(low, first - 1), between(last + 1, high))
    return both.select("stock_id", low.alias("first"), high.alias("last"),
                       F.array_except(open_, F.coalesce("came", nothing)).alias("missing"))


def alerts(watched: DataFrame, stocks: DataFrame, calendar: DataFrame, least: int = ALERT_DAYS) -> DataFrame:
    """One row per run of ``least`` or more open days without prices, up to the latest day on which
    any stock has prices and before the stock's delisting."""
    known = watched.join(stocks.select("stock_id", "exchange_id", "delisted_on"), "stock_id")
    latest = known.select("exchange_id", F.col("last").alias("n")).distinct() \
        .join(calendar, ["exchange_id", "n"]).agg(F.max("trade_date").alias("latest"))
    ends = calendar.join(F.broadcast(latest), F.col("trade_date") <= F.col("latest")) \
        .groupBy("exchange_id").agg(F.max("n").alias("end"))  # one row per exchange
    later = F.when(F.col("last") < F.col("end"), F.sequence(F.col("last") + 1, F.col("end")))
    days = known.join(F.broadcast(ends), "exchange_id").select(
        "stock_id", "exchange_id", "delisted_on", "end",
        F.explode(F.concat("missing", F.coalesce(later, F.array().cast("array<int>")))).alias("n")) \
        .join(calendar, ["exchange_id", "n"]) \
        .where("delisted_on is null or trade_date < delisted_on")
    # In a run, day numbers rise as fast as places do.
    place = F.row_number().over(Window.partitionBy("stock_id").orderBy("n"))
    runs = days.withColumn("run", F.col("n") - place).groupBy("stock_id", "run").agg(
        F.min("trade_date").alias("from_date"), F.max("trade_date").alias("to_date"),
        F.count("*").alias("open_days"), (F.max("n") == F.first("end")).alias("is_last"))
    return runs.where(F.col("open_days") >= least).select(
        F.translate("stock_id", "-", ".").alias("ts_code"), "from_date", "to_date", "open_days",
        F.when(F.col("is_last"), "ongoing").otherwise("ended").alias("status"))


class MissingPriceBatches:
    """``foreachBatch`` target: takes the days of each micro-batch of price rows once, then
    writes the alerts anew. They follow from the watched stocks alone, so a stop between the two
    commits is mended by the repeated batch."""

    def __init__(self, store: TableStore, stocks: DataFrame, open_days: DataFrame):
        self.store = store
        self.stocks = stocks.select("stock_id", "exchange_id", "delisted_on").checkpoint()
        self.calendar = number_open_days(open_days).checkpoint()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        source = stream_batch(batch, batch_id)
        if not is_stored(self.store, WATCHED, source):
            days = batch.select("ts_code", "trade_date").distinct() \
                .select(to_stock_id("ts_code").alias("stock_id"), parse_date("trade_date", "trade_date").alias("trade_date")) \
                .join(self.stocks, "stock_id").join(self.calendar, ["exchange_id", "trade_date"])
            self.store.replace(WATCHED, add_days(self.watched(), days.select("stock_id", "n")), batch=source)
        self.store.replace(ALERTS, alerts(self.watched(), self.stocks, self.calendar))

    def watched(self) -> DataFrame:
        found = self.store.read(WATCHED)
        return self.store.spark.createDataFrame([], _WATCHED_SCHEMA) if found is None else found
