"""Alerts for missing prices against a loop over each stock's days, for any cut into batches."""

import pandas as pd
import pytest

from marketframe import jobs
from marketframe.plans import loads
from marketframe.streaming import missing_prices
from marketframe.streaming.missing_prices import MissingPriceBatches


def expected_alerts(stocks, calendar, prices):
    days = {exchange: sorted(rows["trade_date"]) for exchange, rows in calendar.groupby("exchange_id")}
    stocks = stocks.set_index("stock_id")
    counted = {}
    for code, text in set(zip(prices["ts_code"], prices["trade_date"])):
        stock, day = code.replace(".", "-"), pd.Timestamp(text).date()
        if stock in stocks.index and day in set(days.get(stocks.loc[stock, "exchange_id"], ())):
            counted.setdefault(stock, set()).add(day)
    latest = max(max(found) for found in counted.values())
    result = set()
    for stock, found in counted.items():
        open_days = [day for day in days[stocks.loc[stock, "exchange_id"]] if day <= latest]
        gone = stocks.loc[stock, "delisted_on"]
        run = []
        for day in [*open_days, None]:
            due = day is not None and day > min(found) and (pd.isna(gone) or day < gone)
            if due and day not in found:
                run.append(day)
                continue
            if len(run) >= 5:
                status = "ongoing" if run[-1] == open_days[-1] else "ended"
                result.add((stock.replace("-", "."), run[0], run[-1], len(run), status))
            run = []
    return result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_alerts_equal_a_loop_and_do_not_depend_on_batches(spark, data_root, scale, monkeypatch):
    folder = f"{data_root}/{scale}"
    feeds = jobs.feeds_of(spark, folder)
    stocks, calendar = jobs.known_stocks(feeds), loads.open_days(feeds.calendar())
    prices = feeds.prices()
    wanted = expected_alerts(stocks.toPandas(), calendar.toPandas(), prices.select("ts_code", "trade_date").toPandas())
    assert {tuple(row) for row in jobs.stream_missing_prices(spark, folder).collect()} == wanted and wanted

    # Batches cut across time, each of them delivered twice.
    monkeypatch.setattr(missing_prices, "stream_batch", lambda batch, number: ("prices", number))
    store = jobs.new_store(spark, "test_missing_prices")
    watch = MissingPriceBatches(store, stocks, calendar)
    for number in range(4):
        part = prices.where(f"pmod(hash(ts_code, trade_date), 4) = {number}")
        for _ in range(2):
            watch(part, number)
    assert {tuple(row) for row in store.read(missing_prices.ALERTS).collect()} == wanted
