"""Report tests; the codes and values in them are made up for the tests."""

import datetime as dt


from helpers import land, new_folder
from marketframe.operators.tables import audit_constraints
from marketframe.plans.index_reports import (
    listed_stock_counts, membership_changes, membership_history, write_membership_history,
)
from marketframe.plans.valuation import valuation_snapshot
from marketframe.session import new_run_folder

D = dt.date


def test_relanded_history_day_replaces_only_that_day(spark):
    path = new_run_folder(spark, "history") + "/weights"
    rows = [("000001.SH", "600001.SH", "20250103", 1.0, 1), ("000001.SH", "600002.SH", "20250103", 2.0, 2),
            ("000001.SH", "600001.SH", "20250106", 3.0, 3)]
    feeds = land(spark, new_folder(), {"index_weights": rows})
    write_membership_history(membership_history(feeds.index_weights()), path)
    again = land(spark, new_folder(), {"index_weights": [("000001.SH", "600003.SH", "20250106", 4.0, 9)]})
    write_membership_history(membership_history(again.index_weights()), path)
    got = sorted((r.stock_id, str(r.trade_date)) for r in spark.read.parquet(path).collect())
    assert got == [("600001-SH", "2025-01-03"), ("600002-SH", "2025-01-03"), ("600003-SH", "2025-01-06")]


def test_membership_changes_between_snapshots(spark):
    rows = [("I.SH", "A", "20250103", 1.0, 1), ("I.SH", "B", "20250103", 1.0, 2),
            ("I.SH", "B", "20250106", 1.0, 3), ("I.SH", "C", "20250106", float("nan"), 4)]
    feeds = land(spark, new_folder(), {"index_weights": rows})
    got = sorted(tuple(r) for r in membership_changes(feeds.index_weights()).collect())
    assert got == [("I.SH", "20250106", "A", "removed"), ("I.SH", "20250106", "C", "added")]


def test_listed_counts_ignore_stocks_delisted_before_listing(spark):
    stocks = spark.createDataFrame(
        [("A", "SSE", D(2020, 1, 2), None), ("B", "SSE", D(2020, 1, 2), D(2020, 2, 28)),
         ("C", "SSE", D(2020, 3, 1), D(2020, 2, 1)), ("D", "SZSE", None, None)],
        "stock_id string, exchange_id string, listed_on date, delisted_on date")
    got = sorted(tuple(r) for r in listed_stock_counts(stocks, [D(2020, 1, 31), D(2020, 2, 28)]).collect())
    assert got == [("SSE", D(2020, 1, 31), 2), ("SSE", D(2020, 2, 28), 1),
                   ("SZSE", D(2020, 1, 31), 0), ("SZSE", D(2020, 2, 28), 0)]


def test_snapshot_does_not_depend_on_partitioning(spark, mid_dir):
    from marketframe import jobs

    feeds = jobs.feeds_of(spark, mid_dir)
    hist = jobs.daily_bars(feeds, measures=("pb", "ps", "pe", "pcf"))
    stocks = jobs.known_stocks(feeds)
    a = valuation_snapshot(hist, stocks)
    b = valuation_snapshot(hist.repartition(7, "trade_date"), stocks.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ranks = [r[c] for r in a.collect() for c in ("pb_rank", "ps_rank", "pe_rank", "pcf_rank")]
    assert all(x is None or 0.0 <= x <= 1.0 for x in ranks)


def test_audit_reports_each_rule(spark):
    stocks = spark.createDataFrame([("600001-SH", "SSE", "Made Up Company With A Long Name"),
                                    ("600001-SH", "XXX", "Short")],
                                   "stock_id string, exchange_id string, name string")
    exchanges = spark.createDataFrame([("SSE", "上交所")], "exchange_id string, name string")
    out = audit_constraints(
        {"stocks": stocks, "exchanges": exchanges},
        {"stocks": ("stock_id",), "exchanges": ("exchange_id",)},
        [("stocks", "exchange_id", "exchanges", "exchange_id")],
        [("stocks", "name", 16)])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("stocks", "key", "stock_id", "600001-SH"), ("stocks", "length", "name", "600001-SH"),
                   ("stocks", "parent", "exchange_id", "XXX")]


def test_price_gaps_without_calendar_rows(spark):
    """Made-up feeds: the first and the last price day are missing from the calendar."""
    from helpers import land, listing, new_folder, price

    from marketframe.plans.feed_reports import price_gaps

    days = ["20200102", "20200103", "20200106", "20200107"]
    for priced, expected in (
        (["20200101", "20200103", "20200107"], (4, 2, 2)),
        (["20200102", "20200109"], (4, 1, 3)),
        (["20200103"], (1, 1, 0)),
    ):
        feeds = land(spark, new_folder(), {
            "listings": [listing("600001.SH", "L", 1)],
            "trade_calendar": [("SSE", day, "1", None, i) for i, day in enumerate(days)],
            "daily_prices": [price("600001.SH", day, i) for i, day in enumerate(priced)],
        })
        row = price_gaps(feeds).first()
        assert (row.open_days, row.traded_days, row.missing_days) == expected
