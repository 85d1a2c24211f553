"""Fates of landed rows and repairs of stored bars, on small made-up feeds."""

import datetime as dt

from helpers import basic, flow, land, listing, new_folder, price
from marketframe.functions.columns import date_or_null
from marketframe.plans import loads, reconcile

AS_OF = dt.date(2025, 12, 31)


def test_every_row_has_one_fate(spark):
    code = "600001.SH"
    feeds = land(spark, new_folder(), {
        "listings": [listing(code, "L", 1), listing("600002.SH", "L", 2, list_date=None)],
        "daily_prices": [
            price(code, "20200106", 1), price(code, "20200106", 2), price(code, "20200106", 2),
            price(code, "20200107", 3), price(code, "20190107", 4), price("600002.SH", "20200106", 5),
            price("999999.SH", "20200106", 6), price("999999.SH", "2020-1-6", 7),
            price(code, "20200230", 8), price(code, None, 9), price(code, "", 10)],
        "daily_basics": [basic(code, "20200106", 1), basic(code, "20200108", 2)],
        "money_flow": [flow(code, "20200106", 1), flow(code, "20200107", 2)],
    })
    stocks = loads.build_stocks(feeds.read("listings"))
    got = {tuple(row) for row in reconcile.feed_row_fates(feeds, stocks, AS_OF).collect()}
    assert got == {
        ("daily_prices", code, "superseded", 1), ("daily_prices", code, "repeat", 1),
        ("daily_prices", code, "loaded", 1), ("daily_prices", code, "no_partner", 1),
        ("daily_prices", code, "outside_window", 1), ("daily_prices", code, "bad_date", 3),
        ("daily_prices", "600002.SH", "outside_window", 1),
        ("daily_prices", "999999.SH", "unknown_stock", 1), ("daily_prices", "999999.SH", "bad_date", 1),
        ("daily_basics", code, "loaded", 1), ("daily_basics", code, "no_partner", 1),
        ("money_flow", code, "loaded", 1), ("money_flow", code, "no_partner", 1),
    }
    bad = reconcile.bad_date_rows(feeds).collect()
    assert sorted(row["_seq"] for row in bad) == [7, 8, 9, 10]
    assert all('"close":10.0' in row["row"] for row in bad)


def test_dates_with_anything_around_them_are_no_dates(spark):
    texts = ["20200229", "20200229\n", " 20200229", "20210229", None]
    rows = spark.createDataFrame([(text,) for text in texts], "d string").select(date_or_null("d")).collect()
    assert [row[0] for row in rows] == [dt.date(2020, 2, 29), None, None, None, None]


def test_repair_updates_in_place_and_only_once(spark, store):
    code, days = "600001.SH", ["20200106", "20200107", "20200108"]
    basics = [basic(code, day, seq) for seq, day in enumerate(days)]
    early = land(spark, new_folder(), {
        "listings": [listing(code, "L", 1)], "daily_basics": basics, "money_flow": [],
        "daily_prices": [price(code, days[0], 1), price(code, days[2], 2)]})
    full = land(spark, new_folder(), {
        "listings": [listing(code, "L", 1)], "daily_basics": basics, "money_flow": [flow(code, days[0], 1)],
        "daily_prices": [price(code, days[0], 1), price(code, days[2], 2), price(code, days[1], 3, 11.0)]})
    loads.run_load_stocks(store, full)
    loads.run_load_daily_bars(store, early, AS_OF)
    before = {row.trade_date.day: row.id for row in loads.read_stored(store, "daily_bars").collect()}
    repaired = {row.trade_date.day: row for row in reconcile.repair_daily_bars(store, full, AS_OF).collect()}
    assert {day: row.action for day, row in repaired.items()} == {6: "updated", 7: "inserted", 8: "unchanged"}
    assert {day: repaired[day].id for day in before} == before
    stored = {row.trade_date.day: row for row in loads.read_stored(store, "daily_bars").collect()}
    assert {day: row.id for day, row in stored.items()} == {day: row.id for day, row in repaired.items()}
    assert len({row.id for row in stored.values()}) == 3 and stored[6].buy_sm == 100 and stored[7].close == 11
    version = store.version("daily_bars")
    again = reconcile.repair_daily_bars(store, full, AS_OF).collect()
    assert {row.action for row in again} == {"unchanged"} and store.version("daily_bars") == version
    # The next daily load starts after the repaired bars and adds nothing.
    loads.run_load_daily_bars(store, full, AS_OF)
    assert loads.read_stored(store, "daily_bars").count() == 3


def test_repair_rewrites_only_the_years_that_changed(spark, store):
    code, days = "600001.SH", ["20200106", "20210106", "20220106"]
    rest = {"listings": [listing(code, "L", 1)], "money_flow": [],
            "daily_basics": [basic(code, day, seq) for seq, day in enumerate([*days, "20200107"])]}
    prices = [price(code, day, seq) for seq, day in enumerate(days)]

    def repair(*more):
        prices.extend(more)
        feeds = land(spark, new_folder(), rest | {"daily_prices": prices})
        got = {f"{row.trade_date:%Y%m%d}": (row.id, row.action, row.close)
               for row in reconcile.repair_daily_bars(store, feeds, AS_OF).collect()}
        assert len({row[0] for row in got.values()}) == len(got) == loads.read_stored(store, "daily_bars").count()
        return got, set(store.segments("daily_bars"))

    loads.run_load_stocks(store, land(spark, new_folder(), rest))
    first, cut = repair()  # into a store without bars
    assert {row[1] for row in first.values()} == {"inserted"} and len(cut) == 3
    second, after = repair(price(code, days[1], 10, 20.0))
    assert {name.split("/")[1] for name in cut - after} == {"year=2021"} and len(after) == 3
    assert second[days[1]] == (first[days[1]][0], "updated", 20.0)
    assert [second[day][1] for day in (days[0], days[2])] == ["unchanged"] * 2
    third, last = repair(price(code, "20200107", 11))  # a day that is only added rewrites nothing
    assert after < last and third["20200107"][1] == "inserted"
    assert {day: row[0] for day, row in third.items() if day in first} == {day: row[0] for day, row in first.items()}


def test_repaired_bars_are_read_without_another_shuffle(spark, store):
    code, days = "600001.SH", ["20200106", "20210106"]
    feeds = land(spark, new_folder(), {
        "listings": [listing(code, "L", 1)], "money_flow": [],
        "daily_basics": [basic(code, day, seq) for seq, day in enumerate(days)],
        "daily_prices": [price(code, day, seq) for seq, day in enumerate(days)]})
    loads.run_load_stocks(store, feeds)
    repaired = reconcile.repair_daily_bars(store, feeds, AS_OF)
    assert "Exchange" not in repaired._jdf.queryExecution().executedPlan().toString()
    assert [row.action for row in repaired.collect()] == ["inserted"] * 2
