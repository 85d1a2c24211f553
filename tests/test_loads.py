"""Load tests on small feeds; every code, name and value is made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import basic, flow, land, listing, new_folder, price
from marketframe.plans import loads
from marketframe.plans.loads import read_stored
from marketframe.schemas import FEED_SCHEMAS

D = dt.date


def _empty(spark, name):
    return spark.createDataFrame([], FEED_SCHEMAS[name])


def test_stocks_later_status_wins_and_valuations_survive(spark, store):
    feeds = land(spark, new_folder(), {"listings": [
        listing("600001.SH", "L", 1), listing("600001.SH", "D", 2, delist="20210105"),
        listing("600001.SH", "L", 3), listing("000002.SZ", "X", 4)]})
    loads.run_load_stocks(store, feeds)
    stocks = read_stored(store, "stocks")
    store.replace("stocks", stocks.withColumn("pb_rate", F.lit(1.5)))
    loads.run_load_stocks(store, feeds)
    rows = read_stored(store, "stocks").collect()
    assert len(rows) == 1
    assert rows[0].delisted_on == D(2021, 1, 5) and rows[0].pb_rate == 1.5


def test_daily_bars_scaling_cursor_and_gap(spark, store):
    code = "600001.SH"
    f1 = land(spark, new_folder(), {
        "listings": [listing(code, "L", 1, list_date="20200102", delist="20200110")],
        "daily_prices": [price(code, "20200103", 1), price(code, "20200106", 2),
                         price(code, "20200110", 3)],
        "daily_basics": [basic(code, "20200103", 1), basic(code, "20200106", 2),
                         basic(code, "20200110", 3)],
        "money_flow": [flow(code, "20200106", 1)],
    })
    loads.run_load_stocks(store, f1)
    loads.run_load_daily_bars(store, f1, D(2020, 1, 31))
    bars = {r.trade_date: r for r in read_stored(store, "daily_bars").collect()}
    # The delisting day is outside the window.
    assert sorted(bars) == [D(2020, 1, 3), D(2020, 1, 6)]
    b = bars[D(2020, 1, 6)]
    assert (b.volume, b.amount, b.total_shares, b.buy_sm) == (1250.0, 3250.0, 15000.0, 100.0)
    assert bars[D(2020, 1, 3)].buy_sm is None and not bars[D(2020, 1, 3)].has_flow
    # A late row before the cursor is never picked up; a new later one is.
    f2 = land(spark, new_folder(), {
        "daily_prices": [price(code, "20200104", 9), price(code, "20200107", 10)],
        "daily_basics": [basic(code, "20200104", 9), basic(code, "20200107", 10)],
        "money_flow": [flow(code, "20200107", 10)],
    })
    loads.run_load_daily_bars(store, f2, D(2020, 1, 31))
    days = sorted(r.trade_date for r in read_stored(store, "daily_bars").collect())
    assert days == [D(2020, 1, 3), D(2020, 1, 6), D(2020, 1, 7)]
    ids = [r.id for r in read_stored(store, "daily_bars").collect()]
    assert len(set(ids)) == 3 and min(ids) > 0


def test_bad_trade_date_fails_the_run(spark, store):
    code = "600001.SH"
    feeds = land(spark, new_folder(), {
        "listings": [listing(code, "L", 1)],
        "daily_prices": [price(code, "20200230", 1)],
        "daily_basics": [basic(code, "20200230", 1)],
        "money_flow": [flow(code, "20200230", 1)],
    })
    loads.run_load_stocks(store, feeds)
    with pytest.raises(Exception):
        loads.run_load_daily_bars(store, feeds, D(2020, 12, 31))
    assert read_stored(store, "daily_bars").count() == 0


def test_stopped_append_leaves_cursor_and_restart_adds_once(spark, store):
    code = "600001.SH"
    feeds = land(spark, new_folder(), {
        "listings": [listing(code, "L", 1)],
        "daily_prices": [price(code, "20200103", 1)],
        "daily_basics": [basic(code, "20200103", 1)],
        "money_flow": [],
    })
    loads.run_load_stocks(store, feeds)
    original = store._commit

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before commit")
    store._commit = stop
    with pytest.raises(RuntimeError):
        loads.run_load_daily_bars(store, feeds, D(2020, 12, 31))
    store._commit = original
    assert read_stored(store, "daily_bars").count() == 0
    loads.run_load_daily_bars(store, feeds, D(2020, 12, 31))
    loads.run_load_daily_bars(store, feeds, D(2020, 12, 31))
    assert read_stored(store, "daily_bars").count() == 1


def _statement(code, end, ann, flag, seq, value=1.0):
    return (code, ann, end, flag, value, seq)


def test_statement_version_choice(spark):
    rows = [_statement("600001.SH", "20200331", "20200420", "1", 1, 1.0),
            _statement("600001.SH", "20200331", "20200420", "1", 2, 2.0),
            _statement("600001.SH", "20200331", "20200420", "0", 3, 3.0),
            _statement("600002.SH", "20200331", "20200420", "1", 4, 4.0),
            _statement("600002.SH", "20200331", "20200420", None, 5, 5.0),
            _statement("600002.SH", "20200331", "20200420", "1", 6, 6.0)]
    df = spark.createDataFrame(rows, FEED_SCHEMAS["balance_sheets"])
    got = {r.ts_code: r._seq for r in loads.statement_versions(df, "update_flag").collect()}
    assert got == {"600001.SH": 2, "600002.SH": 5}


def test_financials_actuals_then_preliminary(spark, store):
    code = "600001.SH"
    bs = [_statement(code, "20200331", "20200430", "0", 1, 100.0),
          _statement(code, "20200630", "20200820", "0", 2, 110.0)]
    inc = [(code, "20200420", "20200331", "0", 50.0, 5.0, 3),
           (code, None, "20200630", "0", 60.0, 6.0, 4)]
    cash = [(code, "20200425", "20200331", "0", 7.0, 5)]
    express = [(code, "20200415", "20200331", 40.0, 90.0, 1, 6),
               (code, "20200715", "20200630", 55.0, 105.0, 0, 7),
               (code, "20200810", "20200731", 56.0, 106.0, 0, 8)]
    feeds = land(spark, new_folder(), {
        "listings": [listing(code, "L", 1)], "balance_sheets": bs, "income_statements": inc,
        "cash_flows": cash, "express_reports": express})
    loads.run_load_stocks(store, feeds)
    loads.run_load_financials(store, feeds)
    rows = {(r.year, r.period): r for r in read_stored(store, "financials").collect()}
    a = rows[(2020, 1)]
    assert a.status == "A" and a.published_on == D(2020, 4, 20) and a.net_profit == 5.0
    # Period 2 lacks a cash flow statement, so preliminary reports fill it; the
    # 31 July report maps to period 2 and, ending later, wins.
    f = rows[(2020, 2)]
    assert f.status == "F" and f.revenue == 56.0 and f.net_profit is None
    assert f.published_on == D(2020, 8, 10)
    before = {k: r.id for k, r in rows.items()}
    loads.run_load_financials(store, feeds)
    after = {(r.year, r.period): r.id for r in read_stored(store, "financials").collect()}
    assert after == before


def test_forecast_revision_in_second_run_adds_row(spark, store):
    code = "600001.SH"
    notices = [(code, "20200410", "20200630", "预增", 10.0, 20.5, "reason", 1),
               (code, "20200420", "20200630", None, None, -5.0, "revised", 2),
               (code, "20200720", "20200630", "略增", 0.03125, 1.0, "later", 3)]
    feeds = land(spark, new_folder(), {"listings": [listing(code, "L", 1)],
                                       "forecast_notices": notices})
    loads.run_load_stocks(store, feeds)
    loads.run_load_forecasts(store, feeds, D(2020, 6, 30))
    first = read_stored(store, "forecasts").collect()
    assert len(first) == 1 and first[0].subject == "None (nan% - -5.0000%)"
    loads.run_load_forecasts(store, feeds, D(2020, 12, 31))
    rows = sorted(read_stored(store, "forecasts").collect(), key=lambda r: r.published_on)
    assert [r.seq for r in rows] == [0, 0]
    assert rows[1].subject == "略增 (0.0312% - 1.0000%)"


def test_index_members_snapshot_day(spark, store):
    cal = [("SSE", "20200103", "1", None, 1), ("SSE", "20200106", "1", "20200103", 2),
           ("SZSE", "20200103", "1", None, 3)]
    weights = [("000001.SH", "600001.SH", "20200102", 1.0, 1)]
    feeds = land(spark, new_folder(), {"trade_calendar": cal, "index_weights": weights})
    assert loads.snapshot_day(feeds.calendar(), D(2020, 1, 6)) == D(2020, 1, 3)
    loads.run_load_index_members(store, feeds, D(2020, 1, 6))
    assert read_stored(store, "index_members").count() == 0
    with pytest.raises(ValueError):
        loads.snapshot_day(feeds.calendar(), D(2020, 1, 3))


def test_refresh_twice_changes_nothing(spark, small_dir, store):
    from marketframe.sources.feeds import Feeds

    feeds = Feeds(spark, small_dir)
    first = {r.table_name: r.rows for r in loads.refresh_all(store, feeds, D(2025, 12, 31)).collect()}
    second = {r.table_name: r.rows for r in loads.refresh_all(store, feeds, D(2025, 12, 31)).collect()}
    assert first == second and first["daily_bars"] > 0


def test_cursor_table_follows_the_bars_and_heals(spark, store):
    code = "600001.SH"
    feeds = land(spark, new_folder(), {
        "listings": [listing(code, "L", 1)],
        "daily_prices": [price(code, "20200103", 1), price(code, "20200106", 2)],
        "daily_basics": [basic(code, "20200103", 1), basic(code, "20200106", 2)],
        "money_flow": [],
    })
    loads.run_load_stocks(store, feeds)
    loads.run_load_daily_bars(store, feeds, D(2020, 1, 3))
    assert [tuple(r) for r in loads.bar_cursors(store).collect()] == [("600001-SH", D(2020, 1, 3))]
    assert int(store.meta("daily_bars")["max_id"]) == 1
    # Bars written without the cursor update (a stop between the two commits):
    # the cursors notice and are rebuilt from the bars.
    extra = read_stored(store, "daily_bars").withColumn("trade_date", F.lit(D(2020, 1, 7))) \
        .withColumn("id", F.lit(99).cast("long"))
    store.append("daily_bars", extra)
    assert [tuple(r) for r in loads.bar_cursors(store).collect()] == [("600001-SH", D(2020, 1, 7))]
    loads.run_load_daily_bars(store, feeds, D(2020, 12, 31))
    assert read_stored(store, "daily_bars").count() == 2


def test_compaction_keeps_rows_ids_and_cursors(spark, store):
    code = "600001.SH"
    feeds = land(spark, new_folder(), {
        "listings": [listing(code, "L", 1)],
        "daily_prices": [price(code, d, i) for i, d in enumerate(("20200103", "20200106", "20200107"))],
        "daily_basics": [basic(code, d, i) for i, d in enumerate(("20200103", "20200106", "20200107"))],
        "money_flow": [],
    })
    loads.run_load_stocks(store, feeds)
    for day in (D(2020, 1, 3), D(2020, 1, 6)):
        loads.run_load_daily_bars(store, feeds, day)
    before = sorted(tuple(r) for r in read_stored(store, "daily_bars").collect())
    loads.compact_daily_bars(store)
    assert len(store.segments("daily_bars")) == 1
    assert sorted(tuple(r) for r in read_stored(store, "daily_bars").collect()) == before
    assert store.meta(loads.BAR_CURSORS)["of_segment"] == store.segments("daily_bars")[0]
    loads.run_load_daily_bars(store, feeds, D(2020, 12, 31))
    ids = [r.id for r in read_stored(store, "daily_bars").collect()]
    assert len(ids) == 3 and len(set(ids)) == 3
