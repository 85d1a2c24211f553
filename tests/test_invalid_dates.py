"""An invalid date fails a load wherever it stands. All rows are made up for the tests."""

import datetime as dt

import pytest
from helpers import basic, flow, land, listing, new_folder, price

from marketframe.plans import loads

AS_OF = dt.date(2025, 12, 31)
INVALID = ["", "2019-13-01", "20191332", "1/2/2020", "20200230"]


@pytest.mark.parametrize("day", INVALID)
def test_prices(spark, store, day):
    feeds = land(spark, new_folder(), {
        "listings": [listing("600001.SH", "L", 1)],
        "daily_prices": [price("600001.SH", "20200103", 1), price("600001.SH", day, 2)],
        "daily_basics": [basic("600001.SH", "20200103", 1)],
        "money_flow": [flow("600001.SH", "20200103", 1)],
    })
    loads.run_load_stocks(store, feeds)
    with pytest.raises(Exception, match="invalid trade_date"):
        loads.run_load_daily_bars(store, feeds, AS_OF)


@pytest.mark.parametrize("day", ["", "1/2/2020"])
def test_notices(spark, store, day):
    feeds = land(spark, new_folder(), {
        "listings": [listing("600001.SH", "L", 1)],
        "forecast_notices": [("600001.SH", day, "20200331", None, None, None, None, 1)],
    })
    loads.run_load_stocks(store, feeds)
    with pytest.raises(Exception, match="invalid ann_date"):
        loads.run_load_forecasts(store, feeds, AS_OF)


def test_superseded_listing(spark, store):
    feeds = land(spark, new_folder(), {"listings": [
        listing("600001.SH", "L", 1, "20209999"), listing("600001.SH", "D", 2, "20200102", "20210105"),
    ]})
    with pytest.raises(Exception, match="invalid list_date"):
        loads.run_load_stocks(store, feeds)


def test_closed_day(spark, store):
    feeds = land(spark, new_folder(), {"trade_calendar": [("SSE", "20209999", "0", None, 1)]})
    with pytest.raises(Exception, match="invalid cal_date"):
        loads.run_load_trading_days(store, feeds)
