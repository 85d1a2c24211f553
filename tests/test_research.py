"""Studies of stocks against slow forms of the same rule."""

import datetime as dt
import random

import duckdb
import numpy as np
import pandas as pd
import pytest

from marketframe import jobs
from marketframe.plans import loads

REPORTS = ("balance_sheets", "income_statements", "cash_flows", "express_reports")
SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def actuals(folder, day=None):
    """Actual results that a load of what was announced by a day stores, by stock."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listings AS FROM '{folder}/listings.parquet'")
    for name in REPORTS:
        known = f"WHERE ann_date <= '{day:%Y%m%d}'" if day else ""
        con.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet' {known}")
    return con.execute(f"SELECT * FROM ({loads.FINANCIALS_SQL}) WHERE status = 'A'").df()


def returns_of(spark, folder):
    found = jobs.adjusted_daily_returns(spark, folder).toPandas().dropna(subset=["ret"])
    return found.pivot(index="trade_date", columns="stock_id", values="ret")


@SCALES
def test_multiples_use_what_was_announced(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = jobs.daily_multiples(spark, folder).toPandas()
    bars = jobs.daily_bars(jobs.feeds_of(spark, folder), measures=("close", "total_shares")).toPandas()
    bars = bars.set_index(["stock_id", "trade_date"])
    assert len(got) == len(bars) and not got.duplicated(["stock_id", "trade_date"]).any()
    days = sorted(got["trade_date"].unique())
    for day in random.Random(3).sample(days, 15) + days[-1:]:
        known = {stock: rows.set_index(["year", "period"]) for stock, rows in actuals(folder, day).groupby("stock_id")}
        for row in got[got["trade_date"] == day].itertuples():
            bar = bars.loc[row.stock_id, day]
            value = bar["close"] * bar["total_shares"]
            rows = known.get(row.stock_id)
            if rows is None:
                assert pd.isna(row.year) and pd.isna(row.pb)
                continue
            year, period = max(rows.index)
            wanted = [value, value / rows.loc[(year, period), "net_assets"]]
            for name in ("revenue", "net_profit", "operating_cash_flow"):
                flow = rows[name].astype(float).to_dict()
                total = flow[year, period]
                if period != 4:
                    total += flow.get((year - 1, 4), np.nan) - flow.get((year - 1, period), np.nan)
                wanted.append(value / total)
            found = [row.market_value, row.pb, row.ps, row.pe, row.pcf]
            assert (row.year, row.period) == (year, period)
            assert np.allclose(np.array(found, float), np.array(wanted, float), equal_nan=True), row
