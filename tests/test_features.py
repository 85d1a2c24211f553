"""Monthly features against a slow form of each, and against feeds that end early."""

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketframe import jobs
from marketframe.plans import features, financial_reports

REPORTS = ("balance_sheets", "income_statements", "cash_flows", "express_reports")
SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def growth_known_on(folder, day):
    """Growth of each stock's latest period in what a load of the reports announced by a day stores."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW listings AS FROM '{folder}/listings.parquet'")
    for name in REPORTS:
        con.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet' WHERE ann_date <= '{day:%Y%m%d}'")
    found = con.execute(financial_reports.FINANCIALS_YOY_GROWTH_SQL).df()
    return found.sort_values(["year", "period"]).groupby("stock_id").tail(1).set_index("stock_id")


def same(found, wanted):
    return np.allclose(np.array(found, float), np.array(wanted, float), rtol=1e-9, equal_nan=True)


@SCALES
def test_features_equal_those_of_single_months(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = jobs.monthly_stock_features(spark, folder).toPandas()
    assert not got.duplicated(["stock_id", "month_end"]).any()
    feeds = jobs.feeds_of(spark, folder)
    ends = {(day.year, day.month): day for day in jobs._month_ends(feeds, "2016-01", "2025-12")}
    bars = jobs.daily_bars(feeds, measures=("close", "adj_factor", "volume")).toPandas()
    bars = bars.merge(jobs.adjusted_daily_returns(spark, folder).toPandas(), "left", ["stock_id", "trade_date"]) \
        .merge(jobs.main_net_inflow(spark, folder).toPandas(), "left", ["stock_id", "trade_date"])
    bars["month"] = [(day.year, day.month) for day in bars["trade_date"]]
    bars = bars[bars["trade_date"] <= bars["month"].map(ends)].sort_values("trade_date")
    months = {key: rows for key, rows in bars.groupby(["stock_id", "month"])}
    assert len(got) == sum(month >= (2017, 1) for _, month in months)

    def price(stock, year, month):
        rows = months.get((stock, (year + (month - 1) // 12, (month - 1) % 12 + 1)))
        return np.nan if rows is None else (rows["close"] * rows["adj_factor"]).iloc[-1] or np.nan

    for row in got.itertuples():
        year, month = row.month_end.year, row.month_end.month
        rows, now = months[row.stock_id, (year, month)], price(row.stock_id, year, month)
        both = rows.dropna(subset=["main_net", "volume"])
        flow = both["main_net"].sum() / (both["volume"].sum() or np.nan)
        wanted = [now / price(row.stock_id, year, month - 1), now / price(row.stock_id, year - 1, month),
                  rows["ret"].std(), flow, price(row.stock_id, year, month + 1) / now]
        assert same([row.growth_1m, row.growth_12m, row.volatility, row.flow, row.next_growth], wanted), row

    ranks = jobs.monthly_valuation_snapshots(spark, folder).toPandas()
    both = got.merge(ranks, "left", ["stock_id", "month_end"], suffixes=("", "_wanted"))
    for name in ("pb_rank", "ps_rank", "pe_rank", "pcf_rank"):
        assert same(both[name], both[f"{name}_wanted"])

    for day in sorted(got["month_end"].unique())[::9]:
        known = growth_known_on(folder, day)
        of_day = got[got["month_end"] == day].set_index("stock_id")
        for name in ("revenue_yoy", "net_profit_yoy"):
            assert same(of_day[name], known[name].reindex(of_day.index)), (day, name)
    assert got["revenue_yoy"].notna().any() and got["net_profit_yoy"].notna().any()


def test_later_rows_change_only_the_next_growth(spark, mid_dir):
    feeds, last = jobs.feeds_of(spark, mid_dir), dt.date(2022, 6, 30)
    ends = jobs._month_ends(feeds, "2016-01", "2025-12")

    def built(feeds):
        rows = features.monthly_stock_features(
            jobs.daily_bars(feeds, measures=features.FEATURE_MEASURES), ends, dt.date(2021, 1, 1),
            feeds.balance_sheets(), feeds.income(), feeds.cash_flows(), feeds.express()).toPandas()
        return rows.sort_values(["month_end", "stock_id"]).reset_index(drop=True)

    daily = dict.fromkeys(("daily_prices", "daily_basics", "money_flow"), f"trade_date <= '{last:%Y%m%d}'")
    announced = dict.fromkeys(REPORTS, f"ann_date <= '{last:%Y%m%d}'")
    early = built(feeds.restricted({name: F.expr(rule) for name, rule in (daily | announced).items()}))
    full = built(feeds)
    full = full[full["month_end"] <= last]
    assert early["month_end"].max() == last and len(early) == len(full)
    pd.testing.assert_frame_equal(early.drop(columns="next_growth"), full.drop(columns="next_growth"))
    assert early.loc[early["month_end"] == last, "next_growth"].isna().all()
