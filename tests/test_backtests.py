"""Studies over history against slow forms of the same rule."""

import datetime as dt
import random

import duckdb
import pandas as pd
import pytest

from helpers import basic, land, listing, new_folder, price
from marketframe import jobs
from marketframe.plans import loads

REPORTS = ("balance_sheets", "income_statements", "cash_flows", "express_reports")
FIELDS = ["year", "period", "status", "published_on", "net_assets", "revenue", "net_profit",
          "operating_cash_flow"]


def _plain(value):
    if pd.isna(value):
        return None
    if isinstance(value, (pd.Timestamp, dt.date)):
        return str(value)[:10]
    return value if isinstance(value, str) else round(float(value), 4)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_results_known_by_a_day_equal_a_load_of_that_day(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = jobs.point_in_time_financials(spark, folder).toPandas()
    assert not got.duplicated(["stock_id", "trade_date"]).any()
    days = sorted(got["trade_date"].unique())
    for day in random.Random(1).sample(days, 25) + days[-1:]:
        con = duckdb.connect()
        con.execute(f"CREATE VIEW listings AS FROM '{folder}/listings.parquet'")
        for name in REPORTS:
            con.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet' "
                        f"WHERE ann_date <= '{day:%Y%m%d}'")
        stored = con.execute(loads.FINANCIALS_SQL).df().sort_values(["year", "period"])
        known = {r.stock_id: r for r in stored.itertuples()}
        for row in got[got["trade_date"] == day].itertuples():
            want = known.get(row.stock_id)
            for field in FIELDS:
                assert _plain(getattr(row, field)) == (want and _plain(getattr(want, field))), (row, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backtest_groups_equal_a_loop(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    bars = jobs.daily_bars(jobs.feeds_of(spark, folder), measures=("close", "adj_factor")).toPandas()
    bars = bars.sort_values("trade_date")
    history = {key: list(zip(own["trade_date"], own["close"] * own["adj_factor"]))
               for key, own in bars.groupby("stock_id")}
    ranks = jobs.monthly_valuation_snapshots(spark, folder).toPandas()
    ends = {(day.year, day.month): day for day in ranks["month_end"]}

    def last_price(stock, end):
        own = [p for day, p in history[stock] if day.replace(day=1) == end.replace(day=1) and day <= end]
        return own[-1] if own and not pd.isna(own[-1]) else None

    groups = {}
    for row in ranks.itertuples():
        end = row.month_end
        following = ends.get((end.year + end.month // 12, end.month % 12 + 1))
        before = last_price(row.stock_id, end)
        after = following and last_price(row.stock_id, following)
        if not before or after is None:
            continue
        for multiple in ("pb", "ps", "pe", "pcf"):
            rank = getattr(row, f"{multiple}_rank")
            if not pd.isna(rank):
                bucket = next((i for i, top in enumerate((0.2, 0.4, 0.6, 0.8), 1) if rank < top), 5)
                groups.setdefault((multiple, end, bucket), []).append(after / before)
    got = {(r.multiple, r.month_end, r.bucket): (r.stocks, r.avg_growth)
           for r in jobs.valuation_backtest(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, growth in groups.items():
        assert got[key] == (len(growth), pytest.approx(sum(growth) / len(growth)))


def test_forecasts_before_the_first_and_after_the_last_bar(spark):
    feeds = {
        "listings": [listing("600001.SH", "L", 1), listing("600002.SH", "L", 2)],
        "daily_prices": [price("600001.SH", "20200106", 1, 10.0), price("600001.SH", "20200107", 2, 12.0)],
        "daily_basics": [basic("600001.SH", "20200106", 1), basic("600001.SH", "20200107", 2)],
        "money_flow": [],
        "forecast_notices": [
            (code, day, end, None, None, None, None, seq) for seq, (code, day, end) in enumerate([
                ("600001.SH", "20200103", "20191231"), ("600001.SH", "20200107", "20200331"),
                ("600001.SH", "20200108", "20200630"), ("600002.SH", "20200107", "20191231")])],
    }
    rows = jobs.forecast_price_reaction(spark, land(spark, new_folder(), feeds).feed_dir).collect()
    first, second = dt.date(2020, 1, 6), dt.date(2020, 1, 7)
    assert sorted((r.stock_id, r.end_date, r.before_date, r.event_date, r.event_growth) for r in rows) == [
        ("600001-SH", dt.date(2019, 12, 31), None, first, None),
        ("600001-SH", dt.date(2020, 3, 31), first, second, pytest.approx(1.2)),
        ("600001-SH", dt.date(2020, 6, 30), second, None, None),
        ("600002-SH", dt.date(2019, 12, 31), None, None, None),
    ]
    assert all(r.after_date is None and r.after_growth is None and r.type is None for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_strategies_equal_a_simulation(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = jobs.valuation_strategies(spark, folder).toPandas()
    bars = jobs.daily_bars(jobs.feeds_of(spark, folder), measures=("close", "adj_factor")).toPandas()
    ranks = jobs.monthly_valuation_snapshots(spark, folder).toPandas()
    months = sorted(got["month_end"].unique())
    valid = bars[(bars["close"] > 0) & (bars["adj_factor"] > 0)].sort_values("trade_date")
    prices = {m: (valid[valid["trade_date"] <= m].groupby("stock_id").last().eval("close * adj_factor")) for m in months}
    present = {m: set(bars.loc[bars["trade_date"] == m, "stock_id"]) & set(prices[m].index) for m in months}
    by_month = dict(list(ranks.groupby("month_end")))
    assert len(got) == 24 * len(months)
    for (multiple, size, interval), rows in got.groupby(["multiple", "size", "interval"]):
        value, shares = 1.0, {}
        found = rows.set_index("month_end")
        for i, month in enumerate(months):
            if i and shares:
                grown = {s: share * prices[month][s] / prices[months[i - 1]][s] for s, share in shares.items()}
                value *= sum(grown.values())
                shares = {s: share / sum(grown.values()) for s, share in grown.items()}
            if i % interval == 0:
                some = by_month.get(month, ranks[:0]).dropna(subset=[f"{multiple}_rank"])
                some = some[some["stock_id"].isin(present[month])].sort_values([f"{multiple}_rank", "stock_id"])
                chosen = some["stock_id"].tolist()[:size]
                after = {s: 1 / len(chosen) for s in chosen}
                value *= 1 - 0.001 * sum(abs(after.get(s, 0) - shares.get(s, 0)) for s in {*after, *shares})
                shares = after
            assert found.loc[month, "holdings"] == len(shares)
            assert found.loc[month, "value"] == pytest.approx(value)
