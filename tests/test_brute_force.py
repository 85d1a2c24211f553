"""Jobs without a SQL statement, checked against plain pandas on the same tables."""

import math

import numpy as np
import pandas as pd
import pytest

from marketframe import jobs


def _pdf(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _latest(df, keys):
    return df.sort_values("_seq").drop_duplicates(keys, keep="last")


def test_feed_nan_counts(spark, mid_dir):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.nans)
           for r in jobs.feed_nan_counts(spark, mid_dir).collect()}
    for name in ("daily_prices", "money_flow", "index_catalog", "forecast_notices"):
        table = pq.read_table(f"{mid_dir}/{name}.parquet")
        for field in table.schema:
            if str(field.type) != "double":
                continue
            col = table.column(field.name)
            nans = int(pc.sum(pc.fill_null(pc.is_nan(col), False)).as_py() or 0)
            assert got[(name, field.name)] == (table.num_rows, col.null_count, nans), (name, field.name)


def test_approx_quantiles_within_tolerance(spark, mid_dir):
    b = _latest(_pdf(mid_dir, "daily_basics"), ["ts_code", "trade_date"])
    b = b[(b["pe"] > 0) & b["pe"].notna()]
    groups = {d: np.sort(g["pe"].to_numpy()) for d, g in b.groupby("trade_date")}
    rows = jobs.approx_market_pe_quantiles(spark, mid_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        v = groups[r.trade_date.strftime("%Y%m%d")]
        n = len(v)
        assert r.n == n
        for q, got in ((0.25, r.pe_q25), (0.5, r.pe_q50), (0.75, r.pe_q75)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_approx_distinct_within_five_percent(spark, mid_dir):
    p = _pdf(mid_dir, "daily_prices")
    exact = p.groupby(p["trade_date"].str[:6])["ts_code"].nunique().to_dict()
    got = {r.month: r.stocks for r in jobs.approx_active_stocks_per_month(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] + 0.5 for m in exact)


def test_approx_snapshot_close_to_exact(spark, mid_dir):
    exact = {r.stock_id: r for r in jobs.valuation_snapshot(spark, mid_dir).collect()}
    approx = {r.stock_id: r for r in jobs.valuation_snapshot_approx(spark, mid_dir).collect()}
    assert set(exact) == set(approx)
    for sid, e in exact.items():
        a = approx[sid]
        for m in ("pb", "ps", "pe", "pcf"):
            assert (e[f"{m}_rate"] is None) == (a[f"{m}_rate"] is None)
            if e[f"{m}_rank"] is not None:
                assert abs(e[f"{m}_rank"] - a[f"{m}_rank"]) <= 0.01


def test_percentile_history_brute_force(spark, mid_dir):
    got = jobs.valuation_percentile_history(spark, mid_dir).toPandas()
    for sid, g in got.groupby("stock_id"):
        g = g.sort_values("trade_date")
        pe = g["pe"].tolist()
        for i, (v, r) in enumerate(zip(pe, g["pe_rank"].tolist())):
            if v is None or (isinstance(v, float) and math.isnan(v)):
                assert r is None or (isinstance(r, float) and math.isnan(r))
                continue
            smaller = sum(1 for u in pe[:i] if u is not None and not math.isnan(u) and u < v)
            want = 0.0 if i == 0 else smaller / i
            assert abs(r - want) < 1e-12, (sid, i)


def test_money_flow_stream_totals_equal_batch(spark, mid_dir):
    m = _latest(_pdf(mid_dir, "money_flow"), ["ts_code", "trade_date"])
    buys = m[[c for c in m.columns if c.startswith("buy_")]]
    sells = m[[c for c in m.columns if c.startswith("sell_")]]
    want = pd.DataFrame({"trade_date": m["trade_date"], "b": buys.sum(axis=1, min_count=1),
                         "s": sells.sum(axis=1, min_count=1)}) \
        .groupby("trade_date").agg(stocks=("b", "size"), buy=("b", lambda x: x.sum(min_count=1)),
                                   sell=("s", lambda x: x.sum(min_count=1)))
    got = {r.trade_date: r for r in jobs.stream_money_flow_daily_totals(spark, mid_dir).collect()}
    assert set(got) == set(want.index)
    for d, w in want.iterrows():
        r = got[d]
        assert r.stocks == w["stocks"]
        for k in ("buy", "sell"):
            assert (r[k] is None and pd.isna(w[k])) or abs(r[k] - w[k]) <= 1e-6 * max(1.0, abs(w[k]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_accuracy_brute_force(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    fin = jobs.load_financials(spark, folder).toPandas()
    actual = {(r.stock_id, r.year, r.period): r.net_profit
              for r in fin.itertuples() if r.status == "A"}
    for r in jobs.forecast_accuracy(spark, folder).collect():
        n = actual.get((r.stock_id, r.year, r.period))
        n0 = actual.get((r.stock_id, r.year - 1, r.period))
        ok = n is not None and n0 is not None and not pd.isna(n) and not pd.isna(n0) and n0 != 0
        want = 100 * (n - n0) / abs(n0) if ok else None
        assert (r.actual_change is None) == (want is None)
        if want is not None:
            assert abs(r.actual_change - want) <= 1e-9 * max(1.0, abs(want))
