"""Hand-worked valuation cases: one made-up stock per history, oldest first."""

import datetime as dt

import pytest

from marketframe.plans.valuation import (
    monthly_snapshots, pe_percentile_history, valuation_snapshot, valuation_snapshot_approx,
)

# history, median, (PB rate, rank), (PS/PE/PCF rate, rank)
CASES = [
    ([1, 2, 3, 4], (2, 1), (2, 1)),
    ([2, 4, 6, None], (1.5, 1), (None, None)),
    ([-1, 2, 4, -3], (-1.5, 0), (-1.5, 0)),
    ([-1, 0], (None, None), (None, None)),
    ([5], (1, 0), (1, 0)),
    ([2, 1, 2, 2], (1, 1 / 3), (1, 1 / 3)),
    ([None, 1, 3, 2], (1, 1 / 3), (1, 1 / 3)),
    ([None, None], (None, None), (None, None)),
]


def _history(spark, cases):
    rows = []
    for i, (values, _, _) in enumerate(cases):
        for d, v in enumerate(values):
            v = None if v is None else float(v)
            rows.append((f"S{i}", dt.date(2020, 1, 1) + dt.timedelta(days=d), v, v, v, v))
    return spark.createDataFrame(
        rows, "stock_id string, trade_date date, pb double, ps double, pe double, pcf double")


def _stocks(spark, n):
    return spark.createDataFrame([(f"S{i}",) for i in range(n)] + [("EMPTY",)], "stock_id string")


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-12)


@pytest.mark.parametrize("scorer", [valuation_snapshot, valuation_snapshot_approx])
def test_hand_worked_cases(spark, scorer):
    out = {r.stock_id: r for r in scorer(_history(spark, CASES), _stocks(spark, len(CASES))).collect()}
    for i, (_, pb, other) in enumerate(CASES):
        r = out[f"S{i}"]
        assert _close(r.pb_rate, pb[0]) and _close(r.pb_rank, pb[1]), (i, r)
        for m in ("ps", "pe", "pcf"):
            assert _close(r[f"{m}_rate"], other[0]) and _close(r[f"{m}_rank"], other[1]), (i, m, r)
    assert all(out["EMPTY"][c] is None for c in out["EMPTY"].__fields__ if c != "stock_id")


def test_latest_non_null_for_every_multiple(spark):
    out = {r.stock_id: r for r in valuation_snapshot(
        _history(spark, CASES), _stocks(spark, len(CASES)),
        skip_nulls=("pb", "ps", "pe", "pcf"), rank_latest_non_null=True).collect()}
    # 2, 4, 6, NULL: latest non-null 6 over median 4, ranked 2 of 3 below it.
    assert _close(out["S1"].ps_rate, 1.5) and _close(out["S1"].ps_rank, 2 / 3)


def _brute_running_rank(values):
    out = []
    for i, v in enumerate(values):
        if v is None:
            out.append(None)
        else:
            out.append(0.0 if i == 0 else sum(1 for u in values[:i] if u is not None and u < v) / i)
    return out


def test_pe_percentile_history_matches_brute_force(spark):
    values = [3.0, None, 1.0, 3.0, 2.0, None, 5.0, 0.5, 3.0]
    rows = [("A", dt.date(2021, 1, 1) + dt.timedelta(days=d), v) for d, v in enumerate(values)]
    bars = spark.createDataFrame(rows, "stock_id string, trade_date date, pe double")
    got = [r.pe_rank for r in pe_percentile_history(bars).orderBy("trade_date").collect()]
    want = _brute_running_rank(values)
    assert all(_close(a, b) for a, b in zip(got, want)), (got, want)


def test_monthly_snapshots_equal_snapshot_of_prefix(spark):
    hist = _history(spark, CASES)
    month_end = dt.date(2020, 1, 2)
    got = {r.stock_id: r for r in monthly_snapshots(hist, [month_end]).collect()}
    prefix = hist.where(hist.trade_date <= month_end)
    want = {r.stock_id: r for r in valuation_snapshot(prefix, _stocks(spark, len(CASES))).collect()}
    for sid, r in got.items():
        for c in ("pb_rate", "pb_rank", "ps_rate", "ps_rank", "pe_rate", "pe_rank"):
            assert _close(r[c], want[sid][c]), (sid, c, r[c], want[sid][c])
    assert set(got) == {f"S{i}" for i, c in enumerate(CASES)}
