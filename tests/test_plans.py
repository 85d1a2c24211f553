"""Physical plans of the jobs: no Cartesian products, nested-loop joins,
row-at-a-time Python or unpartitioned windows over feed data, and filters
reaching the Parquet scan."""

import pytest

from marketframe import jobs

LAZY_JOBS = [
    "valuation_snapshot", "feed_key_duplicates", "price_revision_diffs", "late_price_rows",
    "price_gaps", "index_weight_totals", "forecast_revision_counts", "forecast_subjects",
    "statement_versions", "latest_income_versions", "statement_coverage", "express_revision_gap",
    "trading_calendar_mismatch", "unknown_feed_codes", "rows_after_delisting",
    "adjusted_daily_returns", "adjusted_prices", "daily_market_value", "turnover_rate",
    "main_net_inflow", "market_money_flow_daily", "monthly_bars", "top_turnover_per_day",
    "latest_bars", "bar_join_coverage", "valuation_snapshot_latest_non_null",
    "valuation_snapshot_approx", "valuation_percentile_history", "monthly_valuation_snapshots",
    "index_membership_changes", "index_valuation_pe", "index_valuation_rate",
    "listed_stock_counts", "approx_market_pe_quantiles", "approx_active_stocks_per_month",
    "rolling_volatility", "valuation_history_depth", "max_drawdown",
]
PANDAS_JOBS = {"valuation_percentile_history", "monthly_valuation_snapshots"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_shape(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)
    assert ("FlatMapGroupsInPandas" in plan) == (name in PANDAS_JOBS)
    for line in plan.splitlines():
        if "Window " in line or line.strip().startswith("Window"):
            assert "SinglePartition" not in line, (name, line)


def test_snapshot_day_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = jobs.index_valuation_pe(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(trade_date), EqualTo(trade_date," in plan


def test_bars_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.turnover_rate(spark, small_dir))
    scans = [ln for ln in plan.splitlines() if "daily_prices" in ln and "ReadSchema" in ln]
    assert scans and all("high" not in ln and "low" not in ln for ln in scans), scans


def _operator_jobs():
    import inspect

    from marketframe import operator_jobs
    return [(n, f) for n, f in inspect.getmembers(operator_jobs, inspect.isfunction)
            if f.__module__ == operator_jobs.__name__ and not n.startswith("_")]


@pytest.mark.parametrize("name,fn", _operator_jobs())
def test_operator_job_plan_shape(spark, small_dir, name, fn):
    plan = _plan(fn(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, (name, bad)


def test_numeric_feeds_are_deduplicated_by_hash(spark, small_dir):
    from marketframe.operators.dedup import keep_latest_seq
    from marketframe.sources.feeds import Feeds

    prices = Feeds(spark, small_dir).prices()
    plan = keep_latest_seq(prices, ["ts_code", "trade_date"])._jdf.queryExecution().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
