"""Incremental jobs against what a single load gives on the same tables."""

import datetime as dt

from pyspark.sql import functions as F

from marketframe import jobs
from marketframe.schemas import BAR_COLUMNS

COLS = list(BAR_COLUMNS[1:])


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_two_runs_leave_march_missing_where_run_one_went_past_it(spark, mid_dir):
    got = jobs.load_daily_bars_two_runs(spark, mid_dir).select(*COLS)
    full = jobs.load_daily_bars(spark, mid_dir).select(*COLS)
    hole = F.col("trade_date").between(dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    # A run-1 bar after March exists exactly for stocks with a non-March bar
    # between April and the first run's date.
    past = full.where((F.col("trade_date") > dt.date(2025, 3, 31))
                      & (F.col("trade_date") <= dt.date(2025, 6, 30))).select("stock_id").distinct()
    lost = full.where(hole).join(past, "stock_id", "left_semi")
    assert _same(got, full.exceptAll(lost))


def test_backfill_equals_one_load(spark, mid_dir):
    got = jobs.backfill_in_chunks(spark, mid_dir).select(*COLS)
    assert _same(got, jobs.load_daily_bars(spark, mid_dir).select(*COLS))


def test_forecast_second_run_only_adds(spark, mid_dir):
    two = jobs.load_forecasts_two_runs(spark, mid_dir).drop("id")
    one = jobs.load_forecasts(spark, mid_dir).drop("id")
    # Every row of a single run is in the two-run table; extra rows are earlier
    # notices of periods that got a later revision.
    assert one.exceptAll(two).count() == 0
    extra = two.exceptAll(one)
    assert extra.where(F.col("published_on") > dt.date(2024, 12, 31)).count() == 0


def test_financial_ids_survive_second_run(spark, mid_dir):
    rows = jobs.load_financials_two_runs(spark, mid_dir)
    assert rows.groupBy("stock_id", "year", "period").count().where("count > 1").count() == 0
    assert rows.select("id").distinct().count() == rows.count()
    final = jobs.load_financials(spark, mid_dir).drop("id")
    actual_two = rows.where(F.col("status") == "A").drop("id")
    actual_one = final.where(F.col("status") == "A")
    assert _same(actual_two, actual_one)
