import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketframe.functions.columns import (
    earliest_date, format_fixed4, forecast_subject, nan_to_null, parse_date, period_end_date,
    report_period, to_feed_code, to_stock_id,
)


def test_codes_round_trip(spark):
    r = spark.createDataFrame([("600000.SH",)], "c string").select(
        to_stock_id("c").alias("id"), to_feed_code(to_stock_id("c")).alias("back")).first()
    assert r.id == "600000-SH" and r.back == "600000.SH"


def test_report_period_by_month(spark):
    days = [(dt.date(2020, m, 1),) for m in range(1, 13)]
    got = [r[0] for r in spark.createDataFrame(days, "d date").select(report_period("d")).collect()]
    assert got == [1, 1, 1, 2, 2, 2, 2, 3, 3, 3, 3, 4]


def test_period_end_date(spark):
    rows = spark.createDataFrame([(2020, 2), (2020, 4), (2020, 0)], "y int, p int") \
        .select(period_end_date("y", "p")).collect()
    assert [r[0] for r in rows] == [dt.date(2020, 6, 30), dt.date(2020, 12, 31), dt.date(2020, 12, 31)]


def test_earliest_date_skips_nulls(spark):
    df = spark.createDataFrame(
        [(dt.date(2020, 4, 30), None, dt.date(2020, 4, 20), dt.date(2020, 3, 31)),
         (None, None, None, dt.date(2020, 3, 31))], "a date, b date, c date, e date")
    got = [r[0] for r in df.select(earliest_date(F.col("a"), F.col("b"), F.col("c"),
                                                 default=F.col("e"))).collect()]
    assert got == [dt.date(2020, 4, 20), dt.date(2020, 3, 31)]


def test_parse_date_raises_on_bad_text(spark):
    ok = spark.createDataFrame([("20200229",), (None,)], "t string").select(parse_date("t")).collect()
    assert [r[0] for r in ok] == [dt.date(2020, 2, 29), None]
    # Made-up malformed date texts.
    for bad in ("20200230", "2020-01-01", "202001"):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "t string").select(parse_date("t")).collect()


def test_nan_becomes_null(spark):
    got = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double") \
        .select(nan_to_null("x")).collect()
    assert [r[0] for r in got] == [None, 1.5, None]


def test_forecast_subject_cases(spark):
    df = spark.createDataFrame([("up", 10.0, 20.5), (None, None, -5.0), ("x", 0.03125, 0.0)],
                               "t string, lo double, hi double")
    got = [r[0] for r in df.select(forecast_subject("t", "lo", "hi")).collect()]
    assert got == ["up (10.0000% - 20.5000%)", "None (nan% - -5.0000%)", "x (0.0312% - 0.0000%)"]


def _c_format(x: float) -> str:
    return "nan" if x is None or math.isnan(x) else "%.4f" % x


def test_fixed4_matches_c_formatting(spark):
    rnd = random.Random(7)
    values = [0.03125, 0.00015, 0.00005, 1.00005, 2.00015, -0.00095, 123456.78125, 1e-7, -2.5e-5]
    values += [rnd.uniform(-1000, 1000) for _ in range(300)]
    values += [round(rnd.uniform(-10, 10), 5) for _ in range(300)]
    values += [float(Decimal(rnd.randint(-20000, 20000)) / Decimal(20000)) for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", format_fixed4("x").alias("s")).collect():
        assert r.s == _c_format(r.x), (r.x, r.s)
