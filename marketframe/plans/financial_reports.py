"""Analytics over the stored quarterly financials and earnings forecasts.

Stored measures are year to date, keyed by (stock_id, year, period). Every
comparison with another period is an equi-join on that key shifted by a
year, so nothing is collected per stock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import parse_date, report_period
from . import loads

KEY = ["stock_id", "year", "period"]


def last_actual_periods(financials: DataFrame) -> DataFrame:
    return loads.last_actual_ends(financials).select(
        "stock_id", "year", "period", F.col("last_actual_end").alias("period_end"))


def _shifted(rows: DataFrame, cols: list[str], suffix: str, period: int | None = None) -> DataFrame:
    """Rows re-keyed one year later (optionally only one period), columns renamed."""
    if period is not None:
        rows = rows.where(F.col("period") == period)
    out = rows.select("stock_id", (F.col("year") + 1).alias("year"),
                      *([F.col("period")] if period is None else []),
                      *[F.col(c).alias(f"{c}{suffix}") for c in cols])
    return out


def financials_ttm(financials: DataFrame) -> DataFrame:
    """Trailing twelve months from year-to-date actuals:
    YTD + last year's full year - last year's same YTD."""
    a = financials.where(F.col("status") == "A").select(*KEY, "revenue", "net_profit")
    full = _shifted(a, ["revenue", "net_profit"], "_fy", period=4)
    same = _shifted(a, ["revenue", "net_profit"], "_ly")
    j = a.join(full, ["stock_id", "year"], "left").join(same, KEY, "left")
    cols = []
    for c in ("revenue", "net_profit"):
        ttm = F.when(F.col("period") == 4, F.col(c)) \
            .otherwise(F.col(c) + F.col(f"{c}_fy") - F.col(f"{c}_ly"))
        cols.append(ttm.alias(f"{c}_ttm"))
    return j.select(*KEY, *cols)


FINANCIALS_TTM_SQL_TEMPLATE = """
WITH a AS (SELECT * FROM ({financials}) WHERE status = 'A')
SELECT a.stock_id, a.year, a.period,
  CASE WHEN a.period = 4 THEN a.revenue ELSE a.revenue +
    (SELECT f.revenue FROM a f WHERE f.stock_id = a.stock_id AND f.year = a.year - 1 AND f.period = 4) -
    (SELECT f.revenue FROM a f WHERE f.stock_id = a.stock_id AND f.year = a.year - 1 AND f.period = a.period)
  END AS revenue_ttm,
  CASE WHEN a.period = 4 THEN a.net_profit ELSE a.net_profit +
    (SELECT f.net_profit FROM a f WHERE f.stock_id = a.stock_id AND f.year = a.year - 1 AND f.period = 4) -
    (SELECT f.net_profit FROM a f WHERE f.stock_id = a.stock_id AND f.year = a.year - 1 AND f.period = a.period)
  END AS net_profit_ttm
FROM a
"""


def financials_yoy_growth(financials: DataFrame) -> DataFrame:
    """Growth against the same period a year earlier, whatever either status."""
    rows = financials.select(*KEY, "revenue", "net_profit")
    prior = _shifted(rows, ["revenue", "net_profit"], "_prior")
    j = rows.join(prior, KEY, "left")
    return j.select(
        *KEY,
        (F.try_divide(F.col("revenue"), F.col("revenue_prior")) - 1).alias("revenue_yoy"),
        F.try_divide(F.col("net_profit") - F.col("net_profit_prior"),
                     F.abs(F.col("net_profit_prior"))).alias("net_profit_yoy"))


def forecast_accuracy(kept_notices: DataFrame, financials: DataFrame) -> DataFrame:
    """Kept forecasts against the actual year-over-year profit change, in percent."""
    end = parse_date("end_date", "end_date")
    f = kept_notices.select("stock_id", F.year(end).alias("year"), report_period(end).alias("period"),
                            F.col("ann").alias("published_on"), "p_change_min", "p_change_max")
    a = financials.where(F.col("status") == "A").select(*KEY, F.col("net_profit").alias("n"))
    prior = _shifted(a, ["n"], "_prior")
    j = f.join(a, KEY, "left").join(prior, KEY, "left")
    change = F.try_divide((F.col("n") - F.col("n_prior")) * 100, F.abs(F.col("n_prior")))
    lo, hi = F.col("p_change_min"), F.col("p_change_max")
    inside = (lo.isNull() | (F.col("actual_change") >= lo)) & \
        (hi.isNull() | (F.col("actual_change") <= hi))
    j = j.select("stock_id", "year", "period", "published_on", "p_change_min", "p_change_max",
                 change.alias("actual_change"))
    return j.select("*", F.when(F.col("actual_change").isNull() | (lo.isNull() & hi.isNull()),
                                F.lit(None).cast("boolean")).otherwise(inside).alias("within"))


FINANCIALS_TTM_SQL = FINANCIALS_TTM_SQL_TEMPLATE.format(financials=loads.FINANCIALS_SQL)

FINANCIALS_YOY_GROWTH_SQL = f"""
WITH f AS ({loads.FINANCIALS_SQL})
SELECT f.stock_id, f.year, f.period,
       CASE WHEN p.revenue = 0 THEN NULL ELSE f.revenue / p.revenue - 1 END AS revenue_yoy,
       CASE WHEN p.net_profit = 0 THEN NULL ELSE (f.net_profit - p.net_profit) / abs(p.net_profit) END
         AS net_profit_yoy
FROM f LEFT JOIN f p ON p.stock_id = f.stock_id AND p.year = f.year - 1 AND p.period = f.period
"""

LAST_ACTUAL_PERIODS_SQL = f"""
WITH a AS (SELECT * FROM ({loads.FINANCIALS_SQL}) WHERE status = 'A'),
t AS (SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.stock_id = a.stock_id
        AND (b.year > a.year OR (b.year = a.year AND b.period > a.period))))
SELECT stock_id, year, period,
       CASE WHEN period IN (1, 2, 3) THEN last_day(make_date(year, period * 3, 1))
            ELSE make_date(year, 12, 31) END AS period_end
FROM t
"""
