"""Analytics over daily bars: returns, adjusted prices, market value,
turnover, money flow, monthly roll-ups, daily leaders and load coverage.

All take the bars a daily load builds (``loads.build_daily_bars``) or stores.
Per-stock windows run over de-duplicated bars, one row per stock and day, so
a partition holds at most one stock's trading days; per-day rankings use a
top-k window that Spark limits map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.incremental import load_windows
from . import loads


def adjusted_daily_returns(bars: DataFrame) -> DataFrame:
    """Return of the back-adjusted close from each bar to the stock's previous bar."""
    w = Window.partitionBy("stock_id").orderBy("trade_date")
    adj = F.col("close") * F.col("adj_factor")
    b = bars.select("stock_id", "trade_date", adj.alias("adj"),
                    F.lag("trade_date").over(w).alias("prev_trade_date"),
                    F.lag(adj).over(w).alias("prev_adj"))
    return b.where(F.col("prev_trade_date").isNotNull()).select(
        "stock_id", "trade_date", "prev_trade_date",
        (F.try_divide(F.col("adj"), F.col("prev_adj")) - 1).alias("ret"))


ADJUSTED_DAILY_RETURNS_SQL_TEMPLATE = """
SELECT stock_id, trade_date, prev_trade_date,
       CASE WHEN prev_adj = 0 THEN NULL ELSE adj / prev_adj - 1 END AS ret
FROM (SELECT stock_id, trade_date, close * adj_factor AS adj,
             lag(trade_date) OVER (PARTITION BY stock_id ORDER BY trade_date) AS prev_trade_date,
             lag(close * adj_factor) OVER (PARTITION BY stock_id ORDER BY trade_date) AS prev_adj
      FROM ({bars})) WHERE prev_trade_date IS NOT NULL
"""


def adjusted_prices(bars: DataFrame) -> DataFrame:
    """Backward (hfq) and forward (qfq) adjusted closes; qfq divides by the
    factor of the stock's latest bar with a factor."""
    dated = F.when(F.col("adj_factor").isNotNull(), F.col("trade_date"))
    last = F.max_by("adj_factor", dated).over(Window.partitionBy("stock_id"))
    j = bars.select("stock_id", "trade_date", "close", "adj_factor", last.alias("f_last"))
    hfq = F.col("close") * F.col("adj_factor")
    return j.select("stock_id", "trade_date", "close", "adj_factor", hfq.alias("hfq_close"),
                    F.try_divide(hfq, F.col("f_last")).alias("qfq_close"))


def daily_market_value(bars: DataFrame) -> DataFrame:
    return bars.select("stock_id", "trade_date",
                       (F.col("close") * F.col("total_shares")).alias("total_mv"),
                       (F.col("close") * F.col("float_shares")).alias("float_mv"))


def turnover_rate(bars: DataFrame) -> DataFrame:
    return bars.select("stock_id", "trade_date",
                       (F.try_divide(F.col("volume"), F.col("float_shares")) * 100).alias("turnover"))


def main_net_inflow(bars: DataFrame) -> DataFrame:
    """Net buying by large plus extra-large orders, and by small orders."""
    main = F.col("buy_lg") + F.col("buy_elg") - F.col("sell_lg") - F.col("sell_elg")
    return bars.where(F.col("has_flow")).select(
        "stock_id", "trade_date", main.alias("main_net"),
        (F.col("buy_sm") - F.col("sell_sm")).alias("retail_net"))


FLOW_SIZES = ("sm", "md", "lg", "elg")


def market_money_flow_daily(bars: DataFrame) -> DataFrame:
    """Whole-market net buying by order size, over bars with all eight flows."""
    complete = F.lit(True)
    for s in FLOW_SIZES:
        complete = complete & F.col(f"buy_{s}").isNotNull() & F.col(f"sell_{s}").isNotNull()
    g = bars.where(complete).groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("stocks"),
        *[F.sum(F.col(f"buy_{s}") - F.col(f"sell_{s}")).alias(f"net_{s}") for s in FLOW_SIZES])
    return g.select("*", (F.col("net_lg") + F.col("net_elg")).alias("net_main"))


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One bar per stock and calendar month."""
    month = F.trunc("trade_date", "month")
    return bars.groupBy("stock_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.sum("volume").alias("volume"), F.sum("amount").alias("amount"))


MONTHLY_BARS_SQL_TEMPLATE = """
SELECT stock_id, date_trunc('month', trade_date)::DATE AS month, count(*) AS days,
       arg_min_null(open, trade_date) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, trade_date) AS close, sum(volume) AS volume, sum(amount) AS amount
FROM ({bars}) GROUP BY ALL
"""


def top_turnover_per_day(bars: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stocks with the largest traded amount on each day."""
    w = Window.partitionBy("trade_date").orderBy(F.col("amount").desc(), F.col("stock_id").asc())
    ranked = bars.where(F.col("amount").isNotNull()) \
        .select("trade_date", "stock_id", "amount", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("trade_date", "rank", "stock_id", "amount")


def latest_bars(bars: DataFrame, columns: list[str]) -> DataFrame:
    """Each stock's bar with the greatest trade_date, values exactly as stored."""
    payload = [c for c in columns if c != "stock_id"]
    g = bars.groupBy("stock_id").agg(F.max_by(F.struct(*payload), F.col("trade_date")).alias("b"))
    return g.select("stock_id", *[F.col(f"b.{c}").alias(c) for c in payload])


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def bar_join_coverage(feeds, stocks: DataFrame, as_of) -> DataFrame:
    """Per stock: window days with prices, how many become bars, how many lack
    basics and how many bars lack money flow."""
    windows = load_windows(stocks, None, "trade_date", as_of)
    key = ["stock_id", "day"]
    p = loads.counted_in_window(feeds.prices(), windows, []).select(*key)
    b = loads.counted_in_window(feeds.basics(), windows, []).select(*key, F.lit(True).alias("b"))
    m = loads.counted_in_window(feeds.money_flow(), windows, []).select(*key, F.lit(True).alias("m"))
    j = p.join(b, key, "left").join(m, key, "left")
    g = j.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("price_days"),
        F.count_if(F.col("b").isNotNull()).alias("bars"),
        F.count_if(F.col("b").isNotNull() & F.col("m").isNull()).alias("no_flow"))
    out = windows.select("stock_id").join(g, "stock_id", "left")
    return out.select("stock_id", _zero_if_null("price_days").alias("price_days"), _zero_if_null("bars").alias("bars"),
                      (_zero_if_null("price_days") - _zero_if_null("bars")).alias("no_basics"), _zero_if_null("no_flow").alias("no_flow"))


# DuckDB statements over the bars statement of the daily load, as checks.
ADJUSTED_DAILY_RETURNS_SQL = ADJUSTED_DAILY_RETURNS_SQL_TEMPLATE.format(bars=loads.DAILY_BARS_SQL)
MONTHLY_BARS_SQL = MONTHLY_BARS_SQL_TEMPLATE.format(bars=loads.DAILY_BARS_SQL)
DAILY_MARKET_VALUE_SQL = f"""
SELECT stock_id, trade_date, close * total_shares AS total_mv, close * float_shares AS float_mv
FROM ({loads.DAILY_BARS_SQL})
"""
TURNOVER_RATE_SQL = f"""
SELECT stock_id, trade_date,
       CASE WHEN float_shares = 0 THEN NULL ELSE volume / float_shares * 100 END AS turnover
FROM ({loads.DAILY_BARS_SQL})
"""
MAIN_NET_INFLOW_SQL = f"""
SELECT stock_id, trade_date, buy_lg + buy_elg - sell_lg - sell_elg AS main_net,
       buy_sm - sell_sm AS retail_net
FROM ({loads.DAILY_BARS_SQL}) WHERE has_flow
"""
MARKET_MONEY_FLOW_DAILY_SQL = f"""
SELECT trade_date, count(*) AS stocks, sum(buy_sm - sell_sm) AS net_sm, sum(buy_md - sell_md) AS net_md,
       sum(buy_lg - sell_lg) AS net_lg, sum(buy_elg - sell_elg) AS net_elg,
       sum(buy_lg - sell_lg) + sum(buy_elg - sell_elg) AS net_main
FROM ({loads.DAILY_BARS_SQL})
WHERE buy_sm IS NOT NULL AND sell_sm IS NOT NULL AND buy_md IS NOT NULL AND sell_md IS NOT NULL
  AND buy_lg IS NOT NULL AND sell_lg IS NOT NULL AND buy_elg IS NOT NULL AND sell_elg IS NOT NULL
GROUP BY trade_date
"""
TOP_TURNOVER_PER_DAY_SQL = f"""
SELECT trade_date, rank, stock_id, amount FROM (
  SELECT trade_date, stock_id, amount,
         CAST(row_number() OVER (PARTITION BY trade_date ORDER BY amount DESC, stock_id ASC) AS INTEGER) AS rank
  FROM ({loads.DAILY_BARS_SQL}) WHERE amount IS NOT NULL) WHERE rank <= 10
"""
LATEST_BARS_SQL = f"""
SELECT * EXCLUDE (pe, pb, ps, pcf, has_flow) FROM ({loads.DAILY_BARS_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM ({loads.DAILY_BARS_SQL}) x
                  WHERE x.stock_id = b.stock_id AND x.trade_date > b.trade_date)
"""
ADJUSTED_PRICES_SQL = f"""
WITH b AS ({loads.DAILY_BARS_SQL}),
     f AS (SELECT stock_id, arg_max(adj_factor, trade_date) FILTER (WHERE adj_factor IS NOT NULL) AS f_last
           FROM b GROUP BY stock_id)
SELECT b.stock_id, b.trade_date, close, adj_factor, close * adj_factor AS hfq_close,
       CASE WHEN f_last = 0 THEN NULL ELSE close * adj_factor / f_last END AS qfq_close
FROM b LEFT JOIN f ON f.stock_id = b.stock_id
"""

BAR_JOIN_COVERAGE_SQL = f"""
WITH s AS ({loads.STOCKS_SQL}),
w AS (SELECT stock_id, listed_on AS from_date,
             coalesce(delisted_on - INTERVAL 1 DAY, DATE '2025-12-31')::DATE AS to_date
      FROM s WHERE listed_on IS NOT NULL),
k AS (SELECT 'p' AS f, replace(ts_code, '.', '-') AS stock_id, strptime(trade_date, '%Y%m%d')::DATE AS day
      FROM daily_prices
      UNION SELECT 'b', replace(ts_code, '.', '-'), strptime(trade_date, '%Y%m%d')::DATE FROM daily_basics
      UNION SELECT 'm', replace(ts_code, '.', '-'), strptime(trade_date, '%Y%m%d')::DATE FROM money_flow),
d AS (SELECT w.stock_id, k.day, bool_or(f = 'p') AS p, bool_or(f = 'b') AS b, bool_or(f = 'm') AS m
      FROM w JOIN k ON k.stock_id = w.stock_id AND k.day BETWEEN w.from_date AND w.to_date GROUP BY ALL)
SELECT w.stock_id,
       count(d.day) FILTER (WHERE d.p) AS price_days,
       count(d.day) FILTER (WHERE d.p AND d.b) AS bars,
       count(d.day) FILTER (WHERE d.p AND NOT d.b) AS no_basics,
       count(d.day) FILTER (WHERE d.p AND d.b AND NOT d.m) AS no_flow
FROM w LEFT JOIN d ON d.stock_id = w.stock_id GROUP BY w.stock_id
"""


def rolling_volatility(bars: DataFrame, window: int = 20) -> DataFrame:
    """Sample standard deviation of a stock's last ``window`` daily returns of
    the back-adjusted close (the current one included), per bar.

    NULL until ``window`` non-null returns are in the frame. The frame is a
    bounded ``rowsBetween`` over one stock's bars, ordered by date.
    """
    returns = adjusted_daily_returns(bars)
    w = Window.partitionBy("stock_id").orderBy("trade_date").rowsBetween(-(window - 1), 0)
    r = returns.select("stock_id", "trade_date", "ret",
                       F.count("ret").over(w).alias("n"), F.stddev_samp("ret").over(w).alias("sd"))
    return r.select("stock_id", "trade_date", "ret",
                    F.when(F.col("n") == window, F.col("sd")).alias(f"volatility_{window}"))


ROLLING_VOLATILITY_SQL = f"""
SELECT stock_id, trade_date, ret,
       CASE WHEN count(ret) OVER w = 20 THEN stddev_samp(ret) OVER w END AS volatility_20
FROM ({ADJUSTED_DAILY_RETURNS_SQL})
WINDOW w AS (PARTITION BY stock_id ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Per stock, the deepest fall of the back-adjusted close below its running
    peak: the peak (earliest day it was reached), the trough (earliest day of
    the deepest fall) and the fall as a fraction. Bars without an adjusted close
    are left out; a stock that never falls has a drawdown of 0 at its first bar.
    """
    adj = (F.col("close") * F.col("adj_factor")).alias("adj")
    b = bars.select("stock_id", "trade_date", adj).where(F.col("adj").isNotNull())
    upto = Window.partitionBy("stock_id").orderBy("trade_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Greatest adjusted close so far; among equal peaks the earliest day wins.
    peak = F.max(F.struct(F.col("adj"), (-F.unix_date("trade_date")).alias("neg_day"))).over(upto)
    r = b.select("stock_id", "trade_date", "adj", peak.alias("peak"))
    r = r.select("stock_id", "trade_date", "adj", F.col("peak.adj").alias("peak_close"),
                 F.date_from_unix_date(-F.col("peak.neg_day")).alias("peak_date"),
                 F.try_divide(F.col("adj"), F.col("peak.adj")).alias("ratio"))
    fall = F.struct((F.col("ratio") - 1).alias("drawdown"), "trade_date", "adj", "peak_date",
                    "peak_close")
    deepest = r.groupBy("stock_id").agg(F.min(F.when(F.col("ratio").isNotNull(), fall)).alias("d"))
    return deepest.select("stock_id", "d.peak_date", "d.peak_close",
                          F.col("d.trade_date").alias("trough_date"),
                          F.col("d.adj").alias("trough_close"),
                          F.col("d.drawdown").alias("max_drawdown"))


MAX_DRAWDOWN_SQL = f"""
WITH b AS (SELECT stock_id, trade_date, close * adj_factor AS adj FROM ({loads.DAILY_BARS_SQL})
           WHERE close * adj_factor IS NOT NULL),
r AS (SELECT *, max(adj) OVER (PARTITION BY stock_id ORDER BY trade_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_close FROM b),
d AS (SELECT *, CASE WHEN peak_close = 0 THEN NULL ELSE adj / peak_close END - 1 AS drawdown FROM r),
t AS (SELECT * FROM d WHERE NOT EXISTS (SELECT 1 FROM d x WHERE x.stock_id = d.stock_id AND
        (x.drawdown < d.drawdown OR (x.drawdown = d.drawdown AND x.trade_date < d.trade_date))))
SELECT t.stock_id,
       (SELECT min(x.trade_date) FROM b x WHERE x.stock_id = t.stock_id AND x.trade_date <= t.trade_date
          AND x.adj = t.peak_close) AS peak_date,
       t.peak_close, t.trade_date AS trough_date, t.adj AS trough_close, t.drawdown AS max_drawdown
FROM t
"""
