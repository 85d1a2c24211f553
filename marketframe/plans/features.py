"""One row of features per stock and month, for screening stocks and for training models."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, period_end_date
from ..schemas import MULTIPLES
from .backtests import ADJUSTED_CLOSE, announced_results
from .valuation import monthly_snapshots

#: Bar columns that the features are made of.
FEATURE_MEASURES = (*MULTIPLES, "close", "adj_factor", "volume", "buy_lg", "sell_lg", "buy_elg", "sell_elg")


def _growth_of_latest(reports: pd.DataFrame) -> pd.DataFrame:
    """One stock's growth over a year in its latest known period, after each announcement day."""
    known: dict[str, dict] = {"A": {}, "F": {}}
    rows = []
    for day, announced in reports.sort_values(["day", "end"]).groupby("day"):
        for row in announced.itertuples():
            same = known[row.status].get((row.year, row.period))
            if same is None or same.end <= row.end:
                known[row.status][row.year, row.period] = row
        results = dict(known["A"])
        # Preliminary results count only after the last period with actual ones.
        last = results[max(results)].closes if results else None
        results |= {key: row for key, row in known["F"].items() if last is None or row.end > last}
        if not results:
            continue
        now = results[max(results)]
        growth = [np.nan, np.nan]
        before = results.get((now.year - 1, now.period))
        if before is not None:
            growth = [now.revenue / before.revenue - 1 if before.revenue else np.nan,
                      (now.net_profit - before.net_profit) / abs(before.net_profit) if before.net_profit else np.nan]
        rows.append((now.stock_id, day, *growth))
    return pd.DataFrame(rows, columns=["stock_id", "day", "revenue_yoy", "net_profit_yoy"])


def growth_by_announcement(balance: DataFrame, income: DataFrame, cash: DataFrame, express: DataFrame) -> DataFrame:
    """Growth of revenue and net profit over a year, as known after each day with an announcement.

    It is that of the latest period known by then, against the figures known by then of the
    same period a year earlier. A group holds one stock's reports.
    """
    reports = announced_results(balance, income, cash, express) \
        .select("stock_id", "day", F.explode(F.array("a", "f")).alias("r")).where("r is not null")
    return reports.select(
        "stock_id", "day", "r.status", "r.end", "r.year", "r.period", "r.revenue",
        F.col("r.net_profit").cast("double").alias("net_profit"),
        period_end_date("r.year", "r.period").alias("closes")).distinct().groupBy("stock_id").applyInPandas(
            _growth_of_latest, "stock_id string, day date, revenue_yoy double, net_profit_yoy double")


def _months_of_bars(bars: DataFrame, month_ends: Sequence[dt.date]) -> DataFrame:
    """Price, volatility and money flow of each stock's months, and its price in other months."""
    months = bars.sparkSession.createDataFrame([(day,) for day in month_ends], "month_end date") \
        .withColumn("month", F.trunc("month_end", "month"))
    by_day = Window.partitionBy("stock_id").orderBy("trade_date")
    main = F.expr("buy_lg + buy_elg - sell_lg - sell_elg")
    days = bars.select(
        "stock_id", "trade_date", "price", F.trunc("trade_date", "month").alias("month"),
        F.try_divide("price", F.lag("price").over(by_day)).alias("growth"),
        F.when(F.col("volume").isNotNull(), main).alias("main"), F.when(main.isNotNull(), F.col("volume")).alias("volume"))
    of_month = days.join(F.broadcast(months), "month").where("trade_date <= month_end") \
        .groupBy("stock_id", "month_end").agg(
            F.max_by("price", "trade_date").alias("price"), F.stddev_samp(F.col("growth") - 1).alias("volatility"),
            F.try_divide(F.sum("main"), F.sum("volume")).alias("flow"))
    by_month = Window.partitionBy("stock_id").orderBy(F.year("month_end") * 12 + F.month("month_end"))

    def price(later: int):
        return F.first("price").over(by_month.rangeBetween(later, later))

    return of_month.select(
        "stock_id", "month_end", "volatility", "flow",
        F.try_divide("price", price(-1)).alias("growth_1m"), F.try_divide("price", price(-12)).alias("growth_12m"),
        F.try_divide(price(1), "price").alias("next_growth"))


def monthly_stock_features(bars: DataFrame, month_ends: Sequence[dt.date], first: dt.date, balance: DataFrame,
                           income: DataFrame, cash: DataFrame, express: DataFrame) -> DataFrame:
    """Valuation, price, money flow and results of every stock at each month end from ``first`` on.

    ``month_ends`` holds one day per month; earlier ones only serve the growth of later months.
    A month without a bar up to its end has no row. Nothing dated or announced after a month
    end changes its row, but for ``next_growth``, the growth of the price over the next month.
    Missing values and zero divisors give null. The bars are written once, as the ranks and
    the months both come from them.
    """
    bars = bars.select("stock_id", "trade_date", *FEATURE_MEASURES, F.expr(ADJUSTED_CLOSE).alias("price")).checkpoint()
    months = _months_of_bars(bars, month_ends).where(F.col("month_end") >= F.lit(first))
    ranks = monthly_snapshots(bars, [day for day in month_ends if day >= first]) \
        .select("stock_id", "month_end", *[f"{m}_rank" for m in MULTIPLES])
    results = growth_by_announcement(balance, income, cash, express).select(
        "stock_id", "day", F.struct(nan_to_null("revenue_yoy").alias("revenue_yoy"),
                                    nan_to_null("net_profit_yoy").alias("net_profit_yoy")).alias("results"))
    # The latest announcement by a month end is found in one window over both.
    rows = months.select("stock_id", F.col("month_end").alias("day"), F.struct("*").alias("of"))
    so_far = Window.partitionBy("stock_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    dated = rows.unionByName(results, allowMissingColumns=True) \
        .withColumn("results", F.last("results", ignorenulls=True).over(so_far)).where("of is not null")
    return dated.select("of.*", "results.*").join(ranks, ["stock_id", "month_end"], "left").select(
        "stock_id", "month_end", "pb_rank", "ps_rank", "pe_rank", "pcf_rank", "growth_1m", "growth_12m",
        "volatility", "flow", "revenue_yoy", "net_profit_yoy", "next_growth")
