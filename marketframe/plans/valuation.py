"""How expensive each stock is against its own history.

For each multiple (PB, PS, PE, PCF) a stock gets a *rate*, its latest value
over the discrete median of its positive history, and a *rank*, the percent
rank of the latest day's value among all its days (NULLs ranking above every
number, ties sharing the lower rank).

The exact snapshot is one shuffle by stock: a whole-partition window gives
every row its stock's latest values, and the aggregate that follows reuses
the same partitioning. A stock's history is bounded by its trading days, so
the exact median (which buffers one stock's values) stays small per group;
``valuation_snapshot_approx`` swaps it for a fixed-size quantile sketch.
"""

from __future__ import annotations

import bisect
import datetime as dt
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.tables import broadcast_if_small
from ..schemas import MULTIPLES
from .loads import DAILY_BARS_SQL, STOCKS_SQL

# By default only PB takes its latest non-NULL value; PS, PE and PCF take the
# latest day's value even when it is NULL.
DEFAULT_SKIP_NULLS = ("pb",)


def _positive(m: str) -> Column:
    return F.when(F.col(m) > 0, F.col(m))


def exact_positive_median(m: str) -> Column:
    """Discrete median of the positive values: the smallest value with at least
    half of them at or below it (1, 2, 3, 4 gives 2)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY IF({m} > 0, {m}, NULL))")


def _latest(m: str, skip_nulls: bool) -> Column:
    v = F.col(m)
    return F.max_by(v, F.when(v.isNotNull(), F.col("trade_date"))) if skip_nulls \
        else F.max_by(v, F.col("trade_date"))


def _count_smaller(m: str, ref: Column) -> Column:
    """Days whose value ranks below ``ref``: smaller numbers, and every number
    when ``ref`` is NULL (NULL sorts last)."""
    v = F.col(m)
    return F.count_if(v.isNotNull() & (ref.isNull() | (v < ref)))


def _rank(smaller: Column, days: Column) -> Column:
    return F.when(days == 1, F.lit(0.0)).otherwise(smaller / (days - 1))


def valuation_snapshot(
    history: DataFrame,
    stocks: DataFrame,
    skip_nulls: Iterable[str] = DEFAULT_SKIP_NULLS,
    rank_latest_non_null: bool = False,
) -> DataFrame:
    """Eight columns per stock of ``stocks``: ``{m}_rate`` and ``{m}_rank``.

    ``history`` holds stock_id, trade_date and the four multiples, one row per
    bar. ``skip_nulls`` names the multiples whose latest value is the latest
    non-NULL one. With ``rank_latest_non_null`` the rank is taken at that same
    non-NULL day instead of the latest day. Stocks without history get NULLs.
    """
    skip = set(skip_nulls)
    w = Window.partitionBy("stock_id")
    refs = []
    for m in MULTIPLES:
        v = F.col(m)
        if rank_latest_non_null:
            ref = F.max_by(v, F.when(v.isNotNull(), F.col("trade_date"))).over(w)
        else:
            ref = F.max_by(v, F.col("trade_date")).over(w)
        refs.append(ref.alias(f"{m}__ref"))
    h = history.select("stock_id", "trade_date", *MULTIPLES).select("*", *refs)
    aggs = [F.count(F.lit(1)).alias("days")]
    for m in MULTIPLES:
        aggs += [
            exact_positive_median(m).alias(f"{m}__median"),
            _latest(m, m in skip).alias(f"{m}__latest"),
            _count_smaller(m, F.col(f"{m}__ref")).alias(f"{m}__smaller"),
        ]
    per_stock = h.groupBy("stock_id").agg(*aggs)
    return _rates_and_ranks(stocks, per_stock)


def _rates_and_ranks(stocks: DataFrame, per_stock: DataFrame) -> DataFrame:
    cols = []
    for m in MULTIPLES:
        rate = F.try_divide(F.col(f"{m}__latest"), F.col(f"{m}__median"))
        rank = _rank(F.col(f"{m}__smaller"), F.col("days"))
        cols += [rate.alias(f"{m}_rate"), F.when(rate.isNotNull(), rank).alias(f"{m}_rank")]
    scored = per_stock.select("stock_id", *cols)
    return stocks.select("stock_id").join(scored, "stock_id", "left")


def valuation_snapshot_approx(history: DataFrame, stocks: DataFrame,
                              skip_nulls: Iterable[str] = DEFAULT_SKIP_NULLS,
                              accuracy: int = 1000) -> DataFrame:
    """The snapshot with a quantile sketch for the median, for very long histories.

    Two aggregations with map-side partial results and no per-stock buffer of
    values: the first finds each stock's latest values and a sketch median
    (rank error at most 1/``accuracy`` of the values); the second counts the
    days below the latest value, joining the history to the first result
    broadcast (one row per stock, checked), so the history is never shuffled
    by stock. The history is written once, for both to read. The rank is exact.
    """
    skip = set(skip_nulls)
    h = history.select("stock_id", "trade_date", *MULTIPLES).checkpoint()
    first = [F.count(F.lit(1)).alias("days")]
    for m in MULTIPLES:
        first += [
            F.percentile_approx(_positive(m), 0.5, accuracy).alias(f"{m}__median"),
            _latest(m, m in skip).alias(f"{m}__latest"),
            F.max_by(F.col(m), F.col("trade_date")).alias(f"{m}__ref"),
        ]
    per_stock = broadcast_if_small(h.groupBy("stock_id").agg(*first))
    refs = per_stock.select("stock_id", *[f"{m}__ref" for m in MULTIPLES])
    smaller = h.join(refs, "stock_id").groupBy("stock_id").agg(
        *[_count_smaller(m, F.col(f"{m}__ref")).alias(f"{m}__smaller") for m in MULTIPLES])
    return _rates_and_ranks(stocks, per_stock.join(smaller, "stock_id"))


# ----------------------------------------------------------- running histories
_HISTORY_SCHEMA = T.StructType([
    T.StructField("stock_id", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("pe", T.DoubleType()),
    T.StructField("pe_rank", T.DoubleType()),
])


def _running_rank(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("trade_date", kind="stable")
    seen: list[float] = []
    ranks = []
    for i, v in enumerate(pdf["pe"].tolist()):
        if v is None or pd.isna(v):
            ranks.append(None)
        else:
            ranks.append(0.0 if i == 0 else bisect.bisect_left(seen, v) / i)
            bisect.insort(seen, v)
    out = pdf[["stock_id", "trade_date", "pe"]].copy()
    out["pe_rank"] = pd.array(ranks, dtype="Float64")
    return out


def pe_percentile_history(bars: DataFrame) -> DataFrame:
    """For every bar, the percent rank of that day's PE among the stock's days
    up to it (days with NULL PE count in the denominator).

    Counting earlier days with a smaller value is a running rank, which window
    functions cannot express; each stock's history (bounded by its trading
    days) is ranked in one Arrow batch with a sorted list, O(n log n).
    """
    return bars.select("stock_id", "trade_date", "pe") \
        .groupBy("stock_id").applyInPandas(_running_rank, _HISTORY_SCHEMA)


_SNAPSHOT_FIELDS = [
    T.StructField("stock_id", T.StringType()),
    T.StructField("month_end", T.DateType()),
] + [T.StructField(f"{m}_{k}", T.DoubleType()) for m in MULTIPLES for k in ("rate", "rank")]
_SNAPSHOT_SCHEMA = T.StructType(_SNAPSHOT_FIELDS)


def _snapshots_at(month_ends: Sequence[dt.date], skip: frozenset):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date", kind="stable").reset_index(drop=True)
        stock = pdf["stock_id"].iloc[0]
        dates = pdf["trade_date"].tolist()
        values = {m: [None if pd.isna(x) else float(x) for x in pdf[m].tolist()] for m in MULTIPLES}
        sorted_all = {m: [] for m in MULTIPLES}
        sorted_pos = {m: [] for m in MULTIPLES}
        last_non_null = {m: None for m in MULTIPLES}
        rows = []
        i = 0
        n = len(dates)
        for me in month_ends:
            while i < n and dates[i] <= me:
                for m in MULTIPLES:
                    v = values[m][i]
                    if v is not None:
                        bisect.insort(sorted_all[m], v)
                        if v > 0:
                            bisect.insort(sorted_pos[m], v)
                        last_non_null[m] = v
                i += 1
            if i == 0:
                continue
            row = {"stock_id": stock, "month_end": me}
            for m in MULTIPLES:
                pos = sorted_pos[m]
                median = pos[(len(pos) + 1) // 2 - 1] if pos else None
                last_row = values[m][i - 1]
                latest = last_non_null[m] if m in skip else last_row
                rate = None if latest is None or median is None else latest / median
                if rate is None:
                    rank = None
                elif i == 1:
                    rank = 0.0
                else:
                    smaller = len(sorted_all[m]) if last_row is None \
                        else bisect.bisect_left(sorted_all[m], last_row)
                    rank = smaller / (i - 1)
                row[f"{m}_rate"] = rate
                row[f"{m}_rank"] = rank
            rows.append(row)
        return pd.DataFrame(rows, columns=[f.name for f in _SNAPSHOT_FIELDS])
    return run


def monthly_snapshots(bars: DataFrame, month_ends: Sequence[dt.date],
                      skip_nulls: Iterable[str] = DEFAULT_SKIP_NULLS) -> DataFrame:
    """The valuation snapshot recomputed at each month end from history up to it.

    A join of every bar with every later month end would multiply the history
    by the number of months; instead each stock's history is walked once in
    date order, keeping sorted values so that each month end costs O(log n).
    ``month_ends`` is a short, bounded list (one date per month).
    """
    fn = _snapshots_at(sorted(month_ends), frozenset(skip_nulls))
    return bars.select("stock_id", "trade_date", *MULTIPLES) \
        .groupBy("stock_id").applyInPandas(fn, _SNAPSHOT_SCHEMA)


def valuation_snapshot_sql(bars_sql: str, stocks_sql: str, all_latest_non_null: bool = False) -> str:
    """DuckDB statement of the snapshot over a bars statement, using window
    ``percent_rank`` and ``quantile_disc`` rather than counts, as a check.
    With ``all_latest_non_null`` every multiple takes, and is ranked at, its
    latest non-NULL day."""
    parts = []
    for m in MULTIPLES:
        latest = (f"arg_max({m}, trade_date) FILTER (WHERE {m} IS NOT NULL)"
                  if m == "pb" or all_latest_non_null else f"arg_max_null({m}, trade_date)")
        rank = (f"arg_max(pr, trade_date) FILTER (WHERE {m} IS NOT NULL)" if all_latest_non_null
                else "arg_max_null(pr, trade_date)")
        parts.append(f"""
  {m}_s AS (SELECT stock_id, quantile_disc({m}, 0.5) FILTER (WHERE {m} > 0) AS med,
                   {latest} AS latest,
                   {rank} AS rk
            FROM (SELECT *, percent_rank() OVER (PARTITION BY stock_id ORDER BY {m} ASC NULLS LAST) AS pr
                  FROM h) GROUP BY stock_id)""")
    cols = []
    joins = []
    for m in MULTIPLES:
        rate = f"(CASE WHEN {m}_s.med = 0 THEN NULL ELSE {m}_s.latest / {m}_s.med END)"
        cols.append(f"{rate} AS {m}_rate, CASE WHEN {rate} IS NOT NULL THEN {m}_s.rk END AS {m}_rank")
        joins.append(f"LEFT JOIN {m}_s ON {m}_s.stock_id = st.stock_id")
    return (f"WITH h AS ({bars_sql}), st AS ({stocks_sql}),"
            + ",".join(parts)
            + f"\nSELECT st.stock_id, {', '.join(cols)} FROM st " + " ".join(joins))


VALUATION_SNAPSHOT_SQL = valuation_snapshot_sql(DAILY_BARS_SQL, STOCKS_SQL)
VALUATION_LATEST_NON_NULL_SQL = valuation_snapshot_sql(DAILY_BARS_SQL, STOCKS_SQL, True)


def history_depth(history: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per stock: bars behind its valuation, and per multiple the non-NULL and
    positive values (the median's sample). Scores resting on a handful of
    positive values deserve less weight; stocks without bars get zeros."""
    aggs = [F.count(F.lit(1)).alias("bars")]
    for m in MULTIPLES:
        aggs += [F.count(m).alias(f"{m}_values"), F.count_if(F.col(m) > 0).alias(f"{m}_positive")]
    per = history.groupBy("stock_id").agg(*aggs)
    cols = [c for c in per.columns if c != "stock_id"]
    j = stocks.select("stock_id").join(per, "stock_id", "left")
    return j.select("stock_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


VALUATION_HISTORY_DEPTH_SQL = f"""
WITH h AS ({DAILY_BARS_SQL}), s AS ({STOCKS_SQL})
SELECT s.stock_id, count(h.stock_id) AS bars,
       {", ".join(f"count(h.{m}) AS {m}_values, count(*) FILTER (WHERE h.{m} > 0) AS {m}_positive"
                  for m in MULTIPLES)}
FROM s LEFT JOIN h ON h.stock_id = s.stock_id GROUP BY s.stock_id
"""
