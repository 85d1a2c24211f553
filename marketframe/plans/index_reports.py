"""Index membership over time, index valuation and listing counts.

Membership history is kept per weight date; changes between consecutive
snapshot dates are anti-joins keyed by (index, date, code); index valuation
joins the membership snapshot to the per-stock figures of that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null, parse_date, to_stock_id
from . import loads


def membership_history(weights: DataFrame) -> DataFrame:
    """Every counted weight row as history: index_id, stock_id, trade_date, weight."""
    c = loads.counted_weights(weights)
    return c.select(to_stock_id("index_code").alias("index_id"),
                    to_stock_id("con_code").alias("stock_id"),
                    parse_date("trade_date", "trade_date").alias("trade_date"),
                    nan_to_null("weight").alias("weight"))


def write_membership_history(history: DataFrame, path: str) -> None:
    """Write history partitioned by trade_date. Only the dates present in
    ``history`` are replaced (dynamic partition overwrite), so re-landing a
    day rewrites that day and leaves the others alone."""
    history.repartition("trade_date").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic") \
        .partitionBy("trade_date").parquet(path)


def membership_changes(weights: DataFrame) -> DataFrame:
    """Codes added to or removed from an index between consecutive snapshot dates."""
    c = loads.counted_weights(weights).select("index_code", "trade_date", "con_code")
    dates = c.select("index_code", "trade_date").distinct()
    w = Window.partitionBy("index_code").orderBy(parse_date("trade_date", "trade_date"))
    steps = dates.select("index_code", "trade_date", F.lag("trade_date").over(w).alias("prev_date")) \
        .where(F.col("prev_date").isNotNull())
    key = ["index_code", "trade_date", "con_code"]
    now = c.join(steps, ["index_code", "trade_date"])
    before = c.select("index_code", F.col("trade_date").alias("prev_date"), "con_code")
    added = now.join(before, ["index_code", "prev_date", "con_code"], "left_anti") \
        .select(*key, F.lit("added").alias("change"))
    moved = before.join(steps, ["index_code", "prev_date"])
    removed = moved.join(c, key, "left_anti").select(*key, F.lit("removed").alias("change"))
    return added.unionByName(removed)


INDEX_MEMBERSHIP_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT index_code, trade_date, con_code FROM index_weights),
     d AS (SELECT DISTINCT index_code, trade_date FROM c),
     s AS (SELECT index_code, trade_date,
                  (SELECT max(x.trade_date) FROM d x WHERE x.index_code = d.index_code
                   AND strptime(x.trade_date, '%Y%m%d') < strptime(d.trade_date, '%Y%m%d')) AS prev_date
           FROM d)
SELECT c.index_code, c.trade_date, c.con_code, 'added' AS change
FROM c JOIN s ON c.index_code = s.index_code AND c.trade_date = s.trade_date
WHERE s.prev_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM c p WHERE p.index_code = c.index_code
      AND p.trade_date = s.prev_date AND p.con_code = c.con_code)
UNION ALL
SELECT s.index_code, s.trade_date, p.con_code, 'removed'
FROM s JOIN c p ON p.index_code = s.index_code AND p.trade_date = s.prev_date
WHERE NOT EXISTS (SELECT 1 FROM c n WHERE n.index_code = s.index_code
      AND n.trade_date = s.trade_date AND n.con_code = p.con_code)
"""


def index_valuation_pe(feeds, as_of: dt.date) -> DataFrame:
    """Weighted harmonic PE of each index's members on the snapshot day."""
    day = loads.snapshot_day(feeds.calendar(), as_of)
    members = loads.build_index_members(feeds.index_weights(), day)
    text = day.strftime("%Y%m%d")
    basics = feeds.basics().where(F.col("trade_date") == F.lit(text)) \
        .select("ts_code", "trade_date", "pe", "_seq")
    pe = loads.keep_latest_seq(basics, ["ts_code", "trade_date"]) \
        .select(to_stock_id("ts_code").alias("stock_id"), nan_to_null("pe").alias("pe"))
    j = members.join(pe, "stock_id", "left")
    priced = (F.col("pe") > 0) & (F.col("weight") > 0)
    g = j.groupBy("index_id").agg(
        F.count(F.lit(1)).alias("members"), F.count_if(priced).alias("priced"),
        F.sum(F.when(priced, F.col("weight"))).alias("w"),
        F.sum(F.when(priced, F.col("weight") / F.col("pe"))).alias("wpe"))
    return g.select("index_id", F.lit(day).alias("snapshot_day"), "members", "priced",
                    F.when(F.col("priced") > 0, F.col("w") / F.col("wpe")).alias("pe_weighted"))


def index_valuation_rate(members: DataFrame, rates: DataFrame) -> DataFrame:
    """Index-weighted average of the members' PE and PB rates."""
    j = members.join(rates.select("stock_id", "pe_rate", "pb_rate"), "stock_id", "left")
    aggs = [F.count(F.lit(1)).alias("members")]
    for m in ("pe", "pb"):
        ok = (F.col("weight") > 0) & F.col(f"{m}_rate").isNotNull()
        aggs += [F.sum(F.when(ok, F.col("weight") * F.col(f"{m}_rate"))).alias(f"{m}_num"),
                 F.sum(F.when(ok, F.col("weight"))).alias(f"{m}_den")]
    g = j.groupBy("index_id").agg(*aggs)
    return g.select("index_id", "members",
                    *[F.try_divide(F.col(f"{m}_num"), F.col(f"{m}_den")).alias(f"{m}_rate_weighted")
                      for m in ("pe", "pb")])


def month_end_open_days(calendar: DataFrame, first: str, last: str) -> DataFrame:
    """The last SSE open day of each month from ``first`` to ``last`` (yyyy-MM)."""
    days = loads.open_days(calendar).where(F.col("exchange_id") == "SSE")
    month = F.date_format("trade_date", "yyyy-MM")
    return days.where(month.between(first, last)).groupBy(month.alias("m")) \
        .agg(F.max("trade_date").alias("month_end")).select("month_end")


def listed_stock_counts(stocks: DataFrame, month_ends: list[dt.date]) -> DataFrame:
    """Listed stocks per exchange at each month end, as a running sum of
    listing (+1) and delisting (-1) events read at each month end.

    ``month_ends`` is a short bounded list (one date per month); each
    exchange gets a marker row per month end via ``explode``.
    """
    # A stock counts on [listed_on, delisted_on); one delisted on or before its
    # listing day never counts, so it contributes no events.
    listed = stocks.where(F.col("listed_on").isNotNull() & (
        F.col("delisted_on").isNull() | (F.col("delisted_on") > F.col("listed_on"))))
    events = listed.select("exchange_id", F.col("listed_on").alias("day"), F.lit(1).alias("delta")) \
        .unionByName(listed.where(F.col("delisted_on").isNotNull())
                     .select("exchange_id", F.col("delisted_on").alias("day"), F.lit(-1).alias("delta")))
    events = events.groupBy("exchange_id", "day").agg(F.sum("delta").alias("delta")) \
        .withColumn("marker", F.lit(False))
    exchanges = stocks.select("exchange_id").distinct()
    markers = exchanges.select(
        "exchange_id", F.explode(F.array(*[F.lit(d) for d in month_ends])).alias("day"),
        F.lit(0).cast("long").alias("delta"), F.lit(True).alias("marker"))
    w = Window.partitionBy("exchange_id").orderBy("day", "marker") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = events.unionByName(markers).select("*", F.sum("delta").over(w).alias("listed"))
    return run.where("marker").select("exchange_id", F.col("day").alias("month_end"),
                                      F.col("listed").cast("long").alias("listed"))


def approx_market_pe_quantiles(basics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of positive PE per day (rank error 1/``accuracy``)."""
    c = loads.keep_latest_seq(basics.select("ts_code", "trade_date", "pe", "_seq"),
                              ["ts_code", "trade_date"])
    pos = c.where((F.col("pe") > 0) & ~F.isnan("pe"))
    g = pos.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("pe", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return g.select(parse_date("trade_date", "trade_date").alias("trade_date"), "n",
                    F.col("q")[0].alias("pe_q25"), F.col("q")[1].alias("pe_q50"),
                    F.col("q")[2].alias("pe_q75"))


def approx_active_stocks_per_month(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct codes with price rows per month (HyperLogLog++).

    A relative standard error of 1% keeps a 5% tolerance at five standard
    errors, with a fixed sketch of a few kilobytes per month."""
    return prices.groupBy(F.substring("trade_date", 1, 6).alias("month")) \
        .agg(F.approx_count_distinct("ts_code", rsd).alias("stocks"))


MEMBERSHIP_HISTORY_SQL = f"""
SELECT replace(index_code, '.', '-') AS index_id, replace(con_code, '.', '-') AS stock_id,
       strptime(trade_date, '%Y%m%d')::DATE AS trade_date, {loads._clean_sql('weight')} AS weight
FROM ({loads.COUNTED_WEIGHTS_SQL})
"""

LATEST_INDEX_SNAPSHOT_SQL = f"""
WITH c AS ({loads.COUNTED_WEIGHTS_SQL})
SELECT replace(index_code, '.', '-') AS index_id, replace(con_code, '.', '-') AS stock_id,
       strptime(trade_date, '%Y%m%d')::DATE AS trade_date, {loads._clean_sql('weight')} AS weight
FROM c WHERE trade_date = (SELECT max(x.trade_date) FROM c x WHERE x.index_code = c.index_code)
"""

INDEX_VALUATION_PE_SQL = f"""
WITH m AS ({loads.INDEX_MEMBERS_SQL}),
day AS ({loads.SNAPSHOT_DAY_SQL}),
pe AS (SELECT replace(ts_code, '.', '-') AS stock_id, {loads._clean_sql('pe')} AS pe
       FROM {loads._latest_rows_sql('daily_basics')} WHERE trade_date = strftime((SELECT day FROM day), '%Y%m%d'))
SELECT m.index_id, (SELECT day FROM day) AS snapshot_day, count(*) AS members,
       count(*) FILTER (WHERE pe.pe > 0 AND m.weight > 0) AS priced,
       sum(m.weight) FILTER (WHERE pe.pe > 0 AND m.weight > 0)
         / sum(m.weight / pe.pe) FILTER (WHERE pe.pe > 0 AND m.weight > 0) AS pe_weighted
FROM m LEFT JOIN pe ON pe.stock_id = m.stock_id GROUP BY m.index_id
"""

LISTED_STOCK_COUNTS_SQL = f"""
WITH s AS ({loads.STOCKS_SQL}),
me AS (SELECT max(trade_date) AS month_end FROM ({loads.TRADING_DAYS_SQL})
       WHERE exchange_id = 'SSE' AND strftime(trade_date, '%Y-%m') BETWEEN '2016-01' AND '2025-12'
       GROUP BY strftime(trade_date, '%Y-%m')),
x AS (SELECT DISTINCT exchange_id FROM s)
SELECT x.exchange_id, me.month_end,
       (SELECT count(*) FROM s WHERE s.exchange_id = x.exchange_id AND s.listed_on <= me.month_end
          AND (s.delisted_on IS NULL OR s.delisted_on > me.month_end)) AS listed
FROM x, me
"""


def _index_valuation_rate_sql() -> str:
    from .valuation import VALUATION_SNAPSHOT_SQL
    return f"""
WITH m AS ({loads.INDEX_MEMBERS_SQL}), r AS ({VALUATION_SNAPSHOT_SQL})
SELECT m.index_id, count(*) AS members,
       sum(m.weight * r.pe_rate) FILTER (WHERE m.weight > 0 AND r.pe_rate IS NOT NULL)
         / sum(m.weight) FILTER (WHERE m.weight > 0 AND r.pe_rate IS NOT NULL) AS pe_rate_weighted,
       sum(m.weight * r.pb_rate) FILTER (WHERE m.weight > 0 AND r.pb_rate IS NOT NULL)
         / sum(m.weight) FILTER (WHERE m.weight > 0 AND r.pb_rate IS NOT NULL) AS pb_rate_weighted
FROM m LEFT JOIN r ON r.stock_id = m.stock_id GROUP BY m.index_id
"""


INDEX_VALUATION_RATE_SQL = _index_valuation_rate_sql()
