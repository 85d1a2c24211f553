"""Daily bars maintained from the three daily feeds read as streams.

The three streams are unioned into one, each row carrying its feed's measures
in its own struct column. One streaming aggregation per (code, day) keeps the
highest-``_seq`` struct of each feed, so a revision replaces earlier values
and a late price, basics or flow row still reaches its bar. Each micro-batch
turns the changed keys that now have both prices and basics into bars,
filtered by the stocks' load windows, and logs them (see ``latest``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import parse_date, to_stock_id
from ..operators.incremental import filter_load_window
from ..plans.loads import DAILY_BARS_SQL, scale_bar_columns
from ..schemas import FLOW_FEED_COLUMNS, MULTIPLES
from ..sources.store import TableStore
from .latest import log_batches

PRICE_COLUMNS = ("open", "close", "high", "low", "vol", "amount")
BASIC_COLUMNS = ("adj_factor", "total_share", "float_share", *MULTIPLES)


def _tagged(stream: DataFrame, name: str, cols, all_parts) -> DataFrame:
    parts = []
    for part, part_cols in all_parts:
        if part == name:
            parts.append(F.struct(*cols).alias(part))
        else:
            schema = F.struct(*[F.lit(None).cast("double").alias(c) for c in part_cols])
            parts.append(F.when(F.lit(False), schema).alias(part))
    return stream.select("ts_code", "trade_date", "_seq", *parts)


def combined_latest(prices: DataFrame, basics: DataFrame, flow: DataFrame) -> DataFrame:
    """Per (ts_code, trade_date): the latest price, basics and flow structs."""
    all_parts = (("p", PRICE_COLUMNS), ("b", BASIC_COLUMNS), ("m", FLOW_FEED_COLUMNS))
    u = _tagged(prices, "p", PRICE_COLUMNS, all_parts) \
        .unionByName(_tagged(basics, "b", BASIC_COLUMNS, all_parts)) \
        .unionByName(_tagged(flow, "m", FLOW_FEED_COLUMNS, all_parts))
    return u.groupBy("ts_code", "trade_date").agg(
        *[F.max_by(F.col(part), F.when(F.col(part).isNotNull(), F.col("_seq"))).alias(part)
          for part, _ in all_parts])


def bars_from_latest(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Bars for the keys of ``rows`` that have both prices and basics."""
    r = rows.where(F.col("p").isNotNull() & F.col("b").isNotNull()).select(
        to_stock_id("ts_code").alias("stock_id"),
        parse_date("trade_date", "trade_date").alias("day"),
        "p.*", "b.*", "m.*", F.col("m").isNotNull().alias("has_flow"))
    r = filter_load_window(r, windows, F.col("day"))
    return scale_bar_columns(r)


class _BarsOf:
    """Batch transform: changed keys to bars within ``windows``."""

    def __init__(self, windows: DataFrame):
        self.windows = windows

    def __call__(self, rows: DataFrame) -> DataFrame:
        return bars_from_latest(rows, self.windows)


def start_daily_bars(prices: DataFrame, basics: DataFrame, flow: DataFrame,
                     windows: DataFrame, store: TableStore, table: str, checkpoint: str,
                     available_now: bool = False, processing_time: str | None = None,
                     compact_every: int | None = None) -> StreamingQuery:
    """Start the bar stream; ``compact_every`` compacts the bar log every that
    many micro-batches to one row per (stock_id, trade_date)."""
    agg = combined_latest(prices, basics, flow)
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(log_batches(store, table, _BarsOf(windows), ["stock_id", "trade_date"],
                                  compact_every))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# DuckDB statement of the final streamed bars: the daily load's bars without id.
STREAM_DAILY_BARS_SQL = f"SELECT * EXCLUDE (pe, pb, ps, pcf, has_flow) FROM ({DAILY_BARS_SQL})"
