"""Scans of the landed feeds.

The provider's request parameters become filters on distributed scans, so
Catalyst pushes them into the Parquet reader and prunes unread columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import FEED_SCHEMAS

LISTING_STATUSES = ("L", "P", "D")
# Index markets in the order the catalogue load requests them; a later market wins.
INDEX_MARKETS = ("MSCI", "CSI", "SSE", "SZSE", "CICC", "SW", "OTH")
CALENDAR_EXCHANGES = ("SSE", "SZSE")
# The two exchanges the exchange table is seeded with: id and short name.
EXCHANGE_ROWS = (("SSE", "上交所"), ("SZSE", "深交所"))


class Feeds:
    """Reader for a folder holding one Parquet file (or folder) per feed."""

    def __init__(self, spark: SparkSession, feed_dir: str, where: dict | None = None):
        self.spark = spark
        self.feed_dir = feed_dir.rstrip("/")
        self.where = dict(where or {})

    def path(self, name: str) -> str:
        return f"{self.feed_dir}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """Glob matching the feed as one landed file or a folder of landed files."""
        return f"{self.feed_dir}/{name}.parquet*"

    def read(self, name: str) -> DataFrame:
        """The feed with its declared schema (and this view's filter, if any)."""
        df = self.spark.read.schema(FEED_SCHEMAS[name]).parquet(self.path(name))
        cond = self.where.get(name)
        return df if cond is None else df.where(cond)

    def restricted(self, where: dict) -> "Feeds":
        """A view of the same feeds with extra row filters per feed name (added
        to any this view already has), for example what had landed by a day."""
        merged = dict(self.where)
        for name, cond in where.items():
            merged[name] = cond if name not in merged else (merged[name] & cond)
        return type(self)(self.spark, self.feed_dir, merged)

    # Convenience scans, one per feed, with the request filters the loads apply.
    def listings(self) -> DataFrame:
        return self.read("listings").where(F.col("list_status").isin(*LISTING_STATUSES))

    def calendar(self) -> DataFrame:
        return self.read("trade_calendar")

    def index_catalog(self) -> DataFrame:
        return self.read("index_catalog").where(F.col("market").isin(*INDEX_MARKETS))

    def index_weights(self) -> DataFrame:
        return self.read("index_weights")

    def prices(self) -> DataFrame:
        return self.read("daily_prices")

    def basics(self) -> DataFrame:
        return self.read("daily_basics")

    def money_flow(self) -> DataFrame:
        return self.read("money_flow")

    def balance_sheets(self) -> DataFrame:
        return self.read("balance_sheets")

    def income(self) -> DataFrame:
        return self.read("income_statements")

    def cash_flows(self) -> DataFrame:
        return self.read("cash_flows")

    def express(self) -> DataFrame:
        return self.read("express_reports")

    def forecasts(self) -> DataFrame:
        return self.read("forecast_notices")


def exchange_rows(spark: SparkSession) -> DataFrame:
    """The two literal exchange rows."""
    from ..schemas import STORED_SCHEMAS

    return spark.createDataFrame(list(EXCHANGE_ROWS), STORED_SCHEMAS["exchanges"])
