"""Small made-up feeds written as Parquet, for load tests."""

import tempfile

from marketframe.schemas import FEED_SCHEMAS
from marketframe.sources.feeds import Feeds


def land(spark, folder, feeds: dict) -> Feeds:
    """Write each feed's rows (tuples in declared column order, _seq last)."""
    for name, rows in feeds.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).write.mode("overwrite") \
            .parquet(f"{folder}/{name}.parquet")
    return Feeds(spark, folder)


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="feeds-", dir="/tmp")


def listing(code, status, seq, list_date="20200102", delist=None, name="Made Up Co"):
    exchange = "SSE" if code.endswith(".SH") else "SZSE"
    return (code, exchange, code[:6], name, list_date, delist, status, seq)


def price(code, day, seq, close=10.0):
    return (code, day, close, close, close, close, 12.5, 3.25, seq)


def basic(code, day, seq, pe=10.0):
    return (code, day, 1.0, 1.5, 1.0, pe, 2.0, 3.0, 4.0, seq)


def flow(code, day, seq):
    return (code, day, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, seq)
