import datetime as dt
import random

from marketframe.operators.incremental import load_windows, max_before, split_date_ranges

D = dt.date


def test_split_date_ranges_tiles_windows(spark):
    w = spark.createDataFrame(
        [("A", D(1991, 1, 1), D(2020, 1, 1)), ("B", D(2020, 1, 2), D(2020, 1, 1)),
         ("C", D(2020, 1, 1), D(2020, 1, 1))], "stock_id string, from_date date, to_date date")
    rows = sorted((r.stock_id, r.chunk_no, r.chunk_start, r.chunk_end)
                  for r in split_date_ranges(w, 5000).collect())
    assert rows == [
        ("A", 0, D(1991, 1, 1), D(2004, 9, 8)), ("A", 1, D(2004, 9, 9), D(2018, 5, 18)),
        ("A", 2, D(2018, 5, 19), D(2020, 1, 1)), ("C", 0, D(2020, 1, 1), D(2020, 1, 1))]


def test_load_windows_delisting_and_cursor(spark):
    stocks = spark.createDataFrame(
        [("A", D(2020, 1, 2), D(2020, 1, 10)), ("B", D(2020, 1, 2), None), ("C", None, None)],
        "stock_id string, listed_on date, delisted_on date")
    stored = spark.createDataFrame([("B", D(2020, 1, 6))], "stock_id string, trade_date date")
    got = {r.stock_id: (r.from_date, r.to_date)
           for r in load_windows(stocks, stored, "trade_date", D(2020, 12, 31)).collect()}
    assert got == {"A": (D(2020, 1, 2), D(2020, 1, 9)), "B": (D(2020, 1, 7), D(2020, 12, 31))}


def test_max_before_matches_brute_force_across_buckets(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ABC"), seq, rnd.randint(0, 500)) for seq in range(400)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    got = {r.seq: r.max_before for r in max_before(df, "k", "seq", "v", bucket_width=37).collect()}
    for k, seq, _ in rows:
        earlier = [v for k2, s2, v in rows if k2 == k and s2 < seq]
        assert got[seq] == (max(earlier) if earlier else None)
