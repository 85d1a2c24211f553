"""Single steps of the loads on made-up feeds, against results worked out by hand."""

import datetime as dt

import pytest
from helpers import basic, flow, land, listing, new_folder, price

from marketframe import operator_jobs
from marketframe.plans import loads

A, B = "600001.SH", "000002.SZ"
DAYS = [dt.date(2020, 1, 2), dt.date(2020, 1, 3), dt.date(2025, 12, 31)]


@pytest.fixture(scope="module")
def feed_dir(spark):
    """Stock A with three days of bars, stock B without any, and an unlisted code."""
    folder = new_folder()
    texts = [day.strftime("%Y%m%d") for day in DAYS]

    def statement(value):
        return [
            (A, "20200420", "20200331", "0", value, 1), (A, "20200820", "20200331", "1", value + 1, 2),
            (A, "20200825", "20200630", None, value, 3), ("699999.SH", "20200420", "20200331", "0", value, 4),
        ]

    def income(value):
        return [(*row[:4], row[4], row[4] * 2, row[5]) for row in statement(value)]

    def catalog(code, market, seq):
        return (code, "Made Up", None, market, None, None, None, None, None, seq)

    land(spark, folder, {
        "listings": [listing(A, "L", 1), listing(B, "L", 2), listing(B, "D", 3, delist="20210105"),
                     listing("600003.SH", "X", 4)],
        "trade_calendar": [("SSE", text, "1", None, i) for i, text in enumerate(texts)],
        "index_catalog": [catalog("1.SH", "SSE", 1), catalog("2.XX", "NONE", 2)],
        "daily_prices": [price(A, text, i) for i, text in enumerate(texts)]
        + [price("699999.SH", texts[0], 9)],
        "daily_basics": [basic(A, texts[0], 1, pe=30.0), basic(A, texts[1], 2, pe=-10.0),
                         (A, texts[2], 1.0, 1.5, 1.0, None, None, 3.5, 4.0, 3)],
        "money_flow": [flow(A, texts[0], 1)],
        "balance_sheets": statement(5.0),
        "income_statements": income(6.0),
        "cash_flows": statement(7.0),
        "express_reports": [(A, None, "20200930", 1.0, 2.0, 1, 1), (A, "20210110", "20201231", 1.0, 2.0, 0, 2),
                            ("699999.SH", "20210110", "20201231", 1.0, 2.0, 0, 3)],
    })
    return folder


ID_A, ID_B = "600001-SH", "000002-SZ"
RATES = ("pb_rate", "pe_rate")

EXPECTED = {
    "scan_listings": (("ts_code", "list_status"), [(A, "L"), (B, "L"), (B, "D")]),
    "scan_index_catalog": (("ts_code", "market"), [("1.SH", "SSE")]),
    "scan_balance_sheets": (("stock_id", "_seq"), [(ID_A, 1), (ID_A, 2), (ID_A, 3)]),
    "scan_income": (("stock_id", "_seq"), [(ID_A, 1), (ID_A, 2), (ID_A, 3)]),
    "scan_cash_flows": (("stock_id", "_seq"), [(ID_A, 1), (ID_A, 2), (ID_A, 3)]),
    "scan_express": (("stock_id", "_seq"), [(ID_A, 1), (ID_A, 2)]),
    # Latest PB 2 over its median 2; the latest PE is missing.
    "update_columns": (("stock_id", *RATES), [(ID_A, 1.0, None), (ID_B, None, None)]),
    # Months 3 and 6 fall into periods 1 and 2.
    "filter_equals": (("stock_id", "year", "period"), [(ID_A, 2020, 1), (ID_A, 2020, 2)]),
    "filter_positive": (("stock_id", "trade_date"), [(ID_A, DAYS[0])]),
    "filter_before_as_of": (("trade_date",), [(DAYS[0],), (DAYS[1],)]),
    "latest_row": (("stock_id", "trade_date", "ps", "pe", "pcf"), [(ID_A, DAYS[2], 3.5, None, 4.0)]),
    "latest_non_null": (("stock_id", "pb"), [(ID_A, 2.0)]),
    "match_existing": (("stock_id", "period", "matched"), [(ID_A, 1, True), (ID_A, 2, True)]),
    "attach_cursor": (("stock_id", "last_date"), [(ID_A, DAYS[1]), (ID_B, None)]),
    "history_percent_rank": (("trade_date", "pe_rank"), [(DAYS[0], 0.5), (DAYS[1], 0.0), (DAYS[2], 1.0)]),
    "sort_versions": (("ts_code", "_seq"), [(A, 1), (A, 2), (A, 3), ("699999.SH", 4)]),
    "first_or_null": (("stock_id", "first_bar"), [(ID_A, DAYS[0]), (ID_B, None)]),
    "union_all": (("ts_code", "pull"), [(A, 0), (B, 0), (B, 2)]),
    "format_dates": (("text",), [("20200102",), ("20200103",), ("20251231",)]),
    "report_year": (("ts_code", "year"), [(A, 2020), (A, 2020), ("699999.SH", 2020)]),
    "shift_dates": (("stock_id", "next_day", "last_day"),
                    [(ID_A, dt.date(2020, 1, 3), None), (ID_B, dt.date(2020, 1, 3), dt.date(2021, 1, 4))]),
    "default_dates": (("ts_code", "published_on"),
                      [(A, dt.date(2020, 9, 30)), (A, dt.date(2021, 1, 10)), ("699999.SH", dt.date(2021, 1, 10))]),
    "upsert_by_key": (("stock_id", "name", "pb_rate"), [(ID_A, "Made Up Co", 1.5), (ID_B, "Made Up Co", None)]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_result_by_hand(spark, feed_dir, name):
    columns, rows = EXPECTED[name]
    found = getattr(operator_jobs, name)(spark, feed_dir).select(*columns).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, rows))


def test_append_rows_rebuilds_the_calendar(spark, small_dir):
    got = operator_jobs.append_rows(spark, small_dir)
    want = loads.open_days(operator_jobs._feeds(spark, small_dir).calendar())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_keeps_target_only_columns(spark, small_dir):
    rows = operator_jobs.upsert_by_key(spark, small_dir).collect()
    assert {r.pb_rate for r in rows} == {1.5, None} and all(r.name != "OLD" for r in rows)


def test_last_trading_day_is_one_row(spark, small_dir):
    rows = operator_jobs.last_trading_day(spark, small_dir).collect()
    assert len(rows) == 1 and rows[0][0] is not None
