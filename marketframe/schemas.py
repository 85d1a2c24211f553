"""Declared schemas of the landed feeds and of the stored tables.

Feeds are read with these schemas instead of inferred ones, so a file that
drifts from its layout fails the read instead of silently changing types.
Every feed carries ``_seq``: its arrival order, equal only for exact copies.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
DT = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "trade_calendar": _struct(
        ("exchange", S), ("cal_date", S), ("is_open", S), ("pretrade_date", S), ("_seq", L)
    ),
    "index_catalog": _struct(
        ("ts_code", S), ("name", S), ("fullname", S), ("market", S), ("publisher", S),
        ("category", S), ("base_date", S), ("base_point", D), ("list_date", S), ("_seq", L),
    ),
    "listings": _struct(
        ("ts_code", S), ("exchange", S), ("symbol", S), ("name", S), ("list_date", S),
        ("delist_date", S), ("list_status", S), ("_seq", L),
    ),
    "daily_prices": _struct(
        ("ts_code", S), ("trade_date", S), ("open", D), ("high", D), ("low", D), ("close", D),
        ("vol", D), ("amount", D), ("_seq", L),
    ),
    "daily_basics": _struct(
        ("ts_code", S), ("trade_date", S), ("adj_factor", D), ("total_share", D),
        ("float_share", D), ("pe", D), ("pb", D), ("ps", D), ("pcf", D), ("_seq", L),
    ),
    "money_flow": _struct(
        ("ts_code", S), ("trade_date", S),
        ("buy_sm_vol", D), ("sell_sm_vol", D), ("buy_md_vol", D), ("sell_md_vol", D),
        ("buy_lg_vol", D), ("sell_lg_vol", D), ("buy_elg_vol", D), ("sell_elg_vol", D),
        ("_seq", L),
    ),
    "balance_sheets": _struct(
        ("ts_code", S), ("ann_date", S), ("end_date", S), ("update_flag", S),
        ("total_hldr_eqy_exc_min_int", D), ("_seq", L),
    ),
    "income_statements": _struct(
        ("ts_code", S), ("ann_date", S), ("end_date", S), ("update_flag", S),
        ("revenue", D), ("n_income_attr_p", D), ("_seq", L),
    ),
    "cash_flows": _struct(
        ("ts_code", S), ("ann_date", S), ("end_date", S), ("update_flag", S),
        ("n_cashflow_act", D), ("_seq", L),
    ),
    "express_reports": _struct(
        ("ts_code", S), ("ann_date", S), ("end_date", S), ("revenue", D),
        ("total_hldr_eqy_exc_min_int", D), ("is_audit", I), ("_seq", L),
    ),
    "forecast_notices": _struct(
        ("ts_code", S), ("ann_date", S), ("end_date", S), ("type", S), ("p_change_min", D),
        ("p_change_max", D), ("change_reason", S), ("_seq", L),
    ),
    "index_weights": _struct(
        ("index_code", S), ("con_code", S), ("trade_date", S), ("weight", D), ("_seq", L),
    ),
}

# Order sizes of the money-flow feed, smallest first: small, medium, large, extra large.
FLOW_SIZES = ("sm", "md", "lg", "elg")
FLOW_FEED_COLUMNS = tuple(f"{side}_{s}_vol" for s in FLOW_SIZES for side in ("buy", "sell"))
FLOW_BAR_COLUMNS = tuple(f"{side}_{s}" for s in FLOW_SIZES for side in ("buy", "sell"))

MULTIPLES = ("pb", "ps", "pe", "pcf")
VALUATION_COLUMNS = tuple(
    f"{m}_{kind}" for m in MULTIPLES for kind in ("rate", "rank")
)

STORED_SCHEMAS: dict[str, T.StructType] = {
    "exchanges": _struct(("exchange_id", S), ("name", S)),
    "trading_days": _struct(("id", L), ("exchange_id", S), ("trade_date", DT)),
    "stocks": _struct(
        ("stock_id", S), ("exchange_id", S), ("symbol", S), ("name", S),
        ("listed_on", DT), ("delisted_on", DT),
        *[(c, D) for c in VALUATION_COLUMNS],
    ),
    "indexes": _struct(("index_id", S), ("name", S), ("kind", S)),
    "index_members": _struct(("id", L), ("index_id", S), ("stock_id", S), ("weight", D)),
    # The valuation job reads pb, ps, pe and pcf from the bars table, so the
    # daily load stores them next to the bar columns.
    "daily_bars": _struct(
        ("id", L), ("stock_id", S), ("trade_date", DT),
        ("open", D), ("close", D), ("high", D), ("low", D), ("volume", D), ("amount", D),
        ("total_shares", D), ("float_shares", D), ("adj_factor", D),
        *[(c, D) for c in FLOW_BAR_COLUMNS],
        *[(m, D) for m in MULTIPLES],
        ("has_flow", T.BooleanType()),
    ),
    "financials": _struct(
        ("id", L), ("stock_id", S), ("year", I), ("period", I), ("status", S),
        ("published_on", DT), ("net_assets", D), ("revenue", D), ("net_profit", D),
        ("operating_cash_flow", D),
    ),
    "forecasts": _struct(
        ("id", L), ("stock_id", S), ("year", I), ("period", I), ("seq", I),
        ("published_on", DT), ("subject", S), ("content", S),
    ),
}

# Daily bar columns as the bar table publishes them. The table also stores the
# day's multiples (read by the valuation job) and whether a money-flow row
# existed for the day.
BAR_COLUMNS = tuple(
    f.name for f in STORED_SCHEMAS["daily_bars"].fields
    if f.name not in MULTIPLES and f.name != "has_flow"
)

# Logical keys of the stored tables.
KEYS: dict[str, tuple[str, ...]] = {
    "exchanges": ("exchange_id",),
    "trading_days": ("exchange_id", "trade_date"),
    "stocks": ("stock_id",),
    "indexes": ("index_id",),
    "index_members": ("index_id", "stock_id"),
    "daily_bars": ("stock_id", "trade_date"),
    "financials": ("stock_id", "year", "period"),
    "forecasts": ("stock_id", "year", "period", "published_on"),
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("trading_days", "exchange_id", "exchanges", "exchange_id"),
    ("stocks", "exchange_id", "exchanges", "exchange_id"),
    ("daily_bars", "stock_id", "stocks", "stock_id"),
    ("financials", "stock_id", "stocks", "stock_id"),
    ("forecasts", "stock_id", "stocks", "stock_id"),
    ("index_members", "stock_id", "stocks", "stock_id"),
    ("index_members", "index_id", "indexes", "index_id"),
)

# Declared character limits of text columns: (table, column, max length).
LENGTH_LIMITS: tuple[tuple[str, str, int], ...] = (
    ("exchanges", "exchange_id", 4),
    ("exchanges", "name", 8),
    ("trading_days", "exchange_id", 4),
    ("stocks", "stock_id", 16),
    ("stocks", "exchange_id", 4),
    ("stocks", "symbol", 6),
    ("stocks", "name", 16),
    ("indexes", "index_id", 32),
    ("indexes", "name", 64),
    ("index_members", "index_id", 16),
    ("index_members", "stock_id", 16),
    ("daily_bars", "stock_id", 16),
    ("financials", "stock_id", 16),
    ("forecasts", "stock_id", 16),
    ("forecasts", "subject", 64),
    ("forecasts", "content", 1024),
)

STORED_TABLES = (
    "exchanges", "trading_days", "stocks", "indexes", "index_members",
    "daily_bars", "financials", "forecasts",
)
