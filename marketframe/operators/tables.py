"""Table maintenance: surrogate ids, upserts, column updates and constraint audits.

Each operator is a function from the current table and incoming rows to the
next table; writing it back is the store's job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A per-stock frame is broadcast only up to this many rows; beyond it the join
# shuffles. One row per listed stock stays far below it.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Checkpoint a dimension-sized frame, count it, and mark it for broadcast
    when it has at most ``max_rows`` rows; otherwise return it for a shuffle join.

    Use this where Spark's own size estimate is useless, for example cursors
    aggregated from a large stored table: the estimate is the table's size,
    while the result has one row per stock. The checkpoint (in the session's
    shared checkpoint folder) makes the count and the join read the same rows.
    """
    staged = df.checkpoint(eager=True)
    return F.broadcast(staged) if staged.count() <= max_rows else staged


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Greatest stored id, 0 for an empty table (one scalar reaches the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(df: DataFrame, after: int, id_col: str = "id") -> DataFrame:
    """Give every row a unique id greater than ``after``.

    Ids are ``after + 1 + monotonically_increasing_id()``: unique and positive
    without a global sort, a single-partition window or a pass through the
    driver. They are not dense; stored tables only promise unique ids.
    """
    return df.select(
        (F.lit(after + 1).cast("long") + F.monotonically_increasing_id()).alias(id_col),
        *[c for c in df.columns if c != id_col],
    )


def upsert_by_key(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    id_col: str | None = None,
) -> DataFrame:
    """Insert new keys and overwrite matched ones with the incoming values.

    Incoming NULLs overwrite; target rows absent from ``incoming`` stay; target
    columns that ``incoming`` lacks keep their values on matched rows; a matched
    row keeps its id and new rows get fresh ids after the current maximum.
    ``incoming`` must hold one row per key.
    """
    keys = list(keys)
    in_cols = [c for c in incoming.columns if c not in keys and c != id_col]
    # Incoming values travel under their own names, so the two sides may even
    # come from the same plan without ambiguous column references.
    hit = incoming.select(*keys, *[F.col(c).alias(f"__in_{c}") for c in in_cols],
                          F.lit(True).alias("__hit"))
    matched = target.join(hit, keys, "left")
    out_cols = []
    for c in target.columns:
        if c in in_cols:
            out_cols.append(F.when(F.col("__hit"), F.col(f"__in_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    kept = matched.select(*out_cols)
    new = incoming.join(target.select(*keys), keys, "left_anti")
    new = new.select(*[
        (F.col(c) if c in incoming.columns else F.lit(None).cast(target.schema[c].dataType)).alias(c)
        for c in target.columns if c != id_col
    ])
    if id_col:
        new = assign_ids(new, max_id(target, id_col), id_col)
    return kept.unionByName(new.select(*target.columns))




def update_columns(target: DataFrame, values: DataFrame, keys: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` on every target row from ``values``; rows without a value
    get NULLs (old values are never kept), and no row is inserted."""
    keys = list(keys)
    order = target.columns
    base = target.drop(*[c for c in columns if c in target.columns])
    joined = base.join(values.select(*keys, *columns), keys, "left")
    return joined.select(*[c for c in order] + [c for c in columns if c not in order])


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    return target.unionByName(rows)


def key_text(*cols: Column) -> Column:
    """Key parts as text joined by '|', dates as yyyy-MM-dd, NULL parts empty."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


_AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("key_value", T.StringType()),
])


def audit_constraints(
    tables: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
    foreign_keys: Sequence[tuple[str, str, str, str]],
    length_limits: Sequence[tuple[str, str, int]],
    row_keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Violations of primary keys, foreign keys and length limits.

    Rule ``key``: one row per key value held by several rows. Rule ``parent``:
    one row per distinct non-NULL child value missing from the parent. Rule
    ``length``: one row per row whose value is longer than allowed, keyed by
    that row's key (from ``row_keys``, else ``keys``).
    """
    row_keys = dict(keys) | dict(row_keys or {})
    parts: list[DataFrame] = []
    for name, key in keys.items():
        if name not in tables:
            continue
        df = tables[name]
        dup = df.groupBy(*key).count().where(F.col("count") > 1)
        parts.append(dup.select(
            F.lit(name).alias("table_name"), F.lit("key").alias("rule"),
            F.lit("|".join(key)).alias("column_name"),
            key_text(*[F.col(k) for k in key]).alias("key_value"),
        ))
    for child, ccol, parent, pcol in foreign_keys:
        if child not in tables or parent not in tables:
            continue
        values = tables[child].select(F.col(ccol).alias("v")).where(F.col("v").isNotNull()).distinct()
        missing = values.join(tables[parent].select(F.col(pcol).alias("v")), "v", "left_anti")
        parts.append(missing.select(
            F.lit(child).alias("table_name"), F.lit("parent").alias("rule"),
            F.lit(ccol).alias("column_name"), key_text(F.col("v")).alias("key_value"),
        ))
    for name, col, limit in length_limits:
        if name not in tables:
            continue
        df = tables[name]
        key = row_keys.get(name, (col,))
        parts.append(df.where(F.char_length(F.col(col)) > limit).select(
            F.lit(name).alias("table_name"), F.lit("length").alias("rule"),
            F.lit(col).alias("column_name"),
            key_text(*[F.col(k) for k in key]).alias("key_value"),
        ))
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], _AUDIT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
