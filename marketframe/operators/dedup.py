"""Version selection: one row per key, chosen by an ordering.

All of these are aggregations with a struct-valued ``max_by``, so Spark
combines map-side before the shuffle: re-delivered copies of a key collapse in
the task that read them, and the shuffle carries at most one row per key and
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ROW = "__row"
_FIXED_WIDTH = (T.NumericType, T.DateType, T.BooleanType)


def keep_max_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` is compared lexicographically, like a multi-column sort key.
    NULL parts compare lowest, so callers spell out NULL handling. Rows that
    tie on a single ``order`` column must be copies of each other.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    if len(order) == 1 and all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in payload):
        # Values of fixed width are aggregated by hash; a struct would sort every row.
        return df.groupBy(*keys).agg(*[F.max_by(c, order[0]).alias(c) for c in payload])
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), ordering).alias(_ROW))
    return agg.select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in payload])


def keep_latest_seq(df: DataFrame, keys: Sequence[str], seq: str = "_seq") -> DataFrame:
    """One row per key: the highest arrival sequence (the latest delivery)."""
    return keep_max_by(df, keys, [F.col(seq)])


def keep_last_version(df: DataFrame, keys: Sequence[str], version: str,
                      seq: str = "_seq") -> DataFrame:
    """One row per key: the greatest ``version``, a NULL version beating every
    value, then the highest arrival sequence.

    This is what a stable ascending sort on the version (NULLs last) followed
    by keep-last gives, which is how the statement loads pick a version.
    """
    v = F.col(version)
    return keep_max_by(df, keys, [v.isNull(), v, F.col(seq)])


def keep_by_priority(df: DataFrame, keys: Sequence[str], priority: Column,
                     seq: str = "_seq") -> DataFrame:
    """One row per key: the highest ``priority``, then the highest sequence."""
    return keep_max_by(df, keys, [priority, F.col(seq)])


def latest_value(value: Column | str, date: Column | str) -> Column:
    """Aggregate: the value on the latest date (NULL if that value is NULL)."""
    return F.max_by(_c(value), _c(date))


def latest_non_null(value: Column | str, date: Column | str) -> Column:
    """Aggregate: the value on the latest date where the value is not NULL."""
    v = _c(value)
    return F.max_by(v, F.when(v.isNotNull(), _c(date)))


def _c(c):
    return F.col(c) if isinstance(c, str) else c
