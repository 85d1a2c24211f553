"""What changed in the stored tables since it was last published, for databases that follow them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.tables import key_text
from ..schemas import KEYS, STORED_SCHEMAS, STORED_TABLES
from ..sources.store import TableStore


def compare_tables(before: DataFrame, after: DataFrame, keys, match=None) -> DataFrame:
    """Rows inserted, updated or deleted between two states of a table.

    Rows are matched by ``match`` (the keys, unless given) and their ids never compared. Returns
    key_value, change and the new values, which are null for a deleted row.
    """
    match = list(match or keys)
    values = [c for c in after.columns if c != "id"]

    def packed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*[F.col(c).alias(f"match_{c}") for c in match], F.struct(*values).alias(name))

    both = packed(before, "old").join(packed(after, "new"), [f"match_{c}" for c in match], "full")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete") \
        .when(~F.col("old").eqNullSafe(F.col("new")), "update")
    row = F.coalesce("new", "old")
    return both.withColumns({"change": change, "row": row}).where("change is not null").select(
        key_text(*[F.col(f"row.{c}") for c in keys]).alias("key_value"), "change", "new.*")


def _changes_of(store: TableStore, table: str, published: list[str], current: list[str]) -> DataFrame:
    schema, keys = STORED_SCHEMAS[table], KEYS[table]
    # Segments of both states hold the same rows and need not be read.
    published, current = [s for s in published if s not in current], [s for s in current if s not in published]
    # A revised forecast adds a row with the same key, so those rows are known by their ids.
    return compare_tables(store.read_segments(table, published, schema), store.read_segments(table, current, schema),
                          keys, ["id"] if table == "forecasts" else None)


def publish_changes(store: TableStore) -> DataFrame:
    """Write what changed in each stored table since the last call to ``<table>_changes``.

    The commit of each list of changes names the segments it leads up to, so a run that stops
    midway and starts again publishes the remaining tables, and one without new data publishes
    nothing. Returns table_name, key_value and change of all tables.
    """
    parts = []
    for table in STORED_TABLES:
        log, current = f"{table}_changes", store.segments(table)
        published = [s for s in store.meta(log).get("published", "").split(",") if s]
        store.replace(log, _changes_of(store, table, published, current), meta={"published": ",".join(current)})
        parts.append(store.read(log).select(F.lit(table).alias("table_name"), "key_value", "change"))
    return reduce(DataFrame.unionByName, parts)
