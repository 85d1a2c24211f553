"""Structured Streaming versions of the loads: keep the latest version of
each key as feed files land.

Design: a streaming aggregation ``groupBy(key).agg(max_by(row, order))`` keeps
the current version of every key in Spark's checkpointed state store, so the
result does not depend on how arrivals are cut into micro-batches. In update
mode each micro-batch emits only the keys it changed, and ``foreachBatch``
appends them, tagged with the commit's version, to a change log in the table
store (one atomic commit per batch). A batch that the log already holds from the
same stream is skipped, so a restart that replays a batch writes nothing twice,
while a stream started anew, with its own batch numbers, loses nothing. Readers
take the newest logged version of each key (``read_latest``): appends stay cheap
per batch however large the table grows. ``compact`` rewrites the log to one row
per key, and ``publish`` writes those rows as a table of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.dedup import keep_max_by
from ..sources.store import TableStore

BATCH = "_batch"


def stream_batch(batch: DataFrame, batch_id: int) -> tuple[str, int]:
    """The stream and number of a micro-batch; a stream keeps its id with its checkpoint."""
    context = batch.sparkSession.sparkContext
    return context.getLocalProperty("sql.streaming.queryId") or "", batch_id


def is_stored(store: TableStore, table: str, batch: tuple[str, int]) -> bool:
    last = store.last_batch(table, batch[0])
    return last is not None and batch[1] <= last


def read_feed_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """A landed feed as a stream. ``path`` may be a folder or a glob; files are
    picked up as they land (``max_files_per_trigger`` bounds a micro-batch)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def latest_per_key(stream: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Streaming aggregation holding, per key, the row with the greatest ``order``."""
    payload = [c for c in stream.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    agg = stream.groupBy(*keys).agg(F.max_by(F.struct(*payload), ordering).alias("__row"))
    return agg.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in payload])


def log_batches(store: TableStore, table: str,
                transform: Callable[[DataFrame], DataFrame] | None = None,
                keys: Sequence[str] | None = None, compact_every: int | None = None):
    """A ``foreachBatch`` function appending each batch's changed keys to the
    change log ``table``, exactly once per batch id. With ``keys`` and
    ``compact_every``, every that many batches the log is rewritten to one row
    per key, so reads stay proportional to the table, not to its history."""
    def write(batch: DataFrame, batch_id: int) -> None:
        source = stream_batch(batch, batch_id)
        if is_stored(store, table, source):
            return
        rows = transform(batch) if transform else batch
        version = F.lit(store.version(table) + 1).cast("long")
        store.append(table, rows.withColumn(BATCH, version), batch=source)
        if keys and compact_every and (batch_id + 1) % compact_every == 0:
            compact(store, table, None, keys)
    return write


def start_latest(stream: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 store: TableStore, table: str, checkpoint: str,
                 transform: Callable[[DataFrame], DataFrame] | None = None,
                 available_now: bool = False, processing_time: str | None = None,
                 compact_every: int | None = None) -> StreamingQuery:
    """Start a stream that keeps the latest row per key in ``table``.

    ``transform`` maps the changed latest rows of a batch to the rows logged
    (for example, building bars). With ``available_now`` the query processes
    what has landed and stops; otherwise it runs on ``processing_time``.
    ``compact_every`` compacts the log every that many batches; it applies
    when the logged rows keep the stream's ``keys`` (no ``transform``).
    """
    agg = latest_per_key(stream, keys, order)
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(log_batches(store, table, transform,
                                  None if transform else keys, compact_every))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_latest(store: TableStore, table: str, schema, keys: Sequence[str]) -> DataFrame:
    """The newest logged version of every key (without the batch column)."""
    log = store.read(table, schema)
    if BATCH not in log.columns:
        return log
    return keep_max_by(log, keys, [F.col(BATCH)]).drop(BATCH)


def compact(store: TableStore, table: str, schema, keys: Sequence[str]) -> None:
    """Rewrite a change log as one row per key."""
    store.replace(table, keep_max_by(store.read(table, schema), keys, [F.col(BATCH)]))


def publish(store: TableStore, log: str, table: str, keys: Sequence[str]) -> DataFrame:
    """Write the newest version of each key in ``log`` as the whole of ``table``."""
    store.replace(table, read_latest(store, log, None, keys))
    return store.read(table)


def upsert_batches(store: TableStore, table: str, keys: Sequence[str],
                   transform: Callable[[DataFrame], DataFrame], target_schema):
    """A ``foreachBatch`` function upserting each batch's changed keys into a
    stored dimension table (one commit per batch, skipped if already made).

    Fit for tables the size of a dimension (stocks, indexes): each batch
    rewrites the table. Because the stream's state holds the winning row of
    every key across batches, the rows upserted are always the current
    winners, whichever batch their rivals arrived in.
    """
    from ..operators.tables import upsert_by_key

    def write(batch: DataFrame, batch_id: int) -> None:
        source = stream_batch(batch, batch_id)
        if is_stored(store, table, source):
            return
        current = store.read(table, target_schema)
        store.replace(table, upsert_by_key(current, transform(batch), list(keys)), batch=source)
    return write
