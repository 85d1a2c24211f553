"""Stored tables as Parquet folders with an atomic commit log.

Plain Parquet has no transactions, and overwriting a path that the same plan
reads destroys it. Each write therefore lands in a new segment folder, and a
table's content is the set of segments named by its newest complete commit
file. Appends add a segment; replaces and upserts name one new segment; a
rewrite exchanges some segments for new ones and leaves the others. A job
that stops before its commit leaves the table as it was, so cursors never move
past rows that were not written, and a restart repeats the whole write.

A commit file is written under a temporary name and then renamed without
overwriting, so it is complete from the moment it exists, and of two writers of
one version only the first succeeds. Both steps go through Hadoop's file API, so
the folder may live on HDFS or a shared POSIX mount.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "_commits"
_END = "#end"
_META = "meta."
_BATCH = "batch."


class TableStore:
    """A folder of stored tables, each made of committed Parquet segments."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)
        self._files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._conf)

    # ------------------------------------------------------------------ reading
    def _commit_dir(self, table: str):
        return self._Path(f"{self.root}/{table}/{_COMMITS}")

    def _read_text(self, path) -> str:
        stream = self._fs.open(path)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(
                self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def _latest_commit(self, table: str) -> tuple[int, dict]:
        """(version, commit) of the newest complete commit; (0, empty) if none.

        ``next`` is the version that a further commit takes. It lies above every
        file in the folder, a damaged one included.
        """
        cdir = self._commit_dir(table)
        empty = {"segments": [], "batches": {}, "meta": {}, "next": 1}
        if not self._fs.exists(cdir):
            return 0, empty
        versions = sorted(
            (int(st.getPath().getName()) for st in self._fs.listStatus(cdir)
             if st.getPath().getName().isdigit()),
            reverse=True,
        )
        for v in versions:
            text = self._read_text(self._Path(f"{cdir.toString()}/{v:010d}"))
            lines = text.split("\n")
            if lines and lines[-1] == _END:
                batches = {}
                segments = []
                meta = {}
                for ln in lines[:-1]:
                    if ln.startswith(_BATCH):
                        stream, _, number = ln[len(_BATCH):].rpartition("=")
                        batches[stream] = int(number)
                    elif ln.startswith(_META):
                        k, _, val = ln[len(_META):].partition("=")
                        meta[k] = val
                    elif ln:
                        segments.append(ln)
                return v, {"segments": segments, "batches": batches, "meta": meta,
                           "next": versions[0] + 1}
        return 0, empty | {"next": max([0, *versions]) + 1}

    def version(self, table: str) -> int:
        """Number of the newest complete commit (0 for a table never written)."""
        return self._latest_commit(table)[0]

    def segments(self, table: str) -> list[str]:
        """Segment folders of the newest commit, oldest first."""
        return list(self._latest_commit(table)[1]["segments"])

    def meta(self, table: str) -> dict[str, str]:
        """Key-value facts the newest commit recorded about the table."""
        return self._latest_commit(table)[1]["meta"]

    def exists(self, table: str) -> bool:
        return self._latest_commit(table)[0] > 0

    def last_batch(self, table: str, stream: str) -> int | None:
        """The last batch of a stream that the table holds, if any."""
        return self._latest_commit(table)[1]["batches"].get(stream)

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The committed rows of ``table``. A table never written reads as an
        empty frame of ``schema``, or None when no schema is given."""
        return self.read_segments(table, self.segments(table), schema)

    def read_segments(self, table: str, segments: list[str], schema: T.StructType | None = None
                      ) -> DataFrame | None:
        """The rows of some segments, which may be those of an earlier commit."""
        paths = [f"{self.root}/{table}/{s}" for s in segments]
        if not paths:
            return None if schema is None else self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    # ------------------------------------------------------------------ writing
    def _write_segment(self, table: str, df: DataFrame, partition_by=None) -> str:
        name = f"seg-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{table}/{name}")
        return name

    def _commit(self, table: str, version: int, segments: list[str],
                batches: dict[str, int], meta: dict | None = None):
        cdir = self._commit_dir(table)
        self._fs.mkdirs(cdir)
        path = self._Path(f"{cdir.toString()}/{version:010d}")
        draft = self._Path(f"{cdir.toString()}/_draft-{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        try:
            body = "".join(f"{s}\n" for s in segments)
            body += "".join(f"{_BATCH}{k}={v}\n" for k, v in batches.items())
            body += "".join(f"{_META}{k}={v}\n" for k, v in (meta or {}).items())
            body += _END
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        # Renaming without overwriting fails if another writer took this version.
        kind = self.spark._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename")
        options = self.spark._jvm.java.lang.reflect.Array.newInstance(kind, 1)
        options[0] = kind.getEnumConstants()[0]  # NONE
        self._files.rename(draft, path, options)

    def _segment(self, table: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}/{name}")

    def append(self, table: str, df: DataFrame, batch: tuple[str, int] | None = None,
               meta=None) -> str:
        """Add ``df``'s rows to ``table`` in one commit.

        ``meta`` is a dict, or a function from (the written segment, the
        previous commit's facts) to a dict, recorded with the commit. ``batch``
        names the stream and its batch that the rows come from. Returns the new
        segment's name.
        """
        _, commit = self._latest_commit(table)
        seg = self._write_segment(table, df)
        facts = meta(self._segment(table, seg), commit["meta"]) if callable(meta) else meta
        self._commit(table, commit["next"], commit["segments"] + [seg],
                     commit["batches"] | dict([batch] if batch else []), facts)
        return seg

    def replace(self, table: str, df: DataFrame, batch: tuple[str, int] | None = None,
                partition_by=None, meta=None) -> str:
        """Make ``df`` the whole content of ``table`` in one commit.

        ``df`` may read the current content of the same table: it is written to
        a new segment before the commit switches over. ``batch`` and ``meta`` are
        as in ``append``. Returns the new segment's name.
        """
        _, commit = self._latest_commit(table)
        seg = self._write_segment(table, df, partition_by)
        facts = meta(self._segment(table, seg), commit["meta"]) if callable(meta) else meta
        self._commit(table, commit["next"], [seg],
                     commit["batches"] | dict([batch] if batch else []), facts)
        return seg

    def rewrite(self, table: str, segments: list[str], df: DataFrame, by: str, meta=None) -> list[str]:
        """Put ``df`` in the place of some segments, in one commit; the other segments stay as they are.

        Each value of the column ``by`` gets a segment of its own, and the column is not stored.
        ``df`` may read the segments it replaces. ``meta`` is as in ``append``. Returns the new
        segments' names.
        """
        _, commit = self._latest_commit(table)
        gone = set(segments)
        if not gone <= set(commit["segments"]):
            raise RuntimeError(f"{table} was replaced while a rewrite of it was prepared")
        folder = self._write_segment(table, df, [by])
        parts = [st.getPath().getName() for st in self._fs.listStatus(self._Path(f"{self.root}/{table}/{folder}"))
                 if st.isDirectory()]
        new = [f"{folder}/{part}" for part in sorted(parts)]
        facts = meta(self._segment(table, folder), commit["meta"]) if callable(meta) else meta
        kept = [s for s in commit["segments"] if s not in gone]
        self._commit(table, commit["next"], kept + new, commit["batches"], facts)
        return new

    def segment_of_row(self) -> Column:
        """The segment that a row of ``read`` comes from."""
        return F.regexp_extract("_metadata.file_path", r"/(seg-[0-9a-f]{32}(/[^/=]+=[^/]+)?)/[^/]+$", 1)
