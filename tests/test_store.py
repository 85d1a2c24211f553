"""Write round trips of the table store in a fresh folder."""

import pytest
from pyspark.sql import functions as F

SCHEMA = "k string, v long"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_append_then_replace_round_trip(spark, store):
    assert store.read("t", None) is None and store.version("t") == 0
    store.append("t", spark.createDataFrame([("a", 1)], SCHEMA))
    store.append("t", spark.createDataFrame([("b", 2)], SCHEMA))
    assert _rows(store.read("t")) == [("a", 1), ("b", 2)] and store.version("t") == 2
    # A replace may read the table it replaces.
    store.replace("t", store.read("t").withColumn("v", F.col("v") * 10))
    assert _rows(store.read("t")) == [("a", 10), ("b", 20)] and len(store.segments("t")) == 1


def test_commit_race_has_one_winner(spark, store):
    store.append("t", spark.createDataFrame([("a", 1)], SCHEMA))
    version, commit = store._latest_commit("t")
    store._commit("t", version + 1, commit["segments"], {})
    with pytest.raises(Exception):
        store._commit("t", version + 1, commit["segments"], {})


def test_facts_and_batches_are_recorded(spark, store):
    store.append("t", spark.createDataFrame([("a", 1)], SCHEMA), batch=("s", 4),
                 meta=lambda seg, prev: {"rows": str(seg.count())})
    assert store.last_batch("t", "s") == 4 and store.meta("t") == {"rows": "1"}


def test_uncommitted_segment_is_invisible(spark, store):
    store.append("t", spark.createDataFrame([("a", 1)], SCHEMA))
    store._write_segment("t", spark.createDataFrame([("b", 2)], SCHEMA))
    assert _rows(store.read("t")) == [("a", 1)]


def test_half_written_commit_does_not_stop_later_ones(spark, store):
    """Made-up damage: a commit file that a stopped writer left without its end."""
    store.append("t", spark.createDataFrame([("a", 1)], SCHEMA), batch=("s", 0))
    out = store._fs.create(store._Path(f"{store.root}/t/_commits/0000000002"), False)
    out.write(bytearray(b"seg-lost\n"))
    out.close()
    assert _rows(store.read("t")) == [("a", 1)]
    store.append("t", spark.createDataFrame([("b", 2)], SCHEMA))
    assert _rows(store.read("t")) == [("a", 1), ("b", 2)]
    store.replace("t", store.read("t").where("v = 2"), batch=("other", 7))
    assert _rows(store.read("t")) == [("b", 2)]
    assert store.last_batch("t", "s") == 0 and store.last_batch("t", "other") == 7
