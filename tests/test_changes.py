"""Published changes turn the earlier tables into the later ones."""

import datetime as dt

from marketframe import jobs
from marketframe.plans import changes, loads
from marketframe.schemas import KEYS, STORED_TABLES


def _rows(store, table):
    rows = {}
    for row in loads.read_stored(store, table).collect():
        key = "|".join(str(row[c]) for c in KEYS[table])
        rows.setdefault(key, []).append(tuple(row[c] for c in row.__fields__ if c != "id"))
    return {key: sorted(found, key=repr) for key, found in rows.items()}


def test_changes_lead_from_one_refresh_to_the_next(spark, data_root):
    feeds = jobs.feeds_of(spark, f"{data_root}/odd")
    store = jobs.new_store(spark, "test_changes")
    loads.refresh_all(store, feeds, dt.date(2025, 7, 1))
    first = changes.publish_changes(store)
    before = {table: _rows(store, table) for table in STORED_TABLES}
    assert {row.change for row in first.collect()} == {"insert"}
    assert first.count() == sum(len(found) for rows in before.values() for found in rows.values())
    loads.refresh_all(store, feeds, dt.date(2025, 12, 31))
    published = changes.publish_changes(store)
    kinds = set()
    for table in STORED_TABLES:
        state, after = dict(before[table]), _rows(store, table)
        for row in store.read(f"{table}_changes").collect():
            values = tuple(row[c] for c in row.__fields__ if c not in ("key_value", "change"))
            kinds.add(row.change)
            if row.change == "delete":
                del state[row.key_value]
            elif row.change == "update":
                assert state[row.key_value] != [values]
                state[row.key_value] = [values]
            else:
                assert table == "forecasts" or row.key_value not in state
                state[row.key_value] = sorted([*state.get(row.key_value, []), values], key=repr)
        assert state == after, table
    assert {"insert", "update"} <= kinds and published.count() > 0
    loads.refresh_all(store, feeds, dt.date(2025, 12, 31))
    assert changes.publish_changes(store).collect() == []
