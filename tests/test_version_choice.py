"""Version choice against the rule it implements: a stable ascending sort on
(end date, version with NULLs last), then the last row per key wins."""

from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.operators.dedup import keep_last_version

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["20200331", "20200630"]),
              st.sampled_from([None, "0", "1", "2"])),
    min_size=1, max_size=12)


def _expected(rows):
    # rows: (ts_code, end_date, flag, seq) in arrival order
    ordered = sorted(rows, key=lambda r: (r[1], r[2] is None, r[2] or "", r[3]))
    last = {}
    for r in ordered:
        last[(r[0], r[1])] = r[3]
    return last


@settings(max_examples=25, deadline=None)
@given(rows_strategy)
def test_matches_sort_then_keep_last(spark, rows):
    with_seq = [(c, e, f, i) for i, (c, e, f) in enumerate(rows)]
    df = spark.createDataFrame(with_seq, "ts_code string, end_date string, update_flag string, _seq long")
    got = {(r.ts_code, r.end_date): r._seq
           for r in keep_last_version(df, ["ts_code", "end_date"], "update_flag").collect()}
    assert got == _expected(with_seq)
