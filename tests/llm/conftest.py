import pytest

#: Columns that documents may carry besides those an operator reads, named like its own.
EXTRA = "n_words long, part int, row long, placed string, mix string, size long, root long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with ids from 0, one source, and extra columns of clashing names."""

    def make(texts, ids=None, sources=None):
        ids = ids or range(len(texts))
        sources = sources or ["web"] * len(texts)
        rows = [(i, t, s, *[None] * 7) for i, t, s in zip(ids, texts, sources)]
        return spark.createDataFrame(rows, f"doc_id long, text string, source string, {EXTRA}")

    return make
