import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from marketframe.session import build_session

    s = build_session("local[4]", app_name="marketframe-tests", shuffle_partitions=4,
                      checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"),
                      extra_conf={"spark.ui.showConsoleProgress": "false"})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def mid_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture()
def store(spark):
    from marketframe.session import new_run_folder
    from marketframe.sources.store import TableStore

    return TableStore(spark, new_run_folder(spark, "test"))
