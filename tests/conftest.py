import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(scale: str) -> str:
    """Folder of one scale of the bundled tables (TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1)."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from pathlytics.session import build_session
    work = tempfile.mkdtemp(prefix="pathlytics-test-")
    s = build_session("local[4]", 4, extra={"spark.checkpoint.dir": work,
                                            "spark.driver.memory": "4g",
                                            "spark.sql.adaptive.coalescePartitions.enabled": "true"})
    s.sparkContext.setCheckpointDir(work)
    yield s


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return data_dir("sf0.01")
