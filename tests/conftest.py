import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Spark's Python workers import the library too
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

from retainlift.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="retainlift-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tiny_dir():
    from tests.support import scale_dir
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    from tests.support import scale_dir
    path = scale_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path
