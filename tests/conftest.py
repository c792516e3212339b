import os
import tempfile

import pytest

from cardwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="cardwatch-tests", shuffle_partitions=4, extra={
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    })
    if not (s.conf.get("spark.checkpoint.dir", None) or s.sparkContext.getCheckpointDir()):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardwatch-tests-", dir="/tmp"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_root):
    return os.path.join(data_root, "sf0.001")
