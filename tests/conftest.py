import os
from pathlib import Path

import pytest

from sparkmon.operators.grouping import BROADCAST_ROWS_SETTING
from sparkmon.operators.ordered import SLICE_ROWS_SETTING
from sparkmon.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth its overhead on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def crowded(spark):
    """A session with low slicing and broadcast thresholds, so small inputs exercise the large-data code paths."""
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "10")
    session.conf.set(BROADCAST_ROWS_SETTING, "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    return session


@pytest.fixture(params=["spark", "crowded"])
def either(request):
    """Parametrize a test over the default and low-threshold sessions."""
    return request.getfixturevalue(request.param)


def _tables(size: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


@pytest.fixture(scope="session")
def small_dir():
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """A directory containing all synthetic test tables."""
    return made_up.write(tmp_path_factory.mktemp("odd"), **made_up.TABLES)
