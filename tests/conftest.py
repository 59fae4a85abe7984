import os

import pytest

from newsgraph import settings
from newsgraph.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import spark_settings


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone far from UTC to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), rows=400)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds so small tables exercise the code paths for large, skewed tables."""
    conf = {
        settings.BROADCAST_BYTES: "0",
        settings.ROWS_PER_KEY: "3",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(spark, conf):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run a test once with the default size thresholds and once with those of ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
