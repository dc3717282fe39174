"""Shared fixtures for the Spark session and test data."""

import pytest
from pyspark.sql import SparkSession

from aerolake.operators.joins import BROADCAST_LIMIT_SETTING
from aerolake.session import settings
from aerolake.sources.lake import Lake
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    java = session.sparkContext._jvm.java
    java.lang.System.setProperty("derby.stream.error.file", str(base_dir / "derby.log"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return data_folder("sf0.01")


@pytest.fixture
def lake(spark):
    return Lake.temporary(spark)


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins to exercise the shuffle code paths."""
    conf = {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, conf):
        yield


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join_strategy(request):
    if request.param == "shuffle":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture(autouse=True)
def job_reports(caplog):
    """Capture job logs at INFO level so tests can assert on them."""
    caplog.set_level("INFO", logger="aerolake")
