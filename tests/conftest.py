import os

import pytest
from pyspark.sql import SparkSession

from careroll.operators import skew
from careroll.sources.workspace import Workspace
from tests.odd_tables import make_edge_case_tables
from tests.support import SCHEMAS, save_tables, table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone far from UTC, with DST, to expose any dependence on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .appName("careroll-tests")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return save_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables(spark))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    tables = {name: table(spark, name, []) for name in SCHEMAS}
    return save_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def workspace(spark):
    return Workspace.scratch(spark)


@pytest.fixture
def no_broadcasts(monkeypatch, set_conf):
    """Disable broadcast joins and treat keys with more than 10 rows as hot keys."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf(skew.ROWS_PER_PARTITION_KEY, "10")


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
