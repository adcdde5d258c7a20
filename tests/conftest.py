import pytest
from pyspark.sql import SparkSession

from kerbflow.session import default_settings
from kerbflow.sizing import BLOCK_SETTING, TASK_ROWS_SETTING
from tests.awkward import write_edge_case_tables, write_tables
from tests.support import FakeBroker, sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in an unusual time zone, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    """Return the path to a sample dataset large enough for meaningful accuracy checks."""
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def broker(tmp_path):
    return FakeBroker(tmp_path / "log")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "root")


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and lower the hot-key threshold so small inputs use the large-input code paths."""
    with default_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", TASK_ROWS_SETTING: "5"}
    ):
        yield


@pytest.fixture(params=[40, 900], ids=["narrow-blocks", "wide-blocks"])
def any_block_width(spark, request):
    spark.conf.set(BLOCK_SETTING, request.param)
    yield
    spark.conf.unset(BLOCK_SETTING)
