import os

import pytest
from pyspark.sql import SparkSession

from focuslake.operators.ordered import HOT_KEY_ROWS_SETTING
from focuslake.session import RECOMMENDED_SETTINGS
from focuslake.sources.warehouse import Warehouse
from tests.builders import write_tables
from tests.messy_data import MessyTableGenerator

pytest.register_assert_rewrite("tests.support")

DATASETS = {
    "sample": "data_dir",
    "messy": "messy_dir",
    "hot": "messy_dir",
    "empty": "empty_dir",
}


@pytest.fixture(scope="session")
def spark():
    """Create a local session. It uses a non-UTC time zone because no result may depend on the zone."""
    settings = {
        **RECOMMENDED_SETTINGS,
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    return SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole keys", "split keys"])
def both_scan_modes(request, configure):
    """Run the test twice: with default settings, and with the hot-key threshold lowered to 1 row."""
    if request.param == "split keys":
        configure({HOT_KEY_ROWS_SETTING: "1"})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), MessyTableGenerator(seed=1).all()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def dataset(request, configure):
    """Return the directory of input tables for an end-to-end query test.

    ``sample`` is the supplied data and ``messy`` is synthetic. ``hot`` is ``messy`` with the most
    frequent keys split into blocks regardless of their row count.
    """
    if request.param == "hot":
        configure({HOT_KEY_ROWS_SETTING: "1"})
    fixture_name = DATASETS.get(request.param)
    return request.getfixturevalue(fixture_name) if fixture_name else request.param


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help=f"check all whole queries on one of {', '.join(DATASETS)}, or on a folder of tables",
    )


def pytest_generate_tests(metafunc):
    if "dataset" in metafunc.fixturenames:
        marker = metafunc.definition.get_closest_marker("datasets")
        default_datasets = marker.args if marker else ("messy",)
        selected_datasets = (
            metafunc.config.getoption("--dataset", None) or default_datasets
        )
        metafunc.parametrize("dataset", selected_datasets, indirect=True)
