import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from lobbyledger.session import build_session
from lobbyledger.sources.tables import Tables
from tests.awkward import generate_edge_case_tables
from tests.plans import get_query_plan
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The same plans run on several datasets, and codegen costs more than processing the data.
        "spark.sql.codegen.cache.maxEntries": "20000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tables(spark, data_dir):
    return Tables(spark, data_dir)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def spread_out(configure):
    """Disable AQE partition coalescing and automatic broadcast joins to mimic large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the query plan of every DataFrame checkpointed or written during the test."""
    plans = []

    def capture_plan(method, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(get_query_plan(get_df(self)))
            return method(self, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "checkpoint", capture_plan(DataFrame.checkpoint, lambda df: df)
    )
    for name in ("parquet", "csv", "json", "text"):
        method = capture_plan(getattr(DataFrameWriter, name), lambda writer: writer._df)
        monkeypatch.setattr(DataFrameWriter, name, method)
    return plans


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
