from contextlib import chdir

import pytest

from tests import fakes
from tests.helpers import LARGE_INPUT_CONF, append_parquet_file, get_test_data_dir
from tests.odd_tables import EdgeCaseTables
from vivabench.session import local_session, settings
from vivabench.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Tests run many small query plans once each, so limiting the JIT to the C1 compiler is faster.
    jvm_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Mimic a cluster: failed tasks are retried once, and the package is not importable from their working directory.
    with chdir(tmp_path_factory.mktemp("executors")):
        session = local_session("*,2", jvm_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_rows():
    tables = EdgeCaseTables(seed=1)
    return {name: getattr(tables, name)() for name in SCHEMAS}


@pytest.fixture(scope="session")
def odd_dir(spark, odd_rows, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_rows.items():
        append_parquet_file(output_dir, name, rows[::2])
        append_parquet_file(output_dir, name, rows[1::2])
    return str(output_dir)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def few_tasks(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def calls(tmp_path):
    return fakes.CallLog(tmp_path / "calls.jsonl")


@pytest.fixture(params=["odd", "given"])
def data_dir(request):
    """Return the synthetic edge-case dataset with large-input settings, or the provided dataset with defaults."""
    if request.param == "given":
        return get_test_data_dir()
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir")
