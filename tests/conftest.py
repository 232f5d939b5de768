from __future__ import annotations

import os
from functools import partial

import pytest

from tests.odd_tables import build_edge_case_tables
from tests.support import session_settings, write_data_folder
from wordtide import build_session
from wordtide.operators import joins, word_set


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with a large UTC offset and a Turkish locale; neither may affect results."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Duser.language=tr -Duser.country=TR",
            "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
            "spark.log.level": "OFF",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_root):
    return os.path.join(samples_root, "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(samples_root):
    return os.path.join(samples_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path):
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def limit_broadcasts(spark, monkeypatch):
    """Yield a setter for the broadcast byte limit, so small tables use large-table code paths."""
    monkeypatch.setattr(word_set, "MAX_INLINE_WORDS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield partial(monkeypatch.setattr, joins, "MAX_BROADCAST_BYTES")
