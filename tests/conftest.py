import os
from uuid import uuid4

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit, udf

from kithdex import settings
from kithdex.plans import scratch
from kithdex.plans.scratch import scratch_scope
from kithdex.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "kithdex-tests",
        # Allow one retry per task, since a cluster also retries failed tasks.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    with scratch_scope(session):
        yield session


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.TABLES)


@pytest.fixture(scope="class")
def as_if_large(spark):
    """Lower the thresholds so that a few dozen rows exercise the hot-key and large-input paths."""
    conf = {
        settings.HOT_KEY_ROWS.key: 25,
        settings.SMALL_INPUT_BYTES.key: 0,
        settings.INLINE_SET_SIZE.key: 8,
        settings.LARGE_GROUP_SIZE.key: 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key in conf:
        spark.conf.unset(key)


class FailureInjector:
    """Fails Spark tasks on their first attempt and counts the injected failures."""

    def __init__(self, marker_dir, monkeypatch):
        self._folder = marker_dir
        self._monkeypatch = monkeypatch

    def __len__(self) -> int:
        return len(list(self._folder.iterdir()))

    def _failing_once(self, df):
        marker_dir = self._folder

        @udf("boolean")
        def fail_first_attempt(_):
            if TaskContext.get().attemptNumber() == 0:
                (marker_dir / uuid4().hex).touch()
                raise OSError("a failure that is made up for the test")
            return True

        return df.filter(fail_first_attempt.asNondeterministic()(lit(0)))

    def inject(self, module=scratch, function_name="_write_and_read"):
        """Patch a function so that the tasks computing its first argument fail once.

        By default, this affects every scratch table write.
        """
        original = getattr(module, function_name)

        def patched(df, *args, **kwargs):
            return original(self._failing_once(df), *args, **kwargs)

        self._monkeypatch.setattr(module, function_name, patched)


@pytest.fixture
def failures(tmp_path_factory, monkeypatch) -> FailureInjector:
    return FailureInjector(tmp_path_factory.mktemp("failures"), monkeypatch)
