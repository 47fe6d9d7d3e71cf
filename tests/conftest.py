import os
import uuid
from contextlib import contextmanager

import pytest

from skillatlas.clustering import points
from skillatlas.operators import changes, learning, snapshots
from skillatlas.plans import pairs
from skillatlas.session import build_session
from tests.builders import make_edge_case_tables, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def setting(spark):
    """Return a context manager that temporarily overrides a Spark SQL config value."""

    @contextmanager
    def override_conf(key: str, value: str):
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)

    return override_conf


@pytest.fixture
def no_broadcast(setting):
    """Disable automatic broadcast joins to force the shuffle joins used on large inputs."""
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def as_if_large(no_broadcast, monkeypatch):
    """Force shuffle joins and lower size thresholds so small inputs take the large-data code paths."""
    monkeypatch.setattr(pairs, "LARGE_HOLDER_ROWS", 10)
    monkeypatch.setattr(changes, "STEPS_PER_TIMELINE", 2)
    monkeypatch.setattr(learning, "STEPS_PER_WORD", 2)
    monkeypatch.setattr(snapshots, "UPLOADS_PER_CONDITION", 1)
    monkeypatch.setattr(points, "PARTIAL_SUMS", 0)


@pytest.fixture
def mounted(spark, tmp_path):
    """Yield a ViewFS URI for ``tmp_path`` that resolves only through the session's mount table."""
    mount_table = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark.conf.set(link_key, tmp_path.as_uri())
    yield f"viewfs://{mount_table}/data"
    spark.conf.unset(link_key)
