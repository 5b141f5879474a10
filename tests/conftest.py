import os
from pathlib import Path

import pytest

from stallbook.operators.ordered import HOT_GROUP_SETTING
from stallbook.session import build_session
from stallbook.sources.warehouse import Warehouse
from tests import builders, chaos


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On inputs this small, the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A time zone with DST exposes expressions that convert wall-clock times through the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return a function that maps a scale factor such as ``sf0.01`` to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def chaos_dir(tmp_path_factory):
    """Return the path to a small marketplace dataset with nulls, extreme values, conflicts and duplicates."""
    return builders.write_exports(
        tmp_path_factory.mktemp("chaos"), chaos.generate_marketplace(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_exports(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes the given rows as raw tables and returns their directory."""
    return lambda *rows: builders.write_exports(tmp_path_factory.mktemp("tables"), rows)


@pytest.fixture
def warehouse_of(spark, tables, tmp_path_factory):
    """Return a factory that creates a warehouse seeded with the given rows."""
    return lambda *rows: Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), exports=tables(*rows)
    )


@pytest.fixture
def tiny_hot_groups(spark):
    """Treat groups of more than three rows as hot, so small inputs exercise the skew-handling code path."""
    spark.conf.set(HOT_GROUP_SETTING, "3")
    yield
    spark.conf.unset(HOT_GROUP_SETTING)
