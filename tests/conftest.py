import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from stowledger.session import build_session
from stowledger.sources.catalog import Catalog
from stowledger.sources.scratch import SHARED_FOLDER_CONFIG_KEY
from tests.support.messy import generate_messy_tables
from tests.support.tables import SMALL_CATALOG, SMALL_INVENTORY, write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    # Both time zones are non-UTC and observe DST, which exposes any timestamp conversion.
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -Duser.timezone=Europe/Berlin",
        "spark.buffer.pageSize": "1m",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("stowledger-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_CONFIG_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Callable[[str], str]:
    """Return a function that maps a scale factor, such as 'sf0.01', to its generated data directory."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("small"),
        **SMALL_CATALOG,
        fileset_inventory=SMALL_INVENTORY,
    )


@pytest.fixture(scope="session")
def messy_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def data_with(tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new data directory; all other tables are written empty."""
    dir_counter = count()
    return lambda **tables: write_tables(
        tmp_path / f"data-{next(dir_counter)}", **tables
    )


@pytest.fixture
def catalog_with(spark, data_with) -> Callable[..., Catalog]:
    return lambda **tables: Catalog.from_folder(spark, data_with(**tables))


@pytest.fixture
def configured(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def configure(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)
