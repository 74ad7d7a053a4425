import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starsift import settings
from tests import odd_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # On tables this small, codegen and call-site tracking dominate the runtime.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a data directory in which every table except ``encoder_weights`` is empty."""
    tables = odd_tables.build()
    empty_tables = {
        name: rows if name == "encoder_weights" else [] for name, rows in tables.items()
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, str], None]]:
    """Provide a function that overrides a Spark config for the duration of a test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            settings.overridden(spark, key, value)
        )


@pytest.fixture
def set_limit(set_conf) -> Callable[[settings.IntSetting, int], None]:
    """Provide a function that overrides a size limit for the duration of a test."""
    return lambda limit, value: set_conf(limit.key, str(value))


@pytest.fixture
def tight_limits(set_limit) -> None:
    """Lower the size limits so that small tables exercise the code paths for very large groups."""
    for limit, value in odd_tables.LOW_LIMITS.items():
        set_limit(limit, value)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    """Parametrize over the sample data with default limits and edge-case data with low limits."""
    if request.param == "odd":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(f"{request.param}_dir")
