import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from counterfoil.operators.core.slices import SLICE_ROWS_SETTING
from counterfoil.session import build_session
from tests.building import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "counterfoil tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many distinct, short-lived query plans, so C2 JIT compilation is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            # A fractional UTC offset (+05:30) exposes date arithmetic that depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Return a function that resolves the sample extract directory for a scale factor such as `sf0.01`."""
    return lambda scale: str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture
def extract(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes rows to an extract and returns its directory. Omitted tables are empty."""
    counter = count()
    return lambda **tables: write_extract(tmp_path / f"extract-{next(counter)}", tables)


@pytest.fixture
def work_dir(tmp_path: Path) -> str:
    return str(tmp_path / "work")


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session config, and restore the original values after the test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def slice_at(settings: Callable[[dict], None]) -> Callable[[int], None]:
    """Return a function that lowers the oversized-group row threshold, so small inputs exercise skew handling."""
    return lambda threshold: settings({SLICE_ROWS_SETTING: threshold})
