from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starmart.session import build_session
from starmart.sources.store import TableStore
from tests.landings import (
    make_edge_case_snapshot,
    make_edge_case_tables,
    make_minimal_tables,
    write_landing,
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings: dict[str, str | None] = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE coalescing, which would merge small shuffles into one task and hide partition boundary bugs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def packed_keys(monkeypatch) -> None:
    """Force foreign key checks to use the code path normally reserved for large dimensions."""
    monkeypatch.setattr("starmart.operators.keysets.MAX_PLAIN_KEYS", 0)


@pytest.fixture(scope="session")
def sample_data() -> Callable[[str], str]:
    """Return a function that maps a scale factor such as `sf0.001` to its sample landing folder."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale: str(Path(root, scale))


@pytest.fixture(scope="session")
def sample(sample_data) -> str:
    return sample_data("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_landing(
        tmp_path_factory.mktemp("awkward"),
        **make_edge_case_tables(),
        **make_edge_case_snapshot(),
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_landing(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the minimal dataset to a landing folder, with optional table overrides."""
    return lambda **overrides: write_landing(
        tmp_path_factory.mktemp("shop"), **make_minimal_tables(**overrides)
    )


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
