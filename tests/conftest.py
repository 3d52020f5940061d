import os
from pathlib import Path

import pytest

from tests import odd_snapshot
from tripledger.plans.lake import Lake
from tripledger.session import build_session
from tripledger.sources.files import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": f"local[{os.environ.get('TEST_CPUS', '*')}]",
            "spark.sql.shuffle.partitions": "8",
            # Pin parallelism so that partitioning tests do not depend on the number of cores.
            "spark.default.parallelism": "8",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            # Disable the C2 JIT compiler: its overhead does not pay off for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
                " -Djdk.lang.Process.launchMechanism=VFORK"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a snapshot of about ten thousand realistic trips."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Path to a small snapshot with mostly dirty rows and a few hot keys."""
    return odd_snapshot.write(tmp_path_factory.mktemp("odd"), rows=400)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return odd_snapshot.write(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(Folder(spark, tmp_path))
