import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from citescope.jobs.run import Run
from citescope.periods import SNAPSHOT
from citescope.session import build_session, session_settings
from citescope.sources.inputs import Inputs
from citescope.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables
from tests.rows import write_tables
from tests.runs import LOADED_AT

# Disable auto-broadcast and partition coalescing so small test data exercises the cluster-scale query plans.
CLUSTER_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The suite compiles thousands of generated classes in one JVM.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parent.parent),
        }
    )
    session.sparkContext.setLogLevel("FATAL")
    # Calling `observe`, as every citation export does, makes the session unserialisable. Run all tests in that state.
    session.range(1).observe(Observation(), F.count("*")).collect()
    return session


@pytest.fixture(params=["small", "cluster"])
def either_plan(request, spark) -> Iterator[None]:
    with session_settings(
        spark, CLUSTER_PLAN_CONF if request.param == "cluster" else {}
    ):
        yield


@pytest.fixture
def cluster_plans(spark) -> Iterator[None]:
    with session_settings(spark, CLUSTER_PLAN_CONF):
        yield


@pytest.fixture(scope="session")
def small_tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def medium_tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture
def new_run(spark, tmp_path):
    def build_run(input_rows: dict, **options) -> Run:
        inputs = Inputs(spark, write_tables(tmp_path / "inputs", **input_rows))
        return Run(
            inputs,
            Warehouse(spark, tmp_path / "warehouse"),
            SNAPSHOT,
            load_date=LOADED_AT,
            **options
        )

    return build_run
