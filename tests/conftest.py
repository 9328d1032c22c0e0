from __future__ import annotations

import os
import shutil
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import chdir
from pathlib import Path

import pyarrow as pa
import pytest

from showtally import settings
from showtally.registry import discover_queries
from tests.odd_tables import generate_edge_case_tables
from tests.support import run_sql, write_tables

# Thresholds low enough for a few rows to exercise the code paths for large and skewed data. The
# time zone has a daylight saving transition (spring forward) within the reporting history.
LOW_THRESHOLD_CONF = {
    settings.BROADCAST_ROWS.key: "3",
    settings.BROADCAST_VECTORS.key: "7",
    settings.HOT_KEY_ROWS.key: "5",
    settings.SHARD_ROWS.key: "400",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Start outside the repository so Python workers cannot import this package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = settings.build_session("showtally tests", local_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def cramped(spark):
    with settings.overridden(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["roomy", "cramped"])
def any_limits(request):
    if request.param == "cramped":
        request.getfixturevalue("cramped")


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def datasets(spark, data_root, tmp_path_factory) -> dict[str, str]:
    """Map each dataset name to its folder of input tables."""
    folder = tmp_path_factory.mktemp("tables")
    synthetic_datasets = {
        "odd": write_tables(folder / "odd", **generate_edge_case_tables()),
        "empty": write_tables(folder / "empty"),
    }
    for path in synthetic_datasets.values():
        shutil.copy(data_root / "sf0.01/sentence_models.parquet", path)
    return {
        "sf0.01": str(data_root / "sf0.01"),
        "sf0.1": str(data_root / "sf0.1"),
        **synthetic_datasets,
    }


@pytest.fixture(scope="module")
def started_queries(request, spark, datasets):
    """Submit the registered queries used by a module's tests to a thread pool.

    Small queries spend most of their time waiting on sequential stages, so they run well
    concurrently. The edge-case dataset (``odd``) runs with ``LOW_THRESHOLD_CONF``.
    """

    def run_query(query: str, dataset: str) -> pa.Table:
        session = spark.newSession()
        for key, value in LOW_THRESHOLD_CONF.items() if dataset == "odd" else ():
            session.conf.set(key, value)
        return discover_queries()[query](session, datasets[dataset]).toArrow()

    cases = [
        (item.callspec.params["query"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module and "outcome" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in dict.fromkeys(cases)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(started_queries, query, dataset) -> Future:
    """Return the future for the test's ``query`` on its ``dataset``."""
    return started_queries[query, dataset]


@pytest.fixture
def ask(datasets, dataset, outcome):
    """Return a function that runs DuckDB SQL on the input tables and the query output (``result``)."""
    return lambda sql: run_sql(
        sql, datasets[dataset], result=outcome.result()
    ).to_pylist()
