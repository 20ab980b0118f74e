import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from monthcast.model.forecaster import GBT_PARAMS
from monthcast.plans import forecast_jobs
from monthcast.session import local_session

FEW_TREES = GBT_PARAMS | {"maxIter": 3}
TABLES = ("order_lines", "store_ledger", "scoring_requests")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    s = local_session(cores=4, shuffle_partitions=8, app="monthcast-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return f"{data_root()}/sf0.01"


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def run(spark, sf_small):
    """A small model in place of the one that jobs on the small tables would train."""
    key = forecast_jobs.run_key(spark, sf_small)
    before = forecast_jobs._RUNS.get(key)
    forecast_jobs._RUNS[key] = forecast_jobs.train(spark, sf_small, params=FEW_TREES)
    yield forecast_jobs._RUNS[key]
    forecast_jobs._RUNS.pop(key)
    if before:
        forecast_jobs._RUNS[key] = before
