"""Shared Spark session and input folders for the tests."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
TABLES = ["weblog", "order_lines", "rating_lines", "user_factors", "item_factors"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def rows(pdf, ndigits: int = 9) -> list[tuple]:
    """Order-insensitive, float-rounded rows of a pandas frame."""
    import datetime as dt
    import math

    import pandas as pd

    def norm(v):
        if isinstance(v, (dt.date, pd.Timestamp)):
            if not isinstance(v, dt.datetime):
                v = dt.datetime(v.year, v.month, v.day)
            return pd.Timestamp(v).isoformat()
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, ndigits)
        if hasattr(v, "tolist"):
            v = v.tolist()
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        return v if v is None else str(v)

    return sorted((tuple(norm(x) for x in r) for r in pdf.itertuples(index=False)), key=repr)
