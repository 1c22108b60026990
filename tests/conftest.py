import glob
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("podium-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf():
    return f"{DATA}/sf0.01"


@pytest.fixture(scope="session")
def odd():
    return f"{DATA}/odd"


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con.execute(sql).fetchall()


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return value
        return round(value, digits)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def canonical(rows, digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    return sorted((tuple(_norm(v, digits) for v in row) for row in rows), key=repr)


def same_rows(spark_rows, expected_rows, digits: int = 6) -> bool:
    return canonical(spark_rows, digits) == canonical(expected_rows, digits)
