import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from grantlens.sources.schemas import TABLE_SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("grantlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="grantlens-test-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of_spark(df):
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]


def same_multiset(a, b):
    from collections import Counter
    return Counter(map(repr, a)) == Counter(map(repr, b))
