import math
import os
import tempfile

import duckdb
import pytest

from sparkfold.session import build_session, ensure_checkpoint_dir

# Tables a DuckDB comparison may reference.
TABLES = ["passengers", "manifest_files", "changelog_lines", "matrices", "cell_draws",
          "run_stats", "product_runs", "job_updates", "customer", "lineitem", "documents",
          "document_changes", "staged_files"]


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "sparkfold-tests", shuffle_partitions=8,
                            extra_conf={"spark.driver.memory": "4g"})
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="sparkfold-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(root: str, sql: str):
    con = duck(root)
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same(df, root, sql):
    got = rows_of(df)
    want = sql_rows(root, sql)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
