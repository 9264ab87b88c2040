"""Shared fixtures: one local Spark session and DuckDB checks over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from cohortlake.session import build_session

TABLES = [
    "app_events", "billing_events", "subscription_statuses", "attribution_touches",
    "ad_campaign_reports", "ad_adgroup_reports", "ad_keyword_reports", "raw_ad_reports",
    "billing_exports", "audit_log", "keyword_ranks",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cohortlake-test-")
    session = build_session("cohortlake-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


def duck(base: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql, columns):
    rel = con.execute(f"select {', '.join(columns)} from ({sql}) q").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rel), key=repr)


def assert_same(df, con, sql):
    got = spark_rows(df)
    want = duck_rows(con, sql, [f'"{c}"' for c in df.columns])
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
