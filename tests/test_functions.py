"""Expressions whose Spark default means something else than the jobs need."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from cohortlake.functions import dates as D
from cohortlake.functions import values as V


def _one(spark, col, schema="x int", row=(1,)):
    return spark.createDataFrame([row], schema).select(col.alias("v")).collect()[0].v


def test_month_boundaries_and_month_arithmetic(spark):
    a, b = dt.datetime(2024, 1, 31, 23, 0), dt.datetime(2024, 2, 1, 0, 30)
    df = spark.createDataFrame([(a, b)], "a timestamp_ntz, b timestamp_ntz")
    row = df.select(D.months_between_boundaries(F.col("a"), F.col("b")).alias("m"),
                    D.add_months(F.col("a"), 1).alias("plus")).collect()[0]
    assert row.m == 1
    assert row.plus == dt.datetime(2024, 2, 29, 23, 0)


def test_grains(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 15, 13, 0),)], "t timestamp_ntz")
    row = df.select(*[D.trunc_grain(F.col("t"), g).alias(g) for g in ("day", "week", "month", "quarter", "year")]) \
        .collect()[0]
    assert row.day == dt.datetime(2024, 5, 15) and row.week == dt.datetime(2024, 5, 12)
    assert row.month == dt.datetime(2024, 5, 1) and row.quarter == dt.datetime(2024, 4, 1)
    assert row.year == dt.datetime(2024, 1, 1)


def test_values(spark):
    df = spark.createDataFrame([(2.5, -2.5, None, 3)], "a double, b double, c int, d int")
    row = df.select(V.round_to_long(F.col("a")).alias("a"), V.round_to_long(F.col("b")).alias("b"),
                    V.greatest_strict(F.col("c"), F.col("d")).alias("g"),
                    V.nonnull_greatest(F.col("c"), F.col("d")).alias("n")).collect()[0]
    assert (row.a, row.b, row.g, row.n) == (3, -3, None, 3)


def test_hash_unit_matches_duckdb(spark):
    ids = ["abc", "0a11ce00-7e57-4d0e-9bad-c0ffee000001", "ÿ"]
    df = spark.createDataFrame([(i,) for i in ids], "d string")
    got = {r.d: r.u for r in df.select("d", V.hash_unit(F.col("d"), F.lit("7")).alias("u")).collect()}
    con = duckdb.connect()
    for i in ids:
        want = con.execute("select cast(('0x' || substr(md5(? || '|7'), 1, 15)) as ubigint) / 1152921504606846976.0",
                           [i]).fetchone()[0]
        assert abs(got[i] - want) < 1e-15
