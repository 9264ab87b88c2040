import pytest

from cohortlake.plans import querylog as Q
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_view_matches_sql(spark, request, scale):
    base = request.getfixturevalue(scale)
    assert_same(Q.query_log_flatten_job(spark, base), duck(base), Q.QUERY_LOG_VIEW_SQL)


def test_unreadable_metadata_gives_nulls(spark):
    # Made-up audit entries for the test.
    rows = [("2025-01-01 00:00:00", "a", ("bigquery_resource",), (("u@x",), "Query", '{"jobChange": {"job": {"jobConfig": '
             '{"queryConfig": {"query": "select 1\\nfrom t", "priority": "BATCH"}}, "jobStats": {"queryStats": '
             '{"referencedTables": ["t"], "totalBilledBytes": "2500000"}}}}}')),
            ("2025-01-01 00:00:01", "b", ("r",), ((None,), "Insert", '{"jobChange": ')),
            ("2025-01-01 00:00:02", "c", ("r",), ((None,), "jobservice.jobcompleted", None))]
    schema = ("timestamp string, insertId string, resource struct<type: string>, protopayload_auditlog struct<"
              "authenticationInfo: struct<principalEmail: string>, methodName: string, metadataJson: string>")
    df = spark.createDataFrame(rows, schema).withColumn("timestamp", __import__("pyspark.sql.functions", fromlist=["col"]).col("timestamp").cast("timestamp"))
    out = {r.insert_id: r for r in Q.flatten_query_log(df).collect()}
    assert set(out) == {"a", "b"}
    assert out["a"].query == "select 1\nfrom t" and out["a"].querytype == "BATCH"
    assert out["a"].ref_tables == '["t"]' and out["a"].mb_billed == 2.5
    assert out["b"].query is None and out["b"].mb_billed is None
