import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlake.plans import experiments as E
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("job,sql", [(E.experiment_outcomes_job, E.EXPERIMENT_OUTCOMES_SQL),
                                     (E.experiment_variant_summary_job, E.EXPERIMENT_VARIANT_SUMMARY_SQL)])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_matches_sql(spark, request, scale, job, sql):
    base = request.getfixturevalue(scale)
    assert_same(job(spark, base), duck(base), sql)


def test_null_variant_keeps_activity(spark):
    t = dt.datetime(2025, 1, 1, 10)
    rows = [("d", "experiment_participated", t, '{"experimentName": "x"}'),
            ("d", "edit_asset", t + dt.timedelta(hours=1), None),
            ("d", "app_open", t + dt.timedelta(days=31), None)]
    ev = spark.createDataFrame(rows, "device_vendor_id string, event_name string, event_time timestamp_ntz, "
                                     "json_meta string") \
        .withColumn("app", F.lit("photo_ios")).withColumn("event_date", F.to_date("event_time")) \
        .withColumn("subscriber_id", F.lit(None).cast("string")).withColumn("country", F.lit("US")) \
        .withColumn("premium_status", F.lit("free"))
    r = E.experiment_outcomes(ev, dt.datetime(2025, 7, 1)).collect()[0]
    assert r.variant_name is None and r.participant_segment == "new install"
    assert (r.active_days_total, r.active_days_d30, r.edit_and_share_total) == (2, 1, 1)
