import datetime as dt

import pytest

from cohortlake.plans import features as X
from tests.conftest import assert_same, duck

CASES = [
    (X.churn_subscribers_job, X.CHURN_SUBSCRIBERS_SQL),
    (X.churn_weeks_job, X.CHURN_WEEKS_SQL),
    (X.churn_baseline_job, X.CHURN_BASELINE_SQL),
    (X.churn_ratios_job, X.CHURN_RATIOS_SQL),
    (X.churn_lag_features_job, X.CHURN_LAG_FEATURES_SQL),
    (X.churn_training_set_job, X.CHURN_TRAINING_SET_SQL),
    (X.churn_training_monthly_job, X.CHURN_TRAINING_MONTHLY_SQL),
    (X.training_set_preview_job, X.TRAINING_SET_PREVIEW_SQL),
    (X.conversion_training_days_job, X.CONVERSION_TRAINING_DAYS_SQL),
    (X.conversion_training_sample_job, X.CONVERSION_TRAINING_SAMPLE_SQL),
    (X.conversion_inference_set_job, X.CONVERSION_INFERENCE_SET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, job, sql):
    assert_same(job(spark, small), duck(small), sql)


@pytest.mark.parametrize("job,sql", CASES[:2] + CASES[8:], ids=[c[0].__name__ for c in CASES[:2] + CASES[8:]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_sunday_weeks(spark):
    from pyspark.sql import functions as F
    from cohortlake.functions.dates import week_start_sunday
    df = spark.createDataFrame([(dt.date(2024, 1, 6),), (dt.date(2024, 1, 7),)], "d date")
    got = [r[0] for r in df.select(week_start_sunday(F.col("d"))).collect()]
    assert got == [dt.date(2023, 12, 31), dt.date(2024, 1, 7)]


def test_inference_equals_last_training_row(spark, small):
    from pyspark.sql import functions as F
    from cohortlake.sources.tables import read_table
    events = read_table(spark, small, "app_events")
    as_of = dt.datetime(2025, 6, 1)
    inference = X.conversion_inference_set(events, as_of)
    days = X.conversion_training_days(events, dt.datetime(2025, 7, 15), start=dt.date(2020, 3, 1))
    last = days.where(F.col("event_date") <= F.lit(dt.date(2025, 6, 1))) \
        .groupBy("device_vendor_id").agg(F.max("event_date").alias("event_date")) \
        .join(days, ["device_vendor_id", "event_date"])
    joined = inference.join(last, "device_vendor_id")
    for r in joined.select(inference["device_vendor_id"], inference["events_cumsum"].alias("a"),
                           last["events_cumsum"].alias("b")).collect():
        assert r.a == r.b
