import datetime as dt

from pyspark.sql import functions as F

from cohortlake.plans import models as M
from cohortlake.sources.tables import read_table


def test_conversion_model_scores_and_auc(spark, small):
    events = read_table(spark, small, "app_events")
    model, scored = M.conversion_propensity(events, M.CONVERSION_TRAIN_AS_OF, dt.datetime(2025, 7, 1))
    rows = scored.collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    assert len({r.device_vendor_id for r in rows}) == len(rows)
    auc = M.holdout_auc(model, events, M.CONVERSION_TRAIN_AS_OF, dt.datetime(2025, 7, 1))
    assert auc >= 0.6, auc
    _, again = M.conversion_propensity(events, M.CONVERSION_TRAIN_AS_OF, dt.datetime(2025, 7, 1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_churn_model_scores_latest_weeks(spark, small):
    events = read_table(spark, small, "app_events")
    _, scored = M.churn_model(events)
    rows = scored.collect()
    assert rows and all(0.0 <= r.churn_score <= 1.0 for r in rows)
    assert len({r.subscriber_id for r in rows}) == len(rows)
