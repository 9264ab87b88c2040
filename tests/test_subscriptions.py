import datetime as dt

import pytest

from cohortlake.plans import subscriptions as S
from tests.conftest import assert_same, duck

CASES = [
    (S.subscription_events_job, S.SUBSCRIPTION_EVENTS_SQL),
    (S.subscription_events_rejected_job, S.SUBSCRIPTION_EVENTS_REJECTED_SQL),
    (S.subscriber_products_job, S.SUBSCRIBER_PRODUCTS_SQL),
    (S.cohort_retention_job, S.COHORT_RETENTION_SQL),
    (S.growth_segments_job, S.GROWTH_SEGMENTS_SQL),
    (S.subscription_status_counts_job, S.SUBSCRIPTION_STATUS_COUNTS_SQL),
    (S.churn_curve_job, S.CHURN_CURVE_SQL),
    (S.activation_episodes_job, S.ACTIVATION_EPISODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, small, job, sql):
    assert_same(job(spark, small), duck(small), sql)


@pytest.mark.parametrize("job,sql", CASES[:3], ids=[c[0].__name__ for c in CASES[:3]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_fact_and_rejects_partition_the_feed(spark, small):
    from cohortlake.sources.tables import read_table
    billing = read_table(spark, small, "billing_events")
    kept = S.subscription_events(billing).count()
    dropped = S.subscription_events_rejected(billing).count()
    assert kept + dropped == billing.count()


def _fact(spark, rows):
    return spark.createDataFrame(rows, "subscriber_id string, event_name string, event_time timestamp_ntz, "
                                       "revenue_usd double, transaction_id string")


def test_activation_gap_example(spark):
    t = dt.datetime(2022, 1, 1, 9)
    rows = [("s", "purchase", t, 5.0, "a"), ("s", "renewal", t + dt.timedelta(days=60), 5.0, "b"),
            ("s", "renewal", t + dt.timedelta(days=121), 5.0, "c")]
    out = S.activation_episodes(_fact(spark, rows)).orderBy("payment_count").collect()
    assert [r.sub_activation_id for r in out] == ["s-1", "s-1", "s-3"]


def test_growth_example(spark):
    rows = [("s", dt.date(2024, m, 5), "p", 5.0) for m in (1, 2, 4)]
    df = spark.createDataFrame(rows, "subscriber_id string, event_date date, product_type string, revenue_usd double")
    out = {(r.event_month.month, r.segment): r.total_subscribers
           for r in S.growth_segments(df, "p", "month", dt.date(2024, 1, 1), dt.date(2024, 12, 1)).collect()}
    assert out == {(1, "New"): 1, (2, "Recurring"): 1, (3, "Churn"): -1, (4, "Re-activation"): 1, (5, "Churn"): -1}


def test_cohort_ltv_curve_matches_sql(spark, small):
    assert_same(S.cohort_ltv_curve_job(spark, small), duck(small), S.COHORT_LTV_CURVE_SQL)


def test_churn_curve_example(spark):
    t = dt.datetime(2024, 3, 10)
    rows = [("a", "p", t, dt.datetime(2024, 3, 20), "ios", False),
            ("b", "p", t, dt.datetime(2024, 5, 2), "ios", False),
            ("c", "p", t, None, "ios", False), ("d", "p", t, None, "ios", False),
            ("e", "p", t, None, "ios", None)]
    df = spark.createDataFrame(rows, "original_transaction_id string, original_product_type string, "
                                     "original_purchase_date timestamp_ntz, expires_at timestamp_ntz, os string, "
                                     "trial boolean")
    out = sorted((r.sub_length, r.churn_rate, r.retention_rate, r.subs_month_total)
                 for r in S.churn_curve(df, "p", "month", dt.date(2024, 1, 1), dt.date(2025, 1, 1),
                                        dt.datetime(2025, 1, 1)).collect())
    assert out == [(1, 0.25, 0.75, 4), (3, 0.5, 0.5, 4)]
    counts = {r.status: r.total_subs for r in S.subscription_status_counts(
        df, "p", "month", dt.date(2024, 1, 1), dt.date(2025, 1, 1), dt.datetime(2025, 1, 1)).collect()}
    assert counts == {"expired": 2, "active": 2}


def test_revenue_window_bounds_and_cap(spark):
    t = dt.datetime(2024, 1, 31, 10)
    rows = [("s", "p", "month", "USD", "purchase", t, 5.0),
            ("s", "p", "month", "USD", "renewal", dt.datetime(2024, 2, 29, 10), 5.0),   # exactly +1 month, clamped
            ("s", "p", "month", "USD", "renewal", dt.datetime(2024, 2, 29, 10, 0, 1), 5.0),
            ("n", "p", "month", "USD", "trial_start", t, None)]
    subs = spark.createDataFrame(rows, "subscriber_id string, product_type string, product_duration string, "
                                       "original_currency string, event_name string, event_time timestamp_ntz, "
                                       "revenue_usd double")
    out = {r.subscriber_id: r for r in S.subscriber_products(subs, dt.datetime(2024, 4, 15)).collect()}
    s = out["s"]
    assert s.revenue_m1 == 10.0 and s.revenue_m2 == 15.0 and s.revenue_m3 is None
    assert s.activation_at == t and s.revenue_usd_total == 15.0
    n = out["n"]
    assert (n.revenue_usd_total, n.revenue_m1, n.revenue_m2) == (0.0, 0.0, None)
    capped = {r.subscriber_id: r for r in S.subscriber_products(subs, dt.datetime(2027, 1, 1), cap_month=1).collect()}
    assert capped["s"].revenue_m2 == capped["s"].revenue_m1 == 10.0
