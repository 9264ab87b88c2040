"""Jobs give the same rows when hot devices are spread over tasks by salting."""

import pytest

from cohortlake.operators.skew import HOT_KEY_ROWS_CONF, SALT_BUCKETS_CONF
from tests.conftest import assert_same, duck


@pytest.fixture
def salted(spark):
    spark.conf.set(HOT_KEY_ROWS_CONF, "20")
    spark.conf.set(SALT_BUCKETS_CONF, "5")
    yield spark
    spark.conf.unset(HOT_KEY_ROWS_CONF)
    spark.conf.unset(SALT_BUCKETS_CONF)


def test_salted_revenue_curves_unchanged(spark, small):
    from cohortlake.plans import subscriptions
    spark.conf.set(HOT_KEY_ROWS_CONF, "2")
    spark.conf.set(SALT_BUCKETS_CONF, "3")
    try:
        assert_same(subscriptions.subscriber_products_job(spark, small), duck(small),
                    subscriptions.SUBSCRIBER_PRODUCTS_SQL)
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
        spark.conf.unset(SALT_BUCKETS_CONF)
