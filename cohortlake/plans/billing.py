"""Billing exports against the other billing sources, and revenue as it is earned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cohortlake.functions.dates import ts_lit
from cohortlake.plans import defaults
from cohortlake.plans.subscriptions import subscription_events
from cohortlake.sources.tables import read_table


def newest_subscriber_exports(exports: DataFrame) -> DataFrame:
    """Each subscriber's rows in the newest export file that holds the subscriber, without sandbox purchases."""
    file = F.struct("file_modified_at", "export_file")
    newest = exports.groupBy("original_store_transaction_id").agg(F.max(file).alias("_newest"))
    return (exports.join(newest, "original_store_transaction_id")
            .where((file == F.col("_newest")) & F.coalesce(F.col("is_sandbox") != "true", F.lit(True)))
            .select(*exports.columns))


def reconciled_sources(subs: DataFrame, statuses: DataFrame, exports: DataFrame, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """Per subscriber: in which billing sources it occurs, whether it is active there and what it paid by each.

    Each source is summed up per subscriber first; these rows are then stacked
    and merged, which needs no outer join.
    """
    def summed(rows: DataFrame, source: str, subscriber: str, ends: str | None, revenue: F.Column) -> DataFrame:
        active = (F.col(ends).isNull() | (F.col(ends) > ts_lit(as_of))) if ends else F.lit(False)
        return rows.groupBy(F.col(subscriber).alias("subscriber_id")).agg(
            F.lit(source).alias("source"), F.max(active).alias("active"), F.sum(revenue).alias("revenue"))

    rows = (summed(subs, "events", "subscriber_id", None, F.col("revenue_usd"))
            .union(summed(statuses, "snapshot", "original_transaction_id", "expires_at", F.lit(0.0)))
            .union(summed(newest_subscriber_exports(exports), "export", "original_store_transaction_id", "end_time",
                          F.when(F.col("refunded_at").isNull(), F.col("price_in_usd")))))
    rows = rows.where(F.col("subscriber_id").isNotNull() & ~F.col("subscriber_id").startswith(defaults.TEST_PURCHASE_PREFIX))

    def of(source: str, value: F.Column) -> F.Column:
        return F.when(F.col("source") == source, value)

    return rows.groupBy("subscriber_id").agg(
        *(F.coalesce(F.max(of(s, F.lit(True))), F.lit(False)).alias(f"in_{s}") for s in ("events", "snapshot", "export")),
        *(F.coalesce(F.max(of(s, F.col("active"))), F.lit(False)).alias(f"{s}_active") for s in ("snapshot", "export")),
        *(F.round(F.coalesce(F.sum(of(s, F.col("revenue"))), F.lit(0.0)), 2).alias(f"{s}_revenue_usd") for s in ("events", "export")))


def recognized_revenue(exports: DataFrame) -> DataFrame:
    """Per product and month: net revenue billed, earned evenly over the time paid for, and not yet earned."""
    net = F.coalesce(F.col("price_in_usd") * F.col("takehome_percentage"), F.lit(0.0))
    paid = newest_subscriber_exports(exports).where("refunded_at is null").distinct().select(
        "product_identifier", "start_time", F.when(F.col("end_time") > F.col("start_time"), F.col("end_time")).alias("until"), "end_time", net.alias("net"))

    def month(time: F.Column) -> F.Column:
        return F.to_date(F.date_trunc("month", time))

    def micros(time: F.Column) -> F.Column:
        return F.unix_micros(time.cast("timestamp"))

    start = F.col("start_time")
    billed = paid.select("product_identifier", month(start).alias("month"), F.col("net").alias("billed"), F.lit(0.0).alias("earned"))
    months = paid.select("*", F.explode(F.sequence(month(start), month(F.coalesce("until", start)), F.expr("interval 1 month"))).alias("month"))
    begins, ends = F.col("month").cast("timestamp_ntz"), F.add_months("month", 1).cast("timestamp_ntz")
    share = (micros(F.least("until", ends)) - micros(F.greatest(start, begins))) / (micros(F.col("until")) - micros(start))
    earned = months.select("product_identifier", "month", F.lit(0.0), F.col("net") * F.coalesce(share, F.lit(1.0)))

    spans = paid.groupBy("product_identifier").agg(F.min("start_time").alias("first"), F.max(F.greatest("start_time", "end_time")).alias("last"))
    every_month = spans.select("product_identifier", F.explode(F.sequence(month(F.col("first")), month(F.col("last")), F.expr("interval 1 month"))),
                               F.lit(0.0), F.lit(0.0))
    sums = billed.union(earned).union(every_month).groupBy("product_identifier", "month").agg(F.sum("billed").alias("billed"), F.sum("earned").alias("earned"))
    # A product has one row per month here.
    so_far = Window.partitionBy("product_identifier").orderBy("month")
    deferred = F.round(F.sum(F.col("billed") - F.col("earned")).over(so_far), 6)
    return sums.select("product_identifier", "month", F.round("billed", 6).alias("billed_usd"), F.round("earned", 6).alias("earned_usd"),
                       F.when(deferred == 0, 0.0).otherwise(deferred).alias("deferred_usd"))


def billing_source_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    return reconciled_sources(subscription_events(read_table(spark, base, "billing_events")),
                              read_table(spark, base, "subscription_statuses"), read_table(spark, base, "billing_exports"))


def recognized_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return recognized_revenue(read_table(spark, base, "billing_exports"))


_NEWEST_SQL = """
select * from (select *, dense_rank() over (partition by original_store_transaction_id order by file_modified_at desc, export_file desc) as newest
               from billing_exports) where newest = 1 and is_sandbox is distinct from 'true'
"""

BILLING_SOURCE_RECONCILIATION_SQL = f"""
with e as (
  select original_transaction_id as id, sum(revenue_usd_cents / 100.0) as revenue from billing_events
  where (feed = 'legacy') = (cast(cast(received_at as timestamp) as date) < date '2024-07-01') group by 1
), s as (select original_transaction_id as id, bool_or(expires_at is null or expires_at > timestamp '2025-07-01') as active from subscription_statuses group by 1),
x as (select original_store_transaction_id as id, bool_or(end_time is null or end_time > timestamp '2025-07-01') as active,
        sum(case when refunded_at is null then price_in_usd end) as revenue from ({_NEWEST_SQL}) group by 1)
select coalesce(e.id, s.id, x.id) as subscriber_id, e.id is not null as in_events, s.id is not null as in_snapshot, x.id is not null as in_export,
  coalesce(s.active, false) as snapshot_active, coalesce(x.active, false) as export_active,
  round(coalesce(e.revenue, 0), 2) as events_revenue_usd, round(coalesce(x.revenue, 0), 2) as export_revenue_usd
from e full join s on e.id = s.id full join x on coalesce(e.id, s.id) = x.id
where not starts_with(coalesce(e.id, s.id, x.id), '1000000')
"""
