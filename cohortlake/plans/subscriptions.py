"""Subscriptions: the cleaned billing fact and the reports built on it.

``subscription_events`` turns the raw store webhook feed into an event fact:
one feed before the cutover date, the other from it on, test purchases and
rows without a subscriber dropped, revenue in dollars, the product's billing
period and the platform derived. The reports (per-product revenue curves,
cohort retention, growth accounting, status and churn curves, activation
episodes) read that fact or the store's subscription snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlake.functions.dates import (
    add_months, as_date, date_lit, month_index, months_between_boundaries, trunc_grain, ts_lit, utc_wall,
)
from cohortlake.operators.skew import hot_keys, materialize, salted_join
from cohortlake.plans import defaults
from cohortlake.sources.sinks import overwrite_parquet, publish_table
from cohortlake.sources.tables import read_table

FACT_COLUMNS = ["app", "event_name", "event_time", "event_date", "updated_at", "product_type",
                "product_duration", "os", "transaction_id", "original_currency", "revenue_usd",
                "subscriber_id"]

# Events that start a paid period, and the ones that also count as a new activation.
ACTIVATION_EVENTS = ["purchase", "recovered", "reactivation", "trial_conversion"]
NEW_ACTIVATION_EVENTS = ACTIVATION_EVENTS + ["crossgrade"]
# Events that count as a refund request.
REFUND_EVENTS = ["cancel", "canceled"]


def product_duration(product: F.Column) -> F.Column:
    """'year' or 'week' when the product id says so, else 'month' (NULL included)."""
    return (F.when(product.contains("year"), "year")
            .when(product.contains("week"), "week")
            .otherwise("month"))


def _fact_projection(billing: DataFrame, android_prefix: str) -> list[F.Column]:
    event_time = utc_wall(F.col("received_at"))
    derived_os = F.when(F.col("product_type").startswith(android_prefix), "android").otherwise("ios")
    return [
        F.col("app"),
        F.col("event").alias("event_name"),
        event_time.alias("event_time"),
        F.to_date(event_time).alias("event_date"),
        F.col("updated_at"),
        F.col("product_type"),
        product_duration(F.col("product_type")).alias("product_duration"),
        F.when(F.col("app") == "photo", derived_os).otherwise(F.col("os")).alias("os"),
        F.col("transaction_id"),
        F.col("currency_code").alias("original_currency"),
        (F.col("revenue_usd_cents") / F.lit(100.0)).alias("revenue_usd"),
        F.col("original_transaction_id").alias("subscriber_id"),
    ]


def _reject_reason(cutover: dt.date, test_prefix: str) -> F.Column:
    received = F.to_date(utc_wall(F.col("received_at")))
    in_window = (((F.col("feed") == "legacy") & (received < date_lit(cutover)))
                 | ((F.col("feed") == "current") & (received >= date_lit(cutover))))
    orig = F.col("original_transaction_id")
    return (F.when(orig.isNull(), "null_subscriber")
            .when(orig.startswith(test_prefix), "test_purchase")
            .when(~F.coalesce(in_window, F.lit(False)), "outside_feed_window"))


def subscription_events(billing: DataFrame, cutover: dt.date = defaults.BILLING_CUTOVER,
                        android_prefix: str = defaults.ANDROID_PRODUCT_PREFIX,
                        test_prefix: str = defaults.TEST_PURCHASE_PREFIX) -> DataFrame:
    """The subscription event fact: kept deliveries, repeated ones included."""
    kept = billing.where(_reject_reason(cutover, test_prefix).isNull())
    return kept.select(*_fact_projection(billing, android_prefix))


def subscription_events_rejected(billing: DataFrame, cutover: dt.date = defaults.BILLING_CUTOVER,
                                 android_prefix: str = defaults.ANDROID_PRODUCT_PREFIX,
                                 test_prefix: str = defaults.TEST_PURCHASE_PREFIX) -> DataFrame:
    """Every delivery the fact drops, projected the same way, with the reason."""
    reason = _reject_reason(cutover, test_prefix)
    rejected = billing.withColumn("_reason", reason).where(F.col("_reason").isNotNull())
    return rejected.select(*_fact_projection(billing, android_prefix), F.col("_reason").alias("reason"))


def write_subscription_events(df: DataFrame, path: str) -> str:
    """Replace the fact at ``path``, partitioned by ``event_date``."""
    return overwrite_parquet(df, path, partition_by=["event_date"])


def subscription_events_job(spark: SparkSession, base: str) -> DataFrame:
    """Build the fact and replace its table, partitioned by ``event_date``."""
    return publish_table(spark, subscription_events(read_table(spark, base, "billing_events")),
                         "subscription_events", partition_by=["event_date"],
                         description="cleaned subscription events of all apps")


def subscription_events_rejected_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the dropped deliveries beside the fact."""
    return publish_table(spark, subscription_events_rejected(read_table(spark, base, "billing_events")),
                         "subscription_events_rejected", description="billing deliveries the fact drops")


def photo_ios_events(subs: DataFrame) -> DataFrame:
    return subs.where((F.col("app") == "photo") & (F.col("os") == "ios"))


def subscriber_products(subs: DataFrame, as_of: dt.datetime = defaults.AS_OF, months: int = 24,
                        cap_month: int | None = None) -> DataFrame:
    """Per subscriber and product: milestones, order, refunds and revenue for months 1..``months``.

    ``subs`` are the fact rows to use (the main app's iOS rows in the flow).
    ``revenue_mN`` sums revenue up to ``first_revenue_at + N`` calendar months,
    both ends inclusive, and stays NULL for N >= 2 until that bound has passed.
    Two aggregates joined by key, so no window spans a subscriber's raw rows; hot keys are salted.
    """
    keys = ["subscriber_id", "product_type"]
    rows = subs.where(F.col("subscriber_id").isNotNull() & F.col("product_type").isNotNull())
    ev = F.col("event_name")
    t = F.col("event_time")

    def first(cond):
        return F.min(F.when(cond, t))

    base = rows.groupBy(*keys).agg(
        F.min("product_duration").alias("product_duration"),
        F.min("original_currency").alias("original_currency"),
        F.min(t).alias("product_start_at"),
        F.count(F.lit(1)).alias("event_count"),
        first(ev == "trial_start").alias("trial_start_at"),
        first(ev == "trial_conversion").alias("trial_conversion_at"),
        first(F.col("revenue_usd").isNotNull()).alias("first_revenue_at"),
        first(ev.isin(ACTIVATION_EVENTS)).alias("activation_at"),
        first(ev.isin(NEW_ACTIVATION_EVENTS)).alias("new_activation_at"),
        first(ev == "crossgrade").alias("crossgrade_at"),
        first(ev == "cancel").alias("cancel_at"),
        first(ev == "reactivation").alias("reactivation_at"),
        F.count(F.when(ev.isin(REFUND_EVENTS), 1)).alias("refund_requests"),
        F.sum("revenue_usd").alias("_total"),
    )
    top = min(months, cap_month) if cap_month else months
    # A subscriber-product with very many events is spread over tasks for the window sums.
    base = materialize(base)
    joined = salted_join(rows, base.select(*keys, "first_revenue_at"), keys,
                         hot_keys(base, keys, "event_count"), ["event_time"])
    windowed = joined.groupBy(*keys).agg(*[
        F.sum(F.when(t <= add_months(F.col("first_revenue_at"), n), F.col("revenue_usd"))).alias(f"_m{n}")
        for n in range(1, top + 1)
    ])
    out = base.join(windowed, keys, "left")
    now = ts_lit(as_of)
    rev_cols = []
    for n in range(1, months + 1):
        src = min(n, top)
        value = F.when(F.col("first_revenue_at").isNull(), F.lit(0.0)).otherwise(
            F.coalesce(F.col(f"_m{src}"), F.lit(0.0)))
        if n >= 2:
            value = F.when(add_months(F.col("first_revenue_at"), n) <= now, value)
        rev_cols.append(value.cast("double").alias(f"revenue_m{n}"))
    order = Window.partitionBy("subscriber_id").orderBy("product_start_at", "product_type")
    return out.select(
        "subscriber_id", "product_type", "product_duration",
        F.row_number().over(order).cast("int").alias("product_order"),
        "original_currency", "product_start_at", "event_count", "trial_start_at",
        "trial_conversion_at", "first_revenue_at", "activation_at", "new_activation_at",
        "crossgrade_at", "cancel_at", "reactivation_at", "refund_requests",
        F.coalesce(F.col("_total"), F.lit(0.0)).alias("revenue_usd_total"),
        *rev_cols,
    )


def subscriber_products_job(spark: SparkSession, base: str) -> DataFrame:
    subs = subscription_events(read_table(spark, base, "billing_events"))
    return subscriber_products(photo_ios_events(subs), defaults.AS_OF)


def cohort_retention(products: DataFrame, subs: DataFrame, product: str, grain: str,
                     start: dt.date, end: dt.date, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """Paying subscribers, revenue and share retained by first-revenue cohort and month number.

    ``month_number`` counts calendar months from the cohort's month, plus 1,
    whatever the grain. Only positive revenue of months before ``as_of``'s
    month counts. Cohort sizes have one row per cohort period between the
    bounds, a size fixed by the parameters, so they are broadcast.
    """
    lo, hi = trunc_grain(date_lit(start), grain), trunc_grain(date_lit(end), grain)
    members = (products
               .where((F.col("product_type") == product) & (F.col("product_duration") == "month")
                      & F.col("first_revenue_at").isNotNull())
               .select("subscriber_id", "product_type",
                       trunc_grain(F.col("first_revenue_at"), grain).alias("sub_start_month"))
               .where((F.col("sub_start_month") >= lo) & (F.col("sub_start_month") <= hi)))
    payments = (subs
                .where((F.col("product_type") == product) & (F.col("revenue_usd") > 0)
                       & (F.col("product_duration") == "month")
                       & (month_index(F.col("event_date")) < month_index(date_lit(as_date(as_of)))))
                .select("subscriber_id", "product_type", "event_date", "revenue_usd"))
    paid = payments.join(members, ["subscriber_id", "product_type"])
    cells = paid.groupBy(
        "sub_start_month",
        (months_between_boundaries(F.col("sub_start_month"), F.col("event_date")) + 1).alias("month_number"),
        "product_type",
    ).agg(F.countDistinct("subscriber_id").alias("total_subs"), F.sum("revenue_usd").alias("revenue"))
    sizes = members.groupBy("sub_start_month", "product_type").agg(F.count(F.lit(1)).alias("_size"))
    return (cells.join(F.broadcast(sizes), ["sub_start_month", "product_type"])
            .select("sub_start_month", F.col("month_number").cast("bigint"), "product_type",
                    "total_subs", "revenue", (F.col("total_subs") / F.col("_size")).alias("pct_retained")))


COHORT_DEFAULTS = dict(product="app.photo.premium.monthly", grain="month",
                       start=dt.date(2023, 7, 1), end=dt.date(2025, 6, 1))


def cohort_retention_job(spark: SparkSession, base: str) -> DataFrame:
    subs = subscription_events(read_table(spark, base, "billing_events"))
    photo = subs.where(F.col("app") == "photo")
    products = subscriber_products(photo_ios_events(subs), defaults.AS_OF)
    return cohort_retention(products, photo, as_of=defaults.AS_OF, **COHORT_DEFAULTS)


def growth_segments(subs: DataFrame, product: str, grain: str, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly New, Recurring, Re-activation and negative Churn counts of paying subscribers.

    Each subscriber's distinct paid months are compared with the previous and
    next paid month; churn lands on the month after the last one of a run.
    The date filter comes last so earlier history still decides the segment.
    """
    epoch = month_index(F.lit("2000-01-01").cast("date"))
    months = (subs.where((F.col("product_type") == product) & (F.col("revenue_usd") > 0))
              .select("subscriber_id", (month_index(F.col("event_date")) - epoch).alias("time_period"))
              .distinct())
    w = Window.partitionBy("subscriber_id").orderBy("time_period")
    tp = F.col("time_period")
    marked = months.select(
        "subscriber_id", "time_period",
        F.lag(tp).over(w).alias("_prev"), F.lead(tp).over(w).alias("_next"))
    segment = (F.when(F.col("_prev").isNull(), "New")
               .when(tp - F.col("_prev") == 1, "Recurring")
               .otherwise("Re-activation"))
    active = marked.groupBy("time_period", segment.alias("segment")).agg(
        F.countDistinct("subscriber_id").alias("total_subscribers"))
    churn = (marked.where(F.col("_next").isNull() | (F.col("_next") - tp > 1))
             .groupBy((tp + 1).alias("time_period"))
             .agg((-F.countDistinct("subscriber_id")).alias("total_subscribers"))
             .withColumn("segment", F.lit("Churn")))
    both = active.unionByName(churn)
    month = F.add_months(F.lit("2000-01-01").cast("date"), F.col("time_period").cast("int"))
    out = both.select(F.col("time_period").cast("bigint"), "segment",
                      F.col("total_subscribers").cast("bigint"), month.alias("event_month"))
    lo, hi = trunc_grain(date_lit(start), grain), trunc_grain(date_lit(end), grain)
    period = trunc_grain(F.col("event_month"), grain)
    return out.where((period >= lo) & (period < hi))


GROWTH_DEFAULTS = dict(product="app.photo.premium.monthly", grain="month",
                       start=dt.date(2023, 7, 1), end=dt.date(2025, 7, 1))


def growth_segments_job(spark: SparkSession, base: str) -> DataFrame:
    subs = subscription_events(read_table(spark, base, "billing_events")).where(F.col("app") == "photo")
    return growth_segments(subs, **GROWTH_DEFAULTS)


def _status_rows(statuses: DataFrame, product: str, grain: str, start: dt.date, end: dt.date,
                 as_of: dt.datetime) -> DataFrame:
    lo, hi = trunc_grain(date_lit(start), grain), trunc_grain(date_lit(end), grain)
    period = trunc_grain(F.col("original_purchase_date"), grain)
    rows = statuses.where((F.col("os") == "ios") & (F.col("original_product_type") == product)
                          & (F.col("trial") == F.lit(False)) & (period >= lo) & (period < hi))
    expired = F.col("expires_at") < ts_lit(as_of)
    return rows.select(
        trunc_grain(F.col("original_purchase_date"), "month").alias("sub_start_date"),
        F.when(expired, "expired").otherwise("active").alias("status"),
        F.when(expired, months_between_boundaries(F.col("original_purchase_date"), F.col("expires_at")) + 1)
        .cast("bigint").alias("sub_length"),
    )


def subscription_status_counts(statuses: DataFrame, product: str, grain: str, start: dt.date,
                               end: dt.date, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """Active and expired non-trial iOS subscriptions of one product by start month."""
    rows = _status_rows(statuses, product, grain, start, end, as_of)
    return rows.groupBy("sub_start_date", "status").agg(F.count(F.lit(1)).alias("total_subs"))


def churn_curve(statuses: DataFrame, product: str, grain: str, start: dt.date, end: dt.date,
                as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """Cumulative churn and retention by start month and subscription length in months.

    Active rows count in the month total but are removed after the windows.
    The windows run over the small per-month aggregate, not over raw rows.
    """
    rows = _status_rows(statuses, product, grain, start, end, as_of)
    cells = rows.groupBy("sub_start_date", "sub_length", "status").agg(F.count(F.lit(1)).alias("total_subs"))
    month = Window.partitionBy("sub_start_date")
    running = month.orderBy("sub_length").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    expired_here = F.when(F.col("status") == "expired", F.col("total_subs")).otherwise(F.lit(0))
    out = cells.select(
        "sub_start_date", "sub_length", "status", "total_subs",
        F.sum(expired_here).over(running).cast("bigint").alias("subs_expired"),
        F.sum("total_subs").over(month).cast("bigint").alias("subs_month_total"),
    )
    rate = F.when(F.col("subs_month_total") == 0, F.lit(0.0)).otherwise(
        F.col("subs_expired") / F.col("subs_month_total"))
    out = out.withColumn("churn_rate", rate).withColumn("retention_rate", F.lit(1.0) - F.col("churn_rate"))
    return out.where(F.col("sub_length").isNotNull() & (F.col("sub_length") >= 0))


STATUS_DEFAULTS = dict(product="app.photo.premium.monthly", grain="month",
                       start=dt.date(2023, 7, 1), end=dt.date(2025, 7, 1))


def subscription_status_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return subscription_status_counts(read_table(spark, base, "subscription_statuses"),
                                      as_of=defaults.AS_OF, **STATUS_DEFAULTS)


def churn_curve_job(spark: SparkSession, base: str) -> DataFrame:
    return churn_curve(read_table(spark, base, "subscription_statuses"), as_of=defaults.AS_OF,
                       **STATUS_DEFAULTS)


def activation_episodes(subs: DataFrame, gap_days: int = 60,
                        since: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Label each payment with the activation episode it belongs to.

    An episode opens on a subscriber's first payment or after a gap of more
    than ``gap_days`` calendar days; its id is the subscriber and the payment
    number that opened it.

    The history of a subscriber with very many payments is scanned in pieces,
    one per day. Each piece numbers its own payments; what comes before it (how
    many payments, the last one's time and the last episode) is carried in from
    one summary row per piece.
    """
    rows = subs.where(F.col("revenue_usd").isNotNull() & F.col("subscriber_id").isNotNull()
                      & (F.col("event_time") >= ts_lit(since)))
    hot = materialize(hot_keys(rows.groupBy("subscriber_id").agg(F.count("*").alias("_rows")), ["subscriber_id"]))
    piece = F.when(F.col("_hot"), F.unix_date(F.to_date("event_time"))).otherwise(0)
    # The list of such subscribers is at most all rows over the threshold long.
    rows = rows.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), "subscriber_id", "left").withColumn("_piece", piece)
    keys = ["subscriber_id", "_piece"]
    before = Window.partitionBy("subscriber_id").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    w = Window.partitionBy(*keys).orderBy("event_time", "transaction_id", "event_name", "revenue_usd")

    counted = rows.where("_hot").groupBy(*keys).agg(F.count("*").alias("_n"), F.max("event_time").alias("_end")).select(
        *keys, F.sum("_n").over(before).alias("_earlier"), F.max("_end").over(before).alias("_earlier_time"))
    step = rows.join(counted, keys, "left").select(
        *keys, "_hot", "event_name", "event_time", "revenue_usd", "transaction_id",
        F.coalesce(F.lag("event_time").over(w), "_earlier_time").alias("last_event_time"),
        (F.row_number().over(w) + F.coalesce("_earlier", F.lit(0))).cast("int").alias("payment_count"),
    ).withColumn("payment_date_diff",
                 F.datediff(F.to_date("event_time"), F.to_date("last_event_time")).cast("bigint"))
    opens = (F.col("payment_count") == 1) | (F.col("payment_date_diff") > gap_days)
    step = step.withColumn("sub_status", F.when(opens, "activation")) \
               .withColumn("activation_mark", F.when(opens, F.col("payment_count")))

    opened = step.where("_hot").groupBy(*keys).agg(F.max("activation_mark").alias("_mark")).select(
        *keys, F.max("_mark").over(before).alias("_earlier_mark"))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    episode = F.coalesce(F.last("activation_mark", ignorenulls=True).over(upto), "_earlier_mark")
    return step.join(opened, keys, "left").select(
        "subscriber_id", "event_name", "event_time", "revenue_usd", "transaction_id", "last_event_time", "payment_count",
        "payment_date_diff", "sub_status", "activation_mark",
        F.concat(F.col("subscriber_id"), F.lit("-"), episode.cast("string")).alias("sub_activation_id"))


def activation_episodes_job(spark: SparkSession, base: str) -> DataFrame:
    subs = subscription_events(read_table(spark, base, "billing_events"))
    return activation_episodes(photo_ios_events(subs))


# Independent DuckDB statements of the subscription jobs at the default parameters.

SUBSCRIPTION_EVENTS_SQL = """
select app, event as event_name, cast(received_at as timestamp) as event_time,
  cast(cast(received_at as timestamp) as date) as event_date, updated_at, product_type,
  case when product_type like '%year%' then 'year' when product_type like '%week%' then 'week'
       else 'month' end as product_duration,
  case when app = 'photo' then (case when starts_with(product_type, 'android.') then 'android' else 'ios' end)
       else os end as os,
  transaction_id, currency_code as original_currency, revenue_usd_cents / 100.0 as revenue_usd,
  original_transaction_id as subscriber_id
from billing_events
where original_transaction_id is not null and not starts_with(original_transaction_id, '1000000')
  and ((feed = 'legacy' and cast(cast(received_at as timestamp) as date) < date '2024-07-01')
    or (feed = 'current' and cast(cast(received_at as timestamp) as date) >= date '2024-07-01'))
"""

SUBSCRIPTION_EVENTS_REJECTED_SQL = """
select * from (
  select app, event as event_name, cast(received_at as timestamp) as event_time,
    cast(cast(received_at as timestamp) as date) as event_date, updated_at, product_type,
    case when product_type like '%year%' then 'year' when product_type like '%week%' then 'week'
         else 'month' end as product_duration,
    case when app = 'photo' then (case when starts_with(product_type, 'android.') then 'android' else 'ios' end)
         else os end as os,
    transaction_id, currency_code as original_currency, revenue_usd_cents / 100.0 as revenue_usd,
    original_transaction_id as subscriber_id,
    case when original_transaction_id is null then 'null_subscriber'
         when starts_with(original_transaction_id, '1000000') then 'test_purchase'
         when not coalesce((feed = 'legacy' and cast(cast(received_at as timestamp) as date) < date '2024-07-01')
              or (feed = 'current' and cast(cast(received_at as timestamp) as date) >= date '2024-07-01'), false)
         then 'outside_feed_window' end as reason
  from billing_events
) where reason is not null
"""

_MONTH_SUMS = ",\n".join(
    f"sum(case when e.event_time <= f.first_revenue_at + interval {n} month then e.revenue_usd end) as m{n}"
    for n in range(1, 25))
_MONTH_COLS = ",\n".join(
    ("case when p.first_revenue_at is null then 0.0 else coalesce(m1, 0.0) end as revenue_m1" if n == 1 else
     f"case when p.first_revenue_at + interval {n} month <= timestamp '2025-07-01 00:00:00' then "
     f"(case when p.first_revenue_at is null then 0.0 else coalesce(m{n}, 0.0) end) end as revenue_m{n}")
    for n in range(1, 25))

SUBSCRIBER_PRODUCTS_SQL = f"""
with s as (
  select * from ({SUBSCRIPTION_EVENTS_SQL}) x
  where app = 'photo' and os = 'ios' and subscriber_id is not null and product_type is not null
), p as (
  select subscriber_id, product_type, min(product_duration) as product_duration,
    min(original_currency) as original_currency, min(event_time) as product_start_at,
    count(*) as event_count,
    min(case when event_name = 'trial_start' then event_time end) as trial_start_at,
    min(case when event_name = 'trial_conversion' then event_time end) as trial_conversion_at,
    min(case when revenue_usd is not null then event_time end) as first_revenue_at,
    min(case when event_name in ('purchase','recovered','reactivation','trial_conversion') then event_time end) as activation_at,
    min(case when event_name in ('purchase','recovered','reactivation','trial_conversion','crossgrade') then event_time end) as new_activation_at,
    min(case when event_name = 'crossgrade' then event_time end) as crossgrade_at,
    min(case when event_name = 'cancel' then event_time end) as cancel_at,
    min(case when event_name = 'reactivation' then event_time end) as reactivation_at,
    count(case when event_name in ('cancel','canceled') then 1 end) as refund_requests,
    coalesce(sum(revenue_usd), 0.0) as revenue_usd_total
  from s group by 1, 2
), w as (
  select e.subscriber_id, e.product_type, {_MONTH_SUMS}
  from s e join p f using (subscriber_id, product_type)
  group by 1, 2
)
select p.subscriber_id, p.product_type, p.product_duration,
  cast(row_number() over (partition by p.subscriber_id order by p.product_start_at, p.product_type) as integer) as product_order,
  p.original_currency, p.product_start_at, p.event_count, p.trial_start_at, p.trial_conversion_at,
  p.first_revenue_at, p.activation_at, p.new_activation_at, p.crossgrade_at, p.cancel_at,
  p.reactivation_at, p.refund_requests, p.revenue_usd_total,
  {_MONTH_COLS}
from p join w using (subscriber_id, product_type)
"""

COHORT_RETENTION_SQL = f"""
with s as (select * from ({SUBSCRIPTION_EVENTS_SQL}) x where app = 'photo'),
prod as ({SUBSCRIBER_PRODUCTS_SQL}),
m as (
  select subscriber_id, product_type, date_trunc('month', first_revenue_at) as sub_start_month
  from prod where product_type = 'app.photo.premium.monthly' and product_duration = 'month'
    and first_revenue_at is not null
    and date_trunc('month', first_revenue_at) between timestamp '2023-07-01' and timestamp '2025-06-01'
), sizes as (select sub_start_month, product_type, count(*) as n from m group by 1, 2),
paid as (
  select m.sub_start_month, m.product_type, s.subscriber_id, s.revenue_usd,
    datediff('month', m.sub_start_month, s.event_date) + 1 as month_number
  from s join m using (subscriber_id, product_type)
  where s.product_type = 'app.photo.premium.monthly' and s.revenue_usd > 0 and s.product_duration = 'month'
    and date_trunc('month', s.event_date) < date '2025-07-01'
)
select cast(p.sub_start_month as timestamp) as sub_start_month, cast(p.month_number as bigint) as month_number,
  p.product_type, count(distinct p.subscriber_id) as total_subs, sum(p.revenue_usd) as revenue,
  count(distinct p.subscriber_id) / max(z.n) as pct_retained
from paid p join sizes z using (sub_start_month, product_type)
group by 1, 2, 3
"""

GROWTH_SEGMENTS_SQL = f"""
with s as (select * from ({SUBSCRIPTION_EVENTS_SQL}) x
           where app = 'photo' and product_type = 'app.photo.premium.monthly' and revenue_usd > 0),
m as (select distinct subscriber_id, datediff('month', date '2000-01-01', event_date) as time_period from s),
k as (select subscriber_id, time_period,
        lag(time_period) over (partition by subscriber_id order by time_period) as prev,
        lead(time_period) over (partition by subscriber_id order by time_period) as nxt from m),
seg as (
  select time_period, case when prev is null then 'New' when time_period - prev = 1 then 'Recurring'
                           else 'Re-activation' end as segment, count(distinct subscriber_id) as total_subscribers
  from k group by 1, 2
  union all
  select time_period + 1, 'Churn', -count(distinct subscriber_id) from k
  where nxt is null or nxt - time_period > 1 group by 1
)
select cast(time_period as bigint) as time_period, segment, cast(total_subscribers as bigint) as total_subscribers,
  cast(date '2000-01-01' + to_months(cast(time_period as integer)) as date) as event_month
from seg
where date '2000-01-01' + to_months(cast(time_period as integer)) >= date '2023-07-01'
  and date '2000-01-01' + to_months(cast(time_period as integer)) < date '2025-07-01'
"""

_STATUS_ROWS_SQL = """
select cast(date_trunc('month', original_purchase_date) as timestamp) as sub_start_date,
  case when expires_at < timestamp '2025-07-01' then 'expired' else 'active' end as status,
  case when expires_at < timestamp '2025-07-01'
       then datediff('month', original_purchase_date, expires_at) + 1 end as sub_length
from subscription_statuses
where os = 'ios' and original_product_type = 'app.photo.premium.monthly' and trial = false
  and date_trunc('month', original_purchase_date) >= timestamp '2023-07-01'
  and date_trunc('month', original_purchase_date) < timestamp '2025-07-01'
"""

SUBSCRIPTION_STATUS_COUNTS_SQL = f"""
select sub_start_date, status, count(*) as total_subs from ({_STATUS_ROWS_SQL}) r group by 1, 2
"""

CHURN_CURVE_SQL = f"""
with c as (select sub_start_date, sub_length, status, count(*) as total_subs
           from ({_STATUS_ROWS_SQL}) r group by 1, 2, 3),
x as (
  select c.*, (select coalesce(sum(total_subs), 0) from c d where d.sub_start_date = c.sub_start_date
               and d.status = 'expired' and d.sub_length <= c.sub_length) as subs_expired,
    (select sum(total_subs) from c d where d.sub_start_date = c.sub_start_date) as subs_month_total
  from c
)
select sub_start_date, cast(sub_length as bigint) as sub_length, status, total_subs,
  cast(subs_expired as bigint) as subs_expired, cast(subs_month_total as bigint) as subs_month_total,
  case when subs_month_total = 0 then 0.0 else subs_expired / subs_month_total end as churn_rate,
  1.0 - case when subs_month_total = 0 then 0.0 else subs_expired / subs_month_total end as retention_rate
from x where sub_length is not null and sub_length >= 0
"""

ACTIVATION_EPISODES_SQL = f"""
with s as (select * from ({SUBSCRIPTION_EVENTS_SQL}) x
           where app = 'photo' and os = 'ios' and revenue_usd is not null and subscriber_id is not null
             and event_time >= timestamp '2021-01-01'),
n as (
  select subscriber_id, event_name, event_time, revenue_usd, transaction_id,
    lag(event_time) over w as last_event_time,
    cast(row_number() over w as integer) as payment_count
  from s window w as (partition by subscriber_id order by event_time, transaction_id, event_name, revenue_usd)
), d as (
  select *, cast(datediff('day', cast(last_event_time as date), cast(event_time as date)) as bigint) as payment_date_diff
  from n
), a as (
  select *, case when payment_count = 1 or payment_date_diff > 60 then 'activation' end as sub_status,
    case when payment_count = 1 or payment_date_diff > 60 then payment_count end as activation_mark
  from d
)
select subscriber_id, event_name, event_time, revenue_usd, transaction_id, last_event_time, payment_count,
  payment_date_diff, sub_status, activation_mark,
  subscriber_id || '-' || cast((select max(b.activation_mark) from a b where b.subscriber_id = a.subscriber_id
                                and b.payment_count <= a.payment_count) as varchar) as sub_activation_id
from a
"""


def cohort_ltv_curve(products: DataFrame, months: int = 24) -> DataFrame:
    """Mean cumulative revenue per subscriber by first-revenue month, product and months since then.

    Reads the per-product revenue curves; a cell only counts subscribers whose
    month N has matured (immature months are NULL there and drop out).
    """
    paying = products.where(F.col("first_revenue_at").isNotNull())
    cells = F.array(*[F.struct(F.lit(n).alias("month_number"), F.col(f"revenue_m{n}").alias("revenue"))
                      for n in range(1, months + 1)])
    long = paying.select(trunc_grain(F.col("first_revenue_at"), "month").alias("cohort_month"), "product_type",
                         F.inline(cells)).where(F.col("revenue").isNotNull())
    return long.groupBy("cohort_month", "product_type", "month_number").agg(
        F.count(F.lit(1)).alias("subscribers"), F.avg("revenue").alias("mean_cumulative_revenue"),
        F.sum("revenue").alias("total_revenue"))


def cohort_ltv_curve_job(spark: SparkSession, base: str) -> DataFrame:
    subs = subscription_events(read_table(spark, base, "billing_events"))
    return cohort_ltv_curve(subscriber_products(photo_ios_events(subs), defaults.AS_OF))


COHORT_LTV_CURVE_SQL = f"""
with p as ({SUBSCRIBER_PRODUCTS_SQL}),
l as (
  unpivot (select date_trunc('month', first_revenue_at) as cohort_month, product_type,
                  {', '.join(f'revenue_m{n}' for n in range(1, 25))}
           from p where first_revenue_at is not null)
  on {', '.join(f'revenue_m{n}' for n in range(1, 25))} into name m value revenue
)
select cast(cohort_month as timestamp) as cohort_month, product_type,
  cast(substr(m, 10) as integer) as month_number, count(*) as subscribers,
  avg(revenue) as mean_cumulative_revenue, sum(revenue) as total_revenue
from l where revenue is not null group by 1, 2, 3
"""
