"""Machine-learning feature tables: weekly churn features and 30-day conversion features.

Churn: paying subscribers' weekly activity (total, edit and share events),
numbered over active weeks, divided by each subscriber's baseline of the first
six active weeks, with the previous one to seven active weeks' values as lag
features, a profile, calendar tenure and a churn or retain target.

Conversion: per unpaid device-day of age 0 to 30, running activity counts, a
30-day conversion label and a sample weight, one repeatable random day per
device for training, and the same features for current devices to score.

Every window here runs over per-subscriber weeks or per-device days, which are
bounded by the calendar; raw events are only ever aggregated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlake.functions.dates import add_days, as_date, date_lit, ts_lit, week_start_sunday
from cohortlake.functions.values import hash_unit
from cohortlake.operators.relational import keep_group_max
from cohortlake.operators.skew import hot_keys, materialize, salted_join
from cohortlake.plans import defaults
from cohortlake.plans.subscriptions import photo_ios_events, subscriber_products, subscription_events
from cohortlake.sources.sinks import publish_table
from cohortlake.sources.tables import read_table

COUNTS = ["total_events", "edit_asset", "share_action"]
LAGS = range(1, 8)


def paid_activity(events: DataFrame, as_of: dt.datetime, app: str = "photo_ios") -> DataFrame:
    """Events of paying subscribers (status 'active', known subscriber) up to ``as_of``'s date."""
    return events.where((F.col("app") == app) & (F.col("premium_status") == "active")
                        & F.col("subscriber_id").isNotNull() & (F.col("event_date") <= date_lit(as_date(as_of))))


def churn_subscribers(events: DataFrame, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """Per paying subscriber: first and last paid activity, first weekday, devices, language and model."""
    rows = paid_activity(events, as_of)
    out = rows.groupBy("subscriber_id").agg(
        F.min("event_time").alias("first_sub_active"), F.max("event_time").alias("last_sub_active"),
        F.countDistinct("device_vendor_id").alias("unq_idfv"),
        F.max("language").alias("language"), F.max("model").alias("model"))
    return out.select("subscriber_id", "first_sub_active", "last_sub_active",
                      F.dayofweek("first_sub_active").cast("int").alias("first_sub_active_dow"),
                      "unq_idfv", "language", "model")


def churn_weeks(events: DataFrame, as_of: dt.datetime = defaults.AS_OF, min_weeks: int = 8) -> DataFrame:
    """Weekly paid-activity counts of subscribers with at least ``min_weeks`` active weeks."""
    rows = paid_activity(events, as_of)
    weeks = rows.groupBy("subscriber_id", week_start_sunday(F.col("event_date")).alias("event_week")).agg(
        F.count(F.lit(1)).alias("total_events_count"),
        F.count(F.when(F.col("event_name") == "edit_asset", 1)).alias("edit_asset_count"),
        F.count(F.when(F.col("event_name") == "share_action", 1)).alias("share_action_count"))
    per_sub = Window.partitionBy("subscriber_id")
    ordered = per_sub.orderBy("event_week")
    return (weeks.withColumn("_n", F.count(F.lit(1)).over(per_sub)).where(F.col("_n") >= min_weeks)
            .select("subscriber_id", "event_week", F.row_number().over(ordered).cast("int").alias("week_num"),
                    "total_events_count", "edit_asset_count", "share_action_count"))


def churn_baseline(weeks: DataFrame, n: int = 6) -> DataFrame:
    """Mean weekly counts over each subscriber's first ``n`` active weeks."""
    return weeks.where(F.col("week_num") <= n).groupBy("subscriber_id").agg(
        *[F.avg(f"{c}_count").alias(f"{c}_baseline") for c in COUNTS])


def churn_ratios(weeks: DataFrame, baseline: DataFrame) -> DataFrame:
    """Each week's counts divided by the subscriber's baseline; NULL when the baseline is 0."""
    j = weeks.join(baseline, "subscriber_id")
    pcts = [F.when(F.col(f"{c}_baseline") == 0, F.lit(None).cast("double"))
            .otherwise(F.col(f"{c}_count") / F.col(f"{c}_baseline")).alias(f"{c}_pct") for c in COUNTS]
    return j.select("subscriber_id", "event_week", "week_num", *[f"{c}_count" for c in COUNTS],
                    *[f"{c}_baseline" for c in COUNTS], *pcts)


def churn_lag_features(ratios: DataFrame) -> DataFrame:
    """Adds the values of the previous 1-7 active weeks; all 42 lags share one window."""
    w = Window.partitionBy("subscriber_id").orderBy("event_week")
    counts = [F.lag(f"{c}_count", k).over(w).alias(f"{c}_preweek_{k}") for c in COUNTS for k in LAGS]
    pcts = [F.lag(f"{c}_pct", k).over(w).alias(f"{c}_preweek_pct_{k}") for c in COUNTS for k in LAGS]
    return ratios.select(*ratios.columns, *counts, *pcts)


def churn_training_set(lags: DataFrame, subscribers: DataFrame, start: dt.date = dt.date(2018, 1, 1),
                       end: dt.date = dt.date(2025, 4, 1), min_week: int = 8, max_devices: int = 5) -> DataFrame:
    """Labelled weekly rows: lags plus profile, calendar tenure and churn (last active week) or retain."""
    j = lags.join(subscribers, "subscriber_id").where(
        (F.col("week_num") >= min_week) & (F.col("unq_idfv") <= max_devices)
        & (F.col("first_sub_active") >= ts_lit(start)) & (F.col("last_sub_active") <= ts_lit(end)))
    tenure = (F.datediff(F.col("event_week"), week_start_sunday(F.col("first_sub_active"))) / 7).cast("bigint")
    target = F.when(F.col("event_week") == week_start_sunday(F.col("last_sub_active")), "churn").otherwise("retain")
    return j.select(*lags.columns, "unq_idfv", "model", "language", "first_sub_active_dow",
                    tenure.alias("active_sub_weeks"), target.alias("churn_target"))


def churn_training_monthly(training: DataFrame, products: DataFrame, subs: DataFrame,
                           product: str = "app.photo.premium.monthly", max_revenue_m1: float = 12.0,
                           min_renewals: int = 2, first_from: dt.date = dt.date(2018, 1, 1)) -> DataFrame:
    """Training rows of low-first-month, renewing subscribers of one monthly product."""
    renewals = (subs.where((F.col("product_type") == product) & (F.col("revenue_usd") > 0))
                .groupBy("subscriber_id").agg((F.count(F.lit(1)) - 1).alias("renewal_count")))
    eligible = (products.where((F.col("product_type") == product) & (F.col("revenue_m1") < max_revenue_m1)
                               & (F.col("first_revenue_at") >= ts_lit(first_from)))
                .join(renewals, "subscriber_id").where(F.col("renewal_count") >= min_renewals)
                .select("subscriber_id").distinct())
    return training.join(eligible, "subscriber_id", "left_semi")


def preview(training: DataFrame, k: int = 999) -> DataFrame:
    """The first ``k`` rows by subscriber ascending, then week descending (a top-k report)."""
    return training.orderBy(F.col("subscriber_id").asc(), F.col("event_week").desc()).limit(k)


# --- conversion ----------------------------------------------------------------------------------

DAY_COUNTS = [("events_cumsum", None), ("trial_event_cumsum", ("status", "trial")),
              ("hit_paywall_cumsum", ("event", "hit_paywall")), ("edit_asset_cumsum", ("event", "edit_asset")),
              ("editor_done_taps_cumsum", ("event", "editor_done_taps")), ("share_action_cumsum", ("event", "share_action"))]


def _count_expr(spec):
    if spec is None:
        return F.count(F.lit(1))
    kind, value = spec
    col = "premium_status" if kind == "status" else "event_name"
    return F.count(F.when(F.col(col) == value, 1))


def conversion_devices(events: DataFrame, app: str = "photo_ios") -> DataFrame:
    """Per device: install time and date, greatest ad id, and whether it paid within 30 days."""
    rows = events.where((F.col("app") == app) & F.col("device_vendor_id").isNotNull())
    first = materialize(rows.groupBy("device_vendor_id").agg(
        F.min("event_time").alias("installed_at"), F.max("idfa").alias("idfa"), F.count(F.lit(1)).alias("_rows")))
    paid = salted_join(rows.where(F.col("premium_status") == "active"), first.select("device_vendor_id", "installed_at"),
                       ["device_vendor_id"], hot_keys(first, ["device_vendor_id"]), ["event_time"]) \
        .where(F.col("event_time") < add_days(F.col("installed_at"), 30)) \
        .select("device_vendor_id").distinct().withColumn("subscription_start_d30", F.lit(1))
    return first.join(paid, "device_vendor_id", "left").select(
        "device_vendor_id", "installed_at", F.to_date("installed_at").alias("installed_date"), "idfa", "_rows",
        F.coalesce(F.col("subscription_start_d30"), F.lit(0)).cast("int").alias("subscription_start_d30"))


def _device_days(events: DataFrame, devices: DataFrame, first_day: dt.date | None, last_day: dt.date,
                 app: str = "photo_ios") -> DataFrame:
    """Per device and unpaid arrival day of age 0..30: language, model and the day's counts."""
    rows = events.where((F.col("app") == app) & F.col("device_vendor_id").isNotNull()
                        & (F.col("event_date") <= date_lit(last_day)))
    if first_day is not None:
        rows = rows.where(F.col("event_date") >= date_lit(first_day))
    j = salted_join(rows, devices.select("device_vendor_id", "installed_date"), ["device_vendor_id"],
                    hot_keys(devices, ["device_vendor_id"]), ["event_time", "event_name"])
    age = F.datediff("event_date", "installed_date")
    j = j.where((age >= 0) & (age <= 30))
    days = j.groupBy("device_vendor_id", "event_date").agg(
        F.max("language").alias("language"), F.max("model").alias("model"),
        F.count(F.when(F.col("premium_status") == "active", 1)).alias("_paid"),
        *[_count_expr(spec).alias(f"_{name}") for name, spec in DAY_COUNTS])
    return days.where(F.col("_paid") == 0)


def conversion_training_days(events: DataFrame, as_of: dt.datetime = defaults.AS_OF,
                             start: dt.date = dt.date(2020, 3, 1), seed: str = "0") -> DataFrame:
    """Per unpaid device-day of age 0-30: running counts, 30-day conversion label, weight and draw."""
    day = as_date(as_of)
    devices = conversion_devices(events).where(
        (F.col("installed_date") >= date_lit(start)) & (F.col("installed_date") < date_lit(day - dt.timedelta(days=30))))
    days = _device_days(events, devices, start, day).join(devices, "device_vendor_id")
    w = Window.partitionBy("device_vendor_id").orderBy("event_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    label = F.col("subscription_start_d30")
    return days.select(
        "device_vendor_id", "installed_date", "language", "model", "event_date",
        F.datediff("event_date", "installed_date").cast("int").alias("device_age"),
        F.row_number().over(w).cast("int").alias("active_day"),
        *[F.sum(f"_{name}").over(running).cast("bigint").alias(name) for name, _ in DAY_COUNTS],
        "idfa", label,
        F.when(label == 1, 0.8).otherwise(0.2).alias("sample_weight"),
        hash_unit(F.col("device_vendor_id"), F.date_format("event_date", "yyyy-MM-dd"), F.lit(seed)).alias("sample_rand"))


def conversion_training_sample(days: DataFrame) -> DataFrame:
    """One repeatable random day per device: the rows holding the device's greatest draw."""
    return keep_group_max(days, ["device_vendor_id"], "sample_rand")


def conversion_inference_set(events: DataFrame, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """Features of devices aged 0-30 days at ``as_of``, computed like the training features."""
    day = as_date(as_of)
    devices = conversion_devices(events).withColumn(
        "device_age", F.datediff(date_lit(day), F.col("installed_date")).cast("int")) \
        .where((F.col("device_age") >= 0) & (F.col("device_age") <= 30))
    days = _device_days(events, devices, None, day)
    totals = days.groupBy("device_vendor_id").agg(
        F.max("language").alias("language"), F.max("model").alias("model"),
        F.count(F.lit(1)).alias("active_day"),
        *[F.sum(f"_{name}").alias(name) for name, _ in DAY_COUNTS])
    out = devices.join(totals, "device_vendor_id", "left")
    return out.select("device_vendor_id", "installed_date", "language", "model", "device_age",
                      F.coalesce(F.col("active_day"), F.lit(0)).cast("int").alias("active_day"),
                      *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name, _ in DAY_COUNTS])


# --- jobs -----------------------------------------------------------------------------------------

CHURN_END = dt.date(2025, 4, 1)


def _events(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "app_events")


def churn_subscribers_job(spark: SparkSession, base: str) -> DataFrame:
    """Replace the subscriber table."""
    return publish_table(spark, churn_subscribers(_events(spark, base), defaults.AS_OF), "churn_subscribers")


def churn_weeks_job(spark: SparkSession, base: str) -> DataFrame:
    """Replace the weekly table."""
    return publish_table(spark, churn_weeks(_events(spark, base), defaults.AS_OF), "churn_weeks")


def churn_baseline_job(spark: SparkSession, base: str) -> DataFrame:
    return churn_baseline(churn_weeks_job(spark, base))


def churn_ratios_job(spark: SparkSession, base: str) -> DataFrame:
    weeks = churn_weeks_job(spark, base)
    return churn_ratios(weeks, churn_baseline(weeks))


def churn_lag_features_job(spark: SparkSession, base: str) -> DataFrame:
    return churn_lag_features(churn_ratios_job(spark, base))


def churn_training_set_job(spark: SparkSession, base: str) -> DataFrame:
    """Replace the training table."""
    training = churn_training_set(churn_lag_features_job(spark, base), churn_subscribers_job(spark, base),
                                  end=CHURN_END)
    return publish_table(spark, training, "churn_training")


def churn_training_monthly_job(spark: SparkSession, base: str) -> DataFrame:
    """Replace the monthly training table."""
    subs = subscription_events(read_table(spark, base, "billing_events"))
    products = subscriber_products(photo_ios_events(subs), defaults.AS_OF)
    monthly = churn_training_monthly(churn_training_set_job(spark, base), products, subs.where(F.col("app") == "photo"))
    return publish_table(spark, monthly, "churn_training_monthly")


def training_set_preview_job(spark: SparkSession, base: str) -> DataFrame:
    return preview(churn_training_monthly_job(spark, base))


def conversion_training_days_job(spark: SparkSession, base: str) -> DataFrame:
    """Replace the training table."""
    return publish_table(spark, conversion_training_days(_events(spark, base), defaults.AS_OF),
                         "conversion_training_days")


def conversion_training_sample_job(spark: SparkSession, base: str) -> DataFrame:
    """Replace the sample table."""
    return publish_table(spark, conversion_training_sample(conversion_training_days_job(spark, base)),
                         "conversion_training_sample")


def conversion_inference_set_job(spark: SparkSession, base: str) -> DataFrame:
    """Replace the inference table."""
    return publish_table(spark, conversion_inference_set(_events(spark, base), defaults.AS_OF),
                         "conversion_inference_set")


# Independent DuckDB statements of the feature jobs at the default parameters.
_PAID_SQL = """select * from app_events where app = 'photo_ios' and premium_status = 'active'
  and subscriber_id is not null and event_date <= date '2025-07-01'"""

CHURN_SUBSCRIBERS_SQL = f"""
select subscriber_id, min(event_time) as first_sub_active, max(event_time) as last_sub_active,
  cast(dayofweek(min(event_time)) + 1 as integer) as first_sub_active_dow,
  count(distinct device_vendor_id) as unq_idfv, max(language) as language, max(model) as model
from ({_PAID_SQL}) p group by 1
"""

CHURN_WEEKS_SQL = f"""
with w as (
  select subscriber_id, cast(event_date - cast(dayofweek(event_date) as integer) as date) as event_week,
    count(*) as total_events_count, count(case when event_name = 'edit_asset' then 1 end) as edit_asset_count,
    count(case when event_name = 'share_action' then 1 end) as share_action_count
  from ({_PAID_SQL}) p group by 1, 2
)
select subscriber_id, event_week,
  cast(row_number() over (partition by subscriber_id order by event_week) as integer) as week_num,
  total_events_count, edit_asset_count, share_action_count
from (select *, count(*) over (partition by subscriber_id) as n from w) x where n >= 8
"""

CHURN_BASELINE_SQL = f"""
select subscriber_id, avg(total_events_count) as total_events_baseline, avg(edit_asset_count) as edit_asset_baseline,
  avg(share_action_count) as share_action_baseline
from ({CHURN_WEEKS_SQL}) w where week_num <= 6 group by 1
"""

CHURN_RATIOS_SQL = f"""
select w.*, b.total_events_baseline, b.edit_asset_baseline, b.share_action_baseline,
  case when b.total_events_baseline = 0 then null else w.total_events_count / b.total_events_baseline end as total_events_pct,
  case when b.edit_asset_baseline = 0 then null else w.edit_asset_count / b.edit_asset_baseline end as edit_asset_pct,
  case when b.share_action_baseline = 0 then null else w.share_action_count / b.share_action_baseline end as share_action_pct
from ({CHURN_WEEKS_SQL}) w join ({CHURN_BASELINE_SQL}) b using (subscriber_id)
"""

_LAG_COLS = ",\n  ".join(
    [f"lag({c}_count, {k}) over w as {c}_preweek_{k}" for c in COUNTS for k in LAGS]
    + [f"lag({c}_pct, {k}) over w as {c}_preweek_pct_{k}" for c in COUNTS for k in LAGS])

CHURN_LAG_FEATURES_SQL = f"""
select r.*,
  {_LAG_COLS}
from ({CHURN_RATIOS_SQL}) r
window w as (partition by subscriber_id order by event_week)
"""

CHURN_TRAINING_SET_SQL = f"""
select l.*, s.unq_idfv, s.model, s.language, s.first_sub_active_dow,
  cast(datediff('day', cast(s.first_sub_active as date) - cast(dayofweek(s.first_sub_active) as integer), l.event_week) / 7 as bigint)
    as active_sub_weeks,
  case when l.event_week = cast(cast(s.last_sub_active as date) - cast(dayofweek(s.last_sub_active) as integer) as date)
       then 'churn' else 'retain' end as churn_target
from ({CHURN_LAG_FEATURES_SQL}) l join ({CHURN_SUBSCRIBERS_SQL}) s using (subscriber_id)
where l.week_num >= 8 and s.unq_idfv <= 5 and s.first_sub_active >= timestamp '2018-01-01'
  and s.last_sub_active <= timestamp '2025-04-01'
"""


def _monthly_sql() -> str:
    from cohortlake.plans.subscriptions import SUBSCRIBER_PRODUCTS_SQL, SUBSCRIPTION_EVENTS_SQL
    return f"""
with r as (select subscriber_id, count(*) - 1 as renewal_count from ({SUBSCRIPTION_EVENTS_SQL}) s
           where app = 'photo' and product_type = 'app.photo.premium.monthly' and revenue_usd > 0 group by 1),
e as (select distinct p.subscriber_id from ({SUBSCRIBER_PRODUCTS_SQL}) p join r using (subscriber_id)
      where p.product_type = 'app.photo.premium.monthly' and p.revenue_m1 < 12.0
        and p.first_revenue_at >= timestamp '2018-01-01' and r.renewal_count >= 2)
select t.* from ({CHURN_TRAINING_SET_SQL}) t where t.subscriber_id in (select subscriber_id from e)
"""


CHURN_TRAINING_MONTHLY_SQL = _monthly_sql()

TRAINING_SET_PREVIEW_SQL = f"""
select * from ({CHURN_TRAINING_MONTHLY_SQL}) m order by subscriber_id asc, event_week desc limit 999
"""

_DEVICES_SQL = """
with r as (select * from app_events where app = 'photo_ios' and device_vendor_id is not null),
f as (select device_vendor_id, min(event_time) as installed_at, max(idfa) as idfa from r group by 1),
p as (select distinct r.device_vendor_id from r join f using (device_vendor_id)
      where r.premium_status = 'active' and r.event_time < f.installed_at + interval 30 day)
select f.device_vendor_id, f.installed_at, cast(f.installed_at as date) as installed_date, f.idfa,
  cast(case when p.device_vendor_id is not null then 1 else 0 end as integer) as subscription_start_d30
from f left join p using (device_vendor_id)
"""


def _days_sql(device_filter: str, first_day: str | None) -> str:
    lower = f"and r.event_date >= date '{first_day}'" if first_day else ""
    return f"""
d as (select * from ({_DEVICES_SQL}) x where {device_filter}),
days as (
  select r.device_vendor_id, r.event_date, max(r.language) as language, max(r.model) as model,
    count(case when r.premium_status = 'active' then 1 end) as paid,
    count(*) as e, count(case when r.premium_status = 'trial' then 1 end) as t,
    count(case when r.event_name = 'hit_paywall' then 1 end) as h,
    count(case when r.event_name = 'edit_asset' then 1 end) as ea,
    count(case when r.event_name = 'editor_done_taps' then 1 end) as ed,
    count(case when r.event_name = 'share_action' then 1 end) as sa
  from app_events r join d using (device_vendor_id)
  where r.app = 'photo_ios' and r.event_date <= date '2025-07-01' {lower}
    and datediff('day', d.installed_date, r.event_date) between 0 and 30
  group by 1, 2
  having count(case when r.premium_status = 'active' then 1 end) = 0
)"""


CONVERSION_TRAINING_DAYS_SQL = f"""
with {_days_sql("installed_date >= date '2020-03-01' and installed_date < date '2025-06-01'", '2020-03-01')}
select days.device_vendor_id, d.installed_date, days.language, days.model, days.event_date,
  cast(datediff('day', d.installed_date, days.event_date) as integer) as device_age,
  cast(row_number() over w as integer) as active_day,
  cast(sum(e) over w as bigint) as events_cumsum, cast(sum(t) over w as bigint) as trial_event_cumsum,
  cast(sum(h) over w as bigint) as hit_paywall_cumsum, cast(sum(ea) over w as bigint) as edit_asset_cumsum,
  cast(sum(ed) over w as bigint) as editor_done_taps_cumsum, cast(sum(sa) over w as bigint) as share_action_cumsum,
  d.idfa, d.subscription_start_d30,
  case when d.subscription_start_d30 = 1 then 0.8 else 0.2 end as sample_weight,
  cast(('0x' || substr(md5(days.device_vendor_id || '|' || strftime(days.event_date, '%Y-%m-%d') || '|0'), 1, 15))
       as ubigint) / 1152921504606846976.0 as sample_rand
from days join d using (device_vendor_id)
window w as (partition by days.device_vendor_id order by days.event_date rows between unbounded preceding and current row)
"""

CONVERSION_TRAINING_SAMPLE_SQL = f"""
select * exclude (m) from (select *, max(sample_rand) over (partition by device_vendor_id) as m
                           from ({CONVERSION_TRAINING_DAYS_SQL}) x) where sample_rand = m
"""

CONVERSION_INFERENCE_SET_SQL = f"""
with {_days_sql("datediff('day', installed_date, date '2025-07-01') between 0 and 30", None)},
tot as (select device_vendor_id, max(language) as language, max(model) as model, count(*) as active_day,
          sum(e) as e, sum(t) as t, sum(h) as h, sum(ea) as ea, sum(ed) as ed, sum(sa) as sa
        from days group by 1)
select d.device_vendor_id, d.installed_date, tot.language, tot.model,
  cast(datediff('day', d.installed_date, date '2025-07-01') as integer) as device_age,
  cast(coalesce(tot.active_day, 0) as integer) as active_day,
  cast(coalesce(e, 0) as bigint) as events_cumsum, cast(coalesce(t, 0) as bigint) as trial_event_cumsum,
  cast(coalesce(h, 0) as bigint) as hit_paywall_cumsum, cast(coalesce(ea, 0) as bigint) as edit_asset_cumsum,
  cast(coalesce(ed, 0) as bigint) as editor_done_taps_cumsum, cast(coalesce(sa, 0) as bigint) as share_action_cumsum
from d left join tot using (device_vendor_id)
"""
