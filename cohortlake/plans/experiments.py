"""Experiment outcomes of the main iOS app.

An exposure is a participation event naming an experiment and a variant in
its properties. Per device, experiment and variant the job records the first
exposure, whether the device was a new install at the time, and conversions
and activity strictly after exposure. The summary reports participants and outcome
rates per variant; a second report tells which variants truly differ.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.functions.dates import add_days, as_date, date_lit
from cohortlake.operators.bitmaps import day_bits, days_set
from cohortlake.operators.skew import hot_keys, materialize, salted_join
from cohortlake.plans import defaults
from cohortlake.plans.devices import device_attributes
from cohortlake.sources.sinks import publish_table
from cohortlake.sources.tables import read_table

EXPOSURE_EVENT = "experiment_participated"
EXPERIMENT_START = dt.date(2021, 1, 1)


def experiment_outcomes(events: DataFrame, as_of: dt.datetime = defaults.AS_OF, app: str = "photo_ios",
                        since: dt.date = EXPERIMENT_START) -> DataFrame:
    """Per device, experiment and variant: exposure, install segment and post-exposure outcomes."""
    rows = events.where((F.col("app") == app) & F.col("device_vendor_id").isNotNull()
                        & (F.col("event_date") >= date_lit(since)) & (F.col("event_date") <= date_lit(as_date(as_of))))
    props = F.from_json("json_meta", "map<string,string>")
    exposures = (rows.where(F.col("event_name") == EXPOSURE_EVENT)
                 .select("device_vendor_id", "event_time", "subscriber_id",
                         props.getItem("experimentName").alias("experiment_name"),
                         props.getItem("variantName").alias("variant_name"))
                 .where(F.col("experiment_name").isNotNull())
                 .groupBy("device_vendor_id", "experiment_name", "variant_name")
                 .agg(F.min("event_time").alias("exp_start_at"), F.min("subscriber_id").alias("subscriber_id")))
    keys = ["device_vendor_id", "experiment_name", "variant_name"]
    devices = materialize(device_attributes(events, app))
    # Every exposure of a device meets every later event of it; hot devices are spread over tasks.
    after = salted_join(rows.select("device_vendor_id", "event_time", "event_date", "event_name"),
                        exposures.select(*keys, "exp_start_at"), ["device_vendor_id"],
                        hot_keys(devices, ["device_vendor_id"]), ["event_time", "event_name"]) \
        .where(F.col("event_time") > F.col("exp_start_at"))
    within30 = F.col("event_time") <= add_days(F.col("exp_start_at"), 30)
    bitmaps = {"active_days_total": day_bits(F.col("event_date"), since, as_date(as_of)),
               "active_days_d30": day_bits(F.when(within30, F.col("event_date")), since, as_date(as_of))}
    activity = after.groupBy(*keys).agg(
        *(word.alias(f"{name}_{i}") for name, words in bitmaps.items() for i, word in enumerate(words)),
        F.count(F.when(F.col("event_name").isin("edit_asset", "share_action"), 1)).alias("edit_and_share_total"),
        F.count(F.when(F.col("event_name") == "premium_purchase_success", 1)).alias("premium_purchase_success_total"))
    activity = activity.select(
        *keys, *(days_set([F.col(f"{name}_{i}") for i in range(len(words))]).alias(name) for name, words in bitmaps.items()),
        "edit_and_share_total", "premium_purchase_success_total")
    devices = devices.select("device_vendor_id", "installed_at", "country", "trial_started_at", "paid_started_at")
    act = activity.select(*[F.col(c).alias(f"_a_{c}") for c in activity.columns])
    # NULL variants are a group of their own, so the variant matches NULL-safely.
    cond = ((F.col("device_vendor_id") == F.col("_a_device_vendor_id"))
            & (F.col("experiment_name") == F.col("_a_experiment_name"))
            & F.col("variant_name").eqNullSafe(F.col("_a_variant_name")))
    j = exposures.join(devices, "device_vendor_id", "left").join(act, cond, "left")
    for c in ("active_days_total", "active_days_d30", "edit_and_share_total", "premium_purchase_success_total"):
        j = j.withColumn(c, F.col(f"_a_{c}"))

    def after_flag(c):
        return F.when(F.col(c) > F.col("exp_start_at"), 1).otherwise(0).cast("int")

    segment = F.when(F.to_date("installed_at") == F.to_date("exp_start_at"), "new install") \
        .otherwise("existing device")
    zero = F.lit(0).cast("bigint")
    return j.select(
        *keys, "exp_start_at", segment.alias("participant_segment"), "country", "subscriber_id",
        after_flag("trial_started_at").alias("post_exp_trial_start"),
        after_flag("paid_started_at").alias("post_exp_paid_start"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("active_days_total", "active_days_d30",
                                                        "edit_and_share_total", "premium_purchase_success_total")])


def experiment_variant_summary(outcomes: DataFrame) -> DataFrame:
    """Participants and post-exposure outcome rates per experiment and variant."""
    return outcomes.groupBy("experiment_name", "variant_name").agg(
        F.count(F.lit(1)).alias("participants"),
        F.count(F.when(F.col("participant_segment") == "new install", 1)).alias("new_installs"),
        F.avg("post_exp_trial_start").alias("trial_rate"),
        F.avg("post_exp_paid_start").alias("paid_rate"),
        F.avg("active_days_d30").alias("mean_active_days_d30"),
        F.sum("premium_purchase_success_total").cast("bigint").alias("purchases"))


#: Outcomes that variants are compared by.
COMPARED = {"trial": "post_exp_trial_start", "paid": "post_exp_paid_start", "active_days": "active_days_d30"}


def two_sided_probability(z: Column) -> Column:
    """How likely a standard normal value is to lie at least ``z`` from 0; 0 below one in 10^9.

    The error function's power series, with enough terms for all ``z`` up to
    6.2, beyond which the result is 0.
    """
    x = F.least(z, F.lit(6.2)) / F.sqrt(F.lit(2.0))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(120)), F.struct(x.alias("term"), x.alias("sum")),
        lambda a, k: F.struct((a["term"] * 2 * x * x / (2 * k + 1)).alias("term"), (a["sum"] + a["term"] * 2 * x * x / (2 * k + 1)).alias("sum")),
        lambda a: a["sum"])
    p = 1 - 2 / F.sqrt(F.pi()) * F.exp(-x * x) * series
    return F.when(p < 1e-9, 0.0).otherwise(p)


def experiment_significance(outcomes: DataFrame) -> DataFrame:
    """Every two variants of an experiment compared by trials, purchases and active days.

    Devices that saw several variants of an experiment tell nothing about either
    and are left out. Means and variances come from one aggregate; only these few
    rows per experiment are paired.
    """
    device = ["experiment_name", "device_vendor_id"]
    named = outcomes.where(F.col("variant_name").isNotNull())
    single = named.groupBy(*device).agg(F.min("variant_name").alias("variant"), F.max("variant_name").alias("other"),
                                        *(F.max(c).cast("double").alias(name) for name, c in COMPARED.items())).where("variant = other")
    facts = single.groupBy("experiment_name", "variant").agg(F.count("*").alias("devices"), F.array(*(
        F.struct(F.lit(name).alias("metric"), F.avg(name).alias("mean"), F.var_samp(name).alias("variance")) for name in COMPARED)).alias("facts"))
    rows = facts.select("experiment_name", "variant", "devices", F.inline("facts"))
    a, b = (rows.select("experiment_name", "metric", *(F.col(c).alias(f"{c}_{side}") for c in ("variant", "devices", "mean", "variance"))) for side in "ab")
    pairs = a.join(b, ["experiment_name", "metric"]).where("variant_a < variant_b")
    error = F.sqrt(F.col("variance_a") / F.col("devices_a") + F.col("variance_b") / F.col("devices_b"))
    difference, known = F.col("mean_b") - F.col("mean_a"), F.when(error > 0, error)
    return pairs.select(
        "experiment_name", "metric", "variant_a", "variant_b", "devices_a", "devices_b", "mean_a", "mean_b", difference.alias("difference"),
        (difference - 1.96 * known).alias("low"), (difference + 1.96 * known).alias("high"),
        F.when(error > 0, two_sided_probability(F.abs(difference) / known)).alias("p_value"))


def experiment_significance_job(spark: SparkSession, base: str) -> DataFrame:
    return experiment_significance(experiment_outcomes(read_table(spark, base, "app_events"), defaults.AS_OF))


def experiment_outcomes_job(spark: SparkSession, base: str) -> DataFrame:
    """Replace the experiment table."""
    return publish_table(spark, experiment_outcomes(read_table(spark, base, "app_events"), defaults.AS_OF),
                         "experiment_outcomes")


def experiment_variant_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return experiment_variant_summary(experiment_outcomes(read_table(spark, base, "app_events"), defaults.AS_OF))


# Independent DuckDB statements of the experiment jobs at the default parameters.
EXPERIMENT_OUTCOMES_SQL = """
with r as (select * from app_events where app = 'photo_ios' and device_vendor_id is not null
           and event_date between date '2021-01-01' and date '2025-07-01'),
x as (
  select device_vendor_id, event_time, subscriber_id,
    case when json_type(try(json(json_meta)), '$.experimentName') = 'VARCHAR'
         then json_extract_string(try(json(json_meta)), '$.experimentName')
         when json_type(try(json(json_meta)), '$.experimentName') in ('NULL') then null
         else cast(json_extract(try(json(json_meta)), '$.experimentName') as varchar) end as experiment_name,
    case when json_type(try(json(json_meta)), '$.variantName') = 'VARCHAR'
         then json_extract_string(try(json(json_meta)), '$.variantName')
         when json_type(try(json(json_meta)), '$.variantName') in ('NULL') then null
         else cast(json_extract(try(json(json_meta)), '$.variantName') as varchar) end as variant_name
  from r where event_name = 'experiment_participated' and json_type(try(json(json_meta))) = 'OBJECT'
), e as (
  select device_vendor_id, experiment_name, variant_name, min(event_time) as exp_start_at,
    min(subscriber_id) as subscriber_id
  from x where experiment_name is not null group by 1, 2, 3
), d as (
  select device_vendor_id, min(event_time) as installed_at, max(country) as country,
    min(case when premium_status = 'trial' then event_time end) as trial_started_at,
    min(case when premium_status = 'active' then event_time end) as paid_started_at
  from app_events where app = 'photo_ios' and device_vendor_id is not null group by 1
), a as (
  select e.device_vendor_id, e.experiment_name, e.variant_name,
    count(distinct r.event_date) as active_days_total,
    count(distinct case when r.event_time <= e.exp_start_at + interval 30 day then r.event_date end) as active_days_d30,
    count(case when r.event_name in ('edit_asset', 'share_action') then 1 end) as edit_and_share_total,
    count(case when r.event_name = 'premium_purchase_success' then 1 end) as premium_purchase_success_total
  from e join r on r.device_vendor_id = e.device_vendor_id and r.event_time > e.exp_start_at
  group by 1, 2, 3
)
select e.device_vendor_id, e.experiment_name, e.variant_name, e.exp_start_at,
  case when cast(d.installed_at as date) = cast(e.exp_start_at as date) then 'new install' else 'existing device' end
    as participant_segment,
  d.country, e.subscriber_id,
  cast(case when d.trial_started_at > e.exp_start_at then 1 else 0 end as integer) as post_exp_trial_start,
  cast(case when d.paid_started_at > e.exp_start_at then 1 else 0 end as integer) as post_exp_paid_start,
  coalesce(a.active_days_total, 0) as active_days_total, coalesce(a.active_days_d30, 0) as active_days_d30,
  coalesce(a.edit_and_share_total, 0) as edit_and_share_total,
  coalesce(a.premium_purchase_success_total, 0) as premium_purchase_success_total
from e left join d using (device_vendor_id)
left join a on a.device_vendor_id = e.device_vendor_id and a.experiment_name = e.experiment_name
  and a.variant_name is not distinct from e.variant_name
"""

EXPERIMENT_VARIANT_SUMMARY_SQL = f"""
select experiment_name, variant_name, count(*) as participants,
  count(case when participant_segment = 'new install' then 1 end) as new_installs,
  avg(post_exp_trial_start) as trial_rate, avg(post_exp_paid_start) as paid_rate,
  avg(active_days_d30) as mean_active_days_d30, cast(sum(premium_purchase_success_total) as bigint) as purchases
from ({EXPERIMENT_OUTCOMES_SQL}) o group by 1, 2
"""
