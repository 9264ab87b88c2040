"""Activity of devices: weekly and monthly reach from stored daily summaries, and what follows what in a session."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BinaryType, DateType, StringType, StructField, StructType

from cohortlake.functions.dates import date_lit
from cohortlake.plans.adoption import ALIASES
from cohortlake.session import work_dir
from cohortlake.sources.parts import read_parts, replace_parts
from cohortlake.sources.tables import read_table

#: Trailing windows in days.
WINDOWS = (7, 30)
SUMMARY = StructType([StructField("app", StringType()), StructField("event_date", DateType()), StructField("devices", BinaryType())])


def daily_device_summaries(events: DataFrame) -> DataFrame:
    """Per app and arrival day, a sketch of its devices; sketches of several days combine without the events."""
    return events.where(F.col("device_vendor_id").isNotNull()).groupBy("app", "event_date").agg(F.hll_sketch_agg("device_vendor_id").alias("devices"))


def store_device_summaries(spark: SparkSession, events: DataFrame, table_dir: str, first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Put the summaries of a range of arrival days (default: all) into the stored table, reading only those days' events."""
    if first:
        events = events.where(F.col("event_date") >= date_lit(first))
    if last:
        events = events.where(F.col("event_date") <= date_lit(last))
    replace_parts(spark, daily_device_summaries(events), table_dir, "event_date")


def rolling_active_devices(summaries: DataFrame, first: dt.date | None = None) -> DataFrame:
    """Approximate distinct devices of each app in the 7 and the 30 days that end with each date.

    Every date from an app's first to its last summary has a row; ``first``
    leaves out earlier ones, for which the summaries of the 29 days before it suffice.
    """
    spans = summaries.groupBy("app").agg(F.min("event_date").alias("start"), F.max("event_date").alias("end"))
    dates = spans.select("app", F.explode(F.sequence("start", "end")).alias("date"))
    ago = F.explode(F.sequence(F.lit(0), F.lit(max(WINDOWS) - 1))).alias("ago")
    reached = summaries.select("*", ago).withColumn("date", F.date_add("event_date", F.col("ago")))
    windows = reached.groupBy("app", "date").agg(*(
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < days, F.col("devices")))).alias(f"approx_devices_{days}d") for days in WINDOWS))
    rows = dates.where(F.col("date") >= date_lit(first)) if first else dates
    return rows.join(windows, ["app", "date"], "left").select(
        "app", F.col("date").alias("event_date"), *(F.coalesce(f"approx_devices_{days}d", F.lit(0)).alias(f"approx_devices_{days}d") for days in WINDOWS))


def session_event_flow(events: DataFrame) -> DataFrame:
    """Per app and event: which event follows in the same session, how often, for how many devices and how soon."""
    name = F.col("event_name")
    for other, one in ALIASES["event"].items():
        name = F.when(name == other, one).otherwise(name)
    session = ["app", "device_vendor_id", "session_id"]
    steps = events.where("device_vendor_id is not null and session_id is not null").select(*session, "event_time", name.alias("event_name"))
    # Copies of a step stand side by side in a session's order. Only the last one is followed by another step, so no shuffle is needed to drop the others.
    step = F.struct("event_time", "event_name")
    following = steps.withColumn("next", F.lead(step).over(Window.partitionBy(*session).orderBy("event_time", "event_name"))).where(~F.col("next").eqNullSafe(step)).select(
        "app", "device_vendor_id", "event_name", F.col("next.event_name").alias("next_event"),
        (F.unix_micros(F.col("next.event_time").cast("timestamp")) - F.unix_micros(F.col("event_time").cast("timestamp"))).alias("micros"))
    # One row per device first, so that the distinct devices need no second copy of every step.
    per_device = following.groupBy("app", "event_name", "next_event", "device_vendor_id").agg(F.count("*").alias("steps"), F.sum("micros").alias("micros"))
    flow = per_device.groupBy("app", "event_name", "next_event").agg(
        F.sum("steps").alias("steps"), F.count("*").alias("devices"), F.sum("micros").alias("micros"))
    all_steps = F.sum("steps").over(Window.partitionBy("app", "event_name"))
    return flow.select("app", "event_name", "next_event", "steps", "devices", (F.col("steps") / all_steps).alias("share"),
                       (F.col("micros") / F.col("steps") / 1e6).alias("mean_seconds"))


def rolling_active_devices_job(spark: SparkSession, base: str) -> DataFrame:
    """Store the history's summaries, add the last day from its own events, and report all dates from the summaries."""
    events, table = read_table(spark, base, "app_events"), os.path.join(work_dir(spark, "active-devices"), "summaries")
    last = events.agg(F.max("event_date")).first()[0]
    if last:
        store_device_summaries(spark, events, table, last=last - dt.timedelta(days=1))
        store_device_summaries(spark, events, table, first=last)
    return rolling_active_devices(read_parts(spark, table, SUMMARY, "event_date"))


def session_event_flow_job(spark: SparkSession, base: str) -> DataFrame:
    return session_event_flow(read_table(spark, base, "app_events"))


ROLLING_ACTIVE_DEVICES_EXACT_SQL = """
with e as (select distinct app, event_date, device_vendor_id from app_events where device_vendor_id is not null),
d as (select app, cast(unnest(generate_series(min(event_date), max(event_date), interval 1 day)) as date) as day from e group by 1)
select d.app, d.day as event_date, count(distinct case when event_date > day - 7 then device_vendor_id end) as devices_7d,
  count(distinct device_vendor_id) as devices_30d
from d left join e on e.app = d.app and event_date between day - 29 and day group by 1, 2
"""

SESSION_EVENT_FLOW_SQL = """
with s as (select distinct app, device_vendor_id, session_id, event_time,
             case event_name when 'Share Action' then 'share_action' else event_name end as event_name
           from app_events where device_vendor_id is not null and session_id is not null),
n as (select *, lead(event_name) over w as next_event, epoch_us(lead(event_time) over w) - epoch_us(event_time) as micros from s
      window w as (partition by app, device_vendor_id, session_id order by event_time, event_name))
select app, event_name, next_event, count(*) as steps, count(distinct device_vendor_id) as devices,
  count(*) / sum(count(*)) over (partition by app, event_name) as share, avg(micros) / 1e6 as mean_seconds
from n group by 1, 2, 3
"""
