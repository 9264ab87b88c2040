"""Which features new devices take up, for every app and without a list of features.

Events, story templates and filters are counted as the log names them. A device's
first use of each feature is found by one aggregate, which combines within tasks, so
that a device with a large share of all events brings one row per feature to the join
with its install time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cohortlake.functions.dates import add_days, as_date, date_lit, ts_lit
from cohortlake.plans import defaults
from cohortlake.sources.tables import read_table

#: Days after the install in which a use counts, per kind of feature.
DAYS = {"event": 1, "template": 3, "filter": 3}
#: The properties of a story page that name a feature.
STORY_EVENT = "story_page_data"
STORY_PROPERTIES = {"template": "template_package_name", "filter": "filter_name"}
#: Spellings of one and the same feature.
ALIASES = {"event": {"Share Action": "share_action"}, "template": {"00001": "CLASSIC"}, "filter": {}}
PAID_STATUSES = ["active", "premium"]


def _plain_property(name: str) -> Column:
    """A top-level property as text; NULL if it is missing, null, nested or in an unreadable object."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("json_meta"), f"$.{name}", "variant"))
    text = F.from_json("json_meta", "map<string,string>")[name]
    return F.when(~kind.rlike("^(OBJECT|ARRAY|VOID)"), text)


def _one_spelling(kind: str, feature: Column) -> Column:
    for other, name in ALIASES[kind].items():
        feature = F.when(feature == other, name).otherwise(feature)
    return feature


def feature_adoption(events: DataFrame, as_of: dt.datetime = defaults.AS_OF) -> DataFrame:
    """Per app, kind and feature: devices old enough to tell, those that used it in time, and how many of these pay."""
    rows = events.where(F.col("device_vendor_id").isNotNull() & (F.col("event_date") <= date_lit(as_date(as_of))))
    story = F.col("event_name") == STORY_EVENT
    named = {"event": F.col("event_name")} | {kind: F.when(story, _plain_property(name)) for kind, name in STORY_PROPERTIES.items()}
    features = F.array(*(F.struct(F.lit(kind).alias("kind"), _one_spelling(kind, name).alias("feature")) for kind, name in named.items()))
    first_uses = (rows.select("app", "device_vendor_id", "event_time", F.explode(features).alias("x"))
                  .where("x.feature is not null")
                  .groupBy("app", "device_vendor_id", "x.kind", "x.feature").agg(F.min("event_time").alias("used_at")))

    installs = rows.groupBy("app", "device_vendor_id").agg(
        F.min("event_time").alias("installed_at"),
        F.max(F.coalesce(F.col("premium_status").isin(PAID_STATUSES), F.lit(False))).alias("paid"))
    over = {kind: add_days(F.col("installed_at"), days) for kind, days in DAYS.items()}
    old_enough = installs.groupBy("app").agg(F.map_from_arrays(
        F.array(*map(F.lit, DAYS)), F.array(*(F.count_if(end < ts_lit(as_of)) for end in over.values()))).alias("devices"))

    end = F.coalesce(*(F.when(F.col("kind") == kind, at) for kind, at in over.items()))
    adopters = (first_uses.join(installs, ["app", "device_vendor_id"])
                .where((F.col("used_at") < end) & (end < ts_lit(as_of)))
                .groupBy("app", "kind", "feature").agg(F.count("*").alias("adopters"), F.count_if("paid").alias("paid_adopters")))
    return (adopters.join(old_enough, "app").withColumn("devices", F.col("devices")[F.col("kind")])
            .select("app", "kind", "feature", "devices", "adopters", (F.col("adopters") / F.col("devices")).alias("adoption_rate"), "paid_adopters"))


def feature_adoption_job(spark: SparkSession, base: str) -> DataFrame:
    return feature_adoption(read_table(spark, base, "app_events"))


# Independent DuckDB statement of the job at its default parameters.
FEATURE_ADOPTION_SQL = """
with r as (select * from app_events where device_vendor_id is not null and event_date <= date '2025-07-01'),
i as (select app, device_vendor_id, min(event_time) as installed_at,
        coalesce(bool_or(premium_status in ('active', 'premium')), false) as paid from r group by 1, 2),
p as (select *, try(json(json_meta)) as j from r where event_name = 'story_page_data'),
u as (
  select app, device_vendor_id, event_time, 'event' as kind, 1 as days,
    case event_name when 'Share Action' then 'share_action' else event_name end as feature from r
  union all
  select app, device_vendor_id, event_time, 'template', 3,
    case json_extract_string(j, '$.template_package_name') when '00001' then 'CLASSIC' else json_extract_string(j, '$.template_package_name') end
  from p where json_type(j, '$.template_package_name') not in ('OBJECT', 'ARRAY', 'NULL')
  union all
  select app, device_vendor_id, event_time, 'filter', 3, json_extract_string(j, '$.filter_name')
  from p where json_type(j, '$.filter_name') not in ('OBJECT', 'ARRAY', 'NULL')
),
a as (
  select u.app, kind, feature, days, count(distinct u.device_vendor_id) as adopters,
    count(distinct case when paid then u.device_vendor_id end) as paid_adopters
  from u join i on u.app = i.app and u.device_vendor_id = i.device_vendor_id
  where event_time < installed_at + to_days(days) and installed_at + to_days(days) < timestamp '2025-07-01' group by 1, 2, 3, 4
),
d as (select app, days, count(*) as devices from i, (values (1), (3)) v(days)
      where installed_at + to_days(days) < timestamp '2025-07-01' group by 1, 2)
select a.app, kind, feature, devices, adopters, adopters / devices as adoption_rate, paid_adopters
from a join d on a.app = d.app and a.days = d.days
"""
