"""People behind devices: devices that share a subscription or an advertising id belong to one person.

Every shared id links its devices to the smallest of them, so an id on a million
devices gives a million links and not their square. The links form a graph whose
connected components are the people.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cohortlake.operators.graph import components
from cohortlake.sources.sinks import saved, write_version
from cohortlake.sources.tables import read_table

#: An advertising id that says only that tracking is limited.
NO_AD_ID = "00000000-0000-0000-0000-000000000000"


def device_ids(events: DataFrame) -> DataFrame:
    """Distinct ``device_vendor_id``, ``kind`` (subscriber or ad) and ``id``; devices without ids have one row with nulls."""
    ids = F.array(F.struct(F.lit("subscriber").alias("kind"), F.nullif("subscriber_id", F.lit("")).alias("id")),
                  F.struct(F.lit("ad").alias("kind"), F.nullif("idfa", F.lit("")).alias("id")))
    rows = events.where(F.col("device_vendor_id").isNotNull()).select("device_vendor_id", F.explode(ids).alias("x"))
    return rows.select("device_vendor_id", F.when(F.col("x.id").isNotNull(), F.col("x.kind")).alias("kind"), "x.id").distinct()


def linking(ids: DataFrame) -> DataFrame:
    """The ids that tell people apart."""
    return ids.where(F.col("id").isNotNull() & (F.col("id") != NO_AD_ID))


def person_devices(events: DataFrame) -> DataFrame:
    """Every device with its person: the smallest device id that links reach, the person's devices and subscribers."""
    ids = saved(device_ids(events), "device-ids")
    shared = linking(ids)
    smallest = shared.groupBy("kind", "id").agg(F.min("device_vendor_id").alias("b"), F.count("*").alias("devices"))
    links = shared.join(smallest.where("devices > 1"), ["kind", "id"]).select(F.col("device_vendor_id").alias("a"), "b")
    roots = components(links)
    people = saved(
        ids.select("device_vendor_id").distinct().join(roots.withColumnRenamed("node", "device_vendor_id"), "device_vendor_id", "left")
        .select("device_vendor_id", F.coalesce("root", "device_vendor_id").alias("person_id")), "people")

    # A subscriber's devices are one person's, so one of them is enough; only ids that link nothing can be several people's.
    subscribers = smallest.where("kind = 'subscriber'").select(F.col("b").alias("device_vendor_id"), "id").union(
        ids.where((F.col("kind") == "subscriber") & (F.col("id") == NO_AD_ID)).select("device_vendor_id", "id"))
    counted = subscribers.join(people, "device_vendor_id").groupBy("person_id").agg(F.count_distinct("id").alias("person_subscribers"))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("person_devices")).join(counted, "person_id", "left")
    return people.join(sizes, "person_id").select(
        "device_vendor_id", "person_id", "person_devices", F.coalesce("person_subscribers", F.lit(0)).alias("person_subscribers"))


def people_to_erase(events: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All devices (``device``) of the people who own a requested ``device_vendor_id``, and all ids (``id``) on their events."""
    people = saved(person_devices(events).select("device_vendor_id", "person_id"), "people")
    persons = people.join(requests.select("device_vendor_id").distinct(), "device_vendor_id").select("person_id").distinct()
    devices = saved(people.join(persons, "person_id").select(F.col("device_vendor_id").alias("device")), "erased-devices")
    ids = linking(device_ids(events)).join(devices, F.col("device_vendor_id") == F.col("device"), "left_semi").select("id").distinct()
    return devices, saved(ids, "erased-ids")


#: Per table, its columns that identify a person and what they hold.
IDENTIFIERS = {
    "app_events": {"device_vendor_id": "device", "subscriber_id": "id", "idfa": "id"},
    "attribution_touches": {"device_uid": "device in any case"},
    "billing_events": {"original_transaction_id": "id"},
    "subscription_statuses": {"original_transaction_id": "id"},
    "billing_exports": {"original_store_transaction_id": "id"},
}


def erase_people(spark: SparkSession, tables: dict[str, DataFrame], requests: DataFrame, out_dir: str) -> DataFrame:
    """Rewrite every table without the people who asked for it; report rows before, erased and after per table.

    Rows whose ids are null or belong to nobody who asked stay as they are and as
    often as they were. The new tables are searched once more, and an id that is
    still in one of them is an error.
    """
    devices, ids = people_to_erase(tables["app_events"], requests)
    keys = {"device": devices.select(F.col("device").alias("_key")), "id": ids.select(F.col("id").alias("_key")),
            "device in any case": devices.select(F.lower("device").alias("_key")).distinct()}

    def matched(table: DataFrame, column: str, kind: str, how: str) -> DataFrame:
        value = F.lower(table[column]) if kind == "device in any case" else table[column]
        return table.join(keys[kind], value == F.col("_key"), how)

    report = []
    for name, table in tables.items():
        left = table
        for column, kind in IDENTIFIERS[name].items():
            left = matched(left, column, kind, "left_anti")
        written = spark.read.schema(table.schema).parquet(write_version(spark, left, os.path.join(out_dir, name), description="without erased people"))
        for column, kind in IDENTIFIERS[name].items():
            if not matched(written, column, kind, "left_semi").isEmpty():
                raise RuntimeError(f"{name}.{column} still holds ids that should be erased")
        before, after = table.count(), written.count()
        report.append((name, before, before - after, after))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_after long")


def person_devices_job(spark: SparkSession, base: str) -> DataFrame:
    return person_devices(read_table(spark, base, "app_events"))
