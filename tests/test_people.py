import random

from cohortlake.plans import adoption, people

from tests.conftest import assert_same, duck


def plain_people(rows):
    """Each device's person, its devices and subscribers, by merging sets."""
    owner = {d: {d} for d, *_ in rows if d is not None}
    first = {}
    for d, subscriber, ad in rows:
        for key in (("s", subscriber), ("a", ad)):
            if d is None or key[1] in (None, "", people.NO_AD_ID):
                continue
            one, other = owner[first.setdefault(key, d)], owner[d]
            if one is not other:
                one |= other
                for x in other:
                    owner[x] = one
    return {d: (min(group), len(group), len({s for x, s, _ in rows if x in group and s})) for d, group in owner.items()}


def check(spark, rows):
    events = spark.createDataFrame(rows, "device_vendor_id string, subscriber_id string, idfa string").repartition(5)
    got = {r.device_vendor_id: (r.person_id, r.person_devices, r.person_subscribers) for r in people.person_devices(events).collect()}
    assert got == plain_people(rows)
    return got


def test_chains_repeats_and_ids_that_link_nothing(spark):
    rows = [("b", "s1", None), ("a", "s1", ""), ("c", None, "x"), ("b", "s2", "x"), ("B", "S1", "X"), ("d", "", people.NO_AD_ID),
            ("e", None, people.NO_AD_ID), ("f", people.NO_AD_ID, None), ("g", people.NO_AD_ID, None), (None, "s1", "x"), ("", "s9", None)] * 2
    rows += [(f"chain{i:02}", f"link{i // 2}", f"ad{(i + 1) // 2}") for i in range(40)]
    got = check(spark, rows)
    assert got["c"] == ("a", 3, 2) and got["chain39"][1] == 40 and got["f"] == ("f", 1, 1)


def test_one_id_on_very_many_devices(spark):
    rng = random.Random(1)
    rows = [(f"d{i:05}", rng.choice([None, f"s{rng.randrange(4000)}"]), "everywhere" if i % 3 else f"ad{i}") for i in range(6000)]
    check(spark, rows)


def test_people_of_the_event_log(spark, small, odd):
    for base in (small, odd):
        rows = spark.read.parquet(f"{base}/app_events.parquet").select("device_vendor_id", "subscriber_id", "idfa").distinct().collect()
        got = {r.device_vendor_id: tuple(r)[1:] for r in people.person_devices_job(spark, base).collect()}
        assert got == plain_people([tuple(r) for r in rows])


def test_feature_adoption(spark, small, odd):
    for base in (small, odd):
        assert_same(adoption.feature_adoption_job(spark, base), duck(base), adoption.FEATURE_ADOPTION_SQL)


def test_erasure_covers_the_whole_person_in_every_table(spark, tmp_path):
    schemas = {"app_events": "device_vendor_id string, subscriber_id string, idfa string, n int", "attribution_touches": "device_uid string",
               "billing_events": "original_transaction_id string", "subscription_statuses": "original_transaction_id string",
               "billing_exports": "original_store_transaction_id string"}
    # Made-up ids: "ask" shares a subscription with "other", which shares an ad id with a row without a device.
    rows = {"app_events": [("ask", "s1", None, 1), ("other", "s1", "x", 1), (None, None, "x", 1), ("else", "s2", people.NO_AD_ID, 1),
                           ("else", "s2", people.NO_AD_ID, 1), ("ask", None, people.NO_AD_ID, 2), (None, None, None, 3), ("ASK", None, None, 4)],
            "attribution_touches": [("ASK",), ("Other",), ("else",), (None,)], "billing_events": [("s1",), ("s1",), ("s2",), (None,)],
            "subscription_statuses": [("s2",), ("S1",)], "billing_exports": [("s1",)]}
    tables = {name: spark.createDataFrame(rows[name], schema) for name, schema in schemas.items()}
    requests = spark.createDataFrame([("ask",), ("ask",), ("unknown",), (None,)], "device_vendor_id string")
    report = {r.table_name: tuple(r)[1:] for r in people.erase_people(spark, tables, requests, str(tmp_path)).collect()}
    assert report == {"app_events": (8, 4, 4), "attribution_touches": (4, 2, 2), "billing_events": (4, 2, 2),
                      "subscription_statuses": (2, 0, 2), "billing_exports": (1, 1, 0)}
