import datetime as dt
import math
import statistics

import pytest

from cohortlake.plans import activity, billing, experiments
from cohortlake.sources.tables import read_table
from tests.conftest import duck


def test_flow_counts_copies_once_and_deals_sessions_out_once(spark):
    # Made-up events: copies, a repeated name at another time, an alias, and missing times and names.
    at = [dt.datetime(2025, 1, 1, 0, 0, second) for second in range(4)]
    rows = [("a", "d", "s", at[0], "open"), ("a", "d", "s", at[1], "share_action"), ("a", "d", "s", at[1], "Share Action"), ("a", "d", "s", at[3], "share_action"),
            ("a", "e", "s", None, None), ("a", "f", "s", None, "open"), ("a", None, "s", at[0], "open"), ("a", "d", None, at[0], "open")]
    events = spark.createDataFrame(rows * 3, "app string, device_vendor_id string, session_id string, event_time timestamp_ntz, event_name string")
    flow = activity.session_event_flow(events)
    assert {tuple(r) for r in flow.collect()} == {
        ("a", "open", "share_action", 1, 1, 0.5, 1.0), ("a", "open", None, 1, 1, 0.5, None), ("a", "share_action", "share_action", 1, 1, 0.5, 2.0),
        ("a", "share_action", None, 1, 1, 0.5, None), ("a", None, None, 1, 1, 1.0, None)}
    assert activity.session_event_flow(events.limit(0)).count() == 0
    shuffles = [line for line in activity.session_event_flow(events)._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in line]
    assert sum("session_id" in line for line in shuffles) == 1


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_rolling_devices_are_close(spark, request, scale):
    base = request.getfixturevalue(scale)
    got = {(r.app, r.event_date): tuple(r)[2:] for r in activity.rolling_active_devices_job(spark, base).collect()}
    want = {(app, day): counts for app, day, *counts in duck(base).execute(activity.ROLLING_ACTIVE_DEVICES_EXACT_SQL).fetchall()}
    assert set(got) == set(want)
    assert all(abs(g - w) <= 0.15 * w + 3 for k in want for g, w in zip(got[k], want[k]))


def test_new_day_leaves_earlier_windows(spark, small):
    summaries = activity.daily_device_summaries(read_table(spark, small, "app_events")).persist()
    day = dt.date(2025, 6, 15)
    rolling = {tuple(r)[:2]: tuple(r) for r in activity.rolling_active_devices(summaries).collect()}
    before = activity.rolling_active_devices(summaries.where(summaries.event_date < day)).collect()
    assert all(rolling[tuple(r)[:2]] == tuple(r) for r in before)
    month = summaries.where(summaries.event_date.between(day - dt.timedelta(days=29), day))
    assert all(rolling[tuple(r)[:2]] == tuple(r) for r in activity.rolling_active_devices(month, first=day).collect())
    summaries.unpersist()


def plain_revenue(rows):
    """Billed and earned amounts per product and month, payment by payment."""
    newest = {}
    for r in rows:
        key = r.original_store_transaction_id
        newest[key] = max(newest.get(key, (r.file_modified_at, r.export_file)), (r.file_modified_at, r.export_file))
    used = {r for r in rows if (r.file_modified_at, r.export_file) == newest[r.original_store_transaction_id] and r.is_sandbox != "true" and r.refunded_at is None}
    out, ends = {}, {}

    def after(month):
        return (month + dt.timedelta(days=32)).replace(day=1)

    def first(time):
        return time.replace(day=1, hour=0, minute=0, second=0, microsecond=0)

    for r in used:
        net = (r.price_in_usd or 0) * (r.takehome_percentage or 0)
        product, start, end = r.product_identifier, r.start_time, r.end_time
        ends.setdefault(product, []).extend([start, max(start, end or start)])
        out.setdefault((product, first(start)), [0, 0])[0] += net
        month = first(start)
        if end is None or end <= start:
            out[product, month][1] += net
            continue
        while month <= end:
            part = (min(end, after(month)) - max(start, month)) / (end - start)
            out.setdefault((product, month), [0, 0])[1] += net * part
            month = after(month)
    for product, times in ends.items():
        month, deferred = first(min(times)), 0
        while month <= max(times):
            billed, earned = out.setdefault((product, month), [0, 0])
            deferred += billed - earned
            out[product, month].append(deferred)
            month = after(month)
    return {(product, month.date()): amounts for (product, month), amounts in out.items()}


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_recognized_revenue(spark, request, scale):
    base = request.getfixturevalue(scale)
    want = plain_revenue(read_table(spark, base, "billing_exports").collect())
    got = {(r.product_identifier, r.month): tuple(r)[2:] for r in billing.recognized_revenue_job(spark, base).collect()}
    assert set(got) == set(want) and len(want) > 20
    assert all(g == pytest.approx(w, abs=2e-6) for k in want for g, w in zip(got[k], want[k], strict=True))


def test_significance(spark, small):
    outcomes = experiments.experiment_outcomes(read_table(spark, small, "app_events"))
    devices = {}
    for r in outcomes.where("variant_name is not null").collect():
        devices.setdefault((r.experiment_name, r.device_vendor_id), []).append(r)
    groups = {}
    for (name, _), rows in devices.items():
        if len(rows) == 1:
            groups.setdefault((name, rows[0].variant_name), []).append(rows[0])
    got = experiments.experiment_significance(outcomes).collect()
    assert len(got) == 3 * sum(a[0] == b[0] and a[1] < b[1] for a in groups for b in groups) > 0
    for r in got:
        a, b = ([x[experiments.COMPARED[r.metric]] for x in groups[r.experiment_name, v]] for v in (r.variant_a, r.variant_b))
        assert (r.devices_a, r.devices_b) == (len(a), len(b)) and r.difference == pytest.approx(statistics.mean(b) - statistics.mean(a))
        error = math.sqrt(statistics.variance(a) / len(a) + statistics.variance(b) / len(b)) if min(len(a), len(b)) > 1 else 0
        if error == 0:
            assert r.low is r.high is r.p_value is None
        else:
            assert (r.low, r.high) == pytest.approx((r.difference - 1.96 * error, r.difference + 1.96 * error))
            assert r.p_value == pytest.approx(math.erfc(abs(r.difference) / error / math.sqrt(2)), abs=1e-12)


def test_probabilities(spark):
    from pyspark.sql import functions as F
    rows = spark.range(0, 90).select((F.col("id") / 10).alias("z")).select("z", experiments.two_sided_probability(F.col("z"))).collect()
    for z, p in rows:
        want = math.erfc(z / math.sqrt(2))
        assert p == (0 if want < 1e-9 else pytest.approx(want, abs=1e-14))
