"""Laws the jobs keep: idempotent merges, growth accounting identity, partition-independent results."""

import datetime as dt

from pyspark.sql import functions as F
from cohortlake.plans import subscriptions as S
from cohortlake.sources.tables import read_table


def test_growth_accounting_identity(spark, small):
    subs = S.subscription_events(read_table(spark, small, "billing_events")).where(F.col("app") == "photo")
    product = "app.photo.premium.monthly"
    seg = {(r.time_period, r.segment): r.total_subscribers for r in S.growth_segments(
        subs, product, "month", dt.date(2000, 1, 1), dt.date(2030, 1, 1)).collect()}
    payers = {}
    for (tp, name), n in seg.items():
        if name != "Churn":
            payers[tp] = payers.get(tp, 0) + n
    periods = sorted({tp for tp, _ in seg})
    for tp in periods[1:]:
        change = sum(seg.get((tp, name), 0) for name in ("New", "Re-activation", "Churn"))
        assert payers.get(tp - 1, 0) + change == payers.get(tp, 0), tp
