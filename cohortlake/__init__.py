"""cohortlake: subscription-app analytics as composable Spark DataFrame jobs.

From client event logs, store billing feeds, attribution touches and search-ad
reports the library builds install and device dimensions, subscription facts,
cohort and churn reports, first-touch attribution with projected value,
reconciled ad spend, experiment outcomes, JSON property profiles, machine
learning feature tables and data-quality checks.

Layout:

* ``functions``  column expressions whose Spark default differs from what the
  analytics need (Sunday weeks, month boundaries, JSON scalars, ...).
* ``operators``  reusable relational building blocks: latest-row dedup,
  coalescing full joins, anchored windowed metrics, join-based merges.
* ``sources``    table readers, file loads and sinks.
* ``plans``      the analytics jobs themselves, one module per area.
* ``streaming``  Structured Streaming variants of the incremental jobs.
"""

from cohortlake.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
