"""Structured Streaming variants of the incremental jobs.

* ``subscription_events_stream``: the billing fact is a stateless projection,
  appended to a date-partitioned Parquet sink; the file sink's commit log makes
  a replayed micro-batch write nothing twice.
* ``query_log_stream``: the flattened query-job view of the audit log, same
  pattern, refreshed on a processing-time schedule.
* ``install_dimension_stream`` and ``latest_report_stream``: per micro-batch
  ``foreachBatch`` merges into a stored table. The stored state is the table
  itself (first-seen and latest-delivery state never expires, so a watermark
  could not bound it); each batch writes a new version named by its batch id
  and a replayed batch id is skipped, so a restart never applies a batch twice.

Every stream keeps its progress in a checkpoint folder under the session's
checkpoint root and can run continuously (processing-time trigger) or drain
what is available and stop (``availableNow``), which is how scheduled runs and
tests use them.
"""

from cohortlake.streaming.streams import (
    install_dimension_stream,
    latest_report_stream,
    query_log_stream,
    read_stream_table,
    subscription_events_stream,
)

__all__ = ["install_dimension_stream", "latest_report_stream", "query_log_stream", "read_stream_table",
           "subscription_events_stream"]
