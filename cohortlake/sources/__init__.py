"""Table readers, file loads and sinks."""

from cohortlake.sources.tables import read_table, table_path
from cohortlake.sources.sinks import overwrite_parquet, publish_table, read_back

__all__ = ["read_table", "table_path", "overwrite_parquet", "publish_table", "read_back"]
