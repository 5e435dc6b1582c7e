"""tidelake: build and maintain a date-partitioned market-data lake on Spark.

The lake keeps one slice of rows per ``(dataset, slice_date)``. Slices come
from a paginated JSON feed whose every HTTP attempt is recorded in a fetch
log. The package turns that log into typed, partitioned Parquet tables and
keeps the lake complete through daily loads, month backfills, gap repair and
a streaming incremental load, all expressed as DataFrame operators.
"""

__version__ = "0.1.0"
