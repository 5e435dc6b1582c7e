"""Loading the recorded fetch log: declared schema, one row per attempt, quarantine.

The log is delivered at least once, so copies of an attempt (identical in
every column) are kept once. Rows that break the log's basic rules are set
aside with a reason instead of being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUIRED = ("attempt_id", "run_id", "dataset", "slice_date", "page_no", "attempt")


def quarantine_reason(known_run):
    """The first rule a log row breaks, or null."""
    reason = F.lit(None).cast("string")
    checks = [(F.col(c).isNull(), f"null_{c}") for c in REQUIRED]
    checks += [
        (F.col("page_no") < 0, "negative_page_no"),
        (F.col("attempt") < 1, "attempt_below_1"),
        (~known_run, "unknown_run"),
    ]
    for cond, name in reversed(checks):
        reason = F.when(cond, F.lit(name)).otherwise(reason)
    return reason


def load_page_log(page_log: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: each attempt once; rule-breaking rows set aside with ``reason``."""
    run_ids = runs.select(F.col("run_id").alias("_run")).distinct().withColumn("_known", F.lit(True))
    tagged = (
        page_log.join(run_ids, page_log["run_id"] == run_ids["_run"], "left")
        .withColumn("reason", quarantine_reason(F.coalesce(F.col("_known"), F.lit(False))))
        .drop("_run", "_known")
    )
    clean = tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(["attempt_id"])
    quarantined = tagged.filter(F.col("reason").isNotNull())
    return clean, quarantined
