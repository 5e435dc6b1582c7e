"""Merging good fetches from the log into the lake.

* :func:`upsert_latest_slices` gives each slice its most recent complete,
  non-empty copy, replacing older ones; slices without such a copy stay.
* :func:`insert_missing_slices` adds only the slices the lake lacks, from
  their earliest good copy, and never touches present slices.
* :func:`monthly_calendar_slices` stores the trading calendar one month per
  slice, dated the 1st, unless the lake holds the month.

Each decides per slice in one aggregation over the light fetch-state table,
then writes the chosen fetches' records with dynamic partition overwrite, so
running a merge again writes the same slices with the same contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake import workspace
from tidelake.config import CALENDAR_DATASET, FETCH_KEY
from tidelake.functions import json_values as J
from tidelake.operators import pages as P
from tidelake.operators import slices as S
from tidelake.plans.replay import FetchLog, write_fetches
from tidelake.sources import lake_listing as L

FETCH = list(FETCH_KEY)
SLICE = ["dataset", "slice_date"]


def _good(log: FetchLog) -> DataFrame:
    return P.good_fetches(log.status).select(*FETCH, "n_rows", "first_requested")


def upsert_latest_slices(spark: SparkSession, page_log: DataFrame, catalog: DataFrame,
                         listing: DataFrame) -> tuple[DataFrame, str]:
    """Every slice in the lake or the log; log winners replace lake contents."""
    work = workspace.new_run_folder(spark, "upsert_latest_slices")
    log = FetchLog(page_log, work)
    winners = P.pick_fetch(_good(log), SLICE, latest=True)
    inventory = L.lake_inventory(listing, catalog).select(*SLICE)
    merged = inventory.join(winners, SLICE, "full_outer").select(
        *SLICE,
        F.when(F.col("run_id").isNotNull(), "log").otherwise("lake").alias("source"),
        "run_id", "n_rows",
    )
    report = workspace.materialize(merged, work, "report")
    write_fetches(spark, log, winners, f"{work}/lake", S.dataset_names(catalog))
    return report, f"{work}/lake"


def insert_missing_slices(spark: SparkSession, page_log: DataFrame, catalog: DataFrame,
                          listing: DataFrame) -> tuple[DataFrame, str]:
    """Slices the lake lacks that the log holds a good copy of, from the earliest copy."""
    work = workspace.new_run_folder(spark, "insert_missing_slices")
    log = FetchLog(page_log, work)
    inventory = L.lake_inventory(listing, catalog).select(*SLICE)
    firsts = P.pick_fetch(_good(log), SLICE, latest=False).join(inventory, SLICE, "left_anti")
    report = workspace.materialize(firsts.select(*SLICE, "run_id", "n_rows"), work, "report")
    write_fetches(spark, log, report, f"{work}/lake", S.dataset_names(catalog))
    return report, f"{work}/lake"


def monthly_calendar_slices(spark: SparkSession, page_log: DataFrame, catalog: DataFrame,
                            listing: DataFrame, dataset: str = CALENDAR_DATASET) -> tuple[DataFrame, str]:
    """Calendar months the lake lacks, each from its latest good range fetch, stored whole."""
    work = workspace.new_run_folder(spark, "monthly_calendar_slices")
    log = FetchLog(page_log.filter(F.col("dataset") == dataset), work)
    inventory = L.lake_inventory(listing, catalog).filter(F.col("dataset") == dataset).select(*SLICE)
    chosen = P.pick_fetch(_good(log), SLICE, latest=True).join(inventory, SLICE, "left_anti")
    chosen = workspace.materialize(chosen, work, "calendar_fetches")
    records = log.records_of(chosen)
    day = J.string_or_null(F.element_at(J.object_fields(F.col("rec")), F.lit("Date")))
    parsed = F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(day, "yyyy-MM-dd"))
    outside = records.select(
        *FETCH,
        F.coalesce(F.trunc(parsed, "month") != F.col("slice_date"), F.lit(True)).alias("outside"),
    ).groupBy(*FETCH).agg(F.count_if("outside").alias("days_outside"))
    report = chosen.join(outside, FETCH, "left").select(
        F.col("slice_date").alias("month_start"), "run_id", "n_rows",
        F.coalesce("days_outside", F.lit(0)).cast("bigint").alias("days_outside"),
    )
    report = workspace.materialize(report, work, "report")
    write_fetches(spark, log, chosen, f"{work}/lake", [dataset])
    return report, f"{work}/lake"
