"""Jobs on a lake that already exists: load runs into it, restore short slices, move it to one layout.

Slices are replaced whole and always written in the partitioned layout. An
older file of a replaced slice is never read again, as every reader prefers the
partitioned copy; removing it is left to the owner of the lake. Slices that a
job doesn't write keep their files as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake import workspace
from tidelake.config import FETCH_KEY, SLICE_KEY
from tidelake.operators import pages as P
from tidelake.operators import records as R
from tidelake.operators import slices as S
from tidelake.plans.replay import FetchLog, write_fetches
from tidelake.sinks import lake_writer as W
from tidelake.sources import stored_slices as ST

FETCH, SLICE = list(FETCH_KEY), list(SLICE_KEY)


def visited_slices(runs: DataFrame, catalog: DataFrame, status: DataFrame) -> DataFrame:
    """Every slice that ``runs`` visit, with the place of the visit in time (``at``) and the fetch it made."""
    visits = S.expected_slices(runs, catalog).select(*FETCH, "job", "dataset_order")
    placed = visits.join(runs.select("run_id", F.struct("triggered_at", "run_id").alias("at")), "run_id")
    good = F.coalesce((F.col("state") == "complete") & (F.col("n_rows") > 0), F.lit(False))
    return placed.join(status.select(*FETCH, "state", "n_rows"), FETCH, "left").withColumn("good", good)


def slice_writes(visits: DataFrame, held: DataFrame) -> DataFrame:
    """What each slice holds after all visits, carried out in order on a lake that holds ``held``.

    A daily run replaces the slice whenever its fetch is good. Any other run fills it only while it is absent, which
    can happen once at most: at the first good visit. So the order of visits needs two extremes per slice, which are
    combined before they are shuffled, and no slice's visits are ever sorted in one place.
    """
    wrote, daily = F.struct("run_id", "n_rows"), F.col("job") == "daily"
    per_slice = visits.filter("good").groupBy(*SLICE).agg(
        F.min_by(F.struct("run_id", "n_rows", "job"), "at").alias("first"),
        F.max_by(wrote, F.when(daily, F.col("at"))).alias("last_daily"),
        F.count_if(daily).alias("n_daily"),
    )
    filled = F.col("stored_rows").isNull() & (F.col("first.job") != "daily")
    by = F.coalesce("last_daily", F.when(filled, F.struct("first.run_id", "first.n_rows")))
    after = held.select(*SLICE, "stored_rows").join(per_slice, SLICE, "full_outer").withColumn("by", by)
    return after.select(
        *SLICE, "by.run_id", F.coalesce("by.n_rows", "stored_rows").alias("n_rows"),
        F.coalesce(F.col("n_daily") + filled.cast("int"), F.lit(0)).cast("bigint").alias("n_writes"),
    ).filter(F.col("n_rows").isNotNull())


def visit_report(visits: DataFrame, held: DataFrame) -> DataFrame:
    """What every run did with every slice it visited: saved, recovered, skipped, no_data or failed."""
    firsts = visits.filter("good").groupBy(*SLICE).agg(F.min("at").alias("first_good"))
    known = visits.join(held.select(*SLICE, F.lit(True).alias("held")), SLICE, "left").join(firsts, SLICE, "left")
    present = F.coalesce("held", F.lit(False)) | F.coalesce(F.col("first_good") < F.col("at"), F.lit(False))
    outcome = (
        F.when((F.col("job") != "daily") & present, "skipped")
        .when(F.col("good"), F.when(F.col("job") == "repair", "recovered").otherwise("saved"))
        .when(F.col("state") == "complete", "no_data").otherwise("failed")
    )
    n_rows = F.when(outcome != "skipped", F.col("n_rows"))
    return known.select("run_id", "job", "dataset", "slice_date", outcome.alias("outcome"), n_rows.alias("n_rows"), "dataset_order")


def load_into_lake(spark: SparkSession, lake_root: str, runs: DataFrame, page_log: DataFrame,
                   catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Carry out all ``runs``, one after another, on the lake under ``lake_root``.

    ``page_log`` holds what the upstream answered to the runs, as recorded or as a scan returns it. Runs with unusable
    arguments visit nothing. Returns the final slices (``run_id``, the last run that wrote it, ``n_rows`` and
    ``n_writes``) and the report of every run's slices, both written as tables. With the same input again, daily runs
    write the same slices again, and backfills and repairs write nothing.
    """
    work = workspace.new_run_folder(spark, "load_into_lake")
    held = workspace.materialize(ST.stored_slices(spark, lake_root, catalog), work, "held")
    log = FetchLog(page_log, work)
    visits = workspace.materialize(visited_slices(runs, catalog, log.status), work, "visits")
    report = workspace.materialize(visit_report(visits, held), work, "report")
    after = workspace.materialize(slice_writes(visits, held), work, "slices")
    write_fetches(spark, log, after.filter("n_writes > 0"), lake_root, S.dataset_names(catalog))
    return after, report


def short_slices(held: DataFrame, status: DataFrame) -> DataFrame:
    """Slices of ``held`` with fewer rows than their latest good fetch, and that fetch."""
    latest = P.pick_fetch(P.good_fetches(status).select(*FETCH, "n_rows", "first_requested"), SLICE)
    short = held.join(latest, SLICE).filter("stored_rows < n_rows")
    return short.select(*SLICE, "stored_rows", "run_id", "n_rows")


def repair_short_slices(spark: SparkSession, lake_root: str, page_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Restore slices that hold fewer rows than the upstream sent, each whole from its latest good fetch.

    Returns the slices as they were found. Run again, it finds none.
    """
    work = workspace.new_run_folder(spark, "repair_short_slices")
    log = FetchLog(page_log, work)
    short = workspace.materialize(short_slices(ST.stored_slices(spark, lake_root, catalog), log.status), work, "short")
    write_fetches(spark, log, short, lake_root, S.dataset_names(catalog))
    return short


def _column_summary(table: DataFrame, dataset: str, fields: list[tuple[str, str]]) -> DataFrame:
    counts = [F.count(F.col(f"`{name}`")).alias(str(i)) for i, (name, _) in enumerate(fields)]
    totals = table.agg(F.count("*").alias("n_rows"), F.count_distinct("slice_date").alias("n_slices"), *counts)
    columns = F.array(*(F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("spark_type"), F.col(str(i)).alias("n_values"))
                        for i, (name, kind) in enumerate(fields)))
    exploded = totals.select("n_rows", "n_slices", F.explode(columns).alias("c"))
    return exploded.select(F.lit(dataset).alias("dataset"), "c.column_name", "c.spark_type", "n_rows", "c.n_values", "n_slices")


def migrate_lake(spark: SparkSession, source_root: str, target_root: str, catalog: DataFrame) -> DataFrame:
    """Copy the lake under ``source_root`` to ``target_root``, in the partitioned layout and with one type per column.

    Types are inferred from all stored rows, so files with whole and with fractional numbers agree. Afterwards every
    slice's row count is compared with its old files; a difference is an error, and the source stays as it was either
    way. Returns a row per dataset and column. A moved lake moves to an equal one.
    """
    work = workspace.new_run_folder(spark, "migrate_lake")
    stored = ST.stored_records(spark, source_root, catalog)
    stored.write.partitionBy("dataset").parquet(f"{work}/records")
    records = spark.read.schema(stored.schema).parquet(f"{work}/records")
    no_fetch = {"run_id": F.lit(0), "page_no": F.lit(0), "pos": F.lit(0)}
    rows = R.schema_rows(R.infer_record_schema(records.withColumns(no_fetch)))
    fields = {dataset: [(name, kind) for d, name, kind in rows if d == dataset] for dataset in sorted({r[0] for r in rows})}
    for dataset, columns in fields.items():
        W.check_columns(dataset, [name for name, _ in columns])
    W.write_concurrently([(W.typed_table(records.filter(F.col("dataset") == d), c), d) for d, c in fields.items()], target_root)

    before, after = (ST.stored_slices(spark, root, catalog).drop("layout") for root in (source_root, target_root))
    wrong = before.exceptAll(after).unionByName(after.exceptAll(before)).select(*SLICE).limit(5).collect()
    if wrong:
        raise ValueError(f"slices differ in their number of rows after the move, such as {wrong}")
    tables = [_column_summary(W.read_slices(spark, target_root, d), d, c) for d, c in fields.items()]
    none = spark.createDataFrame([], "dataset string, column_name string, spark_type string, n_rows bigint, n_values bigint, n_slices bigint")
    return reduce(DataFrame.unionByName, tables, none)
