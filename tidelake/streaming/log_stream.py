"""Structured Streaming jobs over the fetch log.

The log is read with ``readStream`` from a directory of Parquet files that
grows as attempts are shipped. Progress (the files already read) and keyed
state (attempt ids seen, per-window counts) live in the checkpoint, so a
stopped job resumes where it left off; ``trigger(availableNow=True)`` runs a
job as a batch over whatever has arrived.

* :func:`stream_dedup_page_log` appends each attempt exactly once to a
  clean table, whatever the arrival order and however often a row is
  delivered again.
* :func:`rate_limit_windows` counts requests per run and UTC minute.
* :func:`incremental_load` keeps the lake current from daily runs' fetches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.config import RATE_LIMIT_PER_MINUTE
from tidelake.operators.pages import FETCH_CTES
from tidelake.sources.stored_slices import is_directory
from tidelake.sources.tables import PAGE_LOG_SCHEMA
from tidelake.streaming.fed_lake import FedLake


def read_table_stream(spark: SparkSession, folder: str, name: str = "page_log") -> DataFrame:
    """A stored table as a stream: its directory if it is one, else its single file in ``folder``."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return read_log_stream(spark, path)
    return read_log_stream(spark, folder, glob=f"{name}.parquet")


def read_log_stream(spark: SparkSession, path: str, glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The fetch log under ``path`` as a stream with its declared schema."""
    reader = spark.readStream.schema(PAGE_LOG_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path``, or None before its first write."""
    if not is_directory(spark, path):
        return None
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _merge_partitions(spark: SparkSession, changed: DataFrame, target: str, keys: list[str],
                      part: str) -> DataFrame:
    """Rows of the partitions ``changed`` touches: its rows, plus the stored rows whose keys it lacks."""
    old = _existing(spark, target, changed.schema)
    if old is None:
        return changed
    touched = changed.select(part).distinct()
    kept = old.join(touched, part, "left_semi").join(changed.select(*keys), keys, "left_anti")
    return kept.select(*changed.columns).unionByName(changed)


def _stage_path(checkpoint: str, batch_id: int) -> str:
    return f"{checkpoint}/staging/batch_id={batch_id}/{uuid.uuid4().hex}"


def _replace_partitions(merged: DataFrame, target: str, staging: str, part: str) -> None:
    """Stage ``merged`` (a replayed batch overwrites its own stage), then replace
    exactly its partitions of ``target``."""
    merged.write.partitionBy(part).parquet(staging)
    staged = merged.sparkSession.read.schema(merged.schema).parquet(staging)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part).parquet(target))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dedup_page_log(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append each distinct attempt once to the Parquet table at ``target``.

    Seen attempt ids are the streaming deduplication state in the
    checkpoint; the file sink's commit log makes the append exactly once.
    """
    query = (
        stream.dropDuplicates(["attempt_id"])
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def rate_limit_windows(stream: DataFrame, target: str, checkpoint: str,
                       limit: int = RATE_LIMIT_PER_MINUTE, lateness_hours: int = 24) -> DataFrame:
    """Requests per run and UTC minute, keeping attempts logged at most
    ``lateness_hours`` after their minute ends; ``over_limit`` above ``limit``.

    The lateness rule is applied per row, so the counts do not depend on
    arrival order. Counts are kept as streaming state and each micro-batch
    replaces the changed windows in the result table, partitioned by day.
    """
    spark = stream.sparkSession
    start = F.date_trunc("minute", F.col("requested_at"))
    rows = (
        stream.dropDuplicates(["attempt_id"])
        .withColumn("window_start", start)
        .filter(F.col("logged_at") <= F.col("window_start") + F.expr(f"INTERVAL {60 + lateness_hours * 3600} SECONDS"))
    )
    counts = rows.groupBy("run_id", "window_start").agg(F.count("*").alias("requests"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("window_day", F.to_date("window_start"))
        merged = _merge_partitions(spark, changed, target, ["run_id", "window_start"], "window_day")
        _replace_partitions(merged, target, _stage_path(checkpoint, batch_id), "window_day")

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(target).select(
        "run_id", "window_start", "requests", (F.col("requests") > limit).alias("over_limit")
    )


def incremental_load(stream: DataFrame, runs: DataFrame, lake_root: str, state_root: str,
                     checkpoint: str) -> DataFrame:
    """Keep the lake current from daily runs' fetches read as a stream.

    Only fetches of runs whose job is ``daily`` count. Each slice holds the complete, non-empty fetch whose earliest
    request is latest, ties to the larger run id. The table of slices is returned once the stream has caught up; it
    doesn't depend on the order of arrival, on stops or on rows that arrive again.
    """
    lake = FedLake(stream.sparkSession, lake_root, state_root)
    daily = runs.filter(F.col("job") == "daily").select("run_id").distinct()
    query = (
        stream.join(daily, "run_id", "left_semi")
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: lake.add(batch, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return lake.slices().select("dataset", "slice_date", "run_id", "n_rows")


# Reference SQL (DuckDB) of the slices an incremental load leaves, used by the tests.
INCREMENTAL_LOAD_SQL = f"""WITH {FETCH_CTES}
SELECT dataset, slice_date, run_id, n_rows FROM st JOIN load_runs USING (run_id) WHERE job = 'daily' AND state = 'complete' AND n_rows > 0
QUALIFY row_number() OVER (PARTITION BY dataset, slice_date ORDER BY first_requested DESC, run_id DESC) = 1"""
