"""Readers for the stored tables the jobs work from, each with its declared schema.

Every table is one Parquet dataset named ``<name>.parquet`` under a folder the
caller passes in. Reading with a declared schema keeps types stable from run to
run and lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAGE_LOG_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("slice_date", T.DateType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

LOAD_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("trigger", T.StringType()),
    T.StructField("triggered_at", T.TimestampType()),
    T.StructField("target_date_input", T.StringType()),
    T.StructField("target_month", T.StringType()),
    T.StructField("lookback_days", T.StringType()),
    T.StructField("finished_at", T.TimestampType()),
])

FEED_CATALOG_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("dataset_order", T.IntegerType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("request_mode", T.StringType()),
    T.StructField("grain", T.StringType()),
    T.StructField("pause_s", T.DoubleType()),
    T.StructField("cadence", T.StringType()),
])

LAKE_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modification_time", T.TimestampType()),
])

SCHEMAS = {
    "page_log": PAGE_LOG_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
    "feed_catalog": FEED_CATALOG_SCHEMA,
    "lake_files": LAKE_FILES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table, enforcing its declared schema when it has one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def page_log(spark: SparkSession, folder: str) -> DataFrame:
    """The fetch log; its file splits decide how many tasks read it."""
    return read_table(spark, folder, "page_log")


def load_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_runs")


def feed_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_catalog")


def lake_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lake_files")
