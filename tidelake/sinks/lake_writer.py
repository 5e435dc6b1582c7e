"""Writing slices into the lake's partitioned layout.

Each dataset is its own Parquet table at ``<root>/raw/dataset=<name>``,
partitioned by ``slice_date``. Writes use dynamic partition overwrite, so a
write replaces exactly the slices it carries and leaves every other slice
untouched; an empty write changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.config import NUMERIC_FIELDS, SLICE_KEY
from tidelake.functions import json_values as J

RESERVED = ("slice_date",)


def dataset_path(root: str, dataset: str) -> str:
    return f"{root.rstrip('/')}/raw/dataset={dataset}"


def check_columns(dataset: str, fields: list[str]) -> None:
    """Refuse payload fields that Spark would confuse with each other or with the partition key."""
    seen: dict[str, str] = {}
    for f in list(fields) + list(RESERVED):
        low = f.lower()
        if low in seen:
            raise ValueError(f"{dataset}: payload field {f!r} collides with {seen[low]!r}")
        seen[low] = f


def typed_table(records: DataFrame, fields: list[tuple[str, str]], numeric_fields=NUMERIC_FIELDS,
                keep=()) -> DataFrame:
    """One dataset's records as a wide typed table: ``slice_date`` plus one column per field.

    ``fields`` are ``(name, spark_type)`` pairs from the inferred schema.
    Listed numeric fields are coerced from numbers or numeric text; strings
    are normalized (null and ``None`` become ''); nested values are JSON text.
    """
    m = J.object_fields(F.col("rec"))
    cols = []
    for name, typ in fields:
        v = F.element_at(F.col("_m"), F.lit(name))
        if typ == "double":
            c = J.coerce_number(v) if name in numeric_fields else J.as_double(v)
        elif typ == "bigint":
            c = J.as_long(v)
        elif typ == "boolean":
            c = J.as_bool(v)
        else:
            c = J.normalized_text(v)
        cols.append(c.alias(name))
    return records.withColumn("_m", m).select(*keep, "slice_date", *cols)


def write_slices(df: DataFrame, root: str, dataset: str) -> None:
    """Replace the slices present in ``df`` (and only those) in a dataset's table."""
    (
        df.hint("rebalance", "slice_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("slice_date")
        .parquet(dataset_path(root, dataset))
    )


def write_concurrently(jobs: list[tuple[DataFrame, str]], root: str, threads: int = 8) -> None:
    """Write several datasets' tables as concurrent Spark jobs; each is its own table.

    Every dataset is a separate write with its own columns, so the jobs are
    submitted together and the scheduler fills the cluster with their tasks
    instead of running one small job at a time. The first failure is raised
    once all writes have ended.
    """
    if not jobs:
        return
    with ThreadPoolExecutor(max_workers=min(threads, len(jobs))) as pool:
        futures = [pool.submit(write_slices, df, root, ds) for df, ds in jobs]
    for f in futures:
        f.result()


def empty_slices(spark, root: str, dataset: str, days, fields: list[tuple[str, str]]) -> None:
    """Overwrite single slices with no rows, for slices that lost what they held."""
    none = spark.createDataFrame([], ", ".join(f"`{name}` {kind}" for name, kind in fields))
    for day in days:
        none.write.mode("overwrite").parquet(f"{dataset_path(root, dataset)}/slice_date={day}")


def write_missing_slices(df: DataFrame, root: str, dataset: str, inventory: DataFrame) -> None:
    """Write only the slices the inventory lacks; present slices stay untouched."""
    held = inventory.filter(F.col("dataset") == dataset).select("slice_date")
    write_slices(df.join(held, "slice_date", "left_anti"), root, dataset)


def write_monthly_slices(df: DataFrame, root: str, dataset: str, inventory: DataFrame) -> None:
    """Store each month whole as one slice dated the 1st, unless the lake holds that month."""
    write_missing_slices(df.withColumn("slice_date", F.trunc("slice_date", "month")), root, dataset, inventory)


def read_slices(spark, root: str, dataset: str) -> DataFrame:
    """Read a dataset's table back; ``slice_date`` filters prune partitions."""
    return spark.read.parquet(dataset_path(root, dataset))


def slice_keys(df: DataFrame) -> DataFrame:
    return df.select(*SLICE_KEY).distinct()
