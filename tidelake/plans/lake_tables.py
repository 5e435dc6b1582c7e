"""Typed per-dataset tables, and reading slices back from the lake.

:func:`normalize_all_datasets` writes the records of every complete fetch as
one typed Parquet table per dataset (columns from the dataset's inferred
schema, plus the fetch and position they came from), partitioned by
``slice_date``. :func:`read_lake_range` reads a date range of one dataset
back from a lake held in either layout, scanning only the slices in range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake import workspace
from tidelake.functions import json_values as J
from tidelake.operators import pages as P
from tidelake.operators import records as R
from tidelake.sinks import lake_writer as W
from tidelake.sources import lake_listing as L

# Columns kept beside the payload: the fetch and position each row came from.
KEEP = ("run_id", "page_no", "pos")


def normalize_all_datasets(spark: SparkSession, page_log: DataFrame, root: str) -> DataFrame:
    """Write each dataset's complete fetches as its own typed table; return per-slice counts read back.

    Records are stored by dataset, so that each table's write reads only its own.
    """
    records = workspace.materialize(P.complete_records(page_log), f"{root}/_work", "records", by=["dataset"])
    rows = R.schema_rows(R.infer_record_schema(records))
    tables = {d: [(f, t) for of, f, t in rows if of == d] for d in sorted({r[0] for r in rows})}
    for dataset, fields in tables.items():
        W.check_columns(dataset, [f for f, _ in fields] + list(KEEP))
    W.write_concurrently(
        [(W.typed_table(records.filter(F.col("dataset") == d), fields, keep=KEEP), d) for d, fields in tables.items()], root)
    written = []
    for dataset, fields in tables.items():
        back = W.read_slices(spark, root, dataset)
        written.append(
            back.groupBy("slice_date").agg(
                F.count_distinct("run_id").alias("n_fetches"), F.count("*").alias("n_rows"))
            .select(F.lit(dataset).alias("dataset"), "slice_date", "n_fetches", "n_rows",
                    F.lit(len(fields)).alias("n_columns"))
        )
    if not written:
        return spark.createDataFrame(
            [], "dataset string, slice_date date, n_fetches bigint, n_rows bigint, n_columns int")
    result = written[0]
    for df in written[1:]:
        result = result.unionByName(df)
    return result


def plan_lake_range(listing: DataFrame, catalog: DataFrame, dataset: str, start: dt.date, end: dt.date) -> DataFrame:
    """The objects a read of ``dataset`` between ``start`` and ``end`` scans.

    One layout per slice: the partitioned copy when the lake holds both.
    """
    counted = L.classify_paths(listing, catalog).filter(F.col("reason").isNull())
    in_range = counted.filter(
        (F.col("dataset") == dataset) & F.col("slice_date").between(F.lit(start), F.lit(end))
    )
    partitioned = in_range.filter(F.col("layout") == "partitioned")
    legacy = in_range.filter(F.col("layout") == "legacy").join(
        partitioned.select("slice_date").distinct(), "slice_date", "left_anti")
    return partitioned.unionByName(legacy).select("dataset", "slice_date", "layout", "path", "length")


def _whole_number(v: Column) -> Column:
    """A variant value as bigint if it is a number without a fraction, else null."""
    t = J.variant_type(v)
    is_number = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(is_number & (J.as_double(v) == J.as_long(v)), J.as_long(v))


def range_rows(rows: DataFrame, catalog: DataFrame, dataset: str, start: dt.date, end: dt.date,
               fields: dict[str, str]) -> DataFrame:
    """Typed rows of ``dataset`` for slices between ``start`` and ``end``, from the lake's rows as a table.

    ``rows`` needs ``path``, the object that holds the row, and ``record``, the row as JSON.
    ``fields`` gives each column's type: ``string``, ``bigint`` or ``double``. Only the records of
    slices in range are parsed. One that isn't an object gives empty texts and nulls.
    """
    mine = rows.filter(F.col("path").contains(dataset)).select("path", "record")
    listing = mine.select("path").distinct().withColumn("length", F.lit(1).cast("bigint"))
    plan = plan_lake_range(listing, catalog, dataset, start, end).select("path", "slice_date")
    readers = {"string": J.normalized_text, "bigint": _whole_number, "double": J.coerce_number}
    parsed = mine.join(plan, "path").select("slice_date", J.object_fields(F.try_parse_json("record")).alias("_m"))
    return parsed.select("slice_date", *(readers[kind](F.col("_m")[name]).alias(name) for name, kind in fields.items()))


def read_lake_range(spark: SparkSession, root: str, dataset: str, start: dt.date, end: dt.date,
                    catalog: DataFrame) -> DataFrame:
    """Rows of ``dataset`` for slices between ``start`` and ``end`` from a live lake.

    The partitioned table is read with a ``slice_date`` filter, which prunes
    partitions; one-file-per-slice objects are read only for slices in range
    that the partitioned table lacks, each tagged with its slice date.
    """
    plan = plan_lake_range(L.list_lake(spark, root), catalog, dataset, start, end)
    files = plan.select("layout", "path", "slice_date").collect()
    frames = []
    if any(r["layout"] == "partitioned" for r in files):
        frames.append(
            W.read_slices(spark, root, dataset).filter(F.col("slice_date").between(F.lit(start), F.lit(end)))
        )
    legacy = [(r["path"], r["slice_date"]) for r in files if r["layout"] == "legacy"]
    if legacy:
        dates = spark.createDataFrame(legacy, "path string, slice_date date")
        old = spark.read.parquet(*[p for p, _ in legacy]).withColumn("path", F.col("_metadata.file_path"))
        frames.append(old.join(dates, "path").drop("path"))
    if not frames:
        return spark.createDataFrame([], "slice_date date")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
