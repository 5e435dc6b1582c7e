"""What an existing lake holds: rows per slice, and the rows themselves.

A slice may be stored in either layout. Where it is in both, the partitioned
copy counts and the older file is out of date. Row counts come from Parquet
footers alone. Records come as VARIANT objects, so objects that store one
column with different types are read alike.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.config import SLICE_KEY
from tidelake.sources import lake_listing as L

SLICE = list(SLICE_KEY)
BATCH_ROWS = 4096
_OBJECTS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.parquet"}


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a directory, on any Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def preferred_objects(objects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Slices of the objects in ``objects`` (a row each, with ``path``), without older files that a partitioned copy replaces.

    Returns ``path``, ``layout``, ``dataset`` and ``slice_date``. Paths that name no slice of the catalog are left out.
    """
    counted = L.classify_paths(objects.select("path", F.lit(1).alias("length")), catalog).filter(F.col("reason").isNull())
    best = counted.groupBy(*SLICE).agg(F.max("layout").alias("layout"))  # 'partitioned' sorts after 'legacy'
    return counted.join(best, [*SLICE, "layout"]).select("path", "layout", *SLICE)


def slice_rows(object_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """``dataset``, ``slice_date``, ``layout`` and ``stored_rows`` per slice, from ``path`` and ``n_rows`` per object."""
    held = object_rows.join(preferred_objects(object_rows, catalog), "path")
    return held.groupBy(*SLICE, "layout").agg(F.sum("n_rows").alias("stored_rows"))


def stored_slices(spark: SparkSession, lake_root: str, catalog: DataFrame) -> DataFrame:
    """Rows of every slice the lake under ``lake_root`` holds; slices without rows are not held.

    Only footers are read. A lake that doesn't exist yet holds nothing.
    """
    raw = f"{lake_root.rstrip('/')}/raw"
    if not is_directory(spark, raw):
        return spark.createDataFrame([], "dataset string, slice_date date, layout string, stored_rows bigint")
    # No column is read, so the objects' types don't matter.
    rows = spark.read.schema("_ int").options(**_OBJECTS).parquet(raw)
    objects = rows.groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count("*").alias("n_rows"))
    return slice_rows(objects, catalog)


def _finite(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return pc.if_else(pc.is_finite(column), column, None) if pa.types.is_floating(column.type) else column


def _as_json(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for rows in pq.ParquetFile(pa.BufferReader(content.as_buffer())).iter_batches(BATCH_ROWS):
                table = pa.table({name: _finite(column) for name, column in zip(rows.schema.names, rows.columns)})
                texts = [json.dumps(row, ensure_ascii=False, default=str) for row in table.to_pylist()]
                yield pa.RecordBatch.from_pydict({"path": [path.as_py()] * len(texts), "record": texts})


def stored_records(spark: SparkSession, lake_root: str, catalog: DataFrame) -> DataFrame:
    """Every row of the lake under ``lake_root``: ``dataset``, ``slice_date`` and VARIANT ``rec``, repeats included.

    Each object is read whole by one task, so it must be smaller than 2 GB, as a day of one dataset is.
    """
    raw = f"{lake_root.rstrip('/')}/raw"
    if not is_directory(spark, raw):
        return spark.createDataFrame([], "dataset string, slice_date date, record string").select(*SLICE, F.parse_json("record").alias("rec"))
    names = preferred_objects(L.list_lake(spark, lake_root).filter("length > 0"), catalog)
    files = spark.read.format("binaryFile").options(**_OBJECTS).load(raw).filter("length > 0").select("path", "content")
    rows = files.join(names, "path", "left_semi").mapInArrow(_as_json, "path string, record string")
    return rows.join(names, "path").select(*SLICE, F.parse_json("record").alias("rec"))

