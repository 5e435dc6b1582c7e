"""Where jobs keep the tables they write: lakes, reports and intermediate results.

Everything a job writes goes under the shared folder the session names in
``spark.checkpoint.dir``, so that intermediate tables survive the loss of an
executor and every executor can read them. Each run takes a fresh folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, which the driver and all executors must share."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{shared_root(spark)}/tidelake/{job}-{uuid.uuid4().hex}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder, on any Hadoop file system, unless it is there."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def materialize(df: DataFrame, folder: str, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table under ``folder``, partitioned by the columns ``by``, and read it back.

    Cuts the lineage so that later actions neither recompute the input nor
    repeat side effects, and the result is stable across actions.
    """
    path = f"{folder}/{name}"
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
