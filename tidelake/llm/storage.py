"""Tables that an operator writes for itself in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_KEY = "spark.checkpoint.dir"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder under ``spark.checkpoint.dir``, which all executors must share."""
    root = spark.conf.get(_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(f"set {_KEY} to a folder that the driver and all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df``, written as Parquet and read back: computed once, and safe from lost executors."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
