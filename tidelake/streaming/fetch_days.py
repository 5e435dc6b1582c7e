"""The daily collection as a stream that fetches each new day from the upstream itself.

The source's offsets are days, so the checkpoint holds the last day whose slices
are all written, and a restart requests later days only. The source yields
nothing but the days; each batch turns its days into requests, one per dataset
of the catalog, fetches them in parallel through the caller's transport, stores
every attempt and updates the lake from them.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tidelake.functions.dates import market_day
from tidelake.operators import slices as S
from tidelake.sources import feed
from tidelake.streaming.fed_lake import FedLake

REQUEST = ("run_id", "dataset", "slice_date", "endpoint", "params")


class DaySource(DataSource):
    """A stream of calendar days from the option ``days``, ISO dates separated by commas."""

    @classmethod
    def name(cls) -> str:
        return "calendar_days"

    def schema(self) -> str:
        return "day date"

    def streamReader(self, schema) -> DayReader:
        return DayReader(sorted(d for d in self.options.get("days", "").split(",") if d))


class DayReader(DataSourceStreamReader):
    """Offsets are ``{"day": d}``: all days up to and including ``d`` are done."""

    def __init__(self, days: list[str]):
        self.days = days

    def initialOffset(self) -> dict:
        return {"day": ""}

    def latestOffset(self) -> dict:
        return {"day": self.days[-1] if self.days else ""}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        new = [d for d in self.days if start["day"] < d <= end["day"]]
        return [InputPartition(new)] if new else []

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for day in partition.value:
            yield (dt.date.fromisoformat(day),)


def day_requests(days: DataFrame, catalog: DataFrame) -> DataFrame:
    """The requests that the daily job makes for ``days`` (``day`` and ``run_id``), each dataset in its own mode."""
    expected = S.expected_slices(None, catalog, days=days.select("run_id", F.lit("daily").alias("job"), "day"))
    return expected.join(catalog.select("dataset", "endpoint", "request_mode"), "dataset").select(*REQUEST, "request_mode")


def scan_by_mode(requests: DataFrame, transport: feed.Transport, **options) -> DataFrame:
    """The attempts of all requests, each made in the way of its ``request_mode``."""
    scans = {"dated": feed.scan_paged_feed, "snapshot": feed.scan_snapshot_feed, "range": feed.scan_range_feed}
    logs = [scan(requests.filter(F.col("request_mode") == mode).drop("request_mode"), transport, **options) for mode, scan in scans.items()]
    return reduce(DataFrame.unionByName, logs)


def fetch_days(spark: SparkSession, days: dict[dt.date, int], catalog: DataFrame, transport: feed.Transport, lake_root: str, state_root: str,
               checkpoint: str, lanes: int = 8, **options) -> DataFrame:
    """Fetch all ``days`` that aren't committed yet into the lake.

    ``days`` gives the run id under which each day's attempts are logged. Call again with later days added to go on; new
    days of one call are committed together, and the last day must never move back. A complete, non-empty fetch replaces
    its slice, anything else changes nothing. ``lanes`` requests run side by side; ``options`` are those of the scan.
    Every attempt is kept under ``<state_root>/log``. Returns the slices the lake holds: ``run_id``, ``n_rows`` and
    ``fetched_for``, the latest day that wrote the slice.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(DaySource)
    lake = FedLake(spark, lake_root, state_root)
    runs = spark.createDataFrame(list(days.items()), "day date, run_id bigint")
    # A day's place in time, the same in every session time zone.
    order = runs.select("run_id", F.timestamp_seconds(F.unix_date("day").cast("bigint") * 86400).alias("at"))

    def load(batch: DataFrame, batch_id: int) -> None:
        requests = day_requests(batch.join(runs, "day"), catalog)
        lake.add(scan_by_mode(requests, transport, lanes=lanes, **options), batch_id, order)

    stream = spark.readStream.format(DaySource.name()).option("days", ",".join(d.isoformat() for d in days)).load()
    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load).trigger(availableNow=True).start()
    query.awaitTermination()
    return lake.slices().select("dataset", "slice_date", market_day(F.col("first_requested"), 0).alias("fetched_for"), "run_id", "n_rows")
