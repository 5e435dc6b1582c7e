"""A lake that is kept current from batches of the fetch log, and the state it is decided from.

Every batch leaves two folders behind that never change again: its attempts,
and its decisions, a row for each fetch of the slices it touched with the
fetch's state and how often each field held which kind of value. Column types
follow from the sums of these counts. What the lake held before a batch is
therefore known from the folders of earlier batches, so a batch that is
carried out again after a stop does the same as the first time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake import workspace
from tidelake.config import FETCH_KEY, SLICE_KEY
from tidelake.operators import pages as P
from tidelake.operators import records as R
from tidelake.sinks import lake_writer as W
from tidelake.sources.tables import PAGE_LOG_SCHEMA

FETCH, SLICE = list(FETCH_KEY), list(SLICE_KEY)
_BATCH = [T.StructField("batch_id", T.LongType())]
_LOG_SCHEMA = T.StructType(PAGE_LOG_SCHEMA.fields + _BATCH)
_COUNTS = ", ".join(f"{c}: bigint" for c in R.KIND_COUNTS)
_DECIDED_SCHEMA = (f"run_id bigint, dataset string, slice_date date, state string, n_rows bigint, first_requested timestamp, "
                   f"kinds array<struct<field: string, {_COUNTS}>>, batch_id bigint")


class FedLake:
    """The lake under ``lake_root``, with its state under ``state_root``.

    Each slice holds its good fetch with the latest ``first_requested``, ties to the larger run id, typed by the records of
    all complete fetches so far. When a batch changes a dataset's columns or their types, the dataset's slices are written
    again from the stored attempts; columns settle early, so this becomes rare. A slice that loses its only good fetch, as
    when a later try of a page fails, is left without rows.
    """

    def __init__(self, spark: SparkSession, lake_root: str, state_root: str):
        self.spark, self.lake_root, self.state_root = spark, lake_root, state_root

    def _read(self, name: str, schema, upto: int | None) -> DataFrame:
        path = f"{self.state_root}/{name}"
        workspace.make_folder(self.spark, path)
        rows = self.spark.read.schema(schema).parquet(path)
        return rows if upto is None else rows.filter(F.col("batch_id") <= upto)

    def _decided(self, upto: int | None) -> DataFrame:
        """The latest decisions on every slice, up to a batch."""
        rows = self._read("decided", _DECIDED_SCHEMA, upto)
        return rows.join(rows.groupBy(*SLICE).agg(F.max("batch_id").alias("batch_id")), [*SLICE, "batch_id"], "left_semi")

    @staticmethod
    def _winners(decided: DataFrame) -> DataFrame:
        return P.pick_fetch(P.good_fetches(decided).select(*FETCH, "n_rows", "first_requested"), SLICE)

    @staticmethod
    def _types(decided: DataFrame) -> dict[str, list[tuple[str, str]]]:
        counts = decided.filter("state = 'complete'").select("dataset", F.inline("kinds"))
        types: dict[str, list[tuple[str, str]]] = {}
        for dataset, name, kind in R.schema_rows(R.types_of_counts(counts)):
            types.setdefault(dataset, []).append((name, kind))
        return types

    def slices(self) -> DataFrame:
        """``dataset``, ``slice_date``, ``run_id``, ``n_rows`` and ``first_requested`` of every slice with rows."""
        return self._winners(self._decided(None)).select(*SLICE, "run_id", "n_rows", "first_requested")

    def add(self, attempts: DataFrame, batch_id: int, order: DataFrame | None = None) -> None:
        """Take in a batch of attempts and bring the slices it touches up to date.

        ``order`` (``run_id`` and a time ``at``) ranks fetches by something else than their first request.
        """
        attempts.select(PAGE_LOG_SCHEMA.fieldNames()).write.mode("overwrite").partitionBy("slice_date").parquet(f"{self.state_root}/log/batch_id={batch_id}")
        log = self._read("log", _LOG_SCHEMA, batch_id)
        touched = log.filter(F.col("batch_id") == batch_id).select(*SLICE).distinct()
        stage = f"{self.state_root}/staging/batch_id={batch_id}/{uuid.uuid4().hex}"
        touched = workspace.materialize(touched, stage, "touched")
        mine = self._attempts_of(log, touched, SLICE)
        if mine is None:
            return
        status = self._stage_records(mine, stage, None)
        if order is not None:
            status = status.join(order, "run_id").withColumn("first_requested", F.col("at"))
        records = self._staged(stage)
        counts = R.kind_counts(records, FETCH).groupBy(*FETCH).agg(F.collect_list(F.struct("field", *R.KIND_COUNTS)).alias("kinds"))
        decided = status.join(counts, FETCH, "left").select(*FETCH, "state", "n_rows", "first_requested", "kinds")
        decided.write.mode("overwrite").parquet(f"{self.state_root}/decided/batch_id={batch_id}")
        self._write_slices(log, touched, stage, batch_id)

    def _attempts_of(self, log: DataFrame, chosen: DataFrame, keys: list[str]) -> DataFrame | None:
        """Attempts of the chosen slices or fetches, or None if there are none; only the folders of their days are read."""
        days = [r[0] for r in chosen.select("slice_date").distinct().collect()]
        return log.filter(F.col("slice_date").isin(days)).join(chosen.select(*keys), keys, "left_semi").drop("batch_id") if days else None

    @staticmethod
    def _stage_records(attempts: DataFrame, stage: str, fetches: DataFrame | None) -> DataFrame:
        """Store the records of the given fetches, or of all complete ones; returns the fetches' states."""
        pages = workspace.materialize(P.page_results(P.attempt_facts(attempts, distinct=False)), stage, f"pages-{uuid.uuid4().hex}")
        status = P.fetch_status_of_pages(pages)
        chosen = status.filter("state = 'complete'") if fetches is None else fetches
        P.records_of(attempts, P.winning_pages(pages, chosen)).write.mode("append").partitionBy("dataset").parquet(f"{stage}/records")
        return status

    def _staged(self, stage: str) -> DataFrame:
        schema = "run_id bigint, dataset string, slice_date date, page_no int, pos int, rec variant"
        return self.spark.read.schema(schema).parquet(f"{stage}/records")

    def _write_slices(self, log: DataFrame, touched: DataFrame, stage: str, batch_id: int) -> None:
        before, now = self._types(self._decided(batch_id - 1)), self._decided(batch_id)
        after = self._types(now)
        retyped = [d for d, fields in before.items() if fields != after.get(d, fields)]
        marked = touched.withColumn("touched", F.lit(True))
        concerned = F.coalesce("touched", F.lit(False)) | F.col("dataset").isin(retyped)
        winners = self._winners(now).join(marked, SLICE, "left").filter(concerned)
        winners = workspace.materialize(winners, stage, "winners")
        others = winners.filter("touched IS NULL")
        again = self._attempts_of(log, others, FETCH) if retyped else None
        if again is not None:
            self._stage_records(again, stage, others)

        records, writes = self._staged(stage).join(winners.select(*FETCH), FETCH, "left_semi"), []
        for dataset in sorted(r[0] for r in winners.select("dataset").distinct().collect()):
            W.check_columns(dataset, [name for name, _ in after[dataset]])
            writes.append((W.typed_table(records.filter(F.col("dataset") == dataset), after[dataset]), dataset))
        W.write_concurrently(writes, self.lake_root)

        # Few slices ever lose their last good fetch, so they are emptied one by one.
        once = P.good_fetches(self._read("decided", _DECIDED_SCHEMA, batch_id - 1)).select(*SLICE).distinct()
        lost = once.join(marked, SLICE, "left").filter(concerned).join(winners, SLICE, "left_anti").select(*SLICE).collect()
        for dataset in sorted({r.dataset for r in lost}):
            fields = after.get(dataset) or before[dataset]
            W.empty_slices(self.spark, self.lake_root, dataset, [r.slice_date for r in lost if r.dataset == dataset], fields)
