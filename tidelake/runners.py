"""Each job of the package run over a folder of stored tables.

Every function takes a session and the folder holding ``page_log``,
``load_runs``, ``feed_catalog`` and ``lake_files`` (one Parquet dataset each)
and returns the job's result as a DataFrame. Jobs that write lake tables do so
under a fresh folder in the session's shared checkpoint folder and return
their report.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake import workspace
from tidelake.config import BAR_DATASETS
from tidelake.functions import dates as D
from tidelake.operators import fetch_stats as FS
from tidelake.operators import lake_audit as A
from tidelake.operators import pages
from tidelake.operators import records as R
from tidelake.operators import slice_contents as SC
from tidelake.operators import slices as S
from tidelake.plans import lake_tables as LT
from tidelake.plans import market_research as MR
from tidelake.plans import market_tables as MT
from tidelake.plans import merges as M
from tidelake.plans import replay as RP
from tidelake.sources import lake_listing as L
from tidelake.sources import page_log as PL
from tidelake.sources import tables
from tidelake.streaming import log_stream as ST


def unpack_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages.unpack_pages(tables.page_log(spark, folder))


def slice_status(spark: SparkSession, folder: str) -> DataFrame:
    return pages.slice_status(tables.page_log(spark, folder)).drop("first_requested")


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    return pages.explode_records(tables.page_log(spark, folder))


def drop_empty_slices(spark: SparkSession, folder: str) -> DataFrame:
    return pages.drop_empty_slices(tables.page_log(spark, folder))


def scan_first_page(spark: SparkSession, folder: str) -> DataFrame:
    return pages.scan_first_page(tables.page_log(spark, folder))


def cursor_chain_walk(spark: SparkSession, folder: str) -> DataFrame:
    return pages.cursor_chain_walk(tables.page_log(spark, folder))


def market_date(spark: SparkSession, folder: str) -> DataFrame:
    return D.market_date(tables.load_runs(spark, folder))


def resolve_target_date(spark: SparkSession, folder: str) -> DataFrame:
    return D.resolve_target_date(tables.load_runs(spark, folder))


def expand_months(spark: SparkSession, folder: str) -> DataFrame:
    return D.expand_months(tables.load_runs(spark, folder))


def expand_lookback(spark: SparkSession, folder: str) -> DataFrame:
    return D.expand_lookback(tables.load_runs(spark, folder))


def assign_slice_keys(spark: SparkSession, folder: str) -> DataFrame:
    fetched = tables.page_log(spark, folder).select("dataset", "slice_date").distinct()
    return D.assign_slice_keys(fetched)


def inventory(spark: SparkSession, folder: str) -> DataFrame:
    return L.lake_inventory(tables.lake_files(spark, folder), tables.feed_catalog(spark, folder))


def lake_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return inventory(spark, folder)


def lake_stray_files(spark: SparkSession, folder: str) -> DataFrame:
    return L.lake_stray_files(tables.lake_files(spark, folder), tables.feed_catalog(spark, folder))


def layout_migration_plan(spark: SparkSession, folder: str) -> DataFrame:
    return L.layout_migration_plan(tables.lake_files(spark, folder), tables.feed_catalog(spark, folder))


def expected_slices(spark: SparkSession, folder: str) -> DataFrame:
    exp = S.expected_slices(tables.load_runs(spark, folder), tables.feed_catalog(spark, folder))
    return exp.select("run_id", "dataset", "slice_date", "params", "dataset_order")


def missing_slices(spark: SparkSession, folder: str) -> DataFrame:
    exp = S.expected_slices(tables.load_runs(spark, folder), tables.feed_catalog(spark, folder))
    return S.missing_slices(exp, inventory(spark, folder)).select("run_id", "dataset", "slice_date")


def _records(spark: SparkSession, folder: str, datasets=None) -> DataFrame:
    """Records of complete fetches; other datasets than those asked for are dropped before bodies are parsed."""
    log = tables.page_log(spark, folder)
    return pages.complete_records(log if datasets is None else log.filter(F.col("dataset").isin(*datasets)))


def _stored_records(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """Records of complete fetches, written once to a run folder and read back,
    for jobs that pass over them more than once."""
    run = workspace.new_run_folder(spark, job)
    return workspace.materialize(_records(spark, folder), run, "records")


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return R.coerce_numeric(_records(spark, folder))


def infer_record_schema(spark: SparkSession, folder: str) -> DataFrame:
    return R.infer_record_schema(_records(spark, folder))


def normalize_strings(spark: SparkSession, folder: str) -> DataFrame:
    records = _stored_records(spark, folder, "normalize_strings")
    return R.normalize_strings(records, R.infer_record_schema(records))


def normalize_records(spark: SparkSession, folder: str) -> DataFrame:
    records = _stored_records(spark, folder, "normalize_records")
    return R.normalize_records(records, R.infer_record_schema(records))


def normalize_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return R.normalize_quotes(_records(spark, folder, ["daily_quotes"]))


def schema_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.schema_drift_by_day(_records(spark, folder))


def field_kind_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.field_kind_profile(_records(spark, folder))


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_records(_records(spark, folder))


def off_date_records(spark: SparkSession, folder: str) -> DataFrame:
    return R.off_date_records(_records(spark, folder, BAR_DATASETS))


def slice_revisions(spark: SparkSession, folder: str) -> DataFrame:
    log = tables.page_log(spark, folder)
    facts = pages.attempt_facts(log, distinct=False)
    page_rows = pages.page_results(facts)
    good = pages.good_fetches(pages.fetch_status_of_pages(page_rows))
    records = pages.records_of(log, pages.winning_pages(page_rows, good))
    return R.slice_revisions(records, good)


def _light_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return pages.attempt_facts(tables.page_log(spark, folder), distinct=True)


def fetch_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return FS.fetch_error_summary(_light_attempts(spark, folder))


def fetch_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    log = tables.page_log(spark, folder).select("attempt_id", "endpoint", "status", "elapsed_ms")
    return FS.fetch_latency_quantiles(log.dropDuplicates(["attempt_id"]))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    log = tables.page_log(spark, folder).select("attempt_id", "dataset", "requested_at", "logged_at")
    return FS.late_arrivals(log.dropDuplicates(["attempt_id"]))


def run_timeline(spark: SparkSession, folder: str) -> DataFrame:
    log = tables.page_log(spark, folder).select(
        "attempt_id", "run_id", "dataset", "slice_date", "requested_at",
        F.coalesce(F.octet_length("body"), F.lit(0)).alias("body_bytes"),
    )
    return FS.run_timeline(tables.load_runs(spark, folder), log.dropDuplicates(["attempt_id"]))


def empty_fetch_profile(spark: SparkSession, folder: str) -> DataFrame:
    return FS.empty_fetch_profile(pages.slice_status(tables.page_log(spark, folder)))


def stale_snapshot_slices(spark: SparkSession, folder: str) -> DataFrame:
    page_rows = pages.page_results(pages.attempt_facts(tables.page_log(spark, folder), distinct=False))
    good = pages.good_fetches(pages.fetch_status_of_pages(page_rows))
    return FS.stale_snapshot_slices(page_rows, good)


def _replay(spark: SparkSession, folder: str, jobs, name: str) -> DataFrame:
    report, _ = RP.replay_runs(
        spark, tables.load_runs(spark, folder), tables.page_log(spark, folder),
        tables.feed_catalog(spark, folder), tables.lake_files(spark, folder), jobs=jobs, job_name=name,
    )
    return report


def daily_load(spark: SparkSession, folder: str) -> DataFrame:
    report = _replay(spark, folder, ["daily"], "daily_load")
    return report.select("run_id", "dataset", "slice_date", "outcome", "n_rows", "was_present")


def backfill_months(spark: SparkSession, folder: str) -> DataFrame:
    report = _replay(spark, folder, ["backfill"], "backfill_months")
    return report.select("run_id", "dataset", "slice_date", "outcome", "n_rows")


def repair_gaps(spark: SparkSession, folder: str) -> DataFrame:
    report = _replay(spark, folder, ["repair"], "repair_gaps")
    return report.select("run_id", "dataset", "slice_date", "outcome", "n_rows")


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    report = _replay(spark, folder, list(RP.JOBS), "run_report")
    return report.select("run_id", "job", "dataset", "slice_date", "outcome", "n_rows", "dataset_order")


def run_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    report = _replay(spark, folder, list(RP.JOBS), "run_outcome_counts")
    return RP.outcome_counts(tables.load_runs(spark, folder), report)


def upsert_latest_slices(spark: SparkSession, folder: str) -> DataFrame:
    report, _ = M.upsert_latest_slices(
        spark, tables.page_log(spark, folder), tables.feed_catalog(spark, folder), tables.lake_files(spark, folder))
    return report


def insert_missing_slices(spark: SparkSession, folder: str) -> DataFrame:
    report, _ = M.insert_missing_slices(
        spark, tables.page_log(spark, folder), tables.feed_catalog(spark, folder), tables.lake_files(spark, folder))
    return report


def monthly_calendar_slices(spark: SparkSession, folder: str) -> DataFrame:
    report, _ = M.monthly_calendar_slices(
        spark, tables.page_log(spark, folder), tables.feed_catalog(spark, folder), tables.lake_files(spark, folder))
    return report


# The span the lake is expected to cover, and the day its freshness is judged at.
COVERED_START = datetime.date(2015, 1, 1)
COVERED_END = datetime.date(2024, 12, 31)


def lake_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    catalog = tables.feed_catalog(spark, folder)
    expected = A.expected_span(spark, catalog, COVERED_START, COVERED_END)
    log = tables.page_log(spark, folder)
    good = pages.good_fetches(pages.slice_status(log))
    return A.lake_gap_audit(expected, inventory(spark, folder), good)


def dataset_freshness(spark: SparkSession, folder: str) -> DataFrame:
    return A.dataset_freshness(tables.feed_catalog(spark, folder), inventory(spark, folder), COVERED_END)


def trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return A.trading_calendar(A.calendar_records(tables.page_log(spark, folder)))


def trading_day_gaps(spark: SparkSession, folder: str) -> DataFrame:
    calendar = A.trading_calendar(A.calendar_records(tables.page_log(spark, folder)))
    return A.trading_day_gaps(calendar, tables.feed_catalog(spark, folder), inventory(spark, folder))


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    return A.backfill_plan(tables.load_runs(spark, folder), tables.feed_catalog(spark, folder), inventory(spark, folder))


def load_page_log(spark: SparkSession, folder: str) -> DataFrame:
    clean, quarantined = PL.load_page_log(tables.page_log(spark, folder), tables.load_runs(spark, folder))
    work = workspace.new_run_folder(spark, "load_page_log")
    quarantined.write.parquet(f"{work}/quarantine")
    return workspace.materialize(clean, work, "page_log")


def stream_dedup_page_log(spark: SparkSession, folder: str) -> DataFrame:
    work = workspace.new_run_folder(spark, "stream_dedup_page_log")
    ST.stream_dedup_page_log(ST.read_table_stream(spark, folder), f"{work}/clean", f"{work}/checkpoint")
    return spark.read.schema(tables.PAGE_LOG_SCHEMA).parquet(f"{work}/clean")


def rate_limit_windows(spark: SparkSession, folder: str) -> DataFrame:
    work = workspace.new_run_folder(spark, "rate_limit_windows")
    return ST.rate_limit_windows(ST.read_table_stream(spark, folder), f"{work}/windows", f"{work}/checkpoint")


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    work = workspace.new_run_folder(spark, "incremental_load")
    runs = tables.load_runs(spark, folder)
    return ST.incremental_load(ST.read_table_stream(spark, folder), runs, f"{work}/lake", f"{work}/state",
                               f"{work}/checkpoint")


def normalize_all_datasets(spark: SparkSession, folder: str) -> DataFrame:
    root = f"{workspace.new_run_folder(spark, 'normalize_all_datasets')}/lake"
    return LT.normalize_all_datasets(spark, tables.page_log(spark, folder), root)


# The range read back by the registered lake range query.
RANGE_DATASET = "options_225"
RANGE_START = datetime.date(2016, 1, 1)
RANGE_END = datetime.date(2024, 6, 30)
RANGE_FIELDS = {
    "Date": "string", "Code": "string", "ContractMonth": "string", "PutCall": "bigint",
    **dict.fromkeys(("StrikePrice", "O", "H", "L", "C", "Vo", "OpenInterest", "ImpliedVolatility"), "double"),
}


def read_lake_range(spark: SparkSession, folder: str) -> DataFrame:
    return LT.range_rows(tables.read_table(spark, folder, "lake_rows"), tables.feed_catalog(spark, folder),
                         RANGE_DATASET, RANGE_START, RANGE_END, RANGE_FIELDS)


# The broad index that securities are compared with.
INDEX_DATASET = "indices_topix"


def _written(df: DataFrame, name: str) -> DataFrame:
    return workspace.materialize(df, workspace.new_run_folder(df.sparkSession, name), "table")


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    quotes = MT.latest_records(tables.page_log(spark, folder), "daily_quotes")
    return _written(MT.price_history(quotes), "price_history")


def security_history(spark: SparkSession, folder: str) -> DataFrame:
    return _written(MT.security_history(MT.master_snapshots(tables.page_log(spark, folder))), "security_history")


def price_earnings(spark: SparkSession, folder: str) -> DataFrame:
    statements = MT.annual_statements(MT.latest_records(tables.page_log(spark, folder), "fins_summary"))
    return MT.price_earnings(price_history(spark, folder), statements)


def lake_vs_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    return A.lake_vs_log_rows(tables.read_table(spark, folder, "lake_rows"), pages.slice_status(tables.page_log(spark, folder)),
                              tables.feed_catalog(spark, folder))


def earnings_reaction(spark: SparkSession, folder: str) -> DataFrame:
    log = tables.page_log(spark, folder)
    index = MR.index_closes(MT.latest_records(log, INDEX_DATASET))
    return MR.earnings_reaction(price_history(spark, folder), MT.latest_records(log, "fins_summary"), index)


def market_beta(spark: SparkSession, folder: str) -> DataFrame:
    index = MR.index_closes(MT.latest_records(tables.page_log(spark, folder), INDEX_DATASET))
    return MR.market_beta(price_history(spark, folder), index)


def short_positions(spark: SparkSession, folder: str) -> DataFrame:
    reports = MT.latest_records(tables.page_log(spark, folder), "short_sale_report")
    return _written(MR.short_positions(reports), "short_positions")


def security_panel(spark: SparkSession, folder: str) -> DataFrame:
    log = tables.page_log(spark, folder)
    margins, ratios, results = (MT.latest_records(log, name) for name in ("margin_interest", "short_ratio", "fins_summary"))
    panel = MR.security_panel(price_history(spark, folder), security_history(spark, folder), margins, ratios, MT.annual_statements(results))
    return _written(panel, "security_panel")


def lake_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    return _written(SC.change_feed(*SC.successive_fetches(tables.page_log(spark, folder))), "lake_change_feed")


def verify_lake(spark: SparkSession, folder: str) -> DataFrame:
    return SC.verify_lake(tables.read_table(spark, folder, "lake_rows"), tables.feed_catalog(spark, folder))
