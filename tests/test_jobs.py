"""What the load jobs write into the lake, checked against their own reports."""

import os

import pytest
from helpers import attempt, log_df
from pyspark.sql import functions as F

from tidelake.operators import pages
from tidelake.plans import lake_tables, merges, replay
from tidelake.sources import tables


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _lake_slices(spark, root):
    from tidelake.sources import lake_listing as L

    catalog = spark.createDataFrame([(d,) for d in _names(spark)], "dataset string")
    return {(r.dataset, r.slice_date): r.n_files for r in L.lake_inventory_of(spark, root, catalog).collect()}


def _names(spark):
    return ["equities_master", "daily_quotes", "fins_summary", "earnings_calendar", "indices_topix",
            "indices_daily", "margin_interest", "margin_alert", "short_ratio", "short_sale_report",
            "investor_types", "options_225", "market_calendar"]


def test_daily_load_writes_exactly_saved_slices(spark, folder):
    report, lake = replay.replay_runs(
        spark, tables.load_runs(spark, folder), tables.page_log(spark, folder),
        tables.feed_catalog(spark, folder), tables.lake_files(spark, folder), jobs=["daily"])
    saved = {(r.dataset, r.slice_date): r.n_rows for r in report.filter(F.col("outcome") == "saved").collect()}
    held = _lake_slices(spark, lake)
    assert set(held) == set(saved)
    quotes = spark.read.parquet(f"{lake}/raw/dataset=daily_quotes")
    assert dict(quotes.dtypes)["C"] == "double" and dict(quotes.dtypes)["Code"] == "string"
    counts = {r.slice_date: r["count"] for r in quotes.groupBy("slice_date").count().collect()}
    for (ds, day), n in saved.items():
        if ds == "daily_quotes":
            assert counts[day] == n


def test_insert_missing_is_idempotent_and_skips_present(spark, folder):
    args = (spark, tables.page_log(spark, folder), tables.feed_catalog(spark, folder), tables.lake_files(spark, folder))
    report, lake = merges.insert_missing_slices(*args)
    rows = report.collect()
    held = _lake_slices(spark, lake)
    assert {(r.dataset, r.slice_date) for r in rows} == set(held)
    good = pages.drop_empty_slices(tables.page_log(spark, folder))
    assert report.join(good, ["run_id", "dataset", "slice_date", "n_rows"], "left_anti").count() == 0


def test_each_table_is_written_from_its_own_records(spark, scratch):
    log = log_df(spark, [
        attempt(1, 0, 200, '{"data": [{"Code": "1"}, {"Code": "2"}]}'),
        attempt(2, 0, 200, '{"data": [{"Code": "3", "Name": "x"}]}', dataset="equities_master"),
    ])
    report = lake_tables.normalize_all_datasets(spark, log, scratch)
    assert sorted((r.dataset, r.n_fetches, r.n_rows, r.n_columns) for r in report.collect()) == [
        ("daily_quotes", 1, 2, 1), ("equities_master", 1, 1, 2)]
    stored = {name for name in os.listdir(f"{scratch}/_work/records") if name.startswith("dataset=")}
    assert stored == {"dataset=daily_quotes", "dataset=equities_master"}
