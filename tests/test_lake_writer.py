"""Writes into the partitioned layout touch exactly the slices they carry."""

import datetime as dt
import os

from tidelake.sinks import lake_writer as W

SCHEMA = "slice_date date, Code string, C double"


def rows(spark, *items):
    return spark.createDataFrame([(dt.date(2024, m, d), code, 1.0) for m, d, code in items], SCHEMA)


def held(spark, root, dataset="daily_quotes"):
    return sorted((r.slice_date.month, r.slice_date.day, r.Code) for r in W.read_slices(spark, root, dataset).collect())


def files(root, day):
    folder = f"{root}/raw/dataset=daily_quotes/slice_date=2024-01-{day:02}"
    return {name: os.stat(f"{folder}/{name}").st_mtime_ns for name in os.listdir(folder)}


def test_a_write_replaces_its_own_slices_only(spark, scratch):
    W.write_slices(rows(spark, (1, 4, "a"), (1, 4, "b"), (1, 5, "c")), scratch, "daily_quotes")
    before = files(scratch, 5)
    W.write_slices(rows(spark, (1, 4, "new"), (1, 8, "d")), scratch, "daily_quotes")
    assert held(spark, scratch) == [(1, 4, "new"), (1, 5, "c"), (1, 8, "d")] and files(scratch, 5) == before
    W.write_slices(rows(spark), scratch, "daily_quotes")
    assert held(spark, scratch) == [(1, 4, "new"), (1, 5, "c"), (1, 8, "d")]


def test_missing_slices_are_added_and_present_ones_kept(spark, scratch):
    W.write_slices(rows(spark, (1, 4, "a")), scratch, "daily_quotes")
    inventory = spark.createDataFrame([("daily_quotes", dt.date(2024, 1, 4)), ("other", dt.date(2024, 1, 5))], "dataset string, slice_date date")
    W.write_missing_slices(rows(spark, (1, 4, "x"), (1, 5, "b")), scratch, "daily_quotes", inventory)
    assert held(spark, scratch) == [(1, 4, "a"), (1, 5, "b")]


def test_months_are_stored_whole_on_their_first_day(spark, scratch):
    inventory = spark.createDataFrame([("market_calendar", dt.date(2024, 1, 1))], "dataset string, slice_date date")
    W.write_monthly_slices(rows(spark, (1, 4, "a"), (2, 1, "b"), (2, 29, "c")), scratch, "market_calendar", inventory)
    assert held(spark, scratch, "market_calendar") == [(2, 1, "b"), (2, 1, "c")]
