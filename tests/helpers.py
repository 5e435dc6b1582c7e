"""Small builders for fetch-log rows used across tests."""

import datetime as dt

from tidelake.sources.tables import PAGE_LOG_SCHEMA

T0 = dt.datetime(2024, 1, 5, 10, 30, tzinfo=dt.timezone.utc)


def attempt(attempt_id, page_no, status, body, run_id=1, dataset="daily_quotes",
            slice_date=dt.date(2024, 1, 5), attempt_no=1, params="date=20240105",
            requested_at=None, logged_at=None, elapsed_ms=100, error=None, endpoint="/bars"):
    requested_at = requested_at or T0 + dt.timedelta(seconds=attempt_id)
    logged_at = logged_at or requested_at + dt.timedelta(seconds=2)
    return (attempt_id, run_id, dataset, slice_date, endpoint, params, page_no, attempt_no,
            requested_at, elapsed_ms, status, body, error, logged_at)


def log_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_LOG_SCHEMA)
