"""Date operators: market day, target date, month and lookback expansion, labels."""

import datetime as dt

from pyspark.sql import functions as F

from tidelake.functions import dates as D

UTC = dt.timezone.utc


def _runs(spark, rows):
    return spark.createDataFrame(
        rows, "run_id bigint, job string, triggered_at timestamp, target_date_input string, "
              "target_month string, lookback_days string")


def test_market_day_boundary(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 5, 14, 59, 59, tzinfo=UTC),), (dt.datetime(2024, 1, 5, 15, 0, 0, tzinfo=UTC),)],
        "ts timestamp")
    got = [r[0] for r in df.select(D.market_day(F.col("ts"))).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 6)]


def test_market_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 15, 0, tzinfo=UTC),)], "ts timestamp")
        assert df.select(D.market_day(F.col("ts"))).first()[0] == dt.date(2024, 1, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_target_date_rules(spark):
    at = lambda d: dt.datetime(d.year, d.month, d.day, 10, 30, tzinfo=UTC)
    rows = [
        (1, "daily", at(dt.date(2024, 1, 5)), "", None, None),
        (2, "daily", at(dt.date(2024, 1, 6)), None, None, None),
        (3, "daily", at(dt.date(2024, 1, 7)), " ", None, None),
        (4, "daily", at(dt.date(2024, 1, 8)), "", None, None),
        (5, "daily", at(dt.date(2024, 1, 8)), " 20240106 ", None, None),
        (6, "daily", at(dt.date(2024, 1, 8)), "2024-01-05", None, None),
        (7, "daily", at(dt.date(2024, 1, 8)), "20240230", None, None),
        (8, "daily", at(dt.date(2024, 1, 8)), "2024010", None, None),
        (9, "daily", at(dt.date(2024, 1, 8)), "20240105\n", None, None),
        (10, "backfill", at(dt.date(2024, 1, 8)), "20240105", "202401", None),
    ]
    got = {r.run_id: r.target_date for r in D.resolve_target_date(_runs(spark, rows)).collect()}
    assert got == {1: dt.date(2024, 1, 5), 2: dt.date(2024, 1, 5), 3: dt.date(2024, 1, 5),
                   4: dt.date(2024, 1, 8), 5: dt.date(2024, 1, 6), 6: None, 7: None, 8: None,
                   9: dt.date(2024, 1, 5)}


def test_expand_months(spark):
    at = dt.datetime(2024, 3, 1, tzinfo=UTC)
    months = ["202402", "202302", "202412", " 202404 ", "20241", "202413", "abcdef", "", None, "2024-01"]
    rows = [(i, "backfill", at, None, m, None) for i, m in enumerate(months)]
    out = D.expand_months(_runs(spark, rows))
    counts = {r.run_id: r["count"] for r in out.groupBy("run_id").count().collect()}
    assert counts == {0: 29, 1: 28, 2: 31, 3: 30}
    ends = {r.run_id: r.month_end for r in out.select("run_id", "month_end").distinct().collect()}
    assert ends[0] == dt.date(2024, 2, 29)


def test_expand_lookback(spark):
    # 2024-01-27 16:00 UTC is 2024-01-28 at UTC+9
    at = dt.datetime(2024, 1, 27, 16, 0, tzinfo=UTC)
    rows = [(1, "repair", at, None, None, "10"), (2, "repair", at, None, None, "0"),
            (3, "repair", at, None, None, "-1"), (4, "repair", at, None, None, "ten"),
            (5, "repair", at, None, None, " +2 "), (6, "repair", at, None, None, "")]
    out = D.expand_lookback(_runs(spark, rows)).collect()
    by_run = {}
    for r in out:
        by_run.setdefault(r.run_id, []).append(r.slice_date.day)
    assert sorted(by_run[1]) == [18, 19, 22, 23, 24, 25, 26]
    assert sorted(by_run[5]) == [26]
    assert set(by_run) == {1, 5}


def test_slice_labels(spark):
    df = spark.createDataFrame([("options_225", dt.date(2024, 1, 5))], "dataset string, slice_date date")
    r = D.assign_slice_keys(df).first()
    assert r.legacy_key == "raw/options_225/2024/01/options_225_20240105.parquet"
    assert r.partition_dir == "raw/dataset=options_225/slice_date=2024-01-05"
    assert (r.yyyy, r.mm, r.ymd) == ("2024", "01", "20240105")
