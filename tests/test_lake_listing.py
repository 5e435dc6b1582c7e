"""Which listed objects hold slices, and why the others do not."""

import datetime as dt

from tidelake.plans import lake_tables as LT
from tidelake.sources import lake_listing as L

CATALOG = [("daily_quotes", 2, "/bars", "dated", "day", 0.5, "daily"),
           ("market_calendar", 13, "/cal", "range", "month", 0.5, "monthly")]
B = "s3a://bucket"


def _frames(spark, paths):
    listing = spark.createDataFrame(
        [(p, n, dt.datetime(2024, 1, 1)) for p, n in paths], "path string, length bigint, modification_time timestamp")
    catalog = spark.createDataFrame(
        CATALOG, "dataset string, dataset_order int, endpoint string, request_mode string, grain string, "
                 "pause_s double, cadence string")
    return listing, catalog


def test_inventory_and_strays(spark):
    paths = [
        (f"{B}/raw/daily_quotes/2024/01/daily_quotes_20240105.parquet", 10),
        (f"{B}/raw/dataset=daily_quotes/slice_date=2024-01-05/part-00000-a.c000.snappy.parquet", 20),
        (f"{B}/raw/dataset=daily_quotes/slice_date=2024-01-05/part-00001-b.c000.snappy.parquet", 30),
        (f"{B}/raw/dataset=daily_quotes/slice_date=2024-01-08/part-00000-c.c000.snappy.parquet", 5),
        (f"{B}/raw/dataset=market_calendar/slice_date=2024-01-01/part-00000-d.parquet", 5),
        (f"{B}/raw/dataset=daily_quotes/_SUCCESS", 0),
        (f"{B}/raw/dataset=daily_quotes/slice_date=2024-01-05/.part-00000-a.c000.snappy.parquet.crc", 8),
        (f"{B}/raw/dataset=daily_quotes/_temporary/0/slice_date=2024-01-09/part-00000-e.parquet", 9),
        (f"{B}/raw/daily_quotes/2024/01/daily_quotes_20240110.parquet.tmp", 9),
        (f"{B}/exports/daily_quotes_20240110.parquet", 9),
        (f"{B}/raw/Daily_Quotes/2024/01/Daily_Quotes_20240110.parquet", 9),
        (f"{B}/raw/dataset=daily_quotes/slice_date=2024-02-30/part-00000-f.parquet", 9),
        (f"{B}/raw/daily_quotes/2024/01/daily_quotes_20240111.parquet", 0),
        (f"{B}/raw/daily_quotes/2024/02/daily_quotes_20240112.parquet", 9),
    ]
    listing, catalog = _frames(spark, paths)
    inv = {(r.dataset, r.slice_date): (r.n_files, r.n_bytes) for r in L.lake_inventory(listing, catalog).collect()}
    assert inv == {
        ("daily_quotes", dt.date(2024, 1, 5)): (3, 60),
        ("daily_quotes", dt.date(2024, 1, 8)): (1, 5),
        ("market_calendar", dt.date(2024, 1, 1)): (1, 5),
    }
    strays = {r.path.replace(B, ""): r.reason for r in L.lake_stray_files(listing, catalog).collect()}
    assert strays == {
        "/raw/dataset=daily_quotes/_SUCCESS": "marker",
        "/raw/dataset=daily_quotes/slice_date=2024-01-05/.part-00000-a.c000.snappy.parquet.crc": "side_file",
        "/raw/dataset=daily_quotes/_temporary/0/slice_date=2024-01-09/part-00000-e.parquet": "temporary",
        "/raw/daily_quotes/2024/01/daily_quotes_20240110.parquet.tmp": "not_parquet",
        "/exports/daily_quotes_20240110.parquet": "outside_raw",
        "/raw/Daily_Quotes/2024/01/Daily_Quotes_20240110.parquet": "unknown_dataset",
        "/raw/dataset=daily_quotes/slice_date=2024-02-30/part-00000-f.parquet": "bad_date",
        "/raw/daily_quotes/2024/01/daily_quotes_20240111.parquet": "empty",
        "/raw/daily_quotes/2024/02/daily_quotes_20240112.parquet": "bad_layout",
    }
    plan = L.layout_migration_plan(listing, catalog).collect()
    assert [(r.target_dir, r.in_both) for r in plan] == [
        (f"{B}/raw/dataset=daily_quotes/slice_date=2024-01-05", True)]


def test_live_lake_listing(spark, scratch):
    df = spark.createDataFrame([(dt.date(2024, 1, 5), 1.0)], "slice_date date, C double")
    df.write.partitionBy("slice_date").parquet(f"{scratch}/raw/dataset=daily_quotes")
    _, catalog = _frames(spark, [])
    inv = L.lake_inventory_of(spark, scratch, catalog).collect()
    assert [(r.dataset, r.slice_date, r.n_files) for r in inv] == [("daily_quotes", dt.date(2024, 1, 5), 1)]
    assert L.list_lake(spark, f"{scratch}/missing").count() == 0


def test_range_rows_come_from_one_layout_and_are_typed(spark):
    old = f"{B}/raw/daily_quotes/2024/01/daily_quotes_202401%s.parquet"
    new = f"{B}/raw/dataset=daily_quotes/slice_date=2024-01-%s/part-00000-a.parquet"
    rows = spark.createDataFrame([
        (old % "05", '{"Code":"old","N":1,"O":1}'), (new % "05", '{"Code":"new","N":1,"O":2.5,"o":9}'),
        (new % "05", '{"Code":"new","N":1,"O":2.5,"o":9}'), (old % "08", '{"Code":null,"N":1.5,"O":" 3 "}'),
        (old % "09", "[1]"), (old % "10", '{"Code":"late"}'), (f"{B}/tmp/daily_quotes_20240105.parquet", "{}"),
    ], "path string, record string")
    _, catalog = _frames(spark, [("x", 1)])

    def day(d):
        return dt.date(2024, 1, d)

    found = LT.range_rows(rows, catalog, "daily_quotes", day(5), day(9), {"Code": "string", "N": "bigint", "O": "double"})
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == [
        (day(5), "new", 1, 2.5), (day(5), "new", 1, 2.5), (day(8), "", None, 3.0), (day(9), "", None, None)]
