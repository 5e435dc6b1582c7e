"""Jobs on an existing lake, on small lakes in both layouts that the tests write (all rows are made up)."""

import datetime as dt
import hashlib
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import T0, attempt, log_df
from pyspark.sql import functions as F

from tidelake.plans import lake_jobs
from tidelake.sources import stored_slices
from tidelake.sources.tables import FEED_CATALOG_SCHEMA, LOAD_RUNS_SCHEMA

D4, D5, D8, D9 = (dt.date(2024, 1, d) for d in (4, 5, 8, 9))


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame([("daily_quotes", 1, "/bars", "dated", "day", 0.5, "daily")], FEED_CATALOG_SCHEMA)


def old_file(root, day, rows):
    return put(f"{root}/raw/daily_quotes/{day:%Y}/{day:%m}/daily_quotes_{day:%Y%m%d}.parquet", rows)


def part_file(root, day, rows, part=0):
    return put(f"{root}/raw/dataset=daily_quotes/slice_date={day}/part-0000{part}-a.c000.snappy.parquet", rows)


def put(path, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows), path)
    return path


def files_of(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet"):
                with open(f"{folder}/{name}", "rb") as f:
                    found[f"{folder}/{name}"] = hashlib.sha256(f.read()).hexdigest()
    return found


def run(run_id, job, day, **inputs):
    at = dt.datetime.combine(day, dt.time(10, 30), dt.timezone.utc)
    return (run_id, job, "manual", at, inputs.get("target"), inputs.get("month"), inputs.get("lookback"), None)


def good(run_id, day, *values):
    data = ",".join('{"Code":"%s","Vo":%s}' % (code, vo) for code, vo in enumerate(values))
    return attempt(run_id * 100 + day.day, 0, 200, '{"data":[%s]}' % data, run_id=run_id, slice_date=day, requested_at=T0 + dt.timedelta(days=run_id))


def held_rows(spark, root, catalog):
    return {r.slice_date: (r.layout, r.stored_rows) for r in stored_slices.stored_slices(spark, root, catalog).collect()}


def test_stored_slices_prefer_the_partitioned_copy(spark, scratch, catalog):
    assert held_rows(spark, scratch, catalog) == {}
    old_file(scratch, D4, [{"Vo": 1}, {"Vo": 2}])
    old_file(scratch, D5, [{"Vo": 1}] * 5)
    part_file(scratch, D5, [{"Vo": 1.5}])
    part_file(scratch, D5, [{"Vo": 2.5}, {"Vo": 2.5}], part=1)
    put(f"{scratch}/raw/unknown/2024/01/unknown_20240104.parquet", [{"Vo": 1}])
    part_file(scratch, D8, [{"Vo": 1}])
    pq.write_table(pa.table({"Vo": pa.array([], pa.int64())}), part_file(scratch, D8, [{"Vo": 1}]))
    open(f"{scratch}/raw/daily_quotes/2024/01/daily_quotes_20240109.parquet", "w").close()
    assert held_rows(spark, scratch, catalog) == {D4: ("legacy", 2), D5: ("partitioned", 3)}


def test_runs_load_into_an_existing_lake_one_after_another(spark, scratch, catalog):
    kept, replaced = old_file(scratch, D4, [{"Vo": 1}, {"Vo": 2}]), old_file(scratch, D5, [{"Vo": 7}])
    other = part_file(scratch, D9, [{"Code": "x", "Vo": 3.0}])
    before = files_of(scratch)
    runs = spark.createDataFrame([
        run(1, "repair", dt.date(2024, 1, 9), lookback="5"), run(2, "daily", dt.date(2024, 1, 10), target="20240105"),
        run(3, "backfill", dt.date(2024, 1, 11), month="202401"), run(4, "daily", dt.date(2024, 1, 12), target="soon"),
    ], LOAD_RUNS_SCHEMA)
    log = log_df(spark, [good(1, D4, 1, 2, 3), good(1, D8, 1, 2), good(2, D5, 5, 6, 7), good(3, D8, 1, 2, 3, 4), good(3, D5, 1), good(4, D9, 1)])
    after, report = lake_jobs.load_into_lake(spark, scratch, runs, log, catalog)
    assert after.columns == ["dataset", "slice_date", "run_id", "n_rows", "n_writes"]
    assert {r.slice_date: tuple(r)[2:] for r in after.collect()} == {D4: (None, 2, 0), D5: (2, 3, 1), D8: (1, 2, 1), D9: (None, 1, 0)}
    outcomes = {(r.run_id, r.slice_date): r.outcome for r in report.collect()}
    assert [outcomes[k] for k in ((1, D4), (1, D5), (1, D8), (2, D5), (3, D8), (3, dt.date(2024, 1, 10)))] == [
        "skipped", "skipped", "recovered", "saved", "skipped", "failed"]
    assert not any(run_id == 4 for run_id, _ in outcomes)
    now = files_of(scratch)
    assert all(now[path] == before[path] for path in (kept, replaced, other))
    assert held_rows(spark, scratch, catalog) == {D4: ("legacy", 2), D5: ("partitioned", 3), D8: ("partitioned", 2), D9: ("partitioned", 1)}
    assert sorted(r.Vo for r in spark.read.parquet(f"{scratch}/raw/dataset=daily_quotes/slice_date={D5}").collect()) == [5.0, 6.0, 7.0]

    again, report = lake_jobs.load_into_lake(spark, scratch, runs.filter("job != 'daily'"), log, catalog)
    assert {r.n_writes for r in again.collect()} == {0} and report.filter("outcome IN ('saved', 'recovered')").count() == 0
    assert files_of(scratch) == now


def test_order_of_writes_matches_a_plain_replay(spark):
    rng = random.Random(5)
    days = [D4 + dt.timedelta(days=i) for i in range(40)]
    held = {day: rng.randrange(1, 9) for day in days if rng.random() < 0.4}
    visits = []
    for run_id in range(1, 13):
        job = rng.choice(["daily", "backfill", "repair"])
        at = (T0 + dt.timedelta(days=rng.randrange(4)), run_id)
        for day in days:
            if rng.random() < 0.5:
                state = rng.choice(["complete", "complete", "failed", None])
                n_rows = rng.randrange(4) if state == "complete" else None
                visits.append((run_id, "daily_quotes", day, job, 1, at, state, n_rows, bool(n_rows)))
    lake, outcomes = {day: [None, n, 0] for day, n in held.items()}, {}
    for run_id, _, day, job, _, _, state, n_rows, is_good in sorted(visits, key=lambda v: v[5]):
        if job != "daily" and day in lake:
            outcomes[run_id, day] = "skipped"
        elif is_good:
            lake[day] = [run_id, n_rows, lake.get(day, (0, 0, 0))[2] + 1]
            outcomes[run_id, day] = "recovered" if job == "repair" else "saved"
        else:
            outcomes[run_id, day] = "no_data" if state == "complete" else "failed"
    schema = "run_id long, dataset string, slice_date date, job string, dataset_order int, at struct<triggered_at: timestamp, run_id: long>, state string, n_rows long, good boolean"
    visited = spark.createDataFrame(visits, schema)
    stored = spark.createDataFrame([("daily_quotes", day, "legacy", n) for day, n in held.items()], "dataset string, slice_date date, layout string, stored_rows long")
    assert {r.slice_date: list(r)[2:] for r in lake_jobs.slice_writes(visited, stored).collect()} == lake
    assert {(r.run_id, r.slice_date): r.outcome for r in lake_jobs.visit_report(visited, stored).collect()} == outcomes


def test_short_slices_are_restored_whole(spark, scratch, catalog):
    old_file(scratch, D4, [{"Code": "0", "Vo": 1}])
    part_file(scratch, D5, [{"Code": "0", "Vo": 9.0}])
    part_file(scratch, D8, [{"Code": "0", "Vo": 9.0}] * 3)
    before = files_of(scratch)
    log = log_df(spark, [good(1, D4, 1), good(2, D4, 4, 5), good(1, D5, 6, 7, 8), good(1, D8, 1, 2), good(1, D9, 1, 2)])
    short = lake_jobs.repair_short_slices(spark, scratch, log, catalog)
    assert sorted(map(tuple, short.collect())) == [("daily_quotes", D4, 1, 2, 2), ("daily_quotes", D5, 1, 1, 3)]
    assert held_rows(spark, scratch, catalog) == {D4: ("partitioned", 2), D5: ("partitioned", 3), D8: ("partitioned", 3)}
    now = files_of(scratch)
    assert {p for p in before if now.get(p) != before[p]} == {p for p in before if f"slice_date={D5}" in p}
    assert lake_jobs.repair_short_slices(spark, scratch, log, catalog).count() == 0 and files_of(scratch) == now


def test_files_with_different_types_move_into_one_table(spark, scratch, catalog):
    old, new, newer = f"{scratch}/old", f"{scratch}/new", f"{scratch}/newer"
    old_file(old, D4, [{"Code": "a", "Vo": 100, "Lot": 1, "Flag": None}, {"Code": None, "Vo": None, "Lot": 2, "Flag": True}])
    old_file(old, D5, [{"Code": "stale", "Vo": 1, "Lot": 1, "Flag": True}] * 4)
    part_file(old, D5, [{"Code": "b", "Vo": 1.5, "Lot": 2.5}, {"Code": "b", "Vo": float("nan"), "Lot": 2.5}])
    before = files_of(old)
    moved = lake_jobs.migrate_lake(spark, old, new, catalog)
    got = sorted(tuple(r)[1:] for r in moved.collect())
    assert got == [("Code", "string", 4, 4, 2), ("Flag", "boolean", 4, 1, 2), ("Lot", "double", 4, 4, 2), ("Vo", "double", 4, 2, 2)]
    table = spark.read.parquet(f"{new}/raw/dataset=daily_quotes").orderBy("slice_date", F.desc("Vo"))
    assert [(r.Code, r.Vo, r.Lot, r.Flag) for r in table.collect()] == [("a", 100.0, 1.0, None), ("", None, 2.0, True), ("b", 1.5, 2.5, None), ("b", None, 2.5, None)]
    assert files_of(old) == before
    assert sorted(tuple(r)[1:] for r in lake_jobs.migrate_lake(spark, new, newer, catalog).collect()) == got


def test_an_empty_lake_moves_to_an_empty_lake(spark, scratch, catalog):
    assert lake_jobs.migrate_lake(spark, f"{scratch}/a", f"{scratch}/b", catalog).collect() == []
