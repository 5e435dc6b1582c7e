"""Streaming jobs across stops, restarts and repeated deliveries."""

import datetime as dt
import uuid

from helpers import T0, attempt, log_df

from tidelake.streaming import log_stream as ST
from tidelake.streaming.fed_lake import FedLake


def _ship(spark, rows, folder, name):
    log_df(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def test_dedup_exactly_once_across_restarts(spark, scratch):
    src, out, ckpt = f"{scratch}/log", f"{scratch}/clean", f"{scratch}/ckpt"
    a1 = attempt(1, 0, 200, '{"data":[]}')
    a2 = attempt(2, 0, 200, '{"data":[]}', run_id=2)
    _ship(spark, [a1, a1, a2], src, "part1")
    ST.stream_dedup_page_log(ST.read_log_stream(spark, src + "/*"), out, ckpt)
    assert spark.read.parquet(out).count() == 2
    _ship(spark, [a2, attempt(3, 0, 200, "{}", run_id=3)], src, "part2")
    _ship(spark, [a1], src, "part3")
    ST.stream_dedup_page_log(ST.read_log_stream(spark, src + "/*"), out, ckpt)
    ids = sorted(r.attempt_id for r in spark.read.parquet(out).collect())
    assert ids == [1, 2, 3]


def test_rate_limit_windows(spark, scratch):
    src = f"{scratch}/log"
    base = dt.datetime(2024, 1, 5, 10, 0, tzinfo=dt.timezone.utc)
    rows = [attempt(i, 0, 200, "{}", requested_at=base + dt.timedelta(seconds=i % 60)) for i in range(1, 126)]
    rows.append(attempt(500, 0, 200, "{}", requested_at=base, logged_at=base + dt.timedelta(hours=25)))
    rows.append(attempt(501, 0, 200, "{}", requested_at=base + dt.timedelta(minutes=1)))
    _ship(spark, rows[:60], src, "a")
    out = ST.rate_limit_windows(ST.read_log_stream(spark, src + "/*"), f"{scratch}/w", f"{scratch}/ck")
    assert out.count() == 1
    _ship(spark, rows[60:], src, "b")
    out = ST.rate_limit_windows(ST.read_log_stream(spark, src + "/*"), f"{scratch}/w", f"{scratch}/ck")
    got = {r.window_start.minute: (r.requests, r.over_limit) for r in out.collect()}
    assert got == {0: (125, True), 1: (1, False)}


def test_incremental_load_resumes(spark, scratch):
    src = f"{scratch}/log"
    runs = spark.createDataFrame([(1, "daily"), (2, "daily"), (3, "repair")], "run_id bigint, job string")
    d = dt.date(2024, 1, 5)
    early, later = T0, T0 + dt.timedelta(days=1)
    first = [attempt(1, 0, 200, '{"data":[{"C":1,"Code":"a"}],"pagination_key":"k"}', run_id=1, requested_at=early)]
    _ship(spark, first, src, "a")
    args = (runs, f"{scratch}/lake", f"{scratch}/state", f"{scratch}/ck")
    out = ST.incremental_load(ST.read_log_stream(spark, src + "/*"), *args)
    assert out.count() == 0
    rest = [
        attempt(2, 1, 200, '{"data":[{"C":"2","Code":"b"}]}', run_id=1, requested_at=early,
                params="date=20240105&pagination_key=k"),
        attempt(3, 0, 200, '{"data":[{"C":3,"Code":"c"}]}', run_id=2, requested_at=later),
        attempt(4, 0, 200, '{"data":[{"C":9,"Code":"z"}]}', run_id=3, requested_at=later + dt.timedelta(days=1)),
    ]
    _ship(spark, rest + first, src, "b")
    out = ST.incremental_load(ST.read_log_stream(spark, src + "/*"), *args)
    assert [(r.dataset, r.slice_date, r.run_id, r.n_rows) for r in out.collect()] == [("daily_quotes", d, 2, 1)]
    lake = spark.read.parquet(f"{scratch}/lake/raw/dataset=daily_quotes").collect()
    assert [(r.Code, r.C) for r in lake] == [("c", 3.0)]


def _load(spark, scratch, batches, runs=((1, "daily"), (2, "daily"), (3, "repair"))):
    """The slices and rows of a lake fed one batch after another, with a restart before each."""
    folder = f"{scratch}/{uuid.uuid4().hex}"
    runs = spark.createDataFrame(list(runs), "run_id bigint, job string")
    for i, rows in enumerate(batches):
        _ship(spark, rows, f"{folder}/log", f"part{i}")
        out = ST.incremental_load(ST.read_log_stream(spark, f"{folder}/log/*"), runs, f"{folder}/lake", f"{folder}/state", f"{folder}/ck")
    slices = sorted((r.slice_date.day, r.run_id, r.n_rows) for r in out.collect())
    lake = spark.read.parquet(f"{folder}/lake/raw/dataset=daily_quotes") if slices else None
    return slices, lake and sorted((r.asDict() for r in lake.collect()), key=str), lake and dict(lake.dtypes)


def _page(i, day, record, run_id=1, status=200, attempt_no=1):
    return attempt(i, 0, status, '{"data":[%s]}' % record, run_id=run_id, slice_date=dt.date(2024, 1, day), attempt_no=attempt_no)


def test_types_follow_all_records_in_any_order_of_arrival(spark, scratch):
    whole, fraction, text = _page(1, 4, '{"Lot":1}'), _page(2, 5, '{"Lot":2.5,"New":true}'), _page(3, 8, '{"Lot":"x"}')
    slices, rows, types = _load(spark, scratch, [[whole], [fraction]])
    assert types["Lot"] == "double" and [(r["Lot"], r["New"]) for r in rows] == [(1.0, None), (2.5, True)]
    results = [_load(spark, scratch, batches) for batches in ([[whole], [fraction], [text]], [[text, fraction], [whole]], [[fraction, text, whole]])]
    assert results[0] == results[1] == results[2]
    assert sorted(r["Lot"] for r in results[0][1]) == ["1", "2.5", "x"] and results[0][0] == [(4, 1, 1), (5, 1, 1), (8, 1, 1)]


def test_a_batch_without_daily_runs_does_not_stop_the_stream(spark, scratch):
    assert _load(spark, scratch, [[_page(1, 4, '{"Lot":1}', run_id=3)], [_page(2, 4, '{"Lot":2}')]])[0] == [(4, 1, 1)]


def test_a_slice_whose_only_fetch_turns_out_failed_is_emptied(spark, scratch):
    first, other, failed = _page(1, 4, '{"Lot":1}'), _page(2, 5, '{"Lot":2}'), _page(3, 4, "", status=500, attempt_no=2)
    slices, rows, _ = _load(spark, scratch, [[first, other], [failed]])
    assert slices == [(5, 1, 1)] and [r["Lot"] for r in rows] == [2]
    # An earlier good fetch takes its place where there is one.
    slices, rows, _ = _load(spark, scratch, [[_page(4, 4, '{"Lot":7}', run_id=2), first, other], [failed], [first]])
    assert slices == [(4, 2, 1), (5, 1, 1)] and sorted(r["Lot"] for r in rows) == [2, 7]


def test_a_batch_carried_out_again_gives_the_same_lake(spark, scratch):
    lake = FedLake(spark, f"{scratch}/lake", f"{scratch}/state")
    lake.add(log_df(spark, [_page(1, 4, '{"Lot":1}')]), 0)
    for _ in range(2):  # a stop before the batch was committed
        lake.add(log_df(spark, [_page(2, 5, '{"Lot":"x"}')]), 1)
        table = spark.read.parquet(f"{scratch}/lake/raw/dataset=daily_quotes")
        assert sorted((r.slice_date.day, r.Lot) for r in table.collect()) == [(4, "1"), (5, "x")]
