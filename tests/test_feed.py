"""The paginated scan, driven by an in-memory transport (made-up responses)."""

import datetime as dt

from tidelake.operators import pages
from tidelake.sources import feed

RESPONSES = {
    # slice -> list of (status, body) per (page_no, attempt) in order of calls
    "good": {(0, 1): (200, '{"data":[{"a":1}],"pagination_key":"k/1"}'),
             (1, 1): (429, '{"message":"slow"}'),
             (1, 2): (200, '{"data":[{"a":2}]}')},
    "fail": {(0, 1): (200, '{"data":[{"a":1}],"pagination_key":"k1"}'),
             (1, 1): (500, '{"message":"err"}')},
    "loop": {(0, 1): (200, '{"data":[],"pagination_key":"same"}'),
             (1, 1): (200, '{"data":[],"pagination_key":"same"}')},
    "busy": {(0, a): (429, '{"message":"slow"}') for a in range(1, 10)},
}


def transport(request, params, page_no, attempt):
    status, body = RESPONSES[request["dataset"]].get((page_no, attempt), (None, None))
    return status, body, None if status else "timeout", 5


def test_scan_follows_cursors_and_retries(spark):
    requests = spark.createDataFrame(
        [(1, name, dt.date(2024, 1, 5), "/x", "date=20240105") for name in RESPONSES],
        "run_id bigint, dataset string, slice_date date, endpoint string, params string")
    log = feed.scan_paged_feed(requests, transport, lanes=2, max_attempts=3, retry_wait_s=0, page_pause_s=0)
    rows = {(r.dataset, r.page_no, r.attempt): (r.status, r.params) for r in log.collect()}
    assert rows[("good", 1, 2)] == (200, "date=20240105&pagination_key=k%2F1")
    assert ("fail", 2, 1) not in rows and rows[("fail", 1, 1)][0] == 500
    assert ("loop", 2, 1) not in rows
    assert [k for k in rows if k[0] == "busy"] == [("busy", 0, 1), ("busy", 0, 2), ("busy", 0, 3)]
    states = {r.dataset: r.state for r in pages.slice_status(log).collect()}
    assert states == {"good": "complete", "fail": "failed", "loop": "truncated", "busy": "failed"}


def test_first_page_only(spark):
    requests = spark.createDataFrame([(1, "good", dt.date(2024, 1, 5), "/x", "date=20240105")],
                                     "run_id bigint, dataset string, slice_date date, endpoint string, params string")
    log = feed.scan_first_page_only(requests, transport, retry_wait_s=0, page_pause_s=0)
    assert [(r.page_no, r.attempt) for r in log.collect()] == [(0, 1)]
    assert pages.scan_first_page(log).first().state == "truncated"


def test_range_feed_requests_each_month_once(spark):
    def ranged(request, params, page_no, attempt):
        return 200, '{"data":[{"Date":"2024-02-01"}]}', None, 3

    requests = spark.createDataFrame(
        [(1, "market_calendar", dt.date(2024, 2, d), "/cal", None) for d in (1, 14, 29)]
        + [(1, "market_calendar", dt.date(2024, 3, 4), "/cal", "")],
        "run_id bigint, dataset string, slice_date date, endpoint string, params string")
    log = feed.scan_range_feed(requests, ranged, retry_wait_s=0, page_pause_s=0)
    rows = sorted((r.slice_date, r.params) for r in log.collect())
    assert rows == [(dt.date(2024, 2, 1), "from=20240201&to=20240229"),
                    (dt.date(2024, 3, 1), "from=20240301&to=20240331")]


def test_long_chains_and_many_retries_are_followed_to_the_end(spark):
    def long_chain(request, params, page_no, attempt):
        if page_no == 3 and attempt < 9:
            return 429, "{}", None, 1
        cursor = f',"pagination_key":"k{page_no}"' if page_no < 1200 else ""
        return 200, '{"data":[{"a":1}]' + cursor + "}", None, 1

    requests = spark.createDataFrame([(1, "daily_quotes", dt.date(2024, 1, 5), "/x", "")],
                                     "run_id bigint, dataset string, slice_date date, endpoint string, params string")
    log = feed.scan_paged_feed(requests, long_chain, retry_wait_s=0, page_pause_s=0).persist()
    assert log.count() == log.select("attempt_id").distinct().count() == 1201 + 8
    assert pages.slice_status(log).first().state == "complete"


def test_snapshot_records_reach_every_requested_day(spark):
    def snapshot(request, params, page_no, attempt):
        return 200, '{"data":[{"Code":"1"},{"Code":"2"}]}', None, 1

    days = [dt.date(2024, 1, d) for d in (4, 5, 8)]
    requests = spark.createDataFrame([(1, "equities_master", d, "/x", "") for d in days],
                                     "run_id bigint, dataset string, slice_date date, endpoint string, params string")
    log = feed.scan_snapshot_feed(requests, snapshot, retry_wait_s=0, page_pause_s=0)
    found = pages.explode_records(log).groupBy("slice_date").count().collect()
    assert {r.slice_date: r["count"] for r in found} == dict.fromkeys(days, 2)


def test_a_page_that_is_not_json_ends_the_slice():
    assert feed.next_cursor('{"data":[{"a":NaN}],"pagination_key":"k"}') == (False, None)
    assert feed.next_cursor('{"data":[{"a":null}],"pagination_key":"k"}') == (True, "k")
