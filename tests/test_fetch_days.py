"""The day-fetching stream against a made-up upstream that notes every request it gets."""

import datetime as dt
import json
import os
import uuid

import pytest

from tidelake.sources.tables import FEED_CATALOG_SCHEMA
from tidelake.streaming.fetch_days import fetch_days

CATALOG = [("daily_quotes", 1, "/bars", "dated", "day", 0.5, "daily"), ("equities_master", 2, "/master", "snapshot", "day", 0.5, "daily"),
           ("market_calendar", 3, "/calendar", "range", "month", 0.5, "monthly")]


class Upstream:
    def __init__(self, folder, broken=()):
        self.folder, self.broken = folder, broken

    def __call__(self, request, params, page_no, attempt):
        with open(f"{self.folder}/{uuid.uuid4().hex}", "w") as f:
            f.write(f"{request['run_id']} {request['endpoint']}?{params}")
        if request["run_id"] in self.broken:
            return 500, "", None, 1
        rows, more = [{"Code": str(request["run_id"]), "C": page_no}], {"pagination_key": "next"} if page_no == 0 else {}
        return 200, json.dumps({"data": rows} | more), None, 1


def requests(folder):
    found = set()
    for name in os.listdir(folder):
        with open(f"{folder}/{name}") as f:
            found.add(f.read())
    return found


@pytest.fixture
def fetch(spark, scratch):
    catalog = spark.createDataFrame(CATALOG, FEED_CATALOG_SCHEMA)

    def run(days, broken=()):
        notes = f"{scratch}/{uuid.uuid4().hex}"
        os.makedirs(notes)
        out = fetch_days(spark, {dt.date(2024, 1, d): d for d in days}, catalog, Upstream(notes, broken), f"{scratch}/lake", f"{scratch}/state",
                         f"{scratch}/checkpoint", lanes=2, retry_wait_s=0, page_pause_s=0)
        return sorted((r.dataset, r.slice_date.day, r.fetched_for.day, r.run_id, r.n_rows) for r in out.collect()), requests(notes)

    return run


def test_a_restart_requests_new_days_only(spark, scratch, fetch):
    slices, asked = fetch([4, 5])
    month = "from=20240101&to=20240131"
    assert asked == {f"{d} {path}" for d in (4, 5) for first in (f"/bars?date=2024010{d}", "/master?", f"/calendar?{month}")
                     for path in (first, first + ("" if first.endswith("?") else "&") + "pagination_key=next")}
    assert slices == [("daily_quotes", 4, 4, 4, 2), ("daily_quotes", 5, 5, 5, 2), ("equities_master", 4, 4, 4, 2), ("equities_master", 5, 5, 5, 2),
                      ("market_calendar", 1, 5, 5, 2)]
    assert fetch([4, 5]) == (slices, set())
    # The upstream fails on the 8th, which changes nothing and doesn't hold up the 9th.
    later, asked = fetch([4, 5, 8, 9], broken=[8])
    assert {line.split()[0] for line in asked} == {"8", "9"}
    assert later == sorted([s for s in slices if s[0] != "market_calendar"] + [("daily_quotes", 9, 9, 9, 2), ("equities_master", 9, 9, 9, 2), ("market_calendar", 1, 9, 9, 2)])
    calendar = spark.read.parquet(f"{scratch}/lake/raw/dataset=market_calendar").collect()
    assert sorted((r.Code, r.C) for r in calendar) == [("9", 0.0), ("9", 1.0)]
    tries = spark.read.parquet(f"{scratch}/state/log").groupBy("run_id").count().collect()
    assert {r.run_id: r["count"] for r in tries} == {4: 6, 5: 6, 8: 3, 9: 6}
