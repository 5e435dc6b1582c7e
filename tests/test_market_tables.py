"""Research tables on small made-up logs, with values worked out by hand."""

import datetime as dt
import json

import pytest
from helpers import T0, attempt, log_df

from tidelake.plans import market_tables as M


def day(d):
    return dt.date(2024, 1, d)


def fetch(i, dataset, slice_day, records, run_id=None, params="date=x", hours=0):
    return attempt(i, 0, 200, json.dumps({"data": records}), run_id=run_id or i, dataset=dataset, slice_date=day(slice_day), params=params,
                   requested_at=T0 + dt.timedelta(days=i, hours=hours))


def bar(code, d, close, split=1, **more):
    return {"Code": code, "Date": f"2024-01-{d:02}", "C": close, "Vo": 10, "AdjFactor": split} | more


@pytest.fixture
def quotes(spark):
    return log_df(spark, [
        fetch(1, "daily_quotes", 4, [bar("a", 4, 900), bar("b", 4, 5), bar("", 4, 1), bar(7, 4, 1), bar("a", 99, 1)]),
        fetch(2, "daily_quotes", 5, [bar("a", 5, "300", 0.5), bar("a", 5, 310, 0.5), bar("b", 5, None, -1)]),
        # A later slice brings the bar of the day before again, and a refetch replaces the slice of the 9th.
        fetch(3, "daily_quotes", 8, [bar("a", 8, 100, 0.25), bar("b", 5, 6, None)]),
        fetch(4, "daily_quotes", 9, [bar("a", 9, 1, 0.001)]), fetch(5, "daily_quotes", 9, [bar("a", 9, 101, "2e0")]),
    ])


def test_closes_are_adjusted_for_all_later_splits(spark, quotes):
    rows = M.price_history(M.latest_records(quotes, "daily_quotes")).collect()
    assert {(r.code, r.trade_date.day): (r.close, r.factor, r.adj_close) for r in rows} == {
        ("a", 4): (900, 0.25, 225), ("a", 5): (310, 0.5, 155), ("a", 8): (100, 2, 200), ("a", 9): (101, 1, 101), ("b", 4): (5, 1, 5), ("b", 5): (6, 1, 6)}


def test_a_statement_counts_from_the_day_after_it(spark, quotes):
    def said(code, d, eps, period="FY"):
        return {"Code": code, "DisclosedDate": f"2024-01-{d:02}", "Period": period, "EarningsPerShare": eps}

    log = log_df(spark, [fetch(6, "fins_summary", 4, [said("a", 4, 10), said("a", 4, "31"), said("a", 7, 1, "1Q")]), fetch(7, "fins_summary", 8, [said("a", 8, None), said("c", 1, 1)])])
    statements = M.annual_statements(M.latest_records(log, "fins_summary"))
    rows = M.price_earnings(M.price_history(M.latest_records(quotes, "daily_quotes")), statements).collect()
    got = {r.trade_date.day: (r.disclosed_date and r.disclosed_date.day, r.eps, r.price_earnings) for r in rows if r.code == "a"}
    assert got == {4: (None, None, None), 5: (4, 31, 10), 8: (4, 31, 100 / 31), 9: (8, None, None)}
    assert len(rows) == 6


def test_periods_end_when_a_security_changes_or_leaves(spark):
    def listed(code, name="A", lot=100, active=True):
        return {"Code": code, "Name": name, "Sector": "1", "Market": None, "Lot": lot, "Active": active}

    log = log_df(spark, [
        fetch(1, "equities_master", 4, [listed("a"), listed("b"), listed("b", name="B")]), fetch(2, "equities_master", 5, [listed("a", lot=1.5), listed("b", name="B")]),
        fetch(3, "equities_master", 9, [listed("a", lot=None)]), fetch(4, "equities_master", 10, [listed("a", active="yes"), listed("b", name="B")]),
        # Asked without a date on the 11th and filed under the 2nd: it shows the 11th. A failed fetch is no snapshot.
        fetch(6, "equities_master", 2, [listed("b", name="B")], params=""), attempt(99, 0, 500, "", run_id=9, dataset="equities_master", slice_date=day(8)),
    ])
    rows = M.security_history(M.master_snapshots(log)).collect()
    assert sorted((r.code, r.valid_from.day, r.valid_to.day, r.name, r.market, r.lot, r.active) for r in rows if r.code == "b") == [
        ("b", 4, 5, "B", "", 100, True), ("b", 10, 11, "B", "", 100, True)]
    assert sorted((r.valid_from.day, r.valid_to.day, r.lot, r.active) for r in rows if r.code == "a") == [(4, 4, 100, True), (5, 9, None, True), (10, 10, 100, None)]
