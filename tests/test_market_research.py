"""Research tables on small made-up records, with values worked out by hand."""

import datetime as dt

import pytest
from test_market_tables import bar, day, fetch
from helpers import log_df

from tidelake.plans import market_research as R
from tidelake.plans import market_tables as M

PRICES = "code string, trade_date date, close double, volume double, adj_close double"


def records(spark, dataset, slices):
    return M.latest_records(log_df(spark, [fetch(k + 1, dataset, d, rows) for k, (d, rows) in enumerate(slices.items())]), dataset)


def prices(spark, code, closes):
    return spark.createDataFrame([(code, day(d), float(c), 1.0, float(c)) for d, c in closes.items()], PRICES)


def test_reactions_leave_out_the_day_of_the_results(spark):
    index = R.index_closes(records(spark, "indices_topix", {4: [bar("", 4, 10)], 5: [bar("", 5, 1), bar("", 5, 20)], 9: [bar("", 9, "30"), bar("", 8, -1)]}))
    said = records(spark, "fins_summary", {5: [{"Code": "a", "DisclosedDate": f"2024-01-{d:02}", "Period": "1Q"} for d in (5, 5, 1, 12)] + [{"Code": ""}]})
    rows = R.earnings_reaction(prices(spark, "a", {4: 100, 5: 7, 8: 0, 9: 150}), said, index).collect()
    assert {r.disclosed_date.day: tuple(r)[2:] for r in rows} == {
        1: (None, day(4), None, None, None), 5: (day(4), day(9), 0.5, 2, -1.5), 12: (day(9), None, None, None, None)}


def test_betas_need_an_index_that_moves(spark):
    index = spark.createDataFrame([(day(d), c) for d, c in ((1, 100.0), (2, 200.0), (3, 400.0), (5, 400.0))], "day date, index_close double")
    found = {r.trade_date.day: (r.n_returns, r.volatility, r.beta) for r in R.market_beta(prices(spark, "a", {1: 1, 2: 3, 3: 9, 4: 99, 5: 9}), index).collect()}
    assert found[2] == (1, None, None)
    assert found[3] == (2, 0, None)
    assert found[5] == (3, pytest.approx((4 / 3) ** 0.5), pytest.approx(2))


def test_a_holder_s_next_report_replaces_the_one_before(spark):
    def short(holder, d, position, ratio=0.1, code="a"):
        return {"Code": code, "Holder": holder, "DisclosedDate": f"2024-01-{d:02}", "Position": position, "Ratio": ratio}

    reports = records(spark, "short_sale_report", {
        4: [short("Fund", 4, 1), short(" FUND ", 4, "5"), short("Other", 4, 1e25, 0.2), short("", 4, 9), short("Fund", 4, 8, code=None)],
        5: [short("other", 5, 2, 0.3), short("Third", 30, None, None), short("Fund", 99, 1)]})
    rows = R.short_positions(reports).orderBy("report_date").collect()
    assert [(r.report_date.day, r.n_holders, r.position, r.ratio) for r in rows] == [(4, 2, 1e25, 0.3), (5, 2, 7, 0.4), (30, 3, 7, 0.4)]


def test_the_panel_knows_nothing_of_the_day_itself(spark):
    listed = spark.createDataFrame([("a", day(1), "Tech", "Prime"), ("a", day(5), "", "Prime")], "code string, valid_from date, sector string, market string")
    margins = records(spark, "margin_interest", {2: [{"Code": "a", "LongOut": 1, "ShortOut": 2}, {"Code": "a", "LongOut": "3"}], 4: [{"Code": "a", "LongOut": 9, "ShortOut": 9}]})
    ratios = records(spark, "short_ratio", {3: [{"Sector33": "Tech", "ShortRatio": 0.5}, {"Sector33": "", "ShortRatio": 1}]})
    annual = spark.createDataFrame([("a", day(1), 10.0), ("a", day(4), None)], "code string, disclosed_date date, eps double")
    both = prices(spark, "a", {1: 100, 4: 200, 9: 300}).unionAll(prices(spark, "b", {4: 1}))
    rows = R.security_panel(both, listed, margins, ratios, annual).collect()
    assert {(r.code, r.trade_date.day): tuple(r)[4:] for r in rows} == {
        ("a", 1): (None,) * 6, ("b", 4): (None,) * 6, ("a", 4): ("Tech", "Prime", 3, None, 0.5, 20), ("a", 9): ("", "Prime", 9, 9, None, None)}


def test_empty_tables_give_empty_research_tables(spark):
    empty, none = prices(spark, "a", {}), records(spark, "any", {})
    listed = spark.createDataFrame([], "code string, valid_from date, sector string, market string")
    assert R.market_beta(empty, R.index_closes(none)).isEmpty() and R.short_positions(none).isEmpty()
    assert R.security_panel(empty, listed, none, none, M.annual_statements(none)).isEmpty()
    assert R.earnings_reaction(empty, none, R.index_closes(none)).isEmpty()
