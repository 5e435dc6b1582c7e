"""Fetch-log operators on hand-built cursor chains and bodies."""

import datetime as dt

from helpers import attempt, log_df

from tidelake.operators import pages


def _status(spark, rows):
    out = pages.slice_status(log_df(spark, rows)).collect()
    return {(r.run_id, r.dataset, r.slice_date): (r.state, r.n_pages, r.n_rows) for r in out}


def test_unpack_pages_tells_malformed_from_empty(spark):
    bodies = {
        1: '{"data":[{"a":1},{"a":2}],"pagination_key":"k1"}',
        2: "{}",
        3: '{"message":"x"}',
        4: '{"data":null}',
        5: "<html><body>503</body></html>",
        6: '{"data":[1,2',
        7: None,
        8: '[1,2]',
        9: '{"data":[],"pagination_key":""}',
        10: '{"data":[{"a":1}],"pagination_key":null}',
        11: '{"data":"x"}',
        12: '  {"data":[{}]}',
    }
    rows = [attempt(i, 0, 200, b, run_id=i) for i, b in bodies.items()]
    got = {r.attempt_id: (r.n_records, r.next_cursor, r.malformed)
           for r in pages.unpack_pages(log_df(spark, rows)).collect()}
    assert got[1] == (2, "k1", False)
    assert got[2] == (0, None, False)
    assert got[3] == (0, None, False)
    assert got[4] == (None, None, True)
    assert got[5] == (None, None, True)
    assert got[6] == (None, None, True)
    assert got[7] == (None, None, True)
    assert got[8] == (None, None, True)
    assert got[9] == (0, None, False)
    assert got[10] == (1, None, False)
    assert got[11] == (None, None, True)
    assert got[12] == (1, None, False)


def test_repeated_deliveries_count_once(spark):
    one = attempt(1, 0, 200, '{"data":[{"a":1}]}')
    out = pages.unpack_pages(log_df(spark, [one, one, one])).collect()
    assert len(out) == 1


def test_all_or_nothing_rule(spark):
    d = dt.date(2024, 1, 5)
    rows = [
        # run 1: two good pages, complete
        attempt(1, 0, 200, '{"data":[{"a":1},{"a":1}],"pagination_key":"c1"}', run_id=1),
        attempt(2, 1, 200, '{"data":[{"a":2}]}', run_id=1),
        # run 2: 429 then success on page 1
        attempt(3, 0, 200, '{"data":[{"a":1}],"pagination_key":"c1"}', run_id=2),
        attempt(4, 1, 429, '{"message":"slow down"}', run_id=2),
        attempt(5, 1, 200, '{"data":[{"a":2}]}', run_id=2, attempt_no=2),
        # run 3: last page 500
        attempt(6, 0, 200, '{"data":[{"a":1}],"pagination_key":"c1"}', run_id=3),
        attempt(7, 1, 500, '{"message":"err"}', run_id=3),
        # run 4: timeout
        attempt(8, 0, None, None, run_id=4, error="ReadTimeout"),
        # run 5: last page still has a cursor
        attempt(9, 0, 200, '{"data":[{"a":1}],"pagination_key":"c1"}', run_id=5),
        # run 6: gap in page numbers
        attempt(10, 0, 200, '{"data":[{"a":1}],"pagination_key":"c1"}', run_id=6),
        attempt(11, 2, 200, '{"data":[{"a":1}]}', run_id=6),
        # run 7: empty day
        attempt(12, 0, 200, '{"data":[]}', run_id=7),
        # run 8: data null
        attempt(13, 0, 200, '{"data":null}', run_id=8),
        # run 9: empty first page with cursor, rows on second
        attempt(14, 0, 200, '{"data":[],"pagination_key":"c"}', run_id=9),
        attempt(15, 1, 200, '{"data":[{"a":1}]}', run_id=9),
    ]
    got = _status(spark, rows)
    k = lambda r: (r, "daily_quotes", d)
    assert got[k(1)] == ("complete", 2, 3)
    assert got[k(2)] == ("complete", 2, 2)
    assert got[k(3)] == ("failed", 2, None)
    assert got[k(4)] == ("failed", 1, None)
    assert got[k(5)] == ("truncated", 1, None)
    assert got[k(6)] == ("truncated", 2, None)
    assert got[k(7)] == ("complete", 1, 0)
    assert got[k(8)] == ("failed", 1, None)
    assert got[k(9)] == ("complete", 2, 1)


def test_explode_keeps_repeats_and_order(spark):
    rows = [
        attempt(1, 0, 200, '{"data":[{"a":1},{"a":1}],"pagination_key":"c1"}'),
        attempt(2, 1, 200, '{"data":[{"a":1},"text"]}'),
        attempt(3, 0, 500, '{"message":"x"}', run_id=2),
    ]
    out = sorted((r.page_no, r.pos, r.record) for r in pages.explode_records(log_df(spark, rows)).collect())
    assert out == [(0, 0, '{"a":1}'), (0, 1, '{"a":1}'), (1, 0, '{"a":1}'), (1, 1, '"text"')]
    kept = pages.drop_empty_slices(log_df(spark, rows)).collect()
    assert [(r.run_id, r.n_rows) for r in kept] == [(1, 4)]


def test_union_pages_of_chosen_fetches(spark):
    rows = [
        attempt(1, 0, 200, '{"data":[{"a":1}],"pagination_key":"c1"}'),
        attempt(2, 1, 429, '{"message":"slow"}'),
        attempt(3, 1, 200, '{"data":[{"a":2},{"a":2}]}', attempt_no=2),
        attempt(3, 1, 200, '{"data":[{"a":2},{"a":2}]}', attempt_no=2),
        attempt(4, 0, 200, '{"data":[{"b":1}]}', run_id=2),
    ]
    log = log_df(spark, rows)
    chosen = spark.createDataFrame([(1, "daily_quotes", dt.date(2024, 1, 5))], "run_id bigint, dataset string, slice_date date")
    out = sorted((r.run_id, r.page_no, r.pos) for r in pages.union_pages(log, chosen).collect())
    assert out == [(1, 0, 0), (1, 1, 0), (1, 1, 1)]


def test_cursor_chain_ends(spark):
    rows = [
        # last
        attempt(1, 0, 200, '{"data":[{"a":1}],"pagination_key":"a/b+c"}', run_id=1),
        attempt(2, 1, 200, '{"data":[]}', run_id=1, params="date=20240105&pagination_key=a%2Fb%2Bc"),
        # broken: page 1 requested with another cursor
        attempt(3, 0, 200, '{"data":[],"pagination_key":"k1"}', run_id=2),
        attempt(4, 1, 200, '{"data":[]}', run_id=2, params="date=20240105&pagination_key=zz"),
        # loop: cursor repeats
        attempt(5, 0, 200, '{"data":[],"pagination_key":"k1"}', run_id=3),
        attempt(6, 1, 200, '{"data":[],"pagination_key":"k1"}', run_id=3, params="pagination_key=k1"),
        attempt(7, 2, 200, '{"data":[],"pagination_key":"k1"}', run_id=3, params="pagination_key=k1"),
        # failed on page 1, page 2 never reached
        attempt(8, 0, 200, '{"data":[],"pagination_key":"k1"}', run_id=4),
        attempt(9, 1, 503, "<html></html>", run_id=4, params="pagination_key=k1"),
        attempt(10, 2, 200, '{"data":[]}', run_id=4, params="pagination_key=k2"),
        # no page 0
        attempt(11, 1, 200, '{"data":[]}', run_id=5),
    ]
    got = {r.run_id: (r.chain_pages, r.end, r.unreached_pages)
           for r in pages.cursor_chain_walk(log_df(spark, rows)).collect()}
    assert got[1] == (2, "last", 0)
    assert got[2] == (1, "broken", 1)
    assert got[3] == (2, "loop", 1)
    assert got[4] == (2, "failed", 1)
    assert got[5] == (0, "missing_start", 1)


def test_first_page_view(spark):
    rows = [
        attempt(1, 0, 200, '{"data":[{"a":1}],"pagination_key":"c"}', run_id=1),
        attempt(2, 1, 200, '{"data":[{"a":1}]}', run_id=1),
        attempt(3, 0, 429, '{"message":"x"}', run_id=2),
        attempt(4, 0, 200, '{"data":[{"a":1}]}', run_id=2, attempt_no=2),
    ]
    got = {r.run_id: (r.status, r.n_records, r.has_more, r.state)
           for r in pages.scan_first_page(log_df(spark, rows)).collect()}
    assert got[1] == (200, 1, True, "truncated")
    assert got[2] == (200, 1, False, "complete")


def test_text_after_the_json_makes_a_page_malformed(spark):
    bodies = ['{"data":[{"a":1}]}', '{"data":[{"a":1}]}\n ', '{"data":[{"a":1}]}<html>', '{"data":[]} {"data":[]}', '{"data":[]},{}',
              '{"data":[{"a":1}]}] <html> {}', '{"data":[{"a":NaN}]}', '{"data":[{"a":1,"a":2}]}']
    log = log_df(spark, [attempt(k, 0, 200, b, run_id=k) for k, b in enumerate(bodies)])
    states = {r.run_id: r.state for r in pages.slice_status(log).collect()}
    assert [states[k] in ("complete", "empty") for k in range(8)] == [True, True, False, False, False, False, False, True]


def test_bodies_are_not_broadcast(spark, scratch, capsys):
    log_df(spark, [attempt(1, 0, 200, '{"data": [{"a": 1}]}')]).write.parquet(f"{scratch}/log")
    records = pages.complete_records(spark.read.parquet(f"{scratch}/log"))
    records.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [attempt_id" in plan and "BroadcastHashJoin [attempt_id" not in plan
    assert [(r.page_no, r.pos) for r in records.collect()] == [(0, 0)]
