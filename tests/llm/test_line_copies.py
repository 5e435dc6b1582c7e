"""Shared lines against a plain pass over all documents."""

import random
import re

from tidelake.llm import line_copies


def plain(rows, min_documents=2, min_chars=10):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        me = -1 if doc_id is None else doc_id
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents or min(holders[key(x)]) == me]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def check(spark, rows, **limits):
    docs = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, position int, dropped string")
    got = line_copies.drop_shared_lines(docs.repartition(3), **limits)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.collect()), key=str) == plain(rows, **limits)


def test_lines_match_a_plain_pass(spark):
    menu = "Home | About | Contact"
    rows = [
        (5, f"{menu}\nfirst text of five\n{menu}"), (2, f"\t {menu.upper()} \r\nsecond\n\n"), (9, f"{menu}\nfirst text of five"),
        (7, None), (8, ""), (1, "short\nßtraße straße"), (3, "short\nßtraße STRAßE\n"), (4, " " + menu),
        (6, "trailing line feed\n"), (10, "trailing line feed\n\x0b"), (11, "ÄÖÜ äöü ÄÖÜ"), (12, "äöü äöü äöü"),
        # Rows that repeat an id, and rows without one.
        (20, f"{menu}\nonly in twenty"), (20, f"{menu}\nonly in twenty"), (None, "only without id\nfirst text of five"), (None, "only without id"),
    ]
    check(spark, rows)
    check(spark, rows, min_documents=3)
    check(spark, rows, min_chars=1)


def test_very_long_text_and_a_line_found_everywhere(spark):
    rng = random.Random(1)
    long = "\n".join(f"line number {rng.randrange(50_000)}" for _ in range(100_000))
    check(spark, [(1, long), (2, long[: len(long) // 2])] + [(i, "a line found everywhere\n" + str(i) * 12) for i in range(3, 300)])


def test_no_documents(spark):
    assert line_copies.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
