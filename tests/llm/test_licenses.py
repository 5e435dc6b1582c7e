"""License notices in texts made up for the tests."""

import pyarrow as pa
import pytest

from tidelake.llm import licenses


def notices(text):
    batch = pa.record_batch([pa.array([text], pa.string())], ["text"])
    return [(n["license"], text[n["start"] : n["end"]]) for out in licenses._scan([batch], licenses.TEMPLATES) for n in out["licenses"].to_pylist()[0]]


@pytest.mark.parametrize("name", licenses.TEMPLATES)
def test_every_template_is_found_under_its_own_name(name):
    for template in licenses.TEMPLATES[name]:
        # As a comment in a source file, in other letters than the template.
        text = "# x 1\n# " + "\n# ".join(" ".join(template.upper().split()[k : k + 9]) for k in range(0, len(template.split()), 9)) + "\n# and code"
        assert [n for n, _ in notices(text)] == [name], template


def test_headers_and_identifiers():
    header = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as
        published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""
    assert [n for n, _ in notices(header.format(""))] == ["GPL"]
    assert [n for n, _ in notices(header.format("Lesser "))] == ["LGPL"]
    assert notices("// SPDX-License-Identifier: CC-BY-SA-4.0\ncode") == [("CC BY-SA", "SPDX-License-Identifier: CC-BY-SA-4.0")]


@pytest.mark.parametrize("text", [
    "He said it was released under the old license.", "The film was released under the title License to Wed.", "", "* * *", "Redistribution of wealth in source and binary stars",
    "Permission is hereby granted to leave the room, free of charge."])
def test_other_texts_have_no_notice(text):
    assert notices(text) == []


def test_tables_of_any_kind(spark):
    rows = [(1, None, "x"), (2, "é 🎉 Released under the MIT License.", "y"), (2, "é 🎉 Released under the MIT License.", "y"), (None, "wort " * 300_000 + "Licensed under the ISC License.", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string")
    found = [(r.doc_id, [(n.license, n.start, n.end) for n in r.licenses]) for r in licenses.with_licenses(docs).collect()]
    assert found == [(1, []), (2, [("MIT", 4, 35)]), (2, [("MIT", 4, 35)]), (None, [("ISC", 1_500_000, 1_500_031)])]
    assert licenses.with_licenses(docs.limit(0)).isEmpty()
