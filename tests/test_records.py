"""Typing of record values: numeric coercion, string normalization, inferred schema."""

from helpers import attempt, log_df

from tidelake.operators import pages
from tidelake.operators import records as R
from tidelake.config import NUMERIC_FIELDS


def _records(spark, recs, dataset="daily_quotes"):
    body = '{"data":[' + ",".join(recs) + "]}"
    return pages.complete_records(log_df(spark, [attempt(1, 0, 200, body, dataset=dataset)]))


def test_coerce_numeric_values(spark):
    good = ['1', '"1.5"', '" 2 "', '"1e3"', '"+3"', '".5"', '"1.000e+03"']
    junk = ['null', '""', '"-"', '"abc"', '"1,000"', '"NaN"', '"inf"', '"1d"', '"1_000"', '"１２"', 'true', '"N/A"']
    recs = [f'{{"C":{v}}}' for v in good + junk] + ['{"Code":"x"}', '{"ratio":"1.5"}']
    out = {r.pos: r.value for r in R.coerce_numeric(_records(spark, recs)).collect()}
    assert [out[i] for i in range(len(good))] == [1.0, 1.5, 2.0, 1000.0, 3.0, 0.5, 1000.0]
    assert all(out[len(good) + i] is None for i in range(len(junk)))
    assert len(out) == len(good) + len(junk)


def test_normalize_strings_and_schema(spark):
    recs = [
        '{"Note":null,"Name":"None","Lot":7,"Active":true,"Nested":[1,"x"],"ratio":"1.5"}',
        '{"Note":"none","Name":"NoneSuch","Lot":8,"Active":false,"Nested":{"k":1},"Mixed":1}',
        '{"Note":" None","Name":"株式会社","Lot":9,"Mixed":"a","Frac":1.5}',
        '{"Frac":2,"Name":"00130"}',
    ]
    records = _records(spark, recs, dataset="equities_master")
    schema = {r.column_name: (r.spark_type, r.n_records) for r in R.infer_record_schema(records).collect()}
    assert schema == {
        "Note": ("string", 3), "Name": ("string", 4), "Lot": ("bigint", 3), "Active": ("boolean", 2),
        "Nested": ("string", 2), "ratio": ("string", 1), "Mixed": ("string", 2), "Frac": ("double", 2),
    }
    types = R.infer_record_schema(records)
    values = {(r.pos, r.field): r.value for r in R.normalize_strings(records, types).collect()}
    assert values[(0, "Note")] == "" and values[(0, "Name")] == ""
    assert values[(1, "Note")] == "none" and values[(1, "Name")] == "NoneSuch"
    assert values[(2, "Note")] == " None" and values[(2, "Name")] == "株式会社"
    assert values[(3, "Note")] == "" and values[(3, "Name")] == "00130"
    assert values[(0, "Nested")] == '[1,"x"]' and values[(1, "Nested")] == '{"k":1}'
    assert values[(0, "ratio")] == "1.5"
    typed = {(r.pos, r.field): r for r in R.normalize_records(records, types).collect()}
    assert typed[(0, "Lot")].value_long == 7 and typed[(3, "Lot")].value_long is None
    assert typed[(1, "Active")].value_bool is False
    assert typed[(3, "Frac")].value_double == 2.0
    assert typed[(3, "Nested")].value_text == ""
    assert len(typed) == 4 * len(schema)


def test_duplicates_compare_as_json(spark):
    recs = ['{"a":1,"b":"x"}', '{"b":"x", "a":1.0}', '{"a":1,"b":"X"}', '{"b":"x","a":1}']
    out = R.duplicate_records(_records(spark, recs)).collect()
    assert [(r.first_page, r.first_pos, r.copies) for r in out] == [(0, 0, 3)]


def test_off_date_records(spark):
    recs = ['{"Date":"2024-01-05"}', '{"Date":"2024-01-04"}', '{"Code":"x"}', '{"Date":20240105}']
    out = sorted((r.pos, r.record_date) for r in R.off_date_records(_records(spark, recs)).collect())
    assert out == [(1, "2024-01-04"), (2, None), (3, None)]


def test_records_to_table_unions_keys_and_types(spark):
    recs = ['{"Code":"1301","C":"12.5","Lot":1}', '{"Code":"None","Lot":2,"Extra":{"k":[1]}}', '{"C":"junk"}']
    records = _records(spark, recs)
    table = R.records_to_table(records, "daily_quotes")
    assert dict(table.dtypes)["C"] == "double" and dict(table.dtypes)["Lot"] == "bigint"
    rows = {r.pos: r for r in table.collect()}
    assert (rows[0].Code, rows[0].C, rows[0].Lot, rows[0].Extra) == ("1301", 12.5, 1, "")
    assert (rows[1].Code, rows[1].C, rows[1].Extra) == ("", None, '{"k":[1]}')
    assert (rows[2].Code, rows[2].C, rows[2].Lot) == ("", None, None)
    assert R.records_to_table(records, "other_dataset").count() == 0


def test_normalize_table_rules_per_column(spark):
    df = spark.createDataFrame(
        [(" 1.5 ", 3, "None", None, [1, 2], True), ("abc", None, None, "x", None, False), ("1e3", 7, "ok", "None", [], None)],
        "C string, Vo int, Name string, Note string, Tags array<int>, Flag boolean",
    )
    out = R.normalize_table(df)
    assert out.columns == df.columns and out.count() == 3
    assert dict(out.dtypes) == {"C": "double", "Vo": "double", "Name": "string", "Note": "string",
                                "Tags": "string", "Flag": "boolean"}
    rows = out.collect()
    assert [r.C for r in rows] == [1.5, None, 1000.0]
    assert [r.Vo for r in rows] == [3.0, None, 7.0]
    assert [r.Name for r in rows] == ["", "", "ok"]
    assert [r.Note for r in rows] == ["", "x", ""]
    assert [r.Tags for r in rows] == ["[1,2]", "", "[]"]
    assert [r.Flag for r in rows] == [True, False, None]


def _brute_force_drift(rows):
    """Walk each field's days in order, re-inferring the type from all values so far."""
    import json

    kinds_of = {}
    for day, rec in rows:
        for k, v in json.loads(rec).items():
            if v is None:
                kind = "null"
            elif isinstance(v, bool):
                kind = "boolean"
            elif isinstance(v, int):
                kind = "integer"
            elif isinstance(v, float):
                kind = "fraction"
            else:
                kind = "other"
            kinds_of.setdefault(k, {}).setdefault(day, []).append(kind)
    out = set()
    for field, by_day in kinds_of.items():
        seen, previous = [], None
        for day in sorted(by_day):
            seen += by_day[day]
            vals = [k for k in seen if k != "null"]
            if field in NUMERIC_FIELDS:
                typ = "double"
            elif not vals:
                typ = "string"
            elif all(k == "integer" for k in vals):
                typ = "bigint"
            elif all(k in ("integer", "fraction") for k in vals):
                typ = "double"
            elif all(k == "boolean" for k in vals):
                typ = "boolean"
            else:
                typ = "string"
            if previous is not None and typ != previous:
                out.add((field, day, previous, typ, sum(k != "null" for k in by_day[day])))
            previous = typ
    return out


def test_schema_drift_by_day_matches_brute_force(spark):
    import datetime as dt

    d = [dt.date(2024, 1, i) for i in (4, 5, 8, 9)]
    rows = [
        (d[0], '{"Lot":1,"Flag":null,"Code":"a","C":1}'),
        (d[0], '{"Lot":2,"Flag":null}'),
        (d[1], '{"Lot":2.5,"Flag":true,"C":"1.5"}'),
        (d[1], '{"Lot":3,"Flag":false,"Extra":[1]}'),
        (d[2], '{"Lot":null,"Flag":1,"Code":"b"}'),
        (d[2], '{"Lot":4,"Flag":1}'),
        (d[3], '{"Lot":"x","Code":7,"Extra":null}'),
        (d[3], '{"Lot":"x","Code":7,"Extra":null}'),
    ]
    log = []
    for i, day in enumerate(sorted({r[0] for r in rows})):
        body = '{"data":[' + ",".join(r for dd, r in rows if dd == day) + "]}"
        log.append(attempt(i + 1, 0, 200, body, slice_date=day, params=f"date={day:%Y%m%d}"))
    records = pages.complete_records(log_df(spark, log))
    got = {(r.column_name, r.slice_date, r.previous_type, r.new_type, r.day_values)
           for r in R.schema_drift_by_day(records).collect()}
    assert got == _brute_force_drift(rows)
    assert ("Lot", d[1], "bigint", "double", 2) in got
    assert ("Flag", d[1], "string", "boolean", 2) in got
    assert ("Lot", d[3], "double", "string", 2) in got


def _stored_records(spark, folder):
    log = log_df(spark, [attempt(1, 0, 200, '{"data": [{"a": "x"}, {"b": true}]}')])
    pages.complete_records(log).write.parquet(f"{folder}/records")
    return spark.read.parquet(f"{folder}/records")


def test_records_are_not_broadcast_to_their_schema(spark, scratch, capsys):
    schema = spark.createDataFrame([("daily_quotes", "a", "string"), ("daily_quotes", "b", "boolean")],
                                   "dataset string, column_name string, spark_type string")
    typed = R.normalize_records(_stored_records(spark, scratch), schema)
    typed.explain()
    plan = capsys.readouterr().out
    assert "BuildRight" in plan and "BuildLeft" not in plan
    assert sorted((r.pos, r.field, r.value_text, r.value_bool) for r in typed.collect()) == [
        (0, "a", "x", None), (0, "b", None, None), (1, "a", "", None), (1, "b", None, True)]


def test_records_are_not_dealt_out_by_dataset(spark, scratch, capsys):
    records = _stored_records(spark, scratch)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        texts = R.normalize_strings(records, R.infer_record_schema(records))
        texts.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted((r.pos, r.field, r.value) for r in texts.collect()) == [(0, "a", "x"), (1, "a", "")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
