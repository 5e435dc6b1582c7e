"""Operators over the records of complete fetches: typing, profiling, comparing.

Records are VARIANT values; an object record is read as ``map<string,
variant>`` so that fields can be exploded, looked up by name and typed with
built-in expressions. A dataset's inferred schema is a small table (one row
per dataset and field); where every record must be paired with every field of
its dataset, it is joined as one row per dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tidelake.config import BAR_DATASETS, BLANK_TOKENS, FETCH_KEY, NUMERIC_FIELDS
from tidelake.functions import json_values as J
from tidelake.sinks.lake_writer import check_columns, typed_table

FETCH = list(FETCH_KEY)
RECORD_KEY = FETCH + ["page_no", "pos"]
# Counts that decide a field's storage type. They add up over any parts of the records.
KIND_COUNTS = ("n_records", "n_values", "n_int", "n_frac", "n_bool")


def record_fields(records: DataFrame) -> DataFrame:
    """One row per object record and key present in it: ``field`` and VARIANT ``value``."""
    # An outer explode, as a plain one gets a filter on its input, which would open each record again.
    opened = records.select(*RECORD_KEY, F.explode_outer(J.object_fields(F.col("rec"))).alias("field", "value"))
    return opened.filter(F.col("field").isNotNull())


def coerce_numeric(records: DataFrame, numeric_fields=NUMERIC_FIELDS) -> DataFrame:
    """Listed numeric fields of every object record as double; junk becomes null, the record stays."""
    return (
        record_fields(records)
        .filter(F.col("field").isin(*numeric_fields))
        .select(*RECORD_KEY, "field", J.coerce_number(F.col("value")).alias("value"))
    )


def kind_counts(records: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by`` and field: records holding the field, non-null values, and
    how many of those are integers, fractions and booleans."""
    types = record_fields(records).select(*by, "field", J.variant_type(F.col("value")).alias("type"))
    fields = types.select(*by, "field", J.kind_of_type(F.col("type")).alias("kind"))
    return fields.groupBy(*by, "field").agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("kind") != "null").alias("n_values"),
        F.count_if(F.col("kind") == "integer").alias("n_int"),
        F.count_if(F.col("kind") == "fraction").alias("n_frac"),
        F.count_if(F.col("kind") == "boolean").alias("n_bool"),
    )


def storage_type(field: Column, n_values: Column, n_int: Column, n_frac: Column, n_bool: Column,
                 numeric_fields=NUMERIC_FIELDS) -> Column:
    """The storage type that kind counts call for (see :func:`infer_record_schema`)."""
    return (
        F.when(field.isin(*numeric_fields), "double")
        .when(n_values == 0, "string")
        .when(n_int == n_values, "bigint")
        .when(n_int + n_frac == n_values, "double")
        .when(n_bool == n_values, "boolean")
        .otherwise("string")
    )


def infer_record_schema(records: DataFrame, numeric_fields=NUMERIC_FIELDS) -> DataFrame:
    """Each dataset's fields and storage types, from all its object records.

    Listed names are double. Otherwise, over the non-null values: all
    integers give bigint, all numbers with some fraction double, all booleans
    boolean; strings, nested values, mixed kinds or no value give string.
    """
    return types_of_counts(kind_counts(records, ["dataset"]), numeric_fields)


def types_of_counts(counts: DataFrame, numeric_fields=NUMERIC_FIELDS) -> DataFrame:
    """Each dataset's fields and storage types from kind counts, which may come in parts that add up."""
    sums = counts.groupBy("dataset", "field").agg(*(F.sum(c).alias(c) for c in KIND_COUNTS))
    spark_type = storage_type(F.col("field"), *(F.col(c) for c in KIND_COUNTS[1:]), numeric_fields)
    return sums.select("dataset", F.col("field").alias("column_name"), spark_type.alias("spark_type"), "n_records")


def schema_drift_by_day(records: DataFrame, numeric_fields=NUMERIC_FIELDS) -> DataFrame:
    """Days on which a field's inferred storage type changes as slices accumulate.

    Walking each dataset's slice dates in order, the type inferred from all
    records up to and including a day is compared with the type up to the
    day before; one row per change, with both types and the day's own
    non-null value count. These are the days a loader that keeps stored
    types (the incremental load) would have had to retype a column.

    The type is a function of the kind counts, so records are counted once
    per dataset, field and day (with a map-side combine) and the running
    type comes from running sums over that small table; a field's window
    holds one row per day, however many records a day has.
    """
    daily = kind_counts(records, ["dataset", "slice_date"])
    upto = Window.partitionBy("dataset", "field").orderBy("slice_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = daily.select(
        "dataset", "field", "slice_date", "n_values",
        *[F.sum(c).over(upto).alias(f"cum_{c}") for c in ("n_values", "n_int", "n_frac", "n_bool")],
    )
    typed = running.withColumn(
        "new_type",
        storage_type(F.col("field"), F.col("cum_n_values"), F.col("cum_n_int"), F.col("cum_n_frac"),
                      F.col("cum_n_bool"), numeric_fields),
    )
    before = Window.partitionBy("dataset", "field").orderBy("slice_date")
    changes = typed.withColumn("previous_type", F.lag("new_type").over(before))
    return changes.filter(F.col("previous_type") != F.col("new_type")).select(
        "dataset", F.col("field").alias("column_name"), "slice_date", "previous_type", "new_type",
        F.col("n_values").alias("day_values"),
    )


def schema_rows(schema: DataFrame) -> list[tuple[str, str, str]]:
    """The inferred schema as sorted ``(dataset, column_name, spark_type)`` rows, for building tables with these columns."""
    return sorted(map(tuple, schema.select("dataset", "column_name", "spark_type").collect()))


def _with_dataset_fields(records: DataFrame, schema: DataFrame) -> DataFrame:
    """Each record once for every field that ``schema`` lists for its dataset.

    The schema, one row per dataset, goes to every task. Records are never dealt out by dataset, as one dataset can hold most of them.
    """
    fields = schema.groupBy("dataset").agg(F.collect_list(F.struct(F.col("column_name").alias("field"), "spark_type")).alias("fields"))
    paired = records.withColumn("m", J.object_fields(F.col("rec"))).join(F.broadcast(fields), "dataset")
    return paired.select(*RECORD_KEY, "m", F.inline("fields"))


def typed_value(spark_type: Column, field: Column, value: Column, numeric_fields=NUMERIC_FIELDS) -> dict[str, Column]:
    """The four typed value columns of a field, only the one of its type filled."""
    listed = field.isin(*numeric_fields)
    return {
        "value_double": F.when(spark_type == "double",
                               F.when(listed, J.coerce_number(value)).otherwise(J.as_double(value))),
        "value_long": F.when(spark_type == "bigint", J.as_long(value)),
        "value_bool": F.when(spark_type == "boolean", J.as_bool(value)),
        "value_text": F.when(spark_type == "string", J.normalized_text(value)),
    }


def normalize_records(records: DataFrame, schema: DataFrame) -> DataFrame:
    """Every field of every record, absent ones included, typed by its dataset's schema."""
    paired = _with_dataset_fields(records, schema)
    value = F.element_at(F.col("m"), F.col("field"))
    typed = typed_value(F.col("spark_type"), F.col("field"), value)
    return paired.select(*RECORD_KEY, "field", "spark_type", *[c.alias(k) for k, c in typed.items()])


def records_to_table(records: DataFrame, dataset: str, fields: list[tuple[str, str]] | None = None,
                     keep=RECORD_KEY) -> DataFrame:
    """One dataset's records as a wide table: one column per field, union of all record keys.

    ``fields`` are ``(name, spark_type)`` pairs; without them the types are
    inferred from the dataset's own records. Records of other datasets are ignored.
    """
    mine = records.filter(F.col("dataset") == dataset)
    if fields is None:
        fields = [(f, t) for ds, f, t in schema_rows(infer_record_schema(mine)) if ds == dataset]
    check_columns(dataset, [f for f, _ in fields])
    return typed_table(mine, fields, keep=[c for c in keep if c != "slice_date"])


def normalize_table(df: DataFrame, numeric_fields=NUMERIC_FIELDS, blank_tokens=BLANK_TOKENS) -> DataFrame:
    """Apply the storage rule to each column of a typed table, keeping column order and rows.

    Listed numeric columns become double (numbers as they are, numeric text
    parsed, anything else null); text and nested columns become text with
    null and blank tokens as ''; other columns are unchanged. Names match
    case-sensitively.
    """
    nested = (T.StructType, T.ArrayType, T.MapType, T.VariantType)
    numeric = (T.NumericType, T.BooleanType)
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in numeric_fields:
            if isinstance(f.dataType, numeric):
                c = c.cast("double")
            elif isinstance(f.dataType, T.StringType):
                c = J.number_from_text(c)
            else:
                c = F.lit(None).cast("double")
        elif isinstance(f.dataType, (T.StringType, *nested)):
            text = F.to_json(c) if isinstance(f.dataType, nested) else c
            c = F.when(text.isNull() | text.isin(*blank_tokens), F.lit("")).otherwise(text)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def normalize_strings(records: DataFrame, schema: DataFrame, numeric_fields=NUMERIC_FIELDS) -> DataFrame:
    """Unlisted string-typed fields of every record as stored text: never null."""
    texts = schema.filter((F.col("spark_type") == "string") & ~F.col("column_name").isin(*numeric_fields))
    paired = _with_dataset_fields(records, texts)
    value = F.element_at(F.col("m"), F.col("field"))
    return paired.select(*RECORD_KEY, "field", J.normalized_text(value).alias("value"))


QUOTE_TEXT_FIELDS = ("Date", "Code")
QUOTE_NUMERIC_FIELDS = ("O", "H", "L", "C", "Vo", "Va", "AdjFactor", "AdjO", "AdjH", "AdjL", "AdjC", "AdjVo")


def normalize_quotes(records: DataFrame) -> DataFrame:
    """The typed daily bar table: one row per daily_quotes record, fixed columns."""
    m = J.object_fields(F.col("rec"))
    quotes = records.filter(F.col("dataset") == "daily_quotes").withColumn("m", m)
    cols = [J.normalized_text(F.element_at("m", F.lit(f))).alias(f) for f in QUOTE_TEXT_FIELDS]
    cols += [J.coerce_number(F.element_at("m", F.lit(f))).alias(f) for f in QUOTE_NUMERIC_FIELDS]
    return quotes.select("run_id", "slice_date", "page_no", "pos", *cols)


def field_kind_profile(records: DataFrame) -> DataFrame:
    """Per dataset, field and JSON kind: values seen and the slices they span."""
    fields = record_fields(records).select("dataset", "slice_date", "field", J.json_kind(F.col("value")).alias("kind"))
    return fields.groupBy("dataset", "field", "kind").agg(
        F.count("*").alias("n_values"),
        F.countDistinct("slice_date").alias("n_slices"),
        F.min("slice_date").alias("first_slice"),
        F.max("slice_date").alias("last_slice"),
    )


def duplicate_records(records: DataFrame) -> DataFrame:
    """Records equal as parsed JSON that repeat within one fetch."""
    canon = J.canonical_json(F.col("rec"))
    keyed = records.select(*FETCH, "page_no", "pos", canon.alias("canon"), F.to_json("rec").alias("record"))
    return (
        keyed.groupBy(*FETCH, "canon")
        .agg(
            F.count("*").cast("int").alias("copies"),
            F.min(F.struct("page_no", "pos")).alias("first"),
            F.min("record").alias("record"),
        )
        .filter(F.col("copies") >= 2)
        .select(*FETCH, F.col("first.page_no").alias("first_page"), F.col("first.pos").alias("first_pos"),
                "copies", "record")
    )


def off_date_records(records: DataFrame, datasets=BAR_DATASETS) -> DataFrame:
    """Bar records whose own Date text differs from the slice they arrived in."""
    bars = records.filter(F.col("dataset").isin(*datasets))
    date_value = J.string_or_null(F.element_at(J.object_fields(F.col("rec")), F.lit("Date")))
    slice_text = F.date_format("slice_date", "yyyy-MM-dd")
    return (
        bars.select(*RECORD_KEY, date_value.alias("record_date"), slice_text.alias("_slice_text"))
        .filter(F.col("record_date").isNull() | (F.col("record_date") != F.col("_slice_text")))
        .drop("_slice_text")
    )


def fetch_contents(records: DataFrame) -> DataFrame:
    """An order-independent fingerprint of each fetch's multiset of records.

    Two sums of per-record hashes and the record count: equal multisets give
    equal fingerprints, and no fetch's records are gathered in one place.
    """
    canon = J.canonical_json(F.col("rec"))
    return (
        records.select(*FETCH, F.xxhash64(canon).cast("decimal(20,0)").alias("h1"),
                       F.hash(canon).cast("decimal(20,0)").alias("h2"))
        .groupBy(*FETCH)
        .agg(F.sum("h1").alias("h1"), F.sum("h2").alias("h2"), F.count("*").alias("n"))
    )


def slice_revisions(records: DataFrame, good: DataFrame) -> DataFrame:
    """How often each slice's content changed between good fetches."""
    contents = fetch_contents(records)
    fetches = good.select(*FETCH, "first_requested").join(contents, FETCH, "left")
    return fetches.groupBy("dataset", "slice_date").agg(
        F.count("*").alias("n_fetches"),
        F.countDistinct(F.struct("h1", "h2", "n")).alias("n_versions"),
        F.min("first_requested").alias("first_fetched"),
        F.max("first_requested").alias("last_fetched"),
    )


# DuckDB reference SQL for the record operators, built on the shared fetch CTEs.
def _listed_sql() -> str:
    return ", ".join(f"'{n}'" for n in NUMERIC_FIELDS)


_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

RECORD_FIELD_CTES = f"""
kv AS (
  SELECT run_id, dataset, slice_date, page_no, pos, k AS field,
         json_extract(record, '$."' || k || '"') AS v
  FROM (SELECT *, unnest(json_keys(record)) AS k FROM rec WHERE json_type(record) = 'OBJECT')
),
kinds AS (
  SELECT *, CASE json_type(v)
      WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'fraction'
      WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(trim(json_extract_string(v, '$')), '{_NUMBER}')
                               THEN 'numeric_text' ELSE 'text' END
      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'null' END AS kind
  FROM kv
),
schema AS (
  SELECT dataset, field AS column_name,
    CASE WHEN field IN ({_listed_sql()}) THEN 'double'
         WHEN count(*) FILTER (WHERE kind <> 'null') = 0 THEN 'string'
         WHEN count(*) FILTER (WHERE kind = 'integer') = count(*) FILTER (WHERE kind <> 'null') THEN 'bigint'
         WHEN count(*) FILTER (WHERE kind IN ('integer', 'fraction')) = count(*) FILTER (WHERE kind <> 'null') THEN 'double'
         WHEN count(*) FILTER (WHERE kind = 'boolean') = count(*) FILTER (WHERE kind <> 'null') THEN 'boolean'
         ELSE 'string' END AS spark_type,
    count(*) AS n_records
  FROM kinds GROUP BY dataset, field
)
"""


def _with(ctes: str, body: str) -> str:
    from tidelake.operators.pages import FETCH_CTES

    return f"WITH {FETCH_CTES}, {ctes} {body}"


COERCE_NUMERIC_SQL = _with(RECORD_FIELD_CTES, f"""
SELECT run_id, dataset, slice_date, page_no, pos, field,
  CASE WHEN kind IN ('integer', 'fraction') THEN CAST(v AS DOUBLE)
       WHEN kind = 'numeric_text' THEN TRY_CAST(trim(json_extract_string(v, '$')) AS DOUBLE) END AS value
FROM kinds WHERE field IN ({_listed_sql()})""")

INFER_RECORD_SCHEMA_SQL = _with(RECORD_FIELD_CTES, "SELECT * FROM schema")

FIELD_KIND_PROFILE_SQL = _with(RECORD_FIELD_CTES, """
SELECT dataset, field, kind, count(*) AS n_values, count(DISTINCT slice_date) AS n_slices,
       min(slice_date) AS first_slice, max(slice_date) AS last_slice
FROM kinds GROUP BY ALL""")

NORMALIZE_STRINGS_SQL = _with(RECORD_FIELD_CTES, f"""
SELECT r.run_id, r.dataset, r.slice_date, r.page_no, r.pos, s.column_name AS field,
  CASE WHEN k.v IS NULL OR json_type(k.v) = 'NULL' THEN ''
       WHEN json_type(k.v) = 'VARCHAR' THEN CASE WHEN json_extract_string(k.v, '$') = 'None' THEN ''
                                                 ELSE json_extract_string(k.v, '$') END
       ELSE CAST(k.v AS VARCHAR) END AS value
FROM rec r JOIN schema s ON s.dataset = r.dataset AND s.spark_type = 'string' AND s.column_name NOT IN ({_listed_sql()})
LEFT JOIN kinds k ON k.run_id = r.run_id AND k.dataset = r.dataset AND k.slice_date = r.slice_date
  AND k.page_no = r.page_no AND k.pos = r.pos AND k.field = s.column_name""")

OFF_DATE_RECORDS_SQL = _with(RECORD_FIELD_CTES, f"""
SELECT run_id, dataset, slice_date, page_no, pos,
  CASE WHEN json_type(record, '$.Date') = 'VARCHAR' THEN json_extract_string(record, '$.Date') END AS record_date
FROM rec WHERE dataset IN ({", ".join(f"'{d}'" for d in BAR_DATASETS)})
  AND (json_type(record, '$.Date') IS DISTINCT FROM 'VARCHAR'
       OR json_extract_string(record, '$.Date') <> strftime(slice_date, '%Y-%m-%d'))""")
