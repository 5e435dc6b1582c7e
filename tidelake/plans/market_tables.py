"""Research tables built from the fetch log: price history, security history, valuations.

Each takes a dataset's latest good fetches, so a refetched slice counts once.
The log is filtered to the dataset before any body is parsed. Windows run over
one security's days, after repeated records of a day have been reduced to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.config import FETCH_KEY, SLICE_KEY, SNAPSHOT_DATASET
from tidelake.functions import json_values as J
from tidelake.functions.dates import market_day
from tidelake.operators import pages as P

FETCH, SLICE = list(FETCH_KEY), list(SLICE_KEY)
_POSITION = ("slice_date", "page_no", "pos")


def latest_records(page_log: DataFrame, dataset: str) -> DataFrame:
    """The records of every slice of ``dataset``, from its latest good fetch, as a map ``m`` of their fields."""
    log = page_log.filter(F.col("dataset") == dataset)
    pages = P.page_results(P.attempt_facts(log, distinct=False))
    chosen = P.pick_fetch(P.good_fetches(P.fetch_status_of_pages(pages)), SLICE)
    return P.records_of(log, P.winning_pages(pages, chosen)).withColumn("m", J.object_fields(F.col("rec"))).drop("rec")


def field_text(name: str) -> Column:
    """A field of a record's map ``m`` if it is text."""
    return J.string_or_null(F.col("m")[name])


def field_date(name: str) -> Column:
    """A field's value if it is text that names a real day as ``yyyy-MM-dd``."""
    text = field_text(name)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def price_history(quotes: DataFrame) -> DataFrame:
    """One row per security and trading day, with ``adj_close`` adjusted for all later splits.

    ``quotes`` are :func:`latest_records` of the daily bars. A bar counts for its own date, whichever slice it came in;
    of several for one day the last stays. ``factor`` is the product of the split factors of all later days.
    """
    bars = quotes.select(
        field_text("Code").alias("code"), field_date("Date").alias("trade_date"), F.struct(*_POSITION).alias("at"),
        F.struct(*(J.coerce_number(F.col("m")[name]).alias(name) for name in ("C", "Vo", "AdjFactor"))).alias("bar"),
    ).filter("code != '' AND trade_date IS NOT NULL")
    days = bars.groupBy("code", "trade_date").agg(F.max_by("bar", "at").alias("bar"))
    later = Window.partitionBy("code").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    split = F.when(F.col("bar.AdjFactor") > 0, F.col("bar.AdjFactor")).otherwise(1.0)
    factored = days.withColumn("factor", F.coalesce(F.product(split).over(later), F.lit(1.0)))
    return factored.select("code", "trade_date", F.col("bar.C").alias("close"), F.col("bar.Vo").alias("volume"), "factor",
                           (F.col("bar.C") * F.col("factor")).alias("adj_close"))


def annual_statements(statements: DataFrame) -> DataFrame:
    """``code``, ``disclosed_date`` and ``eps`` of every full-year statement; of several on one day the last stays."""
    annual = statements.filter(field_text("Period") == "FY").select(
        field_text("Code").alias("code"), field_date("DisclosedDate").alias("disclosed_date"), F.struct(*_POSITION).alias("at"),
        J.coerce_number(F.col("m")["EarningsPerShare"]).alias("eps"),
    ).filter("code != '' AND disclosed_date IS NOT NULL")
    last = F.max_by(F.struct("eps"), "at").alias("last")  # a struct, so that a missing value can win
    return annual.groupBy("code", "disclosed_date").agg(last).select("code", "disclosed_date", "last.eps")


def price_earnings(prices: DataFrame, statements: DataFrame) -> DataFrame:
    """``prices`` (``code``, ``trade_date``, ``close``) valued by the last full-year earnings published before each day.

    Prices and statements of a security are put in one order, in which each price takes the last statement above it. On
    the same day the price comes first, so a statement counts from the next day on.
    """
    published = F.struct("disclosed_date", "eps")
    rows = prices.select("code", F.col("trade_date").alias("day"), F.lit(0).alias("kind"), "close", F.lit(None).cast("struct<disclosed_date: date, eps: double>").alias("s"))
    rows = rows.unionByName(statements.select("code", F.col("disclosed_date").alias("day"), F.lit(1).alias("kind"), F.lit(None).cast("double").alias("close"), published.alias("s")))
    above = Window.partitionBy("code").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valued = rows.withColumn("s", F.last("s", ignorenulls=True).over(above)).filter("kind = 0")
    ratio = F.when(F.col("s.eps") > 0, F.col("close") / F.col("s.eps"))
    return valued.select("code", F.col("day").alias("trade_date"), "close", "s.disclosed_date", "s.eps", ratio.alias("price_earnings"))


def master_snapshots(page_log: DataFrame, dataset: str = SNAPSHOT_DATASET) -> DataFrame:
    """The securities master as it was on each day: its records as a map ``m``, with ``day`` and ``day_no`` from 1.

    A snapshot requested without a date shows the day of the request, not the one it was filed under. Days are numbered
    in one small window of a row per day.
    """
    log = page_log.filter(F.col("dataset") == dataset)
    pages = P.page_results(P.attempt_facts(log, distinct=False))
    dated = pages.filter("page_no = 0").select(*FETCH, F.coalesce(F.col("params").contains("date="), F.lit(False)).alias("dated"))
    fetches = P.good_fetches(P.fetch_status_of_pages(pages)).join(dated, FETCH)
    fetches = fetches.withColumn("day", F.when(F.col("dated"), F.col("slice_date")).otherwise(market_day(F.col("first_requested"))))
    chosen = P.pick_fetch(fetches.select(*FETCH, "day", "first_requested"), ["day"])
    chosen = chosen.withColumn("day_no", F.row_number().over(Window.orderBy("day")))
    found = P.winning_pages(pages, chosen).join(chosen.select(*FETCH, "day", "day_no"), FETCH)
    return P.records_of(log, found).withColumn("m", J.object_fields(F.col("rec"))).drop("rec")


def security_history(snapshots: DataFrame) -> DataFrame:
    """One row per security and unbroken series of snapshots in which its attributes stayed the same."""
    kind = J.json_kind(F.col("m")["Lot"], numeric_text=False)
    attributes = F.struct(
        *(J.normalized_text(F.col("m")[name]).alias(name.lower()) for name in ("Name", "Sector", "Market")),
        F.when(kind == "integer", J.as_long(F.col("m")["Lot"])).alias("lot"),
        F.when(J.variant_type(F.col("m")["Active"]) == "BOOLEAN", J.as_bool(F.col("m")["Active"])).alias("active"),
    )
    seen = snapshots.select(field_text("Code").alias("code"), "day", "day_no", F.struct("page_no", "pos").alias("at"), attributes.alias("state"))
    daily = seen.filter("code != ''").groupBy("code", "day", "day_no").agg(F.max_by("state", "at").alias("state"))
    order = Window.partitionBy("code").orderBy("day_no")
    same = (F.lag("day_no").over(order) == F.col("day_no") - 1) & F.lag("state").over(order).eqNullSafe(F.col("state"))
    series = F.sum(F.when(F.coalesce("same", F.lit(False)), 0).otherwise(1)).over(order)
    periods = daily.withColumn("same", same).withColumn("series", series).groupBy("code", "series").agg(
        F.min("day").alias("valid_from"), F.max("day").alias("valid_to"), F.first("state").alias("state"))
    return periods.select("code", "valid_from", "valid_to", "state.*")


def _sql(dataset: str, choice: str, body: str) -> str:
    return f"""WITH {P.FETCH_CTES},
chosen AS (
  SELECT run_id, dataset, slice_date FROM st WHERE dataset = '{dataset}' AND state = 'complete' AND n_rows > 0
  QUALIFY row_number() OVER (PARTITION BY {choice} ORDER BY first_requested DESC, run_id DESC) = 1
),
mine AS (SELECT rec.* FROM rec JOIN chosen USING (run_id, dataset, slice_date)),
{body}"""


# DuckDB expressions for a field as a real date, for the code, and for a field as a number.
SQL_DAY = r"""CASE WHEN json_type(record, '$.{0}') = 'VARCHAR' AND regexp_full_match(record->>'$.{0}', '\d{{4}}-\d\d-\d\d')
       THEN CAST(try_strptime(record->>'$.{0}', '%Y-%m-%d') AS DATE) END"""
SQL_CODE = "CASE WHEN json_type(record, '$.Code') = 'VARCHAR' THEN record->>'$.Code' END"
SQL_NUMBER = r"""CASE WHEN json_type(record, '$.{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(record->'$.{0}' AS DOUBLE)
       WHEN json_type(record, '$.{0}') = 'VARCHAR' AND regexp_full_match(trim(record->>'$.{0}'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(trim(record->>'$.{0}') AS DOUBLE) END"""

# Reference SQL (DuckDB) of the price history, used by the tests.
PRICE_HISTORY_SQL = _sql("daily_quotes", "slice_date", f"""
bars AS (
  SELECT {SQL_CODE} AS code, {SQL_DAY.format("Date")} AS trade_date, slice_date, page_no, pos,
    {SQL_NUMBER.format("C")} AS close, {SQL_NUMBER.format("Vo")} AS volume, {SQL_NUMBER.format("AdjFactor")} AS split FROM mine
),
days AS (
  SELECT * FROM bars WHERE code <> '' AND trade_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY slice_date DESC, page_no DESC, pos DESC) = 1
),
factors AS (
  SELECT a.code, a.trade_date, coalesce(product(CASE WHEN b.split > 0 THEN b.split ELSE 1 END), 1) AS factor
  FROM days a LEFT JOIN days b ON b.code = a.code AND b.trade_date > a.trade_date AND b.split <> 1 GROUP BY ALL
)
SELECT code, trade_date, close, volume, factor, close * factor AS adj_close FROM days JOIN factors USING (code, trade_date)""")

# Reference SQL (DuckDB) of the annual statements, used by the tests.
ANNUAL_STATEMENTS_SQL = _sql("fins_summary", "slice_date", f"""
annual AS (
  SELECT {SQL_CODE} AS code, {SQL_DAY.format("DisclosedDate")} AS disclosed_date, slice_date, page_no, pos, {SQL_NUMBER.format("EarningsPerShare")} AS eps
  FROM mine WHERE json_type(record, '$.Period') = 'VARCHAR' AND record->>'$.Period' = 'FY'
)
SELECT code, disclosed_date, eps FROM annual WHERE code <> '' AND disclosed_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, disclosed_date ORDER BY slice_date DESC, page_no DESC, pos DESC) = 1""")

# Reference SQL (DuckDB) of the valuations, used by the tests.
PRICE_EARNINGS_SQL = f"""
WITH prices AS ({PRICE_HISTORY_SQL}), statements AS ({ANNUAL_STATEMENTS_SQL})
SELECT p.code, p.trade_date, p.close, s.disclosed_date, s.eps, CASE WHEN s.eps > 0 THEN p.close / s.eps END AS price_earnings
FROM prices p LEFT JOIN statements s ON s.code = p.code AND s.disclosed_date =
  (SELECT max(disclosed_date) FROM statements x WHERE x.code = p.code AND x.disclosed_date < p.trade_date)"""
