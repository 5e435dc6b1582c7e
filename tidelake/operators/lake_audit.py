"""Audits of the lake against what it should hold.

Expected slices are generated with ``sequence`` and ``explode`` over a date
span and the inlined catalog; holdings come from the lake inventory; good
copies from the fetch log. Everything is an anti-join or an aggregation on
``(dataset, slice_date)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.config import CALENDAR_DATASET, CALENDAR_STEP_PAUSE_S, FETCH_KEY
from tidelake.functions import dates as D
from tidelake.functions import json_values as J
from tidelake.operators import pages as P
from tidelake.operators import slices as S
from tidelake.sources import lake_listing as L

FETCH = list(FETCH_KEY)
SLICE = ["dataset", "slice_date"]


def expected_span(spark: SparkSession, catalog: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every day-grain dataset on every weekday of the span, and every month-grain
    dataset on the 1st of every month of the span."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    entries = days.select("day", F.explode(S.catalog_array(catalog)).alias("c"))
    month_grain = F.col("c.grain") == "month"
    keep = F.when(month_grain, F.dayofmonth("day") == 1).otherwise(D.is_weekday(F.col("day")))
    return entries.filter(keep).select(F.col("c.dataset").alias("dataset"), F.col("day").alias("slice_date"))


def lake_gap_audit(expected: DataFrame, inventory: DataFrame, good: DataFrame) -> DataFrame:
    """Expected slices the lake lacks, with the latest good copy the log holds, if any."""
    gaps = expected.join(inventory.select(*SLICE), SLICE, "left_anti")
    latest = P.pick_fetch(good.select(*FETCH, "n_rows", "first_requested"), SLICE, latest=True)
    return gaps.join(latest, SLICE, "left").select(
        *SLICE, F.col("n_rows").alias("recoverable_rows"), F.col("run_id").alias("source_run_id")
    )


def dataset_freshness(catalog: DataFrame, inventory: DataFrame, as_of: dt.date) -> DataFrame:
    """Per dataset: slices held, the newest one, and weekdays it lags behind ``as_of``."""
    held = inventory.groupBy("dataset").agg(F.count("*").alias("n_slices"), F.max("slice_date").alias("latest_slice"))
    end = F.lit(as_of)
    latest = F.col("latest_slice")
    behind = F.size(F.filter(F.sequence(F.date_add(latest, 1), end), lambda d: F.weekday(d) < 5))
    lag = F.when(latest.isNull(), F.lit(None)).when(latest >= end, F.lit(0)).otherwise(behind)
    return catalog.select("dataset").join(held, "dataset", "left").select(
        "dataset", F.coalesce("n_slices", F.lit(0)).cast("bigint").alias("n_slices"),
        "latest_slice", lag.cast("int").alias("lag_weekdays"),
    )


def trading_calendar(records: DataFrame) -> DataFrame:
    """One row per day of the chosen calendar fetches: month, day, kind, source run."""
    m = J.object_fields(F.col("rec"))
    date_text = J.string_or_null(F.element_at(m, F.lit("Date")))
    day = F.when(date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(date_text, "yyyy-MM-dd"))
    kind = J.normalized_text(F.element_at(m, F.lit("DayKind")))
    rows = records.select(
        F.col("slice_date").alias("month_start"), day.alias("day"), "run_id", "page_no", "pos", kind.alias("day_kind")
    ).filter(F.col("day").isNotNull())
    last = F.max_by(F.struct("day_kind", "run_id"), F.struct("page_no", "pos"))
    return rows.groupBy("month_start", "day").agg(last.alias("w")).select(
        "month_start", "day", F.col("w.day_kind").alias("day_kind"), F.col("w.run_id").alias("run_id")
    )


def trading_day_gaps(calendar: DataFrame, catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """Daily day-grain datasets missing on real trading days (kind '1')."""
    days = calendar.filter(F.col("day_kind") == "1").select(F.col("day").alias("slice_date")).distinct()
    daily = catalog.filter((F.col("cadence") == "daily") & (F.col("grain") == "day"))
    expected = days.select("slice_date", F.explode(S.catalog_array(daily)).alias("c")).select(
        F.col("c.dataset").alias("dataset"), "slice_date")
    return expected.join(inventory.select(*SLICE), SLICE, "left_anti")


def backfill_plan(runs: DataFrame, catalog: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per requested month: absent slices, the requests and pause time loading them needs."""
    months = D.expand_months(runs).select("month_start", "slice_date").distinct()
    days = months.select(F.col("slice_date").alias("day"), "month_start")
    entries = days.select("month_start", "day", F.explode(S.catalog_array(catalog)).alias("c"))
    expected = entries.select(
        "month_start", F.col("c.dataset").alias("dataset"),
        F.when(F.col("c.grain") == "month", F.trunc("day", "month")).otherwise(F.col("day")).alias("slice_date"),
        F.col("c.grain").alias("grain"), F.col("c.pause_s").alias("pause_s"),
    ).dropDuplicates(["month_start", "dataset", "slice_date"])
    absent = expected.join(inventory.select(*SLICE), SLICE, "left_anti")
    per_month = absent.groupBy("month_start").agg(
        F.count("*").alias("n_absent"),
        F.sum(F.when(F.col("grain") == "day", F.col("pause_s")).otherwise(F.lit(0.0))).alias("day_pause"),
    )
    return months.select("month_start").distinct().join(per_month, "month_start", "left").select(
        "month_start",
        F.coalesce("n_absent", F.lit(0)).cast("bigint").alias("n_absent"),
        F.coalesce("n_absent", F.lit(0)).cast("bigint").alias("min_requests"),
        (F.lit(CALENDAR_STEP_PAUSE_S) + F.coalesce("day_pause", F.lit(0.0))).alias("pause_s"),
    )


def calendar_records(page_log: DataFrame, dataset: str = CALENDAR_DATASET) -> DataFrame:
    """Records of each month's latest good calendar fetch."""
    cal = page_log.filter(F.col("dataset") == dataset)
    pages = P.page_results(P.attempt_facts(cal, distinct=False))
    good = P.good_fetches(P.fetch_status_of_pages(pages))
    chosen = P.pick_fetch(good.select(*FETCH, "first_requested"), SLICE, latest=True)
    return P.records_of(cal, P.winning_pages(pages, chosen))


def lake_vs_log_rows(rows: DataFrame, status: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored rows of each slice, by layout and writing run, against the rows that the run's fetch brought.

    ``rows`` needs ``path``, the object that holds the row, and ``run_id``, the run that wrote it, where that is known.
    Rows are counted by object before paths are read. A fetch the log doesn't know leaves nulls.
    """
    objects = rows.groupBy("path", "run_id").agg(F.count("*").alias("n"))
    slices = L.classify_paths(objects.select("path", F.lit(1).alias("length")).distinct(), catalog).filter(F.col("reason").isNull())
    stored = objects.join(slices.select("path", "dataset", "slice_date", "layout"), "path")
    stored = stored.groupBy("dataset", "slice_date", "layout", "run_id").agg(F.sum("n").alias("stored_rows"))
    fetched = status.select(*FETCH_KEY, F.col("state").alias("fetch_state"), F.col("n_rows").alias("fetched_rows"))
    return stored.join(fetched, list(FETCH_KEY), "left").select(
        "dataset", "slice_date", "layout", "run_id", "stored_rows", "fetch_state", "fetched_rows",
        (F.col("stored_rows") - F.col("fetched_rows")).alias("difference"))


def _sql_parts() -> tuple[str, str, str]:
    from tidelake.operators.pages import FETCH_CTES
    from tidelake.operators.slices import EXPECTED_SLICES_SQL
    from tidelake.sources.lake_listing import LAKE_INVENTORY_SQL

    return FETCH_CTES, EXPECTED_SLICES_SQL, LAKE_INVENTORY_SQL


_CTES, _EXPECTED, _INVENTORY = _sql_parts()

# Reference SQL (DuckDB) for the lake audits, used by the tests. The span is
# 2015-01-01 to 2024-12-31, the same as the registered audit jobs.
LAKE_GAP_AUDIT_SQL = f"""
WITH {_CTES},
inv AS (SELECT * FROM ({_INVENTORY})),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2015-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
exp AS (
  SELECT c.dataset, days.day AS slice_date FROM feed_catalog c, days WHERE c.grain = 'day' AND isodow(days.day) <= 5
  UNION ALL
  SELECT '{CALENDAR_DATASET}', day FROM days WHERE dayofmonth(day) = 1
),
g AS (
  SELECT * FROM (
    SELECT st.*, row_number() OVER (PARTITION BY dataset, slice_date ORDER BY first_requested DESC, run_id DESC) AS rn
    FROM st WHERE state = 'complete' AND n_rows > 0
  ) WHERE rn = 1
)
SELECT e.dataset, e.slice_date, g.n_rows AS recoverable_rows, g.run_id AS source_run_id
FROM exp e LEFT JOIN g USING (dataset, slice_date)
WHERE NOT EXISTS (SELECT 1 FROM inv WHERE inv.dataset = e.dataset AND inv.slice_date = e.slice_date)
"""

DATASET_FRESHNESS_SQL = f"""
WITH inv AS (SELECT * FROM ({_INVENTORY})),
h AS (SELECT dataset, count(*) AS n_slices, max(slice_date) AS latest_slice FROM inv GROUP BY dataset),
wd AS (
  SELECT CAST(d AS DATE) AS d
  FROM generate_series(coalesce((SELECT min(latest_slice) FROM h), DATE '2024-12-31'), DATE '2024-12-31', INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5
),
lag AS (SELECT h.dataset, count(wd.d) AS lag FROM h LEFT JOIN wd ON wd.d > h.latest_slice GROUP BY h.dataset)
SELECT c.dataset, coalesce(h.n_slices, 0) AS n_slices, h.latest_slice,
       CASE WHEN h.latest_slice IS NULL THEN NULL ELSE CAST(lag.lag AS INTEGER) END AS lag_weekdays
FROM feed_catalog c LEFT JOIN h USING (dataset) LEFT JOIN lag USING (dataset)
"""

BACKFILL_PLAN_SQL = f"""
WITH inv AS (SELECT * FROM ({_INVENTORY})),
e AS (
  SELECT DISTINCT CAST(date_trunc('month', x.slice_date) AS DATE) AS month_start, x.dataset, x.slice_date
  FROM ({_EXPECTED}) x JOIN load_runs r USING (run_id) WHERE r.job = 'backfill'
),
a AS (
  SELECT e.*, c.grain, c.pause_s FROM e JOIN feed_catalog c USING (dataset)
  WHERE NOT EXISTS (SELECT 1 FROM inv WHERE inv.dataset = e.dataset AND inv.slice_date = e.slice_date)
)
SELECT m.month_start, count(a.dataset) AS n_absent, count(a.dataset) AS min_requests,
       1.0 + coalesce(sum(CASE WHEN a.grain = 'day' THEN a.pause_s ELSE 0 END), 0) AS pause_s
FROM (SELECT DISTINCT month_start FROM e) m LEFT JOIN a USING (month_start)
GROUP BY m.month_start
"""

TRADING_CALENDAR_SQL = f"""
WITH {_CTES},
g AS (
  SELECT * FROM (
    SELECT st.*, row_number() OVER (PARTITION BY dataset, slice_date ORDER BY first_requested DESC, run_id DESC) AS rn
    FROM st WHERE state = 'complete' AND n_rows > 0 AND dataset = '{CALENDAR_DATASET}'
  ) WHERE rn = 1
),
r AS (
  SELECT rec.slice_date AS month_start, rec.run_id, rec.page_no, rec.pos,
         json_extract(rec.record, '$.Date') AS dv, json_extract(rec.record, '$.DayKind') AS kv
  FROM rec JOIN g USING (run_id, dataset, slice_date)
),
s AS (
  SELECT *,
    CASE WHEN json_type(dv) = 'VARCHAR' AND regexp_full_match(json_extract_string(dv, '$'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(json_extract_string(dv, '$'), '%Y-%m-%d') AS DATE) END AS day,
    CASE WHEN kv IS NULL OR json_type(kv) = 'NULL' THEN ''
         WHEN json_type(kv) = 'VARCHAR' THEN CASE WHEN json_extract_string(kv, '$') = 'None' THEN '' ELSE json_extract_string(kv, '$') END
         ELSE CAST(kv AS VARCHAR) END AS day_kind
  FROM r
)
SELECT month_start, day, day_kind, run_id FROM (
  SELECT *, row_number() OVER (PARTITION BY month_start, day ORDER BY page_no DESC, pos DESC) AS rn
  FROM s WHERE day IS NOT NULL
) WHERE rn = 1
"""

TRADING_DAY_GAPS_SQL = f"""
WITH cal AS (SELECT * FROM ({TRADING_CALENDAR_SQL})),
inv AS (SELECT * FROM ({_INVENTORY})),
days AS (SELECT DISTINCT day FROM cal WHERE day_kind = '1')
SELECT c.dataset, d.day AS slice_date
FROM days d, feed_catalog c
WHERE c.cadence = 'daily' AND c.grain = 'day'
  AND NOT EXISTS (SELECT 1 FROM inv WHERE inv.dataset = c.dataset AND inv.slice_date = d.day)
"""

# DuckDB CTE of the objects in the table of stored rows, with the slice and layout that their paths name.
STORED_OBJECTS_CTE = r"""
object_names AS (
  SELECT DISTINCT path, regexp_extract(path, '/raw/([^/]+)/[0-9]{4}/[0-9]{2}/[^/]+_([0-9]{8})[.]parquet$', ['d', 'day']) AS l,
         regexp_extract(path, '/raw/dataset=([^/]+)/slice_date=([0-9-]{10})/[^/]+[.]parquet$', ['d', 'day']) AS p
  FROM lake_rows
),
objects AS (
  SELECT path, 'legacy' AS layout, l.d AS dataset, CAST(strptime(l.day, '%Y%m%d') AS DATE) AS slice_date FROM object_names WHERE l.d <> ''
  UNION ALL SELECT path, 'partitioned', p.d, CAST(p.day AS DATE) FROM object_names WHERE p.d <> ''
)
"""

LAKE_VS_LOG_ROWS_SQL = f"""
WITH {P.FETCH_CTES}, {STORED_OBJECTS_CTE},
g AS (SELECT dataset, slice_date, layout, run_id, count(*) AS stored_rows FROM lake_rows JOIN objects USING (path) GROUP BY ALL)
SELECT g.*, st.state AS fetch_state, st.n_rows AS fetched_rows, g.stored_rows - st.n_rows AS difference
FROM g LEFT JOIN st USING (run_id, dataset, slice_date)
"""
