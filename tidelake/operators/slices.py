"""Which slices each run should load, and which of them the lake lacks.

The dataset catalog has one row per dataset. Every run day is paired with every
dataset by exploding the catalog as an array, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions import dates as D

CATALOG_FIELDS = ("dataset", "dataset_order", "endpoint", "request_mode", "grain", "pause_s", "cadence")


def dataset_names(catalog: DataFrame) -> list[str]:
    """The catalog's datasets, for loops that write a table for each."""
    return [r[0] for r in catalog.select("dataset").distinct().collect()]


def catalog_array(catalog: DataFrame) -> Column:
    """The whole catalog as an ``array<struct>`` column, read by a subquery."""
    fields = [c for c in CATALOG_FIELDS if c in catalog.columns]
    return catalog.agg(F.collect_list(F.struct(*fields))).scalar()


def run_days(runs: DataFrame) -> DataFrame:
    """``(run_id, job, day)``: the days each run covers, from its raw arguments."""
    daily = D.resolve_target_date(runs).filter(F.col("target_date").isNotNull()).select(
        "run_id", F.lit("daily").alias("job"), F.col("target_date").alias("day"))
    backfill = D.expand_months(runs).select("run_id", F.lit("backfill").alias("job"), F.col("slice_date").alias("day"))
    repair = D.expand_lookback(runs).select("run_id", F.lit("repair").alias("job"), F.col("slice_date").alias("day"))
    return daily.unionByName(backfill).unionByName(repair)


def request_params(mode: Column, job: Column, slice_date: Column) -> Column:
    """The query string a slice's first request sends."""
    ymd = F.date_format(slice_date, "yyyyMMdd")
    dated = F.concat(F.lit("date="), ymd)
    month_range = F.concat(
        F.lit("from="), F.date_format(F.trunc(slice_date, "month"), "yyyyMMdd"),
        F.lit("&to="), F.date_format(F.last_day(slice_date), "yyyyMMdd"),
    )
    return (
        F.when(mode == "dated", dated)
        .when(mode == "snapshot", F.when(job == "repair", dated).otherwise(F.lit("")))
        .when(mode == "range", month_range)
    )


def expected_slices(runs: DataFrame, catalog: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Every slice each run should load, with its request parameters.

    A month-grain dataset maps each day to its month's 1st; a slice repeated
    within a run counts once. Output: run_id, job, dataset, slice_date,
    params, dataset_order, grain, pause_s.
    """
    days = run_days(runs) if days is None else days
    entries = days.select("run_id", "job", "day", F.explode(catalog_array(catalog)).alias("c"))
    slice_date = F.when(F.col("c.grain") == "month", F.trunc("day", "month")).otherwise(F.col("day"))
    return (
        entries.select(
            "run_id", "job",
            F.col("c.dataset").alias("dataset"),
            slice_date.alias("slice_date"),
            F.col("c.request_mode").alias("request_mode"),
            F.col("c.dataset_order").alias("dataset_order"),
            F.col("c.grain").alias("grain"),
            F.col("c.pause_s").alias("pause_s"),
        )
        .dropDuplicates(["run_id", "dataset", "slice_date"])
        .withColumn("params", request_params(F.col("request_mode"), F.col("job"), F.col("slice_date")))
        .drop("request_mode")
    )


def missing_slices(expected: DataFrame, inventory: DataFrame) -> DataFrame:
    """Expected slices that the lake lacks (in either layout)."""
    return expected.join(inventory.select("dataset", "slice_date"), ["dataset", "slice_date"], "left_anti")


def mark_present(expected: DataFrame, inventory: DataFrame) -> DataFrame:
    """Adds ``was_present``: whether the lake holds the slice."""
    held = inventory.select("dataset", "slice_date").withColumn("was_present", F.lit(True))
    return expected.join(held, ["dataset", "slice_date"], "left").withColumn(
        "was_present", F.coalesce("was_present", F.lit(False))
    )


EXPECTED_SLICES_SQL = r"""
WITH r AS (
  SELECT *, CAST((triggered_at AT TIME ZONE 'UTC') + INTERVAL 9 HOUR AS DATE) AS md,
         regexp_replace(coalesce(target_date_input, ''), '^\s+|\s+$', '', 'g') AS o,
         regexp_replace(target_month, '^\s+|\s+$', '', 'g') AS m,
         regexp_replace(lookback_days, '^\s+|\s+$', '', 'g') AS lb
  FROM load_runs
), days AS (
  SELECT run_id, job, CASE WHEN o <> '' THEN CASE WHEN regexp_full_match(o, '[0-9]{8}') THEN CAST(try_strptime(o, '%Y%m%d') AS DATE) END
       WHEN isodow(md) = 6 THEN md - 1 WHEN isodow(md) = 7 THEN md - 2 ELSE md END AS day
  FROM r WHERE job = 'daily'
  UNION ALL
  SELECT run_id, job, CAST(d AS DATE) FROM r,
    generate_series(CAST(strptime(m || '01', '%Y%m%d') AS DATE), last_day(CAST(strptime(m || '01', '%Y%m%d') AS DATE)), INTERVAL 1 DAY) t(d)
  WHERE job = 'backfill' AND regexp_full_match(m, '[0-9]{4}(0[1-9]|1[0-2])')
  UNION ALL
  SELECT run_id, job, CAST(md - CAST(i AS INTEGER) AS DATE) FROM r, range(1, greatest(TRY_CAST(lb AS INTEGER), 0) + 1) g(i)
  WHERE job = 'repair' AND regexp_full_match(lb, '[+-]?[0-9]+') AND isodow(md - CAST(i AS INTEGER)) <= 5
), s AS (
  SELECT DISTINCT d.run_id, d.job, c.dataset, c.request_mode, c.dataset_order,
         CASE WHEN c.grain = 'month' THEN CAST(date_trunc('month', d.day) AS DATE) ELSE d.day END AS slice_date
  FROM days d CROSS JOIN feed_catalog c WHERE d.day IS NOT NULL
)
SELECT run_id, dataset, slice_date,
  CASE request_mode WHEN 'dated' THEN 'date=' || strftime(slice_date, '%Y%m%d')
    WHEN 'snapshot' THEN CASE WHEN job = 'repair' THEN 'date=' || strftime(slice_date, '%Y%m%d') ELSE '' END
    WHEN 'range' THEN 'from=' || strftime(date_trunc('month', slice_date), '%Y%m%d') || '&to=' || strftime(last_day(slice_date), '%Y%m%d')
  END AS params, dataset_order
FROM s
"""


def _inventory_sql() -> str:
    from tidelake.sources.lake_listing import LAKE_INVENTORY_SQL

    return LAKE_INVENTORY_SQL


# Reference SQL (DuckDB) for missing_slices, used by the tests.
MISSING_SLICES_SQL = f"""
WITH e AS (SELECT * FROM ({EXPECTED_SLICES_SQL})), inv AS (SELECT * FROM ({_inventory_sql()}))
SELECT run_id, dataset, slice_date FROM e
WHERE NOT EXISTS (SELECT 1 FROM inv WHERE inv.dataset = e.dataset AND inv.slice_date = e.slice_date)
"""
