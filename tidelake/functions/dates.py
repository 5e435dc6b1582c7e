"""Date operators: market days, job arguments, day expansions and slice labels.

They work on columns, so a whole table of runs is resolved in one job. Job
arguments arrive as raw text; unusable text gives null or no rows instead of
an error, and the jobs drop such runs before fetching anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.config import MARKET_UTC_OFFSET_HOURS

_MICROS_PER_DAY = 86_400_000_000


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def market_day(ts: Column, offset_hours: int = MARKET_UTC_OFFSET_HOURS) -> Column:
    """The calendar date of an instant at a fixed UTC offset, independent of the session zone."""
    micros = F.unix_micros(ts) + F.lit(offset_hours * 3_600_000_000)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def weekday_of(d: Column) -> Column:
    """ISO weekday: 1 = Monday ... 7 = Sunday."""
    return F.weekday(d) + 1


def is_weekday(d: Column) -> Column:
    return F.weekday(d) < 5


def weekdays_only(df: DataFrame, date_col: str = "slice_date") -> DataFrame:
    """Drop Saturdays and Sundays; holidays are not consulted."""
    return df.filter(is_weekday(F.col(date_col)))


def roll_back_weekend(d: Column) -> Column:
    """Saturday becomes Friday, Sunday becomes Friday, other days stay."""
    return F.date_sub(d, F.greatest(F.weekday(d) - 4, F.lit(0)))


def parse_compact_date(text: Column) -> Column:
    """Exactly eight ASCII digits forming a real ``yyyyMMdd`` date, else null."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def target_date(override: Column, started_at: Column) -> Column:
    """A daily run's target: a non-blank override wins, even on a weekend;
    otherwise the market day of the start, with weekends rolled back to Friday."""
    o = strip_space(override)
    return F.when(F.coalesce(o, F.lit("")) != "", parse_compact_date(o)).otherwise(
        roll_back_weekend(market_day(started_at))
    )


def month_start(month_text: Column) -> Column:
    """First day of a ``yyyyMM`` month (white space trimmed), or null when invalid."""
    m = strip_space(month_text)
    return F.when(m.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$"), F.try_to_date(F.concat(m, F.lit("01")), "yyyyMMdd"))


def lookback_days(text: Column) -> Column:
    """A signed decimal integer (white space trimmed), or null."""
    t = strip_space(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def lookback_range(as_of: Column, n: Column) -> Column:
    """The ``n`` calendar days before ``as_of``, excluding it; empty when n <= 0."""
    return F.when(
        n > 0, F.sequence(F.date_sub(as_of, n), F.date_sub(as_of, 1))
    ).otherwise(F.array().cast("array<date>"))


def market_date(runs: DataFrame) -> DataFrame:
    """Each run's market day: the calendar date of its start at UTC+9."""
    return runs.select("run_id", market_day(F.col("triggered_at")).alias("market_day"))


def resolve_target_date(runs: DataFrame) -> DataFrame:
    """Each daily run's target date from its override text or its start."""
    return runs.filter(F.col("job") == "daily").select(
        "run_id", target_date(F.col("target_date_input"), F.col("triggered_at")).alias("target_date")
    )


def expand_months(runs: DataFrame) -> DataFrame:
    """Each backfill run's valid month as first day, last day and every calendar day."""
    start = month_start(F.col("target_month"))
    return (
        runs.filter(F.col("job") == "backfill")
        .select("run_id", start.alias("month_start"))
        .filter(F.col("month_start").isNotNull())
        .withColumn("month_end", F.last_day("month_start"))
        .select("run_id", "month_start", "month_end",
                F.explode(F.sequence("month_start", "month_end")).alias("slice_date"))
    )


def expand_lookback(runs: DataFrame) -> DataFrame:
    """The weekdays each repair run checks: the N days before its market day, weekends dropped."""
    n = lookback_days(F.col("lookback_days"))
    days = lookback_range(market_day(F.col("triggered_at")), n)
    return weekdays_only(
        runs.filter(F.col("job") == "repair").select("run_id", F.explode(days).alias("slice_date"))
    )


def assign_slice_keys(slices: DataFrame, prefix: str = "raw") -> DataFrame:
    """Lake labels of each slice: year, month, compact date, and its location
    in the one-file-per-slice layout and in the partitioned layout."""
    d = F.col("slice_date")
    yyyy, mm, ymd = F.date_format(d, "yyyy"), F.date_format(d, "MM"), F.date_format(d, "yyyyMMdd")
    return slices.select(
        "dataset", "slice_date",
        yyyy.alias("yyyy"), mm.alias("mm"), ymd.alias("ymd"),
        F.concat_ws("", F.lit(prefix + "/"), F.col("dataset"), F.lit("/"), yyyy, F.lit("/"), mm,
                    F.lit("/"), F.col("dataset"), F.lit("_"), ymd, F.lit(".parquet")).alias("legacy_key"),
        F.concat_ws("", F.lit(prefix + "/dataset="), F.col("dataset"), F.lit("/slice_date="),
                    F.date_format(d, "yyyy-MM-dd")).alias("partition_dir"),
    )


# Reference SQL (DuckDB) for the date operators, used by the tests.
MARKET_DATE_SQL = """
SELECT run_id, CAST((triggered_at AT TIME ZONE 'UTC') + INTERVAL 9 HOUR AS DATE) AS market_day FROM load_runs
"""

RESOLVE_TARGET_DATE_SQL = """
WITH r AS (
  SELECT run_id, regexp_replace(coalesce(target_date_input, ''), '^\\s+|\\s+$', '', 'g') AS o,
         CAST((triggered_at AT TIME ZONE 'UTC') + INTERVAL 9 HOUR AS DATE) AS md
  FROM load_runs WHERE job = 'daily'
)
SELECT run_id,
  CASE WHEN o <> '' THEN CASE WHEN regexp_full_match(o, '[0-9]{8}') THEN CAST(try_strptime(o, '%Y%m%d') AS DATE) END
       WHEN isodow(md) = 6 THEN md - 1 WHEN isodow(md) = 7 THEN md - 2 ELSE md END AS target_date
FROM r
"""

EXPAND_MONTHS_SQL = """
WITH r AS (
  SELECT run_id, regexp_replace(target_month, '^\\s+|\\s+$', '', 'g') AS m FROM load_runs WHERE job = 'backfill'
), v AS (
  SELECT run_id, CAST(strptime(m || '01', '%Y%m%d') AS DATE) AS month_start FROM r
  WHERE regexp_full_match(m, '[0-9]{4}(0[1-9]|1[0-2])')
)
SELECT run_id, month_start, last_day(month_start) AS month_end, CAST(d AS DATE) AS slice_date
FROM v, generate_series(month_start, last_day(month_start), INTERVAL 1 DAY) t(d)
"""

EXPAND_LOOKBACK_SQL = """
WITH r AS (
  SELECT run_id, regexp_replace(lookback_days, '^\\s+|\\s+$', '', 'g') AS t,
         CAST((triggered_at AT TIME ZONE 'UTC') + INTERVAL 9 HOUR AS DATE) AS md
  FROM load_runs WHERE job = 'repair'
), n AS (SELECT run_id, md, TRY_CAST(t AS INTEGER) AS n FROM r WHERE regexp_full_match(t, '[+-]?[0-9]+'))
SELECT run_id, CAST(md - CAST(i AS INTEGER) AS DATE) AS slice_date
FROM n, range(1, greatest(n, 0) + 1) g(i)
WHERE isodow(md - CAST(i AS INTEGER)) <= 5
"""

ASSIGN_SLICE_KEYS_SQL = """
SELECT DISTINCT dataset, slice_date, strftime(slice_date, '%Y') AS yyyy, strftime(slice_date, '%m') AS mm,
  strftime(slice_date, '%Y%m%d') AS ymd,
  'raw/' || dataset || '/' || strftime(slice_date, '%Y') || '/' || strftime(slice_date, '%m') || '/' || dataset
    || '_' || strftime(slice_date, '%Y%m%d') || '.parquet' AS legacy_key,
  'raw/dataset=' || dataset || '/slice_date=' || strftime(slice_date, '%Y-%m-%d') AS partition_dir
FROM page_log
"""
