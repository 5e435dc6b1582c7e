"""Statistics over fetch attempts: result classes, latency, lateness, run activity.

All of them count each attempt once. The copies an at-least-once log
delivers are dropped on ``attempt_id`` after the body has been reduced to
light columns, so the dedup shuffle never moves bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.config import FETCH_KEY, SNAPSHOT_DATASET
from tidelake.functions import dates as D

FETCH = list(FETCH_KEY)
_MICROS = 1_000_000


def result_class(status, malformed):
    return (
        F.when(status.isNull(), "no_response")
        .when(status == 200, F.when(malformed, "bad_body").otherwise("ok"))
        .when(status == 429, "rate_limited")
        .when((status >= 500) & (status <= 599), "server_error")
        .otherwise("client_error")
    )


def fetch_error_summary(facts: DataFrame) -> DataFrame:
    """Attempts per dataset by result class, and pages that needed more than one attempt."""
    cls = result_class(F.col("status"), F.col("malformed"))
    classed = facts.select("dataset", *FETCH, "page_no", cls.alias("cls"))
    counts = classed.groupBy("dataset").agg(
        F.count("*").alias("attempts"),
        *[F.count_if(F.col("cls") == c).alias(c)
          for c in ("ok", "bad_body", "rate_limited", "client_error", "server_error", "no_response")],
    )
    retried = (
        classed.groupBy(*FETCH, "page_no").agg(F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .groupBy("dataset").agg(F.count("*").alias("retried_pages"))
    )
    return counts.join(retried, "dataset", "left").withColumn(
        "retried_pages", F.coalesce("retried_pages", F.lit(0)).cast("bigint")
    )


def fetch_latency_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Response-time quantiles per endpoint, exact count and values within 1/accuracy rank error."""
    answered = facts.filter(F.col("status").isNotNull() & F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return answered.groupBy("endpoint").agg(F.count("*").alias("n"), q.alias("q")).select(
        "endpoint", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def late_arrivals(attempts: DataFrame) -> DataFrame:
    """How late log rows arrive after their request, per dataset and UTC request day."""
    delay = F.unix_micros("logged_at") - F.unix_micros("requested_at")
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / F.lit(86_400 * _MICROS)).cast("int"))
    rows = attempts.select("dataset", day.alias("request_day"), delay.alias("delay"))
    return rows.groupBy("dataset", "request_day").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("delay") > 3_600 * _MICROS).alias("late_1h"),
        F.count_if(F.col("delay") > 86_400 * _MICROS).alias("late_1d"),
        F.floor(F.max("delay") / F.lit(_MICROS)).cast("bigint").alias("max_delay_s"),
    )


def run_timeline(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each run's fetching activity: span, attempts, slices, bytes received, cancellation."""
    per_run = attempts.groupBy("run_id").agg(
        F.count("*").alias("attempts"),
        F.count_distinct("dataset", "slice_date").alias("slices"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
        F.sum("body_bytes").alias("body_bytes"),
    )
    return runs.select("run_id", "job", F.col("finished_at").isNull().alias("cancelled")).join(
        per_run, "run_id", "left"
    ).select(
        "run_id", "job",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        F.coalesce("slices", F.lit(0)).cast("bigint").alias("slices"),
        "first_request", "last_request",
        F.coalesce("body_bytes", F.lit(0)).cast("bigint").alias("body_bytes"),
        "cancelled",
    )


def empty_fetch_profile(status: DataFrame) -> DataFrame:
    """Complete fetches per dataset and ISO weekday, and how many came back empty."""
    complete = status.filter(F.col("state") == "complete").select(
        "dataset", D.weekday_of(F.col("slice_date")).cast("int").alias("weekday"), "n_rows")
    return complete.groupBy("dataset", "weekday").agg(
        F.count("*").alias("fetches"),
        F.count_if(F.col("n_rows") == 0).alias("empty"),
    ).withColumn("empty_share", F.col("empty") / F.col("fetches"))


def stale_snapshot_slices(pages: DataFrame, good: DataFrame, dataset: str = SNAPSHOT_DATASET) -> DataFrame:
    """Snapshot slices filed from an undated request, with how many days after the slice it was made."""
    undated = pages.filter((F.col("dataset") == dataset) & (F.col("page_no") == 0)).filter(
        ~F.coalesce(F.col("params").contains("date="), F.lit(False))
    ).select(*FETCH)
    fetched_on = D.market_day(F.col("first_requested"))
    lag = F.datediff(F.col("fetched_on"), F.col("slice_date"))
    return (
        good.filter(F.col("dataset") == dataset)
        .join(undated, FETCH, "left_semi")
        .select("run_id", "slice_date", fetched_on.alias("fetched_on"))
        .withColumn("lag_days", lag.cast("int"))
        .withColumn("point_in_time", F.col("lag_days") == 0)
    )


def _fetch_ctes() -> str:
    from tidelake.operators.pages import FETCH_CTES

    return FETCH_CTES


# Reference SQL (DuckDB) for the fetch statistics, used by the tests.
FETCH_ERROR_SUMMARY_SQL = f"""
WITH {_fetch_ctes()},
c AS (
  SELECT dataset, run_id, slice_date, page_no,
    CASE WHEN status IS NULL THEN 'no_response'
         WHEN status = 200 THEN CASE WHEN malformed THEN 'bad_body' ELSE 'ok' END
         WHEN status = 429 THEN 'rate_limited'
         WHEN status BETWEEN 500 AND 599 THEN 'server_error'
         ELSE 'client_error' END AS cls
  FROM facts
),
rp AS (
  SELECT dataset, count(*) AS retried_pages FROM (
    SELECT dataset, run_id, slice_date, page_no FROM c GROUP BY ALL HAVING count(*) > 1
  ) GROUP BY dataset
)
SELECT c.dataset, count(*) AS attempts,
  count(*) FILTER (WHERE cls = 'ok') AS ok,
  count(*) FILTER (WHERE cls = 'bad_body') AS bad_body,
  count(*) FILTER (WHERE cls = 'rate_limited') AS rate_limited,
  count(*) FILTER (WHERE cls = 'client_error') AS client_error,
  count(*) FILTER (WHERE cls = 'server_error') AS server_error,
  count(*) FILTER (WHERE cls = 'no_response') AS no_response,
  CAST(coalesce(max(rp.retried_pages), 0) AS BIGINT) AS retried_pages
FROM c LEFT JOIN rp USING (dataset)
GROUP BY c.dataset
"""

LATE_ARRIVALS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM page_log),
d AS (
  SELECT dataset, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS request_day,
         epoch_us(logged_at) - epoch_us(requested_at) AS delay
  FROM a
)
SELECT dataset, request_day, count(*) AS attempts,
  count(*) FILTER (WHERE delay > 3600000000) AS late_1h,
  count(*) FILTER (WHERE delay > 86400000000) AS late_1d,
  CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_s
FROM d GROUP BY ALL
"""

RUN_TIMELINE_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM page_log),
p AS (
  SELECT run_id, count(*) AS attempts, count(DISTINCT dataset || chr(0) || CAST(slice_date AS VARCHAR)) AS slices,
         min(requested_at) AS first_request, max(requested_at) AS last_request,
         sum(coalesce(strlen(body), 0)) AS body_bytes
  FROM a GROUP BY run_id
)
SELECT r.run_id, r.job, coalesce(p.attempts, 0) AS attempts, coalesce(p.slices, 0) AS slices,
       p.first_request, p.last_request, CAST(coalesce(p.body_bytes, 0) AS BIGINT) AS body_bytes,
       r.finished_at IS NULL AS cancelled
FROM load_runs r LEFT JOIN p USING (run_id)
"""

EMPTY_FETCH_PROFILE_SQL = f"""
WITH {_fetch_ctes()}
SELECT dataset, CAST(isodow(slice_date) AS INTEGER) AS weekday, count(*) AS fetches,
       count(*) FILTER (WHERE n_rows = 0) AS empty,
       CAST(count(*) FILTER (WHERE n_rows = 0) AS DOUBLE) / count(*) AS empty_share
FROM st WHERE state = 'complete' GROUP BY ALL
"""

STALE_SNAPSHOT_SLICES_SQL = f"""
WITH {_fetch_ctes()},
s AS (
  SELECT st.run_id, st.slice_date,
         CAST((st.first_requested AT TIME ZONE 'UTC') + INTERVAL 9 HOUR AS DATE) AS fetched_on
  FROM st JOIN pr ON pr.run_id = st.run_id AND pr.dataset = st.dataset AND pr.slice_date = st.slice_date
                 AND pr.page_no = 0
  WHERE st.dataset = '{SNAPSHOT_DATASET}' AND st.state = 'complete' AND st.n_rows > 0
    AND NOT contains(pr.params, 'date=')
)
SELECT run_id, slice_date, fetched_on, CAST(datediff('day', slice_date, fetched_on) AS INTEGER) AS lag_days,
       datediff('day', slice_date, fetched_on) = 0 AS point_in_time
FROM s
"""
