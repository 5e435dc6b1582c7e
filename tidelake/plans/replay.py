"""Replays of the load jobs from the recorded fetch log.

A daily load, a month backfill and a gap repair each decide which slices a
run should load, look each one up in the lake listing and in the run's own
recorded fetch, write the good ones into the lake and report every expected
slice. All runs of a table are replayed in one Spark job per step, each run
against the same listing; the only driver loop is over datasets when writing,
because every dataset is its own typed table.

Outcomes: ``saved`` (daily, backfill) or ``recovered`` (repair) for a complete
non-empty fetch, ``no_data`` for a complete empty one, ``failed`` for anything
else including no fetch at all, and ``skipped`` when a backfill or repair
finds the slice already present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake import workspace
from tidelake.config import FETCH_KEY
from tidelake.operators import pages as P
from tidelake.operators import records as R
from tidelake.operators import slices as S
from tidelake.sinks import lake_writer as W
from tidelake.sources import lake_listing as L

FETCH = list(FETCH_KEY)
JOBS = ("daily", "backfill", "repair")
REPORT_COLUMNS = ("run_id", "job", "dataset", "slice_date", "outcome", "n_rows", "was_present", "dataset_order")


class FetchLog:
    """A fetch log with its page results and fetch states, derived once.

    The two light tables are written to the run folder, so the report and
    each dataset's write read them instead of parsing the log again.
    """

    def __init__(self, page_log: DataFrame, work: str):
        self.page_log = page_log
        self.work = work
        self.pages = workspace.materialize(P.page_results(P.attempt_facts(page_log, distinct=False)), work, "pages")
        self.status = workspace.materialize(P.fetch_status_of_pages(self.pages), work, "status")

    def records_of(self, fetches: DataFrame) -> DataFrame:
        """Records of the given fetches (which must be complete)."""
        return P.records_of(self.page_log, P.winning_pages(self.pages, fetches))


def slice_outcomes(expected: DataFrame, status: DataFrame) -> DataFrame:
    """Each expected slice's outcome from its run's own fetch of it."""
    joined = expected.join(status.select(*FETCH, "state", "n_rows"), FETCH, "left")
    complete = F.coalesce(F.col("state") == "complete", F.lit(False))
    loaded = F.when(F.col("job") == "repair", "recovered").otherwise("saved")
    fetched = F.when(complete & (F.col("n_rows") > 0), loaded).when(complete, "no_data").otherwise("failed")
    skipped = (F.col("job") != "daily") & F.col("was_present")
    outcome = F.when(skipped, "skipped").otherwise(fetched)
    n_rows = F.when(~skipped & complete, F.col("n_rows"))
    return joined.select(
        "run_id", "job", "dataset", "slice_date", outcome.alias("outcome"),
        n_rows.cast("bigint").alias("n_rows"), "was_present", "dataset_order",
    )


def write_fetches(spark: SparkSession, log: FetchLog, fetches: DataFrame, lake_root: str,
                  catalog_names: list[str]) -> None:
    """Write the records of ``fetches`` (one per slice) into the lake, typed per dataset.

    Types come from the schema inferred over all complete fetches of the
    log, so every writer of a dataset stores the same column types. The
    inference is an aggregate over the parsed records (combined map-side,
    one small row per dataset and field), so the whole log is read but
    never copied. Only the chosen fetches' records are written, once,
    partitioned by dataset; each dataset's typed write then reads only its
    own partition.
    """
    complete = log.status.filter(F.col("state") == "complete").select(*FETCH)
    rows = R.schema_rows(R.infer_record_schema(log.records_of(complete)))
    records = log.records_of(fetches.select(*FETCH).distinct())
    path = f"{log.work}/records"
    records.write.partitionBy("dataset").parquet(path)
    stored = spark.read.schema(records.schema).parquet(path)
    jobs = []
    for dataset in catalog_names:
        fields = [(f, t) for ds, f, t in rows if ds == dataset]
        if fields:
            W.check_columns(dataset, [f for f, _ in fields])
            mine = stored.filter(F.col("dataset") == dataset)
            jobs.append((W.typed_table(mine, fields), dataset))
    W.write_concurrently(jobs, lake_root)


def replay_runs(spark: SparkSession, runs: DataFrame, page_log: DataFrame, catalog: DataFrame,
                listing: DataFrame, jobs=JOBS, job_name: str = "replay") -> tuple[DataFrame, str]:
    """Replay the given jobs' runs; returns the report (written as a table) and the lake root."""
    work = workspace.new_run_folder(spark, job_name)
    lake_root = f"{work}/lake"
    inventory = L.lake_inventory(listing, catalog)
    expected = S.mark_present(S.expected_slices(runs.filter(F.col("job").isin(*jobs)), catalog), inventory)
    log = FetchLog(page_log, work)
    report = workspace.materialize(slice_outcomes(expected, log.status), work, "report")

    loaded = report.filter(F.col("outcome").isin("saved", "recovered")).select(*FETCH)
    winners = P.pick_fetch(
        log.status.join(loaded, FETCH, "left_semi").select(*FETCH, "first_requested"),
        ["dataset", "slice_date"],
    )
    names = S.dataset_names(catalog)
    write_fetches(spark, log, winners, lake_root, names)
    return report, lake_root


def outcome_counts(runs: DataFrame, report: DataFrame) -> DataFrame:
    """Per run: whether its arguments gave days, and its report's outcome counts."""
    with_days = S.run_days(runs).select("run_id").distinct().withColumn("args_ok", F.lit(True))
    counts = report.groupBy("run_id").agg(
        F.count_if(F.col("outcome").isin("saved", "recovered")).alias("n_saved"),
        F.count_if(F.col("outcome") == "skipped").alias("n_skipped"),
        F.count_if(F.col("outcome") == "no_data").alias("n_no_data"),
        F.count_if(F.col("outcome") == "failed").alias("n_failed"),
    )
    out = runs.select("run_id", "job").join(with_days, "run_id", "left").join(counts, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    n = {c: F.coalesce(F.col(c), zero) for c in ("n_saved", "n_skipped", "n_no_data", "n_failed")}
    return out.select(
        "run_id", "job", F.coalesce("args_ok", F.lit(False)).alias("args_ok"),
        (n["n_saved"] + n["n_skipped"] + n["n_no_data"] + n["n_failed"]).alias("n_expected"),
        *[c.alias(k) for k, c in n.items()],
    )


def _replay_sql(job: str, columns: str) -> str:
    from tidelake.operators.pages import FETCH_CTES
    from tidelake.operators.slices import EXPECTED_SLICES_SQL
    from tidelake.sources.lake_listing import LAKE_INVENTORY_SQL

    loaded = "recovered" if job == "repair" else "saved"
    skip = "false" if job == "daily" else "e.was_present"
    return f"""
WITH {FETCH_CTES},
inv AS (SELECT * FROM ({LAKE_INVENTORY_SQL})),
e0 AS (SELECT x.* FROM ({EXPECTED_SLICES_SQL}) x JOIN load_runs r USING (run_id) WHERE r.job = '{job}'),
e AS (SELECT e0.*, inv.dataset IS NOT NULL AS was_present FROM e0
      LEFT JOIN inv ON inv.dataset = e0.dataset AND inv.slice_date = e0.slice_date),
o AS (
  SELECT e.run_id, e.dataset, e.slice_date, e.was_present,
    CASE WHEN {skip} THEN 'skipped'
         WHEN st.state = 'complete' AND st.n_rows > 0 THEN '{loaded}'
         WHEN st.state = 'complete' THEN 'no_data' ELSE 'failed' END AS outcome,
    CASE WHEN NOT ({skip}) AND st.state = 'complete' THEN st.n_rows END AS n_rows
  FROM e LEFT JOIN st ON st.run_id = e.run_id AND st.dataset = e.dataset AND st.slice_date = e.slice_date
)
SELECT {columns} FROM o
"""


# Reference SQL (DuckDB) of the three replays, used by the tests.
DAILY_LOAD_SQL = _replay_sql("daily", "run_id, dataset, slice_date, outcome, n_rows, was_present")
BACKFILL_MONTHS_SQL = _replay_sql("backfill", "run_id, dataset, slice_date, outcome, n_rows")
REPAIR_GAPS_SQL = _replay_sql("repair", "run_id, dataset, slice_date, outcome, n_rows")

RUN_REPORT_SQL = " UNION ALL ".join(
    f"SELECT o.run_id, '{job}' AS job, o.dataset, o.slice_date, o.outcome, o.n_rows, c.dataset_order FROM ({sql}) o JOIN feed_catalog c USING (dataset)"
    for job, sql in (("daily", DAILY_LOAD_SQL), ("backfill", BACKFILL_MONTHS_SQL), ("repair", REPAIR_GAPS_SQL)))


def _outcome_counts_sql() -> str:
    from tidelake.functions.dates import EXPAND_LOOKBACK_SQL, EXPAND_MONTHS_SQL, RESOLVE_TARGET_DATE_SQL

    return f"""
WITH o AS (
  SELECT run_id, outcome FROM ({DAILY_LOAD_SQL})
  UNION ALL SELECT run_id, outcome FROM ({BACKFILL_MONTHS_SQL})
  UNION ALL SELECT run_id, outcome FROM ({REPAIR_GAPS_SQL})
),
ok AS (
  SELECT run_id FROM ({RESOLVE_TARGET_DATE_SQL}) WHERE target_date IS NOT NULL
  UNION SELECT run_id FROM ({EXPAND_MONTHS_SQL})
  UNION SELECT run_id FROM ({EXPAND_LOOKBACK_SQL})
),
c AS (
  SELECT run_id,
    count(*) FILTER (WHERE outcome IN ('saved', 'recovered')) AS n_saved,
    count(*) FILTER (WHERE outcome = 'skipped') AS n_skipped,
    count(*) FILTER (WHERE outcome = 'no_data') AS n_no_data,
    count(*) FILTER (WHERE outcome = 'failed') AS n_failed
  FROM o GROUP BY run_id
)
SELECT r.run_id, r.job, r.run_id IN (SELECT run_id FROM ok) AS args_ok,
  coalesce(c.n_saved + c.n_skipped + c.n_no_data + c.n_failed, 0) AS n_expected,
  coalesce(c.n_saved, 0) AS n_saved, coalesce(c.n_skipped, 0) AS n_skipped,
  coalesce(c.n_no_data, 0) AS n_no_data, coalesce(c.n_failed, 0) AS n_failed
FROM load_runs r LEFT JOIN c USING (run_id)
"""


RUN_OUTCOME_COUNTS_SQL = _outcome_counts_sql()
