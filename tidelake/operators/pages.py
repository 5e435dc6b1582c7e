"""Operators over the fetch log: open bodies, judge fetches, flatten records.

A *fetch* is the log rows of one ``(run_id, dataset, slice_date)``. Copies of
an attempt (the log is delivered at least once) count once. A page's *result*
is its attempt with the highest ``attempt`` number, so a rate-limited try that
was retried successfully does no harm.

Bodies are parsed once, in the scan stage, into a few light columns; every
shuffle after that moves only those columns. Only :func:`explode_records`
carries record payloads across a shuffle, and only for winning pages of
complete fetches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.config import FETCH_KEY
from tidelake.functions import json_values as J

FETCH = list(FETCH_KEY)


def _allow_repeated_keys(page_log: DataFrame) -> None:
    """JSON lets an object repeat a key, of which the last counts; Spark refuses that unless the session is told to."""
    page_log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _with_body_facts(page_log: DataFrame) -> DataFrame:
    """Adds ``malformed``, ``n_records`` and ``next_cursor`` of each body, and drops the body.

    Each step has a column of its own, because an expression used in several places is otherwise computed in each.
    """
    _allow_repeated_keys(page_log)
    body = F.col("body")
    # The parser ignores text after a value. So the body is parsed as one member of an object that ends with the body's
    # own hash: only a body that is a single value leaves that member in place.
    end = F.xxhash64(body).cast("string")
    whole = F.when(body.rlike(r"^\s*\{"), F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":"'), end, F.lit('"}'))))
    page = F.when(F.try_variant_get("_whole", "$.end", "string") == end, F.try_variant_get("_whole", "$.body", "variant"))
    opened = page_log.withColumn("_whole", whole).withColumn("_page", page).withColumns({
        "_has_data": F.try_variant_get("_page", "$.data", "variant").isNotNull(),
        "_size": F.array_size(F.try_variant_get("_page", "$.data", "array<variant>")),
        "_cursor": J.string_or_null(F.try_variant_get("_page", "$.pagination_key", "variant")),
    }).withColumn("malformed", F.col("_page").isNull() | (F.col("_has_data") & F.col("_size").isNull()))
    return opened.withColumns({
        "n_records": F.when(~F.col("malformed"), F.coalesce("_size", F.lit(0))).cast("int"),
        "next_cursor": F.when(~F.col("malformed") & (F.col("_cursor") != ""), F.col("_cursor")),
    }).drop("body", "_whole", "_page", "_has_data", "_size", "_cursor")


def unpack_pages(page_log: DataFrame) -> DataFrame:
    """One row per distinct attempt: record count, next cursor and whether the body is malformed.

    A body is malformed when it is missing, not valid JSON, not an object, or
    has a ``data`` key that is not an array. An object without ``data`` is an
    empty page. The cursor is the body's ``pagination_key`` when it is a
    non-empty string.
    """
    opened = _with_body_facts(page_log.select("attempt_id", "body"))
    return opened.select("attempt_id", "n_records", "next_cursor", "malformed").dropDuplicates(["attempt_id"])


def attempt_facts(page_log: DataFrame, distinct: bool = True) -> DataFrame:
    """Attempts with the body reduced to light columns (no body).

    With ``distinct`` each attempt id appears once. Without it copies stay,
    which is harmless wherever only a page's highest attempt or a minimum
    matters, and saves a shuffle of the whole log.
    """
    out = _with_body_facts(page_log.select(
        "attempt_id", *FETCH, "endpoint", "params", "page_no", "attempt", "requested_at", "elapsed_ms", "status", "body"))
    if distinct:
        out = out.dropDuplicates(["attempt_id"])
    return out.withColumn("good", F.coalesce(F.col("status") == 200, F.lit(False)) & ~F.col("malformed"))


def page_results(facts: DataFrame) -> DataFrame:
    """Each page's result: its attempt with the highest attempt number.

    Also keeps the page's earliest request time. The shuffle is keyed by
    page, not by fetch, and is preceded by a map-side combine of copies and
    retries: a fetch with very many pages is spread over many tasks, and the
    per-fetch steps that follow pre-aggregate before their own, small,
    shuffle, so no single task receives a hot fetch's attempts.
    """
    result = F.max_by(
        F.struct("attempt_id", "attempt", "status", "good", "n_records", "next_cursor", "params"),
        F.col("attempt"),
    )
    return (
        facts.groupBy(*FETCH, "page_no")
        .agg(result.alias("r"), F.min("requested_at").alias("page_first_requested"))
        .select(*FETCH, "page_no", "r.*", "page_first_requested")
    )


def fetch_status_of_pages(pages: DataFrame) -> DataFrame:
    """All-or-nothing state of every fetch, from its page results.

    ``failed`` if any page's result is bad; ``complete`` if the pages are
    exactly 0..max, every page below max has a cursor and page max has none;
    otherwise ``truncated``. Adds ``first_requested``, the fetch's earliest
    request, which decides between fetches of the same slice.
    """
    per_fetch = pages.groupBy(*FETCH).agg(
        F.count("*").cast("int").alias("n_pages"),
        F.min("page_no").alias("min_page"),
        F.max("page_no").alias("max_page"),
        F.bool_or(~F.col("good")).alias("any_bad"),
        F.max_by(F.col("next_cursor").isNull(), F.col("page_no")).alias("last_has_no_cursor"),
        F.count_if(F.col("next_cursor").isNull()).alias("n_without_cursor"),
        F.sum("n_records").alias("sum_records"),
        F.min("page_first_requested").alias("first_requested"),
    )
    complete = (
        (F.col("min_page") == 0)
        & (F.col("n_pages") == F.col("max_page") + 1)
        & F.col("last_has_no_cursor")
        & (F.col("n_without_cursor") == 1)
    )
    state = F.when(F.col("any_bad"), "failed").when(complete, "complete").otherwise("truncated")
    return per_fetch.select(
        *FETCH,
        state.alias("state"),
        "n_pages",
        F.when(state == "complete", F.col("sum_records")).cast("bigint").alias("n_rows"),
        "first_requested",
    )


def fetch_status(facts: DataFrame) -> DataFrame:
    return fetch_status_of_pages(page_results(facts))


def slice_status(page_log: DataFrame) -> DataFrame:
    """One row per fetch: ``state`` (complete, failed, truncated), ``n_pages`` and ``n_rows``."""
    return fetch_status(attempt_facts(page_log, distinct=False))


def good_fetches(status: DataFrame) -> DataFrame:
    """Fetches fit to write: complete with at least one record."""
    return status.filter((F.col("state") == "complete") & (F.col("n_rows") > 0))


def drop_empty_slices(page_log: DataFrame) -> DataFrame:
    """Fetches that may be written, so an empty or failed fetch neither creates nor erases a slice."""
    return good_fetches(slice_status(page_log)).select(*FETCH, "n_rows")


def pick_fetch(fetches: DataFrame, keys: list[str], latest: bool = True) -> DataFrame:
    """One fetch per ``keys`` group: the one whose earliest request is latest
    (ties to the larger run_id), or, with ``latest=False``, earliest (ties to the smaller)."""
    order = F.struct("first_requested", "run_id")
    best = F.max_by if latest else F.min_by
    others = [c for c in fetches.columns if c not in keys]
    picked = best(F.struct(*others), order)
    return fetches.groupBy(*keys).agg(picked.alias("w")).select(*keys, "w.*")


def winning_pages(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Page results of the given fetches that hold records: attempt id and position."""
    return (
        pages.filter(F.col("good") & (F.col("n_records") > 0))
        .join(fetches.select(*FETCH), FETCH, "left_semi")
        .select("attempt_id", *FETCH, "page_no")
    )


def records_of(page_log: DataFrame, winning_pages: DataFrame) -> DataFrame:
    """One row per record of the given pages, as VARIANT ``rec`` with ``pos``.

    Pages are matched on attempt id before their bodies are parsed, so other
    pages are never parsed. Columns of ``winning_pages`` other than the attempt
    id are carried onto each record. Copies of an attempt are dropped on the
    join's own partitioning.

    The join is always a merge join: Spark takes any text for 20 bytes, so it
    would judge the bodies small and broadcast them through the driver.
    """
    _allow_repeated_keys(page_log)
    bodies = page_log.filter(F.col("status") == 200).select("attempt_id", "body").hint("merge")
    carried = [c for c in winning_pages.columns if c != "attempt_id"]
    data = F.try_variant_get(F.try_parse_json("body"), "$.data", "array<variant>")
    # An outer explode, as a plain one gets a filter on its input, which would parse each body again.
    return (
        bodies.join(winning_pages, "attempt_id")
        .dropDuplicates(["attempt_id"])
        .select(*carried, F.posexplode_outer(data).alias("pos", "rec"))
        .filter(F.col("pos").isNotNull())
        .withColumn("pos", F.col("pos").cast("int"))
    )


def union_pages(page_log: DataFrame, fetches: DataFrame) -> DataFrame:
    """All records of the given fetches' pages, repeats kept, ordered by ``(page_no, pos)``.

    The order is carried by the columns rather than by row order, so it
    survives any later shuffle; sort by them only where a reader needs it.
    """
    pages = page_results(attempt_facts(page_log, distinct=False))
    return records_of(page_log, winning_pages(pages, fetches))


def complete_records(page_log: DataFrame) -> DataFrame:
    """Records of every complete fetch as VARIANT, with fetch key, page and position."""
    pages = page_results(attempt_facts(page_log, distinct=False))
    complete = fetch_status_of_pages(pages).filter(F.col("state") == "complete")
    return records_of(page_log, winning_pages(pages, complete))


def explode_records(page_log: DataFrame) -> DataFrame:
    """Flatten every complete fetch into one row per record, keeping repeats.

    ``record`` is the element's JSON text with keys sorted; compare as JSON.
    """
    return complete_records(page_log).select(*FETCH, "page_no", "pos", F.to_json("rec").alias("record"))


def scan_first_page(page_log: DataFrame) -> DataFrame:
    """The outcome of each fetch's first page alone, and whether more pages follow."""
    pages = page_results(attempt_facts(page_log, distinct=False)).filter(F.col("page_no") == 0)
    has_more = F.col("good") & F.col("next_cursor").isNotNull()
    return pages.select(
        *FETCH,
        "status",
        F.when(F.col("good"), F.col("n_records")).alias("n_records"),
        has_more.alias("has_more"),
        F.when(has_more, "truncated").when(F.col("good"), "complete").otherwise("failed").alias("state"),
    )


def _param_cursor(params: Column) -> Column:
    """The percent-decoded ``pagination_key`` a request carried, or null."""
    raw = F.regexp_extract(params, r"(?:^|&)pagination_key=([^&]*)", 1)
    present = F.coalesce(params.rlike(r"(?:^|&)pagination_key="), F.lit(False))
    return F.when(present, F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))))


def cursor_chain_walk(page_log: DataFrame) -> DataFrame:
    """Follow each fetch's cursor chain from page 0 and tell where it ends.

    Ends are ``last`` (a good page without cursor), ``failed`` (a bad page),
    ``loop`` (a cursor seen before), ``broken`` (the next page was not
    requested with the cursor) and ``missing_start`` (no page 0). Whether the
    chain goes on after a page depends on the page and its neighbours only, so
    the end is the first page where it doesn't, and pages stay rows.
    """
    pages = page_results(attempt_facts(page_log, distinct=False)).withColumn("param_cursor", _param_cursor(F.col("params")))
    order = Window.partitionBy(*FETCH).orderBy("page_no")
    following = F.lead(F.struct("page_no", "param_cursor")).over(order)
    seen = pages.filter("next_cursor IS NOT NULL").groupBy(*FETCH, "next_cursor").agg(F.min("page_no").alias("first_seen"))
    linked = pages.withColumn("following", following).join(seen, [*FETCH, "next_cursor"], "left")
    goes_on = (F.col("following.page_no") == F.col("page_no") + 1) & (F.col("following.param_cursor") == F.col("next_cursor"))
    end = (
        F.when(~F.col("good"), "failed").when(F.col("next_cursor").isNull(), "last")
        .when(F.col("first_seen") < F.col("page_no"), "loop").when(~F.coalesce(goes_on, F.lit(False)), "broken")
    )
    walked = linked.withColumn("end", end).groupBy(*FETCH).agg(
        F.min(F.when(F.col("end").isNotNull(), F.struct("page_no", "end"))).alias("w"),
        F.min("page_no").alias("start"), F.count("*").alias("n_pages"))
    started = F.col("start") == 0
    chain_pages = F.when(started, F.col("w.page_no") + 1).otherwise(0)
    return walked.select(
        *FETCH, chain_pages.cast("int").alias("chain_pages"), F.when(started, F.col("w.end")).otherwise("missing_start").alias("end"),
        (F.col("n_pages") - chain_pages).cast("int").alias("unreached_pages"))


# Reference SQL (DuckDB) stating what unpack_pages returns, used by the tests.
UNPACK_PAGES_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) attempt_id, body FROM page_log),
j AS (
  SELECT attempt_id, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj
  FROM a
), k AS (
  SELECT *, json_type(CASE WHEN is_obj THEN body END, '$.data') AS data_type FROM j
), m AS (
  SELECT *, (NOT is_obj) OR (data_type IS NOT NULL AND data_type <> 'ARRAY') AS malformed FROM k
)
SELECT attempt_id,
       CASE WHEN malformed THEN NULL WHEN data_type IS NULL THEN 0
            ELSE CAST(json_array_length(CASE WHEN NOT malformed THEN body END, '$.data') AS INTEGER) END AS n_records,
       CASE WHEN NOT malformed THEN
         CASE WHEN json_type(CASE WHEN NOT malformed THEN body END, '$.pagination_key') = 'VARCHAR'
               AND json_extract_string(CASE WHEN NOT malformed THEN body END, '$.pagination_key') <> ''
              THEN json_extract_string(CASE WHEN NOT malformed THEN body END, '$.pagination_key') END
       END AS next_cursor,
       malformed
FROM m
"""

# Reference SQL (DuckDB) stating what slice_status returns, used by the tests.
SLICE_STATUS_SQL = """
WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM page_log),
f AS (
  SELECT a.*, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj FROM a
), g AS (
  SELECT *, json_type(CASE WHEN is_obj THEN body END, '$.data') AS data_type FROM f
), h AS (
  SELECT *, (NOT is_obj) OR (data_type IS NOT NULL AND data_type <> 'ARRAY') AS malformed FROM g
), facts AS (
  SELECT run_id, dataset, slice_date, page_no, attempt,
         coalesce(status = 200, false) AND NOT malformed AS good,
         CASE WHEN malformed THEN NULL WHEN data_type IS NULL THEN 0
              ELSE json_array_length(CASE WHEN NOT malformed THEN body END, '$.data') END AS n_records,
         CASE WHEN json_type(CASE WHEN NOT malformed THEN body END, '$.pagination_key') = 'VARCHAR'
                   AND json_extract_string(CASE WHEN NOT malformed THEN body END, '$.pagination_key') <> ''
              THEN json_extract_string(CASE WHEN NOT malformed THEN body END, '$.pagination_key') END AS next_cursor
  FROM h
), pr AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, dataset, slice_date, page_no ORDER BY attempt DESC) AS rn
    FROM facts) WHERE rn = 1
), agg AS (
  SELECT run_id, dataset, slice_date,
         count(*) AS n_pages, min(page_no) AS min_page, max(page_no) AS max_page,
         bool_or(NOT good) AS any_bad,
         count(*) FILTER (WHERE next_cursor IS NULL) AS n_null,
         max(CASE WHEN next_cursor IS NULL THEN page_no END) AS null_page,
         sum(n_records) AS sum_records
  FROM pr GROUP BY ALL
)
SELECT run_id, dataset, slice_date,
       CASE WHEN any_bad THEN 'failed'
            WHEN min_page = 0 AND n_pages = max_page + 1 AND n_null = 1 AND null_page = max_page THEN 'complete'
            ELSE 'truncated' END AS state,
       CAST(n_pages AS INTEGER) AS n_pages,
       CASE WHEN NOT any_bad AND min_page = 0 AND n_pages = max_page + 1 AND n_null = 1 AND null_page = max_page
            THEN CAST(sum_records AS BIGINT) END AS n_rows
FROM agg
"""


# DuckDB CTEs shared by the reference SQL of several queries: distinct
# attempts with body facts (facts), page results (pr), fetch states (st) and
# records of complete fetches (rec).
FETCH_CTES = """
a AS (SELECT DISTINCT ON (attempt_id) * FROM page_log),
f0 AS (SELECT a.*, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj FROM a),
f1 AS (SELECT *, json_type(CASE WHEN is_obj THEN body END, '$.data') AS data_type FROM f0),
f2 AS (SELECT *, (NOT is_obj) OR (data_type IS NOT NULL AND data_type <> 'ARRAY') AS malformed FROM f1),
facts AS (
  SELECT *, coalesce(status = 200, false) AND NOT malformed AS good,
         CASE WHEN malformed THEN NULL WHEN data_type IS NULL THEN 0
              ELSE json_array_length(CASE WHEN NOT malformed THEN body END, '$.data') END AS n_records,
         CASE WHEN json_type(CASE WHEN NOT malformed THEN body END, '$.pagination_key') = 'VARCHAR'
                   AND json_extract_string(CASE WHEN NOT malformed THEN body END, '$.pagination_key') <> ''
              THEN json_extract_string(CASE WHEN NOT malformed THEN body END, '$.pagination_key') END AS next_cursor
  FROM f2
),
pr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, dataset, slice_date, page_no ORDER BY attempt DESC) AS rn
    FROM facts) WHERE rn = 1
),
agg AS (
  SELECT run_id, dataset, slice_date,
         count(*) AS n_pages, min(page_no) AS min_page, max(page_no) AS max_page,
         bool_or(NOT good) AS any_bad,
         count(*) FILTER (WHERE next_cursor IS NULL) AS n_null,
         max(CASE WHEN next_cursor IS NULL THEN page_no END) AS null_page,
         sum(n_records) AS sum_records
  FROM pr GROUP BY ALL
),
firsts AS (SELECT run_id, dataset, slice_date, min(requested_at) AS first_requested FROM a GROUP BY ALL),
st AS (
  SELECT agg.run_id, agg.dataset, agg.slice_date,
         CASE WHEN any_bad THEN 'failed'
              WHEN min_page = 0 AND n_pages = max_page + 1 AND n_null = 1 AND null_page = max_page THEN 'complete'
              ELSE 'truncated' END AS state,
         CAST(n_pages AS INTEGER) AS n_pages,
         CASE WHEN NOT any_bad AND min_page = 0 AND n_pages = max_page + 1 AND n_null = 1 AND null_page = max_page
              THEN CAST(sum_records AS BIGINT) END AS n_rows,
         firsts.first_requested
  FROM agg JOIN firsts USING (run_id, dataset, slice_date)
),
rec AS (
  SELECT run_id, dataset, slice_date, page_no, CAST(i AS INTEGER) AS pos, CAST(r AS JSON) AS record
  FROM (
    SELECT pr.run_id, pr.dataset, pr.slice_date, pr.page_no,
           unnest(range(CAST(json_array_length(pr.body, '$.data') AS BIGINT))) AS i,
           unnest(json_extract(pr.body, '$.data[*]')) AS r
    FROM pr JOIN st USING (run_id, dataset, slice_date)
    WHERE st.state = 'complete' AND pr.n_records > 0
  )
)
"""

EXPLODE_RECORDS_SQL = f"WITH {FETCH_CTES} SELECT run_id, dataset, slice_date, page_no, pos, CAST(record AS VARCHAR) AS record FROM rec"

DROP_EMPTY_SLICES_SQL = f"""WITH {FETCH_CTES}
SELECT run_id, dataset, slice_date, n_rows FROM st WHERE state = 'complete' AND n_rows > 0"""

SCAN_FIRST_PAGE_SQL = f"""WITH {FETCH_CTES}
SELECT run_id, dataset, slice_date, status, CASE WHEN good THEN n_records END AS n_records,
       good AND next_cursor IS NOT NULL AS has_more,
       CASE WHEN good AND next_cursor IS NOT NULL THEN 'truncated' WHEN good THEN 'complete' ELSE 'failed' END AS state
FROM pr WHERE page_no = 0"""
