"""Research tables on top of the price history: reactions to results, index betas, short positions, a daily panel.

What was known on a day is found by putting a security's prices and everything published about it in one
order, so no price is paired with all earlier rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions import json_values as J
from tidelake.plans import market_tables as MT

#: Returns in the window of a beta.
WINDOW_RETURNS = 30
#: Sums that change with every report are exact for numbers below this.
_EXACT_BELOW = 1e20

_POSITION = ("slice_date", "page_no", "pos")


def _number(name: str) -> Column:
    return J.coerce_number(F.col("m")[name])


def index_closes(records: DataFrame) -> DataFrame:
    """``day`` and ``index_close`` of an index; of several records for a day the last counts, and only above 0."""
    days = records.select(MT.field_date("Date").alias("day"), F.struct(*_POSITION).alias("at"), F.struct(_number("C").alias("close")).alias("c"))
    last = days.filter("day IS NOT NULL").groupBy("day").agg(F.max_by("c", "at").alias("c"))
    return last.select("day", F.col("c.close").alias("index_close")).filter("index_close > 0")


def earnings_reaction(prices: DataFrame, statements: DataFrame, index: DataFrame) -> DataFrame:
    """How each security moved from the last close before a day with results to the first one after it.

    ``prices`` is the price history, ``statements`` holds :func:`latest_records` of the results and ``index`` :func:`index_closes`.
    The day itself is left out, as results may come before or after the close. What lacks a close is null.
    """
    published = statements.select(MT.field_text("Code").alias("code"), MT.field_date("DisclosedDate").alias("day"))
    published = published.filter("code != '' AND day IS NOT NULL").distinct()
    price = F.struct(F.col("trade_date").alias("day"), F.col("adj_close").alias("close")).alias("price")
    rows = prices.filter("adj_close > 0").select("code", F.col("trade_date").alias("day"), price)
    rows = rows.unionByName(published, allowMissingColumns=True).withColumn("day_no", F.unix_date("day"))
    # Both look back from the day; the second in falling order.
    before = Window.partitionBy("code").orderBy("day_no").rangeBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("code").orderBy(F.desc("day_no")).rangeBetween(Window.unboundedPreceding, -1)
    around = rows.select("code", F.col("day").alias("disclosed_date"), "price",
                         F.last("price", ignorenulls=True).over(before).alias("b"), F.last("price", ignorenulls=True).over(after).alias("a"))
    around = around.filter("price IS NULL").withColumns({"before_date": F.col("b.day"), "after_date": F.col("a.day")})
    for side in ("before", "after"):
        around = around.join(index.select(F.col("day").alias(f"{side}_date"), F.col("index_close").alias(f"index_{side}")), f"{side}_date", "left")
    moved = around.withColumns({"price_return": F.col("a.close") / F.col("b.close") - 1, "index_return": F.col("index_after") / F.col("index_before") - 1})
    return moved.select("code", "disclosed_date", "before_date", "after_date", "price_return", "index_return",
                        (F.col("price_return") - F.col("index_return")).alias("excess_return"))


def market_beta(prices: DataFrame, index: DataFrame) -> DataFrame:
    """Volatility and index beta of each security over its last 30 returns, on every day with a return.

    Only days on which both the security and the index have a close above 0 count; a return spans the days between two of them.
    One return gives no volatility, and an index that moved alike in the whole window gives no beta.
    """
    order = Window.partitionBy("code").orderBy("trade_date")
    closes = prices.filter("adj_close > 0").join(index.withColumnRenamed("day", "trade_date"), "trade_date")
    returns = closes.select("code", "trade_date", *(
        (F.col(close) / F.lag(close).over(order) - 1).alias(name) for name, close in (("r", "adj_close"), ("i", "index_close")))).filter("r IS NOT NULL")
    recent = order.rowsBetween(1 - WINDOW_RETURNS, Window.currentRow)
    moves = F.min("i").over(recent) < F.max("i").over(recent)
    beta = F.covar_samp("r", "i").over(recent) / F.when(moves, F.var_samp("i").over(recent))
    return returns.select("code", "trade_date", F.count("*").over(recent).alias("n_returns"), F.stddev_samp("r").over(recent).alias("volatility"), beta.alias("beta"))


def _change(name: str, by: Window) -> Column:
    """What a report changes in the sum of ``name``. It is split, as sums of decimals leave no rounding errors behind."""
    value, before = F.col(name), F.coalesce(F.lag(name).over(by), F.lit(0.0))
    exact = [F.when(F.abs(v) < _EXACT_BELOW, v).otherwise(0.0).cast("decimal(38,12)") for v in (value, before)]
    large = [F.when(F.abs(v) < _EXACT_BELOW, 0.0).otherwise(v) for v in (value, before)]
    return F.struct((exact[0] - exact[1]).cast("decimal(38,12)").alias("exact"), (large[0] - large[1]).alias("large"))


def short_positions(reports: DataFrame) -> DataFrame:
    """How much of each security all holders together are short after every day with a report on it.

    ``reports`` are :func:`latest_records` of the short sale reports. A report holds until the same holder's next one on
    the security; of several on one day the last stays. Holders match without case and outer spaces. Missing numbers count as 0.
    """
    holder = MT.field_text("Holder")
    said = reports.filter(holder != "").select(
        MT.field_text("Code").alias("code"), F.lower(F.trim(holder)).alias("holder"), MT.field_date("DisclosedDate").alias("report_date"), F.struct(*_POSITION).alias("at"),
        F.struct(*(F.coalesce(_number(name), F.lit(0.0)).alias(name.lower()) for name in ("Position", "Ratio"))).alias("r"))
    daily = said.filter("code != '' AND report_date IS NOT NULL").groupBy("code", "holder", "report_date").agg(F.max_by("r", "at").alias("r"))
    by = Window.partitionBy("code", "holder").orderBy("report_date")
    changes = daily.select("code", "holder", "report_date", "r.*").select(
        "code", "report_date", F.when(F.row_number().over(by) == 1, 1).otherwise(0).alias("new"),
        *(_change(name, by).alias(name) for name in ("position", "ratio")))
    parts = [F.sum(f"{name}.{part}").alias(f"{name}_{part}") for name in ("position", "ratio") for part in ("exact", "large")]
    days = changes.groupBy("code", "report_date").agg(F.sum("new").alias("new"), *parts)
    book = Window.partitionBy("code").orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select("code", "report_date", F.sum("new").over(book).alias("n_holders"), *(
        (F.sum(f"{name}_exact").over(book).cast("double") + F.sum(f"{name}_large").over(book)).alias(name) for name in ("position", "ratio")))


def _last_of_slice(records: DataFrame, key: str, *fields: str) -> DataFrame:
    """Of each slice the last record for every text ``key``, as ``day``, ``key`` and a struct ``s`` of numbers."""
    numbers = F.struct(*(_number(name).alias(name) for name in fields))
    rows = records.select(MT.field_text(key).alias("key"), F.col("slice_date").alias("day"), F.struct("page_no", "pos").alias("at"), numbers.alias("s"))
    return rows.filter("key != ''").groupBy("key", "day").agg(F.max_by("s", "at").alias("s"))


def _known_before(rows: DataFrame, key: str, **published: DataFrame) -> DataFrame:
    """``rows`` with the last struct ``s`` of each table in ``published`` from before their ``day``, under the table's name.

    The tables have the columns ``key``, ``day`` and ``s``. On the same day a row comes before what is published.
    """
    columns = rows.columns
    both = rows.withColumns({"kind": F.lit(0), "key": F.col(key)})
    for name, table in published.items():
        both = both.unionByName(table.select("key", "day", F.lit(1).alias("kind"), F.col("s").alias(name)), allowMissingColumns=True)
    above = Window.partitionBy("key").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.select(*columns, "kind", *(F.last(name, ignorenulls=True).over(above).alias(name) for name in published))
    return known.filter("kind = 0").drop("kind")


def security_panel(prices: DataFrame, securities: DataFrame, margins: DataFrame, short_ratios: DataFrame, statements: DataFrame) -> DataFrame:
    """Each security's prices with the attributes, margin balances, short selling and earnings known before the day.

    ``prices`` is the price history, ``securities`` the change history, ``statements`` the annual ones; ``margins`` and ``short_ratios`` are
    :func:`latest_records`. A record counts from the day after its slice. What isn't known is null.
    """
    known = _known_before(
        prices.select("code", F.col("trade_date").alias("day"), "close", "adj_close", "volume"), "code",
        listed=securities.select(F.col("code").alias("key"), F.col("valid_from").alias("day"), F.struct("sector", "market").alias("s")),
        margin=_last_of_slice(margins, "Code", "LongOut", "ShortOut"),
        annual=statements.select(F.col("code").alias("key"), F.col("disclosed_date").alias("day"), F.struct("eps").alias("s")))
    rows = known.select("code", F.col("day").alias("trade_date"), "adj_close", "volume", "listed.sector", "listed.market",
                        F.col("margin.LongOut").alias("long_margin"), F.col("margin.ShortOut").alias("short_margin"),
                        F.when(F.col("annual.eps") > 0, F.col("close") / F.col("annual.eps")).alias("price_earnings"))
    # A sector may hold many securities, so its ratio is looked up once a day.
    days = rows.filter("sector != ''").select("sector", F.col("trade_date").alias("day")).distinct()
    ratios = _known_before(days, "sector", short=_last_of_slice(short_ratios, "Sector33", "ShortRatio"))
    ratios = ratios.select("sector", F.col("day").alias("trade_date"), F.col("short.ShortRatio").alias("sector_short_ratio"))
    return rows.join(ratios, ["sector", "trade_date"], "left").select(
        "code", "trade_date", "adj_close", "volume", "sector", "market", "long_margin", "short_margin", "sector_short_ratio", "price_earnings")


# DuckDB CTE of the latest good records of all datasets.
_MINE = f"""WITH {MT.P.FETCH_CTES},
chosen AS (
  SELECT run_id, dataset, slice_date FROM st WHERE state = 'complete' AND n_rows > 0
  QUALIFY row_number() OVER (PARTITION BY dataset, slice_date ORDER BY first_requested DESC, run_id DESC) = 1
),
mine AS (SELECT rec.* FROM rec JOIN chosen USING (run_id, dataset, slice_date)),
prices AS ({MT.PRICE_HISTORY_SQL}),
closes AS (
  SELECT day, close FROM (
    SELECT {MT.SQL_DAY.format("Date")} AS day, {MT.SQL_NUMBER.format("C")} AS close, slice_date, page_no, pos FROM mine WHERE dataset = 'indices_topix')
  WHERE day IS NOT NULL QUALIFY row_number() OVER (PARTITION BY day ORDER BY slice_date DESC, page_no DESC, pos DESC) = 1
),
index_closes AS (SELECT * FROM closes WHERE close > 0)"""

# Reference SQL (DuckDB) of the reactions to results, used by the tests.
EARNINGS_REACTION_SQL = f"""{_MINE},
said AS (SELECT DISTINCT {MT.SQL_CODE} AS code, {MT.SQL_DAY.format("DisclosedDate")} AS disclosed_date FROM mine WHERE dataset = 'fins_summary'),
p AS (SELECT * FROM prices WHERE adj_close > 0),
around AS (
  SELECT s.*, (SELECT max(trade_date) FROM p WHERE p.code = s.code AND trade_date < disclosed_date) AS before_date,
    (SELECT min(trade_date) FROM p WHERE p.code = s.code AND trade_date > disclosed_date) AS after_date
  FROM said s WHERE code <> '' AND disclosed_date IS NOT NULL
)
SELECT r.*, a.adj_close / b.adj_close - 1 AS price_return, ia.close / ib.close - 1 AS index_return, price_return - index_return AS excess_return
FROM around r LEFT JOIN p b ON b.code = r.code AND b.trade_date = before_date LEFT JOIN p a ON a.code = r.code AND a.trade_date = after_date
LEFT JOIN index_closes ib ON ib.day = before_date LEFT JOIN index_closes ia ON ia.day = after_date"""

# Reference SQL (DuckDB) of the betas, used by the tests.
MARKET_BETA_SQL = f"""{_MINE},
returns AS (
  SELECT code, trade_date, adj_close / lag(adj_close) OVER w - 1 AS r, i.close / lag(i.close) OVER w - 1 AS i
  FROM prices JOIN index_closes i ON i.day = trade_date WHERE adj_close > 0 WINDOW w AS (PARTITION BY code ORDER BY trade_date)
)
SELECT code, trade_date, count(*) OVER w AS n_returns, stddev_samp(r) OVER w AS volatility,
  CASE WHEN min(i) OVER w < max(i) OVER w THEN covar_samp(r, i) OVER w / var_samp(i) OVER w END AS beta
FROM returns WHERE r IS NOT NULL WINDOW w AS (PARTITION BY code ORDER BY trade_date ROWS 29 PRECEDING)"""

# Reference SQL (DuckDB) of the book of short positions, used by the tests.
SHORT_POSITIONS_SQL = f"""{_MINE},
said AS (
  SELECT {MT.SQL_CODE} AS code, {MT.SQL_DAY.format("DisclosedDate")} AS report_date, record->>'$.Holder' AS name, lower(trim(name)) AS holder,
    slice_date, page_no, pos, coalesce({MT.SQL_NUMBER.format("Position")}, 0) AS position, coalesce({MT.SQL_NUMBER.format("Ratio")}, 0) AS ratio
  FROM mine WHERE dataset = 'short_sale_report' AND json_type(record, '$.Holder') = 'VARCHAR'
),
daily AS (
  SELECT * FROM said WHERE code <> '' AND name <> '' AND report_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY code, holder, report_date ORDER BY slice_date DESC, page_no DESC, pos DESC) = 1
),
held AS (SELECT *, lead(report_date) OVER (PARTITION BY code, holder ORDER BY report_date) AS until FROM daily)
SELECT d.code, d.report_date, count(*) AS n_holders, sum(h.position) AS position, sum(h.ratio) AS ratio
FROM (SELECT DISTINCT code, report_date FROM daily) d
JOIN held h ON h.code = d.code AND h.report_date <= d.report_date AND (h.until IS NULL OR h.until > d.report_date)
GROUP BY ALL"""
