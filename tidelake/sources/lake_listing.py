"""Which slices the lake holds, from a listing of its objects.

The lake may hold a slice in either of two layouts:

* one file per slice: ``.../raw/<dataset>/<YYYY>/<MM>/<dataset>_<YYYYMMDD>.parquet``
* partitioned: ``.../raw/dataset=<dataset>/slice_date=<YYYY-MM-DD>/<part>.parquet``

A listing row is ``(path, length, modification_time)``; it can come from a
stored object listing or from :func:`list_lake`, which lists a live lake with
Spark's ``binaryFile`` source without reading file contents. Markers, side
files, leftovers of aborted writes and zero-byte files never count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _real_iso_date(text: Column) -> Column:
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def _real_compact_date(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def _seg(segs: Column, i: int) -> Column:
    return F.try_element_at(segs, F.lit(i))


def classify_paths(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every listed path with its layout, slice, whether it counts, and why not.

    ``reason`` is null for a counted path, else the first that applies of:
    marker, side_file, temporary, not_parquet, outside_raw, unknown_dataset,
    bad_date, empty, bad_layout. Paths are split into segments once; the
    checks are plain comparisons on the last few segments.
    """
    segs = F.split(F.col("path"), "/")
    base = listing.select("path", "length", segs.alias("_s"))
    s = F.col("_s")
    name = _seg(s, -1)

    legacy_name = r"^(.+)_([0-9]{8})\.parquet$"
    l_ds, l_yyyy, l_mm = _seg(s, -4), _seg(s, -3), _seg(s, -2)
    l_date = _real_compact_date(F.regexp_extract(name, legacy_name, 2))
    legacy_ok = (
        (_seg(s, -5) == "raw") & name.rlike(legacy_name)
        & (F.regexp_extract(name, legacy_name, 1) == l_ds) & l_date.isNotNull()
        & (l_yyyy == F.date_format(l_date, "yyyy")) & (l_mm == F.date_format(l_date, "MM"))
    )

    p_ds_seg, p_date_seg = _seg(s, -3), _seg(s, -2)
    p_ds = F.substring(p_ds_seg, 9, 1_000_000)
    p_date = _real_iso_date(F.substring(p_date_seg, 12, 1_000_000))
    part_ok = (
        (_seg(s, -4) == "raw") & p_ds_seg.startswith("dataset=") & (F.length(p_ds) > 0)
        & p_date_seg.startswith("slice_date=") & p_date.isNotNull()
        & name.endswith(".parquet") & ~name.startswith(".") & ~name.startswith("_")
    )

    # Loose reading of dataset and date, for telling why a path does not count.
    after_raw = F.try_element_at(s, F.array_position(s, "raw").cast("int") + 1)
    partitioned_like = F.coalesce(after_raw.startswith("dataset="), F.lit(False))
    loose_ds = F.when(partitioned_like, F.substring(after_raw, 9, 1_000_000)).otherwise(after_raw)
    date_seg = F.try_element_at(F.filter(s, lambda x: x.startswith("slice_date=")), F.lit(1))
    loose_date = F.when(partitioned_like, _real_iso_date(F.substring(date_seg, 12, 1_000_000))).otherwise(
        _real_compact_date(F.regexp_extract(name, r"_([^_]*)\.parquet$", 1))
    )

    names = catalog.select(F.col("dataset").alias("_known_dataset")).distinct()
    parsed = base.select(
        "path", "length",
        name.alias("_name"),
        F.array_contains(s, "_temporary").alias("_temporary"),
        F.col("path").contains("/raw/").alias("_in_raw"),
        F.when(legacy_ok, "legacy").when(part_ok, "partitioned").alias("layout"),
        F.when(legacy_ok, l_ds).when(part_ok, p_ds).otherwise(loose_ds).alias("dataset"),
        F.when(legacy_ok, l_date).when(part_ok, p_date).otherwise(loose_date).alias("slice_date"),
    )
    joined = parsed.join(names, parsed["dataset"] == names["_known_dataset"], "left")
    known = F.col("_known_dataset").isNotNull()
    n = F.col("_name")
    reason = (
        F.when(n.startswith("_"), "marker")
        .when(n.startswith("."), "side_file")
        .when(F.col("_temporary"), "temporary")
        .when(~n.endswith(".parquet"), "not_parquet")
        .when(~F.col("_in_raw"), "outside_raw")
        .when(~known, "unknown_dataset")
        .when(F.col("slice_date").isNull(), "bad_date")
        .when(F.col("length") <= 0, "empty")
        .when(F.col("layout").isNull(), "bad_layout")
    )
    return joined.select("path", "length", "layout", "dataset", "slice_date", reason.alias("reason"))


def lake_inventory(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per slice the lake holds: dataset, slice_date, n_files, n_bytes."""
    counted = classify_paths(listing, catalog).filter(F.col("reason").isNull())
    return counted.groupBy("dataset", "slice_date").agg(
        F.count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    )


def lake_stray_files(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Objects that hold no usable slice, with the reason, so they can be cleaned up."""
    return classify_paths(listing, catalog).filter(F.col("reason").isNotNull()).select("path", "length", "reason")


def layout_migration_plan(listing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each counted one-file-per-slice object to its partitioned location."""
    classified = classify_paths(listing, catalog).filter(F.col("reason").isNull())
    legacy = classified.filter(F.col("layout") == "legacy")
    partitioned = classified.filter(F.col("layout") == "partitioned").select("dataset", "slice_date").distinct()
    prefix = F.regexp_extract(F.col("path"), r"^(.*)/raw/[^/]+/[0-9]{4}/[0-9]{2}/[^/]+$", 1)
    target = F.concat(prefix, F.lit("/raw/dataset="), F.col("dataset"), F.lit("/slice_date="),
                      F.date_format("slice_date", "yyyy-MM-dd"))
    both = partitioned.withColumn("in_both", F.lit(True))
    return (
        legacy.join(both, ["dataset", "slice_date"], "left")
        .select(
            F.col("path").alias("legacy_path"), "dataset", "slice_date", "length",
            target.alias("target_dir"), F.coalesce("in_both", F.lit(False)).alias("in_both"),
        )
    )


def list_lake(spark: SparkSession, root: str) -> DataFrame:
    """List a live lake's objects under ``<root>/raw`` as ``(path, length, modification_time)``.

    Uses the ``binaryFile`` source without its ``content`` column, so no file
    is read. A lake that does not exist yet lists as empty; any other error
    is raised.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(f"{root.rstrip('/')}/raw")
            .select("path", "length", F.col("modificationTime").alias("modification_time"))
        )
        files.limit(1).count()
        return files
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], "path string, length bigint, modification_time timestamp")


def lake_inventory_of(spark: SparkSession, root: str, catalog: DataFrame) -> DataFrame:
    """The inventory of a live lake under ``root``."""
    return lake_inventory(list_lake(spark, root), catalog)


LAKE_INVENTORY_SQL = r"""
WITH p AS (
  SELECT path, length,
    regexp_extract(path, '/raw/([^/]+)/([0-9]{4})/([0-9]{2})/([^/]+)_([0-9]{8})[.]parquet$', 1) AS l_ds,
    regexp_extract(path, '/raw/([^/]+)/([0-9]{4})/([0-9]{2})/([^/]+)_([0-9]{8})[.]parquet$', 2) AS l_y,
    regexp_extract(path, '/raw/([^/]+)/([0-9]{4})/([0-9]{2})/([^/]+)_([0-9]{8})[.]parquet$', 3) AS l_m,
    regexp_extract(path, '/raw/([^/]+)/([0-9]{4})/([0-9]{2})/([^/]+)_([0-9]{8})[.]parquet$', 4) AS l_ds2,
    CAST(try_strptime(nullif(regexp_extract(path, '/raw/([^/]+)/([0-9]{4})/([0-9]{2})/([^/]+)_([0-9]{8})[.]parquet$', 5), ''), '%Y%m%d') AS DATE) AS l_d,
    regexp_extract(path, '/raw/dataset=([^/]+)/slice_date=([^/]+)/([^/]+)$', 1) AS p_ds,
    CASE WHEN regexp_full_match(regexp_extract(path, '/raw/dataset=([^/]+)/slice_date=([^/]+)/([^/]+)$', 2), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(regexp_extract(path, '/raw/dataset=([^/]+)/slice_date=([^/]+)/([^/]+)$', 2), '%Y-%m-%d') AS DATE) END AS p_d,
    regexp_extract(path, '/raw/dataset=([^/]+)/slice_date=([^/]+)/([^/]+)$', 3) AS p_f
  FROM lake_files
  WHERE length > 0 AND NOT list_contains(string_split(path, '/'), '_temporary')
), s AS (
  SELECT l_ds AS dataset, l_d AS slice_date, length FROM p
  WHERE l_ds <> '' AND l_ds = l_ds2 AND l_d IS NOT NULL AND l_y = strftime(l_d, '%Y') AND l_m = strftime(l_d, '%m')
  UNION ALL
  SELECT p_ds, p_d, length FROM p
  WHERE p_ds <> '' AND p_d IS NOT NULL AND p_f LIKE '%.parquet' AND p_f NOT LIKE '.%' AND p_f NOT LIKE '\_%' ESCAPE '\'
)
SELECT dataset, slice_date, count(*) AS n_files, sum(length) AS n_bytes
FROM s WHERE dataset IN (SELECT dataset FROM feed_catalog)
GROUP BY ALL
"""
