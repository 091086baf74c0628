"""Jobs over the catalog of landed files: newest files, listings, paths, failures and freshness.

``landed_files`` is the catalog of everything the fetcher landed; a listing
of the landing folders (see :func:`recinto.sources.landing.list_files`) has
the same shape once empty files are left out, so the jobs that read a
listing accept either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.functions import dates
from recinto.operators.aggregate import group_max, join_group_stat, latest_per_group
from recinto.sources.tables import KINDS, read_records, read_table


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def listing_from_catalog(landed: DataFrame) -> DataFrame:
    """The catalog seen as a folder listing: (path, modified_at, n_bytes), empty files not listed."""
    return landed.where(F.col("n_bytes") > 0).select("path", "modified_at", "n_bytes")


def newest_modified_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest modification time and file count per feed, over all landed files."""
    return group_max(_landed(spark, tables_dir), "feed_id", "modified_at", "max_modified_at", "n_files")


GROUP_MAX_SQL = """SELECT feed_id, max(modified_at) AS max_modified_at, count(*) AS n_files
FROM landed_files GROUP BY feed_id"""


def files_with_feed_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file with its feed's newest modification time and whether it is that newest."""
    landed = _landed(spark, tables_dir).select("file_id", "feed_id", "modified_at")
    stats = group_max(landed, "feed_id", "modified_at", "feed_max_modified_at")
    joined = join_group_stat(landed, stats, "feed_id")
    return joined.select(
        "file_id", "feed_id", "modified_at", "feed_max_modified_at",
        (F.col("modified_at") == F.col("feed_max_modified_at")).alias("is_newest"),
    )


JOIN_GROUP_STAT_SQL = """SELECT f.file_id, f.feed_id, f.modified_at, m.mx AS feed_max_modified_at,
  f.modified_at = m.mx AS is_newest
FROM landed_files f JOIN (SELECT feed_id, max(modified_at) AS mx FROM landed_files GROUP BY feed_id) m
ON f.feed_id = m.feed_id"""


def newest_files_per_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the landed files with the greatest modification time, ties kept."""
    landed = _landed(spark, tables_dir).select("file_id", "feed_id", "path", "modified_at")
    return latest_per_group(landed, "feed_id", "modified_at")


LATEST_PER_GROUP_SQL = """SELECT file_id, feed_id, path, modified_at FROM landed_files f
WHERE modified_at = (SELECT max(modified_at) FROM landed_files g WHERE g.feed_id = f.feed_id)"""


def latest_in_listing(listing: DataFrame, root: str = dates.DEFAULT_LANDING_ROOT) -> DataFrame:
    """Newest file or files per source folder of a listing, by modification time, ties kept."""
    with_source = listing.select(dates.path_source("path", root).alias("source"), "path", "modified_at")
    return latest_per_group(with_source, "source", "modified_at").select("source", "path", "modified_at")


def latest_snapshots(spark: SparkSession, tables_dir: str, root: str = dates.DEFAULT_LANDING_ROOT) -> DataFrame:
    """The newest landed file or files of each source, by file modification time."""
    return latest_in_listing(listing_from_catalog(_landed(spark, tables_dir)), root)


_SOURCE_SQL = "split_part(substr(path, length('/data/landing/') + 1), '/', 1)"

LATEST_SNAPSHOTS_SQL = f"""WITH l AS (SELECT {_SOURCE_SQL} AS source, path, modified_at FROM landed_files
  WHERE n_bytes > 0 AND starts_with(path, '/data/landing/'))
SELECT source, path, modified_at FROM l
WHERE modified_at = (SELECT max(modified_at) FROM l l2 WHERE l2.source = l.source)"""


def catalog_listing(listing: DataFrame, root: str = dates.DEFAULT_LANDING_ROOT) -> DataFrame:
    """Source, file name, path and modification time of each listed file."""
    return listing.select(
        dates.path_source("path", root).alias("source"),
        dates.path_file_name("path").alias("file_name"),
        "path",
        "modified_at",
    )


def file_catalog(spark: SparkSession, tables_dir: str, root: str = dates.DEFAULT_LANDING_ROOT) -> DataFrame:
    """All listed (non-empty) landed files with source, file name, path and modification time."""
    return catalog_listing(listing_from_catalog(_landed(spark, tables_dir)), root)


FILE_CATALOG_SQL = f"""SELECT {_SOURCE_SQL} AS source, regexp_extract(path, '[^/]*$') AS file_name, path, modified_at
FROM landed_files WHERE n_bytes > 0"""


def path_parts(spark: SparkSession, tables_dir: str, root: str = dates.DEFAULT_LANDING_ROOT) -> DataFrame:
    """Source folder and file name of each catalogued path."""
    return _landed(spark, tables_dir).select(
        "path", dates.path_source("path", root).alias("source"), dates.path_file_name("path").alias("file_name")
    )


PATH_PARTS_SQL = f"""SELECT path, {_SOURCE_SQL} AS source, regexp_extract(path, '[^/]*$') AS file_name FROM landed_files"""


def fetch_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spanish month-and-year folder name of each fetch day."""
    return _landed(spark, tables_dir).select("file_id", "fetch_day", dates.spanish_period("fetch_day").alias("period"))


_MONTHS_SQL = "[" + ", ".join(f"'{m}'" for m in dates.SPANISH_MONTHS) + "]"

SPANISH_PERIOD_SQL = f"""SELECT file_id, fetch_day, {_MONTHS_SQL}[month(fetch_day)] || '-' || strftime(fetch_day, '%Y') AS period
FROM landed_files"""


def fetch_day_stamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-padded day stamp of each fetch day."""
    return _landed(spark, tables_dir).select("file_id", "fetch_day", dates.day_stamp("fetch_day").alias("stamp"))


DAY_STAMP_SQL = "SELECT file_id, fetch_day, strftime(fetch_day, '%d-%m-%Y') AS stamp FROM landed_files"


def snapshot_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected landing path of each file in both folder layouts, and whether its path matches."""
    feeds = read_table(spark, tables_dir, "feeds").select("feed_id", F.col("name").alias("source"))
    files = _landed(spark, tables_dir).select("file_id", "feed_id", "fetch_day", "path")
    # The manifest grows with the number of publishers; AQE broadcasts it
    # when its runtime size is under the threshold.
    j = files.join(feeds, "feed_id", "inner")
    script = dates.snapshot_path_script("source", "fetch_day")
    dag = dates.snapshot_path_dag("source", "fetch_day")
    return j.select(
        "file_id",
        script.alias("path_script"),
        dag.alias("path_dag"),
        (F.col("path").endswith(script) | F.col("path").endswith(dag)).alias("matches"),
    )


SNAPSHOT_PATH_SQL = f"""WITH p AS (
  SELECT f.file_id, f.path,
    d.name || '/' || {_MONTHS_SQL}[month(f.fetch_day)] || '-' || strftime(f.fetch_day, '%Y') || '/' || d.name || '-'
      || strftime(f.fetch_day, '%d-%m-%Y') || '.csv' AS path_script,
    d.name || '/' || CAST(year(f.fetch_day) AS VARCHAR) || '-' || CAST(month(f.fetch_day) AS VARCHAR) || '/' || d.name || '-'
      || CAST(day(f.fetch_day) AS VARCHAR) || '-' || CAST(month(f.fetch_day) AS VARCHAR) || '-'
      || CAST(year(f.fetch_day) AS VARCHAR) || '.csv' AS path_dag
  FROM landed_files f JOIN feeds d ON f.feed_id = d.feed_id)
SELECT file_id, path_script, path_dag, ends_with(path, path_script) OR ends_with(path, path_dag) AS matches FROM p"""


def epoch_times(epochs: DataFrame) -> DataFrame:
    """Rows of (file_id, epoch_seconds) with the seconds turned back into timestamps."""
    return epochs.select("file_id", "epoch_seconds", dates.epoch_to_timestamp("epoch_seconds").alias("ts"))


def parsed_file_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(kind, file_id) of every file that has records, with its record count."""
    parts = [
        read_records(spark, tables_dir, kind).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_records")).select(
            F.lit(kind).alias("kind"), "file_id", "n_records"
        )
        for kind in KINDS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per parsed file, with its feed and fetch day."""
    counts = parsed_file_ids(spark, tables_dir)
    landed = _landed(spark, tables_dir).select("file_id", "feed_id", "kind", "fetch_day")
    return landed.join(counts, ["kind", "file_id"], "inner").select("file_id", "feed_id", "kind", "fetch_day", "n_records")


FILE_ROW_COUNTS_SQL = """WITH r AS (
  SELECT 'museos' AS kind, file_id, count(*) AS n FROM museos_rows GROUP BY file_id
  UNION ALL SELECT 'cines', file_id, count(*) FROM cines_rows GROUP BY file_id
  UNION ALL SELECT 'bibliotecas', file_id, count(*) FROM bibliotecas_rows GROUP BY file_id)
SELECT f.file_id, f.feed_id, f.kind, f.fetch_day, r.n AS n_records
FROM landed_files f JOIN r ON f.file_id = r.file_id AND f.kind = r.kind"""

# How much of a payload is read to find where its leading white space ends.
HEAD_BYTES = 4096


def html_body(content: F.Column) -> F.Column:
    """True when the bytes, after leading white space, start with '<'."""
    head = F.ltrim(F.regexp_replace(F.substring(content, 1, HEAD_BYTES).cast("string"), r"^\s+", ""))
    whole = F.regexp_replace(content.cast("string"), r"^\s+", "")
    return F.when(head != F.lit(""), head.startswith("<")).otherwise(whole.startswith("<"))


def failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that are not usable CSV: error status, empty, or an HTML body."""
    landed = _landed(spark, tables_dir).select("file_id", "feed_id", "kind", "path", "http_status", "n_bytes")
    payloads = read_table(spark, tables_dir, "payloads").select("file_id", html_body(F.col("content")).alias("is_html"))
    parsed = parsed_file_ids(spark, tables_dir).select("kind", "file_id")
    candidates = landed.join(parsed, ["kind", "file_id"], "left_anti").join(payloads, "file_id", "left")
    reason = (
        F.when(F.col("http_status") != 200, F.lit("bad_status"))
        .when(F.col("n_bytes") == 0, F.lit("empty"))
        .when(F.col("is_html"), F.lit("html_body"))
    )
    return candidates.select("file_id", "feed_id", "path", "http_status", reason.alias("reason")).where(F.col("reason").isNotNull())


FAILED_FETCHES_SQL = """WITH parsed AS (
  SELECT DISTINCT 'museos' AS kind, file_id FROM museos_rows
  UNION SELECT DISTINCT 'cines', file_id FROM cines_rows
  UNION SELECT DISTINCT 'bibliotecas', file_id FROM bibliotecas_rows),
c AS (SELECT f.*, regexp_matches(CAST(p.content AS VARCHAR), '^\\s*<') AS is_html
  FROM landed_files f LEFT JOIN payloads p ON f.file_id = p.file_id
  WHERE NOT EXISTS (SELECT 1 FROM parsed r WHERE r.kind = f.kind AND r.file_id = f.file_id))
SELECT file_id, feed_id, path, http_status, CASE WHEN http_status <> 200 THEN 'bad_status'
  WHEN n_bytes = 0 THEN 'empty' WHEN is_html THEN 'html_body' END AS reason FROM c
WHERE http_status <> 200 OR n_bytes = 0 OR is_html"""

DEFAULT_AS_OF = "2024-12-31"


def feed_freshness(spark: SparkSession, tables_dir: str, as_of: str | dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per enabled feed: newest fetch, newest parsed snapshot, days stale and trailing failed fetches."""
    feeds = read_table(spark, tables_dir, "feeds").where(F.col("enabled")).select("feed_id", "name")
    files = _landed(spark, tables_dir).select("file_id", "feed_id", "kind", "fetch_day", "http_status", "n_bytes")
    parsed = parsed_file_ids(spark, tables_dir).select("kind", "file_id", F.lit(True).alias("parsed"))
    failed = (F.col("http_status") != 200) | (F.col("n_bytes") == 0)
    f = files.join(parsed, ["kind", "file_id"], "left")
    per_feed = f.groupBy("feed_id").agg(
        F.max("fetch_day").alias("last_fetch_day"),
        F.max(F.when(F.col("parsed"), F.col("fetch_day"))).alias("last_parsed_day"),
        F.max(F.when(~failed, F.col("fetch_day"))).alias("last_ok_day"),
    )
    tail = (
        f.join(per_feed.select("feed_id", "last_ok_day"), "feed_id")
        .where(F.col("last_ok_day").isNull() | (F.col("fetch_day") > F.col("last_ok_day")))
        .groupBy("feed_id")
        .agg(F.count(F.lit(1)).alias("failed_tail"))
    )
    as_of_col = F.lit(str(as_of)).cast("date")
    return (
        feeds.join(per_feed, "feed_id", "left")
        .join(tail, "feed_id", "left")
        .select(
            "feed_id",
            "name",
            "last_fetch_day",
            "last_parsed_day",
            F.datediff(as_of_col, F.col("last_parsed_day")).cast("int").alias("days_stale"),
            F.coalesce(F.col("failed_tail"), F.lit(0)).cast("int").alias("failed_tail"),
        )
    )


FEED_FRESHNESS_SQL = f"""WITH parsed AS (
  SELECT DISTINCT 'museos' AS kind, file_id FROM museos_rows
  UNION SELECT DISTINCT 'cines', file_id FROM cines_rows
  UNION SELECT DISTINCT 'bibliotecas', file_id FROM bibliotecas_rows),
f AS (SELECT l.*, p.file_id IS NOT NULL AS parsed, (l.http_status <> 200 OR l.n_bytes = 0) AS failed
  FROM landed_files l LEFT JOIN parsed p ON l.file_id = p.file_id AND l.kind = p.kind),
o AS (SELECT f.*, row_number() OVER (PARTITION BY feed_id ORDER BY fetch_day DESC) AS k FROM f),
firstok AS (SELECT feed_id, min(k) AS k FROM o WHERE NOT failed GROUP BY feed_id)
SELECT d.feed_id, d.name,
  (SELECT max(fetch_day) FROM f WHERE f.feed_id = d.feed_id) AS last_fetch_day,
  (SELECT max(fetch_day) FROM f WHERE f.feed_id = d.feed_id AND parsed) AS last_parsed_day,
  CAST(DATE '{DEFAULT_AS_OF}' - (SELECT max(fetch_day) FROM f WHERE f.feed_id = d.feed_id AND parsed) AS INTEGER) AS days_stale,
  CAST(coalesce((SELECT firstok.k - 1 FROM firstok WHERE firstok.feed_id = d.feed_id),
                (SELECT count(*) FROM f WHERE f.feed_id = d.feed_id)) AS INTEGER) AS failed_tail
FROM feeds d WHERE d.enabled"""
