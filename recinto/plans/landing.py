"""Landing jobs: fetch feeds, land payloads, and parse pending CSV payloads into records.

Jobs with side effects run their effect once (their result is staged as
Parquet in the shared checkpoint folder) and return that result, so
calling an action on the result twice does not repeat the downloads or
writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.functions.dates import DEFAULT_LANDING_ROOT, path_source
from recinto.operators.conform import SPECS
from recinto.session import stage, work_dir
from recinto.sources import landing
from recinto.sources.payloads import RECORD_COLUMNS, header_drift, infer_columns, parse_payload_rows
from recinto.sources.tables import read_table


def fetch_sources(
    spark: SparkSession, tables_dir: str, timeout: float = 10.0, attempts: int = 3, fetch: landing.FetchFn | None = None, folder: str | None = None
) -> DataFrame:
    """Download every enabled manifest URL to ``folder`` on the executors, with a status and path per source.

    Without a folder, a new one below the shared checkpoint folder is used.
    """
    target = (folder or work_dir(spark, "fetched")).rstrip("/") + "/"
    feeds = read_table(spark, tables_dir, "feeds").where(F.col("enabled"))
    feeds = feeds.withColumn("path", F.concat(F.lit(target), F.col("feed_id").cast("string"), F.lit(".csv")))
    return stage(landing.fetch_manifest(feeds, timeout=timeout, attempts=attempts, fetch=fetch), "fetch")


def _landed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = read_table(spark, tables_dir, "landed_files").select("file_id", "kind", "path", "http_status", "n_bytes")
    payloads = read_table(spark, tables_dir, "payloads")
    return payloads.join(landed, "file_id", "inner")


def land_snapshots(spark: SparkSession, tables_dir: str, landing_root: str | None = None, source_root: str = DEFAULT_LANDING_ROOT) -> DataFrame:
    """Write every status-200 payload byte-for-byte under ``landing_root``; one receipt per file.

    Paths keep their layout below the root. Without a root, a new folder
    below the shared checkpoint folder is used.
    """
    root = (landing_root or work_dir(spark, "landing")).rstrip("/") + "/"
    rows = _landed_payloads(spark, tables_dir).where(F.col("http_status") == 200)
    rel = F.substring(F.col("path"), len(source_root) + 1, 1 << 30)
    staged = rows.select(
        "file_id",
        path_source("path", source_root).alias("source"),
        F.concat(F.lit(root), rel).alias("path"),
        "content",
    )
    return stage(landing.land_payloads(staged), "landing-receipts")


def pending_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads of status-200 files with content, with their kind."""
    rows = _landed_payloads(spark, tables_dir)
    return rows.where((F.col("http_status") == 200) & (F.length("content") > 0)).select("file_id", "kind", "content")


def parsed_payload_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every pending payload, with its parse status; parsed once."""
    return parse_payload_rows(pending_payloads(spark, tables_dir))


def parse_payloads(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Parse pending CSV payloads into text records; over-long records go to a quarantine table."""
    parsed = parsed_payload_records(spark, tables_dir)
    target = quarantine_path or work_dir(spark, "parse-quarantine") + "/quarantine"
    parsed.where(F.col("status") != "ok").select("file_id", "kind", "src_row", "n_fields", "status").write.mode("overwrite").parquet(target)
    return parsed.where(F.col("status") == "ok").select("file_id", "kind", "src_row", *RECORD_COLUMNS)


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns of each pending CSV, named by the file's own header, with the type inferred from their values.

    A column is ``bigint`` when every present value is an integer of that
    range, ``double`` when every one is a decimal number (or none is
    present), and ``string`` otherwise; ``n_values`` counts present values.
    """
    return infer_columns(pending_payloads(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending CSV header against its kind's header: missing and extra names, case-only flag."""
    return header_drift(pending_payloads(spark, tables_dir))


def _canon_list(kind: str) -> str:
    return "[" + ", ".join(f"'{c}'" for c in SPECS[kind].header) + "]"


_HEADER_SQL = "regexp_replace(regexp_replace(split_part(decode(p.content), chr(10), 1), chr(13) || '$', ''), '^' || chr(65279), '')"

SCHEMA_DRIFT_SQL = f"""WITH h AS (SELECT p.file_id, l.kind, string_split({_HEADER_SQL}, ',') AS header,
    CASE l.kind WHEN 'museos' THEN {_canon_list('museos')} WHEN 'cines' THEN {_canon_list('cines')}
      ELSE {_canon_list('bibliotecas')} END AS canon
  FROM payloads p JOIN landed_files l ON p.file_id = l.file_id WHERE l.http_status = 200 AND octet_length(p.content) > 0),
d AS (SELECT file_id, kind, header, canon, list_filter(canon, lambda x: NOT list_contains(header, x)) AS missing,
    list_filter(header, lambda x: NOT list_contains(canon, x)) AS extra FROM h)
SELECT file_id, kind, array_to_string(missing, ',') AS missing, array_to_string(extra, ',') AS extra,
  list_has_all(list_transform(header, lambda x: lower(x)), list_transform(missing, lambda x: lower(x)))
    AND list_has_all(list_transform(canon, lambda x: lower(x)), list_transform(extra, lambda x: lower(x))) AS case_only
FROM d"""
