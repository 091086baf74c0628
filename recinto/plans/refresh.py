"""End-to-end refresh: fetch every enabled feed, land today's files, parse them, validate, publish.

This is the whole daily run in one Spark application:

1. fetch each enabled manifest URL on the executors (timeout, bounded retries),
   byte-for-byte to ``<root>/<name>/<Mes-yyyy>/<name>-<dd-mm-yyyy>.csv`` for the run's day;
2. read the landed files back with Spark's ``binaryFile`` source and parse
   them (records with too many fields go to a quarantine folder);
3. map the records onto the canonical venue table, check every stored-table
   rule, and only then replace ``espacios_culturales``, ``cines`` and
   ``indicadores``.

Nothing is published when a feed could not be fetched (unless
``require_all_feeds`` is off) or when a row breaks a rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.functions.dates import script_layout_glob, snapshot_path_script
from recinto.operators.columns import timestamp_literal
from recinto.operators.conform import DEFAULT_RUN_TS, SPECS
from recinto.plans.publish import refresh_tables
from recinto.session import stage, work_dir
from recinto.sources import catalog
from recinto.sources.landing import FetchFn, fetch_manifest
from recinto.sources.payloads import output_column, parse_payload_rows
from recinto.sources.tables import read_table


class FeedsUnavailable(RuntimeError):
    """Raised when enabled feeds could not be fetched; ``failed`` holds (name, error) pairs."""

    def __init__(self, failed: list[tuple[str, str]]):
        self.failed = failed
        super().__init__("feeds not fetched: " + ", ".join(f"{n} ({e})" for n, e in failed))


def records_by_kind(parsed: DataFrame) -> dict[str, DataFrame]:
    """Parsed records (one shared column set) back in each kind's record-table layout."""
    out = {}
    for kind, spec in SPECS.items():
        cols = [(F.col(c) if (c := output_column(h)) else F.lit(None).cast("string")).alias(h) for h in spec.header]
        out[kind] = parsed.where(F.col("kind") == kind).select("file_id", "src_row", *cols)
    return out


def _plain_path(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"^file:(//)?", "")


def refresh_from_feeds(
    spark: SparkSession,
    tables_dir: str,
    landing_root: str | None = None,
    database: str | None = None,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    fetch: FetchFn | None = None,
    timeout: float = 30.0,
    attempts: int = 3,
    require_all_feeds: bool = True,
) -> DataFrame:
    """Fetch, land, parse, validate and publish; returns the published venue table.

    ``tables_dir`` provides the ``feeds`` manifest. Each landed file gets its
    feed's id as ``file_id``, so venue ids follow kind, feed and position.
    """
    root = (landing_root or work_dir(spark, "landing")).rstrip("/") + "/"
    day = timestamp_literal(run_ts).cast("date")
    feeds = read_table(spark, tables_dir, "feeds").where(F.col("enabled")).select(
        "feed_id", "kind", "name", "url", F.concat(F.lit(root), snapshot_path_script(F.col("name"), day)).alias("path")
    )
    fetched = stage(fetch_manifest(feeds, timeout=timeout, attempts=attempts, fetch=fetch), "refresh-fetch")
    failed = [(r["name"], r["error"] or r["status"]) for r in fetched.where(F.col("status") != "ok").select("name", "error", "status").collect()]
    if failed and require_all_feeds:
        raise FeedsUnavailable(failed)
    receipts = fetched.where(F.col("status") == "ok").join(feeds.select("feed_id", "kind"), "feed_id")
    if receipts.isEmpty():
        raise FeedsUnavailable(failed or [("all", "no enabled feed")])

    # Spark lists the run day's files itself; the join keeps this run's receipts.
    run_day = dt.datetime.fromisoformat(str(run_ts)).date()
    landed = (
        spark.read.format("binaryFile")
        .load(root + script_layout_glob(run_day))
        .select(_plain_path(F.col("path")).alias("plain"), "content")
    )
    files = receipts.select(F.col("feed_id").alias("file_id"), "kind", _plain_path(F.col("path")).alias("plain"))
    parsed = parse_payload_rows(landed.join(files, "plain").select("file_id", "kind", "content"))
    parsed.where(F.col("status") != "ok").select("file_id", "kind", "src_row", "n_fields", "status").write.mode("overwrite").parquet(
        work_dir(spark, "refresh-quarantine") + "/quarantine"
    )
    records = records_by_kind(parsed.where(F.col("status") == "ok"))
    db = database or catalog.new_database(spark, "published")
    return refresh_tables(spark, records, db, run_ts)
