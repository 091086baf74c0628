"""Ingest of pending files: from raw bytes to the stored venue table, each file once.

A run takes the landed files whose bytes wait in ``payloads`` and that no earlier
run has finished. Usable files are parsed and their records mapped onto venues. Records
that break a stored-table rule, or have more fields than their header, are set
aside with their reasons; the others are loaded.

The report, one row per file, is written last and decides: rows of the other two
tables count only if the report names their run. So a run that stops half way leaves
nothing behind that readers see, and the next one takes the same files again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.operators.columns import timestamp_literal
from recinto.operators.conform import CANONICAL_COLUMNS, CODE_COLUMNS, DEFAULT_RUN_TS, venue_rows
from recinto.operators.constraints import reasons
from recinto.plans.files import html_body
from recinto.plans.refresh import records_by_kind
from recinto.session import stage
from recinto.sources import catalog
from recinto.sources.payloads import parse_payload_rows
from recinto.sources.tables import read_table

LOADED, SET_ASIDE, REPORT = "ingested_venues", "ingested_quarantine", "ingest_report"
TOO_MANY_FIELDS = "too_many_fields"

_ROW_DDL = "kind STRING, file_id BIGINT, src_row BIGINT, " + ", ".join(f"{c} {'INT' if c in CODE_COLUMNS else 'STRING'}" for c in CANONICAL_COLUMNS)
DDLS = {
    LOADED: f"{_ROW_DDL}, creado TIMESTAMP_NTZ, run STRING",
    SET_ASIDE: f"{_ROW_DDL}, reasons STRING, run STRING",
    REPORT: "file_id BIGINT, kind STRING, outcome STRING, n_loaded BIGINT, n_set_aside BIGINT, run STRING",
}
ROW_COLUMNS = ("kind", "file_id", "src_row", *CANONICAL_COLUMNS)


def pending_files(spark: SparkSession, tables_dir: str, done: DataFrame) -> DataFrame:
    """(file_id, kind, content, failure) of the files that wait and are not in ``done``; usable ones have no failure."""
    landed = read_table(spark, tables_dir, "landed_files").select("file_id", "kind", "http_status", "n_bytes")
    failure = (
        F.when(F.col("http_status") != 200, F.lit("bad_status"))
        .when((F.col("n_bytes") == 0) | (F.length("content") == 0), F.lit("empty"))
        .when(html_body(F.col("content")), F.lit("html_body"))
    )
    waiting = read_table(spark, tables_dir, "payloads").join(landed, "file_id").join(done.select("file_id"), "file_id", "left_anti")
    return waiting.select("file_id", "kind", "content", failure.alias("failure"))


def finished(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The rows of one of the ingest's tables whose run was finished for their file."""
    runs = spark.table(f"{database}.{REPORT}").select("file_id", "run")
    return spark.table(f"{database}.{name}").join(runs, ["file_id", "run"], "left_semi")


def ingest_pending(spark: SparkSession, tables_dir: str, database: str | None = None, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Ingest every pending file that the database doesn't hold yet; return all loaded rows.

    Rows set aside stand in ``ingested_quarantine`` with their reasons (an over-long
    record has no values), the outcome of each file in ``ingest_report``: ``loaded``, or why
    it could not be read. A repeated run adds nothing.
    """
    db = database or catalog.new_database(spark, "ingest")
    tables = {name: catalog.ensure_table(spark, db, name, ddl) for name, ddl in DDLS.items()}
    run = F.lit(uuid.uuid4().hex).alias("run")
    files = pending_files(spark, tables_dir, spark.table(tables[REPORT]))
    parsed = parse_payload_rows(files.where("failure IS NULL"))
    rows = venue_rows(records_by_kind(parsed.where("status = 'ok'")), with_bad_codes=True).select(*ROW_COLUMNS, reasons().alias("reasons"))
    too_long = parsed.where("status != 'ok'").select("kind", "file_id", "src_row", F.lit(TOO_MANY_FIELDS).alias("reasons"))
    sorted_out = stage(rows.unionByName(too_long, allowMissingColumns=True), "ingest-rows")
    good = F.col("reasons").isNull()
    catalog.append_rows(spark, sorted_out.where(good).withColumns({"creado": timestamp_literal(run_ts), "run": run}), tables[LOADED])
    catalog.append_rows(spark, sorted_out.where(~good).withColumn("run", run), tables[SET_ASIDE])
    counts = sorted_out.groupBy("file_id").agg(F.count_if(good).alias("n_loaded"), F.count_if(~good).alias("n_set_aside"))
    report = files.select("file_id", "kind", F.coalesce("failure", F.lit("loaded")).alias("outcome")).join(counts, "file_id", "left")
    report = report.withColumn("run", run).fillna(0, ["n_loaded", "n_set_aside"])
    catalog.append_rows(spark, stage(report, "ingest-report"), tables[REPORT])
    return finished(spark, db, LOADED).select(*ROW_COLUMNS, "creado")
