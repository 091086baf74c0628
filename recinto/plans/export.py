"""Open-data export: the current venues as CSV files per province."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.operators.conform import CANONICAL_COLUMNS, CODE_COLUMNS
from recinto.operators.joins import join_null_safe
from recinto.operators.sequence import with_sequence_id
from recinto.plans.publish import CURRENT_VENUES_SQL, current_venues
from recinto.session import stage
from recinto.sources import catalog

EXPORT_TABLE = "venue_export"
EXPORT_COLUMNS = ("id", *CANONICAL_COLUMNS)
EXPORT_DDL = ", ".join(f"{c} {'BIGINT' if c == 'id' else 'INT' if c in CODE_COLUMNS else 'STRING'}" for c in EXPORT_COLUMNS)
#: Plain CSV: quotes only where a field needs them, inner quotes doubled, NULL as an empty field, text as it is.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
DEFAULT_MAX_RECORDS = 2000


def with_file_numbers(rows: DataFrame, group: str, id_col: str, max_records: int) -> DataFrame:
    """``rows`` with ``file_no``: in each group, files of ``max_records`` rows in id order, numbered from 1.

    Places come from gap-free numbering, so no task sorts a whole group.
    """
    placed = stage(with_sequence_id(rows, [group], id_col, "place"), "export-places")
    first = placed.groupBy(group).agg(F.min("place").alias("first_place"))
    number = F.floor((F.col("place") - F.col("first_place")) / max_records) + 1
    return join_null_safe(placed, first, [group], "inner").withColumn("file_no", number.cast("int")).drop("place", "first_place")


def export_province_csv(
    spark: SparkSession, tables_dir: str, max_records: int = DEFAULT_MAX_RECORDS, database: str | None = None
) -> DataFrame:
    """Write the current venues as CSV files per province; return a row with size and digest for each file.

    The files are those of the catalog table ``venue_export``, stored as CSV in
    folders per province and file number. Another export to the same
    ``database`` replaces all of them. Venues without a province get files of their own.
    """
    if max_records < 1:
        raise ValueError("max_records must be 1 or more")
    numbered = with_file_numbers(current_venues(spark, tables_dir).select(*EXPORT_COLUMNS), "id_provincia", "id", max_records)
    rows = stage(numbered, "export-rows")
    db = database or catalog.new_database(spark, "export")
    table = catalog.ensure_table(spark, db, EXPORT_TABLE, f"{EXPORT_DDL}, area INT, part INT", "area, part", "csv", CSV_OPTIONS)
    files = rows.withColumns({"area": F.col("id_provincia"), "part": F.col("file_no")})
    catalog.replace_rows(spark, files.repartition("area", "part").sortWithinPartitions("area", "part", "id"), table)

    written = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(catalog.table_location(spark, table))
    folder = lambda name: F.regexp_extract("path", f"/{name}=([^/]+)/", 1).try_cast("int")
    digests = written.select(
        folder("area").alias("id_provincia"), folder("part").alias("file_no"), F.col("length").alias("n_bytes"), F.sha2("content", 256).alias("sha256")
    )
    counts = rows.groupBy("id_provincia", "file_no").agg(F.count(F.lit(1)).alias("n_records"))
    found = join_null_safe(counts, digests, ["id_provincia", "file_no"], "inner")
    return found.select("id_provincia", "file_no", "n_records", "n_bytes", "sha256")


def _field_sql(c: str) -> str:
    text = f"CAST({c} AS VARCHAR)"
    return f"""CASE WHEN regexp_matches({text}, '[,"\\r\\n]') THEN '"' || replace({text}, '"', '""') || '"' ELSE coalesce({text}, '') END"""


EXPORT_PROVINCE_CSV_SQL = f"""WITH v AS ({CURRENT_VENUES_SQL}),
n AS (SELECT *, CAST((row_number() OVER (PARTITION BY id_provincia ORDER BY id) - 1) // {DEFAULT_MAX_RECORDS} + 1 AS INTEGER) AS file_no FROM v),
f AS (SELECT id_provincia, file_no, count(*) AS n_records, '{",".join(EXPORT_COLUMNS)}' || chr(10)
    || string_agg({" || ',' || ".join(_field_sql(c) for c in EXPORT_COLUMNS)} || chr(10), '' ORDER BY id) AS body
  FROM n GROUP BY id_provincia, file_no)
SELECT id_provincia, file_no, n_records, strlen(body) AS n_bytes, sha256(body) AS sha256 FROM f"""
