"""Venue jobs: the canonical venue table and the column operators it is built from.

Each job reads the record tables from ``tables_dir`` and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in plain SQL
over the same tables; the tests run them in DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.functions.text import comparable_text, join_phone, null_if_missing
from recinto.operators import columns as ops
from recinto.operators.conform import (
    BIBLIOTECAS,
    CANONICAL_COLUMNS,
    CINES,
    CODE_COLUMNS,
    DEFAULT_RUN_TS,
    MUSEOS,
    conform_records,
    venue_rows,
    venues_table,
)
from recinto.operators.sequence import with_sequence_id
from recinto.plans.sql_parts import CANONICAL_SQL, VENUE_ROWS_SQL, int_sql, nt, phone_sql
from recinto.sources.tables import KINDS, read_all_records, read_records


def venues(spark: SparkSession, tables_dir: str, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """All records of the three kinds as canonical venues with gap-free ids and a load stamp."""
    return venues_table(read_all_records(spark, tables_dir), run_ts)


VENUES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY kind_order, file_id, src_row) AS BIGINT) AS id,
  {CANONICAL_SQL}, CAST('{DEFAULT_RUN_TS}' AS TIMESTAMP) AS creado
FROM ({VENUE_ROWS_SQL}) v"""


def union_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed rows of all kinds stacked by name, with kind, file and position."""
    return venue_rows(read_all_records(spark, tables_dir)).drop("kind_order")


UNION_SOURCES_SQL = f"SELECT kind, file_id, src_row, {CANONICAL_SQL} FROM ({VENUE_ROWS_SQL}) v"


MUSEOS_COLUMNS = ("file_id", "src_row", *MUSEOS.header)


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Museum records with missing-value markers as NULL in every text column."""
    return ops.null_tokens(read_records(spark, tables_dir, "museos").select(*MUSEOS_COLUMNS))


NULL_TOKENS_SQL = "SELECT file_id, src_row, " + ", ".join(f"{nt(c)} AS {c}" for c in MUSEOS.header) + " FROM museos_rows"


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Museum headers renamed to the canonical names, simultaneously and by exact name."""
    df = read_records(spark, tables_dir, "museos").select(*MUSEOS_COLUMNS)
    return ops.rename_columns(df, MUSEOS.renames, required=MUSEOS.header)


RENAME_COLUMNS_SQL = (
    "SELECT file_id, src_row, "
    + ", ".join(f"{c} AS {MUSEOS.renames.get(c, c)}" for c in MUSEOS.header)
    + " FROM museos_rows"
)


def add_null_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cinema records given NULL telefono and mail so they fit the canonical schema."""
    df = read_records(spark, tables_dir, "cines").select("file_id", "src_row", "nombre", "provincia")
    return ops.add_null_columns(df, CINES.absent)


ADD_NULL_COLUMNS_SQL = (
    "SELECT file_id, src_row, nombre, provincia, CAST(NULL AS VARCHAR) AS telefono, "
    "CAST(NULL AS VARCHAR) AS mail FROM cines_rows"
)


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library records reduced to the twelve canonical columns, in canonical order."""
    return ops.select_columns(read_records(spark, tables_dir, "bibliotecas"), CANONICAL_COLUMNS)


SELECT_COLUMNS_SQL = (
    "SELECT cod_localidad, id_provincia, id_departamento, categoria, provincia, localidad, nombre, "
    "domicilio, cp, telefono, mail, web FROM bibliotecas_rows"
)


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Museum records with the area code merged into telefono and then dropped."""
    df = read_records(spark, tables_dir, "museos").select(*MUSEOS_COLUMNS)
    merged = df.withColumn("telefono", join_phone(null_if_missing("cod_area"), null_if_missing("telefono")))
    return ops.drop_columns(merged, ["cod_area"])


DROP_COLUMNS_SQL = (
    "SELECT file_id, src_row, Cod_Loc, IdProvincia, IdDepartamento, categoria, provincia, localidad, "
    f"nombre, direccion, CP, {phone_sql('cod_area', 'telefono')} AS telefono, Mail, Web FROM museos_rows"
)


def join_phone_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical phone numbers (area, '-', number) of museum and library records."""
    parts = []
    for spec in (MUSEOS, BIBLIOTECAS):
        area, number = spec.phone
        df = read_records(spark, tables_dir, spec.kind)
        parts.append(
            df.select(
                F.lit(spec.kind).alias("kind"),
                "file_id",
                "src_row",
                join_phone(null_if_missing(area), null_if_missing(number)).alias("telefono"),
            )
        )
    return parts[0].unionByName(parts[1])


JOIN_PHONE_SQL = f"""SELECT 'museos' AS kind, file_id, src_row, {phone_sql('cod_area', 'telefono')} AS telefono FROM museos_rows
UNION ALL
SELECT 'bibliotecas', file_id, src_row, {phone_sql('cod_tel', 'telefono')} FROM bibliotecas_rows"""


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library codes as stored INT values, with the number of present codes that did not conform."""
    rows = conform_records(read_records(spark, tables_dir, "bibliotecas"), BIBLIOTECAS, with_bad_codes=True)
    return rows.select("file_id", "src_row", *CODE_COLUMNS, F.col("bad_codes").cast("int"))


CONFORM_TYPES_SQL = (
    "SELECT file_id, src_row, "
    + ", ".join(f"{int_sql(c)} AS {c}" for c in CODE_COLUMNS)
    + ", CAST("
    + " + ".join(f"(CASE WHEN {nt(c)} IS NOT NULL AND {int_sql(c)} IS NULL THEN 1 ELSE 0 END)" for c in CODE_COLUMNS)
    + " AS INTEGER) AS bad_codes FROM bibliotecas_rows"
)


def stamp_load_time(spark: SparkSession, tables_dir: str, run_ts: str | dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Cinema records stamped with the run's load time."""
    df = read_records(spark, tables_dir, "cines").select("file_id", "src_row")
    return ops.stamp_load_time(df, run_ts)


STAMP_LOAD_TIME_SQL = f"SELECT file_id, src_row, CAST('{DEFAULT_RUN_TS}' AS TIMESTAMP) AS creado FROM cines_rows"


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library records numbered 1..N without gaps by file, then position."""
    df = read_records(spark, tables_dir, "bibliotecas").select("file_id", "src_row")
    return with_sequence_id(df, ["file_id"], "src_row").select("id", "file_id", "src_row")


SURROGATE_KEY_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY file_id, src_row) AS BIGINT) AS id, file_id, src_row FROM bibliotecas_rows"
)


def filter_columns_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Museum records whose locality text equals their province text (capital-city venues)."""
    df = read_records(spark, tables_dir, "museos").select(
        "file_id", "src_row", *[null_if_missing(c).alias(c) for c in ("provincia", "localidad", "nombre")]
    )
    return ops.filter_columns_equal(df, "localidad", "provincia")


FILTER_COLUMNS_EQUAL_SQL = f"""SELECT file_id, src_row, {nt('provincia')} AS provincia, {nt('localidad')} AS localidad,
  {nt('nombre')} AS nombre FROM museos_rows WHERE {nt('localidad')} = {nt('provincia')}"""


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comparable venue names (NFC, single spaces, trimmed, lower-cased) of every record."""
    parts = [
        read_records(spark, tables_dir, kind).select(
            F.lit(kind).alias("kind"), "file_id", "src_row", comparable_text(null_if_missing("nombre")).alias("name_key")
        )
        for kind in KINDS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
