"""Venues by place: missing locality codes found by name, and monthly counts per province."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recinto.functions.text import int_code
from recinto.operators.conform import SPECS, source_column, venue_rows
from recinto.plans.files import parsed_file_ids
from recinto.plans.sql_parts import VENUE_ROWS_SQL
from recinto.sources.tables import KINDS, read_all_records, read_records, read_table


def plain_name(name: str) -> str:
    """A place name without case, accents and other combining marks, white space made single."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return " ".join("".join(c for c in folded if not unicodedata.category(c).startswith("M")).split())


@F.pandas_udf(T.StringType())
def _plain(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def fill_locality_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The locality code of records without a usable one, where exactly one locality has their names.

    The code list has a fixed size, so it is broadcast and no record is
    shuffled; only records without a usable code reach the Unicode step.
    """
    places = read_table(spark, tables_dir, "localidades")
    names = places.select(_plain("provincia").alias("p"), _plain("localidad").alias("l"), "cod_localidad")
    known = names.groupBy("p", "l").agg(F.count(F.lit(1)).alias("n"), F.min("cod_localidad").alias("code"))
    records = venue_rows(read_all_records(spark, tables_dir)).select("kind", "file_id", "src_row", "cod_localidad", "provincia", "localidad")
    lacking = records.join(F.broadcast(places.select("cod_localidad")), "cod_localidad", "left_anti")
    named = lacking.select("kind", "file_id", "src_row", _plain("provincia").alias("p"), _plain("localidad").alias("l"))
    return named.join(F.broadcast(known), ["p", "l"], "left").select(
        "kind",
        "file_id",
        "src_row",
        F.when(F.col("n") == 1, F.col("code")).cast("int").alias("found_code"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("candidates"),
    )


def _plain_sql(c: str) -> str:
    return f"trim(regexp_replace(lower(strip_accents({c})), '[\\s\\x{{A0}}]+', ' ', 'g'))"


FILL_LOCALITY_CODES_SQL = f"""WITH k AS (SELECT {_plain_sql('provincia')} AS p, {_plain_sql('localidad')} AS l, count(*) AS n,
    min(cod_localidad) AS code FROM localidades GROUP BY ALL),
r AS (SELECT kind, file_id, src_row, {_plain_sql('provincia')} AS p, {_plain_sql('localidad')} AS l FROM ({VENUE_ROWS_SQL}) v
  WHERE cod_localidad IS NULL OR cod_localidad NOT IN (SELECT cod_localidad FROM localidades))
SELECT r.kind, r.file_id, r.src_row, CASE WHEN k.n = 1 THEN k.code END AS found_code, coalesce(k.n, 0) AS candidates
FROM r LEFT JOIN k ON r.p = k.p AND r.l = k.l"""


DEFAULT_YEAR = 2024


def monthly_venue_counts(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Listed venues of each kind and province at every month end of ``year``, and the change since the month before.

    Records are counted once per file and province. Those small counts are
    then joined with the file that each feed showed on each of 13 days.
    """
    first = F.lit(f"{year - 1}-12-31").cast("date")
    days = F.transform(F.sequence(F.lit(0), F.lit(12)), lambda m: F.last_day(F.add_months(first, m)))
    files = read_table(spark, tables_dir, "landed_files").select("file_id", "feed_id", "fetch_day")
    files = files.join(parsed_file_ids(spark, tables_dir).select("file_id").distinct(), "file_id")
    shown = (
        files.select("feed_id", "fetch_day", "file_id", F.explode(days).alias("month_end"))
        .where(F.col("fetch_day") <= F.col("month_end"))
        .groupBy("feed_id", "month_end")
        .agg(F.max(F.struct("fetch_day", "file_id"))["file_id"].alias("file_id"))
    )
    counts = None
    for kind in KINDS:
        province = int_code(source_column(SPECS[kind], "id_provincia")).alias("id_provincia")
        part = read_records(spark, tables_dir, kind).select(F.lit(kind).alias("kind"), "file_id", province)
        part = part.groupBy("kind", "file_id", "id_provincia").agg(F.count(F.lit(1)).alias("n"))
        counts = part if counts is None else counts.unionByName(part)
    listed = counts.join(shown, "file_id").groupBy("month_end", "kind", "id_provincia").agg(F.sum("n").alias("n"))
    grid = (
        read_table(spark, tables_dir, "localidades")
        .select("id_provincia")
        .distinct()
        .withColumn("kind", F.explode(F.array(*[F.lit(k) for k in KINDS])))
        .withColumn("month_end", F.explode(days))
    )
    full = grid.join(listed, ["month_end", "kind", "id_provincia"], "left").withColumn("n_venues", F.coalesce("n", F.lit(0)).cast("bigint"))
    in_time = Window.partitionBy("kind", "id_provincia").orderBy("month_end")
    change = F.col("n_venues") - F.lag("n_venues").over(in_time)
    return full.select("month_end", "kind", "id_provincia", "n_venues", change.alias("change")).where(F.col("month_end") > first)


MONTHLY_VENUE_COUNTS_SQL = f"""WITH v AS ({VENUE_ROWS_SQL}),
d AS (SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM range(DATE '{DEFAULT_YEAR - 1}-12-01', DATE '{DEFAULT_YEAR + 1}-01-01', INTERVAL 1 MONTH) r(m)),
f AS (SELECT feed_id, file_id, fetch_day FROM landed_files WHERE file_id IN (SELECT file_id FROM v)),
s AS (SELECT month_end, file_id FROM d JOIN f ON fetch_day <= month_end
  QUALIFY row_number() OVER (PARTITION BY month_end, feed_id ORDER BY fetch_day DESC, file_id DESC) = 1),
c AS (SELECT month_end, kind, id_provincia, count(*) AS n FROM s JOIN v ON v.file_id = s.file_id GROUP BY ALL),
g AS (SELECT d.month_end, k.kind, p.id_provincia, coalesce(c.n, 0) AS n_venues
  FROM d CROSS JOIN (VALUES ('museos'), ('cines'), ('bibliotecas')) k(kind)
  CROSS JOIN (SELECT DISTINCT id_provincia FROM localidades) p
  LEFT JOIN c ON c.month_end = d.month_end AND c.kind = k.kind AND c.id_provincia = p.id_provincia)
SELECT a.month_end, a.kind, a.id_provincia, a.n_venues, a.n_venues - b.n_venues AS change FROM g a
JOIN g b ON b.kind = a.kind AND b.id_provincia = a.id_provincia AND b.month_end = last_day(a.month_end - INTERVAL 1 MONTH)"""
