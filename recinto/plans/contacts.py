"""Contact directory: the venues still listed, with details that older snapshots had."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.functions.text import comparable_text, null_if_missing
from recinto.operators.conform import SPECS, canonical_text, source_column
from recinto.plans.history import KEY, parsed_files
from recinto.plans.sql_parts import bibliotecas_sql, cines_sql, museos_sql, nt
from recinto.sources.tables import KINDS, read_records

DETAILS = ("domicilio", "telefono", "mail", "web")


def contact_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per venue in its feed's last parsed file; each detail is the newest that any snapshot has.

    Within a file the first record with the detail counts. All of it is one
    aggregate per venue, combined before the shuffle.
    """
    files = parsed_files(spark, tables_dir).select("kind", "file_id", "feed_id", "fetch_day")
    parts = []
    for kind in KINDS:
        spec = SPECS[kind]
        records = read_records(spark, tables_dir, kind).where(null_if_missing("nombre").isNotNull())
        parts.append(
            records.select(
                F.lit(kind).alias("kind"),
                "file_id",
                "src_row",
                comparable_text(null_if_missing("nombre")).alias("name_key"),
                F.trim(null_if_missing(source_column(spec, "cod_localidad"))).alias("cod_text"),
                *[canonical_text(spec, c).alias(c) for c in ("nombre", *DETAILS)],
            )
        )
    seen = reduce(DataFrame.unionByName, parts).join(files, ["kind", "file_id"])

    def newest(column: str) -> F.Column:
        place = F.struct("fetch_day", "file_id", (-F.col("src_row")).alias("row"), F.col(column).alias("value"))
        return F.max(F.when(F.col(column).isNotNull(), place))

    venues = seen.groupBy(*KEY).agg(newest("nombre").alias("last"), *[newest(c)["value"].alias(c) for c in DETAILS])
    last_files = files.groupBy("feed_id").agg(F.max(F.struct("fetch_day", "file_id"))["file_id"].alias("last_file"))
    listed = venues.join(last_files, "feed_id").where(F.col("last.file_id") == F.col("last_file"))
    return listed.select(*KEY, F.col("last.value").alias("nombre"), *DETAILS)


def _code_text(code: str) -> str:
    return f", trim({nt(code)}) AS cod_text, lower(trim(regexp_replace(nfc_normalize({nt('nombre')}), '\\s+', ' ', 'g'))) AS name_key"


_NEWEST_FIRST = "ORDER BY fetch_day DESC, file_id DESC, src_row"

CONTACT_DIRECTORY_SQL = f"""WITH v AS ({museos_sql(_code_text('Cod_Loc'))} UNION ALL {cines_sql(_code_text('cod_localidad'))}
  UNION ALL {bibliotecas_sql(_code_text('cod_localidad'))}),
r AS (SELECT v.*, l.feed_id, l.fetch_day FROM v JOIN landed_files l ON l.file_id = v.file_id AND l.kind = v.kind),
n AS (SELECT feed_id, first(file_id {_NEWEST_FIRST}) AS last_file FROM r GROUP BY feed_id),
g AS (SELECT feed_id, name_key, cod_text, first(file_id {_NEWEST_FIRST}) AS file_id, first(nombre {_NEWEST_FIRST}) AS nombre,
    {", ".join(f"first({c} {_NEWEST_FIRST}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in DETAILS)}
  FROM r WHERE name_key IS NOT NULL GROUP BY feed_id, name_key, cod_text)
SELECT feed_id, name_key, cod_text, nombre, {", ".join(DETAILS)} FROM g JOIN n USING (feed_id) WHERE file_id = last_file"""
