"""Data-quality jobs: stored-table rules, codes against the code list, spellings, contacts, repeats.

The code list (``localidades``) is a fixed table of a few hundred
localities that does not grow with the feeds, so it is broadcast; every
other input is aggregated before it meets a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recinto.functions.text import comparable_text, int_code, mail_is_valid, null_if_missing, strip_chars
from recinto.operators.conform import SPECS, number_venues, source_column, venue_rows
from recinto.operators.constraints import count_violations
from recinto.plans.sql_parts import VENUE_ROWS_SQL, int_sql, nt
from recinto.sources.tables import KINDS, read_all_records, read_records, read_table


def _localidades(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Fixed code list of about 730 localities: a proven size bound.
    return F.broadcast(read_table(spark, tables_dir, "localidades"))


def checked_venue_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue rows with ids and the per-row count of codes that did not conform."""
    return number_venues(venue_rows(read_all_records(spark, tables_dir), with_bad_codes=True))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of each stored-table rule among the conformed venue rows (all five rules)."""
    return count_violations(checked_venue_rows(spark, tables_dir))


def _bad_code_sql(code: str) -> str:
    return f"({nt(code)} IS NOT NULL AND {int_sql(code)} IS NULL)"


_TEXTS = ("categoria", "provincia", "localidad", "nombre", "domicilio", "cp", "telefono", "mail", "web")
_TOO_LONG_SQL = " OR ".join(f"coalesce(length(rtrim({c})) > 200, false)" for c in _TEXTS)

CHECK_CONSTRAINTS_SQL = f"""WITH m AS (SELECT {_bad_code_sql('Cod_Loc')} OR {_bad_code_sql('IdProvincia')} OR {_bad_code_sql('IdDepartamento')} AS bad,
    file_id, src_row FROM museos_rows
  UNION ALL SELECT {_bad_code_sql('cod_localidad')} OR {_bad_code_sql('id_provincia')} OR {_bad_code_sql('id_departamento')}, file_id, src_row FROM cines_rows
  UNION ALL SELECT {_bad_code_sql('cod_localidad')} OR {_bad_code_sql('id_provincia')} OR {_bad_code_sql('id_departamento')}, file_id, src_row FROM bibliotecas_rows),
v AS (SELECT * FROM ({VENUE_ROWS_SQL}) x)
SELECT 'null_categoria' AS rule, CAST(count(*) FILTER (WHERE categoria IS NULL) AS BIGINT) AS violations FROM v
UNION ALL SELECT 'null_nombre', CAST(count(*) FILTER (WHERE nombre IS NULL) AS BIGINT) FROM v
UNION ALL SELECT 'too_long', CAST(count(*) FILTER (WHERE {_TOO_LONG_SQL}) AS BIGINT) FROM v
UNION ALL SELECT 'bad_code', CAST(count(*) FILTER (WHERE bad) AS BIGINT) FROM m
UNION ALL SELECT 'duplicate_id', CAST(0 AS BIGINT)"""


def code_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library records whose codes are unknown to the code list or disagree with it."""
    recs = read_records(spark, tables_dir, "bibliotecas").select(
        "file_id",
        "src_row",
        int_code("cod_localidad").alias("cod_localidad"),
        int_code("id_provincia").alias("id_provincia"),
        int_code("id_departamento").alias("id_departamento"),
    ).where(F.col("cod_localidad").isNotNull())
    loc = _localidades(spark, tables_dir).select(
        "cod_localidad", F.col("id_provincia").alias("loc_provincia"), F.col("id_departamento").alias("loc_departamento")
    )
    j = recs.join(loc, "cod_localidad", "left")
    reason = (
        F.when(F.col("loc_provincia").isNull(), F.lit("unknown_locality"))
        .when(F.col("id_departamento").isNotNull() & (F.col("id_departamento") != F.col("loc_departamento")), F.lit("department_mismatch"))
        .when(F.col("id_provincia").isNotNull() & (F.col("id_provincia") != F.col("loc_provincia")), F.lit("province_mismatch"))
    )
    return j.select("file_id", "src_row", "cod_localidad", reason.alias("reason")).where(F.col("reason").isNotNull())


CODE_CONSISTENCY_SQL = f"""WITH r AS (SELECT file_id, src_row, {int_sql('cod_localidad')} AS cod_localidad,
    {int_sql('id_provincia')} AS id_provincia, {int_sql('id_departamento')} AS id_departamento FROM bibliotecas_rows),
c AS (SELECT r.file_id, r.src_row, r.cod_localidad,
  CASE WHEN l.cod_localidad IS NULL THEN 'unknown_locality'
       WHEN r.id_departamento IS NOT NULL AND r.id_departamento <> l.id_departamento THEN 'department_mismatch'
       WHEN r.id_provincia IS NOT NULL AND r.id_provincia <> l.id_provincia THEN 'province_mismatch' END AS reason
  FROM r LEFT JOIN localidades l ON r.cod_localidad = l.cod_localidad WHERE r.cod_localidad IS NOT NULL)
SELECT * FROM c WHERE reason IS NOT NULL"""


def province_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct province spellings per province code, against the code list's name."""
    rows = venue_rows(read_all_records(spark, tables_dir)).select("id_provincia", F.col("provincia").alias("spelling"))
    counts = rows.where(F.col("id_provincia").isNotNull() & F.col("spelling").isNotNull()).groupBy("id_provincia", "spelling").agg(
        F.count(F.lit(1)).alias("n")
    )
    names = read_table(spark, tables_dir, "localidades").groupBy("id_provincia").agg(F.min("provincia").alias("canonical"))
    j = counts.join(F.broadcast(names), "id_provincia", "inner")
    return j.select("id_provincia", "spelling", "canonical", (F.col("spelling") == F.col("canonical")).alias("is_canonical"), "n")


PROVINCE_SPELLINGS_SQL = f"""WITH c AS (SELECT id_provincia, provincia AS spelling, count(*) AS n FROM ({VENUE_ROWS_SQL}) v
  WHERE id_provincia IS NOT NULL AND provincia IS NOT NULL GROUP BY id_provincia, provincia),
p AS (SELECT id_provincia, min(provincia) AS canonical FROM localidades GROUP BY id_provincia)
SELECT c.id_provincia, c.spelling, p.canonical, c.spelling = p.canonical AS is_canonical, c.n
FROM c JOIN p ON c.id_provincia = p.id_provincia"""


def contact_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present e-mail addresses of museum and library records, flagged valid or malformed."""
    parts = []
    for kind in ("museos", "bibliotecas"):
        src = source_column(SPECS[kind], "mail")
        df = read_records(spark, tables_dir, kind).select(
            F.lit(kind).alias("kind"), "file_id", "src_row", null_if_missing(src).alias("mail")
        )
        parts.append(df.where(F.col("mail").isNotNull()).withColumn("valid", mail_is_valid("mail")))
    return parts[0].unionByName(parts[1])


_MAIL_RE = r"^[^@\s]+@[^@\s.]+([.][^@\s.]+)+$"

CONTACT_VALIDATION_SQL = f"""SELECT kind, file_id, src_row, mail, regexp_full_match(trim(mail), '{_MAIL_RE}') AS valid FROM (
  SELECT 'museos' AS kind, file_id, src_row, {nt('Mail')} AS mail FROM museos_rows
  UNION ALL SELECT 'bibliotecas', file_id, src_row, {nt('mail')} FROM bibliotecas_rows) x
WHERE mail IS NOT NULL"""


def category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact category spellings grouped under one comparable form, with record counts.

    Records are first counted per exact spelling (a map-side combined
    aggregate); the Unicode normalisation then runs on the distinct
    spellings only.
    """
    parts = [read_records(spark, tables_dir, k).select(null_if_missing("categoria").alias("variant")) for k in KINDS]
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    counts = allrows.where(F.col("variant").isNotNull()).groupBy("variant").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(comparable_text("variant").alias("category_key"), "variant", "n")


def _key_sql(c: str) -> str:
    return f"lower(trim(regexp_replace(nfc_normalize({c}), '\\s+', ' ', 'g')))"


CATEGORY_VARIANTS_SQL = f"""SELECT {_key_sql('variant')} AS category_key, variant, count(*) AS n FROM (
  SELECT {nt('categoria')} AS variant FROM museos_rows UNION ALL SELECT {nt('categoria')} FROM cines_rows
  UNION ALL SELECT {nt('categoria')} FROM bibliotecas_rows) x WHERE variant IS NOT NULL GROUP BY variant"""

NORMALIZE_NAMES_SQL = f"""SELECT 'museos' AS kind, file_id, src_row, {_key_sql(nt('nombre'))} AS name_key FROM museos_rows
UNION ALL SELECT 'cines', file_id, src_row, {_key_sql(nt('nombre'))} FROM cines_rows
UNION ALL SELECT 'bibliotecas', file_id, src_row, {_key_sql(nt('nombre'))} FROM bibliotecas_rows"""


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of library records repeated within one file (equal except src_row), with copies.

    Records are first counted by a hash of their content, which keeps the texts out of that
    grouping. Only records whose hash repeats in their file are then compared by content.
    """
    df = read_records(spark, tables_dir, "bibliotecas")
    content = [c for c in df.columns if c not in ("file_id", "src_row")]
    df = df.withColumn("_hash", F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in content]))
    repeated = df.groupBy("file_id", "_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    df = df.join(repeated.select("file_id", "_hash"), ["file_id", "_hash"], "left_semi")
    g = df.groupBy("file_id", *content).agg(F.min("src_row").alias("first_src_row"), F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1).select("file_id", "first_src_row", "copies")


DUPLICATE_RECORDS_SQL = """SELECT file_id, min(src_row) AS first_src_row, count(*) AS copies FROM bibliotecas_rows
GROUP BY file_id, cod_localidad, id_provincia, id_departamento, categoria, provincia, localidad, nombre, domicilio, cp,
  cod_tel, telefono, mail, web HAVING count(*) > 1"""


def _kind_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [
        read_records(spark, tables_dir, k).select(F.lit(k).alias("kind"), int_code(source_column(SPECS[k], "cod_localidad")).alias("cod_localidad"))
        for k in KINDS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def top_localities(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The localities with most records of each kind, ties at the boundary kept.

    The window runs over the per-(kind, code) counts, one row per distinct
    code, never over the records.
    """
    counts = _kind_codes(spark, tables_dir).where(F.col("cod_localidad").isNotNull()).groupBy("kind", "cod_localidad").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("kind").orderBy(F.col("n").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


TOP_LOCALITIES_SQL = f"""WITH c AS (SELECT kind, cod_localidad, count(*) AS n FROM (
  SELECT 'museos' AS kind, {int_sql('Cod_Loc')} AS cod_localidad FROM museos_rows
  UNION ALL SELECT 'cines', {int_sql('cod_localidad')} FROM cines_rows
  UNION ALL SELECT 'bibliotecas', {int_sql('cod_localidad')} FROM bibliotecas_rows) x
  WHERE cod_localidad IS NOT NULL GROUP BY kind, cod_localidad),
r AS (SELECT kind, cod_localidad, n, CAST(rank() OVER (PARTITION BY kind ORDER BY n DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10"""


def coverage_by_locality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each kind per locality of the code list; localities without venues give 0."""
    counts = _kind_codes(spark, tables_dir).where(F.col("cod_localidad").isNotNull()).groupBy("cod_localidad").agg(
        *[F.count_if(F.col("kind") == F.lit(k)).alias(f"n_{k}") for k in KINDS]
    )
    loc = read_table(spark, tables_dir, "localidades").select("cod_localidad", "provincia", "localidad")
    j = loc.join(counts, "cod_localidad", "left")
    return j.select("cod_localidad", "provincia", "localidad", *[F.coalesce(F.col(f"n_{k}"), F.lit(0)).cast("bigint").alias(f"n_{k}") for k in KINDS])


COVERAGE_BY_LOCALITY_SQL = f"""WITH x AS (
  SELECT 'museos' AS kind, {int_sql('Cod_Loc')} AS c FROM museos_rows
  UNION ALL SELECT 'cines', {int_sql('cod_localidad')} FROM cines_rows
  UNION ALL SELECT 'bibliotecas', {int_sql('cod_localidad')} FROM bibliotecas_rows),
k AS (SELECT c, count(*) FILTER (WHERE kind = 'museos') AS m, count(*) FILTER (WHERE kind = 'cines') AS ci,
  count(*) FILTER (WHERE kind = 'bibliotecas') AS b FROM x WHERE c IS NOT NULL GROUP BY c)
SELECT l.cod_localidad, l.provincia, l.localidad, CAST(coalesce(k.m, 0) AS BIGINT) AS n_museos,
  CAST(coalesce(k.ci, 0) AS BIGINT) AS n_cines, CAST(coalesce(k.b, 0) AS BIGINT) AS n_bibliotecas
FROM localidades l LEFT JOIN k ON l.cod_localidad = k.c"""


def venue_keys(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(kind, name_key, cod_text, provincia) per record; cod_text is the trimmed locality code text."""
    parts = []
    for kind in KINDS:
        spec = SPECS[kind]
        df = read_records(spark, tables_dir, kind)
        parts.append(
            df.select(
                F.lit(kind).alias("kind"),
                *keep,
                comparable_text(null_if_missing("nombre")).alias("name_key"),
                F.trim(null_if_missing(source_column(spec, "cod_localidad"))).alias("cod_text"),
                null_if_missing("provincia").alias("provincia"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def approx_distinct_venues(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct venues (kind, name, locality code) per province, from a HyperLogLog sketch.

    The sketch is mergeable, so each task keeps one small register array
    per province and no venue key is shuffled.
    """
    keys = venue_keys(spark, tables_dir).where(F.col("name_key").isNotNull() & F.col("provincia").isNotNull())
    return keys.groupBy("provincia").agg(
        F.approx_count_distinct(F.struct("kind", "name_key", "cod_text"), rsd).cast("bigint").alias("approx_venues")
    )


APPROX_DISTINCT_VENUES_EXACT_SQL = f"""SELECT provincia, count(DISTINCT (kind, name_key, cod_text)) AS approx_venues FROM (
  SELECT 'museos' AS kind, {_key_sql(nt('nombre'))} AS name_key, trim({nt('Cod_Loc')}) AS cod_text, {nt('provincia')} AS provincia FROM museos_rows
  UNION ALL SELECT 'cines', {_key_sql(nt('nombre'))}, trim({nt('cod_localidad')}), {nt('provincia')} FROM cines_rows
  UNION ALL SELECT 'bibliotecas', {_key_sql(nt('nombre'))}, trim({nt('cod_localidad')}), {nt('provincia')} FROM bibliotecas_rows) x
WHERE name_key IS NOT NULL AND provincia IS NOT NULL GROUP BY provincia"""



def stripped_provinces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province names of the code list with every apostrophe and parenthesis removed."""
    loc = read_table(spark, tables_dir, "localidades")
    return loc.select("cod_localidad", "provincia", strip_chars("provincia").alias("stripped"))


STRIP_CHARS_SQL = "SELECT cod_localidad, provincia, translate(provincia, chr(39) || '()', '') AS stripped FROM localidades"
