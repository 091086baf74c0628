"""SQL fragments shared by the reference queries that state what the jobs return.

The reference queries run in DuckDB over the same Parquet tables and serve
as executable specifications in the test suite. They favour plain
statements (a global ``row_number``, for example) over the distributed
plans the jobs use.
"""

from __future__ import annotations

from recinto.functions.text import MISSING_TOKENS

TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def nt(c: str) -> str:
    """The column with missing-value markers as NULL."""
    return f"(CASE WHEN {c} IN ({TOKENS_SQL}) THEN NULL ELSE {c} END)"


def int_sql(c: str) -> str:
    """Text code to INT: trimmed decimal, rounded half away from zero, NULL otherwise."""
    t = f"trim({nt(c)})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]*)?') "
        f"THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,9))) AS INTEGER) END)"
    )


def num_sql(c: str) -> str:
    """Trimmed numeric text as a decimal, NULL otherwise."""
    t = f"trim({nt(c)})"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]*)?') THEN TRY_CAST({t} AS DECIMAL(38,9)) END)"


def phone_sql(area: str, number: str) -> str:
    """Area code, '-', number after missing tokens; NULL when either is missing."""
    return f"({nt(area)} || '-' || {nt(number)})"


def museos_sql(extra: str = "") -> str:
    """Canonical rows of the museum records."""
    return f"""SELECT 'museos' AS kind, 1 AS kind_order, file_id, src_row,
    {int_sql('Cod_Loc')} AS cod_localidad, {int_sql('IdProvincia')} AS id_provincia,
    {int_sql('IdDepartamento')} AS id_departamento, {nt('categoria')} AS categoria,
    {nt('provincia')} AS provincia, {nt('localidad')} AS localidad, {nt('nombre')} AS nombre,
    {nt('direccion')} AS domicilio, {nt('CP')} AS cp, {phone_sql('cod_area', 'telefono')} AS telefono,
    {nt('Mail')} AS mail, {nt('Web')} AS web{extra}
  FROM museos_rows"""


def cines_sql(extra: str = "") -> str:
    """Canonical rows of the cinema records."""
    return f"""SELECT 'cines' AS kind, 2 AS kind_order, file_id, src_row,
    {int_sql('cod_localidad')} AS cod_localidad, {int_sql('id_provincia')} AS id_provincia,
    {int_sql('id_departamento')} AS id_departamento, {nt('categoria')} AS categoria,
    {nt('provincia')} AS provincia, {nt('localidad')} AS localidad, {nt('nombre')} AS nombre,
    {nt('direccion')} AS domicilio, {nt('cp')} AS cp, CAST(NULL AS VARCHAR) AS telefono,
    CAST(NULL AS VARCHAR) AS mail, {nt('web')} AS web{extra}
  FROM cines_rows"""


def bibliotecas_sql(extra: str = "") -> str:
    """Canonical rows of the library records."""
    return f"""SELECT 'bibliotecas' AS kind, 3 AS kind_order, file_id, src_row,
    {int_sql('cod_localidad')} AS cod_localidad, {int_sql('id_provincia')} AS id_provincia,
    {int_sql('id_departamento')} AS id_departamento, {nt('categoria')} AS categoria,
    {nt('provincia')} AS provincia, {nt('localidad')} AS localidad, {nt('nombre')} AS nombre,
    {nt('domicilio')} AS domicilio, {nt('cp')} AS cp, {phone_sql('cod_tel', 'telefono')} AS telefono,
    {nt('mail')} AS mail, {nt('web')} AS web{extra}
  FROM bibliotecas_rows"""


# All canonical venue rows with kind, file_id and src_row, before ids.
VENUE_ROWS_SQL = f"""{museos_sql()}
UNION ALL
{cines_sql()}
UNION ALL
{bibliotecas_sql()}"""

CANONICAL_SQL = (
    "cod_localidad, id_provincia, id_departamento, categoria, provincia, localidad, nombre, "
    "domicilio, cp, telefono, mail, web"
)


def bad_code_sql(code: str) -> str:
    """A code present in the source that does not conform to INT."""
    return f"({nt(code)} IS NOT NULL AND {int_sql(code)} IS NULL)"


def _bad(codes: tuple[str, str, str]) -> str:
    return ", " + " OR ".join(bad_code_sql(c) for c in codes) + " AS bad"


# Venue rows with a flag for codes that did not conform.
VENUE_ROWS_SQL_WITH_BAD = f"""{museos_sql(_bad(('Cod_Loc', 'IdProvincia', 'IdDepartamento')))}
UNION ALL
{cines_sql(_bad(('cod_localidad', 'id_provincia', 'id_departamento')))}
UNION ALL
{bibliotecas_sql(_bad(('cod_localidad', 'id_provincia', 'id_departamento')))}"""

_TEXTS = ("categoria", "provincia", "localidad", "nombre", "domicilio", "cp", "telefono", "mail", "web")
# Any text column over 200 characters once trailing spaces are dropped.
TOO_LONG_SQL = "(" + " OR ".join(f"coalesce(length(rtrim({c})) > 200, false)" for c in _TEXTS) + ")"
