"""Mapping the three venue layouts onto one canonical table.

Each source kind is described by a :class:`SourceSpec`: which headers are
renamed, which two columns form the phone number and which canonical
columns the kind lacks. :func:`conform_records` turns a record table into
canonical rows in a single ``select`` (missing tokens, renames, phone, INT
codes), so the whole mapping stays inside one generated-code stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recinto.functions.text import code_is_bad, int_code, join_phone, null_if_missing
from recinto.operators.columns import require_columns, timestamp_literal
from recinto.operators.sequence import with_sequence_id

# The canonical venue columns, in stored order.
CANONICAL_COLUMNS = (
    "cod_localidad",
    "id_provincia",
    "id_departamento",
    "categoria",
    "provincia",
    "localidad",
    "nombre",
    "domicilio",
    "cp",
    "telefono",
    "mail",
    "web",
)
CODE_COLUMNS = ("cod_localidad", "id_provincia", "id_departamento")
TEXT_COLUMNS = tuple(c for c in CANONICAL_COLUMNS if c not in CODE_COLUMNS)

DEFAULT_RUN_TS = "2024-04-09 12:00:00"


@dataclass(frozen=True)
class SourceSpec:
    kind: str
    order: int
    renames: Mapping[str, str]
    phone: tuple[str, str] | None
    absent: tuple[str, ...] = ()
    header: tuple[str, ...] = field(default=())

    def source_name(self, canonical: str) -> str:
        back = {v: k for k, v in self.renames.items()}
        return back.get(canonical, canonical)


# Headers of each publisher's CSV, in file order.
MUSEOS_HEADER = (
    "Cod_Loc", "IdProvincia", "IdDepartamento", "categoria", "provincia", "localidad", "nombre",
    "direccion", "CP", "cod_area", "telefono", "Mail", "Web",
)
CINES_HEADER = (
    "cod_localidad", "id_provincia", "id_departamento", "categoria", "provincia", "localidad", "nombre",
    "direccion", "cp", "web", "fuente", "sector", "pantallas", "butacas", "espacio_incaa",
)
BIBLIOTECAS_HEADER = (
    "cod_localidad", "id_provincia", "id_departamento", "categoria", "provincia", "localidad", "nombre",
    "domicilio", "cp", "cod_tel", "telefono", "mail", "web",
)

MUSEOS = SourceSpec(
    kind="museos",
    order=1,
    renames={
        "Cod_Loc": "cod_localidad",
        "IdProvincia": "id_provincia",
        "IdDepartamento": "id_departamento",
        "direccion": "domicilio",
        "CP": "cp",
        "Mail": "mail",
        "Web": "web",
    },
    phone=("cod_area", "telefono"),
    header=MUSEOS_HEADER,
)
CINES = SourceSpec(
    kind="cines",
    order=2,
    renames={"direccion": "domicilio"},
    phone=None,
    absent=("telefono", "mail"),
    header=CINES_HEADER,
)
BIBLIOTECAS = SourceSpec(
    kind="bibliotecas",
    order=3,
    renames={},
    phone=("cod_tel", "telefono"),
    header=BIBLIOTECAS_HEADER,
)

SPECS = {s.kind: s for s in (MUSEOS, CINES, BIBLIOTECAS)}


def source_column(spec: SourceSpec, canonical: str) -> str | None:
    """The record-table column that feeds a canonical column, or None."""
    if canonical in spec.absent:
        return None
    return spec.source_name(canonical)


def phone_column(spec: SourceSpec, raw: bool = False) -> Column:
    """The canonical phone of a kind: area, '-', number, or NULL for kinds without one."""
    if spec.phone is None:
        return F.lit(None).cast("string")
    area, number = spec.phone
    if raw:
        return join_phone(F.col(area), F.col(number))
    return join_phone(null_if_missing(area), null_if_missing(number))


def canonical_text(spec: SourceSpec, canonical: str) -> Column:
    """A canonical text column after missing tokens, as a Column over the record table."""
    if canonical == "telefono":
        return phone_column(spec)
    src = source_column(spec, canonical)
    if src is None:
        return F.lit(None).cast("string")
    return null_if_missing(src)


def conform_records(records: DataFrame, spec: SourceSpec, keep: tuple[str, ...] = ("file_id", "src_row"), with_bad_codes: bool = False) -> DataFrame:
    """Canonical venue rows of one record table, with ``kind`` and ``kind_order``.

    Codes become INT (see :func:`recinto.functions.text.int_code`); text is
    only cleared of missing tokens, never trimmed or re-cased.
    """
    needed = [c for c in (source_column(spec, n) for n in CANONICAL_COLUMNS if n != "telefono") if c]
    if spec.phone:
        needed += list(spec.phone)
    require_columns(records, needed)
    cols: list[Column] = [F.lit(spec.kind).alias("kind"), F.lit(spec.order).alias("kind_order")]
    cols += [F.col(k) for k in keep]
    for name in CANONICAL_COLUMNS:
        if name in CODE_COLUMNS:
            cols.append(int_code(source_column(spec, name)).alias(name))
        else:
            cols.append(canonical_text(spec, name).alias(name))
    if with_bad_codes:
        bad = [code_is_bad(source_column(spec, n), int_code(source_column(spec, n))).cast("int") for n in CODE_COLUMNS]
        cols.append(reduce(lambda a, b: a + b, bad).alias("bad_codes"))
    return records.select(*cols)


def union_sources(parts: list[DataFrame]) -> DataFrame:
    """Stack conformed parts by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def venue_rows(records: Mapping[str, DataFrame], keep: tuple[str, ...] = ("file_id", "src_row"), with_bad_codes: bool = False) -> DataFrame:
    """All canonical venue rows, kinds in load order, without id or stamp."""
    return union_sources(
        [conform_records(records[k], SPECS[k], keep, with_bad_codes) for k in sorted(records, key=lambda k: SPECS[k].order)]
    )


VENUE_OUTPUT = ("id", *CANONICAL_COLUMNS, "creado")


def number_venues(rows: DataFrame, start: int | Column = 1) -> DataFrame:
    """Gap-free ids in load order: kind, then file, then position in the file."""
    return with_sequence_id(rows, ["kind_order", "file_id"], "src_row", "id", start=start)


def venues_table(records: Mapping[str, DataFrame], run_ts: str | dt.datetime = DEFAULT_RUN_TS, extra: tuple[str, ...] = ()) -> DataFrame:
    """The canonical venue table: ids, the twelve columns and the load stamp."""
    rows = number_venues(venue_rows(records))
    return rows.select("id", *extra, *CANONICAL_COLUMNS, timestamp_literal(run_ts).alias("creado"))
