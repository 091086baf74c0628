"""A small hand-made deployment: three feeds, one snapshot each, and the expected outputs.

All rows are invented for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import DataFrame, SparkSession

MUSEOS_CSV = """Cod_Loc,IdProvincia,IdDepartamento,categoria,provincia,localidad,nombre,direccion,CP,cod_area,telefono,Mail,Web
66028050,66,66028,Museos,Salta,Salta,"Museo ""Norte"", sede 1",Mitre 77,A4400,0387,4370592,m1@example.org,example.org/m1
66028050,66,66028,Museos,Salta,Salta,Museo Dos,Mitre 80,A4400,,4370000,NA,
58035070,58,58035,Museos (arte),Neuquén,Neuquén,Museo Tres,Roca 1,Q8300,0299,s/d,,
,,,Museos,,,Museo Cuatro,,,011,,,
"""

CINES_CSV = """cod_localidad,id_provincia,id_departamento,categoria,provincia,localidad,nombre,direccion,cp,web,fuente,sector,pantallas,butacas,espacio_incaa
66028050,66,66028,Salas de cine,Salta,Salta,Cine Uno,Alberdi 1,4400,,F1,Privado,3,500,Si
66028050,66,66028,Salas de cine,Salta,Salta,Cine Dos,Alberdi 2,4400,,F1,Privado,2,,No
58035070,58,58035,Salas de cine,Neuquén,Neuquén,Cine Tres,Roca 3,8300,,F1,Público,1,,SI
38021060,38,38021,Salas de cine,Jujuy,Jujuy,Cine Cuatro,Belgrano 4,4600,,F2,Privado,1,120,
,,,Salas de cine,,,Cine Cinco,,1000,,F2,Privado,9,900,Si
"""

BIBLIOTECAS_CSV = """cod_localidad,id_provincia,id_departamento,categoria,provincia,localidad,nombre,domicilio,cp,cod_tel,telefono,mail,web
66028050,66,66028,Bibliotecas Populares,Salta,Salta,Biblioteca Uno,Caseros 1,A4400,0387,0421000,,
66028050,66,66028,Bibliotecas Populares,Salta,Salta,Biblioteca Uno,Caseros 1,A4400,0387,0421000,,
"""

FILE_IDS = {"museos": 1, "cines": 2, "bibliotecas": 3}


def records(spark: SparkSession, kind: str, text: str, file_id: int) -> DataFrame:
    """Record-table rows (all text, empty field NULL) from CSV text."""
    rows = list(csv.reader(io.StringIO(text)))
    header, body = rows[0], rows[1:]
    data = [(file_id, i, *[v if v != "" else None for v in r]) for i, r in enumerate(body, start=1)]
    schema = "file_id bigint, src_row bigint, " + ", ".join(f"`{h}` string" for h in header)
    return spark.createDataFrame(data, schema)


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    feeds = spark.createDataFrame(
        [(1, "museos", "museos", "file:///nowhere/museos.csv", True),
         (2, "cines", "cines", "file:///nowhere/cines.csv", True),
         (3, "bibliotecas", "bibliotecas", "file:///nowhere/bibliotecas.csv", True)],
        "feed_id bigint, kind string, name string, url string, enabled boolean",
    )
    day = dt.date(2024, 4, 9)
    ts = dt.datetime(2024, 4, 9, 10, 0, 0)
    landed = spark.createDataFrame(
        [(FILE_IDS[k], fid, k, day, ts, f"/data/landing/{k}/Abril-2024/{k}-09-04-2024.csv", ts, 200, "text/csv", 100)
         for fid, k in ((1, "museos"), (2, "cines"), (3, "bibliotecas"))],
        "file_id bigint, feed_id bigint, kind string, fetch_day date, fetched_at timestamp_ntz, path string, "
        "modified_at timestamp_ntz, http_status int, content_type string, n_bytes bigint",
    )
    return {
        "feeds": feeds,
        "landed_files": landed,
        "museos_rows": records(spark, "museos", MUSEOS_CSV, 1),
        "cines_rows": records(spark, "cines", CINES_CSV, 2),
        "bibliotecas_rows": records(spark, "bibliotecas", BIBLIOTECAS_CSV, 3),
    }


EXPECTED_VENUES = [
    (1, 'Museo "Norte", sede 1', "0387-4370592", "m1@example.org"),
    (2, "Museo Dos", None, None),
    (3, "Museo Tres", "0299-s/d", None),
    (4, "Museo Cuatro", None, None),
    (5, "Cine Uno", None, None),
    (6, "Cine Dos", None, None),
    (7, "Cine Tres", None, None),
    (8, "Cine Cuatro", None, None),
    (9, "Cine Cinco", None, None),
    (10, "Biblioteca Uno", "0387-0421000", None),
    (11, "Biblioteca Uno", "0387-0421000", None),
]

EXPECTED_CINES = [
    ("Jujuy", 1, 120, None),
    ("Neuquén", 1, 0, 0),
    ("Salta", 5, 500, 1),
]

EXPECTED_INDICADORES = [
    "Bibliotecas Populares|2",
    "Museos|3",
    "Museos arte|1",
    "Salas de cine|5",
    "Bibliotecas Populares, Salta|2",
    "Museos, Salta|2",
    "Museos arte, Neuquén|1",
    "Salas de cine, Jujuy|1",
    "Salas de cine, Neuquén|1",
    "Salas de cine, Salta|2",
]
