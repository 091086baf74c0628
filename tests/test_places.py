"""Locality codes by name, monthly counts, contacts and ranged database reads, on built rows with stated results."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from recinto.plans import contacts, localities
from recinto.streaming import jobs as streams
from tests import golden
from tests.conftest import write_tables


def test_plain_names_ignore_case_accents_and_unicode_form():
    assert localities.plain_name("  CAÑUELAS   Güer ") == localities.plain_name("cañuelas guer") == "canuelas guer"
    assert localities.plain_name("O'Higgins") != localities.plain_name("OHiggins")


@pytest.fixture(scope="module")
def two_snapshots(spark, tmp_path_factory):
    """The built museum file of 9 April, and one of 2 June: the first museum moved its phone, the second left."""
    t = golden.golden_tables(spark)
    later = t["museos_rows"].where("src_row IN (1, 3)").withColumn("file_id", F.lit(9).cast("bigint"))
    lost = F.when(F.col("src_row") != 1, F.col("telefono"))
    later = later.withColumn("telefono", lost).withColumn("direccion", F.lit("Nueva 1")).withColumn("Cod_Loc", F.lit("66028050"))
    t["museos_rows"] = t["museos_rows"].unionByName(later)
    landed = t["landed_files"].where("file_id = 1").withColumn("file_id", F.lit(9).cast("bigint"))
    t["landed_files"] = t["landed_files"].unionByName(landed.withColumn("fetch_day", F.lit(dt.date(2024, 6, 2))))
    t["localidades"] = spark.createDataFrame(
        [(66028050, 66, "SALTA", "salta"), (1, 58, "Neuquen", "Neuquén"), (2, 58, "Neuquén", "NEUQUEN")],
        "cod_localidad int, id_provincia int, provincia string, localidad string",
    )
    return write_tables(spark, str(tmp_path_factory.mktemp("places")), t)


def test_monthly_counts_follow_the_snapshot_shown_on_each_day(spark, two_snapshots):
    rows = localities.monthly_venue_counts(spark, two_snapshots).collect()
    assert len(rows) == 12 * 3 * 2
    got = {r.month_end.month: (r.n_venues, r.change) for r in rows if r.kind == "museos" and r.id_provincia == 66}
    assert [got[m] for m in (1, 3, 4, 5, 6, 7)] == [(0, 0), (0, 0), (2, 2), (2, 0), (1, -1), (1, 0)]


def test_contacts_keep_what_older_snapshots_had(spark, two_snapshots):
    got = {r.nombre: r for r in contacts.contact_directory(spark, two_snapshots).where("feed_id = 1").collect()}
    assert set(got) == {'Museo "Norte", sede 1', "Museo Tres"}
    first = got['Museo "Norte", sede 1']
    assert (first.domicilio, first.telefono, first.mail) == ("Nueva 1", "0387-4370592", "m1@example.org")


def test_codes_are_found_only_where_one_locality_has_the_names(spark, two_snapshots):
    got = {(r.kind, r.file_id, r.src_row): (r.found_code, r.candidates) for r in localities.fill_locality_codes(spark, two_snapshots).collect()}
    assert got[("museos", 1, 3)] == (None, 2)
    assert got[("museos", 1, 4)] == (None, 0)
    assert ("museos", 1, 1) not in got


def test_newest_file_stream_of_empty_files_has_no_rows(spark, scratch):
    landed = golden.golden_tables(spark)["landed_files"].withColumn("n_bytes", F.lit(0).cast("bigint"))
    d = write_tables(spark, scratch, {"landed_files": landed})
    assert streams.latest_snapshots_stream(spark, d).count() == 0
