"""CSV export per province, column completeness and listing survival, on built rows with stated results."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from recinto.plans import export, snapshots
from tests import golden
from tests.conftest import write_tables

# Made-up names that a careless CSV writer would change.
ODD_NAMES = ['a,b', 'say "x"', " lead", "trail ", "two\nlines", "one\rreturn", "# no comment", "back\\slash", "\\", "ñandú\t1", "'", "a\r\nb"]


@pytest.fixture
def odd_tables(spark, scratch):
    t = golden.golden_tables(spark)
    first = t["museos_rows"].where("src_row = 1").drop("src_row", "nombre", "IdProvincia")
    names = spark.createDataFrame(
        [(i + 1, n, None if i % 3 == 0 else str(i % 3)) for i, n in enumerate(ODD_NAMES)], "src_row bigint, nombre string, IdProvincia string"
    )
    t["museos_rows"] = first.crossJoin(names).select(t["museos_rows"].columns)
    return write_tables(spark, scratch, t)


def test_export_of_no_venues_has_no_files(spark, scratch):
    t = golden.golden_tables(spark)
    t["feeds"] = t["feeds"].withColumn("enabled", F.lit(False))
    assert export.export_province_csv(spark, write_tables(spark, scratch, t)).collect() == []


@pytest.fixture
def museum_snapshots(spark, scratch):
    """A museum feed on four days: A is there from the start, B for 10 days, C from day 10 on, D on day 10 only."""
    t = golden.golden_tables(spark)
    base, landed = t["museos_rows"].where("src_row = 1").drop("file_id", "src_row", "nombre", "Mail"), t["landed_files"].where("file_id = 1")
    listed = {101: (0, "A"), 102: (10, "ABCD"), 103: (20, "ABC"), 104: (30, "AC")}
    rows = [(f, i + 1, n, None if n == "B" else "x@example.org") for f, (_, names) in listed.items() for i, n in enumerate(names)]
    names = spark.createDataFrame(rows, "file_id bigint, src_row bigint, nombre string, Mail string")
    days = spark.createDataFrame([(f, dt.date(2024, 1, 1) + dt.timedelta(d)) for f, (d, _) in listed.items()], "file_id bigint, fetch_day date")
    museums = base.crossJoin(names).select(t["museos_rows"].columns)
    files = landed.drop("file_id", "fetch_day").crossJoin(days).select(t["landed_files"].columns)
    return write_tables(spark, scratch, t | {"museos_rows": museums, "landed_files": files})


def test_survival_counts_open_listings_as_at_risk_only(spark, museum_snapshots):
    rows = sorted(snapshots.listing_survival(spark, museum_snapshots).collect())
    assert [(r.kind, r.days, r.at_risk, r.ended) for r in rows] == [("museos", 0, 3, 1), ("museos", 10, 2, 1), ("museos", 20, 1, 0)]
    assert [r.still_listed for r in rows] == pytest.approx([2 / 3, 1 / 3, 1 / 3])


def test_completeness_compares_with_the_previous_file(spark, museum_snapshots):
    rows = snapshots.snapshot_completeness(spark, museum_snapshots).collect()
    assert len(rows) == 4 * 12
    mail = {r.file_id: (r.n_records, r.n_missing, r.change) for r in rows if r.column_name == "mail"}
    assert mail == {101: (1, 0, None), 102: (4, 1, 0.25), 103: (3, 1, 1 / 3 - 0.25), 104: (2, 0, -1 / 3)}
