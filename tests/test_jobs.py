"""Jobs on built tables and on the shared test tables: golden outputs, rules, ids, loads and merges."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from recinto.operators.conform import BIBLIOTECAS_HEADER
from recinto.operators.sequence import with_sequence_id
from recinto.plans import entities, files, indicators, quality, venues
from tests import golden
from tests.brute import union_find_entities
from tests.conftest import tables, write_tables
from tests.oracle import duck_rows


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), golden.golden_tables(spark))


def test_golden_venue_table(spark, golden_dir):
    df = venues.venues(spark, golden_dir)
    got = [(r.id, r.nombre, r.telefono, r.mail) for r in df.orderBy("id").collect()]
    assert got == golden.EXPECTED_VENUES
    first = df.where("id = 1").collect()[0]
    assert (first.cp, first.cod_localidad, first.creado) == ("A4400", 66028050, dt.datetime(2024, 4, 9, 12))
    cinco = df.where("id = 9").collect()[0]
    assert cinco.provincia is None and cinco.cod_localidad is None


def test_golden_indicators_in_published_order(spark, golden_dir):
    rows = indicators.ordered_indicators(spark, golden_dir).orderBy("position").collect()
    assert [f"{r.descripcion}|{r.cant_registros}" for r in rows] == golden.EXPECTED_INDICADORES
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_category_total_equals_details_plus_null_provinces(spark):
    d = tables("sf0.01")
    grains = indicators.multi_grain(spark, d)
    totals = {r.categoria: r.n for r in grains.where("is_total").collect()}
    details = {r.categoria: r.s for r in grains.where("NOT is_total").groupBy("categoria").agg(F.sum("n").alias("s")).collect()}
    rows = venues.venues(spark, d)
    nulls = {r.categoria: r.c for r in rows.where("provincia IS NULL AND categoria IS NOT NULL").groupBy("categoria").agg(F.count("*").alias("c")).collect()}
    for cat, total in totals.items():
        assert total == details.get(cat, 0) + nulls.get(cat, 0)


def _brute_ids(rows):
    ordered = sorted(rows, key=lambda r: (r[0], r[1] if r[1] is not None else float("-inf")))
    return [(g, p) for g, p, _ in ordered]


@pytest.mark.parametrize("positions", ["dense", "sparse"])
def test_sequence_ids_are_gap_free_and_partition_independent(spark, positions):
    if positions == "dense":
        data = [(f, p, f"r{f}-{p}") for f in (3, 1, 2) for p in range(1, 8)]
    else:
        # gaps, repeated positions (copies) and a missing position
        data = [(1, p, "x") for p in (1, 2, 2, 5, 9, 9, 9)] + [(2, None, "y"), (2, 4, "z"), (3, 1, "w")]
    df = spark.createDataFrame(data, "g bigint, p bigint, v string")
    results = []
    for parts in (1, 5):
        out = with_sequence_id(df.repartition(parts), ["g"], "p", bucket_rows=2).collect()
        ids = sorted(r.id for r in out)
        assert ids == list(range(1, len(data) + 1))
        results.append(sorted((r.id, r.g, r.p) for r in out))
        by_id = sorted(out, key=lambda r: r.id)
        assert [(r.g, r.p) for r in by_id] == _brute_ids(data)
    assert results[0] == results[1]


def test_sequence_offsets_carry_over_between_sorted_partitions(spark):
    data = [(g, p) for g in range(40) for p in range(1, 2 + g % 3)]
    df = spark.createDataFrame(data, "g bigint, p bigint")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # otherwise a table this small is sorted in one partition
    try:
        out = with_sequence_id(df, ["g"], "p").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert [(r.g, r.p) for r in sorted(out, key=lambda r: r.id)] == data
    assert sorted(r.id for r in out) == list(range(1, len(data) + 1))


def test_venue_ids_follow_kind_file_position(spark):
    d = tables("sf0.001")
    out = venues.union_sources(spark, d)
    with_ids = venues.venues(spark, d).select("id").orderBy("id").collect()
    assert [r.id for r in with_ids] == list(range(1, out.count() + 1))


def test_code_consistency_reasons(spark, tmp_path):
    loc = spark.createDataFrame(
        [(2007010, 2, 2007, "Prov A", "Dep A", "Loc A"), (6028040, 6, 6028, "Prov B", "Dep B", "Loc B")],
        "cod_localidad int, id_provincia int, id_departamento int, provincia string, departamento string, localidad string",
    )
    cols = ["cod_localidad", "id_provincia", "id_departamento", "categoria", "provincia", "localidad", "nombre", "domicilio", "cp", "cod_tel", "telefono", "mail", "web"]
    recs = [(9, 1, "2007010", "2", "2007"), (9, 2, "99999999", "2", "2007"), (9, 3, "2007010", "2", "6028"), (9, 4, "2007010", "6", "2007"),
            (9, 5, " 2007010.0 ", "02", "2007"), (9, 6, None, "9", "9"), (9, 7, "abc", "2", "2007")]
    data = [(f, s, c, p, dpt, *([None] * (len(cols) - 3))) for f, s, c, p, dpt in recs]
    bib = spark.createDataFrame(data, "file_id bigint, src_row bigint, " + ", ".join(f"{c} string" for c in cols))
    d = write_tables(spark, str(tmp_path), {"localidades": loc, "bibliotecas_rows": bib})
    got = {r.src_row: r.reason for r in quality.code_consistency(spark, d).collect()}
    assert got == {2: "unknown_locality", 3: "department_mismatch", 4: "province_mismatch"}


def test_newest_files_keep_ties_and_late_relandings(spark):
    listing = spark.createDataFrame(
        [("/data/landing/a/2024-1/a-1-1-2024.csv", dt.datetime(2024, 5, 1), 10),
         ("/data/landing/a/2024-3/a-1-3-2024.csv", dt.datetime(2024, 3, 1), 10),
         ("/data/landing/b/x/b-1.csv", dt.datetime(2024, 2, 1), 10),
         ("/data/landing/b/x/b-2.csv", dt.datetime(2024, 2, 1), 10)],
        "path string, modified_at timestamp_ntz, n_bytes bigint",
    )
    got = sorted((r.source, r.path) for r in files.latest_in_listing(listing).collect())
    assert got == [("a", "/data/landing/a/2024-1/a-1-1-2024.csv"), ("b", "/data/landing/b/x/b-1.csv"), ("b", "/data/landing/b/x/b-2.csv")]
    empty = listing.limit(0)
    assert files.latest_in_listing(empty).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_entities_match_union_find(spark, scale):
    d = tables(scale)
    got = {(r.kind, r.file_id, r.src_row): r.entity_id for r in entities.venue_entity_resolution(spark, d).collect()}
    keys = entities.link_keys(spark, d).select("kind", "file_id", "src_row", "mail_key", "phone_key", "place_name", "place_cod").collect()
    assert got == union_find_entities([tuple(r) for r in keys])


def test_approx_distinct_within_five_percent(spark):
    d = tables("sf0.01")
    _, exact = duck_rows(quality.APPROX_DISTINCT_VENUES_EXACT_SQL, d)
    exact = dict(exact)
    got = {r.provincia: r.approx_venues for r in quality.approx_distinct_venues(spark, d).collect()}
    assert set(got) == set(exact)
    for p, n in exact.items():
        assert abs(got[p] - n) <= 0.05 * n


def test_global_positions_follow_a_distributed_sort(spark):
    from recinto.operators.sequence import with_global_position

    keys = [(f"k{(i * 7919) % 1000:04d}", i % 3) for i in range(1000)]
    df = spark.createDataFrame(keys, "a string, b int").repartition(7)
    out = with_global_position(df, [F.col("b").desc(), F.col("a").asc()], "pos").collect()
    expected = sorted(keys, key=lambda r: (-r[1], r[0]))
    assert [(r.a, r.b) for r in sorted(out, key=lambda r: r.pos)] == expected
    assert sorted(r.pos for r in out) == list(range(1, 1001))


def _final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _shuffle_keys(df):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]


def test_records_are_counted_by_hash_before_their_texts_are_grouped(spark):
    keys = _shuffle_keys(quality.duplicate_records(spark, tables("sf0.01")))
    assert any("_hash#" in line and "nombre#" not in line for line in keys)


def test_repeated_records_are_told_apart_by_nulls_and_text(spark, scratch):
    columns = ["file_id", "src_row", *BIBLIOTECAS_HEADER]
    record = lambda file_id, row, web: (file_id, row, *["x"] * (len(BIBLIOTECAS_HEADER) - 1), web)
    rows = [record(1, 1, None), record(1, 2, ""), record(1, 3, None), record(1, 4, "a"), record(2, 1, "a"), record(2, 5, ""), record(2, 3, ""), record(2, 4, "")]
    schema = "file_id long, src_row long, " + ", ".join(f"{c} string" for c in columns[2:])
    write_tables(spark, scratch, {"bibliotecas_rows": spark.createDataFrame(rows, schema)})
    assert sorted(tuple(r) for r in quality.duplicate_records(spark, scratch).collect()) == [(1, 1, 2), (2, 3, 3)]
