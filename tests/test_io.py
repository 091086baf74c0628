"""Parsing, landing, fetching, streaming with restarts, JDBC publishing and the classifier."""

from __future__ import annotations

import io
import os
import tracemalloc

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from recinto.functions.text import decimal_amount, mail_is_valid
from recinto.operators.conform import SPECS
from recinto.plans import classify, files, landing, venues
from recinto.sources import landing as land
from recinto.sources import payloads as payload_files
from recinto.sources.payloads import TYPES, RECORD_COLUMNS, column_ranks, header_drift, infer_columns, parse_csv_text, parse_payload_rows
from recinto.sources.segments import csv_segments
from recinto.sources.storage import new_file, open_file
from tests import golden
from tests.conftest import tables, write_tables

# A made-up cinema file with the dirt publishers produce: byte-order mark,
# CRLF and LF line ends, lower-case and extra header names, blank lines,
# quoted commas, newlines and doubled quotes, short and over-long rows,
# missing-value markers and no final newline.
DIRTY_CINES = (
    "\ufeffCOD_LOCALIDAD,id_provincia,id_departamento,categoria,provincia,localidad,nombre,direccion,cp,web,fuente,sector,pantallas,butacas,espacio_incaa,Observaciones\r\n"
    '2007010,2,2007,Salas de cine,Ciudad Capital,Ciudad Capital,"Cine ""Sol"", sala 1",Mitre 1,0440,,F,P,3,s/d, Si,nota\r\n'
    "\r\n"
    '2007010,2,2007,Salas de cine,Ciudad Capital,Ciudad Capital,"Cine\nDos",Mitre 2,NA,,F,P,3.0,120,SI,\n'
    "2007010,2,2007,Salas de cine,Ciudad Capital,Ciudad Capital,Cine Tres,Mitre 3\n"
    "1,2,3,4,5,6,7,8,9,10,11,12,13,14,15,16,17\n"
    "2007010,2,2007,Salas de cine,Ciudad Capital,Ciudad Capital,Cine Cinco,Mitre 5,,,F,P,1,10,No,"
)


def test_parse_csv_handles_publisher_dirt():
    text = DIRTY_CINES[1:]  # the reader drops the byte-order mark before parsing
    out = list(parse_csv_text(text))
    assert [(r[0], r[2]) for r in out] == [(1, "ok"), (2, "ok"), (3, "ok"), (4, "too_many_fields"), (5, "ok")]
    rec = {r[0]: dict(zip(RECORD_COLUMNS, r[1], strict=True)) for r in out}
    assert rec[1]["nombre"] == 'Cine "Sol", sala 1' and rec[1]["cp"] == "0440" and rec[1]["espacio_incaa"] == " Si"
    assert rec[1]["cod_localidad"] == "2007010" and rec[1]["butacas"] == "s/d"
    assert rec[2]["nombre"] == "Cine\nDos" and rec[2]["cp"] is None and rec[2]["pantallas"] == "3.0"
    assert rec[3]["direccion"] == "Mitre 3" and rec[3]["cp"] is None and rec[3]["espacio_incaa"] is None
    assert rec[5]["web"] is None and rec[5]["espacio_incaa"] == "No"


def test_parsing_a_batch_takes_memory_for_one_segment_only():
    segment = "nombre,web\n" + "\n".join(f"Museo {i},w{i}" for i in range(20_000)) + "\n"
    content = segment.encode()

    def peak(n):
        batch = pa.RecordBatch.from_pydict({"file_id": [*range(n)], "kind": ["museos"] * n, "segment": pa.array([0] * n, pa.int32()), "content": [content] * n})
        tracemalloc.start()
        assert sum(out.num_rows for out in payload_files._parse_batches(iter([batch]))) == 20_000 * n
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return size

    assert peak(8) < peak(1) + len(content)


def test_parse_payload_rows_and_header_drift(spark):
    museos_hdr = ",".join(h.lower() for h in golden.MUSEOS_CSV.splitlines()[0].split(","))
    museos = (museos_hdr + "\n" + "\n".join(golden.MUSEOS_CSV.splitlines()[1:])).encode()
    bib = "\n".join(golden.BIBLIOTECAS_CSV.splitlines()).replace(",web\n", "\n").encode()
    payloads = spark.createDataFrame(
        [(11, "cines", DIRTY_CINES.encode()), (12, "museos", museos), (13, "bibliotecas", bib)], "file_id bigint, kind string, content binary"
    )
    parsed = parse_payload_rows(payloads).collect()
    by_file = {}
    for r in parsed:
        by_file.setdefault(r.file_id, []).append(r)
    assert len(by_file[11]) == 5 and sum(r.status == "too_many_fields" for r in by_file[11]) == 1
    norte = [r for r in by_file[12] if r.src_row == 1][0]
    assert norte.nombre == 'Museo "Norte", sede 1' and norte.cod_area == "0387" and norte.mail == "m1@example.org"
    drift = {r.file_id: r for r in header_drift(payloads).collect()}
    assert drift[11].extra == "COD_LOCALIDAD,Observaciones" and drift[11].missing == "cod_localidad" and not drift[11].case_only
    assert drift[12].case_only and drift[12].missing.startswith("Cod_Loc")
    assert (drift[13].missing, drift[13].extra, drift[13].case_only) == ("web", "", False)
    both = spark.createDataFrame([(1, "museos", (",".join(SPECS["museos"].header) + ",mail\n").encode())], payloads.schema)
    assert tuple(header_drift(both).first())[2:] == ("", "mail", True)


def test_parse_payloads_job_quarantines_long_rows(spark, scratch):
    d = tables("sf0.01")
    q = os.path.join(scratch, "q")
    recs = landing.parse_payloads(spark, d, quarantine_path=q)
    assert recs.count() > 0
    assert recs.select("file_id", "src_row").distinct().count() == recs.count()
    quarantined = spark.read.parquet(q)
    assert set(quarantined.columns) >= {"file_id", "src_row"}
    pending = {r.file_id for r in landing.pending_payloads(spark, d).select("file_id").collect()}
    assert {r.file_id for r in recs.select("file_id").distinct().collect()} <= pending


def test_failed_fetches_flags_error_pages_and_empty_files(spark):
    got = {r.file_id: r.reason for r in files.failed_fetches(spark, tables("sf0.01")).collect()}
    landed = {r.file_id: r for r in spark.read.parquet(os.path.join(tables("sf0.01"), "landed_files.parquet")).collect()}
    for fid, reason in got.items():
        r = landed[fid]
        assert reason == ("bad_status" if r.http_status != 200 else "empty" if r.n_bytes == 0 else "html_body")
    assert all(landed[f].http_status != 200 for f in got if got[f] == "bad_status")


def test_html_body_detection(spark):
    df = spark.createDataFrame([(b"  \n<!DOCTYPE html>",), (b"<HTML>",), (b"a,b\n1,2",), (b"",), (b" " * 5000 + b"<p>",)], "content binary")
    got = [r.h for r in df.select(files.html_body(F.col("content")).alias("h")).collect()]
    assert got == [True, True, False, False, True]


def _landing_tables(spark, scratch):
    t = golden.golden_tables(spark)
    landed = t["landed_files"]
    extra = spark.createDataFrame(
        [(4, 2, "cines", *tuple(landed.collect()[1])[3:5], "/data/landing/cines/2024-5/cines-1-5-2024.csv", tuple(landed.collect()[1])[6], 404, "text/html", 20),
         (5, 2, "cines", *tuple(landed.collect()[1])[3:5], "/data/landing/cines/2024-6/cines-1-6-2024.csv", tuple(landed.collect()[1])[6], 200, "text/csv", 0)],
        landed.schema,
    )
    payloads = spark.createDataFrame(
        [(1, golden.MUSEOS_CSV.encode()), (4, b"<html>404</html>"), (5, b"")], "file_id bigint, content binary"
    )
    return write_tables(spark, scratch, {"landed_files": landed.unionByName(extra), "payloads": payloads, "feeds": t["feeds"]})


def test_land_snapshots_writes_exact_bytes_and_replaces_on_rerun(spark, scratch):
    d = _landing_tables(spark, os.path.join(scratch, "tables"))
    root = os.path.join(scratch, "landing")
    receipts = {r.file_id: r for r in landing.land_snapshots(spark, d, landing_root=root).collect()}
    assert set(receipts) == {1, 5}
    assert receipts[1].source == "museos" and receipts[1].path == f"{root}/museos/Abril-2024/museos-09-04-2024.csv"
    with open(receipts[1].path, "rb") as f:
        assert f.read() == golden.MUSEOS_CSV.encode()
    assert receipts[5].n_bytes == 0 and os.path.getsize(receipts[5].path) == 0
    with open(receipts[1].path, "wb") as f:
        f.write(b"stale")
    again = {r.file_id: r for r in landing.land_snapshots(spark, d, landing_root=root).collect()}
    with open(again[1].path, "rb") as f:
        assert f.read() == golden.MUSEOS_CSV.encode()
    names = [n for _, _, fs in os.walk(root) for n in fs]
    assert not [n for n in names if n.endswith(".tmp")]
    listed = {r.path.replace("file:", ""): r.n_bytes for r in land.list_files(spark, root).collect()}
    assert listed == {receipts[1].path: len(golden.MUSEOS_CSV.encode())}


def test_fetch_sources_reports_a_status_per_source(spark, scratch):
    good = os.path.join(scratch, "museos.csv")
    with open(good, "wb") as f:
        f.write(golden.MUSEOS_CSV.encode())
    manifest = spark.createDataFrame(
        [(1, "museos", f"file://{good} ", True), (2, "cines", f"file://{scratch}/missing.csv", True), (3, "bibliotecas", None, True), (4, "off", "file:///x", False)],
        "feed_id bigint, name string, url string, enabled boolean",
    )
    d = write_tables(spark, os.path.join(scratch, "t"), {"feeds": manifest})
    got = {r.feed_id: r for r in landing.fetch_sources(spark, d, timeout=2, attempts=2).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].status == "ok" and got[1].attempts == 1 and got[1].n_bytes == len(golden.MUSEOS_CSV.encode())
    with open_file(got[1].path) as f:
        assert f.read() == golden.MUSEOS_CSV.encode()
    assert got[2].status == "error" and got[2].attempts == 2 and got[2].path is None
    assert got[3].status == "error" and got[3].error == "no url"


def test_fetch_retries_server_errors_only(scratch):
    calls, target = {"n": 0}, os.path.join(scratch, "a.csv")

    def flaky(url, timeout):
        calls["n"] += 1
        return (503, io.BytesIO(b"busy")) if calls["n"] == 1 else (200, io.BytesIO(b"a,b\n"))

    r = land.fetch_with_retry("http://feed.invalid/a.csv", target, flaky, 1.0, 3, 0.0)
    assert (r["status"], r["attempts"], r["path"], r["n_bytes"]) == ("ok", 2, target, 4)
    r = land.fetch_with_retry("http://feed.invalid/b.csv", target, lambda u, t: (404, io.BytesIO(b"<html>")), 1.0, 3, 0.0)
    assert (r["status"], r["attempts"], r["http_status"], r["path"]) == ("http_error", 1, 404, None)
    with open(target, "rb") as f:
        assert f.read() == b"a,b\n"


def test_responses_are_saved_in_parts_and_broken_ones_leave_no_file(scratch):
    class Body(io.RawIOBase):
        """A made-up response of 40 MB that is never held whole; ``length`` is what is still to come."""

        def __init__(self, length):
            self.sent, self.largest, self.length = 0, 0, length

        def read(self, size=-1):
            self.largest = max(self.largest, size if size >= 0 else 1 << 60)
            part = b"x" * min(size, (40 << 20) - self.sent)
            self.sent, self.length = self.sent + len(part), self.length - len(part)
            return part

    whole, broken = Body(40 << 20), Body(41 << 20)
    path = os.path.join(scratch, "whole.csv")
    assert land.save_body(whole, path) == os.path.getsize(path) == 40 << 20 and whole.largest == land.PART_BYTES
    with pytest.raises(ConnectionError):
        land.save_body(broken, os.path.join(scratch, "broken.csv"))
    assert os.listdir(scratch) == ["whole.csv"]


def _split_table(spark, src_dir, dst_dir, name, key, first):
    """Copy table ``name`` into ``dst_dir/name.parquet/`` as two files; only the first part now."""
    df = spark.read.parquet(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    df.where(first).coalesce(1).write.mode("append").parquet(folder)
    return df.where(~first), folder


def test_classifier_beats_the_majority_class_on_held_out_rows(spark):
    d = tables("sf0.01")
    acc = classify.held_out_accuracy(spark, d)
    rows = classify.labelled_records(spark, d)
    canonical = classify.canonical_categories(rows)
    counts = rows.where(F.col("category_key").isin(*canonical)).groupBy("category_key").count().collect()
    majority = max(r["count"] for r in counts) / sum(r["count"] for r in counts)
    assert acc > majority and acc >= 0.75
    out = classify.category_classifier(spark, d)
    assert "cine club" in canonical  # one record in 200 at most
    assert out.where(F.col("categoria").isNotNull()).count() == 0
    assert out.count() > 0
    assert out.where(F.col("predicted_category").isin(*canonical)).count() == out.count()


def _feed_files(spark, scratch, reachable=True):
    urls = {}
    for kind, text in (("museos", golden.MUSEOS_CSV), ("cines", golden.CINES_CSV), ("bibliotecas", golden.BIBLIOTECAS_CSV)):
        path = os.path.join(scratch, f"{kind}-feed.csv")
        with open(path, "wb") as f:
            f.write(text.encode())
        urls[kind] = f"file://{path}"
    if not reachable:
        urls["cines"] = f"file://{scratch}/gone.csv"
    manifest = spark.createDataFrame(
        [(1, "museos", "museos", urls["museos"], True), (2, "cines", "cines", urls["cines"], True),
         (3, "bibliotecas", "bibliotecas", urls["bibliotecas"], True), (4, "museos", "museos_legacy", None, False)],
        "feed_id bigint, kind string, name string, url string, enabled boolean",
    )
    return write_tables(spark, os.path.join(scratch, "tables"), {"feeds": manifest})


def test_long_fields_and_lone_carriage_returns_stay_in_their_record():
    long = "x" * 200_000
    text = f'nombre,provincia\r\n"{long}",a\rb\nn2,p2\n'
    got = [(values[RECORD_COLUMNS.index("nombre")], values[RECORD_COLUMNS.index("provincia")]) for _, values, _, _ in parse_csv_text(text)]
    assert got == [(long, "a\rb"), ("n2", "p2")]


def test_files_appear_complete_in_any_store(scratch):
    """``subtree`` stands for a remote store: its paths are no local ones."""
    store = fs.SubTreeFileSystem(scratch, fs.LocalFileSystem())
    with new_file("bucket/cines/a.csv", store) as out:
        out.write(b"old")
    with new_file("bucket/cines/a.csv", store) as out:
        out.write(b"new")
        assert store.open_input_stream("bucket/cines/a.csv").read() == b"old"
    with pytest.raises(OSError), new_file("bucket/cines/a.csv", store) as out:
        out.write(b"part")
        raise OSError("executor is gone")
    assert store.open_input_stream("bucket/cines/a.csv").read() == b"new"
    assert [f.path for f in store.get_file_info(fs.FileSelector("bucket/cines"))] == ["bucket/cines/a.csv"]


def test_column_types_follow_the_files_own_header():
    types = lambda text: [(name, TYPES[rank], n) for name, rank, n in column_ranks(text)]
    got = {name: (kind, n) for name, kind, n in types(DIRTY_CINES[1:])}
    assert list(got)[0] == "COD_LOCALIDAD" and list(got)[-1] == "Observaciones"
    assert got["COD_LOCALIDAD"] == ("bigint", 4) and got["pantallas"] == ("double", 3)
    assert got["butacas"] == ("string", 3) and got["web"][1] == 0
    assert types("a,b\n9223372036854775807,9223372036854775808\n") == [("a", "bigint", 1), ("b", "double", 1)]
    assert types("a,b\n-9223372036854775808," + "0" * 5000 + "7\n") == [("a", "bigint", 1), ("b", "bigint", 1)]
    assert types("") == []


# Made-up files: dirty ones of every kind, and one with quotes inside plain fields.
CUT_FILES = {
    1: DIRTY_CINES,
    2: golden.MUSEOS_CSV,
    3: "\r\n\nnombre,telefono,Mail\r\n" + '"a ""b"", ""c""\r\nd",1,x\n' * 40 + '""\n\n"",2,"\n\n"\n\r\n' * 20,
    4: 'nombre,web\n5" disk,x\n"a\nb",y\n' * 20,
    5: "nombre",
    6: "nombre,web\n",
    7: '"nombre","web"\n"unclosed\n\nx,y\nz',
    8: "\n",
}


@pytest.mark.parametrize("block_bytes", [7, 64, 500])
def test_files_cut_into_segments_give_the_same_records(spark, block_bytes):
    rows = [(i, "cines", text.encode()) for i, text in CUT_FILES.items()]
    payloads = spark.createDataFrame(rows, "file_id bigint, kind string, content binary")
    if block_bytes == 64:
        cut = {r["file_id"]: r["n"] for r in csv_segments(payloads, 64).groupBy("file_id").agg(F.count("*").alias("n")).collect()}
        assert cut[3] > 10 and cut[4] == 1 and set(cut) == set(CUT_FILES)
        types = {(r["file_id"], r["column"], r["position"]): (r["inferred_type"], r["n_values"]) for r in infer_columns(payloads, 64).collect()}
        whole = {i: column_ranks(text.removeprefix("\ufeff")) for i, text in CUT_FILES.items()}
        assert types == {(i, name, k): (TYPES[rank] if n else "double", n) for i, c in whole.items() for k, (name, rank, n) in enumerate(c, 1)}
    got = sorted((r["file_id"], r["src_row"], *[r[c] for c in RECORD_COLUMNS], r["status"], r["n_fields"]) for r in parse_payload_rows(payloads, block_bytes).collect())
    want = [(i, n, *values, status, size) for i, text in CUT_FILES.items() for n, values, status, size in parse_csv_text(text.removeprefix("\ufeff"))]
    assert [r[:2] for r in got] == [r[:2] for r in want] and got == want
    assert {r[RECORD_COLUMNS.index("telefono") + 2] for r in got if r[0] == 3} >= {"1", "2"}  # also in a cinema file


def test_csv_scan_reports_every_pending_header(spark):
    d = tables("sf0.01")
    rows = landing.csv_scan(spark, d).collect()
    pending = landing.pending_payloads(spark, d).select("file_id").collect()
    assert {r.file_id for r in rows} == {r.file_id for r in pending}
    assert {"fuente", "sector"} <= {r.column.lower() for r in rows if r.kind == "cines"}


def _pending_tables(spark, folder):
    """Made-up pending files: a dirty one, one of bad records only, an error page, an empty and an HTML one."""
    t = golden.golden_tables(spark)
    first = t["landed_files"].first()
    contents = {
        20: ("cines", 200, DIRTY_CINES.encode()),
        21: ("museos", 200, b"categoria,nombre,Cod_Loc\nMuseos,,1\n,Museo,2\nMuseos,Museo,x1\nMuseos," + b"n" * 201 + b",3\n"),
        22: ("museos", 404, b"categoria,nombre\nMuseos,Museo\n"),
        23: ("cines", 200, b""),
        24: ("bibliotecas", 200, b" \n<html>busy</html>"),
    }
    landed = [(*[i if c == "file_id" else kind if c == "kind" else status if c == "http_status" else len(body) if c == "n_bytes" else first[c] for c in t["landed_files"].columns],) for i, (kind, status, body) in contents.items()]
    payloads = spark.createDataFrame([(i, body) for i, (_, _, body) in contents.items()], "file_id bigint, content binary")
    return write_tables(spark, folder, {"landed_files": spark.createDataFrame(landed, t["landed_files"].schema), "payloads": payloads})


def test_numbers_too_large_to_add_up_raise(spark):
    rows = spark.createDataFrame([("0" * 40 + "12.5",), (" 7 ",), ("s/d",), ("9" * 29,)], "v string")
    got = [r["d"] for r in rows.select(decimal_amount("v").alias("d")).collect()]
    assert [None if d is None else str(int(d)) for d in got] == ["12", "7", None, "9" * 29]
    with pytest.raises(Exception, match="too large"):
        spark.createDataFrame([("1" * 30,)], "v string").select(decimal_amount("v")).collect()


def test_mail_with_a_final_newline_is_malformed(spark):
    rows = spark.createDataFrame([("a@b.com",), ("a@b.com\n",)], "m string")
    assert [r["ok"] for r in rows.select(mail_is_valid("m").alias("ok")).collect()] == [True, False]
