"""Parsing landed CSV payloads into text records.

A payload is one whole CSV file held in a row. Files are cut at record ends (see
:mod:`recinto.sources.segments`) and the segments parsed in parallel with Python's
``csv`` module; records leave a task in batches of bounded size. A task copies one
segment at a time out of the batch that it got, and feeds it to the parser by lines.

Records come out under one set of column names (the cinema header plus
phone and mail). Each header fills the column of its name, ignoring case; a few
more names are known. A record with more fields than the header is not padded or cut:
it is returned with ``status = 'too_many_fields'`` so the caller can
quarantine it.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recinto.functions.text import MISSING_TOKENS
from recinto.operators.conform import SPECS
from recinto.session import stage
from recinto.sources.segments import BLOCK_BYTES, csv_segments

# Output record columns, in order.
RECORD_COLUMNS = (
    "cod_localidad",
    "id_provincia",
    "id_departamento",
    "categoria",
    "provincia",
    "localidad",
    "nombre",
    "direccion",
    "cp",
    "cod_area",
    "telefono",
    "mail",
    "web",
    "pantallas",
    "butacas",
    "espacio_incaa",
)

# Header names, in lower case, that fill an output column of another name.
OTHER_NAMES = {
    "cod_loc": "cod_localidad",
    "idprovincia": "id_provincia",
    "iddepartamento": "id_departamento",
    "domicilio": "direccion",
    "cod_tel": "cod_area",
}


def output_column(header: str) -> str | None:
    """The output column that a header fills, or None."""
    name = OTHER_NAMES.get(header.lower(), header.lower())
    return name if name in RECORD_COLUMNS else None


PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("kind", T.StringType(), True),
        T.StructField("src_row", T.LongType(), False),
        *[T.StructField(c, T.StringType(), True) for c in RECORD_COLUMNS],
        T.StructField("status", T.StringType(), False),
        T.StructField("n_fields", T.IntegerType(), False),
    ]
)

BATCH_RECORDS = 20_000
_TOKENS = frozenset(MISSING_TOKENS)
_LONE_CR = re.compile("\r(?!\n)")


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, str | None, int, str]]:
    """(file_id, kind, segment, text) of each row, decoded when its turn comes."""
    contents = batch.column("content")
    keys = [batch.column(name).to_pylist() for name in ("file_id", "kind", "segment")]
    for i, (file_id, kind, segment) in enumerate(zip(*keys, strict=True)):
        yield file_id, kind, segment, str(contents[i].as_buffer(), "utf-8", "replace").removeprefix("\ufeff")


def _batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """At least one row as a batch."""
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)


def _lines(text: str) -> Iterator[str]:
    """The lines of a text with their line feeds."""
    start = 0
    while start < len(text):
        end = text.find("\n", start) + 1 or len(text)
        yield text[start:end]
        start = end


def csv_records(text: str) -> Iterator[list[str]]:
    """The fields of every record of a CSV file, its header first; blank lines are skipped."""
    # Records end in LF or CRLF; a lone CR is data, which the reader must not see as a line end.
    lone = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    found = _LONE_CR.search(text) is not None
    lines = (_LONE_CR.sub(lone, line) for line in _lines(text)) if found else _lines(text)
    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    for fields in csv.reader(lines, strict=False):
        if fields:
            yield [v.replace(lone, "\r") for v in fields] if found else fields


def parse_csv_text(text: str, tokens: frozenset[str] = _TOKENS) -> Iterator[tuple[int, list[str | None], str, int]]:
    """Yield (src_row, values in RECORD_COLUMNS order, status, field count) per record."""
    header = None
    positions: list[tuple[int, int]] = []
    src_row = 0
    for fields in csv_records(text):
        if header is None:
            header = fields
            filled = [(i, output_column(name)) for i, name in enumerate(header)]
            positions = [(i, RECORD_COLUMNS.index(column)) for i, column in filled if column]
            continue
        src_row += 1
        values: list[str | None] = [None] * len(RECORD_COLUMNS)
        if len(fields) > len(header):
            yield src_row, values, "too_many_fields", len(fields)
            continue
        for i, out in positions:
            if i < len(fields):
                values[out] = None if fields[i] in tokens else fields[i]
        yield src_row, values, "ok", len(fields)


_TYPES = {T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.StringType(): pa.string()}
_PARSED_SEGMENT = pa.schema([("segment", pa.int32()), *[(f.name, _TYPES[f.dataType]) for f in PARSED_SCHEMA.fields]])


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, kind, segment, text in _texts(batch):
            out: list[list] = []
            for src_row, values, status, n in parse_csv_text(text):
                out.append([segment, file_id, kind, src_row, *values, status, n])
                if len(out) >= BATCH_RECORDS:
                    yield _batch(out, _PARSED_SEGMENT)
                    out = []
            if out:
                yield _batch(out, _PARSED_SEGMENT)


def parse_payload_rows(payloads: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file_id, kind, content) rows -> one row per CSV record, with a status column.

    Segments number their records from 1; the parsed records are written once, and each
    one's place in its file follows from the number of records in the segments before.
    """
    segments = csv_segments(payloads.select("file_id", "kind", "content"), block_bytes)
    parsed = stage(segments.mapInArrow(_parse_batches, T.StructType([T.StructField("segment", T.IntegerType()), *PARSED_SCHEMA.fields])), "parsed-segments")
    sizes = parsed.groupBy("file_id", "segment").agg(F.max("src_row").alias("n"))
    earlier = Window.partitionBy("file_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_id", "segment", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return parsed.join(offsets, ["file_id", "segment"]).withColumn("src_row", F.col("src_row") + F.col("offset")).select(PARSED_SCHEMA.names)


TYPES = ("bigint", "double", "string")
_NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?")


def _type_rank(value: str) -> int:
    """The narrowest of ``TYPES`` that holds a value, by its place."""
    number = _NUMBER.fullmatch(value.strip(" "))
    if number is None:
        return 2
    digits = number[0].lstrip("+-0")
    fits = number[1] is None and len(digits) <= 19 and int(digits or "0") < 2**63 + number[0].startswith("-")
    return 0 if fits else 1


def column_ranks(text: str, tokens: frozenset[str] = _TOKENS) -> list[tuple[str, int, int]]:
    """(name, place of the type in ``TYPES``, present values) of each column in a CSV file's own header, in file order.

    Records longer than the header don't count.
    """
    records = csv_records(text)
    header = next(records, [])
    present, ranks = [0] * len(header), [0] * len(header)
    for fields in records:
        if len(fields) > len(header):
            continue
        for i, value in enumerate(fields):
            if value not in tokens:
                present[i] += 1
                if ranks[i] < 2:
                    ranks[i] = max(ranks[i], _type_rank(value))
    return list(zip(header, ranks, present))


_COLUMN_RANKS = pa.schema(
    {"file_id": pa.int64(), "kind": pa.string(), "column": pa.string(), "position": pa.int32(), "rank": pa.int32(), "n_values": pa.int64()}
)


def infer_columns(payloads: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file_id, kind, content) rows -> one row per column of each file's header, with the type of its values.

    The type of a column is the widest that any segment of the file needs; one without any value is ``double``.
    """

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, kind, _, text in _texts(batch):
                out = [(file_id, kind, name, i, rank, n) for i, (name, rank, n) in enumerate(column_ranks(text), 1)]
                if out:
                    yield _batch(out, _COLUMN_RANKS)

    segments = csv_segments(payloads.select("file_id", "kind", "content"), block_bytes)
    found = segments.mapInArrow(infer, "file_id long, kind string, column string, position int, rank int, n_values long")
    merged = found.groupBy("file_id", "kind", "column", "position").agg(F.max("rank").alias("rank"), F.sum("n_values").alias("n_values"))
    kind = F.when(F.col("n_values") == 0, F.lit("double")).otherwise(F.get(F.array(*map(F.lit, TYPES)), F.col("rank")))
    return merged.select("file_id", "kind", "column", "position", kind.alias("inferred_type"), "n_values")


def header_line(content: F.Column, head_bytes: int = 65536) -> F.Column:
    """The first line of a payload, without byte-order mark or line end."""
    head = F.substring(content, 1, head_bytes).cast("string")
    text = F.when(head.contains("\n"), head).otherwise(content.cast("string"))
    first = F.substring_index(text, "\n", 1)
    first = F.regexp_replace(first, "\r$", "")
    return F.regexp_replace(first, "^\ufeff", "")


def canonical_header(kind: F.Column) -> F.Column:
    """The kind's record-table header as an array literal chosen by kind."""
    expr = None
    for k, spec in SPECS.items():
        arr = F.array(*[F.lit(c) for c in spec.header])
        expr = F.when(kind == F.lit(k), arr) if expr is None else expr.when(kind == F.lit(k), arr)
    return expr


def header_drift(payloads: DataFrame) -> DataFrame:
    """(file_id, kind, content) -> missing and extra header names against the kind's header."""
    h = payloads.select("file_id", "kind", F.split(header_line(F.col("content")), ",", -1).alias("header"), canonical_header(F.col("kind")).alias("canon"))
    missing = F.filter("canon", lambda x: ~F.array_contains(F.col("header"), x))
    extra = F.filter("header", lambda x: ~F.array_contains(F.col("canon"), x))

    def known(names: F.Column, among: str) -> F.Column:
        lower = F.transform(among, lambda x: F.lower(x))
        return F.forall(names, lambda x: F.array_contains(lower, F.lower(x)))

    return h.select(
        "file_id",
        "kind",
        F.array_join(missing, ",").alias("missing"),
        F.array_join(extra, ",").alias("extra"),
        (known(missing, "header") & known(extra, "canon")).alias("case_only"),
    )
