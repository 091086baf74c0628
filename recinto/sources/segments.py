"""Cutting large CSV files at record ends, so that many tasks parse one file.

A line end closes a record only outside quotes, and whether a place is inside
quotes depends on everything before it. So a file is scanned in blocks, each by its own
task and for both cases: that the block starts outside quotes, and inside. The
number of quotes in each block, odd or even, then tells which case holds, block after
block, and gives a place to cut near the start of every block.

Each segment comes out as a CSV file of its own, with the file's header in front.

Quotes count that way only where they enclose whole fields. A file with a quote in
the middle of a plain field is found out by the scan and stays in one piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of a block; segments have about this size.
BLOCK_BYTES = 1 << 24

_QUOTE, _COMMA, _LF, _CR = b'",\n\r'
_BOM = b"\xef\xbb\xbf"


def scan_block(data: bytes, before: bytes, after: bytes) -> tuple[int, list[int], list[int]]:
    """(quotes, first record ends, misplaced quotes) of a block, the last two for a start outside and inside quotes.

    ``before`` and ``after`` are the bytes next to the block, empty at the file's ends.
    A record end is the place after its line feed, or -1 if there is none.
    """
    octets = np.frombuffer(before[-1:] + data + after[:1], np.uint8)
    first = len(before[-1:])
    block = octets[first : first + len(data)]
    quotes, feeds = np.flatnonzero(block == _QUOTE), np.flatnonzero(block == _LF)
    previous = np.where(quotes + first > 0, octets[quotes + first - 1], _LF)
    if not before and data.startswith(_BOM):
        previous[quotes == len(_BOM)] = _LF
    following = np.append(octets, _LF)[quotes + first + 1]
    opens_well, closes_well = np.isin(previous, (_COMMA, _LF, _QUOTE)), np.isin(following, (_COMMA, _LF, _CR, _QUOTE))
    passed = np.searchsorted(quotes, feeds)
    ends, misplaced = [], []
    for inside in (0, 1):
        outside = feeds[(passed + inside) % 2 == 0]
        ends.append(int(outside[0]) + 1 if len(outside) else -1)
        opening = (np.arange(len(quotes)) + inside) % 2 == 0
        misplaced.append(int(np.sum(~np.where(opening, opens_well, closes_well))))
    return len(quotes), ends, misplaced


def header_end(data: bytes) -> int:
    """The place after a file's header, its first line that isn't blank; -1 if ``data`` doesn't hold all of it."""
    start = len(_BOM) if data.startswith(_BOM) else 0
    while data[start : start + 1] in (b"\r", b"\n"):
        start += 1
    end = scan_block(data[start:], b"", b"")[1][0]
    return -1 if end < 0 else start + end


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for i in range(batch.num_rows):  # one block at a time: a batch holds several large ones
            row = batch.slice(i, 1).to_pylist()[0]
            quotes, ends, misplaced = scan_block(row["data"], row["before"], row["after"])
            ends = [e + row["at"] if e >= 0 else -1 for e in ends]
            head = header_end(row["data"]) if row["at"] == 0 else None
            rows.append({"file_id": row["file_id"], "at": row["at"], "odd": quotes % 2, "ends": ends, "misplaced": misplaced, "head": head})
        yield pa.RecordBatch.from_pylist(rows, _SCANNED)


_SCANNED = pa.schema(
    {"file_id": pa.int64(), "at": pa.int64(), "odd": pa.int32(), "ends": pa.list_(pa.int64()), "misplaced": pa.list_(pa.int64()), "head": pa.int64()}
)


def csv_segments(payloads: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(file_id, kind, content) rows -> (file_id, kind, segment, content), every file cut at record ends.

    Each segment's content starts with the file's header. Segments count from 0 in
    file order. ``file_id`` must be unique.
    """
    size = F.length("content")
    starts = F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(block_bytes))).alias("at")
    piece = lambda at, length: F.substr("content", at, length)
    blocks = payloads.select("file_id", "content", starts).select(
        "file_id",
        F.col("at").cast("long").alias("at"),
        piece(F.col("at") + 1, F.lit(block_bytes)).alias("data"),
        F.when(F.col("at") > 0, piece(F.greatest("at", F.lit(1)), F.lit(1))).otherwise(F.lit(b"")).alias("before"),
        piece(F.col("at") + block_bytes + 1, F.lit(1)).alias("after"),
    )
    scanned = blocks.repartition("file_id", "at").mapInArrow(
        _scan, "file_id long, at long, odd int, ends array<long>, misplaced array<long>, head long"
    )
    # A file has at most 2 GB, so its blocks are few.
    per_file = scanned.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "odd", "ends", "misplaced"))).alias("blocks"), F.max("head").alias("head")
    )
    start = F.struct(F.lit(0).alias("inside"), F.array().cast("array<bigint>").alias("cuts"), F.lit(0).cast("long").alias("misplaced"))

    def step(acc: F.Column, block: F.Column) -> F.Column:
        cut = F.get(block["ends"], acc["inside"])
        return F.struct(
            ((acc["inside"] + block["odd"]) % 2).alias("inside"),
            F.when((block["at"] > 0) & (cut >= 0), F.array_append(acc["cuts"], cut)).otherwise(acc["cuts"]).alias("cuts"),
            (acc["misplaced"] + F.get(block["misplaced"], acc["inside"])).alias("misplaced"),
        )

    cuts = per_file.select(F.col("file_id").alias("_file"), "head", F.aggregate("blocks", start, step).alias("found"))
    whole = (F.col("head") < 0) | (F.col("found.misplaced") > 0)
    found = payloads.join(cuts, F.col("file_id") == F.col("_file")).select(
        "file_id",
        "kind",
        "content",
        F.when(whole, F.lit(0)).otherwise(F.col("head")).cast("int").alias("head"),
        F.when(whole, F.array(F.lit(0).cast("long"))).otherwise(F.array_union(F.array("head"), "found.cuts")).alias("starts"),
    )
    parts = found.select("*", F.posexplode("starts").alias("segment", "start"))
    stop = F.coalesce(F.get("starts", F.col("segment") + 1), size.cast("long"))
    content = F.concat(piece(F.lit(1), F.col("head")), piece((F.col("start") + 1).cast("int"), (stop - F.col("start")).cast("int")))
    return parts.select("file_id", "kind", "segment", content.alias("content")).repartition("file_id", "segment")
