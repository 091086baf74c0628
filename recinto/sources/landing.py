"""Fetching feeds and landing their bytes, on the executors.

Downloads and file writes are side effects inside tasks, which Spark may
retry or run twice. Both are written to be repeatable:

* a fetch has a timeout and a bounded number of attempts, and reports a
  status per source instead of failing the job;
* files appear under their final name only when they are complete (see
  :mod:`recinto.sources.storage`), and a rerun replaces them.

A response goes to storage in small parts, so a file may be larger than a task's memory.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from contextlib import closing
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recinto.sources.storage import new_file

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("n_bytes", T.LongType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("attempts", T.IntegerType(), False),
    ]
)

RECEIPT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("source", T.StringType(), True),
        T.StructField("path", T.StringType(), False),
        T.StructField("n_bytes", T.LongType(), False),
    ]
)

# A fetch function takes (url, timeout seconds) and returns (HTTP status, open response body).
FetchFn = Callable[[str, float], tuple[int, BinaryIO]]

#: Bytes of a response that are held at once.
PART_BYTES = 1 << 20


def urllib_fetch(url: str, timeout: float) -> tuple[int, BinaryIO]:
    """GET a URL with the standard library; HTTP errors return their status and body."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
        return int(getattr(response, "status", None) or 200), response
    except urllib.error.HTTPError as e:
        return int(e.code), e


def save_body(body: BinaryIO, path: str) -> int:
    """Write an open response to ``path`` part by part; its size. A response that breaks off leaves no file."""
    size = 0
    with new_file(path) as out:
        while part := body.read(PART_BYTES):
            size += out.write(part)
        if getattr(body, "length", None):
            raise ConnectionError(f"the response ended {body.length} bytes early")
    return size


def fetch_with_retry(url: str | None, path: str, fetch: FetchFn, timeout: float, attempts: int, backoff: float) -> dict:
    """One source's outcome: ok (status 200, the body stands at ``path``), http_error, or error (no whole response)."""
    result = {"status": "error", "http_status": None, "n_bytes": None, "path": None, "error": "no url", "attempts": 0}
    if url is None or not url.strip():
        return result
    for attempt in range(1, attempts + 1):
        result["attempts"] = attempt
        try:
            code, body = fetch(url.strip(), timeout)
            with closing(body):
                if code == 200:
                    return result | {"status": "ok", "http_status": code, "n_bytes": save_body(body, path), "path": path, "error": None}
        except Exception as e:  # network and protocol errors are reported per source
            result |= {"status": "error", "http_status": None, "error": f"{type(e).__name__}: {e}"}
        else:
            result |= {"status": "http_error", "http_status": code, "error": f"HTTP {code}"}
            if code < 500:
                break
        if attempt < attempts:
            time.sleep(backoff * attempt)
    return result


def fetch_manifest(
    manifest: DataFrame,
    timeout: float = 30.0,
    attempts: int = 3,
    backoff: float = 1.0,
    fetch: FetchFn | None = None,
    max_tasks: int = 10_000,
) -> DataFrame:
    """Fetch every (feed_id, name, url, path) row to its path on the executors, one source per task."""
    fetch_fn = fetch or urllib_fetch

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                outcome = fetch_with_retry(row["url"], row["path"], fetch_fn, timeout, attempts, backoff)
                url = row["url"].strip() if row["url"] else row["url"]
                yield pa.RecordBatch.from_pylist([{"feed_id": row["feed_id"], "name": row["name"], "url": url, **outcome}], _FETCHED)

    src = manifest.select(F.col("feed_id").cast("long"), "name", "url", "path")
    # The manifest is tiny, so without an explicit count AQE would coalesce it
    # into one task and download sequentially; one partition per source (up
    # to ``max_tasks``) lets slow servers overlap.
    n = max(1, min(src.count(), max_tasks))
    return src.repartitionByRange(n, "feed_id").mapInArrow(run, FETCH_SCHEMA)


_FETCHED = pa.schema(
    {
        "feed_id": pa.int64(),
        "name": pa.string(),
        "url": pa.string(),
        "status": pa.string(),
        "http_status": pa.int32(),
        "n_bytes": pa.int64(),
        "path": pa.string(),
        "error": pa.string(),
        "attempts": pa.int32(),
    }
)


def land_payloads(rows: DataFrame) -> DataFrame:
    """(file_id, source, path, content) rows -> bytes written at ``path``; one receipt per row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for file_id, source, path, content in zip(pdf["file_id"], pdf["source"], pdf["path"], pdf["content"], strict=True):
                with new_file(path) as file:
                    file.write(content)
                out.append({"file_id": int(file_id), "source": source, "path": path, "n_bytes": len(content)})
            yield pd.DataFrame(out, columns=[f.name for f in RECEIPT_SCHEMA.fields])

    src = rows.select("file_id", "source", "path", "content")
    return src.repartition(F.col("file_id")).mapInPandas(run, RECEIPT_SCHEMA)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursive listing of a landing root: (path, modified_at, n_bytes), content not read.

    Spark's ``binaryFile`` source lists in parallel and reads bytes only when
    ``content`` is selected. Empty files and hidden names are not listed.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return df.where(F.col("length") > 0).select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), F.col("length").alias("n_bytes")
    )
