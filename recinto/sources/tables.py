"""Readers for the tables a venue deployment keeps.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:

* ``feeds`` - the manifest of CSV feeds (feed_id, kind, name, url, enabled);
* ``landed_files`` - one row per landed file (path, fetch_day, modified_at, status, size);
* ``payloads`` - raw bytes of landed files that are not parsed yet;
* ``museos_rows``, ``cines_rows``, ``bibliotecas_rows`` - parsed records, all text;
* ``localidades`` - the geographic code list.

Readers only declare scans; Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

KINDS = ("museos", "cines", "bibliotecas")

RECORD_TABLES = {kind: f"{kind}_rows" for kind in KINDS}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A lazy scan of table ``name``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_records(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """A lazy scan of the record table of one kind."""
    return read_table(spark, tables_dir, RECORD_TABLES[kind])


def read_all_records(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Lazy scans of the three record tables, by kind."""
    return {kind: read_records(spark, tables_dir, kind) for kind in KINDS}
