"""Streaming jobs: venues, the cinema summary and the newest file per source, kept current as input arrives.

Inputs are Parquet folders read with ``readStream`` (new files are new
micro-batches). Every job writes through ``foreachBatch`` in a way that a
replayed batch rewrites exactly what it wrote before, and the streaming
checkpoint records offsets and state, so a stop and restart neither loses
nor double-counts input:

* venues: rows of batch ``b`` go to partition ``batch_id=b`` with dynamic
  partition overwrite; ids are ``b * 2**40`` plus a gap-free number inside
  the batch, unique across batches;
* cinema summary: a streaming aggregation keeps per-province partial sums
  in the state store; each batch overwrites the stored summary with the
  complete (small, one row per province) result;
* newest files: each batch is reduced to the newest files per source, merged
  with the stored ones, and replaces the partitions of the sources it
  touched. Merging the same batch again gives the same files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recinto.functions.dates import DEFAULT_LANDING_ROOT
from recinto.operators.aggregate import latest_per_group
from recinto.operators.columns import timestamp_literal
from recinto.operators.conform import CANONICAL_COLUMNS, DEFAULT_RUN_TS, SPECS, conform_records
from recinto.operators.sequence import with_sequence_id
from recinto.plans.cinemas import INCAA_FLAG, cinema_measures
from recinto.plans.files import latest_in_listing, listing_from_catalog
from recinto.session import stage, work_dir
from recinto.sources.tables import RECORD_TABLES, table_path

BATCH_ID_SHIFT = 1 << 40


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of table ``name`` in ``folder``.

    The table is either a folder ``<name>.parquet/`` that receives new files
    over time, or a single file of that name (read through a name filter on
    ``folder``).
    """
    path = table_path(folder, name)
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1])
    reader = spark.readStream.schema(batch.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _replace_partitions(df: DataFrame, path: str, column: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def conform_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The three record tables as one stream of canonical venue rows (no id yet)."""
    parts = [conform_records(stream_table(spark, tables_dir, RECORD_TABLES[k], files_per_trigger), SPECS[k]) for k in ("museos", "cines", "bibliotecas")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def venues_stream(
    spark: SparkSession,
    tables_dir: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    run_ts: str | dt.datetime = DEFAULT_RUN_TS,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Conform venue records as record files arrive; returns the sink table after all input."""
    base = work_dir(spark, "venues-stream") if sink is None or checkpoint is None else None
    sink = sink or f"{base}/venues"
    checkpoint = checkpoint or f"{base}/checkpoint"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = with_sequence_id(batch, ["kind_order", "file_id"], "src_row", "seq")
        out = numbered.select(
            (F.lit(batch_id * BATCH_ID_SHIFT) + F.col("seq")).alias("id"),
            *CANONICAL_COLUMNS,
            timestamp_literal(run_ts).alias("creado"),
            F.lit(batch_id).alias("batch_id"),
        )
        _replace_partitions(out, sink, "batch_id")

    _run(conform_stream(spark, tables_dir, files_per_trigger).writeStream.foreachBatch(write_batch), checkpoint)
    return spark.read.parquet(sink).select("id", *CANONICAL_COLUMNS, "creado")


def cinema_summary_stream(
    spark: SparkSession, tables_dir: str, sink: str | None = None, checkpoint: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Per-province cinema summary kept current as cinema records arrive; returns the stored summary."""
    base = work_dir(spark, "cinema-stream") if sink is None or checkpoint is None else None
    sink = sink or f"{base}/summary"
    checkpoint = checkpoint or f"{base}/checkpoint"
    m = cinema_measures(stream_table(spark, tables_dir, RECORD_TABLES["cines"], files_per_trigger)).where(F.col("provincia").isNotNull())
    partial = m.groupBy("provincia").agg(
        F.sum("pantallas").alias("s_pantallas"),
        F.sum("butacas").alias("s_butacas"),
        F.count("espacio_incaa").alias("n_flags"),
        F.count_if(F.col("espacio_incaa") == F.lit(INCAA_FLAG)).alias("n_si"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        zero = F.lit(0).cast("bigint")
        out = batch.select(
            "provincia",
            F.coalesce(F.round("s_pantallas", 0).cast("bigint"), zero).alias("cant_pantallas"),
            F.coalesce(F.round("s_butacas", 0).cast("bigint"), zero).alias("cant_butacas"),
            F.when(F.col("n_flags") > 0, F.col("n_si")).cast("bigint").alias("cant_espacios_incaa"),
        )
        # The complete result has one row per province; overwriting it whole
        # makes a replayed batch write the same table again.
        out.write.mode("overwrite").parquet(sink)

    _run(partial.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint)
    return spark.read.parquet(sink)


NEWEST_SCHEMA = "path string, modified_at timestamp_ntz, source string"


def latest_snapshots_stream(
    spark: SparkSession,
    tables_dir: str,
    sink: str | None = None,
    checkpoint: str | None = None,
    root: str = DEFAULT_LANDING_ROOT,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Newest listed file(s) per source while landing events arrive in any order; returns the stored result."""
    base = work_dir(spark, "newest-stream") if sink is None or checkpoint is None else None
    sink = sink or f"{base}/newest"
    checkpoint = checkpoint or f"{base}/checkpoint"
    spark.createDataFrame([], NEWEST_SCHEMA).write.mode("ignore").partitionBy("source").parquet(sink)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        newest = stage(latest_in_listing(listing_from_catalog(batch), root), "newest-batch")
        stored = newest.sparkSession.read.schema(NEWEST_SCHEMA).parquet(sink).join(newest.select("source").distinct(), "source", "left_semi")
        merged = latest_per_group(stored.unionByName(newest), "source", "modified_at").distinct()
        _replace_partitions(stage(merged, "newest-merged"), sink, "source")

    _run(stream_table(spark, tables_dir, "landed_files", files_per_trigger).writeStream.foreachBatch(write_batch), checkpoint)
    return spark.read.schema(NEWEST_SCHEMA).parquet(sink).select("source", "path", "modified_at")
