"""Gap-free, partition-independent row numbers.

A global ``row_number()`` sends every row to one task, and
``monotonically_increasing_id()`` leaves gaps that depend on partitioning.
Instead rows are cut into buckets of consecutive positions: ``(group keys,
floor(position / bucket_rows))``. Per bucket a few statistics are taken
from the narrow (keys, position) columns only: rows, distinct positions,
lowest and highest position. A running sum over that table (about
rows / bucket_rows entries plus one per group), taken within sorted
partitions and then across them, gives each bucket's offset.

* When a bucket is dense (its positions are exactly lo..hi, once each,
  as they are for record positions in a file), a row's id is
  ``offset + position - lo + 1``: the wide rows are never shuffled, the
  offsets reach them through a join that AQE broadcasts when small.
* When a bucket has gaps or repeats, a ``row_number`` inside it finishes the
  id. Only the rows of such buckets are shuffled; a hot
  group - one file holding a third of all rows - is spread over many
  buckets, so no task sees more than ``bucket_rows`` rows.

The bucket statistics are staged once (they are small) so both parts of
the final plan read the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recinto.session import stage

DEFAULT_BUCKET_ROWS = 1 << 20


def bucket_offsets(df: DataFrame, keys: list[str], position_col: str, bucket_rows: int) -> DataFrame:
    """(keys, bucket, lo, dense, offset) per bucket, from the key and position columns only."""
    bucket = F.floor(F.col(position_col) / F.lit(bucket_rows)).alias("_seq_bucket")
    narrow = df.select(*[F.col(k) for k in keys], F.col(position_col).alias("_seq_pos"), bucket)
    per_pos = narrow.groupBy(*keys, "_seq_bucket", "_seq_pos").agg(F.count(F.lit(1)).alias("_seq_c"))
    units = per_pos.groupBy(*keys, "_seq_bucket").agg(
        F.sum("_seq_c").alias("_seq_n"),
        F.count(F.lit(1)).alias("_seq_d"),
        F.min("_seq_pos").alias("_seq_lo"),
        F.max("_seq_pos").alias("_seq_hi"),
    )
    dense = (F.col("_seq_n") == F.col("_seq_d")) & (F.col("_seq_hi") - F.col("_seq_lo") + 1 == F.col("_seq_n"))
    # Buckets are summed within the partitions of a distributed sort; only one row per partition is summed in one task.
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("_seq_bucket").asc_nulls_first()]
    placed = stage(units.orderBy(*order).withColumn("_seq_part", F.spark_partition_id()), "sequence-buckets")
    earlier_parts = Window.orderBy("_seq_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_seq_part").agg(F.sum("_seq_n").alias("_seq_part_n"))
    parts = parts.select("_seq_part", F.coalesce(F.sum("_seq_part_n").over(earlier_parts), F.lit(0)).alias("_seq_before"))
    before = Window.partitionBy("_seq_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(parts, "_seq_part").select(
        *keys,
        "_seq_bucket",
        "_seq_lo",
        F.coalesce(dense, F.lit(False)).alias("_seq_dense"),
        (F.col("_seq_before") + F.coalesce(F.sum("_seq_n").over(before), F.lit(0))).alias("_seq_offset"),
    )


def with_sequence_id(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    id_col: str = "id",
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    start: int | Column = 1,
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... in the order (group_cols..., position_col).

    ``position_col`` must be numeric. Rows equal in every ordering column get
    consecutive ids in an arbitrary order, which only matters if they differ
    elsewhere. ``start`` may be a Column holding one value.
    """
    keys = list(group_cols)
    offsets = stage(bucket_offsets(df, keys, position_col, bucket_rows), "sequence-offsets")
    keyed = df.withColumn("_seq_bucket", F.floor(F.col(position_col) / F.lit(bucket_rows)))
    # Fresh names on the offsets side keep the join keys apart from those of ``df``.
    right = offsets.select(
        *[F.col(k).alias(f"_seq_k{i}") for i, k in enumerate([*keys, "_seq_bucket"])],
        F.col("_seq_offset").alias("_seq_off"),
        F.col("_seq_lo").alias("_seq_low"),
        "_seq_dense",
    )
    start_col = start if isinstance(start, Column) else F.lit(start)

    def numbered(buckets: DataFrame, within: Column) -> DataFrame:
        """The rows of some buckets with their ids; ``within`` counts a bucket's rows from 1."""
        cond = [keyed[k].eqNullSafe(buckets[f"_seq_k{i}"]) for i, k in enumerate([*keys, "_seq_bucket"])]
        joined = keyed.join(buckets, cond, "inner").select(keyed["*"], buckets["_seq_off"], buckets["_seq_low"])
        ids = (start_col - 1 + F.col("_seq_off") + within).cast("bigint")
        return joined.withColumn(id_col, ids).drop("_seq_bucket", "_seq_off", "_seq_low")

    dense = numbered(right.where("_seq_dense"), F.col(position_col) - F.col("_seq_low") + 1)
    if offsets.where(~F.col("_seq_dense")).isEmpty():
        return dense
    in_order = F.row_number().over(Window.partitionBy(*keys, "_seq_bucket").orderBy(F.col(position_col).asc_nulls_first()))
    return dense.unionByName(numbered(right.where(~F.col("_seq_dense")), in_order))


def with_global_position(df: DataFrame, order: Sequence[Column], id_col: str = "position") -> DataFrame:
    """Add 1-based positions in a total order, without gathering the rows into one task.

    The rows are range-partitioned and sorted by ``order`` (a distributed
    sort); each row records its partition and its place inside it, and the
    sorted copy is staged once. Counting rows per partition gives a table
    with one row per partition, whose running sum is each partition's
    offset. The order must be total (distinct keys) for positions to be
    reproducible.
    """
    sorted_rows = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pos_part"), F.monotonically_increasing_id().alias("_pos_mono")
    )
    staged = stage(sorted_rows, "global-position")
    counts = staged.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"), F.min("_pos_mono").alias("_pos_first"))
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pos_part").alias("_pos_p"), "_pos_first", F.coalesce(F.sum("_pos_n").over(before), F.lit(0)).alias("_pos_offset")
    )
    joined = staged.join(offsets, staged["_pos_part"] == offsets["_pos_p"], "inner")
    position = (F.col("_pos_offset") + F.col("_pos_mono") - F.col("_pos_first") + 1).cast("bigint")
    return joined.withColumn(id_col, position).drop("_pos_part", "_pos_mono", "_pos_p", "_pos_first", "_pos_offset")
