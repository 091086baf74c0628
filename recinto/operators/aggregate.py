"""Grouped counts, sums, pivots and per-group extremes.

All of them drop rows whose group key is NULL, and all are written so the
aggregation is partial on the map side: a hot key (a third of all rows)
is combined inside each task before the shuffle, so it never lands in one
task whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recinto.functions.text import key_label, round_half_away, strip_chars
from recinto.operators.sequence import with_global_position


def _not_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def group_sum(df: DataFrame, key: str, measures: Mapping[str, str]) -> DataFrame:
    """Sum of each measure per key, rounded half away from zero; 0 when all values are missing."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[F.coalesce(round_half_away(F.sum(src)), F.lit(0).cast("bigint")).alias(out) for out, src in measures.items()])
    )


def count_matching(value: str, target: str) -> Column:
    """Aggregate: rows whose ``value`` equals ``target``; NULL when the group has no value at all."""
    return F.when(F.count(F.col(value)) > 0, F.count_if(F.col(value) == F.lit(target)))


def value_counts(df: DataFrame, key: str, value: str, name: str = "n") -> DataFrame:
    """Frequency of each non-NULL value within each non-NULL key."""
    return df.where(_not_null([key, value])).groupBy(key, value).agg(F.count(F.lit(1)).alias(name))


def pivot_counts(df: DataFrame, key: str, value: str, columns: Mapping[str, str]) -> DataFrame:
    """One count column per chosen value (exact match), zero-filled.

    Keys appear when they have at least one non-NULL value. The chosen
    values are given explicitly, so no extra job discovers them and no
    column is made for NULL or for unlisted values.
    """
    aggs = [F.count_if(F.col(value) == F.lit(v)).cast("bigint").alias(name) for name, v in columns.items()]
    return df.where(_not_null([key, value])).groupBy(key).agg(*aggs)


def count_by_keys(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key tuple, all parts non-NULL."""
    return df.where(_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def multi_grain_count(df: DataFrame, outer: str, inner: str, name: str = "n") -> DataFrame:
    """Counts per ``outer`` (inner NULL, is_total) and per (outer, inner), no grand total.

    Both grains come from one grouping-sets aggregate over a single scan.
    NULL inner keys count in their total but form no detail row; the
    ``grouping`` flag tells a total apart from a detail whose key is NULL.
    """
    agg = (
        df.where(F.col(outer).isNotNull())
        .groupingSets([[outer], [outer, inner]], outer, inner)
        .agg(F.count(F.lit(1)).alias(name), F.grouping(inner).alias("_total"))
    )
    is_total = F.col("_total") == 1
    return agg.where(is_total | F.col(inner).isNotNull()).select(
        outer, F.col(inner), is_total.alias("is_total"), F.col(name)
    )


def stack_results(first: DataFrame, second: DataFrame) -> DataFrame:
    """Stack two results with different keys; a missing column is NULL."""
    return first.unionByName(second, allowMissingColumns=True)


def label_grains(grains: DataFrame, outer: str, inner: str, count: str = "n") -> DataFrame:
    """Labels ``outer`` or ``outer, inner`` with apostrophes and parentheses removed."""
    return grains.select(strip_chars(key_label(F.col(outer), F.col(inner))).alias("descripcion"), F.col(count).alias("cant_registros"))


def order_by_grain(grains: DataFrame, outer: str, inner: str, count: str = "n") -> DataFrame:
    """Labelled rows with a 1-based position: totals first, then details, each by raw key.

    Keys are distinct within a grain, so the order is total; positions come
    from a distributed sort (see :func:`with_global_position`).
    """
    order = [F.col("is_total").desc(), F.col(outer).asc_nulls_first(), F.col(inner).asc_nulls_first()]
    ranked = with_global_position(grains, order, "position")
    return ranked.select(
        "position",
        strip_chars(key_label(F.col(outer), F.col(inner))).alias("descripcion"),
        F.col(count).alias("cant_registros"),
    )


def align_on_key(parts: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Full outer join of per-key measures; a key missing from a part gives NULL there.

    ``parts`` maps a measure column name to a DataFrame of (key, that column).
    """
    frames = [df.select(key, name) for name, df in parts.items()]
    return reduce(lambda a, b: a.join(b, key, "full_outer"), frames)


def group_max(df: DataFrame, key: str, value: str, out: str, count_name: str | None = None) -> DataFrame:
    """Greatest ``value`` per non-NULL key, optionally with the row count."""
    aggs = [F.max(value).alias(out)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def join_group_stat(df: DataFrame, stats: DataFrame, key: str) -> DataFrame:
    """Attach a per-key aggregate to every row (inner equi-join).

    The aggregate has one row per key; AQE broadcasts it when its measured
    size is under the broadcast threshold and keeps a shuffle join beyond.
    """
    return df.join(stats, key, "inner")


def latest_per_group(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows whose ``ts`` equals the greatest ``ts`` of their key, ties kept.

    Written as aggregate-then-join rather than a window partitioned by key:
    the max is combined map-side, so a key holding most rows is never
    gathered into one task.
    """
    base = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    top = base.groupBy(key).agg(F.max(ts).alias("_max_ts"))
    return base.join(top, key, "inner").where(F.col(ts) == F.col("_max_ts")).select(*base.columns)
