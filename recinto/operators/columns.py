"""Column-set operators: missing tokens, renames, added, kept and dropped columns, row stamps.

They follow the strict rules of the source files: renames are simultaneous
and case-sensitive, and asking for a column that is not there is an error
rather than a silent no-op.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recinto.functions.text import MISSING_TOKENS, null_if_missing


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise when a name is not a column of ``df`` (compared case-sensitively)."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def null_tokens(df: DataFrame, columns: Iterable[str] | None = None, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Set values equal to a missing-value marker to NULL in every text column.

    ``columns`` restricts the change; by default all string columns change.
    Column order and other columns are untouched.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    chosen = set(columns) if columns is not None else text_cols
    return df.select(
        *[null_if_missing(F.col(c), tokens).alias(c) if c in chosen and c in text_cols else F.col(c) for c in df.columns]
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str], required: Iterable[str] = ()) -> DataFrame:
    """Rename all at once, by exact name; entries whose source is absent are ignored."""
    require_columns(df, required)
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def add_null_columns(df: DataFrame, names: Iterable[str], data_type: str = "string") -> DataFrame:
    """Add (or replace) the named columns as typed NULLs."""
    return df.withColumns({n: F.lit(None).cast(data_type) for n in names})


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep exactly the named columns, in the given order."""
    names = list(names)
    require_columns(df, names)
    return df.select(*[F.col(n) for n in names])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns; an absent name is an error."""
    names = list(names)
    require_columns(df, names)
    return df.drop(*names)


def filter_columns_equal(df: DataFrame, left: str, right: str) -> DataFrame:
    """Rows where two columns are equal; NULL never matches."""
    return df.where(F.col(left) == F.col(right))


def timestamp_literal(ts: str | dt.datetime) -> F.Column:
    """A TIMESTAMP_NTZ literal that does not depend on the session time zone."""
    text = ts.isoformat(sep=" ") if isinstance(ts, dt.datetime) else str(ts)
    return F.lit(text).cast("timestamp_ntz")


def stamp_load_time(df: DataFrame, run_ts: str | dt.datetime | None, name: str = "creado") -> DataFrame:
    """Add the load stamp: one value for every row of the run.

    Pass the run's timestamp; with ``None`` the query's own start time is used
    (``localtimestamp`` is fixed per query), never the clock per row.
    """
    value = timestamp_literal(run_ts) if run_ts is not None else F.localtimestamp()
    return df.withColumn(name, value)
