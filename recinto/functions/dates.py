"""Column expressions for landing dates and paths.

Landed files live under ``<root>/<source>/<period>/<source>-<day>.csv`` in
one of two layouts: the Spanish month layout (``Abril-2024`` and
``09-04-2024``) and the numeric layout without padding (``2024-4`` and
``9-4-2024``). Neither sorts by date, so nothing here infers recency from a
path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from recinto.functions.text import col_of

# Spanish month names, January to December, capitalised as in folder names.
SPANISH_MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)

DEFAULT_LANDING_ROOT = "/data/landing/"


def spanish_month(d: Column | str) -> Column:
    """Capitalised Spanish name of the date's month."""
    return F.element_at(F.array(*[F.lit(m) for m in SPANISH_MONTHS]), F.month(col_of(d)))


def spanish_period(d: Column | str) -> Column:
    """``Abril-2024`` for any day of April 2024."""
    return F.concat(spanish_month(d), F.lit("-"), F.date_format(col_of(d), "yyyy"))


def day_stamp(d: Column | str) -> Column:
    """``09-04-2024``: zero-padded day, month and year."""
    return F.date_format(col_of(d), "dd-MM-yyyy")


def snapshot_path_script(source: Column | str, d: Column | str) -> Column:
    """``cines/Abril-2024/cines-09-04-2024.csv``."""
    s = col_of(source)
    return F.concat(s, F.lit("/"), spanish_period(d), F.lit("/"), s, F.lit("-"), day_stamp(d), F.lit(".csv"))


def snapshot_path_dag(source: Column | str, d: Column | str) -> Column:
    """``cines/2024-4/cines-9-4-2024.csv``: numeric, without zero padding."""
    s = col_of(source)
    d = col_of(d)
    return F.concat(
        s, F.lit("/"), F.date_format(d, "yyyy-M"), F.lit("/"), s, F.lit("-"), F.date_format(d, "d-M-yyyy"), F.lit(".csv")
    )


def path_source(path: Column | str, root: str = DEFAULT_LANDING_ROOT) -> Column:
    """First folder below ``root``; NULL for paths outside it."""
    p = col_of(path)
    root = root if root.endswith("/") else root + "/"
    rest = F.substring(p, len(root) + 1, 1 << 30)
    return F.when(p.startswith(root) & rest.contains("/"), F.substring_index(rest, "/", 1))


def path_file_name(path: Column | str) -> Column:
    """The part after the last slash."""
    return F.substring_index(col_of(path), "/", -1)


EPOCH_NTZ = "1970-01-01 00:00:00"


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Fractional epoch seconds (UTC) to TIMESTAMP_NTZ, rounded to the microsecond.

    The value is turned into whole microseconds first, so the result does
    not depend on the session time zone or on binary fractions.
    """
    micros = F.round(col_of(seconds) * F.lit(1_000_000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def timestamp_to_epoch(ts: Column | str) -> Column:
    """TIMESTAMP_NTZ read as UTC to fractional epoch seconds."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), col_of(ts))
    return micros.cast("double") / F.lit(1_000_000.0)


def script_layout_glob(day: dt.date) -> str:
    """Glob, below a landing root, of every file landed in the Spanish-month layout on ``day``."""
    return f"*/{SPANISH_MONTHS[day.month - 1]}-{day.year:04d}/*-{day.day:02d}-{day.month:02d}-{day.year:04d}.csv"
