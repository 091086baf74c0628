"""Column expressions for the text of venue records.

Every function here maps Columns to a Column, so it runs inside Spark's
generated code and can be used in any ``select``. The one exception is
:func:`nfc`, which needs Unicode normalisation that Spark lacks and runs as
an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field values that CSV publishers use for "no value". They are the markers
# that pandas' CSV reader treats as missing by default; compared exactly and
# case-sensitively. Values such as "s/d" or "-" are data, not markers.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?\z"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def col_of(c: Column | str) -> Column:
    """A Column for a column name, or the Column itself."""
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the value equals one of ``tokens`` exactly, else the value."""
    c = col_of(c)
    return F.when(~c.isin(*tokens), c)


def int_code(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Text to INT the way an integer column of a database accepts it.

    The value is trimmed of spaces; if it is a decimal number it is rounded
    half away from zero, otherwise (or outside the INT range) it is NULL.
    Rounding only needs the first fractional digit, so the integer part is
    parsed exactly whatever its length.
    """
    t = F.trim(null_if_missing(c, tokens))
    ok = t.rlike(DECIMAL_PATTERN)
    sign = F.when(t.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_extract(t, r"^[+-]?0*([0-9]+)", 1)
    first_frac = F.regexp_extract(t, r"\.([0-9])", 1)
    # A long digit string cannot be an INT; keep the cast small and exact.
    magnitude = F.when(F.length(digits) <= 12, digits.try_cast("bigint"))
    round_up = F.when(first_frac >= F.lit("5"), F.lit(1)).otherwise(F.lit(0))
    value = sign * (magnitude + round_up)
    in_range = value.between(INT_MIN, INT_MAX)
    return F.when(ok & in_range, value.cast("int"))


def code_is_bad(raw: Column | str, conformed: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when a code was present in the source but did not conform to INT."""
    return null_if_missing(raw, tokens).isNotNull() & col_of(conformed).isNull()


def decimal_amount(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Trimmed numeric text as DECIMAL(38,9); text that is no number is NULL.

    A number of more than 29 integer digits has no place in a sum; it raises an
    error instead of counting as missing.
    """
    t = F.trim(null_if_missing(c, tokens))
    too_large = F.length(F.regexp_extract(t, r"^[+-]?0*([0-9]*)", 1)) > 29
    refused = F.raise_error(F.concat(F.lit("number too large to add up: "), F.left(t, F.lit(60)))).cast("decimal(38,9)")
    return F.when(t.rlike(DECIMAL_PATTERN), F.when(too_large, refused).otherwise(t.try_cast("decimal(38,9)")))


def round_half_away(c: Column | str) -> Column:
    """Round a decimal to a whole BIGINT, halves away from zero."""
    return F.round(col_of(c), 0).cast("bigint")


def join_phone(area: Column | str, number: Column | str) -> Column:
    """Area code, '-', number; NULL when either part is NULL."""
    return F.concat(col_of(area), F.lit("-"), col_of(number))


def key_label(first: Column | str, second: Column | str) -> Column:
    """``first`` alone, or ``first, second`` when the second part is present."""
    return F.concat_ws(", ", col_of(first), col_of(second))


def strip_chars(c: Column | str) -> Column:
    """Delete every apostrophe and parenthesis."""
    return F.translate(col_of(c), "'()", "")


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; NULL stays NULL."""
    out = s.str.normalize("NFC")
    return out.where(s.notna(), None)


def comparable_text(c: Column | str) -> Column:
    """NFC, every white-space run made one space, trimmed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(nfc(col_of(c)), r"\s+", " ")))


# An e-mail address: one @, a non-empty local part, no white space, and a
# domain of at least two non-empty dot-separated labels.
MAIL_PATTERN = r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+\z"


def mail_is_valid(c: Column | str) -> Column:
    """True for a well-formed e-mail address once trimmed (see MAIL_PATTERN)."""
    return F.trim(col_of(c)).rlike(MAIL_PATTERN)
