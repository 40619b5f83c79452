"""Conversions of exported text columns to typed values.

Spark's own string casts are more lenient than a data check wants (they
accept "1d", "NaN", "2020-1-1" or "2020"), so each conversion first checks the
text's shape and only then casts.  A value that passes the shape check but is
out of range (a 20-digit integer, 31 February) still fails.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted after trimming spaces; \z, unlike $, does not allow a line break at the end.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_SHAPES = {"bigint": INTEGER_TEXT, "double": DECIMAL_TEXT, "date": ISO_DATE_TEXT}


def blank_to_null(text: Column) -> Column:
    """Empty text counts as missing."""
    return F.nullif(text, F.lit(""))


def convert(text: Column, target: str) -> Column:
    """Typed value, or null when the text is missing or does not convert."""
    if target not in _SHAPES:
        raise ValueError(f"unsupported target type {target!r}; use one of {sorted(_SHAPES)}")
    trimmed = F.trim(blank_to_null(text))
    return F.when(trimmed.rlike(_SHAPES[target]), trimmed.try_cast(target))


def fails_conversion(text: Column, target: str) -> Column:
    """True for a present, non-empty value that does not convert."""
    present = blank_to_null(text).isNotNull()
    return present & convert(text, target).isNull()


def convert_or_fail(text: Column, target: str, column_name: str) -> Column:
    """Typed value; a present value that does not convert fails the job, naming the column."""
    message = F.concat(
        F.lit(f"column {column_name} has a value that does not convert to {target}: "),
        F.coalesce(text, F.lit("null")),
    )
    return F.when(fails_conversion(text, target), F.raise_error(message)).otherwise(convert(text, target))


def flag_to_boolean(text: Column, true_value: str = "True") -> Column:
    """True only for the exact text ``true_value``; anything else, null included, is false."""
    return text.eqNullSafe(F.lit(true_value))


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """UTC wall-clock time ``seconds`` after the epoch, without a time zone.

    Values are read as seconds with no correction; a time after
    9999-12-31 23:59:59 gives null.
    """
    max_seconds = 253402300799  # 9999-12-31 23:59:59 UTC
    min_seconds = -62135596800  # 0001-01-01 00:00:00 UTC
    in_range = (seconds <= max_seconds) & (seconds >= min_seconds)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(in_range, F.timestamp_add("SECOND", seconds, epoch))


def shortest_e_text(column_name: str) -> Column:
    """The fewest ``%e`` digits (1 to 17 significant) of a double that read back as the same double."""
    x = f"`{column_name}`"
    tries = " ".join(
        f"WHEN cast(format_string('%.{p}e', {x}) as double) = {x} THEN format_string('%.{p}e', {x})" for p in range(17)
    )
    return F.expr(f"CASE {tries} ELSE format_string('%.16e', {x}) END")


def double_text_from_e(e_name: str, column_name: str) -> Column:
    """Shortest round-trip text from a value's shortest ``%e`` text (see :func:`with_double_text`)."""
    x = f"`{column_name}`"
    e = f"`{e_name}`"
    sign = f"regexp_extract({e}, '^(-?)', 1)"
    lead = f"regexp_extract({e}, '^-?([0-9])', 1)"
    frac = f"regexp_extract({e}, '^-?[0-9][.]?([0-9]*)e', 1)"
    exp_text = f"regexp_extract({e}, 'e([+-][0-9]+)$', 1)"
    exp = f"cast({exp_text} as int)"
    digits = f"concat({lead}, {frac})"
    padded = f"rpad({digits}, greatest({exp} + 1, length({digits})), '0')"
    whole = f"substring({padded}, 1, {exp} + 1)"
    rest = f"substring({padded}, {exp} + 2)"
    positional_big = f"concat({sign}, {whole}, '.', CASE WHEN {rest} = '' THEN '0' ELSE {rest} END)"
    positional_small = f"concat({sign}, '0.', repeat('0', -{exp} - 1), {digits})"
    mantissa = f"concat({lead}, CASE WHEN {frac} = '' THEN '' ELSE concat('.', {frac}) END)"
    return F.expr(
        f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'nan' "
        f"WHEN {x} = double('infinity') THEN 'inf' WHEN {x} = double('-infinity') THEN '-inf' "
        f"WHEN {exp} >= 0 AND {exp} < 16 THEN {positional_big} "
        f"WHEN {exp} < 0 AND {exp} >= -4 THEN {positional_small} "
        f"ELSE concat({sign}, {mantissa}, 'e', {exp_text}) END"
    )


def with_double_text(df, column_name: str, out: str):
    """Add ``out``: a double column as shortest round-trip text (10000000.0, 0.0001, 1e+16, 1.5e-05).

    Positional for magnitudes from 1e-4 up to 1e16, scientific with a signed
    two-digit exponent otherwise.  Built in two steps so the digit search is
    computed once per value.
    """
    staged = df.withColumn("__e", shortest_e_text(column_name))
    return staged.withColumn(out, double_text_from_e("__e", column_name)).drop("__e")
