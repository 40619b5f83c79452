"""Free-text money, date and duration values turned into typed columns.

Each function takes a text column (lists already joined) and returns a typed
column using only built-in expressions, so the work stays inside Spark's
generated code.  Text in an unknown form gives null (or zero minutes for
running times); it never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelforge.functions import patterns as P

# Combined patterns: the leftmost match wins, the earlier form at the same start.
MONEY_EITHER = P.UNICODE_IGNORE_CASE + "(" + P.MONEY_FORM_A + ")|(" + P.MONEY_FORM_B + ")"
DATE_ANY = P.UNICODE + "(" + P.DATE_FORM_1 + ")|(" + P.DATE_FORM_2 + ")|(" + P.DATE_FORM_3 + ")|(" + P.DATE_FORM_4 + ")"
DURATION_PATTERN = P.UNICODE + P.DURATION


def _nonempty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def collapse_money_ranges(text: Column) -> Column:
    """Reduce a dollar range such as "$10–15 million" to its upper bound ("$15 million")."""
    return F.regexp_replace(text, P.MONEY_RANGE, "\\$")


def strip_citations(text: Column) -> Column:
    """Remove citation markers such as "[3]" and the whitespace after them."""
    return F.regexp_replace(text, P.UNICODE + P.CITATION, "")


def money_text(text: Column) -> Column:
    """The leftmost money match (form A preferred at the same start), or null."""
    return F.regexp_substr(text, F.lit(MONEY_EITHER))


def money_from_match(match: Column) -> Column:
    """Dollar amount of a money match.

    Form A ("$4.1 million", "$1.2 billion") keeps the digits and dots of the
    match and scales by 10^6 when it says "mill", else by 10^9.  Form B
    ("$1,234,567") drops "$", commas and spaces; dots stay, so "$1.234.567"
    does not read as a number and gives null.
    """
    is_a = match.rlike(P.UNICODE_IGNORE_CASE + "^(?:" + P.MONEY_FORM_A + ")$")
    a_number = F.regexp_replace(match, P.UNICODE + r"[^\d.]", "").try_cast("double")
    a_scale = F.when(F.lower(match).contains("mill"), F.lit(1e6)).otherwise(F.lit(1e9))
    b_number = F.regexp_replace(match, P.UNICODE + r"[$,\s]", "").try_cast("double")
    return F.when(is_a, a_number * a_scale).otherwise(b_number)


def parse_money(text: Column) -> Column:
    """Dollar amount of the leftmost money match in the text, or null."""
    return money_from_match(money_text(text))


def prepare_box_office(text: Column) -> Column:
    """Box-office text as the money parser sees it: ranges collapsed."""
    return collapse_money_ranges(text)


def prepare_budget(text: Column) -> Column:
    """Budget text as the money parser sees it: ranges collapsed, citations removed."""
    return strip_citations(collapse_money_ranges(text))


def _date_pattern(single_digit_days: bool) -> str:
    if single_digit_days:
        return DATE_ANY.replace(r"\s[123]\d,", r"\s[123]?\d,")
    return DATE_ANY


def date_text(text: Column, single_digit_days: bool = False) -> Column:
    """The leftmost match of the four date forms (the earlier form at the same start), or null."""
    return F.regexp_substr(text, F.lit(_date_pattern(single_digit_days)))


def date_from_match(match: Column, single_digit_days: bool = False) -> Column:
    """Date of a date-form match; impossible dates give null.

    The form is recognised from the match's shape: "July 14, 1995" and
    "1995/07/14" give that day, "July 1995" the first of the month, "1995"
    the first of January.
    """
    day_digits = r"[123]?\d" if single_digit_days else r"[123]\d"
    is1 = match.rlike(P.UNICODE + "^" + P.DATE_FORM_1.replace(r"[123]\d", day_digits) + "$")
    is2 = match.rlike(P.UNICODE + "^" + P.DATE_FORM_2 + "$")
    is3 = match.rlike(P.UNICODE + "^" + P.DATE_FORM_3 + "$")
    months = F.array(*[F.lit(m) for m in P.MONTH_NAMES])
    month_of_name = F.array_position(months, F.regexp_extract(match, r"^(\w+)", 1)).cast("int")
    year = F.when(is2, F.substring(match, 1, 4)).otherwise(F.regexp_extract(match, r"(\d{4})$", 1)).try_cast("int")
    month = (
        F.when(is2, F.substring(match, 6, 2).try_cast("int"))
        .when(is1 | is3, month_of_name)
        .otherwise(F.lit(1))
    )
    day = (
        F.when(is1, F.regexp_extract(match, P.UNICODE + r"\s(\d+),", 1).try_cast("int"))
        .when(is2, F.substring(match, 9, 2).try_cast("int"))
        .otherwise(F.lit(1))
    )
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(match.isNotNull() & (year >= 1), iso.try_cast("date"))


def parse_date(text: Column, single_digit_days: bool = False) -> Column:
    """Date of the leftmost of four forms; impossible dates give null.

    Form 1 needs a two-digit day from 10 to 39, so "July 4, 1995" falls
    through to the bare year.  With ``single_digit_days`` form 1 also accepts
    days 1 to 9.
    """
    return date_from_match(date_text(text, single_digit_days), single_digit_days)


def duration_text(text: Column) -> Column:
    """The leftmost running-time match, or null."""
    return F.regexp_substr(text, F.lit(DURATION_PATTERN))


def minutes_from_match(match: Column, text: Column) -> Column:
    """Minutes of a running-time match; no match gives 0.0 and a null text stays null.

    Re-reading the groups from the match alone gives the same groups as in
    the full text, because the pattern has no anchors or lookarounds.
    """
    def group(i: int) -> Column:
        return F.coalesce(F.regexp_extract(match, DURATION_PATTERN, i).try_cast("double"), F.lit(0.0))

    hours, minutes, only_minutes = group(1), group(2), group(3)
    minutes_total = F.when(only_minutes == 0, hours * 60 + minutes).otherwise(only_minutes)
    return F.when(text.isNotNull(), F.coalesce(minutes_total, F.lit(0.0)))


def parse_duration_minutes(text: Column) -> Column:
    """Minutes from "1 hour 42 minutes", "1h 42m" or "102 minutes".

    Missing groups count as 0; when the minutes-only group is 0 the result is
    hours * 60 + minutes.  Text with no match gives 0.0; null stays null.
    """
    return minutes_from_match(duration_text(text), text)


def extract_first(text: Column, pattern: str) -> Column:
    """Leftmost match of a pattern, or null when there is none."""
    return _nonempty(F.regexp_extract(text, "(" + pattern + ")", 1))
