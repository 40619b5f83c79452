"""Operators on ragged JSON records held as ``(ordinal, record)`` rows.

Records are parsed once into a ``fields`` column of ``MAP<STRING, VARIANT>``.
Key presence, synonym precedence and alternative-title folding are all map
expressions evaluated per row, so none of them shuffles.  Expressions are
written as Spark SQL text (see :mod:`reelforge.functions.json_values`).
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.functions import json_values as J

FIELDS = "fields"


def parse_records(df: DataFrame, record: str = "record", ordinal: str = "ordinal") -> DataFrame:
    """Add the parsed ``fields`` map; a record that is not a JSON object fails the job.

    The map comes out of a one-element ``explode``: filters on it cannot move
    below that, where they would parse each record again for every key they test.
    """
    J.enable_last_duplicate_key(df.sparkSession)
    parsed = J.column(J.record_fields(J.ident(record), J.ident(ordinal)))
    return df.select("*", F.explode(F.array(parsed)).alias(FIELDS))


def key_checks(
    fields: str,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> str:
    """True when the record has one of ``any_of``, all of ``all_of`` and none of ``none_of``."""
    parts = []
    if any_of:
        parts.append(J.any_key(fields, any_of))
    parts += [J.has_key(fields, k) for k in all_of]
    parts += [f"NOT {J.has_key(fields, k)}" for k in none_of]
    return "(" + " AND ".join(parts) + ")" if parts else "true"


def filter_by_keys(
    df: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Keep records by key presence; a key holding JSON null counts as present."""
    return df.filter(J.column(key_checks(FIELDS, any_of, all_of, none_of)))


def failure_reasons(checks: Sequence[tuple[str, str]]) -> str:
    """Array of the names whose failure condition holds, in the given order."""
    items = ", ".join(f"CASE WHEN {cond} THEN {J.lit(name)} END" for name, cond in checks)
    return f"filter(array({items}), x -> x IS NOT NULL)"


def explode_fields(df: DataFrame, keep: Sequence[str] = ("ordinal",)) -> DataFrame:
    """Long form: one row per record and top-level key, with the VARIANT value."""
    return df.select(*keep, F.explode(F.col(FIELDS)).alias("key", "value"))


def _key_array(keys: Sequence[str]) -> str:
    return "array(" + ", ".join(J.lit(k) for k in keys) + ")"


def fold_keys(fields: str, keys: Sequence[str]) -> tuple[str, str]:
    """Split fields into (remaining fields, folded fields) by key membership."""
    arr = _key_array(keys)
    folded = f"map_filter({fields}, (k, v) -> array_contains({arr}, k))"
    remaining = f"map_filter({fields}, (k, v) -> NOT array_contains({arr}, k))"
    return remaining, folded


def merge_synonyms(fields: str, synonyms: Mapping[str, Sequence[str]]) -> str:
    """Rename synonym keys onto their targets.

    ``synonyms`` maps a target key to its source keys, highest precedence
    first; the target's own key ranks last.  The first key present wins, even
    when it holds JSON null.  Source keys disappear from the result.
    """
    names = set()
    entries = []
    for target, sources in synonyms.items():
        order = list(sources) + [target]
        names.update(order)
        entries.append(
            f"CASE WHEN {J.any_key(fields, order)} THEN "
            f"named_struct('key', {J.lit(target)}, 'value', {J.first_present(fields, order)}) END"
        )
    rest = f"map_filter({fields}, (k, v) -> NOT array_contains({_key_array(sorted(names))}, k))"
    merged = f"map_from_entries(filter(array({', '.join(entries)}), e -> e IS NOT NULL))"
    return f"map_concat({rest}, {merged})"


def distinct_keys(df: DataFrame) -> list[str]:
    """Distinct top-level keys across all records, sorted: they become columns, so all are collected."""
    keys = df.select(F.explode(F.map_keys(F.col(FIELDS))).alias("key")).distinct().orderBy("key").collect()
    return [r["key"] for r in keys]


def column_names_for_keys(keys: Sequence[str]) -> list[str]:
    """Output column names for keys; keys equal but for case get a numeric suffix.

    Spark resolves column names without regard to case, so "Release date" and
    "Release Date" cannot both be columns.
    """
    seen: dict[str, int] = {}
    names = []
    for k in keys:
        folded = k.lower()
        seen[folded] = seen.get(folded, 0) + 1
        names.append(k if seen[folded] == 1 else f"{k}__{seen[folded]}")
    return names


def widen_records(df: DataFrame, keys: Sequence[str] | None = None, keep: Sequence[str] = ("ordinal",)) -> DataFrame:
    """One column per key, holding the value as text (a string as is, other values as JSON); absent keys null."""
    if keys is None:
        keys = distinct_keys(df)
    names = column_names_for_keys(keys)
    values = df.select(*keep, *[J.column(J.value_of(FIELDS, k)).alias(f"__v{i}") for i, k in enumerate(keys)])
    return values.select(*keep, *[J.column(J.field_text(f"__v{i}")).alias(n) for i, n in enumerate(names)])
