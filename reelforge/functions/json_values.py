"""Expressions over JSON records held as text.

A record is parsed once into ``MAP<STRING, VARIANT>`` so that keys keep their
exact spelling (case, trailing spaces, dashes) and every value keeps its JSON
type: a string in one record may be a list in the next, and JSON ``null`` is
not the same as an absent key.

The helpers build Spark SQL expression text (``str``) from SQL expression
text, so a large per-record expression costs one parse in the JVM instead of
thousands of calls from Python; :func:`column` turns the text into a Column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

FIELDS_TYPE = "map<string,variant>"


def column(sql: str) -> Column:
    return F.expr(sql)


def lit(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def enable_last_duplicate_key(spark: SparkSession) -> None:
    """Let a key written twice in one JSON object keep its last value.

    Spark's VARIANT parser rejects duplicate keys by default; JSON readers in
    most languages keep the last occurrence, which is what record sources expect.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def record_fields(record: str, ordinal: str) -> str:
    """Parse JSON object text into ``MAP<STRING, VARIANT>``.

    Anything that is not a JSON object (malformed text, an array, a scalar,
    SQL null, an object followed by more text) fails the job with an error
    naming the record's ordinal.
    """
    # The parser stops after one value; inside brackets, text that follows the
    # object breaks the array or becomes a second element.
    objects = f"try_variant_get(try_parse_json(concat('[', {record}, ']')), '$', 'array<{FIELDS_TYPE}>')"
    whole = f"filter(array({objects}), a -> size(a) = 1 AND endswith(regexp_replace({record}, '[ \\\\t\\\\r\\\\n]+$', ''), '}}'))"
    fields = f"get(get({whole}, 0), 0)"
    failure = f"raise_error(concat('record at ordinal ', cast({ordinal} as string), ' is not a JSON object'))"
    return f"coalesce({fields}, {failure})"


def has_key(fields: str, key: str) -> str:
    """True when the key is present, even if it holds JSON null."""
    return f"map_contains_key({fields}, {lit(key)})"


def value_of(fields: str, key: str) -> str:
    """The VARIANT value of a key; SQL null when the key is absent."""
    return f"element_at({fields}, {lit(key)})"


def is_json_null(value: str) -> str:
    """True for an absent value or an explicit JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def value_type(value: str) -> str:
    """JSON type name: string, array, object, boolean, number or null."""
    schema = f"schema_of_variant({value})"
    return (
        f"(CASE WHEN {value} IS NULL THEN CAST(NULL AS STRING) WHEN is_variant_null({value}) THEN 'null' "
        f"WHEN {schema} = 'STRING' THEN 'string' WHEN startswith({schema}, 'ARRAY') THEN 'array' "
        f"WHEN startswith({schema}, 'OBJECT') THEN 'object' WHEN {schema} = 'BOOLEAN' THEN 'boolean' "
        f"ELSE 'number' END)"
    )


def value_json(value: str) -> str:
    """Compact JSON text of a value, non-ASCII characters left unescaped."""
    return f"to_json({value})"


def is_string(value: str) -> str:
    return f"(schema_of_variant({value}) = 'STRING')"


def as_string(value: str) -> str:
    return f"try_variant_get({value}, '$', 'string')"


def is_string_list(value: str) -> str:
    """True for a JSON array whose elements are all strings (an empty array counts)."""
    elements = f"try_variant_get({value}, '$', 'array<variant>')"
    return f"({elements} IS NOT NULL AND forall({elements}, e -> schema_of_variant(e) = 'STRING'))"


def field_text(value: str) -> str:
    """A string as is; any other JSON value as its compact JSON text; null for JSON null."""
    return (
        f"(CASE WHEN {is_json_null(value)} THEN CAST(NULL AS STRING) "
        f"WHEN {is_string(value)} THEN {as_string(value)} ELSE {value_json(value)} END)"
    )


def joined_text(value: str, sep: str = " ") -> str:
    """A string as is; a list of strings joined with ``sep``; anything else null."""
    return (
        f"(CASE WHEN {is_json_null(value)} THEN CAST(NULL AS STRING) "
        f"WHEN {is_string(value)} THEN {as_string(value)} "
        f"WHEN {is_string_list(value)} THEN array_join(try_variant_get({value}, '$', 'array<string>'), {lit(sep)}) "
        f"ELSE CAST(NULL AS STRING) END)"
    )


def first_present(fields: str, keys: Sequence[str], value_type: str = "VARIANT") -> str:
    """The value of the first key present, in order; presence counts even for JSON null."""
    branches = " ".join(f"WHEN {has_key(fields, k)} THEN {value_of(fields, k)}" for k in keys)
    return f"(CASE {branches} ELSE CAST(NULL AS {value_type}) END)"


def key_array(keys: Sequence[str]) -> str:
    return "array(" + ", ".join(lit(k) for k in keys) + ")"


def only_keys(fields: str, keys: Sequence[str]) -> str:
    """The map restricted to the given keys."""
    return f"map_filter({fields}, (k, v) -> array_contains({key_array(keys)}, k))"


def text_map(fields: str, keys: Sequence[str], text) -> str:
    """Map of the given keys (where present) to ``text(value)``; JSON null keeps its key with a null text.

    One lambda per record replaces a separate expression per key.
    """
    return f"transform_values({only_keys(fields, keys)}, (k, v) -> {text('v')})"


def object_text_in_order(folded: str, keys: Sequence[str]) -> str:
    """JSON object text of a map, members ordered as in ``keys``; null when the map is empty."""
    arr = key_array(keys)
    ordered = f"array_sort(map_keys({folded}), (a, b) -> CAST(array_position({arr}, a) - array_position({arr}, b) AS INT))"
    return f"(CASE WHEN size({folded}) > 0 THEN to_json(map_from_arrays({ordered}, transform({ordered}, k -> {folded}[k]))) END)"


def any_key(fields: str, keys: Sequence[str]) -> str:
    """True when any of the keys is present."""
    return "(" + " OR ".join(has_key(fields, k) for k in keys) + ")" if keys else "false"
