"""Jobs over the scraped film records (``wiki_film_records``).

The raw table holds one JSON object per row with a file ordinal.  These jobs
filter records that describe films, fold alternative titles, merge synonym
keys, derive the film-database id, keep the first record per id, and turn the
free-text money, date and running-time values into typed columns.  Profiling
jobs report on keys, value types and pattern coverage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions import json_values as J
from reelforge.functions import normalize as N
from reelforge.functions import patterns as P
from reelforge.operators import profile, records, tables
from reelforge.plans import wiki_fields as W
from reelforge.sources import sinks
from reelforge.sources.tables import wiki_records


FIELDS = records.FIELDS


def sql(text: str) -> Column:
    """A Column from Spark SQL expression text."""
    return J.column(text)


def is_film(fields: str = FIELDS) -> str:
    """A film record has a film-database link, a director key and no episode count."""
    return records.key_checks(fields, any_of=W.DIRECTOR_KEYS, all_of=(W.LINK_KEY,), none_of=(W.SERIES_KEY,))


def film_failure_reasons(fields: str = FIELDS) -> str:
    """Why a record is not a usable film, in a fixed order."""
    return records.failure_reasons(
        [
            ("no_imdb_link", f"NOT {J.has_key(fields, W.LINK_KEY)}"),
            ("no_director", f"NOT {J.any_key(fields, W.DIRECTOR_KEYS)}"),
            ("series", J.has_key(fields, W.SERIES_KEY)),
        ]
    )


def imdb_id_of(fields: str = FIELDS) -> str:
    """tt plus seven digits from the link, if the link is a string; else null."""
    link = J.value_of(fields, W.LINK_KEY)
    return f"(CASE WHEN {J.is_string(link)} THEN regexp_substr({J.as_string(link)}, {J.lit(P.IMDB_ID)}) END)"


def parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records with their parsed ``fields`` map."""
    return records.parse_records(wiki_records(spark, tables_dir))


# --- record selection -------------------------------------------------------

def film_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records that describe films (with ``fields``)."""
    return parsed_records(spark, tables_dir).filter(sql(is_film()))


def filter_film_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a film-database link and a director key and no episode count, unchanged."""
    return film_records(spark, tables_dir).select("ordinal", "record")


def _quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.filter(sql(f"NOT {is_film()}")).select("ordinal", "record", sql(film_failure_reasons()).alias("reasons"))


def quarantined_wiki_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that do not describe films, with every reason each fails."""
    return _quarantined(parsed_records(spark, tables_dir))


def split_wiki_records(spark: SparkSession, tables_dir: str, kept: sinks.Target, quarantine: sinks.Target) -> list[sinks.WriteResult]:
    """Write film records and quarantined records to separate tables."""
    parsed = parsed_records(spark, tables_dir)
    return [
        sinks.replace_table(parsed.filter(sql(is_film())).select("ordinal", "record"), kept, "wiki_films"),
        sinks.replace_table(_quarantined(parsed), quarantine, "wiki_quarantine"),
    ]


def quarantine_wiki_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside records that are not usable films: writes kept and quarantined records apart, returns the quarantine."""
    root = sinks.scratch_dir(spark, "wiki-split")
    kept, quarantine = sinks.Target.path(f"{root}/films"), sinks.Target.path(f"{root}/quarantine")
    split_wiki_records(spark, tables_dir, kept, quarantine)
    return sinks.read_target(spark, quarantine)


def extract_imdb_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film-database id of every record, from its link."""
    return parsed_records(spark, tables_dir).select("ordinal", sql(imdb_id_of()).alias("imdb_id"))


def deduplicated_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film records, one per imdb_id (the lowest ordinal); null ids form one group."""
    films = film_records(spark, tables_dir).withColumn("imdb_id", sql(imdb_id_of()))
    return tables.dedup_keep_first(films, ["imdb_id"], "ordinal")


def dedup_wiki_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first film record in file order for every film id."""
    return deduplicated_films(spark, tables_dir).select("ordinal", "imdb_id", "record")


# --- key reshaping ----------------------------------------------------------

def fold_alt_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record and alternative-title key present in it, value as JSON text."""
    parsed = parsed_records(spark, tables_dir)
    _, folded = records.fold_keys(FIELDS, W.ALT_TITLE_KEYS)
    return parsed.select("ordinal", F.explode(sql(folded)).alias("alt_key", "value")).select(
        "ordinal", "alt_key", sql(J.value_json("value")).alias("alt_value")
    )


def merge_wiki_synonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's ten merged fields, as text, by fixed key precedence."""
    parsed = parsed_records(spark, tables_dir)
    texts = parsed.select("ordinal", sql(J.text_map(FIELDS, _merged_keys(), J.field_text)).alias("texts"))
    return texts.select(
        "ordinal",
        *[sql(J.first_present("texts", W.precedence(t), "STRING")).alias(name) for t, name in W.MERGED_NAMES.items()],
    )


def cleaned_fields(fields: str = FIELDS) -> str:
    """Fields after alternative titles are folded into ``alt_titles`` and synonyms renamed."""
    remaining, _ = records.fold_keys(fields, W.ALT_TITLE_KEYS)
    merged = records.merge_synonyms(remaining, W.SYNONYMS)
    # A record's own alt_titles key gives way to the folded titles.
    folded = f"map_concat(map_filter({merged}, (k, v) -> k != 'alt_titles'), map('alt_titles', parse_json('{{}}')))"
    return f"(CASE WHEN {J.any_key(fields, W.ALT_TITLE_KEYS)} THEN {folded} ELSE {merged} END)"


def drop_sparse_wiki_columns(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """Which cleaned fields survive the rule that a field null in 90% or more of the films is dropped."""
    films = deduplicated_films(spark, tables_dir).select("imdb_id", sql(cleaned_fields()).alias("f"))
    per_key = films.select(F.explode("f").alias("key", "value")).groupBy("key").agg(
        F.count_if(sql(f"NOT {J.is_json_null('value')}")).alias("non_null")
    )
    id_row = films.agg(F.count("imdb_id").alias("non_null")).select(F.lit("imdb_id").alias("key"), "non_null")
    total = films.agg(F.count(F.lit(1)).alias("__n"))
    out = per_key.unionByName(id_row).crossJoin(total)
    return out.select(
        F.col("key").alias("column_name"),
        F.col("non_null"),
        ((F.col("__n") - F.col("non_null")) < F.lit(threshold) * F.col("__n")).alias("kept"),
    )


def widen_wiki_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One column per distinct key across all records (values as text), absent keys null."""
    return records.widen_records(parsed_records(spark, tables_dir))


def read_wiki_record_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of the records: ordinal, exact key, JSON type and compact JSON value."""
    long = records.explode_fields(parsed_records(spark, tables_dir))
    return long.select(
        "ordinal", "key", sql(J.value_type("value")).alias("value_type"), sql(J.value_json("value")).alias("value_json")
    )


# --- value parsing ----------------------------------------------------------

def _raw_field_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record and raw money/date/duration key present (exact keys, no synonyms)."""
    parsed = parsed_records(spark, tables_dir)
    entries = ", ".join(
        f"CASE WHEN {J.has_key(FIELDS, k)} THEN named_struct('field', {J.lit(k)}, 'value', {J.value_of(FIELDS, k)}) END"
        for k in W.RAW_VALUE_KEYS
    )
    return parsed.select("ordinal", F.explode(sql(f"filter(array({entries}), e -> e IS NOT NULL)")).alias("e")).select(
        "ordinal", "e.field", "e.value"
    )


def join_list_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money, date and duration values as single strings, lists joined with spaces."""
    rows = _raw_field_rows(spark, tables_dir).filter(sql(f"NOT {J.is_json_null('value')}"))
    return rows.select("ordinal", "field", sql(J.joined_text("value")).alias("value_text"))


def wiki_non_string_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money, date and duration values that are not plain strings, with their JSON type."""
    rows = _raw_field_rows(spark, tables_dir).filter(sql(f"NOT {J.is_json_null('value')} AND NOT {J.is_string('value')}"))
    return rows.select(
        "ordinal", "field", sql(J.value_type("value")).alias("value_type"), sql(J.value_json("value")).alias("value_json")
    )


PARSED_FIELDS = ("box_office", "budget", "release_date", "running_time")


def _field_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_texts(parsed_records(spark, tables_dir))


def field_texts(parsed: DataFrame, keep: tuple = ("ordinal",)) -> DataFrame:
    """Per record: the four parse inputs as joined text, plus whether each value is present.

    A map-wide lambda joins every parse input once per record; a JSON null
    keeps its key with a null text, so presence and text come from one map.
    """
    staged = parsed.select(
        *keep,
        sql(J.text_map(FIELDS, PARSE_KEYS, J.joined_text)).alias("joins"),
        sql(J.text_map(FIELDS, PARSE_KEYS, lambda v: f"NOT {J.is_json_null(v)}")).alias("present"),
    )
    sources = {
        "box_office": (W.BOX_OFFICE_KEY,),
        "budget": (W.BUDGET_KEY,),
        "release_date": W.precedence("Release date"),
        "running_time": W.precedence("Running time"),
    }
    cols = []
    for name, keys in sources.items():
        cols += [
            sql(f"coalesce({J.first_present('present', keys, 'BOOLEAN')}, false)").alias(f"{name}_present"),
            sql(J.first_present("joins", keys, "STRING")).alias(f"{name}_text"),
        ]
    return staged.select(*keep, *cols)


def _parsed(texts: DataFrame, name: str) -> DataFrame:
    """Typed value of one parsed field, staged as text -> leftmost match -> value."""
    text = F.col(f"{name}_text")
    if name == "box_office":
        match = N.money_text(N.prepare_box_office(text))
    elif name == "budget":
        match = N.money_text(N.prepare_budget(text))
    elif name == "release_date":
        match = N.date_text(text)
    else:
        match = N.duration_text(text)
    staged = texts.select("ordinal", text.alias("text"), match.alias("match"))
    m = F.col("match")
    if name in ("box_office", "budget"):
        value = N.money_from_match(m)
    elif name == "release_date":
        value = N.date_from_match(m)
    else:
        value = N.minutes_from_match(m, F.col("text"))
    return staged.select("ordinal", value.alias(name))


def parse_box_office(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box office in dollars for every record with a box-office value."""
    return _parsed(_field_texts(spark, tables_dir).filter("box_office_present"), "box_office")


def parse_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget in dollars for every record with a budget value (citations removed first)."""
    return _parsed(_field_texts(spark, tables_dir).filter("budget_present"), "budget")


def parse_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release date for every record with a release-date value."""
    return _parsed(_field_texts(spark, tables_dir).filter("release_date_present"), "release_date")


def parse_running_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running time in minutes for every record with a running-time value (unknown text gives 0)."""
    return _parsed(_field_texts(spark, tables_dir).filter("running_time_present"), "running_time")


def unmatched_money_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-office and budget texts in neither money form; their amounts are lost."""
    t = _field_texts(spark, tables_dir)
    entries = F.array(
        F.struct(F.lit(W.BOX_OFFICE_KEY).alias("field"), N.prepare_box_office(F.col("box_office_text")).alias("value_text")),
        F.struct(F.lit(W.BUDGET_KEY).alias("field"), N.prepare_budget(F.col("budget_text")).alias("value_text")),
    )
    rows = t.select("ordinal", F.explode(entries).alias("e")).select("ordinal", "e.field", "e.value_text")
    return profile.unmatched_values(rows, "value_text", [N.MONEY_EITHER])


def unmatched_release_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release-date texts in none of the four date forms."""
    t = _field_texts(spark, tables_dir)
    rows = t.select("ordinal", F.col("release_date_text").alias("value_text"))
    return profile.unmatched_values(rows, "value_text", [N.DATE_ANY])


def unmatched_running_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running-time texts in no known form; the load turns them into zero minutes."""
    t = _field_texts(spark, tables_dir)
    rows = t.select("ordinal", F.col("running_time_text").alias("value_text"))
    return profile.unmatched_values(rows, "value_text", [N.DURATION_PATTERN])


def unknown_text_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Formats of the money, date and duration texts that the load can't read: how often each occurs, and an example.

    A format is the text in lower case with every number written 9 and single
    spaces, so that texts which one new pattern would read fall together.
    """
    texts = _field_texts(spark, tables_dir)
    known = (
        (W.BOX_OFFICE_KEY, N.prepare_box_office(F.col("box_office_text")), N.MONEY_EITHER), (W.BUDGET_KEY, N.prepare_budget(F.col("budget_text")), N.MONEY_EITHER),
        ("release_date", F.col("release_date_text"), N.DATE_ANY), ("running_time", F.col("running_time_text"), N.DURATION_PATTERN))
    lost = [F.when(~text.rlike(pattern), F.struct(F.lit(field).alias("field"), text.alias("value_text"))) for field, text, pattern in known]
    rows = texts.select(F.explode(F.array_compact(F.array(*lost))).alias("e")).select("e.*")
    return profile.text_formats(rows, "field", "value_text")


def wiki_pattern_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many money, date and running-time values contain each known pattern (ignoring case)."""
    t = _field_texts(spark, tables_dir)
    long = t.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("field"), F.col(f"{name}_text").alias("text"))
                    for name in ("box_office", "budget", "release_date", "running_time")
                ]
            )
        ).alias("e")
    ).select("e.field", "e.text").filter(F.col("text").isNotNull())
    flag = P.UNICODE_IGNORE_CASE
    money = [("money_a", flag + P.MONEY_FORM_A), ("money_b", flag + P.MONEY_FORM_B)]
    patterns = {
        "box_office": money,
        "budget": money,
        "release_date": [(f"date_{i}", flag + p) for i, p in enumerate((P.DATE_FORM_1, P.DATE_FORM_2, P.DATE_FORM_3, P.DATE_FORM_4), 1)],
        "running_time": [
            ("minutes_only", flag + P.MINUTES_ONLY),
            ("leading_m", flag + P.LEADING_M),
            ("duration", flag + P.DURATION),
        ],
    }
    return profile.pattern_coverage(long, "field", "text", patterns)


# --- cleaned films ----------------------------------------------------------

CLEAN_COLUMNS = (
    "ordinal", "imdb_id", "url", "title", "imdb_link", "director", "writers", "producers", "starring",
    "composers", "cinematography", "editors", "production_company", "distributor", "country", "language",
    "based_on", "alt_titles", "box_office", "budget", "release_date", "running_time",
)


def _merged_keys() -> list[str]:
    return [k for t in W.SYNONYMS for k in W.precedence(t)]


TEXT_KEYS = tuple(W.PLAIN_KEYS) + tuple(k for t, name in W.MERGED_NAMES.items()
                                        if name not in ("running_time_text", "release_date_text") for k in W.precedence(t))
PARSE_KEYS = (W.BOX_OFFICE_KEY, W.BUDGET_KEY) + W.precedence("Release date") + W.precedence("Running time")


def clean_films(films: DataFrame) -> DataFrame:
    """Typed columns of deduplicated film records (input has ``ordinal``, ``imdb_id``, ``fields``).

    Built in stages (text maps, texts, leftmost pattern matches, typed
    values): each value is turned into text once per record by a map-wide
    lambda, and each later stage reads the previous one's columns.
    """
    maps = films.select(
        "ordinal",
        "imdb_id",
        sql(J.only_keys(FIELDS, W.ALT_TITLE_KEYS)).alias("alt"),
        sql(J.text_map(FIELDS, TEXT_KEYS, J.field_text)).alias("texts"),
        sql(J.text_map(FIELDS, PARSE_KEYS, J.joined_text)).alias("joins"),
    )
    text_cols = [sql(J.value_of("texts", key)).alias(out) for key, out in W.PLAIN_KEYS.items()]
    text_cols += [
        sql(J.first_present("texts", W.precedence(t), "STRING")).alias(name)
        for t, name in W.MERGED_NAMES.items()
        if name not in ("running_time_text", "release_date_text")
    ]
    texts = maps.select(
        "ordinal",
        "imdb_id",
        sql(J.object_text_in_order("alt", W.ALT_TITLE_KEYS)).alias("alt_titles"),
        *text_cols,
        sql(J.value_of("joins", W.BOX_OFFICE_KEY)).alias("box_office_text"),
        sql(J.value_of("joins", W.BUDGET_KEY)).alias("budget_text"),
        sql(J.first_present("joins", W.precedence("Release date"), "STRING")).alias("release_date_text"),
        sql(J.first_present("joins", W.precedence("Running time"), "STRING")).alias("running_time_text"),
    )
    matches = texts.select(
        *[c for c in texts.columns if not c.endswith("_text")],
        N.money_text(N.prepare_box_office(F.col("box_office_text"))).alias("box_office_m"),
        N.money_text(N.prepare_budget(F.col("budget_text"))).alias("budget_m"),
        N.date_text(F.col("release_date_text")).alias("release_date_m"),
        N.duration_text(F.col("running_time_text")).alias("running_time_m"),
        F.col("running_time_text"),
    )
    typed = {
        "box_office": N.money_from_match(F.col("box_office_m")),
        "budget": N.money_from_match(F.col("budget_m")),
        "release_date": N.date_from_match(F.col("release_date_m")),
        "running_time": N.minutes_from_match(F.col("running_time_m"), F.col("running_time_text")),
    }
    return matches.select(*[typed.get(c, F.col(c)).alias(c) for c in CLEAN_COLUMNS])


def clean_wiki_movies(spark: SparkSession, tables_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """One typed row per film id: filtered, folded, merged, parsed and deduplicated.

    ``ids``: a table of the ``imdb_id`` values to clean (default: all records).

    Each record is cleaned where it is read, and only the compact typed rows
    are shuffled to keep the first record per id (cleaning is per record, so
    cleaning before or after deduplication gives the same rows).
    """
    films = film_records(spark, tables_dir).withColumn("imdb_id", sql(imdb_id_of()))
    if ids is not None:
        films = films.join(ids, "imdb_id", "left_semi")
    return tables.dedup_keep_first(clean_films(films), ["imdb_id"], "ordinal")


# --- profiles ----------------------------------------------------------------

def wiki_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct top-level key: records holding it, holding a non-null value, holding a list."""
    long = records.explode_fields(parsed_records(spark, tables_dir))
    return long.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(sql(f"NOT {J.is_json_null('value')}")).alias("non_null"),
        F.count_if(sql(f"{J.value_type('value')} = 'array'")).alias("lists"),
    )


def wiki_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of language values among deduplicated films; a list is one whole value."""
    films = deduplicated_films(spark, tables_dir)
    lang = sql(J.field_text(J.value_of(FIELDS, "Language")))
    return profile.value_counts(films, lang, "language", "records")


def slice_wiki_records(spark: SparkSession, tables_dir: str, width: int = 5, middle_start: int = 3600) -> DataFrame:
    """Records by file position: the first ``width``, the last ``width`` and ``width`` from ``middle_start``.

    Only ordinals are sorted; the few records shown are fetched by theirs.
    """
    raw = wiki_records(spark, tables_dir)
    n = raw.count()
    positioned = tables.with_positions(raw.select("ordinal"), "ordinal")
    pos = F.col("position")
    names = F.array(
        F.when(pos < width, F.lit("head")),
        F.when(pos >= n - width, F.lit("tail")),
        F.when((pos >= middle_start) & (pos < middle_start + width), F.lit("middle")),
    )
    shown = positioned.select(F.explode(F.filter(names, lambda x: x.isNotNull())).alias("slice_name"), "position", "ordinal")
    # At most three slices of ``width`` rows.
    return raw.join(F.broadcast(shown), "ordinal").select("slice_name", "position", "ordinal", "record")
