"""Find personal data, and the words that give it away, and take both out of texts.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Every
such value is a protected entity.  Words that share lines with one entity again
and again disclose it even where the value itself is gone, so the corpus is
searched for them: with ``p(e)`` the share of lines that hold the entity and
``p(e|t)`` its share among lines that hold the term, a term reveals
``log(p(e|t) / p(e))`` of the entity's information ``-log p(e)``.  Terms that
reveal more than a threshold are generalised, and removed above a second one.

Everything is expressed in Spark's own functions.  Positions count code points
from 0; ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.llm.tables import read_documents, small, stored

# Kinds in the order in which spans that start together are listed.  Possessive
# quantifiers (++) and the checks for a run's start match the same texts as the
# plain patterns, in time that grows with the text's length only.
EMAIL_CHARACTER = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{EMAIL_CHARACTER})){EMAIL_CHARACTER}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "term")
TAGS = {kind: f"<{kind.upper()}>" for kind in PATTERNS}
TERM_TAG = "<TERM>"

TERM = r"[^\p{L}\p{N}]+"  # what separates terms
MIN_LINES = 5
GENERALISE_ABOVE = 0.8
REMOVE_ABOVE = 0.95

SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a digit string passes the Luhn checksum."""
    def weighed(i: Column) -> Column:
        d = digits.substr(F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda acc, i: acc + weighed(i))
    return total % 10 == 0


def _byte(part: Column) -> Column:
    """Whether a run of digits is at most 255, however many zeros lead it."""
    value = F.concat(F.lit("0"), F.ltrim(part, F.lit("0")))
    return F.when(F.length(value) <= 4, value.cast("int") <= 255).otherwise(False)


ACCEPT = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), _byte),
    "card": lambda v: F.length(_digits(v)).between(14, 19) & _luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def _accepted(kind: str):
    return lambda span: ACCEPT[kind](span["value"])


def _of_kind(kind: int):
    return lambda span: span["kind"] == kind


# Cheap tests that every text with a match passes.
CAN_HOLD = {
    "email": lambda t: t.contains("@"),
    "ip": lambda t: t.rlike(r"[0-9]\.[0-9]"),
    "card": lambda t: t.rlike(r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]"),
    "phone": lambda t: t.contains("+"),
}


def _located(text: Column, pattern: Column, kind: int) -> Column:
    """All matches of a pattern with their positions: the text between matches gives the distances."""
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))
    return F.aggregate(pairs, start, step, lambda acc: acc["spans"])


def pattern_spans(text: Column) -> Column:
    """Spans of all e-mail addresses, IP addresses, card and phone numbers, by start, then kind.

    Matches of one kind are the leftmost ones that do not overlap; a match that
    fails its check (an address part over 255, a wrong checksum or number of
    digits) is dropped without looking for a shorter one.
    """
    none = F.array().cast(SPAN)
    found = [
        F.when(CAN_HOLD[kind](text), F.filter(_located(text, F.lit(pattern), i), _accepted(kind))).otherwise(none)
        for i, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    return F.array_sort(F.concat(*found))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    name = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["end"])), ",")


def _with_patterns(docs: DataFrame) -> DataFrame:
    """Row key, text and pattern spans.  Rows that repeat an id and text share a key and are treated alike."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), text.alias("text")).withColumn(
        "spans", pattern_spans(F.col("text")))


def disclosing_terms(docs: DataFrame, min_lines: int = MIN_LINES, threshold: float = GENERALISE_ABOVE) -> DataFrame:
    """Where terms that reveal a protected entity occur: ``key``, ``term`` and ``disclosure``, the largest share revealed.

    A term and an entity co-occur in a line.  Copies of a line count once, and a
    pair needs ``min_lines`` different lines, since nothing can be estimated
    from fewer.  Counts cover every line of every text.
    """
    lines = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), F.explode(F.split("text", "\n")).alias("line"))
    total = lines.select(F.approx_count_distinct(F.xxhash64("line"))).first()[0]
    entity_lines = stored((
        _with_patterns(docs).where(F.size("spans") > 0)
        .select("text", F.explode(F.array_distinct("spans.value")).alias("entity"))
        .select("entity", F.explode(F.split("text", "\n")).alias("line")).where(F.col("line").contains(F.col("entity")))
        .select("entity", F.xxhash64("line").alias("line_hash"), "line")
    ).dropDuplicates(["entity", "line_hash"]).select(
        "entity", "line_hash", F.array_distinct(F.split("line", TERM)).alias("all_terms"),
        F.array_distinct(F.split(F.replace("line", "entity", F.lit(" ")), TERM)).alias("other_terms")))
    entity_total = entity_lines.groupBy("entity").agg(F.count(F.lit(1)).alias("entity_lines"))
    # A term has at least the lines that it shares with any entity: common words are ruled out before all their lines are gathered.
    least = entity_lines.select("line_hash", F.explode("all_terms").alias("term")).distinct().groupBy("term").agg(F.count(F.lit(1)).alias("least_lines"))
    information = F.log(F.lit(float(total + 1)) / F.col("entity_lines"))

    def disclosure(term_lines: str) -> Column:
        return F.log(F.col("together") * F.lit(float(total + 1)) / (F.col("entity_lines") * F.col(term_lines))) / information

    pairs = (entity_lines.select("entity", F.explode("other_terms").alias("term")).where(F.length("term") > 1)
             .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= min_lines))
    pairs = stored(pairs.join(entity_total, "entity").join(stored(least), "term", "left").fillna(1, ["least_lines"])
                   .where((information <= 0) | (disclosure("least_lines") > threshold)))
    suspects = stored(pairs.select("term").distinct())
    held = stored(lines.select("key", F.xxhash64("line").alias("line_hash"), F.explode(F.array_distinct(F.split("line", TERM))).alias("term"))
                  .join(small(suspects), "term"))
    term_lines = held.select("term", "line_hash").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("term_lines"))
    strong = (
        pairs.join(term_lines, "term").withColumn("disclosure", disclosure("term_lines"))
        .groupBy("term").agg(F.max("disclosure").alias("disclosure")).where(F.col("disclosure") > threshold)
    )
    return held.select("key", "term").distinct().join(strong, "term")


def find_personal_data(docs: DataFrame, min_lines: int = MIN_LINES, generalise_above: float = GENERALISE_ABOVE,
                       remove_above: float = REMOVE_ABOVE) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with ``found``: a struct of ``base`` spans, all ``spans`` and the ``clean_text``.

    The row's columns may have any names.  A null
    text has no spans and stays null.  Clean texts show ``<EMAIL>``, ``<IP>``,
    ``<CARD>`` and ``<PHONE>`` for values and ``<TERM>`` for disclosing terms,
    or nothing where a term reveals more than ``remove_above``.
    """
    by_row = disclosing_terms(docs, min_lines, generalise_above).groupBy("key").agg(
        F.collect_set("term").alias("all"), F.collect_set(F.when(F.col("disclosure") > remove_above, F.col("term"))).alias("removed"))
    by_row = stored(by_row.select(F.col("key").alias("row_key"), F.struct("all", "removed").alias("terms")))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    key = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_hash"))
    text = F.coalesce("row.text", F.lit(""))
    rows = rows.join(small(by_row), key.eqNullSafe(F.col("row_key")), "left").withColumn("base", pattern_spans(text))
    either = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("terms.all", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    rows = rows.withColumn("spans", F.when(F.col("terms").isNull(), F.col("base")).otherwise(
        F.array_sort(F.concat("base", _located(text, either, len(PATTERNS))))))
    return rows.select("row", F.struct("base", "spans", _cleaned(text, F.col("spans"), F.col("terms.removed")).alias("clean_text")).alias("found"))


def _cleaned(text: Column, spans: Column, removed: Column) -> Column:
    """The text with every span replaced; of spans that overlap, the first gives the tag."""
    tags = F.array(*[F.lit(TAGS.get(k, TERM_TAG)) for k in KINDS])

    def step(acc: Column, s: Column) -> Column:
        tag = F.when(F.coalesce(F.array_contains(removed, s["value"]), F.lit(False)) & (s["kind"] == len(PATTERNS)), "").otherwise(F.get(tags, s["kind"]))
        fresh = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), tag)
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] >= acc["at"], fresh).otherwise(acc["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    end = F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(end)


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with personal data and disclosing terms taken out of ``text``; all other columns unchanged."""
    found = find_personal_data(docs)
    text = F.when(F.col("row.text").isNotNull(), F.col("found.clean_text")).alias("text")
    return found.select(*[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the pattern spans, and all spans."""
    found = find_personal_data(read_documents(spark, tables_dir).select("doc_id", "text"))
    counts = [F.size(F.filter("found.base", _of_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(PATTERNS)]
    return found.select("row.doc_id", *counts, F.sha2(listed(F.col("found.base")), 256).alias("base_sha256"), listed(F.col("found.spans")).alias("spans"))
