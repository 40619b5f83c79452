"""Repair of conversations whose turns are damaged, at the lowest cost.

A whole conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Each feasible length gives one target string of role
initials (``uaua...``, with or without ``s``), and the turns are aligned with
it as in the Wagner-Fischer edit distance.  The cheapest alignment so far
bounds the next ones: only lengths and diagonals that can still reach its cost
are looked at (Ukkonen's band).  Of equally cheap alignments the one with the
alphabetically smallest list of edits is kept.

Edits, by initial: Keep (0), Rerole to user or assistant (2), Delete (3),
Insert an empty user or assistant turn (2).  A truncated turn that stays adds
1.  Blank and repeated turns must be deleted.

A conversation may be very long, so its turns are sorted across tasks and cut
into blocks.  Every block is aligned from each role that may precede it to each
that may end it, and only these few alignments are chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
TRUNCATED = 1
# Turns aligned at a time.
BLOCK = 64
# Conversations reported at a time.
REPORTED = 1_000

# What stands before a turn: nothing, or a turn with this role initial.
STATES = ("", "s", "u", "a")
# Turns to insert after the last one, by what stands there.
ENDINGS = {"": "", "a": "", "u": "I", "s": "II"}
ROLES = {"u": "user", "a": "assistant"}

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def following(state: str) -> str:
    """The initial of the user or assistant turn that may come next."""
    return "a" if state == "u" else "u"


def _distance(surplus: int) -> int:
    """The least cost of having so many more turns than targets, or fewer if negative."""
    return DELETE * surplus if surplus > 0 else -INSERT * surplus


def align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that turn ``turns`` into ``target``, if they cost at most ``limit``.

    ``turns`` has two characters a turn: its role initial, and ``1`` if it is
    truncated.  No edit comes after the last turn's.
    """
    m, n = len(turns) // 2, len(target)
    band = [d for d in range(-limit // INSERT, limit // DELETE + 1) if _distance(d) + _distance(m - n - d) <= limit]
    if not band:
        return None
    none = limit + 1
    costs = [{} for _ in range(m)] + [{n: 0}]
    for i in range(m - 1, -1, -1):
        initial, penalty, below, own = turns[2 * i], TRUNCATED * int(turns[2 * i + 1]), costs[i + 1], costs[i]
        for d in band:  # from the rightmost target to the leftmost
            j = i - d
            if 0 <= j <= n:
                best = below.get(j, none) + DELETE
                if j < n:
                    step = KEEP if target[j] == initial else none if target[j] == "s" else REROLE
                    best = min(best, below.get(j + 1, none) + penalty + step)
                    if target[j] != "s":
                        best = min(best, own.get(j + 1, none) + INSERT)
                if best <= limit:
                    own[j] = best
    if 0 not in costs[0]:
        return None
    i, j, left, letters = 0, 0, costs[0][0], []
    while i < m:
        penalty, wanted = TRUNCATED * int(turns[2 * i + 1]), target[j : j + 1]
        if costs[i + 1].get(j, none) + DELETE == left:
            letter, i = "D", i + 1
        elif wanted not in ("", "s") and costs[i].get(j + 1, none) + INSERT == left:
            letter, j = "I", j + 1
        else:
            letter = "K" if wanted == turns[2 * i] else "R"
            i, j = i + 1, j + 1
        letters.append(letter)
        left = costs[i].get(j, none)
    return costs[0][0], "".join(letters)


@lru_cache(maxsize=20_000)
def block_edits(turns: str) -> tuple[tuple[str, str, int, str], ...]:
    """The best edits of a block for each role before it and each at its end: ``(before, end, cost, edits)``."""
    m = len(turns) // 2
    found = []
    for before in STATES:
        best: dict[str, tuple[int, str]] = {}
        for n in sorted(range(2 * m + 1), key=lambda n: _distance(m - n)):
            first = following(before)
            targets = ["".join(first if k % 2 == 0 else following(first) for k in range(n))]
            if before == "":
                targets.append("s" + targets[0])
            for target in targets:
                end = target[-1:] or before
                # Deleting all turns and inserting the whole target costs this much.
                limit = best[end][0] if end in best else DELETE * m + INSERT * len(target)
                edits = align(turns, target, limit)
                if edits:
                    best[end] = min(best.get(end, edits), edits)
        found += [(before, end, *edits) for end, edits in best.items()]
    return tuple(found)


def turn_facts(turns: DataFrame) -> DataFrame:
    """What alignment needs to know of the turns, without their texts; equal turns in one row.

    ``deleted`` of a row's turns must go (blank ones and repetitions); ``live``
    says whether one is left.
    """
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    facts = stored(_ordered(turns).groupBy("conv_id", "turn", "role", "key").agg(
        F.count(F.lit(1)).alias("copies"), F.first("blank").alias("blank"), F.first("truncated").alias("truncated")))
    again = stored(facts.groupBy("conv_id", "key").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")).where("n > 1"))
    repeated = again.select(F.col("conv_id").alias("__conv"), F.col("key").alias("__key"), "first")
    joined = facts.join(repeated, facts["conv_id"].eqNullSafe(repeated["__conv"]) & (facts["key"] == repeated["__key"]), "left")
    first = F.col("first").isNull() | (F.col("first") == place)
    joined = joined.withColumn("live", first & ~F.col("blank"))
    return joined.select("conv_id", "turn", "role", "key", "copies", "blank", "live", F.substring("role", 1, 1).alias("initial"),
                         (F.col("truncated") & F.col("live")).alias("truncated"), (F.col("copies") - F.col("live").cast("long")).alias("deleted"))


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with a ``key`` that equal role and text share, and whether they are blank or truncated."""
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.unhex(F.sha2(F.concat(role, F.lit("\0"), text), 256)).alias("key"),
        (last == "").alias("blank"), (~last.isin(".", "!", "?", "")).alias("truncated"))


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turn facts to blocks with all their alignments."""
    part, conv, block, number = TaskContext.get().partitionId(), None, None, 0

    def closed() -> dict:
        ways = [dict(zip(("before", "end", "cost", "edits"), way)) for way in block_edits("".join(block["turns"]))]
        return {"conv_id": conv, "part": part, "number": number, "first": block["first"], "last": block["last"],
                "illegal": block["illegal"], "deleted": block["deleted"], "ways": ways}

    schema = None
    for batch in batches:
        schema = pa.schema([batch.schema.field(0).with_name("conv_id"), *_BLOCK_FIELDS])
        out = []
        for own, initial, truncated, live, deleted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if block is None or own != conv or len(block["turns"]) == BLOCK:
                if block is not None:
                    out.append(closed())
                number, conv = number + 1, own
                block = {"turns": [], "first": initial, "last": None, "illegal": 0, "deleted": [0]}
            initial = initial or "-"
            block["illegal"] += live + deleted - 1 + (block["last"] is not None and block["last"] + initial not in ("su", "ua", "au"))
            block["last"] = initial
            if live:
                block["turns"].append((initial if initial in "sua" else "-") + str(int(truncated)))
                block["deleted"].append(0)
            block["deleted"][-1] += deleted
        yield pa.RecordBatch.from_pylist(out, schema)
    if block is not None:
        yield pa.RecordBatch.from_pylist([closed()], schema)


_WAY = pa.struct([("before", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])
_BLOCK_FIELDS = [pa.field("part", pa.int32()), pa.field("number", pa.int64()), pa.field("first", pa.string()), pa.field("last", pa.string()),
                 pa.field("illegal", pa.int64()), pa.field("deleted", pa.list_(pa.int64())), pa.field("ways", pa.list_(_WAY))]
_BLOCK_COLUMNS = ("part int, number long, first string, last string, illegal long, deleted array<long>, "
                  "ways array<struct<before string, end string, cost long, edits string>>")


def chain(blocks: list[dict]) -> tuple[int, int, str]:
    """Illegal neighbours, cost and edits of a conversation from its blocks in order."""
    rest = [{state: INSERT * len(ending) for state, ending in ENDINGS.items()}]
    for block in reversed(blocks):
        costs: dict[str, int] = {}
        for way in block["ways"]:
            cost = way["cost"] + rest[-1][way["end"]]
            costs[way["before"]] = min(cost, costs.get(way["before"], cost))
        rest.append(costs)
    rest.reverse()
    state, letters, illegal, last = "", [], 0, None
    for block, left, later in zip(blocks, rest, rest[1:]):
        # All edits of a block end with its last turn, so none begins another and the first difference decides.
        edits, end = min((w["edits"], w["end"]) for w in block["ways"] if w["before"] == state and w["cost"] + later[w["end"]] == left[state])
        gone = iter(block["deleted"])
        letters.append("D" * next(gone))
        for letter in edits:
            letters.append(letter)
            if letter != "I":
                letters.append("D" * next(gone))
        illegal += block["illegal"] + (last is not None and last + (block["first"] or "-") not in ("su", "ua", "au"))
        state, last = end, block["last"]
    deleted = sum(sum(block["deleted"]) for block in blocks)
    return illegal, rest[0][""] + DELETE * deleted, "".join(letters) + ENDINGS[state]


def _per_conversation(batches: Iterator[pa.RecordBatch], fields: list[pa.Field], report) -> Iterator[pa.RecordBatch]:
    """One row per conversation, ``report`` of its rows, from rows that lie together by conversation."""
    schema, out = None, []

    def rows() -> Iterator[dict]:
        nonlocal schema
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), *fields])
            yield from batch.to_pylist()

    for conv, own in groupby(rows(), key=lambda row: row["conv_id"]):
        out.append({"conv_id": conv} | report(own))
        if len(out) == REPORTED:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)


def _chain_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def report(blocks: Iterator[dict]) -> dict:
        return dict(zip(("illegal", "cost", "audit"), chain(list(blocks)), strict=True))

    return _per_conversation(batches, [pa.field("illegal", pa.int64()), pa.field("cost", pa.int64()), pa.field("audit", pa.string())], report)


def audits(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the edits that repair it.

    ``gaps``: turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated``: turns whose first fault is this one;
    ``illegal``: neighbours whose roles may not follow each other; ``cost`` and
    ``audit``: the cheapest edits, one initial each, in order.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    facts = stored(turn_facts(turns))
    counts = facts.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("deleted"))).alias("duplicate"),
        F.count_if("truncated").alias("truncated"))
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.col("key")]
    blocks = (facts.repartitionByRange(*order).sortWithinPartitions(*order)
              .select("conv_id", "initial", "truncated", "live", "deleted").mapInArrow(_cut_blocks, f"conv_id {id_type}, {_BLOCK_COLUMNS}"))
    edits = (blocks.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
             .mapInArrow(_chain_blocks, f"conv_id {id_type}, illegal long, cost long, audit string"))
    return _with(counts, edits).select("conv_id", *COUNTS, "audit")


def _with(left: DataFrame, right: DataFrame) -> DataFrame:
    """All rows of ``left`` with the other columns of ``right``; null ids are equal."""
    right = right.withColumnRenamed("conv_id", "__conv")
    return left.join(right, left["conv_id"].eqNullSafe(right["__conv"]), "left").drop("__conv")


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns sorted by conversation, each led by a row with its edits, to repaired turns."""
    conv, letters, at, state, place, schema = None, "", 0, "", 0, None

    def emit(turn: int | None, role: str, text: str) -> dict:
        nonlocal state, place
        state, place = role[0], place + 1
        return {"conv_id": conv, "place": place - 1, "turn": turn, "role": role, "text": text}

    def inserted() -> Iterator[dict]:
        nonlocal at
        while letters[at : at + 1] == "I":
            at += 1
            yield emit(None, ROLES[following(state)], "")

    for batch in batches:
        fields = {f.name: f for f in batch.schema}
        schema = pa.schema([fields["conv_id"], pa.field("place", pa.int64()), fields["turn"], fields["role"], fields["text"]])
        out = []
        for row in batch.to_pylist():
            if row["edits"] is not None:
                out += inserted()  # behind the last conversation's turns
                conv, letters, at, state, place = row["conv_id"], row["edits"], 0, "", 0
                continue
            out += inserted()
            letter, at = letters[at], at + 1
            if letter != "D":
                out.append(emit(row["turn"], row["role"] if letter == "K" else ROLES[following(state)], row["text"]))
        yield pa.RecordBatch.from_pylist(out, schema)
    if schema is not None:
        yield pa.RecordBatch.from_pylist(list(inserted()), schema)


def repaired_turns(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`audits`: ``conv_id``, ``place`` (from 0), ``turn`` (null if inserted), ``role``, ``text``.

    Each conversation's turns lie together and in order in one partition.
    They are streamed through their task, so memory does not grow with them.
    """
    schema = {f.name: f.dataType.simpleString() for f in turns.schema}
    own = _ordered(turns).select("conv_id", F.lit(None).cast("string").alias("edits"), "turn", "role", "key", "text")
    lead = audited.select("conv_id", F.col("audit").alias("edits")).where(F.col("edits").isNotNull())
    rows = own.unionByName(lead, allowMissingColumns=True).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("edits").isNull(), "turn", "role", "key")
    return rows.select("conv_id", "edits", "turn", "role", "text").mapInArrow(
        _apply_edits, f"conv_id {schema['conv_id']}, place long, turn {schema['turn']}, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def report(turns: Iterator[dict]) -> dict:
        digest = hashlib.sha256()
        for turn in turns:
            digest.update(f"{chr(10) if turn['place'] else ''}{turn['role']}:{turn['text']}".encode())
        return {"repaired_sha256": digest.hexdigest()}

    return _per_conversation(batches, [pa.field("repaired_sha256", pa.string())], report)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from what :func:`repaired_turns` returns."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(_digest, f"conv_id {id_type}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text, for every id in ``conversations``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are taken by turn number, those without one first, and
    equal numbers by role and a hash of role and text.  A null role or text
    counts as empty, and turns without an id form one conversation.  A
    conversation without turns has zeros, no edits and the digest of no text.
    """
    audited = stored(audits(turns))
    digests = conversation_digests(repaired_turns(turns, audited))
    rows = _with(_with(conversations.select("conv_id").distinct(), audited), digests)
    return rows.select(
        "conv_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNTS], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
