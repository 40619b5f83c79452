"""Pack token pieces into as few fixed-size training sequences as possible.

Best fit, largest piece first: every piece goes to the fullest sequence that
still has room for it.  Pieces of one size are alike to this rule, so it is
worked out on the number of pieces of each size, at most one number per token
of a sequence however large the corpus is.  The outcome says where the first,
second, ... piece of each size goes; all pieces are then numbered within their
size and placed at once.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.llm.tables import read_documents, stored
from reelforge.llm.tokens import token_pieces

SEQUENCE_TOKENS = 2048
# Where pieces of a size go: ``n`` of them, from number ``first`` on, ``together`` in each sequence.
PLAN = "size long, first long, n long, together long, sequence long, at long"


def _sweep(board: list[int]) -> list[tuple[int, ...]]:
    """Best fit for ``board[size]`` pieces of each size, largest first; sequences are as long as the largest size.

    Sequences that are filled alike lie side by side and are handled as one
    group, so the steps depend on the sizes and not on how many pieces there are.
    """
    capacity = len(board) - 1
    gaps, opened, plan = [], 0, []  # gaps: tokens free, first sequence, sequences
    for size in range(capacity, 0, -1):
        first, left = 0, board[size]
        while left:
            at = bisect_left(gaps, (size,))
            if at < len(gaps):
                free, sequence, n = gaps.pop(at)
            else:
                free, sequence, n = capacity, opened, -(-left // (capacity // size))
                opened += n
            # All sequences of the group that can be filled up, or else one with what is left.
            together = min(free // size, left)
            filled = min(n, left // together)
            plan.append((size, first, filled * together, together, sequence, capacity - free))
            first, left = first + filled * together, left - filled * together
            if free > together * size:
                insort(gaps, (free - together * size, sequence, filled))
            if n > filled:
                insort(gaps, (free, sequence + filled, n - filled))
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, item: str = "item", length: str = "length") -> DataFrame:
    """Assign pieces to sequences of at most ``capacity`` tokens, filling them gaplessly from offset 0.

    ``pieces`` must be a stored table whose ``item`` (long, not negative) is
    unique and whose ``length`` lies between 1 and ``capacity``.  Returns
    ``item``, ``sequence_id`` and ``offset`` for every piece; no pieces give no rows.
    """
    # Numbered within each partition and size, so no group grows with the corpus.
    own = F.row_number().over(Window.partitionBy("part", "size").orderBy("item")) - 1
    numbered = stored(pieces.select(F.col(item).alias("item"), F.col(length).cast("long").alias("size"),
                                    F.spark_partition_id().alias("part")).withColumn("own", own))
    runs = stored(numbered.groupBy("part", "size").agg(F.count(F.lit(1)).alias("run")))
    board = [0] * (capacity + 1)
    for size, n in runs.groupBy("size").agg(F.sum("run")).collect():
        board[size] = n
    plan = pieces.sparkSession.createDataFrame(_sweep(board), PLAN)
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = runs.select("part", "size", F.coalesce(F.sum("run").over(earlier), F.lit(0)).alias("before"))
    ranked = numbered.join(before, ["part", "size"]).select("item", "size", (F.col("before") + F.col("own")).alias("rank"))
    step = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(plan), "size").where((step >= 0) & (step < F.col("n"))).select(
        "item", (F.col("sequence") + F.floor(step / F.col("together"))).alias("sequence_id"),
        (F.col("at") + step % F.col("together") * F.col("size")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Tokenise documents and pack all their pieces; one row per piece.

    Columns as :func:`reelforge.llm.tokens.token_pieces` gives them, plus
    ``sequence_id`` and ``offset``.  A null text is an empty one and takes one
    token; repeated rows are packed as often as they occur.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, keep_ids=keep_ids))
    pieces = pieces.withColumn("item", F.monotonically_increasing_id())  # fixed, as the stored partitions are
    return pieces.join(pack(pieces, capacity), "item").drop("item")


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: one row of ``token_ids`` per sequence, from pieces packed with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(parts["token_ids"]).alias("token_ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens of the word-level vocabulary."""
    return pack_documents(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
