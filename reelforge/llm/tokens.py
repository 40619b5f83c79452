"""Tokenise documents with a public vocabulary and cut them into pieces of bounded length."""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct words whose ids a worker remembers; about 30 bytes each.
REMEMBERED_WORDS = 600_000
# Words encoded in one call, and characters of text handled at a time.
ENCODE_WORDS = 4_096
BLOCK_CHARS = 4_000_000

_encoders: dict[str, "WordEncoder"] = {}


class WordEncoder:
    """Token ids of texts, looked up word by word.

    The vocabulary drops white space and never joins characters across it, so
    a text's ids are those of its white-space separated words in order.  Each
    worker remembers the ids of words it has met, which saves most of the work;
    they are kept in a few arrays, since workers live long.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._words = pa.array([], pa.string())
        self._ids, self._ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _lookup(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many words one after another, and where those of each distinct word start and end."""
        place = pc.index_in(words, value_set=self._words)
        unknown = place.is_null().to_numpy(zero_copy_only=False)
        new = words.filter(pa.array(unknown))
        parts, sizes = [self._ids], []
        for at in range(0, len(new), ENCODE_WORDS):
            encoded = self._tokenizer.encode_batch_fast(new.slice(at, ENCODE_WORDS).to_pylist(), add_special_tokens=False)
            own = [e.ids for e in encoded]
            sizes += map(len, own)
            parts.append(np.fromiter(itertools.chain.from_iterable(own), np.uint32))
        ids, ends = np.concatenate(parts), np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.array(sizes, np.int64))])
        found = place.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        found[unknown] = len(self._words) + np.arange(len(new))
        if len(ends) <= REMEMBERED_WORDS:
            self._words, self._ids, self._ends = pa.concat_arrays([self._words, new]), ids, ends
        return ids, ends[found], ends[found + 1]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and how many each text has."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        flat, first, last = self._lookup(words.dictionary)
        index = words.indices.to_numpy(zero_copy_only=False)
        starts, lengths = first[index], (last - first)[index]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]
        per_text = np.diff(np.concatenate([[0], ends])[split.offsets.to_numpy() - split.offsets[0].as_py()])
        return ids, per_text


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BLOCK_CHARS`` characters each."""
    chars = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(chars):
        done = chars[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(chars, done + BLOCK_CHARS, side="right")))
        yield batch.slice(at, end - at)
        at = end


def token_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int = 0,
                 doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Token pieces of every document, each of at most ``max_tokens`` tokens.

    A document is its token ids followed by ``end_id``; only documents longer
    than ``max_tokens`` are cut, and only their last piece may be shorter.
    A null or empty text gives one piece that holds just ``end_id``.

    Columns: the document's id, ``piece`` (from 0), ``start`` (ids before it in
    its document), ``length``, ``ids_crc32`` (CRC-32 of the ids as
    little-endian unsigned 32-bit numbers) and, with ``keep_ids``, ``token_ids``.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for whole in batches:
            for batch in _blocks(whole):
                ids, counts = encoder.encode(batch.column(1))
                rows, piece, start, length, crc, kept = [], [], [], [], [], []
                at = 0
                for row, n in enumerate(counts.tolist()):
                    own = np.append(ids[at : at + n], np.uint32(end_id)).astype("<u4", copy=False)
                    at += n
                    for k, first in enumerate(range(0, n + 1, max_tokens)):
                        part = own[first : first + max_tokens]
                        rows.append(row)
                        piece.append(k)
                        start.append(first)
                        length.append(len(part))
                        crc.append(zlib.crc32(part))
                        if keep_ids:
                            kept.append(part.astype(np.int32))
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                           pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    columns.append(pa.array(kept, pa.list_(pa.int32())))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, schema + (", token_ids array<int>" if keep_ids else "")
    )
