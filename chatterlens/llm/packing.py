"""Pack tokenized documents into training sequences of a fixed capacity.

Harmonic packing: a piece longer than capacity / (k + 1) and no longer than
capacity / k is of class k, and k pieces of a class fill a sequence.  No piece is
ever compared with the room left elsewhere, so every task packs its own documents
in one pass.  Documents are cut so that the classes waste little room.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatterlens.llm.arrow import row_slices
from chatterlens.llm.wordids import WordEncoder, spread
from chatterlens.llm.words import LOWER, words

#: A piece stays whole if a sequence of its class has at most this share of unused room.
SPARE = 1 / 64
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def piece_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Document number and length of the pieces into which documents of these lengths are cut, in order.

    First come pieces of full capacity.  Of what is left, the largest capacity // k
    that it holds is cut off, until the rest nearly fills the sequences of its class.
    """
    docs, pieces = [np.repeat(np.arange(len(lengths)), lengths // capacity)], [np.full((lengths // capacity).sum(), capacity)]
    doc, rest = np.flatnonzero(lengths % capacity), lengths[lengths % capacity > 0] % capacity
    while len(doc):
        whole = capacity - capacity // rest * rest <= SPARE * capacity
        share = np.where(whole, rest, capacity // -(-capacity // rest))
        docs.append(doc)
        pieces.append(share)
        doc, rest = doc[~whole], (rest - share)[~whole]
    docs, pieces = np.concatenate(docs), np.concatenate(pieces)
    order = np.argsort(docs, kind="stable")
    return docs[order], pieces[order]


class Packer:
    """Packs one task's documents; ``first_id`` is the first of its sequence ids."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.first_id = capacity, first_id
        self.filled = np.zeros(capacity + 1, np.int64)  # sequences per class
        self.open = [np.zeros(0, np.int64) for _ in range(5)]  # doc_id, start, doc_tokens, length, start in ids
        self.ids = np.zeros(0, np.int32)

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, borders: np.ndarray) -> pa.RecordBatch:
        """Take in documents; gives the pieces of all sequences that are now full."""
        tokens = np.diff(borders)
        doc, length = piece_lengths(tokens, self.capacity)
        end = np.cumsum(length)
        new = [doc_ids[doc], end - length - borders[doc], tokens[doc], length, len(self.ids) + end - length]
        doc_id, start, tokens, length, at = (np.concatenate(x) for x in zip(self.open, new))
        self.ids = np.concatenate([self.ids, ids])

        kind = self.capacity // length
        order = np.argsort(kind, kind="stable")
        doc_id, start, tokens, length, at, kind = (x[order] for x in (doc_id, start, tokens, length, at, kind))
        count = np.bincount(kind, minlength=self.capacity + 1)
        nth = np.arange(len(kind)) - (np.cumsum(count) - count)[kind]
        full = nth < count[kind] // kind * kind
        before = np.cumsum(length) - length
        offset = before - np.maximum.accumulate(np.where(nth % kind == 0, before, 0))
        # Ids of different classes never meet: each class counts in steps of its own.
        sequence = self.first_id + (self.filled[kind] + nth // kind) * (self.capacity + 1) + kind
        self.filled += count // np.maximum(np.arange(self.capacity + 1), 1)
        done = self._pieces(*(x[full] for x in (doc_id, start, tokens, length, at, sequence, offset)))
        self.open = [x[~full] for x in (doc_id, start, tokens, length, at)]
        self.ids = spread(self.open[4], self.open[3], self.ids)
        self.open[4] = np.cumsum(self.open[3]) - self.open[3]
        return done

    def close(self) -> pa.RecordBatch:
        """The pieces left over, joined and cut anew: full sequences, then some whose lengths are powers of two."""
        doc_id, start, tokens, length, at = self.open
        total = int(length.sum())
        sizes = [self.capacity] * (total // self.capacity)
        sizes += [1 << b for b in reversed(range(self.capacity.bit_length())) if total % self.capacity >> b & 1]
        first = np.cumsum([0, *sizes])[:len(sizes)]
        cuts = np.union1d(at, first).astype(np.int64)
        piece, sequence = np.searchsorted(at, cuts, "right") - 1, np.searchsorted(first, cuts, "right") - 1
        return self._pieces(doc_id[piece], start[piece] + cuts - at[piece], tokens[piece],
                            np.diff(np.append(cuts, total)), cuts, self.first_id + sequence * (self.capacity + 1),
                            cuts - first[sequence])

    def _pieces(self, doc_id, start, tokens, length, at, sequence, offset) -> pa.RecordBatch:
        borders = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
        ids = pa.Array.from_buffers(pa.binary(), len(length), [
            None, pa.py_buffer(borders), pa.py_buffer(spread(at, length, self.ids).astype("<u4"))])
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_id), pa.array(start), pa.array(length), ids, pa.array(tokens), pa.array(sequence), pa.array(offset)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


@lru_cache(maxsize=2)
def _encoder(source: str) -> WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already fill the cores
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return WordEncoder(
        words, lambda texts: [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)],
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids, LOWER)


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Every document's token ids, cut into pieces and packed into sequences of at most ``capacity``.

    ``vocabulary_path`` names a file of the ``tokenizers`` library whose tokens end at
    white space and ignore the case of A-Z; it is read on Spark's driver.  Each
    document ends with ``end_id``, a null or empty text being that id alone.

    One row per piece: ``doc_id``; ``start``, the document's ids before it; ``length``;
    ``ids``, packed as little-endian 32-bit integers; ``doc_tokens``, the ids of its
    document; ``sequence_id``; ``offset``, its place in the sequence.  Sequences have
    no gaps; those that are not full end in padding, which has no rows.  Repeated
    rows and ids are documents of their own, and a null ``doc_id`` becomes -1.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        source = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(source)
        packer = Packer(capacity, TaskContext.get().partitionId() << 40)
        for rows in row_slices(batches, "text", 1 << 20):
            ids, borders = encoder.encode(rows["text"])
            ids = np.insert(ids, borders[1:], end_id)
            yield packer.add(rows["doc_id"].fill_null(-1).to_numpy(), ids, borders + np.arange(len(borders)))
        yield packer.close()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SCHEMA)
