"""Remove long strings that repeat anywhere in a corpus, found by induced suffix sorting.

A string of `length` bytes contains an anchor: the short gram with the smallest
number in it.  Equal strings have equal anchors at the same place, so all
occurrences of a string meet by their anchor's number.  Neighbouring strings that
share an anchor form a piece; equal pieces are settled by counting.  The different
pieces of an anchor are laid over each other at it, and the suffixes that begin in
one column are ordered by their first byte and the order of the next column's
suffixes.  The lengths of common prefixes follow in the same way, from column to
column.  Columns are kept on disk, so memory holds one number per piece, not texts.
An anchor with too many different pieces for one task has its strings counted by
their numbers instead, which any number of tasks can share.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.llm.arrow import row_slices, with_fields
from chatterlens.llm.components import stored
from chatterlens.llm.wordids import spread
from chatterlens.llm.words import text_bytes, word_numbers

#: Bytes of an anchor.
GRAM = 64
_AS_IS = np.arange(256, dtype=np.uint8)
#: Different pieces of an anchor that one task orders; each can take some 20 KB of memory.
MANY = 8192
#: Fills up columns; no UTF-8 text holds this byte.
_PADDING = 0xFF
#: Low bits of a gram's number that give way to its position, so that the leftmost of equal grams counts.
_PLACE = np.uint64((1 << 28) - 1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:width - 1 + n])


def find_pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, anchor, start, and number of strings of every piece in the texts."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    starts = np.arange(len(data) - GRAM + 1)
    grams = word_numbers(data, starts, starts + GRAM, _AS_IS) & ~_PLACE | starts.astype(np.uint64)
    anchors = (sliding_minimum(grams, length - GRAM + 1) & _PLACE).astype(np.int64)
    count = np.maximum(np.diff(offsets) - length + 1, 0)
    rows = np.repeat(np.arange(len(count)), count)
    strings = spread(offsets[:-1], count, np.arange(len(data)))
    anchors = anchors[strings]
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])])[:len(rows)])
    return rows[new], anchors[new], strings[new], np.diff(np.append(new, len(rows)))


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with the same id and text have the same repeats, so that the two identify a row."""
    return docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "_digest": F.xxhash64("text")})


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", 1 << 20):
            data, offsets = text_bytes(batch["text"])
            rows, anchors, starts, strings = find_pieces(data, offsets, length)
            taken = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch["_id"].take(taken), batch["_digest"].take(taken),
                 pa.array(word_numbers(data, anchors, anchors + GRAM, _AS_IS).view(np.int64)),
                 pa.array(word_numbers(data, starts, starts + strings + length - 1, _AS_IS).view(np.int64)),
                 pa.array((starts - offsets[rows])), pa.array((anchors - starts).astype(np.int32)),
                 pa.array(strings.astype(np.int32))],
                ["_id", "_digest", "anchor", "piece", "start", "lead", "strings"])

    return docs.select("_id", "_digest", "text").where(F.octet_length("text") >= length).mapInArrow(
        cut, "_id long, _digest long, anchor long, piece long, start long, lead int, strings int")


def repeated_columns(texts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], length: int) -> tuple[np.ndarray, ...]:
    """Strings of different pieces that also start in another piece: piece, and first and last string of each run.

    ``texts`` gives batches of pieces: their bytes in a row, where each begins (then
    the end), and the anchor's place in each.
    """
    reach, places, strings = length - GRAM, [], []
    with tempfile.TemporaryFile() as runs:
        sizes = []
        for data, offsets, lead in texts:
            # One batch is one run on disk, with the column as its first order.
            block = np.full((reach + length, len(lead)), _PADDING, np.uint8)
            piece = np.repeat(np.arange(len(lead)), np.diff(offsets))
            block[np.arange(len(data)) - (offsets[:-1] + lead)[piece] + reach, piece] = data
            runs.write(block.tobytes())
            sizes.append(len(lead))
            places.append(lead)
            strings.append(np.diff(offsets) - length + 1)
        if not sizes:
            return (np.zeros(0, np.int64),) * 3
        runs.flush()
        starts = np.cumsum([0, *sizes[:-1]]) * (reach + length)
        blocks = [np.memmap(runs, np.uint8, "r", int(at), (reach + length, n)) for at, n in zip(starts, sizes)]
        first = reach - np.concatenate(places)
        last = first + np.concatenate(strings) - 1
        order, common = np.arange(sum(sizes)), np.zeros(sum(sizes) + 1, np.int64)
        found = [np.zeros((0, 2), np.int64)]
        for column in range(reach + length - 1, -1, -1):
            byte = np.concatenate([block[column] for block in blocks])[order]
            by_byte = np.argsort(byte, kind="stable")
            same = byte[by_byte[1:]] == byte[by_byte[:-1]]
            same &= byte[by_byte[1:]] != _PADDING
            # Two suffixes with the same first byte share one more than the least that lay between them.
            between = np.column_stack([by_byte[:-1] + 1, by_byte[1:] + 1]).ravel()
            least = np.minimum.reduceat(common, between)[::2] if len(between) else common[:0]
            common[1:-1] = np.where(same, least + 1, 0)
            order = order[by_byte]
            if column <= reach:
                again = order[np.maximum(common[:-1], common[1:]) >= length]
                again = again[(first[again] <= column) & (column <= last[again])]
                found.append(np.column_stack([again, column - first[again]]))
    found = np.concatenate(found)
    piece, string = found[np.lexsort((found[:, 1], found[:, 0]))].T
    new = np.concatenate([[True], (piece[1:] != piece[:-1]) | (string[1:] != string[:-1] + 1)])[:len(piece)]
    ends = np.concatenate([new[1:], [True]])[:len(piece)]
    return piece[new], string[new], string[ends]


def _counted_strings(texts: DataFrame, length: int) -> DataFrame:
    """``anchor, piece, first, last``: runs of strings that other pieces of the anchor hold too, found by counting."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", 1 << 20):
            data, offsets = text_bytes(batch["text"])
            count = np.diff(offsets) - length + 1
            rows = np.repeat(np.arange(len(count)), count)
            starts = spread(offsets[:-1], count, np.arange(len(data)))
            string, taken = starts - offsets[rows], pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch["anchor"].take(taken), batch["piece"].take(taken), pa.array(string),
                 pa.array(batch["lead"].to_numpy()[rows] - string),
                 pa.array(word_numbers(data, starts, starts + length, _AS_IS).view(np.int64))],
                ["anchor", "piece", "string", "place", "number"])

    strings = stored(texts.select("anchor", "piece", F.col("lead").cast("long").alias("lead"), "text").mapInArrow(
        number, "anchor long, piece long, string long, place long, number long"), "strings")
    same = ["anchor", "place", "number"]
    again = strings.groupBy(*same).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    in_piece = Window.partitionBy("anchor", "piece").orderBy("string")
    return strings.join(again.hint("merge"), same, "left_semi").withColumn(
        "run", F.col("string") - F.row_number().over(in_piece)).groupBy("anchor", "piece", "run").agg(
        F.min("string").alias("first"), F.max("string").alias("last")).drop("run")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``_id, _digest, spans``: the bytes of a row that repeated strings cover, as (start, end), in any order."""
    pieces = stored(_pieces(docs, length), "pieces")
    contents = pieces.groupBy("anchor", "piece").agg(F.count("*").alias("copies"), F.min(
        F.struct("_id", "_digest", "start", "lead", "strings")).alias("at"))
    varied = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("copies").alias("all")).where("all > 1")
    contents = stored(contents.join(varied.drop("all"), "anchor"), "contents")

    def texts(some: DataFrame) -> DataFrame:
        wanted = some.select("at.*", "anchor", "piece").groupBy("_id", "_digest").agg(
            F.collect_list(F.struct("anchor", "piece", "start", "lead", "strings")).alias("wanted"))
        return docs.select("_id", "_digest", F.encode("text", "UTF-8").alias("text")).join(
            wanted.hint("merge"), ["_id", "_digest"]).select("_id", "_digest", "text", F.explode("wanted").alias("p")).select(
            "p.anchor", "p.piece", "p.lead", F.expr(f"substring(text, int(p.start) + 1, p.strings + {length - 1})").alias("text"))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = []

        def taken():
            for batch in row_slices(batches, "text", 8 << 20):
                names.append(batch.select(["anchor", "piece"]))
                yield *text_bytes(batch["text"]), batch["lead"].to_numpy()

        piece, first, last = repeated_columns(taken(), length)
        if names:
            named = pa.Table.from_batches(names).take(pa.array(piece)).combine_chunks()
            yield from named.append_column("first", pa.array(first)).append_column("last", pa.array(last)).to_batches()

    found = texts(contents.where(F.col("contents").between(2, MANY))).repartition("anchor").mapInArrow(
        sort, "anchor long, piece long, first long, last long")
    crowded = contents.where(F.col("contents") > MANY)
    if not crowded.isEmpty():
        found = found.unionAll(_counted_strings(texts(crowded), length))
    whole = contents.where("copies > 1").select("anchor", "piece", F.lit(0).cast("long").alias("first"),
                                                (F.col("at.strings") - 1).cast("long").alias("last"))
    return pieces.join(stored(found.unionAll(whole), "repeats"), ["anchor", "piece"]).groupBy("_id", "_digest").agg(
        F.collect_set(F.struct((F.col("start") + F.col("first")).alias("start"),
                               (F.col("start") + F.col("last") + length).alias("end"))).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with ``kept, n_bytes, n_removed, n_spans``: what is left of each text without repeated strings.

    Removes every byte that lies in a string of ``length`` bytes that also starts
    anywhere else in the texts, the same one included.  All texts are judged as they
    are given, and no string reaches from one text into another.  ``kept`` holds the
    remaining bytes in a row, which may begin or end within a character, and ``text``
    becomes all whole characters of them; ``n_spans`` counts the removed runs.  A null text counts as empty.  Rows are kept
    one for one with all their other columns; a repeated row repeats all its strings.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "spans")
    keyed = _keyed(docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit(""))))
    joined = keyed.join(repeated_spans(keyed, length).hint("merge"), ["_id", "_digest"], "left").select(*docs.columns, "spans")
    schema = with_fields(joined.drop("spans").schema, kept="binary", n_bytes="long", n_removed="long", n_spans="long")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", 4 << 20):
            kept, counts = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                data, left, at, runs = text.encode(), [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start > at or not runs:
                        left.append(data[at:start])
                        runs += 1
                    at = max(at, end)
                kept.append(b"".join([*left, data[at:]]))
                counts.append((len(data), len(data) - len(kept[-1]), runs))
            added = [pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in zip(*counts))]
            batch = batch.drop_columns(["spans"])
            text = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.set_column(batch.schema.get_field_index("text"), "text", text).columns,
                                              *added], schema.names)

    return joined.mapInArrow(remove, schema)
