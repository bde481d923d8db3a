"""Phrases whose words stand together more often than apart.

Most phrases of a corpus occur once or twice and would fill the disk if they were
counted by name.  So all phrases are counted by short numbers first, of which four
bytes travel.  That rules out nearly all rare phrases and no frequent one.  What is
left is counted by name, which gives exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.arrow import row_slices
from chatterlens.llm.components import stored
from chatterlens.llm.wordids import spread
from chatterlens.llm.words import LOWER, mixed, text_bytes, word_numbers, words
from chatterlens.operators.common import top_k

#: Bytes that end a piece of text: no phrase reaches across.
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_BETWEEN = PIECE_ENDS | np.isin(np.arange(256), list(b" \t"))
#: Bits of a phrase's number that name its block, and that mark it as likely frequent.  A block's
#: numbers are counted together; the marks take 32 MB, whatever the size of the corpus.
BLOCK, MARK = 12, 28
#: Bytes of texts whose phrases are held at once.
SLICE = 4 << 20


def find_phrases(batch: pa.RecordBatch, longest: int) -> tuple[np.ndarray, ...]:
    """The lowered words with a blank after each; then row, start and end there, and number of every phrase.

    Phrases have up to ``longest`` words.  Their numbers differ by ``lang_number`` as well.
    """
    data, offsets = text_bytes(batch["text"])
    rows, starts, ends = words(data, offsets, _BETWEEN)
    pieces = np.cumsum(PIECE_ENDS[data])[starts] + rows
    at = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    text = LOWER[spread(starts, ends - starts + 1, np.append(data, np.uint8(0)))]
    text[at[1:] - 1] = ord(" ")
    first = [np.flatnonzero(pieces[:len(rows) - more] == pieces[more:]) for more in range(min(longest, len(rows)))]
    if not first:
        return text, *(np.zeros(0, np.int64),) * 3, np.zeros(0, np.uint64)
    spans = [(at[i], at[i + more + 1] - 1) for more, i in enumerate(first)]
    numbers = np.concatenate([word_numbers(text, *span) for span in spans])
    rows = rows[np.concatenate(first)]
    languages = batch["lang_number"].to_numpy().view(np.uint64)
    return text, rows, *map(np.concatenate, zip(*spans)), mixed(numbers + languages[rows])


def likely_phrases(docs: DataFrame, longest: int, least: int) -> np.ndarray:
    """A bit for each value of a number's first ``MARK`` bits: set if a phrase with it can have ``least`` occurrences."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", SLICE):
            numbers = np.sort(find_phrases(batch, longest)[-1])
            # Of equal numbers, `least` are enough to tell.
            numbers = np.concatenate([numbers[:least], numbers[least:][numbers[least:] != numbers[:-least]]])
            blocks = np.searchsorted(numbers >> np.uint64(64 - BLOCK), np.arange((1 << BLOCK) + 1, dtype=np.uint64))
            rest = (numbers >> np.uint64(32 - BLOCK)).astype(np.uint32)
            packed = pa.Array.from_buffers(pa.binary(), 1 << BLOCK, [
                None, pa.py_buffer((4 * blocks).astype(np.int32)), pa.py_buffer(rest)])
            used = pa.array(np.flatnonzero(np.diff(blocks)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([used, packed.take(used)], ["block", "numbers"])

    def mark(block: pa.Table) -> pa.Table:
        numbers = np.sort(np.concatenate([text_bytes(c)[0].view(np.uint32) for c in block["numbers"].chunks]))
        often = numbers[least - 1:][numbers[least - 1:] == numbers[:max(len(numbers) - least + 1, 0)]]
        marks = np.zeros(1 << MARK - BLOCK, bool)
        marks[often >> np.uint32(32 - MARK + BLOCK)] = True
        return pa.table({"block": block["block"][:1], "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())}).slice(
            0, int(len(often) > 0))

    marks = np.zeros((1 << BLOCK, 1 << MARK - BLOCK - 3), np.uint8)
    for row in docs.mapInArrow(number, "block int, numbers binary").groupBy("block").applyInArrow(
            mark, "block int, marks binary").collect():
        marks[row.block] = np.frombuffer(row.marks, np.uint8)
    return marks.ravel()


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, words, f`` of all phrases of up to ``longest`` words with ``f >= least`` occurrences.

    The phrase without words stands for all words of a language and is always there.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                       F.col("text").cast("string").alias("text")).withColumn("lang_number", F.xxhash64("lang"))
    shared = docs.sparkSession.sparkContext.broadcast(likely_phrases(docs, longest, least))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in row_slices(batches, "text", SLICE):
            text, rows, starts, ends, numbers = find_phrases(batch, longest)
            place = (numbers >> np.uint64(64 - MARK)).astype(np.int64)
            likely = np.flatnonzero(marks[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1)
            _, first, n = np.unique(numbers[likely], return_index=True, return_counts=True)
            first = likely[first]
            lengths = ends[first] - starts[first]
            phrases = pa.Array.from_buffers(pa.string(), len(first), [
                None, pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)),
                pa.py_buffer(spread(starts[first], lengths, text))])
            yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(rows[first])), phrases, pa.array(n)],
                                             ["lang", "phrase", "n"])
            # Each blank of the lowered text follows a word.
            alone = np.bincount(rows[:np.count_nonzero(text == ord(" "))], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array([""] * batch.num_rows), pa.array(alone)],
                                             ["lang", "phrase", "n"])

    counted = docs.mapInArrow(name, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))
    named = F.when(F.col("phrase") == "", F.array().cast("array<string>")).otherwise(F.split("phrase", " "))
    return stored(counted.where((F.col("f") >= least) | (F.col("phrase") == "")).select("lang", named.alias("words"), "f"),
                  "phrases")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, keep: int = 2000, absorbed: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``keep`` strongest phrases of every language.

    Letters A-Z count as lower case.  Words stand between blanks and tabs, and phrases
    don't reach across punctuation or line ends.  Phrases have two to ``longest``
    words and ``a >= least`` occurrences.  Cut in two parts with ``l`` and ``r``
    occurrences, a phrase scores ``1000000 * a * a / (l * r)``, rounded down; the cut with the
    lowest score counts, the first of equal ones.  A phrase goes if a longer one that
    contains it has at least ``absorbed`` percent of its occurrences.  ``n`` is the
    number of words of the language.

    Ties go to the more frequent phrase, then by the phrase's bytes.  Documents without a
    language count as ``und``; null and empty texts have no words.  Repeated rows count repeatedly.
    """
    counts = phrase_counts(docs, longest, least).withColumn("phrase", F.array_join("words", " "))
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("f", "a")
    parts = counts.select("lang", "phrase", "f")
    cuts = phrases.select("lang", "words", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.expr("slice(words, k + 1, size(words))"), " ").alias("right"))
    cuts = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    # Whole numbers of up to 38 digits hold the products of counts below 10**16.
    exact = {name: F.col(name).cast("decimal(16,0)") for name in "alr"}
    cuts = cuts.withColumn("product", F.lit(1_000_000).cast("decimal(7,0)") * (exact["a"] * exact["a"])).withColumn(
        "score", F.expr("product div (cast(l as decimal(16,0)) * cast(r as decimal(16,0)))"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.score", "cut.l", "cut.r")
    inner = phrases.where(F.size("words") > 2).select("lang", "words", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> slice(words, i, m))))"
    )).alias("inner")).groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < " + str(absorbed) + " * a")
    ranked = top_k(kept, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], keep)
    totals = counts.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
