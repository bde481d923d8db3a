"""Language identification with a Bloom filter that answers for all languages at once.

Every slot of the filter is a row of bits, one per language.  The rows of an
n-gram's slots, combined by AND, are the languages that contain it.  A text's
language is the one that contains most of its n-grams, once the hits that a filter
as full as that language's gives by chance are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.arrow import row_slices, with_fields
from chatterlens.llm.words import LOWER, NO_LETTER, text_bytes

#: Slots of the filter, as a power of two, and the multipliers that give an n-gram's slots.
SLOT_BITS = 20
MULTIPLIERS = (2654435761, 2246822519)
#: A language contains an n-gram that makes up this share of its text, and at least
#: this part of the n-gram's share in the language where it is most common.
LEAST_SHARE, LEAST_PART = 1e-5, 0.2
#: Letters in lower case; all else in ASCII is a gap.
_FOLD = np.where(NO_LETTER, ord(" "), LOWER).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: Per 63 languages, a row of bits for every slot.
    slots: np.ndarray
    #: Per language, the chance that an n-gram it lacks passes, and the share of its own n-grams that it contains.
    chance: np.ndarray
    coverage: np.ndarray


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of every three bytes in a row with a letter in the middle; a gap borders each text."""
    data, offsets = text_bytes(column)
    padded = np.full(len(data) + 2, ord(" "), np.int32)
    padded[1:-1] = _FOLD[data]
    before, after = padded[:-2].copy(), padded[2:].copy()
    borders = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    before[borders] = after[borders - 1] = ord(" ")
    middle = np.flatnonzero(padded[1:-1] != ord(" "))
    rows = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(middle, offsets)))
    return rows, (before[middle] << 16 | padded[1:-1][middle] << 8 | after[middle])


def _slot(gram, multiplier: int):
    """The same arithmetic on arrays and on columns."""
    product = gram * multiplier
    if isinstance(product, np.ndarray):
        return (product & ((1 << 24 + SLOT_BITS) - 1)) >> 24
    return F.shiftright(product.bitwiseAND((1 << 24 + SLOT_BITS) - 1), 24)


def train_languages(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows that have both."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", 4 << 20):
            langs = batch["lang"].dictionary_encode()
            rows, grams = trigrams(batch["text"])
            keys, n = np.unique(langs.indices.to_numpy()[rows].astype(np.int64) << 24 | grams, return_counts=True)
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(keys >> 24)), pa.array(keys & 0xFFFFFF),
                                              pa.array(n)], ["lang", "gram", "n"])

    counts = docs.select(F.col("text").cast("string"), F.col("lang").cast("string")).where(
        "text IS NOT NULL AND lang IS NOT NULL").mapInArrow(count, "lang string, gram long, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n")).cache()
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    slots = np.zeros((len(languages) // 63 + 1, 1 << SLOT_BITS), np.int64)
    if not languages:
        return LanguageModel([], slots, np.zeros(0), np.zeros(0))
    number = F.create_map(*(F.lit(x) for pair in zip(languages, range(len(languages))) for x in pair))
    total = F.create_map(*(F.lit(x) for lang in languages for x in (lang, totals[lang])))
    shares = counts.withColumn("share", F.col("n") / total[F.col("lang")])
    most = shares.groupBy("gram").agg(F.max("share").alias("most"))
    held = shares.join(most, "gram").where((F.col("share") >= LEAST_SHARE) & (F.col("share") >= LEAST_PART * F.col("most"))
                                           ).select("gram", "share", number[F.col("lang")].alias("lang")).cache()
    for row in held.select("lang", F.explode(F.array(*(_slot(F.col("gram"), m) for m in MULTIPLIERS))).alias("slot")).groupBy(
            "slot", F.floor(F.col("lang") / 63).alias("word")).agg(
            F.expr("bit_or(shiftleft(1L, lang % 63))").alias("bits")).toLocalIterator():
        slots[row.word, row.slot] = row.bits
    coverage = np.zeros(len(languages))
    for row in held.groupBy("lang").agg(F.sum("share").alias("share")).collect():
        coverage[row.lang] = row.share
    for kept in (counts, held):
        kept.unpersist()
    filled = np.array([np.mean(slots[i // 63] >> i % 63 & 1) for i in range(len(languages))])
    return LanguageModel(languages, slots, filled ** len(MULTIPLIERS), coverage)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred, score, fit``; columns with these names are replaced.

    ``score`` is the language's part of what all languages contain of the text.
    ``fit`` compares the share of the text's n-grams that the language contains
    with that of its own texts: about 1 for a text in it, less for one in none of
    the languages.  A null text or one without a letter is ``und`` with score and
    fit 0.  Equal languages are told apart by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in row_slices(batches, "text", 2 << 20):
            rows, grams = trigrams(batch["text"])
            grams = grams.astype(np.int64)
            borders = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            at = [_slot(grams, m) for m in MULTIPLIERS]
            share = np.zeros((max(len(model.languages), 1), batch.num_rows))
            for word, slots in enumerate(model.slots):
                held = slots[at[0]] & slots[at[1]]
                for i in range(63 * word, min(63 * word + 63, len(model.languages))):
                    hits = np.concatenate([[0], np.cumsum(held >> i % 63 & 1)])
                    share[i] = np.diff(hits[borders]) / np.maximum(np.diff(borders), 1)
                    share[i] = np.maximum(share[i] - model.chance[i], 0) / (1 - model.chance[i]) / model.coverage[i]
            best = share.argmax(axis=0)
            fit = share[best, np.arange(batch.num_rows)]
            names = pa.array(model.languages or ["und"]).take(pa.array(best))
            score = pa.array(fit / np.maximum(share.sum(axis=0), 1e-9))
            yield pa.RecordBatch.from_arrays([*batch.columns, names, score, pa.array(fit)], schema.names)

    docs = docs.drop("lang_pred", "score", "fit").withColumn("text", F.col("text").cast("string"))
    schema = with_fields(docs.schema, lang_pred="string", score="double", fit="double")
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.mapInArrow(identify, schema).withColumns(
        {"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise("und"),
         "score": F.when(lettered, F.col("score")).otherwise(0.0), "fit": F.when(lettered, F.col("fit")).otherwise(0.0)})
