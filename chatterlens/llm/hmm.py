"""A hidden Markov language model over the words of a corpus.

Latent states emit classes of words, and a class emits its words by their counts in
the training texts.  Frequent words are classes of their own; the others are
classed by their ends and lengths, so the number of classes is fixed while the
counted vocabulary grows with the corpus.  Baum-Welch adds up the expected counts
of states and classes over all partitions of the training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.arrow import row_slices
from chatterlens.llm.components import stored
from chatterlens.llm.words import LOWER, mixed, text_bytes, word_numbers, words

#: Latent states, rounds of Baum-Welch, words that are a class of their own, and classes of the others.
STATES, ROUNDS, OWN_CLASS, OTHERS = 6, 4, 2000, 1024
#: The most frequent words, whose counts every task holds; those of the others are joined.
HELD = 1 << 18
#: The token that ends every text.  No word has this number but by chance.
END = np.uint64(1)
#: Bytes of texts, and tokens in training, whose states are followed side by side; and tokens of the
#: stretches of long texts that training follows side by side as well.
SLICE, TOKENS, STRETCH = 4 << 20, 1 << 20, 4096


@dataclass(frozen=True)
class WordCounts:
    """Numbers, in order, and counts of frequent words; a class for each, or -1."""

    numbers: np.ndarray
    counts: np.ndarray
    classes: np.ndarray


@dataclass(frozen=True)
class MarkovModel:
    start: np.ndarray
    move: np.ndarray
    #: Per state and class, the chance of the class.
    emit: np.ndarray


def tokens(column: pa.Array, held: WordCounts | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each text's tokens begin, then the end; all tokens' numbers and classes.

    A text's tokens are its words, with A-Z in lower case, and then one end.  Without
    ``held``, no word is a class of its own.
    """
    data, offsets = text_bytes(column)
    rows, starts, ends = words(data, offsets)
    places = np.searchsorted(rows, np.arange(1, len(column) + 1))
    borders = np.concatenate([[0], places + np.arange(1, len(column) + 1)])
    numbers = np.insert(word_numbers(data, starts, ends), places, END)
    tail = LOWER[data[ends - 1]].astype(np.uint64) << np.uint64(16) | LOWER[data[np.maximum(ends - 2, starts)]].astype(
        np.uint64) << np.uint64(8) | np.minimum(ends - starts, 24).astype(np.uint64) >> np.uint64(2)
    classes = np.insert(OWN_CLASS + (mixed(tail) % np.uint64(OTHERS)).astype(np.int64), places, 0)
    if held is None:
        return borders, numbers, classes
    at, known = find(held.numbers, numbers)
    own = np.where(known, held.classes[at] if len(held.classes) else -1, -1)
    return borders, numbers, np.where(own >= 0, own, classes)


def find(ordered: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each number is in an ordered array, and whether it is there."""
    if not len(ordered):
        return np.zeros(len(numbers), np.int64), np.zeros(len(numbers), bool)
    at = np.minimum(np.searchsorted(ordered, numbers), len(ordered) - 1)
    return at, ordered[at] == numbers


def count_tokens(docs: DataFrame) -> DataFrame:
    """``number, class, n``: how often each token comes in the texts, and its class unless it has its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", 4 << 20):
            _, numbers, classes = tokens(batch["text"])
            distinct, first, n = np.unique(numbers, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(classes[first]), pa.array(n)],
                                             ["number", "class", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "number long, class long, n long").groupBy(
        "number").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> WordCounts:
    """About ``HELD`` of the most frequent words, or all if there are fewer.

    Words are ordered by 1/64 of a doubling of their count; of those that share the last
    place, the ones with the smallest numbers are held.
    """
    place = F.floor(F.log2("n") * 64)
    least, last, free = -1, (1 << 63) - 1, HELD
    for row in counts.groupBy(place.alias("place")).agg(F.count("*").alias("words")).orderBy(F.desc("place")).collect():
        if row.words > free:
            # Numbers are evenly spread over all 64-bit ones.
            least, last = row.place, (free << 64) // row.words - (1 << 63)
            break
        free -= row.words
    rows = counts.where((place > least) | (place == least) & (F.col("number") < last)).orderBy(
        F.desc("n"), "number").toPandas()
    classes = np.full(len(rows), -1)
    own = np.flatnonzero(rows.number.to_numpy() != int(END))[:OWN_CLASS - 1]
    classes[own] = 1 + np.arange(len(own))
    numbers = rows.number.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(numbers)
    return WordCounts(numbers[order], rows.n.to_numpy(np.int64)[order], classes[order])


def _side_by_side(borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts by falling length; their tokens step by step, all first ones first; and where each step begins, then the end."""
    lengths = np.diff(borders)
    order = np.argsort(-lengths, kind="stable")
    live = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    steps = np.concatenate([[0], np.cumsum(live)])
    step = np.repeat(np.arange(len(live)), live)
    return order, borders[:-1][order][np.arange(steps[-1]) - steps[step]] + step, steps


def _follow(model: MarkovModel, seen: np.ndarray, steps: np.ndarray, state: np.ndarray) -> np.ndarray:
    """Each token's chance given those before.  ``seen`` has a row per state, and its chances of the tokens
    become the states' chances given all tokens so far."""
    scale = np.empty(seen.shape[1])
    for begin, end in zip(steps[:-1].tolist(), steps[1:].tolist()):
        state = state[:, :end - begin] * seen[:, begin:end]
        scale[begin:end] = total = state.sum(axis=0)
        state /= total
        seen[:, begin:end] = state
        state = model.move.T @ state
    return scale


def forward(model: MarkovModel, borders: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward recursion: per token, the states' chances given all tokens so far, and the token's."""
    order, places, steps = _side_by_side(borders)
    seen = model.emit[:, classes[places]]
    states, scale = np.empty(seen.shape[::-1]), np.empty(len(classes))
    scale[places] = _follow(model, seen, steps, np.tile(model.start[:, None], len(order)))
    states[places] = seen.T
    return states, scale


def _passages(model: MarkovModel, borders: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Per stretch, up to a factor, the chance of its tokens and of the next state, by its first state."""
    order, places, steps = _side_by_side(borders)
    passages = np.tile(np.eye(len(model.start)), (len(order), 1, 1))
    for begin, end in zip(steps[:-1].tolist(), steps[1:].tolist()):
        ahead = (passages[:end - begin] * model.emit.T[classes[places[begin:end]]][:, None]) @ model.move
        passages[:end - begin] = ahead / ahead.sum(axis=(1, 2), keepdims=True)
    return passages[np.argsort(order)]


def expected_counts(model: MarkovModel, borders: np.ndarray, classes: np.ndarray, stretch: int = STRETCH) -> np.ndarray:
    """Baum-Welch counts of the texts: of first states, moves, and classes per state, in a row.

    Texts of more than ``stretch`` tokens are cut and their parts followed side by side.  What
    the parts before and after say about the states at a cut is worked out first, so the
    counts are those of whole texts.
    """
    parts = -(-np.diff(borders) // stretch)
    begins = np.cumsum(parts) - parts
    inner = np.arange(parts.sum()) - np.repeat(begins, parts)
    cuts = np.append(np.repeat(borders[:-1], parts) + inner * stretch, borders[-1])
    starts = np.tile(model.start, (len(inner), 1))
    later = np.ones_like(starts)
    continued = np.flatnonzero(inner)
    if len(continued):
        long = np.flatnonzero(np.repeat(parts, parts) > 1)
        sizes = np.diff(cuts)[long]
        ends = np.cumsum(sizes)
        taken = np.repeat(cuts[long] - ends + sizes, sizes) + np.arange(ends[-1])
        passages = np.empty((len(inner), *model.move.shape))
        passages[long] = _passages(model, np.append(0, ends), classes[taken])
        for part in continued:
            ahead = starts[part - 1] @ passages[part - 1]
            starts[part] = ahead / ahead.sum()
        for part in continued[::-1]:
            # The chance of all that follows the part before, by the state that comes next.
            follows = passages[part] @ later[part]
            later[part - 1] = follows / follows.sum()
    order, places, steps = _side_by_side(cuts)
    classes = classes[places]
    before = model.emit[:, classes]
    scale = _follow(model, before, steps, starts[order].T)
    last = np.empty(len(order), np.int64)
    last[order] = steps[np.diff(cuts)[order] - 1] + np.arange(len(order))
    for part in continued:
        behind = model.move @ later[part - 1]
        later[part - 1] = behind / (before[:, last[part - 1]] @ behind)
    chances = before.copy()
    chances[:, last] *= later.T
    later, moves = later[order].T.copy(), np.zeros_like(model.move)
    seen = model.emit[:, classes]
    seen /= scale
    for step in range(len(steps) - 2, 0, -1):
        n, previous = steps[step + 1] - steps[step], steps[step - 1]
        ahead = seen[:, steps[step]:steps[step + 1]] * later[:, :n]
        moves += before[:, previous:previous + n] @ ahead.T
        later[:, :n] = model.move @ ahead
        chances[:, previous:previous + n] *= later[:, :n]
    cut = np.flatnonzero(inner[order])
    moves += before[:, last[order[cut] - 1]] @ (seen[:, cut] * later[:, cut]).T
    emitted = np.stack([np.bincount(classes, weights=c, minlength=model.emit.shape[1]) for c in chances])
    return np.concatenate([chances[:, np.flatnonzero(inner[order] == 0)].sum(axis=1), (moves * model.move).ravel(),
                           emitted.ravel()])


def _normalised(counts: np.ndarray, extra: float) -> np.ndarray:
    return (counts + extra) / (counts + extra).sum(axis=-1, keepdims=True)


def _classed(docs: DataFrame, held: WordCounts) -> DataFrame:
    """``classes``: those of each text's tokens, two bytes each, stored so that every round can read them."""
    shared = docs.sparkSession.sparkContext.broadcast(held)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_slices(batches, "text", SLICE):
            borders, _, classes = tokens(batch["text"], shared.value)
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer((2 * borders).astype(np.int32)), pa.py_buffer(classes.astype(np.int16))])], ["classes"])

    return stored(docs.select(F.col("text").cast("string")).mapInArrow(classify, "classes binary"), "classes")


def train_model(docs: DataFrame, held: WordCounts, rounds: int = ROUNDS) -> MarkovModel:
    """Fit the states by ``rounds`` of Baum-Welch over all texts."""
    n_classes = OWN_CLASS + OTHERS
    random = np.random.default_rng(7)
    model = MarkovModel(np.full(STATES, 1 / STATES), _normalised(np.eye(STATES) * 4 * STATES + 1, 0),
                        _normalised(random.random((STATES, n_classes)), 0.5))
    texts = _classed(docs, held)
    for _ in range(rounds):
        current = model

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(STATES + STATES * STATES + STATES * n_classes)
            for batch in row_slices(batches, "classes", 2 * TOKENS):
                classes, borders = text_bytes(batch["classes"])
                total += expected_counts(current, borders // 2, classes.view(np.int16))
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

        total = np.zeros(STATES + STATES * STATES + STATES * n_classes)
        summed = texts.mapInArrow(expect, "at long, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        total[summed["at"].to_numpy(np.int64)] = summed["n"]
        start, moves, emitted = np.split(total, [STATES, STATES + STATES * STATES])
        # Every class keeps some chance in every state, so that no text is impossible.
        model = replace(model, start=_normalised(start, 0.01), move=_normalised(moves.reshape(STATES, STATES), 0.01),
                        emit=_normalised(emitted.reshape(STATES, n_classes), 0.01))
    return model


def _class_sizes(counts: DataFrame, held: WordCounts) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and distinct words of every class in the training texts."""
    own = held.classes >= 0
    own = counts.sparkSession.createDataFrame(pd.DataFrame(
        {"number": held.numbers[own].view(np.int64), "own": held.classes[own]}), "number long, own long")
    sizes = counts.join(F.broadcast(own), "number", "left").groupBy(F.coalesce("own", "class").alias("class")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    n, distinct = np.zeros(OWN_CLASS + OTHERS), np.zeros(OWN_CLASS + OTHERS)
    n[sizes["class"]], distinct[sizes["class"]] = sizes["n"], sizes["words"]
    return n, distinct


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Base-10 log probabilities of every text of ``docs`` under models of the ``training`` texts.

    ``doc_id, n_tokens, n_known`` (tokens that the training texts have),
    ``train_tokens, base_score`` (add-one unigrams) and ``score`` (the hidden Markov
    model).  A null text counts as empty and has its end as its only token.  Rows
    are kept one for one.
    """
    counts = stored(count_tokens(training), "token-counts")
    n, v = counts.agg(F.sum("n"), F.count("*")).first()
    n = n or 0
    held = frequent_words(counts)
    model = train_model(training, held)
    class_tokens, class_words = _class_sizes(counts, held)
    # Within a class, add-one smoothing as in the base score, with one place for all unknown words.
    class_total = np.log10(class_tokens + class_words + 1)
    class_total[0] = np.log10(class_tokens[0] + 1)  # the end is its class's only token
    shared = docs.sparkSession.sparkContext.broadcast((held, model, class_total))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, model, class_total = shared.value
        part, row = TaskContext.get().partitionId() << 40, 0
        for batch in row_slices(batches, "text", SLICE):
            borders, numbers, classes = tokens(batch["text"], held)
            chances = np.log10(forward(model, borders, classes)[1]) - class_total[classes]
            at, known = find(held.numbers, numbers)
            chosen = np.where(known, np.log10(held.counts[at] + 1.0) if len(held.counts) else 0.0, 0.0)
            sums = [np.add.reduceat(x, borders[:-1]) for x in (chances, chosen, known.astype(np.int64))]
            # Rare words go along as (number, times) for the join with their counts.
            rare = np.flatnonzero(~known)
            doc = np.searchsorted(borders, rare, "right") - 1
            order = np.lexsort((numbers[rare], doc))
            doc, rare = doc[order], numbers[rare][order]
            new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (rare[1:] != rare[:-1])])[:len(doc)])
            lists = np.searchsorted(doc[new], np.arange(batch.num_rows + 1)).astype(np.int32)
            pairs = pa.StructArray.from_arrays([pa.array(rare[new].view(np.int64)), pa.array(
                np.diff(np.append(new, len(doc))).astype(np.int32))], ["number", "times"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(part + row + np.arange(batch.num_rows)), batch["doc_id"], pa.array(np.diff(borders)),
                 *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(lists), pairs)],
                ["row", "doc_id", "n_tokens", "chance", "counted", "n_known", "rare"])
            row += batch.num_rows

    scored = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "row long, doc_id long, n_tokens long, chance double, counted double, n_known long, "
               "rare array<struct<number: long, times: int>>"), "scored")
    rare = scored.select("row", F.inline("rare")).join(counts, "number").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("rare_counted"), F.sum("times").alias("rare_known"))
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(n + v + 1))).alias("base_score"),
        (F.col("chance") + counted).alias("score"))
