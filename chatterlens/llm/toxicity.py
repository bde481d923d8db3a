"""Toxicity scores from compression distances.

One zstandard dictionary holds text typical of toxic documents, the other one
text typical of ordinary documents.  Every word is a window that both compress:
where the toxic dictionary explains it whole and the ordinary one doesn't, the
window counts as toxic.  A logistic curve, fitted on labelled documents, turns a
document's toxic windows and its length into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlens.llm.arrow import row_slices, with_fields
from chatterlens.llm.components import stored
from chatterlens.llm.wordids import WordEncoder
from chatterlens.llm.words import LOWER, NO_LETTER, words

#: Labelled documents of each class that the model is fitted on, chosen by a hash of their id.
SAMPLE = 4000
#: A typical toxic word is so many times rarer in other documents, and at most this share of such words is so by chance.
RARER, BY_CHANCE = 20, 0.05
#: Words of the ordinary dictionary: the most common ones.
ORDINARY_WORDS = 4000
#: Follows every window and ends both dictionaries.  zstandard starts no match in the last
#: bytes of its input, so a word alone would never match; no text holds these bytes.
TAIL = b" " + bytes([*range(1, 9), *range(11, 30)])
#: Bytes by which the ordinary dictionary must do worse, and by which the toxic one may miss a full match.
MARGIN, MISS = 2, 3
_SETTINGS = {"strategy": zstandard.STRATEGY_GREEDY, "min_match": 5, "window_log": 17, "hash_log": 15, "chain_log": 15,
             "search_log": 4, "write_content_size": False}


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    #: Of the constant, log(1 + toxic windows) and log(1 + windows).
    weights: tuple[float, float, float]


class _Windows:
    """Marks words that the toxic dictionary compresses and the ordinary one doesn't."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.compressors = []
        settings = zstandard.ZstdCompressionParameters(**_SETTINGS)
        for content in (toxic, ordinary):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=held))
        self.full_match = len(self.compressors[0].compress(TAIL)) + MISS
        self.count = WordEncoder(lambda data, offsets: words(data, offsets, NO_LETTER), self._marks, None, LOWER).encode

    def _marks(self, found: list[str]) -> list[list[int]]:
        toxic, ordinary = (c.compress for c in self.compressors)
        marks = []
        for word in found:
            window = b" " + word.lower().encode() + TAIL
            size = len(toxic(window))
            marks.append([int(size <= self.full_match and len(ordinary(window)) >= size + MARGIN)])
        return marks


@lru_cache(maxsize=2)
def _windows(toxic: bytes, ordinary: bytes) -> _Windows:
    return _Windows(toxic, ordinary)


def toxic_windows(docs: DataFrame, toxic: bytes, ordinary: bytes) -> DataFrame:
    """``docs`` with ``n_toxic, n_windows`` (null text: no windows); columns with these names are replaced."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _windows(toxic, ordinary)
        for rows in row_slices(batches, "text", 2 << 20):
            marks, borders = windows.count(rows["text"])
            n_toxic = np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[borders])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(n_toxic), pa.array(np.diff(borders))], schema.names)

    docs = docs.drop("n_toxic", "n_windows").withColumn("text", F.col("text").cast("string"))
    schema = with_fields(docs.schema, n_toxic="long", n_windows="long")
    return docs.mapInArrow(count, schema)


def typical_counts(toxic: np.ndarray, ordinary: np.ndarray, words: np.ndarray, n_toxic: int, n_ordinary: int) -> np.ndarray:
    """Which words are typical of toxic documents, by the documents of each class that hold them.

    ``words`` says how many words share each pair of counts.  Fisher's exact test gives
    the chance of a word's counts if it were as common in both classes.  Its limit keeps
    the expected number of words that pass it by chance to their share; words too rare to
    pass it whatever their counts don't add to that number.  So a word needs no fixed
    number of documents, and one of a less common language can be typical as well.
    """
    both, n = toxic + ordinary, n_toxic + n_ordinary
    factorials = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, n + 1)))])

    def ways(of: int, taken: np.ndarray) -> np.ndarray:
        return factorials[of] - factorials[taken] - factorials[of - taken]

    rarer = np.flatnonzero(toxic * n_ordinary > RARER * ordinary * n_toxic)
    chance = np.ones(len(both))
    for at in rarer:
        more = np.arange(toxic[at], min(both[at], n_toxic) + 1)
        chance[at] = np.exp(ways(n_toxic, more) + ways(n_ordinary, both[at] - more) - ways(n, both[at])).sum()
    most = np.minimum(both, n_toxic)
    least = np.exp(ways(n_toxic, most) + ways(n_ordinary, both - most) - ways(n, both))
    limits = np.unique(chance[rarer])
    passed = [limit for limit in limits
              if limit * words[least <= limit * (1 + 1e-9)].sum() <= BY_CHANCE * words[chance <= limit].sum()]
    return chance <= max(passed, default=-1.0)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on texts of ``docs`` with a 0 or 1 in ``toxic`` of ``labels``.

    Looks at up to ``SAMPLE`` documents of each class.  Without any, all texts get
    the same low score.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic IN (0, 1)")
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    chosen = labels.where("toxic = 1").orderBy(*by_hash).limit(SAMPLE).unionAll(
        labels.where("toxic = 0").orderBy(*by_hash).limit(SAMPLE))
    sample = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        F.broadcast(chosen), "doc_id"), "sample")
    # Near copies count once: they mostly share the long word with the smallest hash.
    found = sample.select("toxic", F.array_distinct(F.split(F.lower("text"), r"[\x00-@\[-`{-\x7F]+")).alias("words"))
    found = found.select("toxic", "words", F.expr(
        "coalesce(array_min(transform(filter(words, w -> length(w) > 7), w -> xxhash64(w))), xxhash64(words))").alias("text"))
    texts = found.select("toxic", "text").distinct().groupBy("toxic").count().collect()
    n_toxic, n_ordinary = (sum(r["count"] for r in texts if r.toxic == label) for label in (1, 0))
    found = stored(found.select("toxic", "text", F.explode("words").alias("word")).where("word != ''").distinct().groupBy(
        "word").agg(F.expr("count_if(toxic = 1)").alias("toxic"), F.expr("count_if(toxic = 0)").alias("ordinary")), "words")
    counts = np.array(found.groupBy("toxic", "ordinary").count().collect(), np.int64).reshape(-1, 3)
    typical = F.broadcast(docs.sparkSession.createDataFrame(
        counts[typical_counts(*counts.T, n_toxic, n_ordinary), :2].tolist(), "toxic long, ordinary long"))
    contents = [b" " + " ".join([row.word for row in rows.collect()][::-1]).encode() + b" \0" + TAIL for rows in (
        found.join(typical, ["toxic", "ordinary"], "left_semi").orderBy(F.desc("toxic"), "word").limit(ORDINARY_WORDS),
        found.join(typical, ["toxic", "ordinary"], "left_anti").orderBy(F.desc("ordinary"), "word").limit(ORDINARY_WORDS))]
    counted = toxic_windows(sample, *contents).groupBy("doc_id").agg(F.max("n_toxic"), F.max("n_windows")).join(
        chosen, "doc_id").drop("doc_id").collect()
    return ToxicityModel(*contents, _fit(np.array(counted, np.float64).reshape(-1, 3)))


def _fit(counted: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, with a slight pull towards 0."""
    label, inputs = counted[:, 2], np.column_stack([np.ones(len(counted)), np.log1p(counted[:, :2])])
    weights = np.zeros(3)
    if not label.any():
        return -math.log(99), 0.0, 0.0
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (label - chance) - 0.01 * weights
        weights += np.linalg.solve((inputs.T * (chance * (1 - chance))) @ inputs + 0.01 * np.eye(3), slope)
    return tuple(weights.tolist())


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for toxic texts), also if it had one; a null text counts as empty."""
    constant, toxic, length = model.weights
    return toxic_windows(docs, model.toxic, model.ordinary).withColumn("score", 1 / (1 + F.exp(
        -(constant + toxic * F.log1p("n_toxic") + length * F.log1p("n_windows"))))).drop("n_toxic", "n_windows")
