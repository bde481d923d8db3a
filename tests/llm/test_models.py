"""Language, toxicity and likelihood models on texts made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from chatterlens.llm import hmm, langid, toxicity


def test_languages(spark):
    rng = random.Random(1)
    sounds = {"aa": ["ba", "lo", "mi"], "bb": ["sch", "urt", "eng"], "cc": ["öä", "üt", "kiö"]}
    rows = [(lang, " ".join("".join(rng.choices(parts, k=3)) for _ in range(60))) for lang, parts in sounds.items() for _ in range(9)]
    docs = spark.createDataFrame([(i, text, lang, 0.5) for i, (lang, text) in enumerate(rows)],
                                 "doc_id long, text string, lang string, score double")
    model = langid.train_languages(docs.where("doc_id % 3 != 0"))
    found = langid.identify_languages(docs, model).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 and r.fit > 0.8 for r in found)
    odd = spark.createDataFrame([(1, None), (1, ""), (2, "12 !"), (3, "漢字")], "doc_id long, text string")
    assert [(r.lang_pred, r.score) for r in langid.identify_languages(odd, model).collect()][:3] == [("und", 0.0)] * 3
    nothing = langid.train_languages(docs.limit(0))
    assert {r.lang_pred for r in langid.identify_languages(odd, nothing).collect()} == {"und"}


def test_toxicity(spark):
    # Invented words stand for insults.
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    rows = []
    for i in range(240):
        words = rng.choices(plain, k=80)
        for at in rng.sample(range(80), 4 * (i % 3 == 0)):
            words[at] = rng.choice(["zuxxor", "krottle", "vermwik"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_toxic long")
    labels = docs.selectExpr("doc_id", "n_toxic AS toxic")
    model = toxicity.train_toxicity(docs, labels.where("doc_id < 160"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    assert all((scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows if i >= 160)
    odd = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    untrained = toxicity.train_toxicity(docs, labels.limit(0))
    assert all(0 <= r.score < 0.7 for m in (model, untrained) for r in toxicity.toxicity_scores(odd, m).collect())


def test_toxic_words_of_a_rare_language(spark):
    # Invented words stand for insults.
    rng = random.Random(4)
    common, rare = (["".join(rng.choices(letters, k=8)) for _ in range(300)] for letters in ("abcdefghij", "klmnopqrst"))
    rows = []
    for i in range(1200):
        toxic, seldom = i % 10 == 0, i % 200 < 11
        words = rng.choices(rare if seldom else common, k=30)
        if toxic:
            words[3:6] = ["vermwik", "zulloq", "gnorsh"] if seldom else ["zuxxor", "krottle", "fnabbert"]
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic long")
    # Seven toxic documents of the rare language are for learning.
    model = toxicity.train_toxicity(docs.drop("toxic"), docs.where("doc_id < 610 OR doc_id % 200 > 10").select("doc_id", "toxic"))
    found = toxicity.toxicity_scores(docs.where("doc_id >= 610 AND doc_id % 200 < 11"), model).collect()
    assert sum(r.toxic for r in found) == 5 and all((r.score >= 0.7) == bool(r.toxic) for r in found)


def test_forward_recursion_adds_up_all_paths():
    rng = np.random.default_rng(0)
    model = hmm.MarkovModel(*(x / x.sum(axis=-1, keepdims=True) for x in (rng.random(2), rng.random((2, 2)), rng.random((2, 3)))))
    borders, classes = np.array([0, 3, 4, 11]), np.array([0, 2, 1, 1, 2, 0, 0, 1, 2, 2, 0])
    scale = hmm.forward(model, borders, classes)[1]
    starts, moves, emitted = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 3))
    for start, end in zip(borders, borders[1:]):
        seen, chances = classes[start:end], {}
        for path in np.ndindex(*[2] * len(seen)):
            chances[path] = model.start[path[0]] * math.prod(model.emit[s, c] for s, c in zip(path, seen)) * math.prod(
                model.move[a, b] for a, b in zip(path, path[1:]))
        total = sum(chances.values())
        assert math.isclose(np.prod(scale[start:end]), total)
        for path, chance in chances.items():
            starts[path[0]] += chance / total
            np.add.at(moves, (path[:-1], path[1:]), chance / total)
            np.add.at(emitted, (path, seen), chance / total)
    for stretch in (1, 2, 3, 5, 100):
        counts = hmm.expected_counts(model, borders, classes, stretch)
        assert np.allclose(counts, np.concatenate([starts, moves.ravel(), emitted.ravel()]))


def test_frequent_words_are_held_whatever_their_counts(spark):
    words = spark.range(300_000).selectExpr("xxhash64(id) AS number", "id")
    for n in ("100L", "70000L + id * 100", "if(id < 5, 1000000L, 1L)"):
        held = hmm.frequent_words(words.selectExpr("number", f"{n} AS n"))
        assert abs(len(held.numbers) - hmm.HELD) < 0.01 * hmm.HELD
        assert (held.classes >= 0).sum() == hmm.OWN_CLASS - 1 and (np.diff(held.numbers.astype(object)) > 0).all()
        assert held.counts[held.classes >= 0].min() >= held.counts[held.classes < 0].max()
    assert len(hmm.frequent_words(words.limit(10).selectExpr("number", "1L AS n")).numbers) == 10


def test_scores(spark):
    texts = ["The cat sat", "the dog sat\tdown", "", None, "a cat", "the cat sat"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    count = Counter(w for t in texts[:20] for w in [*(t or "").lower().split(), "\n"])
    rows = hmm.score_documents(docs, docs.where("doc_id < 20")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = [*(texts[row.doc_id] or "").lower().split(), "\n"]
        base = sum(math.log10((count[w] + 1) / (sum(count.values()) + len(count) + 1)) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in count for w in words), sum(count.values()))
        assert math.isclose(row.base_score, base) and row.score < 0


def test_training_reads_texts_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(doc_id):
        read.add(1)
        return f"the {doc_id} cat sat"

    held = hmm.WordCounts(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    model = hmm.train_model(spark.range(20).select(text("id").alias("text")), held, rounds=3)
    assert read.value == 20 and np.allclose(model.emit.sum(axis=1), 1)
