"""Phrases against counts made word by word."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from chatterlens.llm.collocations import collocations, likely_phrases

SCHEMA = "doc_id long, text string, lang string, words string, n long"


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def plain_collocations(rows, longest, least, keep, absorbed=50):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    longer = Counter()
    for lang, *words in phrases:
        for m in range(2, len(words)):
            for i in range(len(words) - m + 1):
                inner = (lang, *words[i:i + m])
                longer[inner] = max(longer[inner], phrases[lang, *words])
    found = {}
    for (lang, *words), a in phrases.items():
        if 100 * longer[lang, *words] >= absorbed * a:
            continue
        parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, (l, r) = min((1_000_000 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(parts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for lang, best in found.items()
            for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:keep], 1)}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["new", "York", "city", "hall", "É", "é", "　x", "a\0b", "z", "\U0001f600", "ﬁ"]
    breaks = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", " \r\n", "!?"]
    rows = [("".join(rng.choice(words) + rng.choice(breaks) for _ in range(rng.randrange(60))), rng.choice(["en", "de", None, "und"]))
            for _ in range(150)]
    return [*rows, rows[0], rows[0], (None, "fr"), ("", "en"), (" . ", "en"), ("New York " * 3000, "en"), ("one", "it")]


@pytest.mark.parametrize("longest,least,keep", [(3, 10, 2000), (4, 3, 25), (2, 2, 5)])
def test_collocations(spark, rows, longest, least, keep):
    docs = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)], SCHEMA)
    got = collocations(docs, longest, least, keep).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain_collocations(rows, longest, least, keep)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rare_phrases_are_not_counted_by_name(spark):
    # Texts made up for the test: all words are new, but for two that stand together in every text.
    docs = spark.createDataFrame([(" ".join(f"w{i}x{j}" for j in range(200)) + " new york", 7) for i in range(12)],
                                 "text string, lang_number long").repartition(5)
    marks = likely_phrases(docs, longest=3, least=10)
    assert np.unpackbits(marks).sum() == 3  # new, york, and new york
    assert not likely_phrases(docs, longest=3, least=13).any()
