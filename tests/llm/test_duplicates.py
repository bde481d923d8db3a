"""Near duplicates, repeated strings and components against plain versions on small tables."""

import random
from collections import Counter

import pytest

from chatterlens.llm import components, neardup, suffixes

SCHEMA = "doc_id long, text string, bands string, spans string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "b", "s") for i, t in texts], SCHEMA)


def invented(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_components(spark):
    links = [(1, 2), (2, 3), (3, 4), (9, 8), (8, 7), (5, 5), (4, 4), (None, 1), (1, 2), *((n, n + 1) for n in range(20, 60))]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in got} == {**{i: 1 for i in range(1, 5)}, 7: 7, 8: 7, 9: 7, 5: 5, **{n: 20 for n in range(20, 61)}}


def test_near_duplicate_classes(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(8):
        words = invented(rng, 120).split()
        for changes in (0, 0, 1, 2, 4, 12):
            copy = words[:]
            for at in rng.sample(range(len(copy)), changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    drifting = invented(rng, 150).split()
    for _ in range(120):  # a large group, alike from hardly to almost wholly
        drifting[rng.randrange(150)] = invented(rng, 1)
        texts.append(" ".join(drifting[:150 - rng.randrange(12)]))
    texts += ["", "", None, "two words", "Two  words", "other words"]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    sets = [shingles(t) for t in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    got = neardup.near_duplicates(table(spark, [*enumerate(texts), (0, texts[0]), (None, "x")])).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: root(i) for i in range(len(texts))}


def test_rare_links_in_large_buckets(spark, monkeypatch):
    """Hundreds of texts share buckets, and nearly none of them is similar to another."""
    monkeypatch.setattr(neardup, "BLOCK", 100, raising=False)
    rng = random.Random(11)
    words, changed, linked = invented(rng, 600).split(), [], {}
    for n in range(450):
        # Eight words changed, at places that follow a parabola: two texts have at most two in common, 526 of 666 shingles.
        places = [13 * i + (n % 13 + n // 13 % 13 * i + n // 169 * i * i) % 13 for i in range(8)]
        changed.append(places)
        if n % 150 == 90:
            # Three places in common make 531 of 661 shingles.
            linked[len(changed)] = len(changed) - 1
            changed.append(places[:3] + [104 + 5 * (n // 150) + i for i in range(5)])
    changed = [{4 + 5 * place for place in places} for places in changed]
    texts = [" ".join(f"new{n}" if at in places else word for at, word in enumerate(words)) for n, places in enumerate(changed)]
    got = neardup.near_duplicates(table(spark, enumerate(texts))).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: linked.get(i, i) for i in range(len(texts))}


@pytest.mark.parametrize("many", [suffixes.MANY, 2, 1])
def test_repeated_strings(spark, monkeypatch, many):
    monkeypatch.setattr(suffixes, "MANY", many)
    rng = random.Random(3)
    passage, other = invented(rng, 80), "é" * 250
    # Made up: a passage with a null character, as damaged pages have.
    torn = invented(rng, 40) + "\0" + invented(rng, 40)
    texts = [invented(rng, 50) + passage + invented(rng, 30), passage + invented(rng, 9), invented(rng, 100), "a" * 900, "", None,
             other, "x" + other, passage[:399], passage[7:460] + "end", "short",
             invented(rng, 20) + torn + invented(rng, 9), invented(rng, 5) + torn + invented(rng, 30)]
    rows = suffixes.remove_repeats(table(spark, enumerate(texts))).collect()
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p:p + 400] for d in data for p in range(len(d) - 399))
    assert len(rows) == len(texts)
    for row in rows:
        own = data[row.doc_id]
        gone = {at for p in range(len(own) - 399) if seen[own[p:p + 400]] > 1 for at in range(p, p + 400)}
        assert bytes(row.kept) == bytes(b for at, b in enumerate(own) if at not in gone)
        assert (row.n_bytes, row.n_removed) == (len(own), len(gone))
        assert row.n_spans == sum(at - 1 not in gone for at in gone)
