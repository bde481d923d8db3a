"""The corpus pipeline on a small invented corpus: what each stage takes out, and what stays."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(3, 9))) for _ in range(n))


def write(spark, folder, docs, labels):
    spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages(spark, scratch_dir):
    rng = random.Random(1)
    docs = [(i, invented(rng, "aeilnrst" if i % 2 else "bdgkmouw", 90), "xx" if i % 2 else "yy") for i in range(80)]
    passage = invented(rng, "aeilnrst", 60)
    docs += [(100 + i, f"{invented(rng, 'aeilnrst', 80)} {passage} {invented(rng, 'aeilnrst', 80)}", "xx") for i in range(3)]
    docs += [(200, docs[1][1], "xx"), (1, docs[1][1], "xx"), (201, None, None), (202, "", "xx"), (203, "12 34", None)]
    write(spark, scratch_dir, docs, [(i, 1, 0) for i in range(80)])
    kept = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, kept, scratch_dir), name)
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids = sorted(r.doc_id for r in kept.collect())
        if name in ("language", "toxicity"):
            assert ids == sorted([*range(80), 1, 100, 101, 102, 200])
        else:
            assert ids == [*range(80), 100, 101, 102]
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert all(passage not in texts[i] and len(texts[i]) > 600 for i in (100, 101, 102))
    assert all(texts[i] == text for i, text, _ in docs[:80])
    pieces = corpus_pipeline.packed(spark, kept, scratch_dir)
    assert {r.doc_id for r in pieces.collect()} == set(texts)


def test_an_empty_corpus(spark, scratch_dir):
    write(spark, scratch_dir, [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
