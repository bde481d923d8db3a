"""Tokens, packing and page text against their libraries or hand-made results."""

import itertools
import math
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from chatterlens.llm import bpe, packing, pagetext, tokencount

# Made-up texts with white space, special tokens and scripts that are easily mistaken.
TEXTS = ["", None, "a  b\n\n c \t", "x<|endoftext|>y <|endo", "don't WE'll 've  12 3½ ß İ Σς 漢字 \U0001f600!!", " ", "a　b  c",
         "\x1c a\x1d b", "word " * 3000, "x" * 5000, "word " * 3000]


def documents(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def library_ids(name, text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_byte_pairs_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = bpe.round_trip(documents(spark), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.text == (TEXTS[row.doc_id] or "")
        assert row.ids == library_ids("byte_bpe_50k.json", TEXTS[row.doc_id])
    decoded = bpe.decode_documents(bpe.round_trip(documents(spark), path), path).collect()
    assert {r.doc_id: r.text for r in decoded} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_token_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*TEXTS, " unbelievableness  Zürich\xa0x\r\n\r\n  ", "<|endoftext|>" * 3]
    rows = tokencount.token_counts(documents(spark, texts), path).collect()
    assert [(r.doc_id, r.n_bytes, r.n_tokens) for r in sorted(rows)] == [
        (i, len((t or "").encode()), len(library_ids("byte_bpe_50k.json", t))) for i, t in enumerate(texts)]
    assert tokencount.token_counts(documents(spark, []), path).count() == 0


def test_most_of_a_vocabulary_encodes_as_itself():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole = tokencount.whole_tokens(tokenizer)
    assert " the" in whole and "  the" not in whole and len(whole) > 0.9 * tokenizer.get_vocab_size()
    assert all(len(tokenizer.encode(text).ids) == 1 for text in whole)


def test_pieces_hold_every_id_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(documents(spark), path).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids])
        assert ids.tolist() == [*library_ids("word_bpe_49k.json", TEXTS[doc_id]), 1]
        assert (own.doc_tokens == len(ids)).all() and (own.start == own.length.cumsum() - own.length).all()
    placed = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert placed.length.sum().max() <= 2048
    assert all((own.offset == own.length.cumsum() - own.length).all() for _, own in placed)
    assert packing.pack_documents(documents(spark, []), path).count() == 0


def test_pieces_nearly_fill_their_sequences():
    lengths = np.arange(1, 5000)
    docs, pieces = packing.piece_lengths(lengths, 2048)
    assert (np.bincount(docs, pieces) == lengths).all()
    assert ((2048 // pieces * pieces) >= 2048 * (1 - packing.SPARE) - 2048 // pieces).all()


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("<p>", ""), ("<nav><p>Menu</p></nav><footer>End</footer>", ""),
    ("<body><nav><a>x</a></nav><article><h1>A &amp; B</h1><p>One<br>two <b>three<p>Four</article><footer>c</footer>",
     "A & B\n\nOne two three\n\nFour"),
    ("<article><p>Text<script>var a='<p>no</p>'</script></p><aside><p>Side</p></aside><form>Name</form></article>", "Text"),
    ("<div class='comments'><p>Nice!</p></div><article>Bare text<p>More", "Bare text\n\nMore"),
    ("<form><input list=a><datalist id=a><option value=b><option value=c></datalist></form><article><h1>A</h1><p>Text</article>",
     "A\n\nText"),
])
def test_main_text(spark, page, text):
    rows = pagetext.extract_pages(spark.createDataFrame([(1, "u", page)] * 2, "page_id long, url string, html string"))
    assert [r.text for r in rows.collect()] == [text] * 2


# Made-up pages without an article element.
PROSE = "<h1>Bridge</h1><p>The council met on Monday, and agreed to repair the old bridge.</p><p>It will cost little.</p>"
MENU = "<ul>" + "<li><a href='/'>Menu</a>" * 6 + "</ul>"
REMARKS = "<div class=comments>" + "<p>I have crossed this bridge every day since I was a child.</p>" * 9 + "</div>"


@pytest.mark.parametrize("page", [
    PROSE, f"<html><head><title>t</title></head><body>{PROSE}</body></html>", f"<main>{PROSE}</main>",
    f"<body><nav>{MENU}</nav><main>{PROSE}</main><footer><p>Imprint</footer>", f"<body><nav>{MENU}</nav>{PROSE}<footer>Imprint</footer>",
    f"<body><div class=nav>{MENU}</div><div class='xq7 k'>{PROSE}</div><div class=footer><p>Imprint</div>",
    f"<body><div id=w><nav>{MENU}</nav><div class=xq><div class=zz>{PROSE}</div></div><div class=footer>Imprint</div></div>",
    f"<body><table><tr><td><nav>{MENU}</nav><td>{PROSE}</table>", f"<body><div class=cookie-notice><p>We use cookies.</div>{PROSE}",
    f"<body><nav>{MENU}</nav><div class=entry>{PROSE}</div>{REMARKS}", f"<main>{PROSE}</main>{REMARKS}",
])
def test_articles_without_their_element(page):
    assert pagetext.main_text(page) == (
        "Bridge\n\nThe council met on Monday, and agreed to repair the old bridge.\n\nIt will cost little.")


def test_sources_stay_in_their_article():
    sources = "<h2>Sources</h2><ul><li><a href='/1'>The bridges of the old town, 1950</a><li><a href='/2'>A report on costs of repairs</a></ul>"
    text = pagetext.main_text(f"<nav>{MENU}</nav><article>{PROSE}{sources}</article>")
    assert text.endswith("Sources\n\nThe bridges of the old town, 1950\n\nA report on costs of repairs")


@pytest.mark.parametrize("page", [f"<nav><p>a</nav><p>b<aside>c</aside>", "<div class=ad>a<p>b</div><ul><li>c</ul>", "<article><p>a<h1>b</article>d"])
def test_marginals_add_up_all_labellings(page):
    tree, model = pagetext.PageTree(page), pagetext.ContentModel(pagetext.PAGES)
    total, main = 0.0, np.zeros(len(tree.tags))
    for labels in itertools.product([0, 1], repeat=len(tree.tags) - 1):
        labels, chance = (0, *labels), 1.0
        for node in range(1, len(labels)):
            looks = [model.looks[f] for f in tree.features[node] if f in model.looks]
            above = labels[tree.parents[node]]
            enter = model.below[above] if looks or tree.tags[node] not in pagetext.LINES else float(above)
            chance *= enter * math.prod(looks) if labels[node] else 1 - enter
        total += chance
        main += chance * np.array(labels)
    assert np.allclose(model.marginals(tree), main / total)


@pytest.mark.parametrize("tag", ["ul", "ol"])
@pytest.mark.parametrize("n", [1, 2, 5, 30])
def test_lists_belong_to_what_they_stand_in(tag, n):
    menu = "<ul>" + "<li><a href='/'>Menu</a>" * 6 + "</ul>"
    items = [f"Step {i}" if i % 2 else f"Step {i} takes longer, as <a href='/'>a guide</a> explains." for i in range(n)]
    plain = f"<{tag}><li>" + "<li>".join(items) + f"</{tag}>"
    page = f"<nav>{menu}</nav><article><h1>Soup</h1><p>So it goes.</p>{plain}{menu}</article><footer>{plain}</footer>"
    shown = [item.replace("<a href='/'>", "").replace("</a>", "") for item in items]
    assert pagetext.main_text(page) == "\n\n".join(["Soup", "So it goes.", *shown])
