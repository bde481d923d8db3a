"""Byte-pair encoding and decoding of whole documents.

A word's encoding follows from its prefixes: the encoding of a prefix ends in
exactly one token, and cutting that token off leaves the encoding of a shorter
prefix.  So the distinct new words of a batch form a trie in which every node
has the last token of its prefix.  The trie is walked depth first, by taking the
words in order and keeping the current path only; a node's token follows from
those above it, and prefixes that words share are worked out once.

Which token is last is decided by adjacency: two tokens may stand side by side
only if merging their joined characters by rank would reproduce the two.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatterlens.llm.arrow import row_slices
from chatterlens.llm.wordids import WordEncoder, spread
from chatterlens.llm.words import blank_led_words

#: Below this character the `regex` module and the library's own splitter know the same letters.
SAME_TABLES_BELOW = "\u0530"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class PrefixTrie:
    """Encodes sets of words by the last tokens of their prefixes."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        #: Ids of tokens, and -1 for what only opens one.
        self.tokens = {token[:n]: -1 for token in vocabulary for n in range(1, len(token))} | vocabulary
        self.rank = {(vocabulary[a], vocabulary[b]): r for r, (a, b) in enumerate(merges)}
        self.parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in reversed(merges)}
        self.beside: dict[int, bool] = {}

    def encode(self, words: set[str]) -> Iterator[tuple[str, list[int]]]:
        """Each word with its ids, in the order of a depth-first walk."""
        tokens, beside = self.tokens, self.beside
        # Per character of the current path: the last token, where it begins, and where
        # the longest token begins that is open here.
        last, begins, opens = [], [], [0]
        above = ""
        for word in sorted(words):
            shared = len(commonprefix((above, word)))
            del last[shared:], begins[shared:], opens[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                opened = -1
                for start in range(opens[-1], end):
                    token = tokens.get(word[start:end])
                    if token is None:
                        continue
                    if opened < 0:
                        opened = start
                    if token >= 0:
                        if start == 0:
                            break
                        pair = last[start - 1] << 21 | token
                        holds = beside.get(pair)
                        if holds is None:
                            holds = beside[pair] = self._border_holds(pair >> 21, token)
                        if holds:
                            break
                last.append(token)
                begins.append(start)
                opens.append(opened)
            above, ids, end = word, [], len(word)
            while end:
                ids.append(last[end - 1])
                end = begins[end - 1]
            ids.reverse()
            yield word, ids

    def _border_holds(self, a: int, b: int) -> bool:
        """Whether no merge across the border of ``a`` and ``b`` comes before both are complete."""
        limit = never = len(self.rank)
        while True:
            if self.rank.get((a, b), never) < limit:
                return False
            made_a = self.rank[self.parts[a]] if a in self.parts else -1
            made_b = self.rank[self.parts[b]] if b in self.parts else -1
            if made_a < 0 and made_b < 0:
                return True
            # Step back to before the later of the two merges.  Equal merges are done
            # from left to right, so b's is the later one and one on the border precedes it.
            if made_a > made_b:
                limit, a = made_a, self.parts[a][1]
            else:
                limit, b = made_b + 1, self.parts[b][0]


class ByteLevelCodec:
    """Encodes and decodes texts with a byte-level BPE vocabulary."""

    def __init__(self, source: str):
        spec = json.loads(source)
        self.splitter = Tokenizer.from_str(source).pre_tokenizer
        self.trie = PrefixTrie(spec["model"]["vocab"], spec["model"]["merges"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        byte_of = _bytes_by_character()
        self.shown = {byte: char for char, byte in byte_of.items()}
        tokens = {i: bytes(map(byte_of.__getitem__, t)) for t, i in spec["model"]["vocab"].items()
                  if t not in self.special} | {i: t.encode() for t, i in self.special.items()}
        tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        # No token reaches from a word into the blanks behind it, so words are encoded
        # together with the blanks before them.
        encoder = WordEncoder(blank_led_words, self._encode_words, self._encode_text, np.arange(256, dtype=np.uint8))
        self.encode = encoder.encode

    def decode(self, ids: np.ndarray, borders: np.ndarray) -> pa.Array:
        """The texts of encoded rows, given as by ``encode``."""
        lengths = self.token_lengths[ids]
        data = spread(self.token_starts[ids], lengths, self.token_bytes).tobytes()
        borders = np.concatenate([[0], np.cumsum(lengths)])[borders].tolist()
        return pa.array([data[a:b].decode("utf-8", "replace") for a, b in zip(borders, borders[1:])], pa.string())

    def _encode_words(self, chunks: list[str]) -> list[list[int]]:
        split = list(map(self._split, chunks))
        ids = dict(self.trie.encode(set().union(*split)))
        return [ids[words[0]] if len(words) == 1 else [i for w in words for i in ids[w]] for words in split]

    def _encode_text(self, text: str) -> list[int]:
        parts = [part for part in self.special_pattern.split(text) if part]
        return [i for part in parts for i in
                ([self.special[part]] if part in self.special else self._encode_words([part])[0])]

    def _split(self, text: str) -> list[str]:
        if max(text) < SAME_TABLES_BELOW:
            return [w.encode().decode("latin-1").translate(self.shown) for w in WORDS.findall(text)]
        return [w for w, _ in self.splitter.pre_tokenize_str(text)]


def _bytes_by_character() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + n): b for n, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def _codec(source: str) -> ByteLevelCodec:
    return ByteLevelCodec(source)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (array of int) and ``text``, decoded from the ids, of every document.

    ``vocabulary_path`` names a byte-level BPE file of the ``tokenizers`` library
    and is read on Spark's driver.  A special token's text counts as the token.  A null
    text counts as empty and gives no ids.  Rows are kept one for one, repeated
    ones included; other columns are ignored.
    """
    source = _read(vocabulary_path)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(source)
        for rows in row_slices(batches, "text", 2 << 20):
            ids, borders = codec.encode(rows["text"])
            lists = pa.ListArray.from_arrays(pa.array(borders.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], lists, codec.decode(ids, borders)], ["doc_id", "ids", "text"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        convert, "doc_id long, ids array<int>, text string")


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with the column ``text`` that its ``ids`` stand for (null ids: empty text)."""
    source = _read(vocabulary_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(source)
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                rows = batch.slice(start, 100)
                ids = rows["ids"]
                borders = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())])
                texts = codec.decode(ids.flatten().to_numpy(), borders)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], ids, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
