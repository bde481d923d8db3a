"""Token counts of whole documents, without encoding them.

Most words of a text are in the vocabulary as they stand.  For which entries the
encoder gives back just that entry is settled beforehand, once for the vocabulary:
such words count as one token when they are met.  Only the rest are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatterlens.llm.arrow import row_slices
from chatterlens.llm.wordids import WordEncoder
from chatterlens.llm.words import blank_led_words


def whole_tokens(tokenizer: Tokenizer) -> set[str]:
    """The texts that a byte-level vocabulary encodes as one token: its entries that merging leads back to."""
    entries = tokenizer.get_vocab()
    texts = tokenizer.decode_batch([[i] for i in entries.values()], skip_special_tokens=False)
    # Entries that hold a part of a character have no text of their own.
    texts = [text for text in texts if text and "\N{REPLACEMENT CHARACTER}" not in text]
    return {text for text, encoded in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)) if len(encoded.ids) == 1}


class TokenCounter:
    """Counts the tokens of columns of texts; a word met before is looked up."""

    def __init__(self, vocabulary: str, whole: set[str]):
        self.tokenizer, self.whole = Tokenizer.from_str(vocabulary), whole
        self.special = regex.compile("|".join(regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"\b\B")
        # No token reaches from a word into the blanks behind it, so words count together with the blanks before them.
        self.words = WordEncoder(blank_led_words, lambda words: [[self.count(word)] for word in words],
                                 lambda text: [self.count_with_special(text)], np.arange(256, dtype=np.uint8))

    def count(self, text: str) -> int:
        if text in self.whole:
            return 1
        model = self.tokenizer.model
        return sum(len(model.tokenize(piece)) for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def count_with_special(self, text: str) -> int:
        return len(self.special.findall(text)) + sum(self.count(part) for part in self.special.split(text) if part)

    def column(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text (null: 0)."""
        counts, borders = self.words.encode(texts)
        return np.diff(np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[borders])


@lru_cache(maxsize=2)
def _counter(vocabulary: str, whole: frozenset[str]) -> TokenCounter:
    return TokenCounter(vocabulary, whole)


def token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document's whole text.

    ``vocabulary_path`` names a byte-level BPE file of the ``tokenizers`` library and is
    read on Spark's driver.  A special token's text counts as that token.  A null text
    counts as empty and has none.  Rows are kept one for one, repeated ones included;
    other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    whole = docs.sparkSession.sparkContext.broadcast(frozenset(whole_tokens(Tokenizer.from_str(vocabulary))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary, whole.value)
        for rows in row_slices(batches, "text", 2 << 20):
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["n_bytes"], pa.array(counter.column(rows["text"]))],
                                             ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
