"""Token ids of whole columns of texts, each distinct word encoded once per task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatterlens.llm.words import text_bytes, word_numbers

#: Texts with a special token's opening or white space beyond ASCII, which are encoded as a whole.
ODD = r"<\||[\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def spread(starts: np.ndarray, lengths: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """The pieces ``pool[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    return pool[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class WordEncoder:
    """Encodes columns of texts word by word.

    ``cut`` finds the words (row, start and end of each in a column's bytes), and
    ``encode_words`` and ``encode_text`` give the ids of distinct new words and of
    odd texts (without it, none is odd).  Words count as equal if their bytes under ``fold`` are.  Up to
    ``keep`` words are remembered; beyond it, those that the current column lacks go.
    """

    def __init__(self, cut: Callable, encode_words: Callable[[list[str]], list[list[int]]],
                 encode_text: Callable[[str], list[int]] | None, fold: np.ndarray, keep: int = 600_000):
        self.cut, self.encode_words, self.encode_text, self.fold, self.keep = cut, encode_words, encode_text, fold, keep
        self.numbers = np.zeros(0, np.uint64)
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's ids begin in them, then the end (null: no ids)."""
        column = column.fill_null("")
        odd = pc.match_substring_regex(column, ODD if self.encode_text else r"\A\b\B")
        data, offsets = text_bytes(pc.if_else(odd, "", column))
        rows, starts, ends = self.cut(data, offsets)
        lengths, ids = self._words(data, starts, ends)
        borders = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(rows, np.arange(len(column) + 1))]
        odd = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        if len(odd):
            whole = [self.encode_text(text) for text in column.take(pa.array(odd)).to_pylist()]
            lengths = [len(x) for x in whole]
            ids = np.insert(ids, np.repeat(borders[odd], lengths), np.concatenate(whole).astype(np.int32))
            borders[1:] += np.cumsum(np.bincount(odd, lengths, len(column)).astype(np.int64))
        return ids, borders

    def _words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, first, which = np.unique(word_numbers(data, starts, ends, self.fold),
                                           return_index=True, return_inverse=True)
        at, known = self._find(distinct)
        if not known.all():
            if len(self.numbers) + len(distinct) > self.keep:
                self._keep_only(at[known])
            self._learn(data, distinct[~known], starts[first[~known]], ends[first[~known]])
            at, known = self._find(distinct)
        at = at[which]
        return self.lengths[at], spread(self.starts[at], self.lengths[at], self.ids)

    def _find(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.numbers):
            return np.zeros(len(numbers), np.int64), np.zeros(len(numbers), bool)
        at = np.minimum(np.searchsorted(self.numbers, numbers), len(self.numbers) - 1)
        return at, self.numbers[at] == numbers

    def _keep_only(self, at: np.ndarray) -> None:
        self.ids = spread(self.starts[at], self.lengths[at], self.ids)
        self.numbers, self.lengths = self.numbers[at], self.lengths[at]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _learn(self, data: np.ndarray, numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        found = self.encode_words([raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist())])
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        new_ids = np.fromiter((i for ids in found for i in ids), np.int32, int(lengths.sum()))
        numbers = np.concatenate([self.numbers, numbers])
        order = np.argsort(numbers)
        self.numbers = numbers[order]
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]
        self.ids = np.concatenate([self.ids, new_ids])
