"""Words of many texts at once, as Arrow and numpy arrays.

Inside a task, the texts of a batch are cut at ASCII white space and each
distinct word of the batch is kept once, with an integer code per position.
What is then done per word (hashing, encoding, weighing) is done once per
distinct word and spread to the positions by indexing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Text bytes handled at once within a task; one longer text is handled alone.
SLICE_BYTES = 4 << 20


def tokenizer_json(path: str | None = None) -> str:
    """Content of a tokenizer file; by default word_bpe_49k.json in folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@dataclass
class Words:
    """``codes[starts[i]:starts[i + 1]]`` are the words of text i, as places in ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words between ASCII white space; with ``lower``, A-Z become a-z. A NULL text has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes, distinct = encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary
    if lower:
        merged = pc.ascii_lower(distinct).dictionary_encode()
        codes, distinct = merged.indices.to_numpy(zero_copy_only=False)[codes], merged.dictionary
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    # White space at either end of a text leaves an empty word there.
    empty = pc.index(distinct, "").as_py()
    if empty >= 0:
        kept = codes != empty
        before = np.concatenate([[0], np.cumsum(kept)])
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return Words(distinct, codes[kept], before[ends])
    return Words(distinct, codes, np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64))


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def slices(batches: Iterator[pa.RecordBatch], text_col: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each holds about ``size`` bytes of text or a single row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
                # Arrow would keep what the last slice needed.
                pa.default_memory_pool().release_unused()


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i]:starts[i] + lengths[i]]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class WordEncoder:
    """Token ids of texts; a word is encoded when it is first met and then looked up.

    This serves tokenizers that drop white space, ignore case and part letters
    from marks, so a text's ids are those of its words in order, and a full stop
    or comma after a word has its own. So ``Word``, ``word`` and ``word,`` are
    encoded once. The words kept are bounded by ``max_words``; beyond it the
    table starts anew.
    """

    # Letters that no normal form joins with a neighbour and that have one lower-case letter each.
    LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
    MARKS = [".", ","]

    def __init__(self, tokenizer: str, max_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_words = max_words
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True
        self._clear()

    def _clear(self) -> None:
        """Forget all words but the marks, which come first, after an empty one."""
        self.place: dict[str, int] = {}
        self.ids = np.empty(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.used = 0
        self._add(pa.array(["", *self.MARKS]))

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words of letters alone are encoded as one text: each ends with the next piece that ends a word."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else self._encode_each(words)

    def _add(self, words: pa.Array) -> None:
        letters = pc.match_substring_regex(words, r"^\p{L}+$")
        for part, encode in ((words.filter(letters), self._encode_letters), (words.filter(pc.invert(letters)), self._encode_each)):
            new = part.to_pylist()
            if not new:
                continue
            found, lengths = encode(new)
            n, ends = len(self.place), self.used + np.cumsum(lengths)
            if ends[-1] > len(self.ids):
                self.ids = np.resize(self.ids, 2 * int(ends[-1]))
            if n + len(new) + 1 > len(self.starts):
                self.starts = np.resize(self.starts, 2 * (n + len(new) + 1))
            self.ids[self.used:ends[-1]] = found
            self.starts[n + 1:n + 1 + len(new)] = ends
            self.used = int(ends[-1])
            self.place.update(zip(new, range(n, n + len(new))))

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, starts) of distinct words: ``ids[starts[i]:starts[i + 1]]`` are the ids of word i."""
        words = words.cast(pa.large_string())
        marked = pc.match_substring_regex(words, f"[{self.LETTERS}][.,]$")
        stems = pc.if_else(marked, pc.utf8_rtrim(words, "".join(self.MARKS)), words)
        stems = pc.if_else(pc.match_substring_regex(stems, f"^[{self.LETTERS}]+$"), pc.utf8_lower(stems), stems).dictionary_encode()
        if len(self.place) + len(stems.dictionary) > self.max_words:
            self._clear()
        names = stems.dictionary.to_pylist()
        place = np.fromiter((self.place.get(w, -1) for w in names), np.int64, len(names))
        if (new := place < 0).any():
            self._add(stems.dictionary.filter(pa.array(new)))
            place[new] = np.fromiter((self.place[names[i]] for i in np.flatnonzero(new).tolist()), np.int64, int(new.sum()))

        # Each word is the run of its stem, then that of its mark or the empty word.
        runs = np.zeros((len(words), 2), np.int64)
        runs[:, 0] = place[stems.indices.to_numpy(zero_copy_only=False)]
        for mark in self.MARKS:
            runs[pc.and_(marked, pc.ends_with(words, mark)).to_numpy(zero_copy_only=False), 1] = self.place[mark]
        begin = self.starts[runs]
        lengths = self.starts[runs + 1] - begin
        return gather(self.ids, begin.ravel(), lengths.ravel()), np.concatenate([[0], np.cumsum(lengths.sum(axis=1))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, starts): ``ids[starts[i]:starts[i + 1]]`` are the ids of text i."""
        words = split_words(texts)
        ids, starts = self.word_ids(words.distinct)
        lengths = np.diff(starts)[words.codes]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return gather(ids, starts[words.codes], lengths), before[words.starts]
