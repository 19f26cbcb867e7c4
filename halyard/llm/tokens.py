"""Fast tokenising with a public word-level BPE vocabulary.

The tokenizer works word by word, so each distinct word between white space is encoded once per Python worker and
the ids of a text are gathered from there. The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from halyard.llm.text import bounds_of, raw_bytes, split_words, word_codes

#: Distinct words kept in a worker's memory; beyond it those met only once are forgotten.
WORDS_KEPT = 400_000
#: Letters that the normaliser keeps as single letters, and marks that always form a token of their own after them.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", ".,;:!?#$%&*()-"
JOINED = 2000


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the vocabulary in the given folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``values`` one after the other, and their new bounds."""
    bounds = bounds_of(sizes)
    return values[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


def without_marks(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Each word in lower case without the marks that follow its last letter, and those marks."""
    trimmed = pc.ascii_rtrim(words, characters=MARKS)
    special = pc.match_substring(words, "<|")  # may be a special token, which is case-sensitive
    whole = pc.or_(special, pc.invert(pc.match_substring_regex(trimmed, f"[{LETTERS}]$")))
    base = pc.if_else(whole, words, trimmed)
    length = pc.binary_length(base).to_numpy(zero_copy_only=False)
    data, bounds = raw_bytes(words)
    marks, ends = gathered(data, bounds[:-1] + length, np.diff(bounds) - length)
    marks = pa.Array.from_buffers(pa.string(), len(words), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(marks)])
    return pc.if_else(special, base, pc.ascii_lower(base)), marks


class WordEncoder:
    """Token ids of words, remembered."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.place: dict[str, int] = {}
        self.ids, self.bounds, self.met = np.zeros(0, np.uint16), np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _forget(self) -> None:
        """Keep only words that were met again."""
        kept = [(word, i) for word, i in self.place.items() if self.met[i] > 1]
        at = np.array([i for _, i in kept], np.int64)
        self.ids, bounds = gathered(self.ids, self.bounds[at], np.diff(self.bounds)[at])
        self.place, self.bounds, self.met = {word: i for i, (word, _) in enumerate(kept)}, bounds, np.ones(len(at), np.int32)

    def _add(self, words: pa.Array) -> None:
        """Encode new words: letters only are joined, as each is closed by one token; others go one by one."""
        plain = pc.match_substring_regex(words, f"^[{LETTERS}]+$")
        simple, other = words.filter(plain).to_pylist(), words.filter(pc.invert(plain)).to_pylist()
        parts, sizes = [self.ids], [np.diff(self.bounds)]
        for at in range(0, len(simple), JOINED):
            text = " ".join(simple[at : at + JOINED])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)
            parts.append(ids.astype(np.uint16))
            sizes.append(np.diff(np.flatnonzero(self.closes[ids]), prepend=-1))
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        parts.append(np.array([i for ids in encoded for i in ids], np.uint16))
        sizes.append(np.array([len(ids) for ids in encoded], np.int64))
        self.place.update(zip(simple + other, range(len(self.place), len(self.place) + len(words))))
        self.ids, self.bounds = np.concatenate(parts), bounds_of(np.concatenate(sizes))
        self.met = np.concatenate((self.met, np.zeros(len(words), np.int32)))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text in it."""
        words, counts = split_words(texts)
        codes, distinct = word_codes(words)
        part, names = word_codes(pa.concat_arrays(without_marks(distinct)))
        listed = names.to_pylist()
        if len(self.place) > WORDS_KEPT:
            self._forget()
        new = [word not in self.place for word in listed]
        if any(new):
            self._add(names.filter(pa.array(new)))
        at = np.fromiter(map(self.place.__getitem__, listed), np.int64, len(listed))
        self.met[at] += 1
        each = at[part.reshape(2, -1).T.ravel()]
        ids, bounds = gathered(self.ids, self.bounds[each], np.diff(self.bounds)[each])
        bounds = bounds[::2]
        ids, ends = gathered(ids, bounds[:-1][codes], np.diff(bounds)[codes])
        return ids, ends[bounds_of(counts)]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python worker."""
    return WordEncoder(path)
