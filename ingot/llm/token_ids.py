"""Token ids of whole texts at the speed of a word lookup.

Words repeat far more often than they are new, so a Python worker runs the tokenizer once for each distinct word
and looks the rest up.  That equals tokenising the whole text wherever the tokenizer itself never joins characters
across the places where words are cut, which holds for both families of :data:`CUTS`.
"""

from __future__ import annotations

import os
import re
import string
from functools import lru_cache
from itertools import chain

import numpy as np

from ingot.llm.scratch import remember_alone

_spaced_words = re.compile(r"\s*\S+|\s+").findall
#: Texts without these have single spaces and line breaks between words.
_UNUSUAL = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"] + ["\0", "  ", "\n\n", " \n", "\n "]


def _with_space_before(text: str) -> list[str]:
    """Words with the white space before each; most texts are cut without a regular expression, in half the time."""
    if text[:1].isspace() or any(part in text for part in _UNUSUAL):
        return _spaced_words(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


#: How a text that isn't empty is cut into words, by whether the tokenizer keeps white space.  Kept: a word carries the
#: white space before it, as in "␣the".  Dropped: white space only separates.
CUTS = {True: _with_space_before, False: str.split}

#: Characters that Python takes for white space and tokenizers don't; texts with them, or with special tokens, are tokenised whole.
_SEPARATORS = ["\x1c", "\x1d", "\x1e", "\x1f"]
_NEW_PER_CALL = 20_000


class _Codes(dict):
    """Numbers words in order of appearance and lists those not yet tokenised."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        code = self[word] = len(self)
        self.new.append(word)
        return code


class _Store:
    """Token ids of numbered words in one array, and where each word's begin."""

    def __init__(self):
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(1 << 18, np.int64)
        self.sizes = np.zeros(1 << 18, np.int32)
        self.n_ids = 0

    def put(self, codes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Keep the ids of words with these numbers, back to back in ``ids``."""
        while codes.max(initial=0) >= len(self.sizes):
            self.starts, self.sizes = np.resize(self.starts, 2 * len(self.starts)), np.resize(self.sizes, 2 * len(self.sizes))
        while self.n_ids + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.starts[codes] = self.n_ids + np.cumsum(sizes) - sizes
        self.sizes[codes] = sizes
        self.ids[self.n_ids:self.n_ids + len(ids)] = ids
        self.n_ids += len(ids)

    def gather(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in this order, and how many each has."""
        sizes = self.sizes[codes].astype(np.int64)
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[codes] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.ids[at], sizes


class TextEncoder:
    """Encodes texts with the tokenizer stored at ``path`` (a file of the ``tokenizers`` library).

    No special tokens are added; where a text has the string of one, that is its token.  ``max_words`` bounds the words
    remembered; beyond it the memory starts afresh.
    """

    def __init__(self, path: str, max_words: int = 1_100_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.uncut = _SEPARATORS + [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_space = len(self.tokenizer.encode(" ", add_special_tokens=False).ids) > 0
        self.cut = CUTS[self.keeps_space]
        # Tokens that begin a word (a space before it) or end it; they tell words of letters apart that are encoded together.
        self.marks = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        for token, token_id in self.tokenizer.get_vocab().items():
            self.marks[token_id] = token.startswith("\u0120") if self.keeps_space else token.endswith("</w>")
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.words, self.word_ids = _Codes(), _Store()

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return sizes, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Sizes and ids of single words.  Those of letters alone go to the tokenizer many at a time, which is faster."""
        space = " " if self.keeps_space else ""
        plain = [i for i, w in enumerate(words) if w.startswith(space) and w[len(space):].lower().isalpha()]
        ids = self._encode_whole(["".join(words[i] if space else words[i] + " " for i in plain[j:j + 500]) for j in range(0, len(plain), 500)])[1]
        at = np.flatnonzero(self.marks[ids])
        edges = np.append(at, len(ids)) if self.keeps_space else np.concatenate(([0], at + 1))
        if len(at) != len(plain) or len(ids) and (edges[0], edges[-1]) != (0, len(ids)):
            return self._encode_whole(words)  # letters that the tokenizer itself takes apart
        others = np.setdiff1d(np.arange(len(words)), plain)
        other_sizes, other_ids = self._encode_whole([words[i] for i in others])
        sizes, starts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        sizes[plain], starts[plain] = np.diff(edges), edges[:-1]
        sizes[others], starts[others] = other_sizes, len(ids) + np.cumsum(other_sizes) - other_sizes
        order = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return sizes, np.concatenate((ids, other_ids))[order]

    def _learn(self) -> None:
        """Tokenise the new words.  Punctuation after letters is a token of its own, so "end," reuses "end"."""
        new, first = self.words.new, len(self.words) - len(self.words.new)
        whole, joined, parts = [], [], []
        for i, word in enumerate(new):  # the parts of a word may be new too, and then follow at the end of this list
            stem = word.rstrip(string.punctuation)
            if len(stem) < len(word) and stem.removeprefix(" ").lower().isalpha():
                joined.append(first + i)
                parts += self.words[stem], self.words[word[len(stem):]]
            else:
                whole.append(i)
        self.words.new = []
        for i in range(0, len(whole), _NEW_PER_CALL):
            now = whole[i:i + _NEW_PER_CALL]
            self.word_ids.put(first + np.array(now), *self._encode_words([new[k] for k in now]))
        ids, sizes = self.word_ids.gather(np.array(parts, np.int64))
        self.word_ids.put(np.array(joined, np.int64), sizes.reshape(-1, 2).sum(axis=1), ids)

    def codes(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the texts' words, and how many words each text has; :attr:`word_ids` has their ids."""
        if len(self.words) > self.max_words or self.word_ids.n_ids > 8 * self.max_words:
            self._forget()
        words: list[str] = []
        ends = []
        for text in texts:
            if text:
                if any(part in text for part in self.uncut):
                    words.append(text)
                else:
                    words += self.cut(text)
            ends.append(len(words))
        codes = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        if self.words.new:
            self._learn()
        return codes, np.diff(ends, prepend=0)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts back to back (uint32), and how many each text has.  Null text has none."""
        codes, n_words = self.codes(texts)
        ids, sizes = self.word_ids.gather(codes)
        before = np.concatenate(([0], np.cumsum(sizes)))
        ends = np.cumsum(n_words)
        return ids, before[ends] - before[ends - n_words]


_encoder = lru_cache(maxsize=2)(TextEncoder)


def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker; it lives on from task to task, until another step needs the memory."""
    remember_alone(_encoder.cache_clear)
    return _encoder(path)
