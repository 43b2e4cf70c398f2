"""Whole texts in slices of bounded size, with each distinct word handled once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

#: Bytes of text that a task works on at once; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: Words that a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Words that are encoded as one line, and what stands between them there; it splits a line before any other rule does.
LINE_WORDS = 256
BETWEEN = "\x00\x1f\x00"
#: How byte-level vocabularies write a space.
BYTE_SPACE = "\u0120"
#: A space that no tokenizer here merges with what stands before it.
GAP = re.compile(r"(?<=\S) (?=\S)")
#: Any other space.
ODD_SPACE = r"(^|[\s\x0b\x1c-\x1f\x{85}\pZ]) | ([\s\x0b\x1c-\x1f\x{85}\pZ]|$)"


def slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of items whose sizes add up to ``most`` at most, or of one item."""
    ends, a = np.cumsum(sizes), 0
    while a < len(sizes):
        b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + most, side="right")))
        yield a, b
        a = b


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in order, nulls as empty texts, ``most`` bytes at a time."""
    texts = pc.fill_null(texts, "")
    for a, b in slices(pc.binary_length(texts).to_numpy(zero_copy_only=False), most):
        yield texts.slice(a, b - a)


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Each word's number in the list of distinct words, that list, and where each text begins.

    Words are runs of anything but white space; there may be empty ones.
    """
    lists = pc.utf8_split_whitespace(texts)
    coded = lists.flatten().dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist(), _starts(lists)


def spaced_words(texts: pa.Array) -> pa.ListArray:
    """Each text cut at the spaces that no tokenizer here merges with what stands before them."""
    if pc.any(pc.match_substring_regex(texts, ODD_SPACE)).as_py():
        return pa.array([GAP.split(x) for x in texts.to_pylist()], pa.list_(pa.string()))
    return pc.split_pattern(texts, " ")


def _starts(lists: pa.ListArray) -> np.ndarray:
    offsets = lists.offsets.to_numpy()
    return (offsets - offsets[0])[:-1]


class TextEncoder:
    """Token ids of whole texts by a tokenizer of the tokenizers library.

    The tokenizer must treat a space between two other characters as the start
    of a new piece (byte-level and word-end BPE do).  A text is then the
    sequence of its space-separated words, and each distinct word is encoded
    once and remembered.  Special tokens' strings are ordinary text.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.add_tokens([AddedToken(BETWEEN, normalized=False, special=False)])
        self.between = self.tokenizer.token_to_id(BETWEEN)
        #: Whether each token ends a word, or else (in byte-level vocabularies) begins one with its space.
        self.by_end = bool(self.tokenizer.model.end_of_word_suffix)
        marks = [w.endswith(self.tokenizer.model.end_of_word_suffix) if self.by_end else w[0] == BYTE_SPACE for w, _ in sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])]
        self.marks = np.array(marks)
        self._forget()

    def _forget(self) -> None:
        #: Numbers of the words that follow a space, and of those that begin a text.
        self.spaced: dict[str, int] = {}
        self.first: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.lengths = np.zeros(0, np.int64)

    def _encoded(self, lines: list[str]) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint32), *(np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False))])

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of words of letters, each after a space, and how many each has; None if they can't be told apart."""
        ids = self._encoded([" " + " ".join(words[k : k + LINE_WORDS]) for k in range(0, len(words), LINE_WORDS)])
        marked = np.flatnonzero(self.marks[ids])
        if len(marked) != len(words):
            return None
        return ids, np.diff(marked, prepend=-1) if self.by_end else np.diff(marked, append=len(ids))

    def _any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each word as a text of its own, and how many each has."""
        if any(BETWEEN[0] in w for w in words):
            return self._alone(words)
        ids = self._encoded([BETWEEN.join([*words[k : k + LINE_WORDS], ""]) for k in range(0, len(words), LINE_WORDS)])
        ends = np.flatnonzero(ids == self.between)
        return ids[ids != self.between], np.diff(ends, prepend=-1) - 1

    def _alone(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = Tokenizer.from_str(self.definition)  # texts with such characters are rare
        plain.encode_special_tokens = True
        found = [x.ids for x in plain.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([k for ids in found for k in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def _learn(self, words: list[str], slots: dict[str, int], before: str) -> None:
        """Remember the ids of new words, each as if ``before`` and the word were a text."""
        letters = [w for w in words if w.isalpha()] if before else []
        if letters and (found := self._letters(letters)):
            self._remember(letters, slots, *found)
            words = [w for w in words if not w.isalpha()]
        if words:
            self._remember(words, slots, *self._any([before + w for w in words]))

    def _remember(self, words: list[str], slots: dict[str, int], ids: np.ndarray, lengths: np.ndarray) -> None:
        slots.update(zip(words, range(len(self.lengths), len(self.lengths) + len(words)), strict=True))
        self.ids, self.lengths = np.concatenate((self.ids, ids)), np.concatenate((self.lengths, lengths))

    def _numbers(self, words: pa.Array, slots: dict[str, int], before: str) -> np.ndarray:
        """The remembered number of each word."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(slots.get, distinct))
        if None in found:
            self._learn([w for w, k in zip(distinct, found, strict=True) if k is None], slots, before)
            found = list(map(slots.get, distinct))
        return np.array(found, np.int64)[coded.indices.to_numpy()]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words that each follow a space, one word after the other, and how many each has."""
        self._forget()
        self._learn(words, self.spaced, " ")
        slot = np.fromiter(map(self.spaced.get, words), np.int64, len(words))
        lengths = self.lengths[slot]
        moved = np.repeat((np.cumsum(self.lengths) - self.lengths)[slot] - (np.cumsum(lengths) - lengths), lengths)
        return self.ids[moved + np.arange(len(moved))], lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(self.lengths) > REMEMBERED:
            self._forget()
        lists = spaced_words(texts)
        words, starts = lists.flatten(), _starts(lists)
        follows = np.ones(len(words), bool)
        follows[starts] = False  # the first word of a text has no space before it
        slot = np.zeros(len(words), np.int64)
        slot[follows] = self._numbers(words.filter(pa.array(follows)), self.spaced, " ")
        slot[starts] = self._numbers(words.take(pa.array(starts)), self.first, "")
        lengths = self.lengths[slot]
        begins = (np.cumsum(self.lengths) - self.lengths)[slot]
        moved = np.repeat(begins - (np.cumsum(lengths) - lengths), lengths)
        return self.ids[moved + np.arange(len(moved))], np.add.reduceat(lengths, starts)


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, so that its words are remembered between tasks."""
    return TextEncoder(definition)


def with_end(ids: np.ndarray, lengths: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with ``end`` after each text's."""
    out = np.full(len(ids) + len(lengths), end, np.uint32)
    kept = np.ones(len(out), bool)
    kept[np.cumsum(lengths + 1) - 1] = False
    out[kept] = ids
    return out, lengths + 1


def binaries(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive stretches of ``data``, ``sizes`` items each, as binary values."""
    ends = np.concatenate(([0], np.cumsum(sizes) * data.itemsize)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def joined(values: pa.Array, kind: str) -> np.ndarray:
    """The content of all binary values, one after the other."""
    return np.frombuffer(b"".join(values.to_pylist()), kind)
