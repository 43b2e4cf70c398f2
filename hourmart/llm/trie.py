"""Token counts under a unigram vocabulary, computed along a trie of distinct words."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.llm.words import REMEMBERED, split_words, text_slices

#: What stands for the space before a word.
SPACE = "▁"
#: Log-probability of a character that no piece covers.
UNCOVERED = -25.0


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities of pieces listed from frequent to rare, by Zipf's law."""
    total = math.log(sum(1 / k for k in range(1, len(pieces) + 1))) if pieces else 0.0
    scores: dict[str, float] = {}
    for rank, piece in enumerate(pieces, 1):
        scores.setdefault(piece, -math.log(rank) - total)
    return scores


def terminal_counts(words: list[str], scores: dict[str, float]) -> list[int]:
    """How many pieces the likeliest segmentation of each word has.

    Sorted words are a trie in depth-first order.  The forward state of each
    prefix (its best score, and the pieces that takes) is computed once, where
    the trie first reaches it, and only the path to the current word is kept.
    Equal scores go to fewer pieces.  An uncovered character counts as many
    pieces as it has UTF-8 bytes.
    """
    longest = max(map(len, scores), default=0)
    best, pieces, path = [0.0], [0], ""
    counts = dict.fromkeys(words, 0)
    for word in sorted(counts):
        shared = 0
        for a, b in zip(path, word, strict=False):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], pieces[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, taken = best[end - 1] + UNCOVERED, pieces[end - 1] + len(word[end - 1].encode("utf-8", "replace"))
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or (score == top and pieces[start] + 1 < taken):
                        top, taken = score, pieces[start] + 1
            best.append(top)
            pieces.append(taken)
        path, counts[word] = word, pieces[-1]
    return [counts[w] for w in words]


def _counted(batches: Iterable[pa.RecordBatch], scores: dict[str, float]) -> Iterator[pa.RecordBatch]:
    known: dict[str, int] = {"": 0}
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(1)):
            code, words, starts = split_words(texts)
            if len(known) > REMEMBERED:
                known = {"": 0}
            new = [w for w in words if w not in known]
            known.update(zip(new, terminal_counts([SPACE + w for w in new], scores), strict=True))
            own = np.array([known[w] for w in words], np.int64)[code]
            filled = np.array([w != "" for w in words], np.int64)[code]
            yield pa.record_batch(
                [batch.column(0).slice(at, len(texts)), pa.array(np.add.reduceat(filled, starts)), pa.array(np.add.reduceat(own, starts))],
                ["id", "n_words", "n_tokens"],
            )
            at += len(texts)


def token_counts(docs: DataFrame, scores: dict[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_words`` and ``n_tokens`` of every whole text.

    ``scores`` has the log-probability of each piece; pieces that begin a word
    begin with ``SPACE``.  Words are runs of anything but white space.  Null,
    empty and blank texts have no tokens.  Each distinct word is segmented once
    per task, and what a task remembers is bounded.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_counted, scores=scores), f"id {kind}, n_words bigint, n_tokens bigint"
    )
