"""Quality grades by ordinal (cumulative-link) regression on hashed words."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.llm.words import split_words, text_slices

#: Weights; words that share a hash share a weight.
BUCKETS = 1 << 20
#: Graded documents that the model is fitted on, about.
FIT_DOCUMENTS = 10_000
#: Graded documents that a word must occur in to have a weight; rarer ones only tell documents apart.
MIN_DOCUMENTS = 15
STEPS = 300
RATE = 0.05
PENALTY = 1e-3


@dataclass
class GradeModel:
    """P(grade > k) = sigmoid(weights . words - thresholds[k]), with rising thresholds."""

    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words of all texts, in order of text, and how many each has."""
    code, words, starts = split_words(texts)
    hashed = np.array([zlib.crc32(w.encode("utf-8", "replace")) % BUCKETS for w in words], np.int64)
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(code))))
    both = np.unique(owner * BUCKETS + hashed[code])
    return both % BUCKETS, np.bincount(both // BUCKETS, minlength=len(texts))


def _hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column("text")):
            found, sizes = _features(texts)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(found, pa.int32()))
            yield pa.record_batch([batch.column("grade").slice(at, len(texts)), lists], ["grade", "words"])
            at += len(texts)


def fit(graded: DataFrame, documents: int = FIT_DOCUMENTS) -> GradeModel:
    """Fit ``graded`` (``id``, ``text``, ``grade`` from 0 up, nulls left out).

    About ``documents`` rows are used, picked by a hash of the id; their hashed
    words fit in the driver.  All grades share the weights; the thresholds stay
    in order because their distances are fitted as logarithms.
    """
    rows = graded.where("grade is not null")
    share = min(1.0, documents / max(1, rows.count()))
    picked = rows.where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = picked.select("text", F.col("grade").cast("int").alias("grade")).mapInArrow(_hashed, "grade int, words array<int>").toArrow()
    grade = sample["grade"].to_numpy()
    if not len(grade):
        return GradeModel(np.zeros(BUCKETS, np.float32), np.zeros(1))
    words = sample["words"].combine_chunks()
    word, size = words.flatten().to_numpy().astype(np.int64), np.diff(words.offsets.to_numpy())
    owner, top = np.repeat(np.arange(len(grade)), size), int(grade.max())
    common = np.bincount(word, minlength=1)[word] >= MIN_DOCUMENTS
    owner = owner[common]
    used, word = np.unique(word[common], return_inverse=True)
    weights, cuts = np.zeros(len(used)), np.concatenate(([-1.0], np.zeros(max(top - 1, 0))))
    mean = [np.zeros(len(used) + len(cuts)), np.zeros(len(used) + len(cuts))]
    for step in range(1, STEPS + 1):
        thresholds = cuts[0] + np.append(0, np.cumsum(np.exp(cuts[1:])))
        bounds = np.concatenate(([-np.inf], thresholds[:top], [np.inf]))
        line = np.bincount(owner, weights[word], minlength=len(grade))
        above, below = _sigmoid(bounds[grade + 1] - line), _sigmoid(bounds[grade] - line)
        above[grade == top], below[grade == 0] = 1.0, 0.0
        mass = np.maximum(above - below, 1e-9)
        slope = (above + below - 1) / len(grade)
        by_bound = np.bincount(grade + 1, above * (1 - above) / mass, minlength=top + 2) - np.bincount(grade, below * (1 - below) / mass, minlength=top + 2)
        by_cut = by_bound[1 : len(cuts) + 1] / len(grade)
        by_cut = np.concatenate(([by_cut.sum()], np.exp(cuts[1:]) * np.cumsum(by_cut[::-1])[::-1][1:]))
        up = np.concatenate((np.bincount(word, slope[owner], minlength=len(used)) - PENALTY * weights, by_cut))
        mean[0] += 0.1 * (up - mean[0])
        mean[1] += 0.01 * (up * up - mean[1])
        move = RATE * (mean[0] / (1 - 0.9**step)) / (np.sqrt(mean[1] / (1 - 0.99**step)) + 1e-8)
        weights += move[: len(used)]
        cuts += move[len(used) :]
    every = np.zeros(BUCKETS, np.float32)
    every[used] = weights
    return GradeModel(every, cuts[0] + np.append(0, np.cumsum(np.exp(cuts[1:]))))


def _graded(batches: Iterable[pa.RecordBatch], model: GradeModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column("text")):
            found, sizes = _features(texts)
            line = np.bincount(np.repeat(np.arange(len(texts)), sizes), model.weights[found], minlength=len(texts))
            tails = _sigmoid(line[:, None] - model.thresholds)
            columns = [batch.column("id").slice(at, len(texts)), pa.array(tails.sum(1)), pa.array(np.ascontiguousarray(tails[:, -1]))]
            yield pa.record_batch(columns, ["id", "expected_grade", "top_probability"])
            at += len(texts)


def graded(docs: DataFrame, model: GradeModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``expected_grade`` and ``top_probability`` (of the highest grade) of every whole text.

    Null and empty texts get what the thresholds alone say.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(partial(_graded, model=model), f"id {kind}, expected_grade double, top_probability double")
