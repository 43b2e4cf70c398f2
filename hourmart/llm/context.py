"""Language identification by prediction by partial matching (PPM)."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.llm.words import text_slices

#: Bytes of context at most.
ORDER = 3
#: Distinct byte values told apart; the rarer ones share a symbol.
SYMBOLS = 128
#: Longest contexts kept, the most frequent first.  The model has a float for each context, symbol and language.
CONTEXTS = 8192
#: Labelled documents of each language that the model is fitted on, about.
FIT_DOCUMENTS = 2000
#: Bytes of text that are scored at once (or one text), and looked up at once.
SCORED_BYTES = 1 << 20
CHUNK = 1 << 18
UNDETERMINED = "und"


@dataclass
class ContextModel:
    """Frozen statistics: the code length of every symbol after every context."""

    languages: list[str]
    symbol: np.ndarray  # of each byte value
    node: np.ndarray  # of each history of ORDER symbols: its longest known suffix
    bits: np.ndarray  # by node and symbol, a column for each language


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased UTF-8 bytes of all texts, ORDER line breaks before each; whose they are; which are text."""
    raw = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.binary())
    pad = b"\n" * ORDER
    data = np.frombuffer(pad + pad.join(raw.to_pylist()) if len(raw) else b"", np.uint8)
    sizes = pc.binary_length(raw).to_numpy(zero_copy_only=False).astype(np.int64) + ORDER
    owner = np.repeat(np.arange(len(raw)), sizes)
    live = np.ones(len(data), bool)
    begins = np.cumsum(sizes) - sizes
    for k in range(ORDER):
        live[begins + k] = False
    return data, owner, live


def _ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each byte with the ORDER bytes before it, by language."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column("text")):
            data, owner, live = _flat(texts)
            gram = np.zeros(len(data), np.int64)
            for k in range(ORDER + 1):
                gram[k:] |= data[: len(data) - k].astype(np.int64) << 8 * k
            languages = batch.column("lang").slice(at, len(texts)).dictionary_encode()
            own = languages.indices.to_numpy()[owner]
            for k, language in enumerate(languages.dictionary.to_pylist()):
                found, n = np.unique(gram[live & (own == k)], return_counts=True)
                yield pa.record_batch([pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(n)], ["lang", "gram", "n"])
            at += len(texts)


def fit(labelled: DataFrame, documents: int = FIT_DOCUMENTS) -> ContextModel:
    """Learn the languages of ``labelled`` (``id``, ``text``, ``lang``).

    About ``documents`` whole texts of each language are used, picked by a hash
    of the id.  Rows without text or language are left out; if none is left, the
    only language is ``und``.  PPM with escape
    method C: a context that has d distinct symbols in n occurrences gives a
    seen symbol its count over n + d, and others d over n + d times what the
    context shortened by one byte gives.
    """
    usable = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    sizes = sizes or {UNDETERMINED: 1}
    languages = sorted(sizes)
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, documents / n))) for k, n in sizes.items()])
    picked = usable.where(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 20)) < share * (1 << 20))
    grams = picked.select("text", "lang").mapInArrow(_ngrams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    language = np.searchsorted(languages, np.array(grams["lang"].to_pylist(), str)) if len(grams) else np.zeros(0, np.int64)
    gram, n = grams["gram"].to_numpy(), grams["n"].to_numpy()
    if not len(gram):  # only empty texts: no statistics, all languages alike
        language, gram, n = (np.zeros(1, np.int64) for _ in range(3))

    frequent = np.argsort(-np.bincount(gram & 255, n, minlength=256), kind="stable")[: SYMBOLS - 1]
    symbol = np.zeros(256, np.int64)
    symbol[frequent] = np.arange(1, SYMBOLS)
    parts = [symbol[gram >> 8 * k & 255] for k in range(ORDER + 1)]  # the byte itself, then those before it
    node = np.zeros((SYMBOLS,) * ORDER, np.int32)  # by the last byte first
    levels, nodes = [np.full((1, SYMBOLS, len(languages)), 1 / SYMBOLS)], 0
    parent_of = np.zeros(len(gram), np.int64)  # of each n-gram, in the level above
    for order in range(ORDER + 1):
        context = np.zeros(len(gram), np.int64)
        for k in range(order):
            context = context * SYMBOLS + parts[k + 1]
        known, own = np.unique(context, return_inverse=True)
        if order == ORDER and len(known) > CONTEXTS:
            kept = np.argsort(-np.bincount(own, n), kind="stable")[:CONTEXTS]
            number = np.full(len(known), -1)
            number[kept] = np.arange(len(kept))
            known, own = known[kept], number[own]
        inside = own >= 0
        counts = np.zeros((len(known), SYMBOLS, len(languages)))
        np.add.at(counts, (own[inside], parts[0][inside], language[inside]), n[inside])
        parent = np.zeros(len(known), np.int64)
        parent[own[inside]] = parent_of[inside]
        distinct, total = (counts > 0).sum(1, keepdims=True), counts.sum(1, keepdims=True)
        less = levels[-1][parent]
        levels.append(np.where(total > 0, np.where(counts > 0, counts, distinct * less) / np.maximum(total + distinct, 1), less))
        digits = [known // SYMBOLS ** (order - 1 - k) % SYMBOLS for k in range(order)]
        node[tuple(digits)] = (nodes + np.arange(len(known))).reshape((-1,) + (1,) * (ORDER - order)) if order else 0
        nodes += len(known)
        parent_of = own
    bits = -np.log2(np.concatenate(levels[1:]))
    return ContextModel(languages, symbol.astype(np.int32), node.reshape(-1), bits.reshape(-1, len(languages)).astype(np.float32))


def code_lengths(texts: pa.Array, model: ContextModel) -> np.ndarray:
    """Bits that each text takes in each language."""
    data, owner, live = _flat(texts)
    out = np.zeros((len(texts), len(model.languages)))
    for a in range(0, len(data), CHUNK):
        before = min(a, ORDER)
        own = model.symbol[data[a - before : a + CHUNK]]
        history = np.zeros(len(own), np.int32)
        for k in range(1, ORDER + 1):
            history *= SYMBOLS
            history[k:] += own[:-k]
        bits = model.bits[(model.node[history] * SYMBOLS + own)[before:]]
        bits *= live[a : a + CHUNK, None]
        first, last = int(owner[a]), int(owner[min(a + CHUNK, len(data)) - 1])
        begins = np.searchsorted(owner[a : a + CHUNK], np.arange(first, last + 1))
        out[first : last + 1] += np.add.reduceat(bits, begins, axis=0, dtype=np.float64)
    return out


def _scorer(model: ContextModel) -> Callable[[pa.Array], pa.Array]:
    names = np.array(model.languages, object)

    def score(texts: pa.Array) -> pa.Array:
        found = []
        for own in text_slices(texts, SCORED_BYTES):
            bits = code_lengths(own, model)
            chance = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            size = np.maximum(pc.binary_length(own).to_numpy(zero_copy_only=False), 1)
            columns = [pa.array(names[bits.argmin(1)], pa.string()), pa.array(chance), pa.array(bits.min(1) / size)]
            found.append(pa.StructArray.from_arrays(columns, ["language", "score", "bits_per_byte"]))
        return pa.concat_arrays(found)

    return score


def identify(docs: DataFrame, model: ContextModel, text_column: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns each input row as the struct ``row``, so that its column names
    can't clash, with ``language`` (that of the shortest code), ``score`` (its
    probability if all languages are equally likely, 0 to 1) and
    ``bits_per_byte`` (how well the language predicts the text).  A text that is
    null or has no letter is ``und`` with score 0.
    """
    text = F.col(f"`{text_column}`")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"))
    found = rows.withColumn("found", F.arrow_udf(_scorer(model), "struct<language:string,score:double,bits_per_byte:double>")("text"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.select(
        "row",
        F.when(lettered, F.col("found.language")).otherwise(UNDETERMINED).alias("language"),
        F.when(lettered, F.col("found.score")).otherwise(0.0).alias("score"),
        "found.bits_per_byte",
    )
