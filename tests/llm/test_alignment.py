"""Aligned tokens and their corpus-wide counts against a plain walk along both token lists."""

from __future__ import annotations

from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from hourmart.llm import alignment, queries

from .test_text_operators import ODD


def walked(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], str]:
    """All overlapping pairs of ids, and the groups between common ends, of (id, bytes) lists."""
    links, groups, i, j, end_a, end_b = [], [([], [])], 0, 0, a[0][1], b[0][1]
    groups[-1][0].append(a[0][0])
    groups[-1][1].append(b[0][0])
    while True:
        links.append((a[i][0], b[j][0]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a and step_b:
            if i + 1 == len(a):
                return links, ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
            groups.append(([], []))
        if step_a:
            i, end_a = i + 1, end_a + a[i + 1][1]
            groups[-1][0].append(a[i][0])
        if step_b:
            j, end_b = j + 1, end_b + b[j + 1][1]
            groups[-1][1].append(b[j][0])


@pytest.mark.parametrize("round_pairs", [50, 1 << 23])
def test_alignment_equals_a_plain_walk(spark, monkeypatch, round_pairs):
    monkeypatch.setattr(alignment, "ROUND_PAIRS", round_pairs)
    texts = [*ODD, "</s> <s> <0x41> [INST]", "two▁words", "one two", "tail ", "\x00 nul \x00"]
    with open(queries.vocabulary("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    definition = queries.tokenizer("byte_bpe_50k.json")
    table = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id int, text string, n_a int")
    found = {r[0]: tuple(r)[1:] for r in alignment.aligned(table, definition, model).select("row.doc_id", *alignment.NAMES).collect()}

    first, second = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    value = alignment.byte_values()
    size = {i: len([value[c] for c in w]) for w, i in first.get_vocab().items()}
    walks, counts = {}, Counter()
    for k, text in enumerate(texts):
        if text and "▁" not in text:
            a = [(i, size[i]) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())) for i in second.encode(text)]
            walks[k] = (len(a), len(b), *walked(a, b))
            counts.update(set(walks[k][2]))
    best: dict[int, int] = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    for k in range(len(texts)):
        n_a, n_b, links, groups = walks.get(k, (0, 0, [], ""))
        sums = sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links)
        assert found[k] == (n_a, n_b, len(groups.split(";")) if groups else 0, len(links), *sums, groups), texts[k]


def test_an_empty_table_stays_empty(spark):
    with open(queries.vocabulary("piece_bpe_32k.model"), "rb") as file:
        found = alignment.aligned(spark.createDataFrame([], "text string"), queries.tokenizer("byte_bpe_50k.json"), file.read())
    assert found.count() == 0
