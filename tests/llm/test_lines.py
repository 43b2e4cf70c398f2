"""Line removal and its perfect hash against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from hourmart.llm import lines, perfect

# Invented texts: null, empty, short lines, white space and case at a line's ends, repeats within and across documents.
TEXTS = [
    (7, "All rights reserved.\nfirst own line\nAll rights reserved."),
    (3, "  ALL rights reserved.\t\nsecond own line\n\nAll rights reserved."),
    (9, "all RIGHTS reserved.\nshort\nthird own line"),
    (4, "short\nshort"),
    (5, None),
    (6, ""),
    (None, "second own line\nonly here, twice\nonly here, twice"),
    (None, "only here, twice"),
    (11, "\n".join(f"line number {k % 300}" for k in range(20_000))),
    (12, "line number 17\r\nline number 400\n"),
    (12, "line number 400\nÉCOLE du soir\n"),
    (13, "ÉCOLE DU SOIR\nécole du soir"),
    (13, "ÉCOLE DU SOIR\nécole du soir"),
]


def key(line: str) -> str:
    return "".join(c.lower() if c < "\x80" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def expected(rows: list[tuple]) -> list[tuple]:
    """Each row's id, lines, dropped lines and kept text; null ids are one document that comes last."""
    order = [float("inf") if i is None else i for i, _ in rows]
    holders: dict[str, set] = {}
    for own, (_, text) in zip(order, rows, strict=True):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(own)
    out = []
    for own, (i, text) in zip(order, rows, strict=True):
        held = (text or "").split("\n")
        kept = [x for x in held if len(key(x)) < 10 or min(holders[key(x)]) == own]
        out.append((i, len(held), len(held) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_lines", [1, 1 << 16])
def test_repeated_lines_stay_in_the_first_document_only(spark, monkeypatch, shard_lines):
    monkeypatch.setattr(lines, "SHARD_LINES", shard_lines)
    table = spark.createDataFrame([(i, t, "x", k) for k, (i, t) in enumerate(TEXTS)], "doc_id bigint, text string, kept string, id bigint")
    found = lines.deduplicated(table).select("row.doc_id", "n_lines", "n_dropped", "kept_text", "row.kept").collect()
    assert {r["kept"] for r in found} == {"x"}
    assert sorted((tuple(r)[:4] for r in found), key=str) == expected(TEXTS)


def test_an_empty_table_stays_empty(spark):
    assert lines.deduplicated(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_perfect_hash_numbers_every_key_once():
    random = np.random.default_rng(3)
    shards = [random.integers(0, 1 << 63, n).astype(np.uint64) for n in (20_000, 0, 1, 700)]
    function = perfect.PerfectHash.joined([perfect.build(k, ~k) for k in shards])
    keys, shard = np.concatenate(shards), np.repeat(np.arange(4), list(map(len, shards)))
    numbers = function.numbers(keys, ~keys, shard)
    assert np.array_equal(np.sort(numbers), np.arange(len(keys)))
    assert numbers[20_000] == 20_000 and numbers[:20_000].max() == 19_999  # shard by shard
    with pytest.raises(ValueError, match="distinct"):
        perfect.build(np.ones(2, np.uint64), np.ones(2, np.uint64))
