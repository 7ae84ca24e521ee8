"""Snapshot collapse against a direct comparison of made-up conversations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from skysieve.llm.chats import chat_texts, format_chats


def direct(rows: list[tuple]) -> dict:
    chats = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            chats[conv].append((turn, role, text))
    turns = {c: [(r or "", t or "") for _, r, t in sorted(v, key=lambda x: x[0])] for c, v in chats.items()}
    return {c: "".join(f"<|im_start|>{r or 'unknown'}\n{t}<|im_end|>\n" for r, t in v) for c, v in turns.items()
            if not any(d != c and w[:len(v)] == v and (len(w) > len(v) or d < c) for d, w in turns.items())}


@pytest.mark.parametrize("block", [3, 1000])
def test_equals_direct(spark, monkeypatch, block):
    monkeypatch.setattr("skysieve.llm.chats.BLOCK", block)
    rng, rows = random.Random(7), [(None, 0, "user", "x"), (900, 0, None, None)]  # made-up turns
    for conv in range(120):
        length = rng.randrange(1, 9)
        rows += [(conv, 2 * t, ("user", "assistant")[t % 2], f"{rng.randrange(2)} said") for t in range(length)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, position int")
    found = defaultdict(str)
    for r in sorted(format_chats(turns).collect(), key=lambda r: (r.conv_id, r.position)):
        found[r.conv_id] += r.text
    assert dict(found) == direct(rows)
    assert format_chats(turns.limit(0)).count() == 0


def test_odd_table(spark, odd):
    rows = chat_texts(spark, odd).collect()
    turns = Counter((r.conv_id, r.n_turns) for r in rows)
    assert rows and all(n == n_turns for (_, n_turns), n in turns.items())
