"""Cut passages against a window-by-window count over small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from skysieve.llm.shared_passages import cut_shared_passages, sorted_windows


def direct(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if times[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        edges = [i for i in range(len(d) + 1) if (i > 0 and gone[i - 1]) != (i < len(d) and gone[i])]
        out.append((list(zip(edges[::2], edges[1::2], strict=True)), bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def made_up_texts() -> list[str | None]:
    """Copies, edited copies, shared passages, periodic and multi-byte texts, and odd rows."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randrange(2, 9)))
    shared = ["".join(word() for _ in range(n)) for n in (8, 12, 20, 60)]
    texts = [None, "", "a", "x" * 39, "x" * 40, "x" * 41, "y" * 500, "ab" * 100, shared[3], shared[3]]
    for _ in range(120):
        body = [word() for _ in range(rng.randrange(1, 40))]
        body.insert(rng.randrange(len(body)), rng.choice(shared))
        texts.append("".join(body))
        if rng.random() < 0.4:
            edited = list(texts[-1])
            edited[rng.randrange(len(edited))] = "?"
            texts.append("".join(edited))
    return texts


@pytest.mark.parametrize("most_together", [10_000, 5])
def test_equals_counting_every_window(spark, most_together):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, rest string")
    found = {r["row"]["doc_id"]: ([*zip(r["starts"], r["ends"], strict=True)], bytes(r["rest"]))
             for r in cut_shared_passages(docs.repartition(3), length=40, most_together=most_together).collect()}
    assert found == dict(enumerate(direct(texts, 40)))


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = "a text of more than ten bytes"
    rows = [(1, text), (1, text), (None, "alone in the whole corpus"), (None, None), (2, "b" * 10)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = sorted((str(r["row"]["text"]), bytes(r["rest"])) for r in cut_shared_passages(docs, length=10).collect())
    assert found == [("None", b""), (text, b""), (text, b""), ("alone in the whole corpus", b"alone in the whole corpus"),
                     ("b" * 10, b"b" * 10)]
    assert cut_shared_passages(docs.limit(0), length=10).count() == 0


@pytest.mark.parametrize("length", [3, 8, 21, 64])
def test_windows_are_in_order(length):
    rng = np.random.default_rng(length)
    data = np.concatenate([rng.integers(97, 100, 300), np.full(150, 97), np.tile(rng.integers(97, 100, 90), 3)]).astype(np.uint8)
    starts = rng.permutation(len(data) - length + 1)
    order, same = sorted_windows(data, starts, length)
    strings = [data[i:i + length].tobytes() for i in order]
    assert sorted(order) == sorted(starts) and strings == sorted(strings)
    assert same.tolist() == [False] + [a == b for a, b in zip(strings, strings[1:])]
