"""Vector codes against Lloyd's rounds written out in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skysieve.llm.vector_codes import compress, nearest

SCHEMA = "id bigint, v array<float>, code int, label string"


def direct(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[dict, list]:
    usable = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
                    if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(usable[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, v in usable] for p in range(parts)]
    books = [own[:entries] for own in cut]

    def assign() -> list[list[tuple[int, int]]]:
        return [[min((sum((a - b)**2 for a, b in zip(x, e, strict=True)), k) for k, e in enumerate(book)) for x in own]
                for own, book in zip(cut, books, strict=True)]

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            members = [[x for x, (_, k) in zip(cut[p], found[p], strict=True) if k == e] for e in range(len(books[p]))]
            books[p] = [[sum(c) // len(own) for c in zip(*own, strict=True)] if own else old
                        for own, old in zip(members, books[p], strict=True)]
    found = assign()
    return {(i, "".join(f"{found[p][n][1]:02x}" for p in range(parts)), sum(found[p][n][0] for p in range(parts)))
            for n, (i, _) in enumerate(usable)}, books


def made_up_vectors() -> list[tuple]:
    """Clusters, one vector that a third of all rows repeat, repeated ids, and unusable rows."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(6)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, 0.05))) for c in rng.choice(centres)], 7, "a") for i in range(300)]
    rows += [(1000 + i, [0.25] * 8, None, None) for i in range(150)] + rows[:5]
    rows += [(5, None, 1, "b"), (6, [0.0] * 7 + [None], 1, "b"), (7, [float("nan")] + [0.0] * 7, 1, "b"),
             (8, [float("-inf")] + [0.0] * 7, 1, "b"), (None, [-0.1] * 8, 1, "b")]
    return rows


def test_equals_plain_rounds(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    known = [r for r in rows if r[0] is not None]
    found, books = compress(table.filter("id is not null"), "id", "v", parts=4, entries=16, rounds=3)
    assert found.columns == ["id", "v", "code", "label", "error"]
    expected, expected_books = direct(known, 4, 16, 3)
    assert books.tolist() == expected_books
    got = [(r["id"], r["code"], r["error"]) for r in found.collect()]
    assert set(got) == expected
    assert len(got) == sum(1 for r in known if r[1] and all(x is not None and math.isfinite(x) for x in r[1]))


def test_null_ids_and_few_or_no_rows(spark):
    table = spark.createDataFrame(made_up_vectors(), SCHEMA)
    found, _ = compress(table.filter("id is null or id = 3"), "id", "v", parts=2, entries=256, rounds=2)
    assert {r["error"] for r in found.collect()} == {0}  # every vector is an entry
    found, books = compress(table.filter(F.lit(False)), "id", "v")
    assert found.count() == 0 and books.size == 0


def test_refuses_what_it_cannot_compute_exactly():
    with pytest.raises(ValueError, match="too large"):
        nearest(np.array([[2**30, 0]]), np.array([[0, 0]]))
    index, least = nearest(np.array([[1, 0], [3, 4]]), np.array([[0, 0], [2, 0], [2, 0]]))
    assert index.tolist() == [0, 1] and least.tolist() == [1, 17]
