"""Search results against scoring every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from skysieve.llm import ranked_search
from skysieve.llm.ranked_search import search


def direct(docs: list[tuple], items: list[tuple], top: int) -> set:
    def split(text):
        return re.findall("[^\x00-/:-@\\[-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(split(t))) for i, t in docs if split(t)]
    n_docs, n_terms = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 100 - 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(split(text)))
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return out


def made_up(rng: random.Random, n: int) -> str:
    """A text of invented words, some of them common, some with letters beyond ASCII."""
    return rng.choice([" ", "-", "\n"]).join(
        rng.choice(["the", "The", "of", "é", "É", "x1"]) if rng.random() < 0.4 else f"w{int(rng.expovariate(0.05))}"
        for _ in range(n))


@pytest.mark.parametrize(("owners", "slice_size", "bundle"), [(1, 4096, 256), (4, 40, 7)])
def test_equals_scoring_every_document(spark, monkeypatch, owners, slice_size, bundle):
    monkeypatch.setattr(ranked_search, "SLICE", slice_size)
    monkeypatch.setattr(ranked_search, "BUNDLE", bundle)
    rng = random.Random(1)
    docs = [(i, made_up(rng, rng.randrange(0, 80))) for i in range(300)]
    docs += [(1000 + i, docs[i][1]) for i in range(60)] + [(2000, None), (2001, " .,\t")]
    items = [(i, made_up(rng, 12)) for i in range(20)] + [(50, None), (51, ""), (52, "nowhere")]
    found = search(spark.createDataFrame([(*d, 0) for d in docs], "doc_id int, text string, score int").repartition(4),
                   spark.createDataFrame(items, "item_id int, text string"), top=5, owners=owners)
    assert set(map(tuple, found.collect())) == direct(docs, items, 5)


def test_items_in_blocks_shared_and_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red hen"), (2, "grey owl"), (3, "")],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([(7, "fox"), (8, "hen"), (9, "owl red"), (None, "owl")], "item_id bigint, text string")
    found = {(r["item_id"], r["rank"], r["doc_id"]) for r in search(docs, items, at_once=2).collect()}
    assert found == {(7, 1, 1), (9, 1, 2), (9, 2, 1), (None, 1, 2)}
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
