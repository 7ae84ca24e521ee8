"""Near-duplicate groups against all-pairs comparison of small made-up corpora."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from skysieve.llm.components import components
from skysieve.llm.near_duplicates import (drop_near_duplicates, likely_similarity, near_duplicates,
                                          registers)
from skysieve.llm.tables import WORD


def direct(rows: list[tuple], k: int) -> dict:
    sets = {}
    for i, text in rows:
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return {i: (len(sets[i]), group[i]) for i in sets}


def corpus() -> list[tuple]:
    """Made-up families of copies with more and more words changed, and odd rows."""
    rng = random.Random(4)
    rows = [None, "", " \n", "a", "A", "a a a", "a b", "A\tB", "É é", "é É", "a b c d", "a b c d e"]
    for _ in range(25):
        words = [rng.choice("abcdefghijklmnop") + str(rng.randrange(40)) for _ in range(rng.randrange(5, 200))]
        for _ in range(rng.randrange(1, 9)):
            rows.append(" ".join(words))
            for _ in range(max(1, len(words) // 40)):
                words[rng.randrange(len(words))] = "new" + str(rng.random())
    order = list(range(len(rows)))
    rng.shuffle(order)
    return [(i * 3 - 7, rows[j]) for i, j in enumerate(order)]


@pytest.mark.parametrize("k", [2, 5])
def test_groups_equal_all_pairs(spark, k, monkeypatch):
    monkeypatch.setattr("skysieve.llm.near_duplicates.MOST_TOGETHER", 4)  # so that blocks are used
    rows = corpus()
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), k).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == direct(rows, k)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found) and len(found) == len(rows)


def test_estimate():
    rng = np.random.default_rng(0)
    pool = rng.integers(0, 1 << 63, 900, np.uint64)
    a, b = pool[:600], pool[100:700]  # 500 of 700 shared
    both = np.maximum(registers(a), registers(b))
    assert (both == registers(pool[:700])).all()
    sizes = np.array([600, 600])
    sketch = np.stack([registers(a), registers(b)])
    likely = likely_similarity(sketch, sketch, sizes, sizes)
    assert likely[0, 0] == pytest.approx(1) and likely[0, 1] == pytest.approx(5 / 7, abs=0.08)


def test_components(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(200 - i, 199 - i) for i in range(30)] + [(500, 500), (300, 305)]
    random.Random(1).shuffle(chain)
    rows = components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in rows} == (
        dict.fromkeys(range(1, 61), 0) | dict.fromkeys(range(171, 201), 170) | {305: 300})


def test_drop_keeps_one_of_each_group_and_other_columns(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(3, text, 1), (2, text, 2), (None, text, 3), (9, "", 4), (8, None, 5), (2, text, 2)],
                                 "doc_id bigint, text string, n_shingles int")
    assert sorted(map(str, drop_near_duplicates(docs).collect())) == sorted(map(str, docs.filter(
        "doc_id is null or doc_id != 3").collect()))
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    x, y = "one two three four five six seven", "eight nine ten eleven twelve thirteen"
    docs = spark.createDataFrame([(3, x), (5, x), (5, y), (None, x)], "doc_id bigint, text string")
    assert set(map(tuple, drop_near_duplicates(docs).collect())) == {(3, x), (5, y), (None, x)}
    alone = near_duplicates(docs).filter("doc_id is null").collect()
    assert [(r["component_id"], r["kept"]) for r in alone] == [(None, True)]
