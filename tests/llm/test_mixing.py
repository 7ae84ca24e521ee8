"""Source targets and copies against a plain calculation."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from skysieve.llm.mixing import mix, mixing_plan, source_rates


def shared(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    """Targets by handing out the excess again until none is above its bound."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in order)
        target = {s: min(target[s], most * sizes[s]) for s in order}
        open_ = {s for s in open_ if target[s] < most * sizes[s]}
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 5000, "c": 10, None: 7, "é": 900, "": 3},
    {"a": 0, "b": 10}, {f"s{i:02}": 3 ** (i % 9) for i in range(40)}])
def test_targets(spark, sizes):
    rows = source_rates(spark.createDataFrame(list(sizes.items()), "source string, size bigint")).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(shared(sizes))
    assert all(0 <= r.rate <= 2 for r in rows)


def test_plan_on_tables(spark, data_root):
    rows = mixing_plan(spark, str(data_root / "sf0.1")).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.taken % max(r["size"], 1) == 0 and r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(taken.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows), rel=0.05)
    assert target == pytest.approx(shared({r.source: r.source_size for r in rows}))


def test_rows_repeat_whole(spark):
    rows = [(i, f"w{i} x", "a" if i % 3 else None, i) for i in range(300)] + [(7, "w7 x", "a", 7), (None, None, "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copies int")
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    counts = Counter(map(tuple, mixed.collect()))
    assert set(counts) <= set(rows) and max(counts.values()) <= 4
    assert counts == Counter(map(tuple, mix(docs).collect()))
    assert mix(docs.limit(0)).count() == 0
