"""The suffix-array measures against direct counting on small texts."""

from __future__ import annotations

import random

import numpy as np

from skysieve.llm.repetition import drop_repetitive, longest_repeats, measure, repetition_rules
from skysieve.llm.tables import WORD
import re


def direct(text: str | None, least: int) -> tuple:
    words = re.findall(WORD, text or "")
    n = len(words)
    longest = [max((k for j in range(n) if j != i for k in range(1, n - max(i, j) + 1)
                    if words[i:i + k] == words[j:j + k]), default=0) for i in range(n)]
    cover = {p for i, k in enumerate(longest) if k >= least for p in range(i, i + k)}
    windows = [tuple(words[i:i + 3]) for i in range(n - 2)]
    repeated = {p for i, w in enumerate(windows) if windows.count(w) > 1 for p in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (n, sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated), len(cover),
            max(longest, default=0))


def test_measures_equal_direct_counting():
    rng = random.Random(3)
    texts = [None, "", " \n\t", "a", "a a", "a a a a", "x\nx\n\n \nx", "é|<é>\x0bé|<é>", "a b c a b c\na b c"]
    texts += [" ".join(rng.choice("abcde"[:rng.randrange(1, 6)]) for _ in range(rng.randrange(40))).replace("a b", "a\nb")
              for _ in range(120)]
    got = measure(texts, 4)
    assert [tuple(r) for r in got.itertuples(index=False)] == [direct(t, 4) for t in texts]


def test_long_repeat():
    words = np.random.default_rng(1).integers(0, 10**9, 50_000)
    longest = longest_repeats(np.r_[words, -1, words])
    assert longest[0] == 50_000 and longest[50_001] == 50_000 and longest[50_000] == 0


def test_rules_on_odd_rows(spark, odd):
    rows = repetition_rules(spark, odd).collect()
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert len(rows) == docs.count()
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    kept = drop_repetitive(docs.withColumnRenamed("lang", "rules"))
    assert kept.columns == ["doc_id", "text", "rules", "source", "n_chars"]
    assert kept.count() == sum(r.kept for r in rows)
    assert drop_repetitive(docs.limit(0)).count() == 0
