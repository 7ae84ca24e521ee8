"""Totals after made-up batches equal a recount of the documents that remain."""

from __future__ import annotations

import random
from collections import Counter

from skysieve.llm.token_counts import TokenTotals

_STATE = "struct<source:string,lang:string,tokenizer:string,tokens:bigint>"


def test_totals_equal_a_recount(spark, tmp_path):
    rng, live = random.Random(3), {}
    totals = TokenTotals(spark, str(tmp_path / "t"))
    assert totals.totals().count() == 0
    for batch in range(4):
        changes = []
        for doc in rng.sample(range(60), 40):
            before = live.pop(doc, None)
            after = None if before and rng.random() < 0.4 else (
                rng.choice(["a", "b", None]), rng.choice(["en", None]), f"v{rng.randrange(2)}", rng.choice([0, 5, 70, None]))
            if after:
                live[doc] = after
            changes.append((before, after))
        rows = spark.createDataFrame(changes + [(None, None)], f"before {_STATE}, after {_STATE}")
        (tmp_path / "t" / f"b{batch}" / "0-stopped").mkdir(parents=True)  # an attempt that never ended
        assert totals.commit(f"b{batch}", rows)
        assert not totals.commit(f"b{batch}", rows)
        documents, tokens = Counter(), Counter()
        for source, lang, tokenizer, n in live.values():
            documents[source, lang, tokenizer] += 1
            tokens[source, lang, tokenizer] += n or 0
        assert {tuple(r)[:3]: tuple(r)[3:] for r in totals.totals().collect()} == {
            k: (n, tokens[k]) for k, n in documents.items()}
    assert totals.commit("none", rows.limit(0))
