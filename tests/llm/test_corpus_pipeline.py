"""Each stage of the corpus pipeline on made-up documents, and the whole of it."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline as pipeline
from skysieve.llm import mixing, quality

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randrange(2, 9))) for _ in range(n))


def _made_up() -> list[tuple]:
    texts = {i: _words(i, 80 + i) for i in range(60)}
    texts |= {100: None, 101: "", 102: texts[7], 103: texts[7] + " end", 104: "again and again " * 40,
              105: _words(105, 60_000), 106: "too short"}
    return [(i, t, "en", ("a", "b", None)[i % 3], len(t or "")) for i, t in texts.items()]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents and labels; texts of symbols are labelled bad."""
    folder = tmp_path_factory.mktemp("corpus")
    rows = _made_up() + [(i, "#$ %& " * (20 + i % 9), "en", "a", 6 * (20 + i % 9)) for i in range(200, 260)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    labels = [(r[0], 0 if r[0] >= 200 else 1) for r in rows]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def _ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_quality_stage(spark, corpus):
    docs = pipeline.documents(spark, corpus)
    found = pipeline.keep_good(spark, docs, corpus)
    assert found.columns == docs.columns
    assert _ids(found) == sorted(r.doc_id for r in quality.quality_scores(spark, corpus).collect() if r.score >= 0.3)
    assert set(range(60)) <= set(_ids(found)) and not set(range(200, 260)) & set(_ids(found))


def test_filters(spark, corpus):
    docs = spark.createDataFrame(_made_up(), SCHEMA)
    varied = pipeline.keep_varied(spark, docs, corpus)
    assert varied.columns == docs.columns and _ids(varied) == [*range(60), 102, 103, 105]
    distinct = pipeline.keep_distinct(spark, varied, corpus)
    assert distinct.columns == docs.columns and _ids(distinct) == [*range(60), 105]


def test_mix(spark, corpus):
    docs = pipeline.documents(spark, corpus)
    size = {r[0]: len((r[1] or "").split()) for r in docs.select("doc_id", "text").collect()}
    taken = {r.doc_id: r.taken for r in mixing.mixing_plan(spark, corpus).collect()}
    mixed = pipeline.mix_sources(spark, docs, corpus)
    copies = Counter(_ids(mixed))
    assert mixed.columns == docs.columns
    assert all(copies[i] * size[i] == taken[i] for i in size)


def test_encode(spark, corpus):
    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    rows = pipeline.encode(spark, spark.createDataFrame(_made_up(), SCHEMA), corpus).collect()
    want = {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in _made_up()}
    assert {r.doc_id: list(r.ids) for r in rows} == want


def test_whole_and_empty(spark, corpus):
    found = set(_ids(pipeline.run(spark, corpus)))
    assert found and found <= {*range(60), 105}
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, corpus).count() == 0
