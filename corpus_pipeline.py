"""From raw documents to token ids: filter, deduplicate, mix, encode.

Each stage takes the documents that the one before it kept, and its result is
written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skysieve.llm.bpe import encode_documents, read_tokenizer
from skysieve.llm.mixing import mix
from skysieve.llm.near_duplicates import drop_near_duplicates
from skysieve.llm.quality import drop_low_quality, read_labels
from skysieve.llm.repetition import drop_repetitive
from skysieve.llm.tables import documents, expect_long_texts, kept


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    expect_long_texts(spark)
    return drop_low_quality(docs, read_labels(spark, sf_dir))


def keep_varied(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat themselves."""
    expect_long_texts(spark)
    return drop_repetitive(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    expect_long_texts(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix, and the text they decode to."""
    expect_long_texts(spark)
    return encode_documents(docs, read_tokenizer(), keep=("doc_id", "source"), decoded=True)


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_varied),
    ("near duplicates", keep_distinct),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
