"""Near-duplicate documents by SetSketch registers, verified on full shingle sets.

Each text's shingle set becomes registers on an exponential scale: every
register holds the truncated level of the smallest exponential value that a
shingle takes there, so the sketch of a union is the registers' maximum and
two registers agree about as often as the sets are similar. Texts with equal
sets are one class from there on. Classes that agree on a whole band of
registers meet in a bucket, where a joint maximum-likelihood estimate keeps
likely groups together, and the full sets of those decide. Buckets and
groups give back rows in proportion to their members, never pairs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.llm.arrow import free_memory, groups, text_parts
from skysieve.llm.components import components
from skysieve.llm.tables import WORD, documents, kept, probably_in

_WORD = re.compile(WORD)
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

#: Registers come in bands; classes that agree on one band are compared. At a
#: similarity of 0.8, all bands differ with a chance of 3 in a million.
BAND_ROWS, BANDS = 6, 42
REGISTERS = BAND_ROWS * BANDS
#: Scale of the registers: level k stands for values near BASE ** (1 - k) / RATE.
BASE, RATE, LEVELS = 1.001, 20.0, 65_534
#: How far an estimate may fall short of the threshold; over four standard deviations.
MARGIN = 0.12
#: A larger bucket is dealt out in blocks, each compared with each.
MOST_TOGETHER = 2_000

_RANDOM = np.random.default_rng(20)
_FLIP = _RANDOM.integers(0, 1 << 32, REGISTERS, np.uint32)
_TIMES = _RANDOM.integers(0, 1 << 31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: list[str | None], n_words: int) -> list[np.ndarray]:
    """The distinct hashed ``n_words``-word shingles of each text, sorted.

    ASCII capitals count as small letters. A text with fewer words has its whole
    sequence as one shingle; one without words has none.
    """
    split = [_WORD.findall((t or "").translate(_LOWER)) for t in texts]
    flat = np.array([w for words in split for w in words], object)
    codes, distinct = pd.factorize(flat) if len(flat) else (np.zeros(0, int), flat)
    hashes = pd.util.hash_array(np.asarray(distinct, object), categorize=False)[codes]
    sets, start = [], 0
    for words in split:
        own = hashes[start:start + len(words)]
        start += len(words)
        size = min(n_words, len(own))
        mixed = np.full(max(len(own) - size + 1, 0) if size else 0, size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ own[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        sets.append(np.unique(mixed))
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of one set of hashed shingles."""
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(least, ((short[start:start + 1024, None] ^ _FLIP) * _TIMES).min(axis=0), out=least)
    value = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, LEVELS + 1).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of each row of ``a`` with each row of ``b``.

    It uses how many registers are larger on either side as well as how many
    agree, and the known set sizes.
    """
    more = np.stack([(row > b).sum(axis=1) for row in a])
    less = np.stack([(row < b).sum(axis=1) for row in a])
    same = REGISTERS - more - less
    u = n_a[:, None] / (n_a[:, None] + n_b)
    v = 1 - u
    half = u**2 * (same + less) + v**2 * (same + more)
    root = np.sqrt(np.maximum(half**2 - 4 * (u * v)**2 * REGISTERS * same, 0))
    return (half - root) / (2 * u * v * REGISTERS)


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets have an intersection of ``percent`` % of their union or more, exactly."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    met = count[code] > 1  # a shingle of one set only is in no intersection
    _, code = np.unique(code[met], return_inverse=True)
    owner, common = owner[met], np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        some = slice(*np.searchsorted(code, [start, start + 4096]))
        holds = np.zeros((len(sets), 4096), np.float32)
        holds[owner[some], code[some] - start] = 1
        common += holds @ holds.T
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def clusters(linked: np.ndarray) -> np.ndarray:
    """The first member that each row of a symmetric link matrix can reach."""
    label = np.arange(len(linked))
    while True:
        reached = np.where(linked, label, len(label)).min(axis=1)
        reached = np.minimum(label, reached)
        reached = reached[reached]
        if (reached == label).all():
            return label
        label = reached


def _sketch(text: Column, n_words: int) -> Column:
    @F.pandas_udf("n_shingles bigint, set_key binary, registers binary")
    def run(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in columns:
            rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(),
                     registers(s).tobytes() if len(s) else None)
                    for part in text_parts(texts) for s in shingle_sets(part, n_words)]
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "registers"])
        free_memory()
    return run(text)


def _shingles(text: Column, n_words: int) -> Column:
    @F.pandas_udf("binary")
    def run(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in columns:
            yield pd.Series([s.tobytes() for part in text_parts(texts) for s in shingle_sets(part, n_words)])
        free_memory()
    return run(text)


def _together(rows: DataFrame, compare: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Split each bucket's members into clusters of linked ones; single members go.

    ``rows`` has bucket, members (their number), doc_id and what ``compare`` reads.
    Returns (doc_id, first): the member that stands for the cluster.
    """
    blocks = F.when(F.col("members") <= MOST_TOGETHER, 1).otherwise(
        F.ceil(F.col("members") / (MOST_TOGETHER / 2))).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    data = [c for c in rows.columns if c not in ("bucket", "members")]
    dealt = (rows.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", other)
             .select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                     *data))
    dealt = dealt.repartition("bucket").sortWithinPartitions("bucket", "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "bucket"):
            if len(group) < 2:
                continue
            first = clusters(compare(group))
            stays = np.bincount(first, minlength=len(first))[first] > 1
            ids = group["doc_id"].to_numpy()
            yield pa.RecordBatch.from_pydict({"doc_id": ids[stays], "first": ids[first[stays]]})
        free_memory()

    return dealt.mapInArrow(run, "doc_id bigint, first bigint")


def _buckets(pairs: DataFrame) -> DataFrame:
    """Rows of (bucket, members, doc_id) from (bucket, doc_id), for buckets with company.

    Buckets with the same members are one.
    """
    found = (pairs.groupBy("bucket")
             .agg(F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("doc_id")).alias("x"),
                  F.bit_xor(F.xxhash64(F.lit(1), F.col("doc_id"))).alias("y"))
             .filter("members > 1").groupBy("members", "x", "y").agg(F.min("bucket").alias("bucket")))
    return pairs.join(found.select("bucket", "members"), "bucket")


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have ``percent`` % of their union in common.

    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links, itself included) and kept (doc_id is
    component_id). Texts without words are linked with nothing. ``docs`` needs
    doc_id (whole numbers) and text; other columns are ignored. A row with a null id is
    on its own: no component, and kept. Rows that share a doc_id are judged by their own texts.
    """
    return _judged(docs, n_words, percent).drop("text_hash")


def _judged(docs: DataFrame, n_words: int, percent: int) -> DataFrame:
    """What :func:`near_duplicates` returns, with a hash of each row's text."""
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketches = kept(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _sketch(F.col("text"), n_words)
                                .alias("s")).select("doc_id", "text_hash", "s.*"), "sketches")
    usable = sketches.filter("n_shingles > 0 and doc_id is not null")
    classes = kept(usable.groupBy("set_key").agg(
        F.min(F.struct("doc_id", "n_shingles", "registers")).alias("c")).select("set_key", "c.*"), "classes")

    width = 2 * BAND_ROWS
    bands = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("registers", i * width + 1, F.lit(width)))))
    banded = kept(_buckets(classes.select("doc_id", bands.alias("bucket"))), "bands")
    least = percent / 100 - MARGIN

    def estimate(group: pa.Table) -> np.ndarray:
        values = np.frombuffer(b"".join(group["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        sizes = group["n_shingles"].to_numpy()
        return likely_similarity(values, values, sizes, sizes) >= least

    likely = _together(banded.join(classes.select("doc_id", "n_shingles", "registers"), "doc_id"), estimate)
    likely = kept(likely, "likely")
    # What stands together in any bucket is one candidate group; its full sets decide.
    grouped = kept(_buckets(likely.groupBy("doc_id", "first").agg(F.lit(1)).select(
        F.col("first").alias("bucket"), "doc_id")), "candidates")
    members = grouped.select("doc_id").distinct()
    texts = (docs.filter(probably_in(members, "doc_id")).join(members, "doc_id", "left_semi")
             .dropDuplicates(["doc_id"]))
    sets = texts.select("doc_id", _shingles(F.col("text"), n_words).alias("shingles"))

    def verify(group: pa.Table) -> np.ndarray:
        return similar([np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()], percent)

    links = _together(grouped.join(sets, "doc_id"), verify)
    found = components(links.select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    by_class = classes.select("set_key", F.col("doc_id").alias("node")).join(found, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketches.join(by_class, "set_key", "left")
            .select("doc_id", "text_hash", "n_shingles", own.alias("component_id"),
                    F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` marks as kept, each judged by its own text.

    Texts without words, rows with a null id and repeated rows of a kept document all stay.
    """
    gone = kept(_judged(docs, n_words, percent).filter("not kept").select("doc_id", "text_hash").distinct(), "repeats")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.xxhash64("text").alias("text_hash"))
    suspect = probably_in(gone, "doc_id", "text_hash")  # only these rows have to move for the join
    return (rows.filter(~suspect).unionAll(rows.filter(suspect).join(gone, ["doc_id", "text_hash"], "left_anti")
                                           .select(*rows.columns)).select("row.*"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group, on two-word shingles."""
    return near_duplicates(documents(spark, tables_dir), n_words=2)
