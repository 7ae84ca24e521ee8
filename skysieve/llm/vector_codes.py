"""Compress vectors to one byte per part, with codebooks fitted by Lloyd's rounds on integers.

Vectors are cut into equal parts, and each part position has a codebook. While
codebooks are fitted, the parts live with their codebook entry: a partition
owns some (position, entry, salt) keys and holds all their members. In each
round the owners sum the members they hold, and after the new entries are
known, only members that change their entry move to another owner. All
arithmetic is on whole numbers, so results are exact and don't depend on how
rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.llm.tables import kept
from skysieve.session import shuffle_partitions

#: (part position, codebook entry, salt) of the members in one block.
Key = tuple[int, int, int]


def integer_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int = 1024) -> DataFrame:
    """``table`` with a column ``_whole``: floor(scale * x) of each component.

    Rows whose vector is null or has a null, NaN or infinite component are left out.
    """
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return table.filter(F.col(vector_column).isNotNull() & finite).withColumn("_whole", whole)


def cut(vectors: np.ndarray, parts: int) -> np.ndarray:
    """(rows, components) as (parts, rows, width)."""
    rows, length = vectors.shape
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    return vectors.reshape(rows, parts, length // parts).transpose(1, 0, 2)


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row and its squared distance; ties go to the lower index."""
    most = max(int(np.abs(x).max(initial=0)) for x in (rows, entries))
    if 4 * most**2 * rows.shape[1] >= 2**53:
        raise ValueError(f"components of size {most} are too large for exact distances")
    points, entries = rows.astype(np.float64), entries.astype(np.float64)  # whole numbers below 2**53 stay exact
    index, least = np.empty(len(rows), np.int64), np.empty(len(rows), np.int64)
    for at in range(0, len(rows), 4096):
        some = slice(at, at + 4096)
        distance = (entries**2).sum(axis=1) - 2 * points[some] @ entries.T
        index[some] = distance.argmin(axis=1)
        least[some] = distance.min(axis=1) + (points[some]**2).sum(axis=1)
    return index, least


def owner(key: Key) -> int:
    """A number that decides which partition owns ``key``."""
    position, entry, salt = key
    return position * 1_000_003 + entry * 7_919 + salt * 104_729


def _blocks(key: Key, rows: np.ndarray, index: np.ndarray) -> Iterator[tuple[Key, bytes]]:
    """``rows`` by the entry that ``index`` gives them."""
    order = np.argsort(index, kind="stable")
    index, rows = index[order], rows[order]
    starts = np.flatnonzero(np.r_[True, index[1:] != index[:-1]])
    for start, end in zip(starts, [*starts[1:], len(index)], strict=True):
        yield (key[0], int(index[start]), key[2]), rows[start:end].tobytes()


def _members(blocks: Iterator[tuple[Key, bytes]], width: int) -> Iterator[tuple[Key, np.ndarray]]:
    """All members of each key in one partition."""
    held = defaultdict(list)
    for key, block in blocks:
        held[key].append(block)
    while held:
        key, own = held.popitem()
        yield key, np.frombuffer(b"".join(own), np.int32).reshape(-1, width)


def _placed(vectors: DataFrame, codebooks: np.ndarray, salts: int) -> RDD:
    """Blocks of parts, keyed by the entry nearest to them."""
    parts, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("_whole").flatten().to_numpy().reshape(len(batch), -1)
            salt = batch.column("_salt").to_numpy()
            out = []
            for position, rows in enumerate(cut(values, parts)):
                index = nearest(rows, codebooks[position])[0]
                for s in np.unique(salt):
                    own = salt == s
                    out += _blocks((position, 0, int(s)), rows[own].astype(np.int32), index[own])
            keys = np.array([key for key, _ in out], np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_pydict({
                "position": keys[:, 0], "entry": keys[:, 1], "salt": keys[:, 2],
                "rows": pa.array([rows for _, rows in out], pa.binary())})

    blocks = vectors.mapInArrow(run, "position bigint, entry bigint, salt bigint, rows binary")
    return blocks.rdd.map(lambda row: ((row[0], row[1], row[2]), bytes(row[3])))


def _updated(members: RDD, codebooks: np.ndarray) -> np.ndarray:
    """Each entry as the floored mean of its members; unused entries stay."""
    width = codebooks.shape[2]

    def sums(blocks: Iterator[tuple[Key, bytes]]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for (position, entry, _), rows in _members(blocks, width):
            yield (position, entry), np.r_[len(rows), rows.sum(axis=0, dtype=np.int64)]

    found = members.mapPartitions(sums).reduceByKey(lambda a, b: a + b).collect()  # one per entry at most
    codebooks = codebooks.copy()
    for (position, entry), total in found:
        codebooks[position, entry] = total[1:] // total[0]
    return codebooks


def fit_codebooks(vectors: DataFrame, id_column: str, parts: int = 4, entries: int = 256,
                  rounds: int = 4) -> np.ndarray:
    """Codebooks as whole numbers: (parts, entries, width), fitted on column ``_whole``.

    They start as the parts of the ``entries`` vectors with the smallest ids (equal ids
    by their components); fewer vectors give fewer entries, and none gives empty
    codebooks. Repeated rows count each. All vectors need one length, which ``parts``
    divides.
    """
    first = vectors.select(id_column, "_whole").orderBy(id_column, "_whole").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = cut(np.array([row["_whole"] for row in first], np.int64), parts)
    width, partitions = codebooks.shape[2], shuffle_partitions(vectors.sparkSession)
    # An entry's members are spread over so many owners that even one entry with most rows overloads none.
    salts = -(-partitions // 8)
    salted = vectors.select("_whole", F.pmod(F.xxhash64(id_column), F.lit(salts)).alias("_salt"))
    members, resident = _placed(salted, codebooks, salts).partitionBy(partitions, owner), None
    for turn in range(rounds):
        codebooks = _updated(members, codebooks)
        if turn + 1 == rounds:
            break
        shared = codebooks

        def reassigned(blocks: Iterator[tuple[Key, bytes]],
                       shared: np.ndarray = shared) -> Iterator[tuple[Key, tuple[Key, bytes]]]:
            for key, rows in _members(blocks, width):
                for new, block in _blocks(key, rows, nearest(rows, shared[key[0]])[0]):
                    yield key, (new, block)

        before, resident = resident, members.mapPartitions(reassigned, preservesPartitioning=True)
        resident.persist(StorageLevel.DISK_ONLY)
        stay = resident.filter(lambda row: row[0] == row[1][0]).mapValues(lambda block: block[1])
        move = resident.filter(lambda row: row[0] != row[1][0]).values().partitionBy(partitions, owner)
        members = stay.union(move)  # partitioned alike, so only moving members cross the network
        if before is not None:
            resident.count()  # stored, so the round before is no longer read
            before.unpersist()
    if resident is not None:
        resident.unpersist()
    return codebooks


def coded(whole: Column, codebooks: np.ndarray) -> Column:
    """A struct of ``code``, two hex digits per part, and ``error``, the summed squared distances."""
    @F.pandas_udf("code string, error bigint")
    def run(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"code": pd.Series([], dtype=str), "error": pd.Series([], dtype="int64")})
        found = [nearest(rows, entries) for rows, entries in
                 zip(cut(np.stack(vectors), len(codebooks)), codebooks, strict=True)]
        codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
        return pd.DataFrame({"code": [row.tobytes().hex() for row in codes],
                             "error": np.sum([least for _, least in found], axis=0)})
    return run(whole)


def compress(table: DataFrame, id_column: str, vector_column: str, parts: int = 4, entries: int = 256,
             rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``table`` with a usable vector, with columns ``code`` and ``error``, and the codebooks.

    Other columns stay as they are; of those named code or error, the new ones take the place.
    Vectors with null or non-finite components are left out. At most 256 ``entries`` fit a code.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte tells 1 to 256 entries apart")
    vectors = integer_vectors(table, id_column, vector_column, scale)
    codebooks = fit_codebooks(vectors, id_column, parts, entries, rounds)
    found = vectors.withColumn("_coded", coded(F.col("_whole"), codebooks))
    return (found.withColumns({"code": F.col("_coded.code"), "error": F.col("_coded.error")})
            .drop("_coded", "_whole"), codebooks)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code and error, its label's summed error, and a digest of the codebooks."""
    embeddings = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")
    codes, codebooks = compress(embeddings.select("vec_id", "embedding", "label"), "vec_id", "embedding")
    codes = kept(codes.select("vec_id", "label", "code", "error"), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
