"""Write token ids as fixed-length sequences in a shuffled training order.

A keyed permutation gives every sequence its slot in the order without any
global sort of random numbers, and the same key gives the same order again.
Shards hold consecutive slots at a fixed stride, so a reader finds any slot
by arithmetic and a stopped training run goes on where it was.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skysieve.llm.arrow import free_memory
from skysieve.llm.bpe import encode_documents, read_tokenizer
from skysieve.llm.tables import documents, expect_long_texts, kept
from skysieve.session import new_run_dir, shuffle_partitions


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of ``index`` in a keyed permutation of 0 to n - 1.

    A four-round Feistel network permutes the next power of four; a value that
    falls outside is sent through again until it is inside (cycle walking).
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots, outside = index.astype(np.uint64), np.arange(len(index))
    while len(outside):
        left, right = slots[outside] >> half, slots[outside] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn) % 2**32)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        slots[outside] = (left << half) | right
        outside = outside[slots[outside] >= n]
    return slots.astype(np.int64)


def with_ends(ids: pa.ListArray, end_of_text: int, width: int) -> np.ndarray:
    """All ids in one row as unsigned integers of ``width`` bytes, ``end_of_text`` after each list."""
    ends = np.cumsum(pc.list_value_length(ids).to_numpy(), dtype=np.int64)
    joined = np.insert(ids.flatten().to_numpy(), ends, end_of_text)
    if len(joined) and not 0 <= joined.min() <= joined.max() < 256**width - 1:
        raise ValueError(f"token ids from {joined.min()} to {joined.max()} do not fit into {width} bytes")
    return joined.astype(f"<u{width}")


def _sequences(tokens: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """``columns`` and the bytes of each row of ``tokens``."""
    data = np.ascontiguousarray(tokens)
    fixed = pa.Array.from_buffers(pa.binary(data.shape[1] * data.itemsize), len(data), [None, pa.py_buffer(data)])
    return pa.RecordBatch.from_pydict(columns | {"tokens": fixed.cast(pa.binary())})


def packing(end_of_text: int, length: int = 1024, width: int = 2) -> tuple[Callable, str]:
    """What makes sequences of a partition's ``ids``, with its number and their place in it, and their schema."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, rest = TaskContext.get().partitionId(), 0, np.array([], f"<u{width}")

        def sequences(data: np.ndarray) -> pa.RecordBatch:
            some = data.reshape(-1, length)
            return _sequences(some, {"part": np.full(len(some), part), "place": np.arange(place, place + len(some))})

        for batch in batches:
            ids = batch.column("ids")
            ids = ids.filter(pc.greater(pc.list_value_length(ids), 0))
            for at in range(0, len(ids), 500):
                data = np.concatenate([rest, with_ends(ids.slice(at, 500), end_of_text, width)])
                whole = len(data) // length * length
                if whole:
                    yield sequences(data[:whole])
                place, rest = place + whole // length, data[whole:]
        if len(rest):
            yield sequences(np.pad(rest, (0, length - len(rest)), constant_values=256**width - 1))
        free_memory()

    return run, "part bigint, place bigint, tokens binary"


def write_training_order(docs: DataFrame, path: str, end_of_text: int, length: int = 1024, key: int = 1,
                         per_shard: int = 16_384, width: int = 2) -> int:
    """Pack the token ids in column ``ids`` into sequences and write them by slot; returns their number.

    ``docs`` may also be what :func:`packing` made of them, with the same arguments.
    The packed sequences are first written with their partition's number. Counts and
    slots come from that table, so they agree even if executors come or go meanwhile.
    Each document ends with the id ``end_of_text`` and the next one follows at once; only
    the last sequence of a partition is filled up, with the largest number of ``width``
    bytes, which is never an id. Null and empty lists are left out, and repeated rows are
    packed each. Folder ``shard=K`` gets slots K * per_shard onwards in one file, each as
    ``length`` little-endian unsigned integers of ``width`` bytes and a line feed.
    """
    if "tokens" not in docs.columns or "ids" in docs.columns:
        docs = docs.select("ids").mapInArrow(*packing(end_of_text, length, width))
    packed = kept(docs, "packed-sequences", compression="zstd")
    counts = packed.groupBy("part").count().orderBy("part").collect()  # one row per partition
    ends = np.cumsum([row["count"] for row in counts], dtype=np.int64)
    total = int(ends[-1]) if counts else 0
    starts = {row["part"]: int(end - row["count"]) for row, end in zip(counts, ends, strict=True)}

    @F.pandas_udf("bigint")
    def slot(part: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series(permuted((part.map(starts) + place).to_numpy(np.int64), total, key))

    placed = packed.select(slot("part", "place").alias("slot"), "tokens")
    (placed.withColumn("shard", F.floor(F.col("slot") / per_shard))
     .repartitionByRange(shuffle_partitions(docs.sparkSession), "shard").sortWithinPartitions("shard", "slot")
     .select("shard", F.col("tokens").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", "\n").text(path))
    return total


def read_training_order(spark: SparkSession, path: str, first_slot: int = 0, length: int = 1024,
                        per_shard: int = 16_384, width: int = 2) -> DataFrame:
    """The sequences from ``first_slot`` on: slot, shard, offset in its file, and tokens as they are stored.

    Shards before it are not opened. The other arguments are those of the writer.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stride = length * width + 1
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content"), strict=True):
                data = np.frombuffer(content.as_buffer(), np.uint8)  # not copied
                if len(data) % stride:
                    raise ValueError(f"shard {shard} is not made of whole sequences")
                start = max(0, first_slot - shard * per_shard)
                for at in range(start, len(data) // stride, 1000):
                    places = np.arange(at, min(at + 1000, len(data) // stride))
                    some = data[at * stride:(at + len(places)) * stride].reshape(-1, stride)[:, :-1]
                    yield _sequences(some, {"slot": shard * per_shard + places, "shard": np.full(len(places), shard),
                                            "offset": places * stride})
        free_memory()

    files = spark.read.format("binaryFile").load(path)
    if "shard" not in files.columns:  # no sequences, so no folders
        files = files.withColumn("shard", F.lit(0)).filter("false")
    return (files.filter(F.col("shard") >= first_slot // per_shard).select("shard", "content")
            .mapInArrow(run, "slot bigint, shard bigint, offset bigint, tokens binary"))


def training_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids in training order; where each slot lies, and its tokens' checksum."""
    expect_long_texts(spark)
    path, tokenizer = new_run_dir(spark, "training-order"), read_tokenizer()
    end_of_text = Tokenizer.from_str(tokenizer).token_to_id("<|endoftext|>")
    sequences = encode_documents(documents(spark, tables_dir), tokenizer, keep=(), then=packing(end_of_text))
    write_training_order(sequences, path, end_of_text)
    return read_training_order(spark, path).select("slot", "shard", "offset", F.crc32("tokens").alias("crc32"))
