"""The order is a permutation, and all documents' token ids come back from its shards."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skysieve.llm.bpe import encode_documents, read_tokenizer
from skysieve.llm.training_order import packing, permuted, read_training_order, write_training_order


@pytest.mark.parametrize("n", [1, 2, 3, 5, 16, 17, 1000, 65_537])
def test_permutation(n):
    slots = permuted(np.arange(n), n, 3)
    assert sorted(slots) == list(range(n))
    assert (slots == np.concatenate([permuted(np.arange(n)[i::2], n, 3) for i in (0, 1)])[
        np.argsort(np.r_[np.arange(n)[::2], np.arange(n)[1::2]])]).all()
    if n > 100:
        assert (slots != permuted(np.arange(n), n, 4)).mean() > 0.9
        assert abs(np.corrcoef(np.arange(n), slots)[0, 1]) < 0.15


END = 49_407


@pytest.mark.parametrize("width", [2, 4])
def test_round_trip(spark, odd, tmp_path, width):
    source = spark.read.parquet(f"{odd}/documents.parquet").withColumnRenamed("lang", "shard")
    encode_documents(source, read_tokenizer(), keep=("shard",)).repartition(5).write.parquet(str(tmp_path / "in"))
    docs = spark.read.parquet(str(tmp_path / "in"))
    sizes = {"length": 64, "per_shard": 500, "width": width}
    total = write_training_order(docs, str(tmp_path / "a"), END, key=9, **sizes)
    rows = sorted(read_training_order(spark, str(tmp_path / "a"), **sizes).collect())
    assert [r.slot for r in rows] == list(range(total)) and {len(r.tokens) for r in rows} == {64 * width}
    place = permuted(np.arange(total), total, 9)
    ids = np.frombuffer(b"".join(bytes(rows[i].tokens) for i in place), f"<u{width}")
    ids = ids[ids != 256**width - 1]
    found = [part[:-1].tolist() for part in np.split(ids, np.flatnonzero(ids == END) + 1)[:-1]]
    assert sorted(found) == sorted(r.ids for r in docs.collect() if r.ids)
    late = read_training_order(spark, str(tmp_path / "a"), first_slot=777, **sizes).collect()
    assert total > 1000 and sorted(late) == rows[777:]
    for r in rows[::503]:
        with next((tmp_path / "a" / f"shard={r.shard}").glob("part-*")).open("rb") as file:
            file.seek(r.offset)
            assert file.read(64 * width) == r.tokens


def test_splits_change(spark, tmp_path, monkeypatch):
    """Files are split anew for each job, and otherwise when executors came or went."""
    spark.range(5000).select(F.array("id").cast("array<int>").alias("ids")).write.parquet(str(tmp_path / "in"))
    docs = spark.read.parquet(str(tmp_path / "in"))
    split_size, collect = "spark.sql.files.maxPartitionBytes", type(docs).collect
    before = spark.conf.get(split_size)

    def collect_and_split_smaller(df):
        rows = collect(df)
        spark.conf.set(split_size, "1k")
        return rows

    monkeypatch.setattr(type(docs), "collect", collect_and_split_smaller)
    try:
        total = write_training_order(docs, str(tmp_path / "out"), END, length=64)
    finally:
        monkeypatch.undo()
        spark.conf.set(split_size, before)
    rows = read_training_order(spark, str(tmp_path / "out"), length=64).collect()
    assert sorted(r.slot for r in rows) == list(range(total))
    ids = np.frombuffer(b"".join(bytes(r.tokens) for r in rows), "<u2")
    assert sorted(ids[ids < END]) == list(range(5000))


def test_too_narrow(spark, tmp_path):
    spark.range(1).select(F.array(F.lit(65_535)).alias("ids")).write.parquet(str(tmp_path / "in"))
    with pytest.raises(Exception, match="do not fit into 2 bytes"):
        write_training_order(spark.read.parquet(str(tmp_path / "in")), str(tmp_path / "out"), END)


def test_no_ids(spark, tmp_path):
    spark.createDataFrame([(None,), ([],)], "ids array<int>").write.parquet(str(tmp_path / "in"))
    assert write_training_order(spark.read.parquet(str(tmp_path / "in")), str(tmp_path / "out"), END) == 0
    assert read_training_order(spark, str(tmp_path / "out")).count() == 0


def test_packed_while_encoding(spark, tmp_path):
    """Encoding and packing in one process gives the same shards as one after the other."""
    docs = spark.createDataFrame([("one, two",), (None,), ("",), ("three " * 300,)], "text string").coalesce(1)
    ids = encode_documents(docs, read_tokenizer(), keep=())
    at_once = encode_documents(docs, read_tokenizer(), keep=(), then=packing(END, 64))
    found = []
    for name, rows in (("a", ids), ("b", at_once)):
        assert write_training_order(rows, str(tmp_path / name), END, length=64) > 4
        found.append(sorted(read_training_order(spark, str(tmp_path / name), length=64).collect()))
    assert found[0] == found[1]
