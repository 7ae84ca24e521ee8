"""Rank all documents for each search item, term by term.

Terms are dealt to owners, rare ones first. A bundle of items travels from
owner to owner and carries, for each item, the documents found so far with
their scores. Each owner adds what its terms contribute, and after the last
one the highest scores are selected. Documents are cut into slices, so that a
bundle meets only a bounded part of the corpus at a time and owners work on
all slices side by side.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skysieve.llm.arrow import free_memory, text_parts
from skysieve.llm.tables import documents, kept

#: A term: a run of ASCII letters, digits and all characters beyond ASCII.
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

#: Documents in a slice, about, and items in a bundle.
SLICE, BUNDLE = 4_096, 256


def terms(text: str | None) -> list[str]:
    """The terms of ``text`` in order; only A to Z are lower-cased."""
    return TERM.findall((text or "").translate(_LOWER))


def weight(n_docs: int, df: int) -> int:
    """The weight of a term that ``df`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def _postings(docs: DataFrame, id_column: str, numbers: dict[str, int]) -> DataFrame:
    """Per document: its length in terms, and the searched terms it holds with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            at = 0
            for texts in text_parts(batch.column("text").to_pylist()):
                counts = [Counter(terms(t)) for t in texts]
                found = [sorted((known[t], n) for t, n in c.items() if t in known) for c in counts]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                flat = np.array([pair for own in found for pair in own], np.int64).reshape(-1, 2).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc": batch.column("doc").slice(at, len(texts)), "length": [c.total() for c in counts],
                    "terms": pa.ListArray.from_arrays(ends, flat[:, 0]), "tfs": pa.ListArray.from_arrays(ends, flat[:, 1])})
                at += len(texts)
        free_memory()

    return docs.select(F.col(id_column).cast("bigint").alias("doc"), "text").mapInArrow(
        run, "doc bigint, length bigint, terms array<int>, tfs array<int>")


def _contributions(postings: DataFrame, weights: np.ndarray, mine: list[np.ndarray], totals: tuple[int, int],
                   slices: int) -> DataFrame:
    """What some terms add to documents, packed by bundle and slice.

    ``mine`` tells for each bundle which terms are its own and this owner's, ``totals`` is
    the number of documents and of all their terms.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, tfs, ids, lengths, slice_of = (batch.column(c) for c in ("terms", "tfs", "doc", "length", "slice"))
            all_terms, all_tfs = terms.flatten().to_numpy(), tfs.flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())
            m = 100 - 50 + 50 * lengths.to_numpy() * totals[0] // totals[1]
            for bundle, own in enumerate(mine):
                some = np.flatnonzero(own[all_terms])
                if not len(some):
                    continue
                slices = slice_of.to_numpy()[row[some]]
                order = np.argsort(slices, kind="stable")
                some, slices = some[order], slices[order]
                tf = all_tfs[some]
                adds = weights[all_terms[some]] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row[some]]))
                packed = np.empty(len(some), POSTING)
                packed["doc"], packed["term"], packed["adds"] = ids.to_numpy()[row[some]], all_terms[some], adds
                starts = np.flatnonzero(np.r_[True, slices[1:] != slices[:-1]])
                yield pa.RecordBatch.from_pydict({
                    "bundle": np.full(len(starts), bundle), "slice": slices[starts],
                    "data": pa.array([packed[a:b].tobytes() for a, b in
                                      zip(starts, [*starts[1:], len(some)], strict=True)], pa.binary())})
        free_memory()

    slice_of = F.pmod(F.xxhash64("doc"), F.lit(slices)).alias("slice")
    return postings.filter("doc is not null").select("*", slice_of).mapInArrow(run, PACKED)


PACKED = "bundle bigint, slice bigint, data binary"
POSTING = np.dtype([("doc", "<i8"), ("term", "<i4"), ("adds", "<i8")])
SCORE = np.dtype([("item", "<i4"), ("doc", "<i8"), ("score", "<i8")])


def _unpacked(table: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table["data"].to_pylist()), kind)


def added(carried: np.ndarray, postings: np.ndarray, pairs: np.ndarray, rest: dict[int, int], top: int) -> np.ndarray:
    """``carried`` scores plus what ``postings`` add, for each (item, term) of ``pairs``.

    ``rest`` bounds what later owners can add to an item. A document that can no longer
    reach the ``top`` scores of its slice is left out, which changes no result.
    """
    postings = postings[np.lexsort((postings["adds"], postings["term"]))]
    docs = np.unique(np.r_[carried["doc"], postings["doc"]])
    place, known = np.searchsorted(docs, postings["doc"]), np.searchsorted(docs, carried["doc"])
    first, last = (np.searchsorted(postings["term"], pairs[:, 1], side) for side in ("left", "right"))
    out = [np.empty(0, SCORE)]
    for item in np.union1d(carried["item"], pairs[:, 0]).tolist():
        scores = np.zeros(len(docs), np.int64)
        own = slice(*np.searchsorted(carried["item"], [item, item + 1]))
        scores[known[own]] = carried["score"][own]
        for i in range(*np.searchsorted(pairs[:, 0], [item, item + 1])):
            scores[place[first[i]:last[i]]] += postings["adds"][first[i]:last[i]]
        least = np.partition(scores, -top)[-top] if len(scores) > top else 0
        hit = np.flatnonzero((scores > 0) & (scores + rest.get(item, 0) >= least))
        found = np.empty(len(hit), SCORE)
        found["item"], found["doc"], found["score"] = item, docs[hit], scores[hit]
        out.append(found)
    return np.concatenate(out)


def _visit(carried: DataFrame, contributions: DataFrame, pairs: np.ndarray, rest: dict[int, int],
           top: int) -> DataFrame:
    """All bundles after one more owner has added its terms' contributions."""
    def run(key: tuple, scores: pa.Table, postings: pa.Table) -> pa.Table:
        bundle, part = (k.as_py() for k in key)
        own = pairs[pairs[:, 0] // BUNDLE == bundle]
        data = added(_unpacked(scores, SCORE), _unpacked(postings, POSTING), own, rest, top).tobytes()
        return pa.table({"bundle": [bundle], "slice": [part], "data": pa.array([data], pa.binary())})

    return (carried.groupBy("bundle", "slice").cogroup(contributions.groupBy("bundle", "slice"))
            .applyInArrow(run, PACKED))


def _best(carried: DataFrame, item_ids: list[int | None], top: int) -> DataFrame:
    """The ``top`` documents of each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data"):
                found = np.frombuffer(data.as_py(), SCORE)
                yield pa.RecordBatch.from_pydict({
                    "item": found["item"].astype(np.int64), "item_id": pa.array([item_ids[i] for i in found["item"]], pa.int64()),
                    "doc_id": found["doc"], "score": found["score"]})

    rows = carried.mapInArrow(run, "item bigint, item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, top: int = 50, owners: int = 4, at_once: int = 10_000,
           id_column: str = "doc_id", item_column: str = "item_id") -> DataFrame:
    """The ``top`` documents for each item by a whole-number score over shared terms.

    Returns (item_id, rank, doc_id, score) for scores above 0, equal ones by ascending
    doc_id. ``items`` are searched in blocks of ``at_once``, which bounds what the driver
    and every task hold of them; each block reads all documents. Both tables need whole-number
    ids and a column text; other columns are ignored. Null and empty texts match
    nothing. Documents with a null id count in the statistics but are not ranked. Rows
    that share an id are ranked as one document, where each term counts as in the row to
    which it adds most. Repeated items are answered each.
    """
    rows = items.select(F.col(item_column).cast("bigint"), "text").toLocalIterator()
    found = []
    while block := list(islice(rows, at_once)):
        found.append(_search(docs, block, top, owners, id_column))
    none = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionAll, found) if found else none


def _search(docs: DataFrame, items: list[tuple[int | None, str | None]], top: int, owners: int,
            id_column: str) -> DataFrame:
    wanted = [sorted(set(terms(text))) for _, text in items]
    numbers = {term: i for i, term in enumerate(sorted({t for own in wanted for t in own}))}
    pairs = np.array([(i, numbers[t]) for i, own in enumerate(wanted) for t in own], np.int64).reshape(-1, 2)
    postings = kept(_postings(docs, id_column, numbers), "postings")
    n_docs, n_terms = postings.filter("length > 0").agg(F.count(F.lit(1)), F.sum("length")).first()
    df = np.zeros(len(numbers), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = count  # one row per searched term
    weights = np.array([weight(n_docs, n) for n in df.tolist()], np.int64)
    # Owners hold about as many postings each, and the rarest terms come first.
    order = np.argsort(df, kind="stable")
    owner = np.empty(len(df), np.int64)
    owner[order] = (np.cumsum(df[order]) - df[order]) * owners // max(int(df.sum()), 1)
    carried = docs.sparkSession.createDataFrame([], PACKED)
    for turn in range(owners):
        own = pairs[owner[pairs[:, 1]] == turn]
        later = pairs[owner[pairs[:, 1]] > turn]
        rest = np.bincount(later[:, 0], weights[later[:, 1]], len(items)).astype(np.int64) * 1_000_000
        mine = [np.zeros(len(df), bool) for _ in range(0, len(items), BUNDLE)]
        for item, term in own.tolist():
            mine[item // BUNDLE][term] = True
        added_now = _contributions(postings, weights, mine, (n_docs, n_terms or 1), -(-n_docs // SLICE) or 1)
        carried = _visit(carried, added_now, own, dict(enumerate(rest.tolist())), top)
    return _best(carried, [item for item, _ in items], top)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return search(documents(spark, tables_dir), items)
