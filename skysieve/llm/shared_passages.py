"""Find byte strings of a given length that occur more than once in a corpus, and cut them out.

Every window of ``length`` bytes gets a key that depends on its bytes only: the
least hash of the short grams inside it. Neighbouring windows mostly share
their key, so a text becomes a few stretches of windows, and equal windows
anywhere have equal keys. Only stretches whose key occurs again are brought
together. There their suffixes are sorted deep-shallow: a multikey quicksort
orders them by their first bytes, and blind tries order the groups that still
agree. Suffixes with ``length`` bytes in common are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.llm.arrow import free_memory, parts, whole_groups
from skysieve.llm.tables import documents, expect_long_texts, kept, probably_in

#: A long text is hashed in pieces of so many windows.
PIECE = 1 << 20
#: More stretches with one key are dealt out to several blocks.
MOST_TOGETHER = 8_192

_RANDOM = np.random.default_rng(12)
_BYTES = _RANDOM.integers(0, 1 << 63, 256, np.uint64)
#: Bases of the polynomial hashes, with their inverses modulo 2**64.
_BASES = [(b, pow(b, -1, 1 << 64)) for b in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
#: A window of a split group: digest, row, place, and whether it still needs a partner.
_WINDOW = np.dtype([("x", "<u8"), ("y", "<u8"), ("a", "<i8"), ("b", "<i8"), ("at", "<i8"), ("open", "?")])


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def rolling_hash(data: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` bytes."""
    base, inverse = _BASES[which]
    found = [np.zeros(0, np.uint64)]
    for at in range(0, len(data) - length + 1, PIECE):
        piece = data[at:at + PIECE + length - 1]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTES[piece] * _powers(base, PIECE + length)[:len(piece)], out=total[1:])
        own = (total[length:] - total[:-length]) * _powers(inverse, PIECE + length)[:len(piece) - length + 1]
        own = (own ^ (own >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        found.append(own ^ (own >> np.uint64(29)))
    return np.concatenate(found)


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one key, in texts that lie one after another in ``data``.

    Yields arrays (text, first window's place in it, number of windows, key, several).
    ``several`` tells that the key's gram occurs more than once in the run, so the run
    itself may hold equal windows.
    """
    grams_in = max(1, length * 16 // 25)
    begins = np.r_[0, ends[:-1]]
    for piece in range(0, len(data) - length + 1, PIECE):
        grams = rolling_hash(data[piece:piece + PIECE + length - 1], length - grams_in + 1)
        least, have = grams, 1
        while have < grams_in:
            step = min(have, grams_in - have)
            least, have = np.minimum(least[:-step], least[step:]), have + step
        text = np.searchsorted(ends, piece + np.arange(len(least)), "right")
        whole = piece + np.arange(len(least)) + length <= ends[text]
        starts = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])
                                      | (whole[1:] != whole[:-1])])
        last = np.r_[starts[1:], len(least)] - 1
        starts, last = starts[whole[starts]], last[whole[starts]]
        several = np.zeros(len(starts), bool)
        inside = np.lib.stride_tricks.sliding_window_view(grams, grams_in)
        for at in range(0, len(starts), 4096):
            some = slice(at, at + 4096)
            key = least[starts[some], None]
            first = starts[some] + (inside[starts[some]] == key).argmax(axis=1)
            several[some] = first != last[some] + grams_in - 1 - (inside[last[some]] == key)[:, ::-1].argmax(axis=1)
        yield (text[starts], piece + starts - begins[text[starts]], last - starts + 1,
               least[starts].view(np.int64), several)


def sorted_windows(data: np.ndarray, starts: np.ndarray, length: int,
                   shallow: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in the order of the ``length`` bytes there, and which equal the one before them.

    Suffixes are sorted by eight bytes at a time up to ``shallow`` bytes. What still agrees
    then goes into blind tries: each group skips to the first bytes in which any two
    members differ and splits there, without looking at what it skipped again.
    """
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    word = padded[:-1] << np.uint64(8) | padded[1:]
    word = word[:-2] << np.uint64(16) | word[2:]
    word = word[:-4] << np.uint64(32) | word[4:]
    strings = np.ndarray((max(len(data) - length + 1, 0),), f"V{length}", np.ascontiguousarray(data), strides=(1,))
    whole = rolling_hash(data, length)

    def symbol(place: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        beyond = np.maximum(np.asarray(depth) + 8 - length, 0) * 8
        return word[place + depth] >> np.asarray(beyond, np.uint64)

    order, same = starts.copy(), np.zeros(len(starts), bool)
    slot, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)

    def split(depth: np.ndarray | int) -> np.ndarray:
        """Sort each group by its next bytes; returns which members still have company."""
        nonlocal group
        own = symbol(order[slot], depth)
        rank = np.lexsort((own, group)) if group.any() else np.argsort(own, kind="stable")
        order[slot], own = order[slot][rank], own[rank]
        group = np.cumsum(np.r_[False, (own[1:] != own[:-1]) | (group[1:] != group[:-1])])
        return np.bincount(group)[group] > 1

    for depth in range(0, min(shallow, length), 8):
        if len(slot):
            stay = split(depth)
            slot, group = slot[stay], group[stay]
    known = np.full(len(slot), min(-(-shallow // 8) * 8, -(-length // 8) * 8))
    while len(slot):
        place = order[slot]
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        lead = np.repeat(place[first], np.diff(np.r_[first, len(slot)]))
        common = np.full(len(slot), length)
        differ = np.flatnonzero(~_equal(strings, data, whole, place, lead, length))
        common[differ] = known[differ]
        while len(differ):
            differ = differ[symbol(place[differ], common[differ]) == symbol(lead[differ], common[differ])]
            common[differ] += 8
        branch = np.repeat(np.minimum.reduceat(common, first), np.diff(np.r_[first, len(slot)]))
        done = branch >= length
        same[slot[done]] = True
        same[slot[first[done[first]]]] = False
        slot, group, known = slot[~done], group[~done], branch[~done]
        if len(slot):
            stay = split(known)
            slot, group, known = slot[stay], group[stay], known[stay] + 8
    return order, same


def _equal(strings: np.ndarray, data: np.ndarray, whole: np.ndarray, a: np.ndarray, b: np.ndarray,
           length: int) -> np.ndarray:
    """Which windows at ``a`` equal those at ``b``, byte for byte.

    Equal hashes only save work: if the windows one byte earlier are compared as well, the
    last byte decides, so a long match is read once and not once for each of its windows.
    """
    def compared(some: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0, bool), *(strings[a[some[i:i + 8192]]] == strings[b[some[i:i + 8192]]]
                                                    for i in range(0, len(some), 8192))])

    alike = whole[a] == whole[b]
    earlier = np.full(len(data) + 1, -1)
    earlier[a[alike] + 1] = b[alike] + 1
    follows = alike & (earlier[a] == b)
    right = (data[a + length - 1] == data[b + length - 1])[follows].all() and compared(np.flatnonzero(alike & ~follows)).all()
    return alike if right else compared(np.arange(len(a)))


def repeated(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``starts`` whose window occurs at another start too, and one start of each distinct window."""
    order, same = sorted_windows(data, starts, length)
    return order[same | np.r_[same[1:], False]], order[~same]


def _runs(places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted window starts as spans; starts further apart than one byte begin a new span."""
    new = np.flatnonzero(np.r_[True, places[1:] != places[:-1] + 1]) if len(places) else np.zeros(0, int)
    return places[new], (places[np.r_[new[1:], len(places)] - 1] if len(places) else places) + length


def _identified(docs: DataFrame, id_column: str) -> DataFrame:
    """Each row as ``row``, its text, and two hashes that tell rows apart; equal rows have equal ones."""
    text, own = F.col("row.text"), F.col("row")[id_column]
    return docs.select(F.struct(*docs.columns).alias("row")).select(
        "row", text.alias("text"), F.xxhash64(own, text).alias("a"), F.xxhash64(F.lit(1), text, own).alias("b"))


def _text_data(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text ends."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets[1:] - offsets[0]


def _all_stretches(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text", PIECE):
                for text, at, windows, key, several in stretches(*_text_data(part.column("text")), length):
                    yield pa.RecordBatch.from_pydict({
                        "a": part.column("a").take(pa.array(text)), "b": part.column("b").take(pa.array(text)),
                        "at": at, "windows": windows, "key": key, "several": several})
    return texts.select("a", "b", "text").mapInArrow(
        run, "a bigint, b bigint, at bigint, windows bigint, key bigint, several boolean")


def _contexts(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of each stretch in ``found``; twice if the row itself occurs more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, texts = (batch.column(c) for c in ("a", "b", "text"))
            for i, found in enumerate(batch.column("found")):
                found, text = pa.RecordBatch.from_struct_array(found.values), memoryview(texts[i].as_buffer())
                times = np.minimum(found.column("times").to_numpy(), 2)
                found = found.take(pa.array(np.repeat(np.arange(len(found)), times)))
                for start in range(0, len(found), 2048):
                    some = found.slice(start, 2048)
                    at = some.column("at").to_numpy()
                    ends = at + some.column("windows").to_numpy() + length - 1
                    yield pa.RecordBatch.from_pydict({
                        "a": pa.repeat(a[i], len(some)), "b": pa.repeat(b[i], len(some)), "at": at,
                        "key": some.column("key"), "blocks": some.column("blocks"),
                        "bytes": pa.array([bytes(text[s:e]) for s, e in zip(at, ends, strict=True)], pa.binary())})
    return texts.select("a", "b", "text", "found").mapInArrow(
        run, "a bigint, b bigint, at bigint, key bigint, blocks bigint, bytes binary")


def _repeats(contexts: DataFrame, length: int) -> DataFrame:
    """Spans of repeated windows (a, b, start, end), for each block of stretches with one key.

    Of keys with several blocks, one window of each kind is returned too, packed in
    ``windows`` and dealt by its hash to ``cell``, to be compared with the other blocks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = (batch.slice(i, 2000) for batch in batches for i in range(0, len(batch), 2000))
        for group in whole_groups(small, "block"):
            a, b, at, key, blocks = (group[c].to_numpy() for c in ("a", "b", "at", "key", "blocks"))
            data, ends = _text_data(group["bytes"].combine_chunks())
            begins = np.r_[0, ends[:-1]]
            valid = np.ones(len(data), bool)
            for back in range(1, length):
                valid[ends - back] = False
            places, kinds = repeated(data, np.flatnonzero(valid), length)
            start, end = _runs(np.sort(places), length)
            own = np.searchsorted(ends, start, "right")
            shift = at[own] - begins[own]
            yield _rows(a[own], b[own], start + shift, end + shift)
            own = np.searchsorted(ends, kinds, "right")
            kinds, own = kinds[blocks[own] > 1], own[blocks[own] > 1]
            if not len(kinds):
                continue
            alone = np.ones(len(data), bool)
            alone[places] = False
            windows = np.zeros(len(kinds), _WINDOW)
            for name, values in (("x", rolling_hash(data, length)[kinds]), ("y", rolling_hash(data, length, 1)[kinds]),
                                 ("a", a[own]), ("b", b[own]), ("at", kinds + at[own] - begins[own]),
                                 ("open", alone[kinds])):
                windows[name] = values
            cell = key[own] ^ (windows["x"] % blocks[own].astype(np.uint64)).astype(np.int64)
            for one in np.unique(cell):
                yield _rows(cell=[one], windows=[windows[cell == one].tobytes()])
        free_memory()

    block = F.xxhash64("key", F.pmod(F.xxhash64("a", "b", "at"), F.col("blocks")))
    dealt = contexts.withColumn("block", block).repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(run, _FOUND)


_FOUND = "a bigint, b bigint, start bigint, end bigint, cell bigint, windows binary"


def _rows(a: np.ndarray = (), b: np.ndarray = (), start: np.ndarray = (), end: np.ndarray = (),
          cell: list = (), windows: list = ()) -> pa.RecordBatch:
    n = max(len(a), len(cell))
    filled = {"a": (a, pa.int64()), "b": (b, pa.int64()), "start": (start, pa.int64()), "end": (end, pa.int64()),
              "cell": (cell, pa.int64()), "windows": (windows, pa.binary())}
    return pa.RecordBatch.from_pydict({c: pa.array(v, t) if len(v) else pa.nulls(n, t) for c, (v, t) in filled.items()})


def _across_blocks(found: DataFrame, length: int) -> DataFrame:
    """Spans of windows that are alone in their own block but occur in another one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "cell"):
            windows = np.frombuffer(b"".join(group["windows"].to_pylist()), _WINDOW)
            windows = windows[np.lexsort((windows["y"], windows["x"]))]
            same = (windows["x"][1:] == windows["x"][:-1]) & (windows["y"][1:] == windows["y"][:-1])
            windows = windows[windows["open"] & (np.r_[same, False] | np.r_[False, same])]
            yield _rows(windows["a"], windows["b"], windows["at"], windows["at"] + length)

    packed = found.filter("windows is not null").select("cell", "windows")
    return packed.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, _FOUND)


def _without(whole: Column, starts: Column, ends: Column) -> Column:
    """The union of spans, and the text's bytes outside it; null spans leave the text whole."""
    @F.pandas_udf("starts array<bigint>, ends array<bigint>, rest binary")
    def run(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for text, start, end in zip(texts, starts, ends, strict=True):
            if start is None:
                out.append(([], [], text))
                continue
            start, end = np.sort(start), np.sort(end)  # a gap is where all spans so far ended before the next one
            gaps = np.flatnonzero(start[1:] > end[:-1])
            start, end = start[np.r_[0, gaps + 1]], end[np.r_[gaps, len(end) - 1]]
            rest = b"".join(text[s:e] for s, e in zip([0, *end], [*start, len(text)], strict=True))
            out.append((start, end, rest))
        return pd.DataFrame(out, columns=["starts", "ends", "rest"])
    return run(whole, starts, ends)


def cut_shared_passages(docs: DataFrame, id_column: str = "doc_id", length: int = 400,
                        most_together: int = MOST_TOGETHER) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts anywhere else.

    Returns one struct ``row`` per row of ``docs``, with its columns, and beside it the
    maximal cut spans as ``starts`` and ``ends`` (byte offsets) and the remaining bytes
    as ``rest``. Strings never cross texts, may overlap, and are judged on the texts as
    given. Repeated rows repeat each other's text, ids may be null or shared, and null and
    empty texts have no spans and an empty rest. ``length`` is at least 2.
    """
    texts = _identified(docs, id_column)
    all_stretches = kept(_all_stretches(texts, length), "stretches")
    blocks = F.ceil(F.sum(F.lit(1)) / most_together).alias("blocks")
    again = (all_stretches.groupBy("key").agg(blocks, F.sum(F.when(F.col("several"), 2).otherwise(1)).alias("n"))
             .filter("n > 1").drop("n"))
    found = (all_stretches.join(again, "key").groupBy("a", "b", "at", "windows", "key", "blocks")
             .agg(F.count(F.lit(1)).alias("times")).groupBy("a", "b")
             .agg(F.collect_list(F.struct("at", "windows", "key", "blocks", "times")).alias("found")))
    found = kept(found, "repeated-stretches")
    listed = (texts.select("a", "b", "text").filter(probably_in(found.select("a", "b"), "a", "b"))
              .dropDuplicates(["a", "b"]).join(found, ["a", "b"]))
    repeats = kept(_repeats(_contexts(listed, length), length), "repeats")
    spans = repeats.filter("windows is null").unionAll(_across_blocks(repeats, length))
    spans = kept(spans.groupBy("a", "b").agg(F.collect_list("start").alias("starts"),
                                             F.collect_list("end").alias("ends")), "spans")
    hit = probably_in(spans.select("a", "b"), "a", "b")  # only these rows have to move for the join
    none = F.array().cast("array<bigint>")
    whole = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    cut = (texts.filter(hit).join(spans, ["a", "b"], "left")
           .select("row", _without(whole, F.col("starts"), F.col("ends")).alias("cut")).select("row", "cut.*"))
    return texts.filter(~hit).select("row", none.alias("starts"), none.alias("ends"), whole.alias("rest")).unionAll(cut)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is passages of 400 bytes that occur elsewhere, and a digest of the rest."""
    expect_long_texts(spark)
    docs = documents(spark, tables_dir).select("doc_id", "text")
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("bigint")
    return cut_shared_passages(docs).select(
        "row.doc_id", size.alias("n_bytes"), (size - F.length("rest")).alias("n_removed"),
        F.size("starts").cast("bigint").alias("n_spans"), F.sha2("rest", 256).alias("kept_sha256"))
