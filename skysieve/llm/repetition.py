"""Quality rules: reject texts that repeat themselves, found with a suffix array.

The words of many documents are sorted as one suffix array whose symbols
belong to their document, so no repeat crosses from one text into another.
A suffix's deepest longest-common-prefix interval gives the longest
substring that starts there and occurs again in the same text; the union of
these spans is what maximal repeated substrings cover.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.llm.arrow import free_memory, text_parts
from skysieve.llm.tables import WORD, documents

_WORD = re.compile(WORD)
_SYMBOLS = re.compile(r"[#*$%&|<>]")

#: What :func:`repetition` measures, all counts; the last two come from the suffix array.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "covered_words", "longest_repeat")


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest substring there that occurs elsewhere too.

    Suffixes are sorted by prefix doubling; the ranks of every doubling then
    give the common prefix of neighbours in the suffix array.
    """
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int64)
    order = np.argsort(symbols, kind="stable")
    levels = [_group_starts(symbols[order], order, np.arange(n), np.empty(n, np.int64))]
    open_ = _shared(levels[0])  # positions whose prefix of this length occurs again
    width = 1
    while len(open_):
        rank = levels[-1].copy()
        after = open_ + width
        then = np.where(after < n, levels[-1][np.minimum(after, n - 1)] + 1, 0)
        key = rank[open_] * (n + 1) + then
        order = np.argsort(key, kind="stable")
        at = np.arange(len(open_))
        group = rank[open_][order]
        first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        offset = at - np.repeat(first, np.diff(np.r_[first, len(at)]))
        _group_starts(key[order], open_[order], group + offset, rank)
        levels.append(rank)
        open_ = open_[_is_shared(rank, open_)]
        width *= 2

    suffixes = np.empty(n, np.int64)
    suffixes[levels[-1]] = np.arange(n)
    pairs = np.flatnonzero(levels[0][suffixes[:-1]] == levels[0][suffixes[1:]])
    a, b = suffixes[pairs], suffixes[pairs + 1]
    common = np.zeros(len(pairs), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        inside = np.flatnonzero((x < n) & (y < n))
        same = inside[levels[level][x[inside]] == levels[level][y[inside]]]
        common[same] += 1 << level
    longest = np.zeros(n, np.int64)
    longest[a] = common
    longest[b] = np.maximum(longest[b], common)  # each suffix has one neighbour on either side
    return longest


def _group_starts(keys: np.ndarray, positions: np.ndarray, places: np.ndarray,
                  rank: np.ndarray) -> np.ndarray:
    """Rank sorted ``positions`` by the place at which their run of equal keys begins."""
    begins = np.r_[True, keys[1:] != keys[:-1]]
    rank[positions] = places[begins][np.cumsum(begins) - 1]
    return rank


def _shared(rank: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_is_shared(rank, np.arange(len(rank))))


def _is_shared(rank: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.bincount(rank[positions], minlength=len(rank))[rank[positions]] > 1


def _covered(longest: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which positions lie in one of the spans that begin where ``spans`` holds a length above 0."""
    n = len(longest)
    begins = np.flatnonzero(spans)
    edges = np.bincount(begins, minlength=n + 1) - np.bincount(begins + spans[begins], minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def measure(texts: list[str | None], least_repeat: int) -> pd.DataFrame:
    """One row of :data:`MEASURES` per text."""
    split = [_WORD.findall(t or "") for t in texts]
    n_words = np.array([len(w) for w in split], np.int64)
    owner = np.repeat(np.arange(len(texts)), n_words)
    codes: dict[str, int] = {}
    words = np.fromiter((codes.setdefault(w, len(codes)) for ws in split for w in ws),
                        np.int64, len(owner))
    longest = longest_repeats(owner * len(codes) + words)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, len(texts)).astype(np.int64)

    best = np.zeros(len(texts), np.int64)
    np.maximum.at(best, owner, longest)
    return pd.DataFrame({
        "n_words": n_words,
        "word_chars": [sum(map(len, ws)) for ws in split],
        "n_symbols": [len(_SYMBOLS.findall(t or "")) for t in texts],
        "n_dup_lines": [_duplicate_lines(t or "") for t in texts],
        "n_repeat_words": per_text(_covered(longest, np.where(longest >= 3, 3, 0))),
        "covered_words": per_text(_covered(longest, np.where(longest >= least_repeat, longest, 0))),
        "longest_repeat": best,
    }, dtype="int64")


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    return len(lines) - len(set(lines))


def repetition(text: Column, least_repeat: int = 10) -> Column:
    """A struct of :data:`MEASURES` for a text column.

    ``covered_words`` counts words inside repeated substrings of at least
    ``least_repeat`` words, first occurrences included. Null and empty texts
    measure 0 throughout.
    """
    @F.pandas_udf(", ".join(f"{m} bigint" for m in MEASURES))
    def run(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in columns:
            measured = [measure(part, least_repeat) for part in text_parts(texts)]
            yield pd.concat(measured or [measure([], least_repeat)], ignore_index=True)
        free_memory()
    return run(text)


def judged(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5,
           most_covered: float = 0.3, most_longest: int = 50) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, with a struct ``rules``: measures, base_failed, kept.

    A text fails the base rules with fewer than ``least_words`` words, or with
    more than ``most_repeated`` of them in repeated three-word windows. It is kept
    if it passes them, repeated substrings cover at most ``most_covered`` of its
    words, and none is longer than ``most_longest`` words. Repeated rows are judged alike.
    """
    m = F.col("measures")
    failed = ((m["n_words"] < least_words)
              | (m["n_repeat_words"] > F.lit(most_repeated) * m["n_words"]))
    kept = (~failed & (m["covered_words"] <= F.lit(most_covered) * m["n_words"])
            & (m["longest_repeat"] <= most_longest))
    return (docs.select(F.struct(*docs.columns).alias("row"), repetition(F.col("text")).alias("measures"))
            .select("row", F.struct("measures.*", failed.alias("base_failed"), kept.alias("kept")).alias("rules")))


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep."""
    return judged(docs).filter("rules.kept").select("row.*")


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and verdict."""
    return judged(documents(spark, tables_dir).select("doc_id", "text")).select("row.doc_id", "rules.*")
