"""Document fingerprints by one-permutation MinHash, in SQL expressions only.

Each shingle is hashed once. The hash's top bits name a bin, and a bin keeps
its smallest hash. Empty bins borrow from a filled one that a fixed random
order picks for them (optimal densification), so that sparse texts compare
without bias. The low byte of every bin is stored as two hex digits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from skysieve.llm.tables import WORD

BIN_BITS, STORED_BITS = 8, 8
BINS = 1 << BIN_BITS
_VALUE_BITS = 63 - BIN_BITS
_EMPTY = (1 << _VALUE_BITS) - 1

#: Odd multipliers and offsets: the bins that an empty bin tries first.
_TRIES = np.random.default_rng(8).integers(0, BINS // 2, (8, 2)) * 2 + 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _shingles(text: Column, n_words: int) -> Column:
    """Hashes of the text's shingles; one for a shorter text, none without words."""
    def hashed(words: Column) -> Column:
        window = [lambda i, k=k: F.get(words, i + k) for k in range(n_words)]
        return F.when(F.size(words) >= n_words, F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - n_words, F.lit(0))),
            lambda i: F.xxhash64(*[word(i) for word in window]))).when(
            F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), hashed)


def _bins(hashes: Column) -> Column:
    """The smallest hash of every bin, in order; an empty bin has its largest possible value."""
    ends = F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint")),
                       lambda b: F.shiftleft(b, _VALUE_BITS).bitwiseOR(F.lit(_EMPTY)))
    positive = F.transform(hashes, lambda h: F.shiftrightunsigned(h, 1))
    return _let(F.sort_array(F.concat(positive, ends)), lambda all_: F.filter(
        all_, lambda h, i: (i == 0) | (F.shiftright(h, _VALUE_BITS)
                                       != F.shiftright(F.get(all_, i - 1), _VALUE_BITS))))


def _filled(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_EMPTY)) != _EMPTY


def _densified(bins: Column) -> Column:
    """Each bin's own value, or that of the first filled bin in its order."""
    tries = F.array(*[F.struct(F.lit(int(a)).alias("a"), F.lit(int(b)).alias("b")) for a, b in _TRIES])

    def borrowed(i: Column) -> Column:
        tried = F.filter(F.transform(tries, lambda t: F.get(bins, (i * t["a"] + t["b"]).bitwiseAND(F.lit(BINS - 1)))),
                         _filled)
        ordered = F.transform(F.filter(bins, _filled), lambda v: F.struct(
            F.xxhash64(i, F.shiftright(v, _VALUE_BITS)).alias("place"), v.alias("value")))
        return F.coalesce(F.get(tried, F.lit(0)), F.array_min(ordered)["value"])

    return F.transform(bins, lambda v, i: F.when(_filled(v), v).otherwise(borrowed(i)))


def fingerprint(text: Column, n_words: int = 5) -> Column:
    """A text's fingerprint: :data:`BINS` low bytes in hex.

    Shingles are ``n_words`` words long. Null, empty and blank texts have the
    empty fingerprint; equal texts have equal ones.
    """
    def packed(bins: Column) -> Column:
        low = (1 << STORED_BITS) - 1
        return F.array_join(F.transform(_densified(bins), lambda v: F.substring(
            F.hex(v.bitwiseAND(F.lit(low)) + (low + 1)), 2, STORED_BITS // 4)), "")
    return _let(_shingles(F.coalesce(text, F.lit("")), n_words), lambda hashes: F.when(
        F.size(hashes) == 0, "").otherwise(_let(_bins(hashes), packed)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' shingle sets, 0 to 1.

    Stored bytes of different hashes agree by chance once in 256 times; that share
    is taken off. Two empty fingerprints are alike, an empty one and another not.
    """
    digits = rf"[0-9A-F]{{{STORED_BITS // 4}}}"
    same = F.size(F.filter(F.zip_with(F.regexp_extract_all(a, F.lit(digits), F.lit(0)),
                                      F.regexp_extract_all(b, F.lit(digits), F.lit(0)),
                                      lambda x, y: x == y), lambda equal: equal)) / F.lit(BINS)
    chance = 2.0 ** -STORED_BITS
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(
        F.greatest((same - chance) / (1 - chance), F.lit(0.0)))
