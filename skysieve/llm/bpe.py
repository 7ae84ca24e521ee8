"""Encode texts to BPE token ids and decode them, long unsplit words included.

White space always ends a word here, and the tokenizer cuts words further, for
example before a comma. Each distinct piece is encoded once per worker and
looked up afterwards; texts are split and put together again as whole Arrow
columns. A word too long for that (text without
any break) is encoded as a tree: pieces are encoded in parallel, then
neighbours are joined level by level. At a join, a window of tokens from both
sides is encoded anew and grown until its first token equals the left side's
and its last token the right side's. Every adjacent token pair then comes
from an encoding of its own text, which makes the joined sequence the encoding
of the whole word.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit
from tokenizers.pre_tokenizers import Sequence as Steps

from skysieve.llm.arrow import free_memory, parts
from skysieve.llm.tables import documents


_NO_IDS = pa.array([], pa.list_(pa.int32()))


class BpeCodec:
    """A tokenizer that drops white space, ready for whole texts of any length.

    ``spec`` is the tokenizer's JSON. Words above ``piece_chars`` go through the
    tree; at most ``cached_words`` words and pieces are remembered.
    """

    def __init__(self, spec: str, piece_chars: int = 2048, cached_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spec = spec
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {token.content: i for i, token in added.items()}
        self.added_pattern = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")
        self.piece_chars, self.cached_words = piece_chars, cached_words
        self.words, self.ids = pa.array([""]), pa.array([[]], _NO_IDS.type)
        self.tokens = np.array([self.tokenizer.id_to_token(i) for i in range(
            self.tokenizer.get_vocab_size(with_added_tokens=True))], object)
        self.cut, suffix = _cut_pattern(json.loads(spec))
        if self.cut:
            self.ends_piece = np.array([t.endswith(suffix) for t in self.tokens])
            self.piece_encoder = Tokenizer(self.tokenizer.model)
            self.piece_encoder.pre_tokenizer = Steps([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        both, one = self._encode_words(["ab ab", "ab"])
        if both != one + one or self.tokenizer.decode(both) != self.decode(np.array(both)):
            raise ValueError("this tokenizer keeps white space or has a decoder of its own")

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for null or empty texts."""
        ids = self.encode_column(pa.array(texts, pa.string()))
        return [ids.values.to_numpy()[a:b] for a, b in pairwise(ids.offsets.to_pylist())]

    def encode_column(self, texts: pa.StringArray) -> pa.ListArray:
        """Token ids of each text; none for null or empty texts."""
        return _joined(pc.ascii_split_whitespace(texts.fill_null("")), self._word_ids)

    def _word_ids(self, words: pa.StringArray) -> pa.ListArray:
        """Token ids of words; plain ones are looked up by the pieces that the tokenizer cuts them into."""
        if self.cut:
            pieces = pc.replace_substring_regex(pc.utf8_lower(words), self.cut, r"\0 ")
            words = pc.if_else(self._is_plain(words), pieces, words)
        return _joined(pc.ascii_split_whitespace(words), self._looked_up)

    def _is_plain(self, words: pa.StringArray) -> pa.BooleanArray:
        """Which words are printable ASCII and Latin-1 letters only, which normalizing just lower-cases."""
        if not self.cut:
            return pa.repeat(False, len(words))
        plain = pc.match_substring_regex(words, r"^[!-~À-ÖØ-öø-ÿ]+$")
        for token in self.added:
            plain = pc.and_not(plain, pc.match_substring(words, token))
        return plain

    def _looked_up(self, words: pa.StringArray) -> pa.ListArray:
        """Token ids of distinct words or pieces, of which only new ones are encoded."""
        at = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy().copy()
        new = words.filter(at < 0)
        if len(self.words) + len(new) > self.cached_words:  # keep what these texts need
            self.words, self.ids = words.filter(at >= 0), self.ids.take(at[at >= 0])
            at[at >= 0] = np.arange(len(self.words))
        at[at < 0] = len(self.words) + np.arange(len(new))
        if len(new):
            self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, self._encode_new(new)])
        return self.ids.take(at)

    def _encode_new(self, words: pa.StringArray) -> pa.ListArray:
        """Encode plain pieces many at a time, other words one by one, and long ones as trees."""
        long = pc.greater(pc.utf8_length(words), self.piece_chars).to_numpy(zero_copy_only=False)
        plain = self._is_plain(words).to_numpy(zero_copy_only=False) & ~long
        done = [_NO_IDS]
        for some in _strings(words.filter(plain)):
            ids = np.array(self.piece_encoder.encode(" ".join(some)).ids, np.int32)
            ends = np.flatnonzero(self.ends_piece[ids]) + 1
            done.append(pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), ids))
        done += [pa.array(self._encode_words(some), _NO_IDS.type) for some in _strings(words.filter(~plain & ~long))]
        done += [pa.array(map(self.encode_unsplit, some), _NO_IDS.type) for some in _strings(words.filter(long))]
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain & ~long), np.flatnonzero(long)])
        return pa.concat_arrays(done).take(np.argsort(order))

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' text, special tokens included."""
        return " ".join(self.tokens[ids].tolist())

    @cached_property
    def word_end(self) -> Tokenizer:
        """Encodes a part of one word that holds the word's end."""
        return self._bare({})

    @cached_property
    def word_inside(self) -> Tokenizer:
        """Encodes a part of one word before its end."""
        return self._bare({"end_of_word_suffix": None})

    def _bare(self, model: dict) -> Tokenizer:
        spec = json.loads(self.spec)
        return Tokenizer.from_str(json.dumps(spec | {
            "added_tokens": [], "normalizer": None, "pre_tokenizer": None, "post_processor": None,
            "truncation": None, "padding": None, "model": spec["model"] | model}))

    def encode_unsplit(self, text: str) -> list[int]:
        """Encode a long run without white space; equal to encoding it at once."""
        ids, at = [], 0
        for found in chain(self.added_pattern.finditer(text), [None]):
            ordinary = text[at:found.start() if found else None]
            if ordinary:
                ordinary = self.tokenizer.normalizer.normalize_str(ordinary)
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(ordinary):
                    ids += self._encode_word(word)
            if found:
                ids.append(self.added[found[0]])
                at = found.end()
        return ids

    def _encode_word(self, word: str) -> list[int]:
        starts = range(0, len(word), self.piece_chars)
        pieces = [word[i:i + self.piece_chars] for i in starts]
        runs = [list(zip(e.ids, (b - a for a, b in e.offsets), strict=True)) for e in
                self.word_inside.encode_batch(pieces[:-1]) + self.word_end.encode_batch(pieces[-1:])]
        at = list(starts)
        while len(runs) > 1:
            joined = [self._join(word, at[i + 1], runs[i], runs[i + 1], i + 2 == len(runs))
                      for i in range(0, len(runs) - 1, 2)]
            runs, at = joined + runs[len(joined) * 2:], at[::2]
        return [token for token, _ in runs[0]]

    def _join(self, word: str, seam: int, left: list, right: list, ends_word: bool) -> list:
        """Join two runs of (token id, characters) that meet at ``seam``."""
        size = 4
        while True:
            a, b = left[-size:], right[:size]
            all_left, all_right = len(a) == len(left), len(b) == len(right)
            begin = seam - sum(n for _, n in a)
            text = word[begin:seam + sum(n for _, n in b)]
            made = (self.word_end if ends_word and all_right else self.word_inside).encode(text)
            window = list(zip(made.ids, (e - s for s, e in made.offsets), strict=True))
            if (all_left or window[0] == a[0]) and (all_right or window[-1] == b[-1]):
                return left[:-size] + window + right[size:]
            size *= 2


def _strings(words: pa.StringArray) -> Iterator[list[str]]:
    """The words in lists of up to 1,000."""
    for start in range(0, len(words), 1000):
        yield words.slice(start, 1000).to_numpy(zero_copy_only=False).tolist()


def _joined(words: pa.ListArray, ids_of: Callable[[pa.StringArray], pa.ListArray]) -> pa.ListArray:
    """The ids of each list of words, one after another; ``ids_of`` sees every distinct word once."""
    coded = words.values.dictionary_encode()
    ids = ids_of(coded.dictionary).take(coded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _cut_pattern(spec: dict) -> tuple[str | None, str]:
    """The pattern whose matches are a word's pieces, and what ends each piece's last token.

    No pattern is returned unless lower-casing and these cuts are all that happens to plain words.
    """
    normalizers = (spec["normalizer"] or {}).get("normalizers", [])
    steps, suffix = (spec["pre_tokenizer"] or {}).get("pretokenizers", []), spec["model"].get("end_of_word_suffix")
    known = (suffix and all(byte + suffix in spec["model"]["vocab"] for byte in ByteLevel.alphabet())
             and [n["type"] for n in normalizers] == ["NFC", "Replace", "Lowercase"]
             and normalizers[1]["pattern"] == {"Regex": r"\s+"} and [p["type"] for p in steps] == ["Split", "ByteLevel"]
             and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
             and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"])
    return (steps[0]["pattern"].get("Regex") if known else None), suffix


@lru_cache(maxsize=1)
def _codec(spec: str) -> BpeCodec:
    return BpeCodec(spec)


def encode_documents(docs: DataFrame, tokenizer_json: str, keep: Sequence[str] = ("doc_id",),
                     decoded: bool = False, then: tuple[Callable, str] | None = None) -> DataFrame:
    """Token ids of each row's ``text``.

    Returns the ``keep`` columns, ``ids`` and, if asked for, ``decoded``: the text
    decoded from the ids. Null and empty texts give an empty array and an empty
    string; repeated rows are encoded each. Columns of ``docs`` that are not kept
    are ignored, whatever their names. ``then`` is a function over all batches of a
    partition and the schema of what it returns instead; it runs in the same process,
    so that the ids need not be passed on to another one.
    """
    fields = [docs.schema[c] for c in keep] + [StructField("ids", ArrayType(IntegerType(), False), False)]
    fields += [StructField("decoded", StringType(), False)] * decoded
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            for part in parts(batch, "_text", 4 << 20):
                ids = codec.encode_column(part.column("_text"))
                out = {c: part.column(c) for c in keep} | {"ids": ids}
                if decoded:
                    values = ids.values.to_numpy()
                    out["decoded"] = pa.array((codec.decode(values[a:b]) for a, b in pairwise(ids.offsets.to_pylist())),
                                              pa.string())
                yield pa.RecordBatch.from_pydict(out)
        free_memory()

    step, schema = then or (iter, StructType(fields))
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(lambda batches: step(run(batches)), schema)


def read_tokenizer(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """The JSON of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    coded = encode_documents(documents(spark, tables_dir), read_tokenizer(), decoded=True)
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
