"""Batches of texts in bounded parts, for Python code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def free_memory() -> None:
    """Give freed memory back to the machine; Spark keeps a worker process for later tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def parts(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most_bytes`` of text, or one row."""
    start = size = 0
    for i, value in enumerate(batch.column(column)):
        n = len(value.as_buffer()) if value.is_valid else 0
        if size and size + n > most_bytes:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    yield batch.slice(start)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of the rows that share ``key``, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()] if len(keys) else []
        for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
            if held and held[0].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of about a batch each, from batches sorted by ``key``; rows that share it stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and len(batch):
            more = batch.column(key).to_numpy() == held[-1].column(key)[-1].as_py()
            same = len(batch) if more.all() else int(more.argmin())
            held.append(batch.slice(0, same))
            batch = batch.slice(same)
            if len(batch):
                yield pa.Table.from_batches(held)
                held = []
        if len(batch):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def text_parts(texts: pd.Series, most_chars: int = 1 << 20) -> Iterator[list[str | None]]:
    """Cut a column so that each part holds about ``most_chars`` of text, or one row."""
    part, size = [], 0
    for text in texts:
        n = len(text or "")
        if size and size + n > most_chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += n
    if part:
        yield part
