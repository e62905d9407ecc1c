"""Words of a text and hashes of runs of words, shared by the operators that run in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from sys import getsizeof

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes that a dictionary takes for an entry besides the key and the value.
_ENTRY = 100
_BASE = 0x9E3779B97F4A7C13
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, size: int, base: int = _BASE) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words; empty if there are fewer words.

    A run's hash is a polynomial in ``base`` over its word hashes. It is put
    together from runs whose sizes are powers of two, so the cost per word
    grows with the logarithm of ``size``.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return hashes[:0]
    total, done = np.zeros(count, np.uint64), 0
    block, width = hashes, 1
    while True:
        if size & width:
            total += np.uint64(pow(base, done, 1 << 64)) * block[done : done + count]
            done += width
        if done == size:
            break
        block = block[:-width] + np.uint64(pow(base, width, 1 << 64)) * block[width:]
        width *= 2
    total ^= total >> np.uint64(32)
    total *= _MIX
    return total ^ (total >> np.uint64(29))


class Remembered(dict):
    """Results worked out before, as long as keys and results take at most ``limit`` bytes together."""

    def __init__(self, limit: int) -> None:
        super().__init__()
        self.room = limit

    def keep[K, V](self, key: K, value: V) -> V:
        size = getsizeof(key) + getsizeof(value) + _ENTRY
        if size <= self.room:
            self.room -= size
            self[key] = value
        return value


def text_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    """A key that finds a document again after a shuffle; exact repeats of a row share it."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def batched(schema: pa.Schema, rows: Iterator[tuple], limit: int = 200_000) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``limit`` values from tuples of equally long arrays."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[0])
        if size >= limit:
            yield _joined(schema, held)
            held, size = [], 0
    if held:
        yield _joined(schema, held)


def _joined(schema: pa.Schema, held: list[tuple]) -> pa.RecordBatch:
    columns = [np.concatenate(part) for part in zip(*held, strict=True)]
    return pa.record_batch([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def per_document(make: Callable[..., tuple | None], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that calls ``make`` on each row and joins the arrays it returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if (made := make(*row)) is not None:
                        yield made

        return batched(schema, rows())

    return run
