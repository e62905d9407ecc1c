"""Search of documents for passages of benchmark items.

All runs of ``window`` words of the items are searched for at once by shift
tables over pairs of words. At each step the pair that ends the current span
of the document tells how far the next possible end of a match is: for a pair
that no pattern holds, almost a whole pattern ahead, so most words are never
looked at. Where the shift is zero, the pair selects the patterns that end in
it, their first pair narrows these down, and the words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

#: ASCII characters other than letters and digits part words; A-Z counts as a-z.
_FOLD = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()
#: Bytes of item texts that one pass searches for. Their tables take about 150 times that in each Python worker.
SLICE = 4 << 20


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5) -> DataFrame:
    """Find the passages that each document shares with the items of a benchmark.

    ``docs`` needs ``text``; ``benchmark`` needs ``item_id`` and ``text``.
    Words are runs of ASCII letters and digits (A-Z as a-z) and of all
    characters beyond ASCII. A passage is ``window`` consecutive words of an
    item, or the whole item if it has fewer.

    Adds to the columns of ``docs`` (replacing those of the same names):
    ``n_words``; ``n_hit``, the words inside a passage; ``items``, the ids of
    the items whose passages occur, as strings in order; and ``contaminated``:
    there are hits, and they make up at least ``percent`` % of the words. A null
    or empty text has no words and no hits; items without words or with a null
    id are never found.

    A benchmark of more than ``SLICE`` bytes is searched for in several passes.
    Each is written before the next begins, so that only one slice of the
    benchmark is in memory at a time.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // SLICE) or 1
    carried = docs.select(F.struct("*").alias("row"), F.col("text").cast("binary").alias("text"), F.lit(None).cast("binary").alias("hits"), F.lit(None).cast("array<string>").alias("items"))
    for k in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).where("item_id IS NOT NULL AND text IS NOT NULL")
        items = tuple((str(i), bytes(t)) for i, t in part.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).collect())
        carried = (stored(carried, "benchmark-passes") if k else carried).mapInArrow(_search(items, window, last=k == passes - 1), carried.schema)
    n_words, n_hit = F.length("hits").cast("long"), F.length(F.replace(F.col("hits").cast("string"), F.lit("0"), F.lit(""))).cast("long")
    made = {"n_words": n_words, "n_hit": n_hit, "items": F.col("items"), "contaminated": (n_hit > 0) & (100 * n_hit >= percent * n_words)}
    return carried.select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c not in made), *(c.alias(n) for n, c in made.items()))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


class ShiftTable:
    """Patterns of one length, found in a list of words by skipping ahead."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple, int] = {}
        self.ends: dict[tuple, dict[tuple, dict[tuple, set[str]]]] = {}

    def add(self, pattern: tuple, item: str) -> None:
        block, length = self.block, self.length
        for end in range(block, length + 1):
            pair = pattern[end - block : end]
            self.shift[pair] = min(length - end, self.shift.get(pair, length))
        self.ends.setdefault(pattern[-block:], {}).setdefault(pattern[:block], {}).setdefault(pattern, set()).add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start of each occurrence, and the items it comes from."""
        length, block, shift, ends = self.length, self.block, self.shift.get, self.ends
        furthest, end, n = length - block + 1, length, len(words)
        while end <= n:
            pair = tuple(words[end - block : end])
            ahead = shift(pair, furthest)
            if not ahead:
                start = end - length
                patterns = ends[pair].get(tuple(words[start : start + block]))
                if patterns and (items := patterns.get(tuple(words[start:end]))):
                    yield start, items
                ahead = 1
            end += ahead


@lru_cache(maxsize=1)
def _tables(items: tuple[tuple[str, bytes], ...], window: int) -> list[ShiftTable]:
    """Kept by a Python worker for its later tasks."""
    tables: dict[int, ShiftTable] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            tables.setdefault(length, ShiftTable(length)).add(tuple(words[start : start + length]), item)
    return list(tables.values())


def _search(items: tuple[tuple[str, bytes], ...], window: int, last: bool):
    """Adds the words inside passages of ``items``, as a 0 or 1 for each word, and the items found; the last pass drops the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(items, window)
        for batch in batches:
            hits, found = [], []
            for text, before, names in zip(*(batch.column(c).to_pylist() for c in ("text", "hits", "items")), strict=True):
                words = words_of(text)
                flags = bytearray(before or b"0" * len(words))
                names = set(names or ())
                for table in tables:
                    for start, own in table.search(words):
                        flags[start : start + table.length] = b"1" * table.length
                        names |= own
                hits.append(bytes(flags))
                found.append(sorted(names))
            yield pa.record_batch([batch.column("row"), pa.nulls(len(hits), pa.binary()) if last else batch.column("text"), pa.array(hits, pa.binary()), pa.array(found, pa.list_(pa.string()))], names=batch.schema.names)

    return run
