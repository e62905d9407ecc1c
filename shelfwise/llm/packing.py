"""Packing of tokenized documents into training sequences of one length.

Each task keeps a fixed number of open windows. A document goes to the window
it fills best; if it fits none, the fullest window is closed. What is left
open at the end is merged, first in the task and then between tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.storage import stored
from shelfwise.llm.words import Remembered

#: Bytes of words and their ids that a Python worker remembers.
REMEMBERED = 200 << 20
#: Tasks whose last open windows are merged by one task.
MERGED = 256

_ID = 4  # bytes of a token id
_LETTERS = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, open_windows: int = 32, slack: int = 16) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``size`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; a null or empty text is just its end
    token. ``tokenizer`` is the content of a ``tokenizers`` JSON file whose
    tokenizer lower-cases, drops white space and splits letters from marks, so
    that a word's ids don't depend on its neighbours. ``end_id`` follows each
    document.

    A document is cut where it is longer than a sequence, and where the window
    to be closed still lacks more than ``slack`` tokens. The last window of all
    is cut into powers of two, which need no padding.

    Returns a row for each piece of a document: ``doc_id``; ``start``, the
    document's tokens before it; ``length``; ``ids``, its token ids as
    little-endian 32-bit integers; ``doc_tokens``, the document's tokens with
    the end token; ``sequence_id``; and ``offset``, the tokens before it in the
    sequence. ``size`` must be a power of two.
    """
    if size & (size - 1):
        raise ValueError("size must be a power of two")
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    packed = stored(source.mapInArrow(_pack(tokenizer, end_id, size, open_windows, slack), f"{_SCHEMA}, task long"), "packed-pieces")
    merged = packed.where("task IS NOT NULL").groupBy(F.floor(F.col("task") / MERGED).alias("tasks")).applyInArrow(_merge(size), _SCHEMA)
    return packed.where("task IS NULL").drop("task").union(merged)


class WordIds(Remembered):
    """Token ids of words as bytes, worked out when first asked for."""

    def __init__(self, tokenizer: str) -> None:
        super().__init__(REMEMBERED)
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        # byte-level vocabularies write bytes that don't print as characters from 256 on
        hidden = count(256)
        self.names = {b: b if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else next(hidden) for b in range(256)}

    def __missing__(self, word: bytes) -> bytes:
        plain = _LETTERS.fullmatch(word.decode())
        if plain is None:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        elif (letters := plain[1].lower().encode()) != word:
            made = self[letters] + (self[plain[2].encode()] if plain[2] else b"")
            return self.keep(word, made)
        else:
            ids = [t.id for t in self.model.tokenize(letters.decode("latin-1").translate(self.names))]
        return self.keep(word, b"".join(i.to_bytes(_ID, "little") for i in ids))

    def of(self, text: bytes | None) -> bytes:
        return b"".join(map(self.__getitem__, text.split())) if text else b""


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """Kept by a Python worker for its later tasks."""
    return WordIds(tokenizer)


class Windows:
    """Open windows of pieces (doc_id, start, ids, doc_tokens); yields the closed ones."""

    def __init__(self, size: int, limit: int, slack: int) -> None:
        self.size, self.limit, self.slack = size * _ID, limit, slack * _ID
        self.open: list[list] = []  # [bytes in use, pieces]

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[tuple]]:
        total, start = len(ids) // _ID, 0
        while start < len(ids):
            rest = len(ids) - start
            window = None
            if rest < self.size:
                window = min((w for w in self.open if w[0] + rest <= self.size), key=lambda w: self.size - w[0], default=None)
                if window is None and len(self.open) == self.limit:
                    window = max(self.open, key=lambda w: w[0])
                    if self.size - window[0] <= self.slack:
                        self.open.remove(window)
                        yield window[1]
                        window = None
            if window is None:
                self.open.append(window := [0, []])
            part = ids[start : start + self.size - window[0]]
            window[1].append((doc_id, start // _ID, part, total))
            window[0] += len(part)
            start += len(part)
            if window[0] == self.size:
                self.open.remove(window)
                yield window[1]


def refill(pieces: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    """The pieces one after the other, cut into full windows; only the last may be shorter."""
    window, used = [], 0
    for doc_id, start, ids, total in pieces:
        at = 0
        while at < len(ids):
            part = ids[at : at + size * _ID - used]
            window.append((doc_id, start + at // _ID, part, total))
            used += len(part)
            at += len(part)
            if used == size * _ID:
                yield window
                window, used = [], 0
    if window:
        yield window


def _rows(window: list[tuple], sequence: int) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, ids, total in window:
        yield doc_id, start, len(ids) // _ID, ids, total, sequence, offset
        offset += len(ids) // _ID


_FIELDS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _pack(tokenizer: str, end_id: int, size: int, open_windows: int, slack: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = _word_ids(tokenizer), end_id.to_bytes(_ID, "little")
        windows, task = Windows(size, open_windows, slack), TaskContext.get().partitionId()
        ids = count(task << 32)
        schema = _FIELDS.append(pa.field("task", pa.int64()))

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

        rows: list[tuple] = []
        for texts in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in texts.columns), strict=True):
                for window in windows.add(doc_id, words.of(text) + end):
                    rows += ((*r, None) for r in _rows(window, next(ids)))
                    if len(rows) >= 2000:
                        yield batch(rows)
                        rows = []
        for window in refill((piece for _, pieces in windows.open for piece in pieces), size):
            full = sum(len(p[2]) for p in window) == size * _ID
            rows += ((*r, None if full else task) for r in _rows(window, next(ids)))
        if rows:
            yield batch(rows)

    return run


def _merge(size: int):
    """Fills windows from what single tasks left over, and cuts the last into powers of two."""

    def run(key: tuple[pa.Scalar], left: pa.Table) -> pa.Table:
        ids = count((1 << 62) + (int(key[0].as_py()) << 32))
        pieces = left.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).select(["doc_id", "start", "ids", "doc_tokens"]).to_pydict()
        rows: list[tuple] = []
        for window in refill(zip(*pieces.values(), strict=True), size):
            used = sum(len(p[2]) for p in window) // _ID
            while used:
                power = 1 << (used.bit_length() - 1)
                first, *others = refill(iter(window), power)
                rows += _rows(first, next(ids))
                window, used = [p for w in others for p in w], used - power
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _FIELDS.types, strict=True)], schema=_FIELDS)

    return run
