"""Probabilities of texts under an n-gram model learned from the texts themselves.

The model holds every n-gram of the texts it learns from, so it grows with them
and no task could hold it whole. Texts are therefore gathered in *batches*. A
batch sends its distinct n-grams, as hashes, to the tasks that add up their
counts, and gets back the counts in the same order. From these it builds the
part of the automaton that its own texts can reach:

- Each n-gram is a state: the words that the next word's probability depends on.
- An arc for a word leads on and carries that word's probability.
- Where a state has no arc for a word, its failure arc leads to the state of one
  word less and carries the weight of backing off.

One pass over a text from left to right then adds up the logarithms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

#: Tokens of a batch, and n-grams whose counts one group adds up. Both bound what a task holds, and change no result.
BATCH, GROUP = 500_000, 1_000_000
#: Added to the count of each word, and to one more for all unknown words.
WORD_PRIOR = 0.1

# Numbers of the marks before and after a text in each batch. No word is white space, so neither are their names words.
_START, _END, _MARKS = 0, 1, (b" ", b"\n")
_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)


def score_texts(docs: DataFrame, learned: Column, order: int = 2, prior: float = 30.0) -> DataFrame:
    """The base-10 logarithm of each text's probability under an n-gram model of the texts where ``learned`` holds.

    ``docs`` needs ``doc_id`` and ``text``. Tokens are the runs of anything but
    ASCII white space, A-Z in lower case, and one end for each text. A null or
    empty text is just its end.

    The probability of a word after ``order - 1`` others is its share of what
    followed them, mixed with its probability after one less: the latter
    counts as ``prior`` more words. Each step of ``order`` above 2 adds about as
    much to shuffle as the texts hold. Without others it is
    ``(count + WORD_PRIOR) / (all + WORD_PRIOR * (distinct + 1))``, also for an
    unknown word, whose count is 0.

    Returns for each row ``doc_id``; ``n_tokens``; ``n_known``, the tokens that
    the model has learned; ``train_tokens``, the tokens it learned from;
    ``base_score``, from the probabilities of single words; and ``score``. A
    null in ``learned`` counts as false. Repeated rows count and score as often
    as they occur.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    source = docs.select(F.col("doc_id").cast("long"), F.coalesce(learned, F.lit(False)).alias("learned"), F.col("text").cast("binary").alias("text"))
    batches = stored(source.mapInArrow(_gather(BATCH), _BATCH_DDL), "text-batches")
    size = batches.agg(F.coalesce(F.sum(F.octet_length("tokens") / 4), F.lit(0)).alias("tokens"), F.coalesce(F.sum("n_learned"), F.lit(0)).alias("learned")).first()
    groups = int(size.tokens) // GROUP + 1

    sent = batches.select("batch", "words", "tokens", "learned").mapInArrow(_send(order, groups), "batch long, n int, part int, hashes binary, counts binary")
    counted = stored(sent.groupBy("n", "part").applyInArrow(_add_up, "batch long, n int, part int, distinct long, totals binary"), "n-gram-counts")
    distinct = counted.where("n = 1").groupBy("part").agg(F.max("distinct").alias("distinct")).agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0]

    answers = counted.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("n", "part", "totals"))).alias("answers"))
    answers = answers.select("batch", F.col("answers.n").alias("n"), F.col("answers.totals").alias("totals"))
    # The mark before each text is counted as a word, but isn't one.
    model = _Sizes(order, groups, prior, int(size.learned), max(distinct - 1, 0))
    return batches.drop("learned", "n_learned").join(answers, "batch").drop("batch").mapInArrow(_score(model), _SCORE_DDL)


_BATCH_DDL = "batch long, words binary, tokens binary, doc_ids array<long>, learned binary, n_learned long"
_SCORE_DDL = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class _Numbers(dict):
    """Numbers words in the order in which they are met."""

    def __init__(self) -> None:
        super().__init__((mark, i) for i, mark in enumerate(_MARKS))

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _gather(enough: int):
    """Texts as numbers of words, put together in batches of ``enough`` tokens that know the hash of each word."""
    names = ["batch", "words", "tokens", "doc_ids", "learned", "n_learned"]
    types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.int64()]

    def made(batch: int, numbers: _Numbers, texts: list[np.ndarray], ids: list, flags: list[bool]) -> pa.RecordBatch:
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
        known = sum(len(t) - 1 for t, own in zip(texts, flags, strict=True) if own)
        values = [batch, words.tobytes(), np.concatenate(texts).tobytes(), ids, bytes(flags), known]
        return pa.record_batch([pa.array([v], t) for v, t in zip(values, types, strict=True)], names=names)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = TaskContext.get().partitionId() << 32
        numbers, texts, ids, flags, size = _Numbers(), [], [], [], 0
        for part in rows:
            for doc_id, learned, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                words = text.lower().split() if text else []
                tokens = np.empty(len(words) + 2, np.int32)
                tokens[0], tokens[-1] = _START, _END
                tokens[1:-1] = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                texts.append(tokens)
                ids.append(doc_id)
                flags.append(learned)
                size += len(tokens)
                if size >= enough:
                    yield made(batch, numbers, texts, ids, flags)
                    batch += 1
                    numbers, texts, ids, flags, size = _Numbers(), [], [], [], 0
        if texts:
            yield made(batch, numbers, texts, ids, flags)

    return run


@dataclass(frozen=True)
class _Grams:
    """The distinct n-grams of one length in a batch, and which of them starts at each token (-1: none).

    An n-gram is given by the numbers of its first and its last n - 1 words
    among the shorter ones, and by its last word.
    """

    at: np.ndarray
    first: np.ndarray
    rest: np.ndarray
    last: np.ndarray

    def __len__(self) -> int:
        return len(self.last)


def _grams(tokens: np.ndarray, words: int, order: int) -> list[_Grams]:
    """The n-grams of lengths 1 to ``order``. None crosses the start of a text."""
    every = np.arange(words)
    levels = [_Grams(tokens.astype(np.int64), every, every, every)]
    for n in range(2, order + 1):
        shorter, last = levels[-1].at, tokens[n - 1 :]
        inside = (shorter[:-1] >= 0) & (last != _START)
        pairs, number = np.unique(shorter[:-1][inside] * words + last[inside], return_inverse=True)
        at, rest = np.full(len(last), -1, np.int64), np.empty(len(pairs), np.int64)
        at[inside] = number
        rest[number] = shorter[1:][inside]
        levels.append(_Grams(at, pairs // words, rest, pairs % words))
    return levels


def _by_part(levels: list[_Grams], words: np.ndarray, groups: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length the n-grams' hashes, their order by part, and where each part ends in it."""
    hashes = words
    for n, grams in enumerate(levels, 1):
        if n > 1:
            hashes = (hashes[grams.first] * _FACTOR + words[grams.last]) * _MIX
            hashes ^= hashes >> np.uint64(31)
        part = (hashes % np.uint64(groups)).astype(np.int64)
        yield hashes, np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=groups))


def _unpacked(words: bytes, tokens: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(words, np.uint64), np.frombuffer(tokens, np.int32)


def _send(order: int, groups: int):
    """The distinct n-grams of each batch, with their counts in the texts to learn from."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows:
            for batch, word_bytes, token_bytes, flags in zip(*(part.column(c) for c in ("batch", "words", "tokens", "learned")), strict=True):
                words, tokens = _unpacked(word_bytes.as_py(), token_bytes.as_py())
                learned = np.frombuffer(flags.as_py(), np.bool_)[np.cumsum(tokens == _START) - 1]
                levels = _grams(tokens, len(words), order)
                for n, (grams, (hashes, by_part, ends)) in enumerate(zip(levels, _by_part(levels, words, groups), strict=True), 1):
                    own = grams.at[(grams.at >= 0) & learned[: len(grams.at)]]
                    counts = np.bincount(own, minlength=len(grams)).astype(np.int32)
                    filled = np.flatnonzero(np.diff(ends, prepend=0))
                    cuts = [by_part[a:b] for a, b in zip(np.concatenate(([0], ends[:-1]))[filled], ends[filled], strict=True)]
                    columns = [pa.array([batch.as_py()] * len(cuts), pa.int64()), pa.array([n] * len(cuts), pa.int32()), pa.array(filled, pa.int32())]
                    columns += [pa.array([values[cut].tobytes() for cut in cuts], pa.binary()) for values in (hashes, counts)]
                    yield pa.record_batch(columns, names=["batch", "n", "part", "hashes", "counts"])

    return run


def _add_up(rows: pa.Table) -> pa.Table:
    """Total counts of the n-grams that each batch has sent, in its order, and how many of all have been learned."""
    sent = [np.frombuffer(h, np.uint64) for h in rows["hashes"].to_pylist()]
    known, at = np.unique(np.concatenate(sent), return_inverse=True)
    counts = np.concatenate([np.frombuffer(c, np.int32) for c in rows["counts"].to_pylist()])
    totals = np.bincount(at, weights=counts, minlength=len(known)).astype(np.int64)
    own = np.split(totals[at], np.cumsum([len(s) for s in sent])[:-1])
    distinct = pa.array([int((totals > 0).sum())] * len(own), pa.int64())
    return pa.table([rows["batch"], rows["n"], rows["part"], distinct, pa.array([t.tobytes() for t in own], pa.binary())], names=["batch", "n", "part", "distinct", "totals"])


@dataclass(frozen=True)
class _Sizes:
    order: int
    groups: int
    prior: float
    tokens: int
    distinct: int


class Automaton:
    """States for the n-grams of a batch, with the arcs that its texts can take."""

    def __init__(self, levels: list[_Grams], totals: list[np.ndarray], model: _Sizes) -> None:
        self.words = len(levels[0])
        self.single = (totals[0] + WORD_PRIOR) / (model.tokens + WORD_PRIOR * (model.distinct + 1))
        # State 0 has no words behind it; the n-grams follow, shorter ones first.
        starts = np.concatenate(([1], 1 + np.cumsum([len(g) for g in levels])))
        chance, before = self.single, np.zeros(self.words, np.int64)
        keys, gains, targets, back, lower = [], [], [], [np.zeros(1)], [np.zeros(1, np.int64)]
        for n, (grams, total) in enumerate(zip(levels, totals, strict=True), 1):
            if n > 1:
                chance = (total + model.prior * chance[grams.rest]) / (totals[n - 2][grams.first] + model.prior)
                before = starts[n - 2] + grams.first
            shorter = starts[n - 2] + grams.rest if n > 1 else np.zeros(self.words, np.int64)
            known = total > 0 if n > 1 else np.ones(self.words, bool)
            keys.append((before * self.words + grams.last)[known])
            gains.append(np.log10(chance[known]))
            targets.append((np.where(total > 0, starts[n - 1] + np.arange(len(grams)), shorter) if n < model.order else shorter)[known])
            if n < model.order:
                back.append(np.log10(model.prior / (total + model.prior)))
                lower.append(shorter)
        self.arcs = dict(zip(np.concatenate(keys).tolist(), zip(np.concatenate(gains).tolist(), np.concatenate(targets).tolist(), strict=True), strict=True))
        self.back, self.lower = np.concatenate(back).tolist(), np.concatenate(lower).tolist()

    def score(self, tokens: list[int]) -> float:
        """Sum of the logarithms of the tokens after the first, which is the mark before the text."""
        words, arc_of, back, lower = self.words, self.arcs.get, self.back, self.lower
        state, total = 1 + _START, 0.0
        for word in tokens[1:]:
            while (arc := arc_of(state * words + word)) is None:
                total += back[state]
                state = lower[state]
            gain, state = arc
            total += gain
        return total


def _score(model: _Sizes):
    def one(words: np.ndarray, tokens: np.ndarray, lengths: list[int], answers: list[bytes]) -> tuple[np.ndarray, ...]:
        levels, totals = _grams(tokens, len(words), model.order), []
        for n, (_, by_part, _) in enumerate(_by_part(levels, words, model.groups), 1):
            counts = np.concatenate([np.frombuffer(a, np.int64) for a, length in zip(answers, lengths, strict=True) if length == n] or [np.zeros(0, np.int64)])
            total = np.empty_like(counts)
            total[by_part] = counts
            totals.append(total)
        automaton = Automaton(levels, totals, model)
        starts = np.flatnonzero(tokens == _START)
        plain = np.where(tokens == _START, 0.0, np.log10(automaton.single)[tokens])
        known = np.where(tokens == _START, 0, totals[0][tokens] > 0)
        texts = np.split(tokens, starts[1:])
        scores = np.fromiter((automaton.score(t.tolist()) for t in texts), np.float64, len(texts))
        return np.diff(starts, append=len(tokens)) - 1, np.add.reduceat(known, starts), np.add.reduceat(plain, starts), scores

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows:
            for row in range(part.num_rows):
                values = {name: part.column(name)[row].as_py() for name in ("words", "tokens", "doc_ids", "n", "totals")}
                n_tokens, n_known, plain, scores = one(*_unpacked(values["words"], values["tokens"]), values["n"], values["totals"])
                learned = np.full(len(scores), model.tokens)
                columns = [pa.array(values["doc_ids"], pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(learned, pa.int64()), pa.array(plain), pa.array(scores)]
                yield pa.record_batch(columns, names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run
