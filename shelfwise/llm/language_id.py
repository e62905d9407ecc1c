"""Language identification by known words, with character n-grams for the others.

A word that the training texts hold scores by its frequency in each language.
A word they don't hold is looked at through its n-grams, the longest first:
the first length of which any is known decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

#: Prediction for a text without letters.
UNDETERMINED = "und"
#: Lengths of n-grams, in the order in which they are tried. A word's ends count as a character.
GRAMS = (5, 4, 3, 2, 1)

# Letters with the marks that combine with them, such as the vowel signs of Hindi. Number signs are no letters.
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Most unseen words that a task remembers, and the most bytes that their scores take.
_SPARE, _SPARE_BYTES = 200_000, 64 << 20


@dataclass(frozen=True)
class Scores:
    """Logarithms of the smoothed frequencies of entries in each language.

    Only the languages that an entry occurs in are held, so the size doesn't
    grow with entries times languages. Entry ``i`` has the places ``starts[i]``
    to ``starts[i + 1]`` of ``langs`` and ``gains``, which are added to the
    scores of an ``absent`` entry.
    """

    starts: np.ndarray
    langs: np.ndarray
    gains: np.ndarray
    absent: np.ndarray

    def total(self, entries: np.ndarray) -> np.ndarray:
        """The sum of the entries' scores in each language."""
        ends = self.starts[entries + 1]
        sizes = ends - self.starts[entries]
        at = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        return len(entries) * self.absent + np.bincount(self.langs[at], self.gains[at], len(self.absent))


@dataclass(frozen=True)
class LanguageModel:
    """Known words and n-grams with their numbers, and the scores of each number."""

    languages: list[str]
    words: dict[str, int]
    word_scores: Scores
    grams: dict[str, int]
    gram_scores: Scores


def fit_languages(labelled: DataFrame, texts_per_language: int = 5_000, words: int = 200_000, grams: int = 200_000) -> LanguageModel:
    """Learn a model from ``text`` and ``lang`` of the labelled documents.

    Rows with a null in either are left out. Of a language with more than
    ``texts_per_language`` different texts, about that many are taken, chosen by
    their hash; repeated texts count once throughout. The model keeps the most frequent
    ``words`` and ``grams``, which bounds its size.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    different = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    rate = F.coalesce(*(F.when(F.col("lang") == lang, min(1.0, texts_per_language / n)) for lang, n in different.items()), F.lit(0.0))
    chosen = labelled.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) < rate * (1 << 30))
    texts = chosen.select("lang", "text").dropDuplicates()
    counts = stored(texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = sorted(different)
    known = _most_frequent(counts, words)
    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    pieces = known.repartition("word").select(F.explode("by").alias("lang", "n"), "word").select("lang", "n", F.explode(F.flatten(F.array(*(_grams_of(padded, size) for size in GRAMS)))).alias("word"))
    return LanguageModel(languages, *_scores(known, languages), *_scores(_most_frequent(pieces, grams), languages))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the language of each text as ``lang_pred`` and the share of belief in it, 0 to 1, as ``lang_score``.

    Only ``text`` is looked at, the whole of it. Columns of these names are
    replaced; the others pass through. A null text, or one without a letter, is
    ``und`` with a score of 0. Of equally likely languages, the first by name
    is taken. A model that has learned no language predicts ``und``.
    """
    carried = docs.select(F.struct("*").alias("row"), "text")
    made = carried.mapInArrow(_predict(model), carried.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema)
    added = ("lang_pred", "lang_score")
    return made.select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c not in added), *added)


def _grams_of(word: Column, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.length(word) - size + 1)
    return F.when(F.length(word) >= size, F.transform(starts, lambda i: F.substr(word, i, F.lit(size)))).otherwise(F.array().cast("array<string>"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            counts.setdefault(lang, Counter()).update(_WORD.findall(text.lower()))
        rows = [(lang, word, n) for lang, own in counts.items() for word, n in own.items()]
        langs, words, n = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.record_batch([pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(n, pa.int64())], names=["lang", "word", "n"])


def _most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The most frequent entries with their counts by language."""
    sums = counts.groupBy("word", "lang").agg(F.sum("n").alias("n"))
    each = sums.groupBy("word").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    return stored(each.orderBy(F.desc("total"), "word").limit(limit), "frequent-entries")


def _scores(entries: DataFrame, languages: list[str]) -> tuple[dict[str, int], Scores]:
    """The number of each entry, and the scores of all. Half an occurrence is added to each count."""
    rows = entries.select("word", "by").collect()
    number = {lang: i for i, lang in enumerate(languages)}
    langs = np.array([number[lang] for r in rows for lang in r.by], np.int32)
    counts = np.array([n for r in rows for n in r.by.values()], np.float64)
    starts = np.cumsum([0, *(len(r.by) for r in rows)])
    totals = np.bincount(langs, counts, len(languages)) + 0.5 * len(rows) + 1
    return {r.word: i for i, r in enumerate(rows)}, Scores(starts, langs, np.log(2 * counts + 1), np.log(0.5 / totals))


class _Scorer(dict):
    """Number of each word; scores of unseen words are worked out when met and kept for a while."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__(model.words)
        self.model, self.known = model, len(model.words)
        self.unseen = np.zeros((min(_SPARE, _SPARE_BYTES // (8 * max(1, len(model.languages)))), len(model.languages)))
        self.next = self.known

    def __missing__(self, word: str) -> int:
        row, self[word] = self.next, self.next
        self.unseen[row - self.known] = self._by_grams(f" {word} ")
        self.next += 1
        return row

    def _by_grams(self, word: str) -> np.ndarray:
        for size in GRAMS:
            if found := [g for i in range(len(word) - size + 1) if (g := self.model.grams.get(word[i : i + size])) is not None]:
                return self.model.gram_scores.total(np.array(found)) / len(found)
        return np.zeros(len(self.model.languages))

    def of(self, words: list[str]) -> np.ndarray:
        room = len(self.unseen)
        if self.next - self.known + len(words) > room:
            self.clear()
            self.__init__(self.model)
            if len(words) > room:
                return sum(self.of(words[i : i + room]) for i in range(0, len(words), room))
        found = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        known = found < self.known
        return self.model.word_scores.total(found[known]) + self.unseen[found[~known] - self.known].sum(axis=0)


def _predict(model: LanguageModel):
    def one(scorer: _Scorer, text: str | None) -> tuple[str, float]:
        words = _WORD.findall(text.lower()) if text else []
        if not words or not model.languages:
            return UNDETERMINED, 0.0
        score = scorer.of(words)
        best = int(score.argmax())
        return model.languages[best], float(1 / np.exp(score - score[best]).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in batches:
            made = [one(scorer, text) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("row"), pa.array([m[0] for m in made], pa.string()), pa.array([m[1] for m in made], pa.float64())], names=["row", "lang_pred", "lang_score"])

    return run
