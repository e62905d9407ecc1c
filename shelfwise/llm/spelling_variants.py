"""Words that differ by one letter, and the usual form of each.

Two words are *near* if inserting, deleting or replacing one letter turns one
into the other. Both then start and end alike around the place of the edit. So
words are grouped by a start and an end, with a free middle where the edit may
lie: first by either half of the word, and by ever shorter middles where a
group is too large. With a middle of one letter a group is bounded by the
alphabet, whatever the words.

Within a group the middles are scanned in sorted order, against each word in
turn. Rows of the edit matrix are kept up to the letters that neighbours in the
list share, and a range whose shared letters need two edits is skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

#: Words in a group. With one free letter a group has at most 95 + 95 * 95 of the letters that make words.
GROUP = 10_000
#: Distinct words that a task counts before it passes them on.
_HELD = 500_000

# A-Z, a-z and U+00C0 to U+00FF in UTF-8.
_LETTERS = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\xBF])+")
_KEY = ["length", "start", "end"]


def spelling_variants(docs: DataFrame, letters: int = 5, times: int = 3, ratio: int = 2) -> DataFrame:
    """``usual_forms`` of the words in ``docs`` (``text``) with ``letters`` letters or more that occur ``times`` times or more."""
    return usual_forms(count_words(docs).where((F.char_length("word") >= letters) & (F.col("n") >= times)), ratio)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and its number ``n`` of occurrences in the whole texts of ``docs`` (``text``).

    A word is a run of Latin letters (A-Z, a-z, U+00C0 to U+00FF). Only A-Z are
    put in lower case. Null texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(_LETTERS.findall(text.as_py().lower()))
                if len(counts) >= _HELD:
                    yield _columns(list(counts), list(counts.values()))
                    counts.clear()
        yield _columns(list(counts), list(counts.values()))

    texts = docs.where("text IS NOT NULL").select(F.col("text").cast("binary"))
    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).select(F.col("word").cast("string"), "n")


def _columns(words: list[bytes], counts: list[int]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], names=["word", "n"])


def usual_forms(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Each word's usual form: the most frequent near word, if it is ``ratio`` times as frequent or more.

    ``words`` has distinct ``word`` and ``n``, as ``count_words`` returns them;
    ``ratio`` is 2 or more. Of equally frequent near words the first in
    code-point order is taken. Rows with a null are left out.

    Returns ``word``, ``form`` (null if none), ``root`` (the last form when forms
    of forms are followed, the word itself if it has none), ``n``, ``n_near``
    (the number of near words) and ``form_n`` (the form's ``n``).
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    words = stored(words.select("word", F.col("n").cast("long").alias("n")).dropna(), "words")
    found = _grouped(words).repartition(*_KEY).sortWithinPartitions(*_KEY, "middle").mapInArrow(_scan, "word string, n_near long, form_n long, form string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form")).alias("best"))
    enough = -F.col("best.order") >= ratio * F.col("n")
    joined = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.order")).alias("form_n"))
    joined = stored(joined, "word-forms")
    roots = _last(joined.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _grouped(words: DataFrame) -> DataFrame:
    """Words once for each group: the ``start`` and ``end`` that the group shares, and their own ``middle``.

    Groups compare words of one ``length`` with each other and with words that
    are a letter longer. The middle of the former has ``width`` letters.
    """
    longer = F.explode(F.array(F.lit(0), F.lit(1)))
    rows = words.select(F.char_length("word").alias("letters"), F.lit("").alias("start"), F.lit("").alias("end"), F.col("word").alias("middle"), "n", longer.alias("longer"))
    rows = rows.select((F.col("letters") - F.col("longer")).alias("length"), "start", "end", "middle", "n", (F.col("letters") - F.col("longer")).alias("width"), "longer")
    ready = None
    while True:
        rows = stored(_halved(rows), "word-groups")
        large = stored(rows.where("width > 1").groupBy(*_KEY).count().where(F.col("count") > GROUP).select(*_KEY), "large-word-groups")
        if large.isEmpty():
            return rows if ready is None else ready.union(rows)
        done = rows.join(large, _KEY, "left_anti").select(rows.columns)
        ready = done if ready is None else ready.union(done)
        rows = rows.join(large, _KEY, "left_semi").select(rows.columns)


def _halved(rows: DataFrame) -> DataFrame:
    """Each row twice, with the first and with the second half of its middle. A middle of one letter or none stays as it is."""
    half = F.floor(F.col("width") / 2).cast("int")

    def part(start, middle, end, width):
        return F.struct(F.concat("start", start).alias("start"), F.concat(end, "end").alias("end"), middle.alias("middle"), width.cast("int").alias("width"))

    text, none = F.col("middle"), F.lit("")
    first = part(none, F.substring(text, F.lit(1), half + F.col("longer")), F.substring(text, half + F.col("longer") + 1, F.char_length(text)), half)
    second = part(F.substring(text, F.lit(1), half), F.substring(text, half + 1, F.char_length(text)), none, F.col("width") - half)
    parts = F.when(F.col("width") > 1, F.array(first, second)).otherwise(F.array(part(none, text, none, F.col("width"))))
    return rows.select("length", "n", "longer", F.explode(parts).alias("part")).select("length", "part.start", "part.end", "part.middle", "n", "part.width", "longer")


def _last(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` that its forms lead to. Each round doubles the steps taken."""
    while True:
        forms = stored(forms, "word-roots")
        later = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(later, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(later, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each group the number of near words in it and the most frequent of them."""
    names = ["word", "n_near", "form_n", "form"]
    key, middles, counts, width = None, [], [], 0

    def made() -> Iterator[pa.RecordBatch]:
        _, start, end = key
        found = near_words(middles, counts, width, last=not end)
        if found:
            at, best = zip(*found.items(), strict=True)
            near, order, form = zip(*best, strict=True)
            yield pa.record_batch([pa.array([start + middles[i] + end for i in at]), pa.array(near, pa.int64()), pa.array([-n for n in order], pa.int64()), pa.array([start + m + end for m in form])], names=names)

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in (*_KEY, "middle", "n", "width")]
        for *own, middle, n, own_width in zip(*columns, strict=True):
            if own != key:
                if len(middles) > 1:
                    yield from made()
                key, middles, counts, width = own, [], [], own_width
            middles.append(middle)
            counts.append(n)
    if len(middles) > 1:
        yield from made()


def near_words(words: list[str], counts: list[int], width: int, last: bool = True) -> dict[int, tuple[int, int, str]]:
    """Near words among sorted distinct ``words`` of ``width`` letters or one more.

    Words of ``width`` letters are compared with all others. Returns by index the
    number of near words, and minus the count and the text of the best one. A
    letter added behind a word counts only if ``last``: before a shared end it
    also counts as added in front of that end, which is another group's part.
    """
    shared = [0] * (len(words) + 1)
    for i in range(1, len(words)):
        a, b = words[i - 1], words[i]
        while shared[i] < len(a) and a[shared[i]] == b[shared[i]]:
            shared[i] += 1
    shared[-1] = -1
    # The next word that shares fewer letters with the one before it.
    after = [len(words)] * (len(words) + 1)
    for i in range(len(words) - 1, -1, -1):
        j = i + 1
        while shared[j] >= shared[i] and j < len(words):
            j = after[j]
        after[i] = j

    found: dict[int, tuple[int, int, str]] = {}

    def add(i: int, j: int) -> None:
        near, n, form = found.get(i, (0, 1, ""))
        found[i] = (near + 1, *min((n, form), (-counts[j], words[j])))

    for i, word in enumerate(words):
        if len(word) == width:
            for j in _within_one(word, words, shared, after):
                longer = len(words[j]) > width
                if longer and not last and words[j].startswith(word):
                    continue
                add(i, j)
                if longer:
                    add(j, i)
    return found


def _within_one(word: str, words: list[str], shared: list[int], after: list[int]) -> Iterator[int]:
    """Indexes of the sorted ``words`` that are one edit from ``word``.

    A row holds the edits that turn the first letters of a listed word into as
    many letters of ``word``, one less and one more; others need two or more.
    """
    text = f"\0{word}\0\0"
    rows = [(2, 0, 1)] * (len(word) + 2)
    i = 0
    while i < len(words):
        other, depth = words[i], max(shared[i], 0)
        less, same, more = rows[depth]
        while depth < len(other):
            letter = other[depth]
            less, before = min(less + (letter != text[depth]), same + 1), same
            same = min(before + (letter != text[depth + 1]), more + 1, less + 1)
            more = min(more + (letter != text[depth + 2]), same + 1)
            depth += 1
            if less > 1 and same > 1 and more > 1:
                break
            rows[depth] = less, same, more
        else:
            if (less, same, more)[len(word) - len(other) + 1] == 1:
                yield i
            i += 1
            continue
        i += 1
        while shared[i] >= depth:
            i = after[i]
