"""Document quality by weak supervision: rules vote, and their accuracies are estimated.

No rule is right about every document, so none decides alone. Each looks at one
trait of a text and votes good or bad, or abstains where the trait says little.
How often each rule votes bad on good and on bad documents is estimated from
the votes of all documents by expectation-maximisation, without any labels.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

GOOD, BAD, ABSTAIN = 0, 1, 2

#: For each rule, when it votes bad and when it votes good.
RULES: dict[str, tuple[str, str]] = {
    "symbols": ("20 * n_symbols > n_words", "200 * n_symbols <= n_words"),
    "letters": ("100 * n_letters < 92 * word_chars", "100 * n_letters >= 94 * word_chars"),
    "capitals": ("4 * n_capitals > word_chars", "10 * n_capitals <= word_chars"),
    "exclamations": ("20 * n_exclamations > n_words", "100 * n_exclamations <= n_words"),
    "repeated_phrases": ("3 * n_repeat_words > n_words", "10 * n_repeat_words <= n_words"),
    "vocabulary": ("n_distinct_words < 2 * sqrt(n_words)", "n_distinct_words > 4 * sqrt(n_words)"),
    "repeated_lines": ("25 * n_dup_lines > n_words", "n_dup_lines = 0"),
    "word_length": ("word_chars > 20 * n_words OR 2 * word_chars < 5 * n_words", "word_chars BETWEEN 3 * n_words AND 12 * n_words"),
}

_SPACE = r"[\x20\x09-\x0D]+"


def judge_quality(docs: DataFrame, min_words: int = 50, threshold: float = 0.5) -> DataFrame:
    """Measure each text, let the rules vote, and keep the documents that are probably good.

    ``docs`` needs ``text``, which is not returned; the other columns pass
    through. Words are runs of
    anything but ASCII white space. Adds, in place of input columns of those
    names, the counts ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal
    an earlier line), ``n_repeat_words`` (words in a run of three that occurs
    twice or more), ``n_distinct_words``, ``n_letters`` (and digits),
    ``n_capitals`` and ``n_exclamations``;
    ``base_failed`` (fewer than ``min_words`` words, or over half of them in
    repeated runs); ``quality``, the probability that the document is good; and
    ``kept``: not failed, and ``quality`` is at least ``threshold``.

    A null text counts as empty; both have no words and fail.
    """
    votes = [F.when(F.expr(bad), BAD).when(F.expr(good), GOOD).otherwise(ABSTAIN) for bad, good in RULES.values()]
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = _measured(docs)
    pattern = sum((vote * 3**i for i, vote in enumerate(votes)), F.lit(0))
    measured = stored(measured.select("row", F.struct(*(c for c in measured.columns if c != "row")).alias("made"), pattern.cast("int").alias("votes"), failed.alias("base_failed")), "quality-votes")
    counts = {r.votes: r.n for r in measured.groupBy("votes").agg(F.count("*").alias("n")).collect()}  # 3 ** rules at most
    good = good_probabilities(counts, len(RULES))
    quality = F.get(F.lit([good.get(v, 0.0) for v in range(3 ** len(RULES))]), F.col("votes"))
    made = {c: F.col("made").getField(c) for c in measured.schema["made"].dataType.names}
    made |= {"base_failed": F.col("base_failed"), "quality": quality, "kept": ~F.col("base_failed") & (quality >= threshold)}
    return measured.select(*(F.col("row").getField(c).alias(c) for c in docs.columns if c not in made and c != "text"), *(c.alias(n) for n, c in made.items()))


def good_probabilities(counts: dict[int, int], rules: int, rounds: int = 100) -> dict[int, float]:
    """The probability of a good document for each pattern of votes.

    ``counts`` has the documents of each pattern; digit ``i`` to the base 3 is
    the vote of rule ``i``. Abstaining says nothing about a document. At first,
    documents with a vote for bad count as probably bad.
    """
    votes = {p: [p // 3**i % 3 for i in range(rules)] for p in counts}
    bad = {p: 0.9 if BAD in v else 0.05 for p, v in votes.items()}
    for _ in range(rounds):
        weights = {label: {p: n * (bad[p] if label == BAD else 1 - bad[p]) for p, n in counts.items()} for label in (GOOD, BAD)}
        total = {label: sum(w.values()) + 1 for label, w in weights.items()}
        says_bad = {}
        for label, w in weights.items():
            for i in range(rules):
                cast = sum(n for p, n in w.items() if votes[p][i] != ABSTAIN)
                says_bad[label, i] = (sum(n for p, n in w.items() if votes[p][i] == BAD) + (0.1 if label == BAD else 0.001)) / (cast + 1)
        before = bad
        bad = {}
        for p, v in votes.items():
            odds = math.log(total[BAD] / total[GOOD])
            for i, vote in enumerate(v):
                if vote != ABSTAIN:
                    b, g = says_bad[BAD, i], says_bad[GOOD, i]
                    odds += math.log(b / g) if vote == BAD else math.log((1 - b) / (1 - g))
            bad[p] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
        if all(abs(bad[p] - before[p]) < 1e-9 for p in bad):
            break
    return {p: 1 - b for p, b in bad.items()}


def _measured(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    rest = [c for c in docs.columns if c != "text"]
    words = docs.select(F.struct(*rest).alias("row"), text.alias("text")).withColumn("words", F.filter(F.split("text", _SPACE), lambda w: w != ""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.trim(F.translate(line, "\t\v\f\r", "")) != "")
    return words.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _number_of("#*$%&|<>").cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(F.col("words"), _words_in_repeated_runs).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.length(F.regexp_replace("text", r"[^\p{L}\p{N}]+", "")).cast("long").alias("n_letters"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
        _number_of("!").cast("long").alias("n_exclamations"),
    )


def _number_of(characters: str) -> Column:
    return F.length("text") - F.length(F.translate("text", characters, ""))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words_in_repeated_runs(words: Column) -> Column:
    """How many words lie in a run of three words that the array holds more than once.

    Sorting the runs by hash brings equal ones together; their positions, in
    order again, tell how many words each adds.
    """
    runs = F.transform(words, lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")))
    whole = F.slice(runs, 1, F.greatest(F.size(words) - 2, F.lit(0)))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a.getField("run") == b.getField("run"), F.lit(False))

    repeated = _let(F.sort_array(whole), lambda s: F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1))))
    places = F.sort_array(F.transform(repeated, lambda x: x.getField("at")))
    added = _let(places, lambda p: F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3)))))
    return F.aggregate(added, F.lit(0), lambda total, n: total + n)
