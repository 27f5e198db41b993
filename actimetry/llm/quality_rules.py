"""Judging texts by a table of thresholds.

:data:`RULES` names a measure and the range it must lie in. The whole table is
compiled into one projection of built-in functions: every text is judged where
it is read, without a shuffle and without Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actimetry.llm.text import WORD, carried

WINDOW_WORDS = 5

#: Frequent function words of languages in Latin letters.
STOP_WORDS = (
    "the of and to in a is that it for was on are as with be by this from at "  # English
    "der die das und ist nicht ein eine mit von zu den dem des im auf für sich als auch "  # German
    "le la les de des et un une du en que qui dans pour est pas sur par au avec "  # French
    "el los las y que en un una por con para del no se su al lo como es "  # Spanish
    "il di che e per con non una del della sono si da gli "  # Italian
    "o os do da em um uma não com dos na ao mais "  # Portuguese
    "het een van en dat niet op te zijn voor met "  # Dutch
    "och att det som på är av för inte med den til og ikke "  # Swedish, Danish and Norwegian
    "w i z na nie się do jest że to a je s v "  # Polish and Czech
    "și în la cu nu este pe din "  # Romanian
    "és az hogy nem egy "  # Hungarian
    "ja on ei että oli se "  # Finnish
    "ve bir bu da için ile "  # Turkish
    "yang dan di ini itu dengan untuk"  # Indonesian
).split()
#: UTF-8 bytes for each character from which a text isn't in Latin letters.
OTHER_LETTERS = 1.5


@dataclass(frozen=True)
class Rule:
    """Measure ``measure`` must lie between ``least`` and ``most``, both included; None is no bound.

    Shares say little about a short text: the rule holds from ``words`` words on.
    A measure that is NULL breaks no rule.
    """

    measure: str
    least: float | None = None
    most: float | None = None
    words: int = 0


RULES = (
    Rule("mean_word_chars", least=2, most=12),
    Rule("symbols_per_word", most=0.1),
    Rule("capital_share", most=0.4),
    Rule("stop_word_share", least=0.02, words=50),
    Rule("duplicate_line_share", most=0.7),
    Rule("bullet_line_share", most=0.9),
    Rule("ellipsis_line_share", most=0.3),
)


def _with(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)``, with ``value`` computed once however often the result uses it."""
    return F.element_at(F.transform(F.array(value), result), 1)


def _joined(windows: Column, skip: int, more: Column) -> Column:
    """Hashes of each window together with the one that starts ``skip`` words later."""
    return F.zip_with(windows, F.slice(more, skip + 1, 2**31 - 1 - skip), lambda a, b: F.xxhash64(a, b))


def _covered_words(hashes: Column) -> Column:
    """Words covered by the windows whose hash occurs twice or more; ``hashes`` is in order of position."""

    def positions(order: Column) -> Column:
        # Equal hashes are neighbours in the order.
        def again(k: Column) -> Column:
            own = F.get(order, k)["hash"]
            return F.coalesce(own == F.get(order, k - 1)["hash"], F.lit(False)) | F.coalesce(
                own == F.get(order, k + 1)["hash"], F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(order, lambda _, k: again(k)), lambda w: w["at"]))

    # Each repeated window adds the words up to the next one, five at most.
    return _with(
        F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        lambda order: _with(
            positions(order),
            lambda found: F.aggregate(
                F.transform(found, lambda at, k: F.least(F.get(found, k + 1) - at, F.lit(WINDOW_WORDS))),
                F.lit(0),
                lambda total, words: total + words,
            ),
        ),
    )


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the text.

    Windows are compared by 64-bit hashes. Most texts repeat no four words, which
    a hash set tells; else sorting puts equal windows side by side, so the work
    grows as n log n with the length of the text.
    """
    fives = lambda fours, single: F.slice(
        _joined(fours, 4, single), F.lit(1), F.greatest(F.size(single) - WINDOW_WORDS + 1, F.lit(0))
    )
    return _with(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda single: _with(
            _with(_joined(single, 1, single), lambda pairs: _joined(pairs, 2, pairs)),
            lambda fours: F.when(F.size(F.array_distinct(fours)) == F.size(fours), 0).otherwise(
                _covered_words(fives(fours, single))
            ),
        ),
    ).cast("long")


def measured(documents: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the document) beside every measure of its text; NULL is judged as a text without words."""
    value = F.coalesce(F.col(text), F.lit(""))
    split = documents.select(
        carried(documents, *BASE, "kept", "base_failed", "failed_rules"),
        value.alias("text"),
        F.array_remove(F.split(value, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
    )
    counted = split.select(
        "row",
        (F.octet_length("text") < OTHER_LETTERS * F.length("text")).alias("latin"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size(F.filter("words", lambda word: word.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS)))).alias("n_stop_words"),
        F.size(F.filter("lines", lambda line: line.rlike(r"^\s*[-*•]"))).alias("n_bullet_lines"),
        F.size(F.filter("lines", lambda line: line.rlike(r"(\.\.\.|…)\s*$"))).alias("n_ellipsis_lines"),
    )
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return counted.withColumns(
        {
            "mean_word_chars": F.col("word_chars") / words,
            "symbols_per_word": F.col("n_symbols") / words,
            "capital_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
            # Other letters have no stop words here.
            "stop_word_share": F.when(F.col("latin"), F.col("n_stop_words") / words),
            "duplicate_line_share": F.col("n_dup_lines") / lines,
            "bullet_line_share": F.col("n_bullet_lines") / lines,
            "ellipsis_line_share": F.col("n_ellipsis_lines") / lines,
        }
    )


BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def failed(rules: Sequence[Rule]) -> Column:
    """The measures that leave their range, as an array of names."""
    broken = []
    for rule in rules:
        value = F.col(rule.measure)
        outside = F.lit(False)
        if rule.least is not None:
            outside = outside | (value < rule.least)
        if rule.most is not None:
            outside = outside | (value > rule.most)
        broken.append(F.when(outside & (F.col("n_words") >= rule.words), F.lit(rule.measure)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def judge(documents: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Adds the counts of each text, ``base_failed``, ``failed_rules`` and ``kept``.

    A text fails the base test with fewer than ten words, or if more than a
    fifth of its words lie in repeated windows of five. It is kept if it passes
    that test and every rule. NULL and empty texts have no words and fail.
    Added columns replace columns of the same name.
    """
    base_failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return (
        measured(documents, text)
        .withColumns({"base_failed": base_failed, "failed_rules": failed(rules)})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select("row.*", *BASE, "base_failed", "kept", "failed_rules")
    )
