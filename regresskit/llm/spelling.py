"""Spelling variants: words one edit apart, and the common form that each rare one stands for.

Every word gets a terminator and is rotated in all ways. An edited character then comes
last in one of the rotations, so that words which differ by one replaced character agree
in all but the end of a rotation, and a word that lacks the character is that
beginning itself. Each rotation is therefore filed under its whole text and under its text
without the last character. Sorting brings neighbours together, in groups no larger than the alphabet.
Scanning a group tells each word how many neighbours it has there and which is the most
frequent, without listing pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regresskit.llm.rows import text_of
from regresskit.session import materialize

#: Words are runs of Latin letters, of at least so many characters and occurrences.
LETTERS = r"[A-Za-zÀ-ÿ]+"
SHORTEST = 6
FEWEST = 5
#: A neighbour is the form of a word if it is so many times as frequent.
TIMES = 5
#: Ends a word; no word holds it.
END = "$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, text_column: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """(word, n): the words of all texts with A-Z in lower case, and how often they occur."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_of(text_column), F.lit(LETTERS), F.lit(0))).alias("_run"))
    spelled = runs.filter(F.length("_run") >= shortest).groupBy("_run").agg(F.count(F.lit(1)).alias("n"))
    words = spelled.groupBy(F.translate("_run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.filter(F.col("n") >= fewest)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best): for words with neighbours, how many, and the most frequent one as (-n, word)."""
    size = F.length("word")
    turned = F.concat("word", F.lit(END), "word", F.lit(END))
    whole = F.transform(F.sequence(F.lit(1), size + 1), lambda i: F.struct(F.substring(turned, i, size + 1).alias("key"), F.lit("").alias("last")))
    cut = F.transform(
        F.sequence(F.lit(2), size + 1),
        lambda i: F.struct(F.substring(turned, i, size).alias("key"), F.substring(turned, i + size, F.lit(1)).alias("last")),
    )
    filed = words.select("word", (-F.col("n")).alias("rarity"), F.inline(F.concat(whole, cut)))
    group = Window.partitionBy("key")
    ranked = group.orderBy("rarity", "word")
    # In a run of one letter, leaving out any of them gives the same word; the first stands for all.
    repeats = F.col("last") == F.substring("key", -1, 1)
    is_whole = F.col("last") == ""
    scanned = filed.select(
        "word", is_whole.alias("whole"), repeats.alias("repeats"),
        F.count(F.lit(1)).over(group).alias("members"),
        F.max(is_whole).over(group).alias("has_whole"),
        F.count(F.when(repeats, 1)).over(group).alias("repeated"),
        F.first(F.struct("rarity", "word")).over(ranked).alias("top"),
        F.lead(F.struct("rarity", "word")).over(ranked).alias("next"),
    ).filter("members > 1")
    # The whole rotation is no new neighbour of the member whose last letter repeats.
    counted = F.col("members") - 1 - F.when(F.col("whole"), F.col("repeated")).otherwise(
        (F.col("has_whole") & F.col("repeats")).cast("long")
    )
    best = F.when(F.col("top.word") == F.col("word"), F.col("next")).otherwise(F.col("top"))
    return scanned.groupBy("word").agg(F.sum(counted).alias("n_near"), F.min(best).alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the links (word, form) lead in the end.

    Every round doubles the links that a word skips. Forms are several times as frequent
    as their words, so few rounds suffice.
    """
    links = materialize(forms.select("word", F.col("form").alias("root")), "spelling-links")
    while True:
        onward = links.select(F.col("word").alias("_from"), F.col("root").alias("_to"))
        joined = links.join(onward, F.col("root") == F.col("_from"), "left")
        if joined.filter("_to is not null").isEmpty():
            return links
        links = materialize(joined.select("word", F.coalesce("_to", "root").alias("root")), "spelling-links")


def group_spellings(
    docs: DataFrame, text_column: str = "text", shortest: int = SHORTEST, fewest: int = FEWEST, times: int = TIMES
) -> DataFrame:
    """One row per word of the texts: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters with at least ``shortest`` characters and ``fewest``
    occurrences ``n``. ``n_near`` counts the words that differ by one inserted, deleted or
    replaced character. The most frequent of them, the first in code-point order among
    equals, is the word's ``form`` if it is at least ``times`` as frequent. ``root`` is where
    forms lead in the end, the word itself if it has none. Repeated rows count again;
    null texts hold no words, and an empty table gives an empty result.
    """
    words = materialize(count_words(docs, text_column, shortest, fewest), "words")
    near = near_words(words).withColumnRenamed("word", "_near")
    form_n = -F.col("best.rarity")
    is_form = form_n >= times * F.col("n")
    known = materialize(
        words.join(near, F.col("word") == F.col("_near"), "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, form_n).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = last_forms(known.filter("form is not null")).withColumnRenamed("word", "_word")
    return known.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
