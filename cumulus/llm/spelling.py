"""Grouping spelling variants: each word's common form, one edit away.

Words end in a terminator and are rotated in every way.  Sorted, the rotations that
share everything but their last character stand side by side: they belong to words
that differ in just that character, wherever in the word it is.  The rotation that
ends where they begin to differ belongs to the word without the character.  So one
scan over the sorted rotations finds replaced, inserted and deleted characters.  A
group has at most one word per letter and one more, however many words there are.

A word's form is its most frequent neighbour, if that is much more frequent.  Forms
have forms of their own; the last of them is the word's root.

Words are runs of Latin letters, told apart without regard to the case of A to Z.
Null and empty texts have none.  Repeated rows count each on their own.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.common import stored, text_of

LETTERS = r"[A-Za-zÀ-ÿ]"
LEAST_LENGTH, LEAST_USES = 7, 2
LEAST_RATIO = 10              # uses of a form against those of its variant
TERMINATOR = "$"


def count_words(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH,
                least_uses: int = LEAST_USES) -> DataFrame:
    """``word, n`` of all whole texts."""
    found = F.regexp_extract_all(text_of(text_col), F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    # Few distinct spellings are left when upper case is folded.
    written = docs.select(F.explode(found).alias("word")).groupBy("word").count()
    folded = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return written.groupBy(folded.alias("word")).agg(F.sum("count").alias("n")).filter(
        F.col("n") >= least_uses)


def rotations(words: DataFrame) -> DataFrame:
    """``key, word, rank, cut, first``: every rotation, whole and without its last letter.

    ``cut`` marks those without.  A letter dropped from a run of equal ones leaves
    the same word whichever it is; ``first`` marks the first of a run.  ``rank``
    sorts words by falling count, then by code point.
    """
    turned = F.explode(F.expr(f"""flatten(transform(sequence(0, length(word)), i -> array(
        struct(concat(substr(word, i + 1), '{TERMINATOR}', left(word, i)) AS key,
               false AS cut, false AS first),
        struct(CASE WHEN i > 0 THEN concat(substr(word, i + 1), '{TERMINATOR}', left(word, i - 1))
               END AS key, true AS cut,
               i = 1 OR substr(word, i, 1) <> substr(word, i - 1, 1) AS first))))"""))
    rank = F.struct((-F.col("n")).alias("less"), F.col("word"))
    return words.select("word", rank.alias("rank"), turned.alias("turn")).select(
        "word", "rank", "turn.*").filter("key is not null")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` of words with a neighbour; ``best`` is its most used one."""
    group = Window.partitionBy("key").orderBy("rank").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)

    def among(kind: str, nth: int = 1) -> Column:
        return F.nth_value(F.when(F.expr(kind), F.col("rank")), nth, ignoreNulls=True).over(group)

    # A small table of words unfolds to many rotations, in as many tasks as there are cores.
    spread = words.repartition(words.sparkSession.sparkContext.defaultParallelism, "word")
    scanned = rotations(spread).select(
        "word", "rank", "cut", "first", F.count_if("cut").over(group).alias("cuts"),
        F.count_if(F.col("cut") & F.col("first")).over(group).alias("firsts"),
        among("cut").alias("top"), among("cut", 2).alias("second"),
        among("cut and first").alias("longer"), among("not cut").alias("shorter"))
    other = F.when(F.col("top") != F.col("rank"), F.col("top")).otherwise(F.col("second"))
    shorter = F.when(F.col("first"), F.col("shorter"))
    found = scanned.select(
        "word",
        F.when(F.col("cut"), F.col("cuts") - 1 + shorter.isNotNull().cast("int"))
        .otherwise(F.col("firsts")).alias("near"),
        F.when(F.col("cut"), F.least(other, shorter)).otherwise(F.col("longer")).alias("best"))
    return found.filter("near > 0").groupBy("word").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame, most_uses: int, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """``word, root`` from rows of ``word, form``; every join doubles the way gone.

    Uses grow by ``least_ratio`` with each form, which bounds the way.
    """
    steps = max(1, int(math.log(max(1, most_uses), least_ratio)) + 1)
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), "word-roots")
    return roots


def group_variants(docs: DataFrame, text_col: str = "text", least_ratio: int = LEAST_RATIO,
                   **limits: int) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word that is long and common enough."""
    words = stored(count_words(docs, text_col, **limits), "word-uses")
    best, uses = F.col("best.word"), -F.col("best.less")
    near = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(uses >= least_ratio * F.col("n"), best).alias("form"),
        F.when(uses >= least_ratio * F.col("n"), uses).alias("form_n")), "near-words")
    most = near.agg(F.max("form_n")).first()[0]
    roots = last_forms(near.filter("form is not null"), most or 0, least_ratio)
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
