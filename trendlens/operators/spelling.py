"""Search words that are one typing slip apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _at_each_letter(edit, last: int = 0) -> Column:
    """The distinct results of ``edit(position)`` over a word's positions, counted from 1, without the last few."""
    return F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("word") - last), edit)))


def _part(start: Column | int, length: Column | int) -> Column:
    return F.substr("word", F.lit(start) if isinstance(start, int) else start, F.lit(length) if isinstance(length, int) else length)


def misspelled_pairs(vocabulary: DataFrame) -> DataFrame:
    """Word pairs where one letter is added, removed or replaced, or two neighbouring letters are swapped.

    ``vocabulary`` holds ``word`` and ``occurrences``, each word of a to z once. Every kind of slip is an equality of edited
    words, so words are joined on those and never compared with each other; at most 26 words share a replaced letter.
    """
    words = vocabulary.select("word", "occurrences")
    other = words.select(F.col("word").alias("other"), F.col("occurrences").alias("other_occurrences"))
    rest = F.length("word")
    removed = words.select("*", _at_each_letter(lambda i: F.concat(_part(1, i - 1), _part(i + 1, rest))).alias("other"))
    swapped = words.where(rest > 1).select(
        "*", _at_each_letter(lambda i: F.concat(_part(1, i - 1), _part(i + 1, 1), _part(i, 1), _part(i + 2, rest)), last=1).alias("other")
    ).where(F.col("word") < F.col("other"))
    masked = words.select("*", _at_each_letter(lambda i: F.concat(_part(1, i - 1), F.lit("_"), _part(i + 1, rest))).alias("mask"))
    replaced = masked.join(
        masked.select("mask", F.col("word").alias("other"), F.col("occurrences").alias("other_occurrences")), "mask"
    ).where(F.col("word") < F.col("other"))
    columns = ["word", "occurrences", "other", "other_occurrences"]
    pairs = removed.unionByName(swapped).join(other, "other").select(*columns).unionByName(replaced.select(*columns))
    one, two = F.struct(F.col("occurrences").alias("n"), "word"), F.struct(F.col("other_occurrences").alias("n"), F.col("other").alias("word"))
    rarer = (F.col("occurrences") < F.col("other_occurrences")) | (
        (F.col("occurrences") == F.col("other_occurrences")) & (F.col("word") > F.col("other"))
    )
    return pairs.select(F.when(rarer, one).otherwise(two).alias("a"), F.when(rarer, two).otherwise(one).alias("b")).select(
        F.col("a.word").alias("word"), F.col("b.word").alias("suggestion"),
        F.col("a.n").alias("word_occurrences"), F.col("b.n").alias("suggestion_occurrences"),
    )
