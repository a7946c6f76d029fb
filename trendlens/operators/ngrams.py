"""Tokens and n-grams of search keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import ngram_structs, tokenize


def search_tokens(keys: DataFrame, min_length: int, stop_words: Iterable[str], text: str = "text") -> DataFrame:
    """Add ``tokens``: the clean a-to-z words of the key's text, in order, repeats kept."""
    return keys.withColumn("tokens", tokenize(text, min_length, stop_words))


def explode_ngrams(keys: DataFrame, ns: int | Sequence[int], tokens: str = "tokens") -> DataFrame:
    """One row per n-gram position of each key (columns n, pos, ngram), carrying the key's columns.

    Keys with fewer than n tokens give no rows, and repeated n-grams give one row
    each. Several n are produced from one pass over the keys.
    """
    sizes = [ns] if isinstance(ns, int) else list(ns)
    arrays = [ngram_structs(tokens, n) for n in sizes]
    grams = arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    carried = [c for c in keys.columns if c != tokens]
    return keys.select(*carried, F.explode(grams).alias("__g")).select(
        *carried, F.col("__g.n").alias("n"), F.col("__g.pos").alias("pos"), F.col("__g.ngram").alias("ngram")
    )
