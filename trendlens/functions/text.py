"""Column expressions for query text: trimming, keys, tokens and n-grams.

All of them are built-in Spark expressions (regular expressions and higher-order
array functions), so they run inside the JVM with no Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: tab to carriage return, next line, and every separator
# (space, line and paragraph separators such as U+00A0, U+2003, U+3000).
_EDGE_SPACE = r"^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$"
# Any Unicode letter other than a to z.
_OTHER_LETTER = r"[\p{L}&&[^a-z]]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Strip Unicode white space at both ends; inner white space stays."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_query(c: Column | str) -> Column:
    """Trimmed, lower-cased query text."""
    return F.lower(trim_unicode(c))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty and all-white-space text."""
    t = trim_unicode(c)
    return t.isNull() | (t == F.lit(""))


def search_key(user_id: Column | str, image_url: Column | str, normalized_text: Column | str) -> Column:
    """user | image | text, with NULL parts as empty strings (NULL and empty image are one key)."""
    return F.concat(
        F.coalesce(_col(user_id), F.lit("")),
        F.lit("|"),
        F.coalesce(_col(image_url), F.lit("")),
        F.lit("|"),
        F.coalesce(_col(normalized_text), F.lit("")),
    )


def raw_tokens(text: Column | str) -> Column:
    """Maximal runs of the letters a to z, in text order."""
    return F.regexp_extract_all(_col(text), F.lit("[a-z]+"), 0)


def clean_tokens(tokens: Column | str, min_length: int, stop_words: Iterable[str]) -> Column:
    """Drop tokens not longer than min_length and stop words; order and repeats stay."""
    stop = sorted(set(stop_words))
    if stop:
        return F.filter(_col(tokens), lambda t: (F.length(t) > min_length) & ~t.isin(stop))
    return F.filter(_col(tokens), lambda t: F.length(t) > min_length)


def tokenize(text: Column | str, min_length: int, stop_words: Iterable[str]) -> Column:
    return clean_tokens(raw_tokens(text), min_length, stop_words)


def ngram_structs(tokens: Column | str, n: int) -> Column:
    """Array of struct(n, pos, ngram): every run of n adjacent tokens joined by one space.

    pos counts from 1. Arrays shorter than n give an empty array (the guard keeps
    sequence() from counting down).
    """
    tok = _col(tokens)
    return F.when(
        F.size(tok) >= n,
        F.transform(
            F.sequence(F.lit(1), F.size(tok) - F.lit(n - 1)),
            lambda i: F.struct(
                F.lit(n).alias("n"),
                i.alias("pos"),
                F.array_join(F.slice(tok, i, n), " ").alias("ngram"),
            ),
        ),
    ).otherwise(
        F.array().cast("array<struct<n:int,pos:int,ngram:string>>")
    )


def build_ngrams(tokens: Column | str, n: int) -> Column:
    """Array of n-gram strings of a token array: every run of n adjacent tokens joined by a space."""
    return F.transform(ngram_structs(tokens, n), lambda s: s["ngram"])


def has_non_ascii_letter(text: Column | str) -> Column:
    """True when the text holds a letter other than a to z (accented, full-width, Cyrillic, CJK...)."""
    return _col(text).rlike(_OTHER_LETTER)
