"""Allow or block pages by their URL: listed rules first, then two character language models.

A rule is a host and the start of a path, such as ``example.com/en/``. It fits the host and its subdomains; the longest
rule that fits decides. The URLs that rules decide are the examples for the rest: one Markov model learns the accepted URLs,
one the rejected. Each predicts a character from up to three before it, and mixes in shorter contexts the less it has seen the longer
one. The difference of the two log-likelihoods, divided by the length, is compared with a threshold. That is set on the
examples themselves, each scored by models that haven't seen its half of the hosts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 3
#: Characters are told apart as letters, any digit, each of these marks, and anything else; 0 stands before the start.
_MARKS = ".-_/%"
SYMBOLS = 1 + 26 + 1 + len(_MARKS) + 1
_SYMBOL = np.full(256, SYMBOLS - 1, np.int64)
for _letter in range(26):
    _SYMBOL[[65 + _letter, 97 + _letter]] = 1 + _letter
_SYMBOL[48:58] = 27
_SYMBOL[[ord(m) for m in _MARKS]] = range(28, 28 + len(_MARKS))
_GRAMS = SYMBOLS ** (ORDER + 1)
_BINS, _SPAN = 4000, 8.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the ``rules`` (host and path start: verdict) that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _grams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of each character with those before it, for all URLs, and where each URL ends."""
    whole = [u.encode() for u in urls.to_pylist()]
    pad = bytes(ORDER)
    data = np.frombuffer(b"".join(pad + u for u in whole), np.uint8)
    symbols = np.where(data == 0, 0, _SYMBOL[data])
    sizes = np.array([len(u) for u in whole], np.int64)
    grams = np.zeros(len(data), np.int64)
    for back in range(ORDER, -1, -1):
        grams = grams * SYMBOLS
        grams[back:] += symbols[: len(symbols) - back]
    own = np.ones(len(data), bool)
    firsts = np.cumsum(sizes + ORDER) - sizes - ORDER
    own[(firsts[:, None] + np.arange(ORDER)).reshape(-1)] = False
    return grams[own], np.cumsum(sizes)


def _half(hosts: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh32_intdigest(h) & 1 for h in hosts.to_pylist()], np.int64)


def log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each gram's last character after the others; a new character is as likely as the context has had kinds of them."""
    seen = counts.astype(np.float64).reshape((SYMBOLS,) * (ORDER + 1))
    chance = np.full(SYMBOLS, 1.0 / SYMBOLS)
    for length in range(ORDER + 1):
        part = seen.sum(axis=tuple(range(ORDER - length)))
        total, kinds = part.sum(axis=-1, keepdims=True), (part > 0).sum(axis=-1, keepdims=True)
        chance = np.where(total > 0, (part + kinds * chance) / np.maximum(total + kinds, 1), chance)
    return np.log(chance).reshape(-1)


def _ratio(counts: np.ndarray) -> np.ndarray:
    """``counts``: rejected and accepted."""
    return (log_likelihoods(counts[1]) - log_likelihoods(counts[0])).astype(np.float32)


def _scores(grams: np.ndarray, ends: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(ratio[grams], dtype=np.float64)])
    starts = np.concatenate([[0], ends[:-1]])
    return (sums[ends] - sums[starts]) / np.maximum(1, ends - starts)


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of every row of ``pages`` (page_id, url, any other columns).

    ``rules``: verdict, allow or block, by rule. rule is null where the models decide; a score at the threshold or above
    allows. A null URL or one without ``://`` has an empty host and path and scores 0. Without examples of both verdicts, the models allow.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruled)
    rows = rows.withColumn("verdict", ruled).withColumn("name", F.concat("host", "path"))
    examples = rows.where("verdict is not null").select("host", "name", (F.col("verdict") == "allow").cast("int").alias("good"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(4 * _GRAMS, np.int64)
        for batch in batches:
            grams, ends = _grams(batch.column("name"))
            group = _half(batch.column("host")) * 2 + batch.column("good").to_numpy()
            found, n = np.unique(np.repeat(group, np.diff(ends, prepend=0)) * _GRAMS + grams, return_counts=True)
            counts[found] += n
        at = np.flatnonzero(counts)
        for s in range(0, len(at), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(at[s : s + 100_000]), pa.array(counts[at[s : s + 100_000]])], ["gram", "n"])

    # At most 4 * SYMBOLS ** 4 rows, however many pages there are.
    found = examples.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(4 * _GRAMS, np.int64)
    counts[found.column("gram").to_numpy()] = found.column("n").to_numpy()
    counts = counts.reshape(2, 2, _GRAMS)
    ratio, threshold = np.zeros(_GRAMS, np.float32), 0.0
    if counts.sum(axis=(0, 2)).all():
        ratio, halves = _ratio(counts.sum(axis=0)), [_ratio(c) for c in counts]

        def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                grams, ends = _grams(batch.column("name"))
                half = _half(batch.column("host"))
                score = np.where(half == 0, _scores(grams, ends, halves[1]), _scores(grams, ends, halves[0]))
                at = np.clip((score / _SPAN + 0.5) * _BINS, 0, _BINS - 1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(at)], ["good", "bin"])

        held = np.zeros((2, _BINS))
        for r in examples.mapInArrow(bins, "good int, bin long").groupBy("good", "bin").count().collect():
            held[r["good"], r["bin"]] = r["count"]
        held /= np.maximum(1, held.sum(axis=1, keepdims=True))
        # Accepted examples below each bin's start plus rejected ones from there on.
        wrong = np.concatenate([[0], np.cumsum(held[1])]) + np.concatenate([np.cumsum(held[0][::-1])[::-1], [0]])
        least = np.flatnonzero(wrong <= wrong.min() + 1e-12)
        threshold = (float(least[np.argmin(np.abs(least - _BINS / 2))]) / _BINS - 0.5) * _SPAN

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, ends = _grams(batch.column("name"))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(_scores(grams, ends, ratio))], ["page_id", "host", "path", "rule", "verdict", "score"])

    scored = rows.mapInArrow(score, "page_id long, host string, path string, rule string, verdict string, score double")
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block") if ratio.any() else F.lit("allow")
    return scored.withColumn("verdict", F.coalesce("verdict", by_model))
