r"""Find secrets in texts: fixed patterns, and a linear-chain conditional random field for what they miss.

The patterns are assignments to names such as ``password``, access keys starting with ``AKIA``, and long hexadecimal numbers.
The field tags every token as the begin of a secret, inside one, or outside. Its features are a token's shape, the words and marks next
to it, and the text it stands in. A token is a run of ``[A-Za-z0-9+/_.=-]`` with a letter or digit; a name before ``=`` is one of its own.
The best path of a text is found by Viterbi, over the tokens that can be part of a secret on any best path.

The field learns from a bounded sample of documents, with the patterns' matches as labels. Each match is also shown at half its length and
under another name, cut short, and in letters only, as the patterns miss secrets like that. Every text is scanned whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.words import slices

KINDS = ("assign", "access", "hex", "crf")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ANY_NAME = re.compile("|".join(_NAMES), re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_HEX_ONLY = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_PARTS = re.compile(r"[A-Za-z_-]++(?==)|=+|[A-Za-z0-9+/_.=-]+|\s+|[^\W\d_A-Za-z]+|.", re.S)
_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]*[A-Za-z0-9]")
_NEAR = 40  # characters kept on either side of a match that is shown in another form
_LEADS = ("pwd: ", "pass = ", 'passphrase: "', "Bearer ", "key: '", "auth=")
_LETTERS = str.maketrans("0123456789", "ghijkmpqrs")
ROW = 5  # tokens in a row that the field learns from

FEATURES, ACTIVE = 1 << 18, 18  # so many that few words share a feature with a telling one
_NEVER = -1e4
PARTS_SIZE = 32 << 20  # numbered parts are forgotten between texts once they take so many bytes
Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of every match of the fixed patterns, by start, then kind as listed."""
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"x" * 24 in text.encode().translate(_HEX_ONLY):
        found += [("hex", *m.span()) for m in _HEX.finditer(text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class Parts(dict):
    """Numbers the distinct tokens, marks, gaps and other words of texts.

    A row of ``table`` has the features of one: nine of its own, three for tokens up to three parts later, and one for the token before it.
    """

    GAP, OTHER, TOKEN = range(3)

    def __init__(self) -> None:
        self.table, self.kind, self.named, self.size = np.zeros((1024, 13), np.int32), np.zeros(1024, np.int8), np.zeros(1024, bool), 0
        self[""] = 0  # stands before and after each text

    def __missing__(self, part: str) -> int:
        n = self[part] = len(self)
        self.size += 100 + len(part)
        if n == len(self.kind):
            self.table, self.kind, self.named = (np.concatenate([x, np.zeros_like(x)]) for x in (self.table, self.kind, self.named))
        if part.isspace():
            return n
        self.kind[n] = self.TOKEN if _TOKEN.match(part) else self.OTHER
        word = part.lower()
        self.named[n] = any(name in word for name in _NAMES)
        place = xxhash.xxh64_intdigest(word)
        self.table[n, 9:] = [1 + (place >> 16 * k) * 5 % (FEATURES - 1) if k else 1 + place % (FEATURES - 1) for k in range(4)]
        if self.kind[n] == self.TOKEN:
            size, digits, turns, marks, dots = len(part), 0, 0, 0, 0
            if not part.isalpha():
                digits = sum(c.isdigit() for c in part)
                turns = sum(a.isdigit() != b.isdigit() for a, b in zip(part, part[1:]))
                marks, dots = sum(c in "+/_=-" for c in part), part.count(".")
            self.table[n, :9] = _shape(min(12, size // 4), 10 * digits // size, min(8, 16 * turns // size), min(3, marks), min(3, dots), part.isupper(), part.islower(), not word.strip("0123456789abcdef"))
        return n


@lru_cache(1 << 14)
def _feature(name: str) -> int:
    return 1 + xxhash.xxh32_intdigest(name) % (FEATURES - 1)


@lru_cache(1 << 14)
def _shape(*values: int) -> list[int]:
    return [_feature("bias"), *(_feature(f"{name} {value}") for name, value in zip(("size", "digits", "turns", "marks", "dots", "upper", "lower", "hex"), values))]


def text_features(text: str) -> list[int]:
    """What the field knows of the text that a token stands in."""
    return [_feature(f"file {len(text).bit_length()}"), _feature(f"lines {text.count(chr(10)) > 20}")]


def tokens(text: str, parts: Parts, about: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, features) of all tokens of a text; ``about``: its ``text_features``. Features are a column for each token."""
    found = _PARTS.findall(text)
    ids = np.fromiter(map(parts.__getitem__, found), np.int64, len(found))
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
    starts = np.concatenate([[0], ends[:-1]])
    seen = np.flatnonzero(parts.kind[ids] != parts.GAP)
    ids, starts, ends = np.concatenate([[0, 0, 0], ids[seen], [0]]), starts[seen], ends[seen]
    at = np.flatnonzero(parts.kind[ids] == parts.TOKEN)
    joined = np.concatenate([[False], starts[1:] == ends[:-1], [False]])
    near = parts.named[ids[at - 1]] | parts.named[ids[at - 2]] | parts.named[ids[at - 3]]
    out = np.zeros((ACTIVE, len(at)), np.int32)
    out[:9] = parts.table[ids[at], :9].T
    for k in range(3):
        out[9 + k] = parts.table[ids[at - 1 - k], 9 + k]
    out[12] = parts.table[ids[at + 1], 12]
    for k, (name, yes) in enumerate((("ahead", joined[at - 3]), ("behind", joined[at - 2]), ("name near", near)), 13):
        out[k] = np.where(yes, _feature(f"{name} True"), _feature(f"{name} False"))
    out[16:18] = np.array(about)[:, None]
    return starts[at - 3], ends[at - 3], out


def _disguised(text: str, start: int, end: int, value: int) -> Iterator[tuple[str, int]]:
    """Texts that show the secret from ``value`` to ``end`` in other forms, and where it starts in them; its match starts at ``start``."""
    secret, after, pick = text[value:end], text[end : end + _NEAR], xxhash.xxh32_intdigest(text[value:end])
    before = _ANY_NAME.sub("key", text[max(0, value - _NEAR) : value])
    yield before + secret[: max(10, len(secret) // 2)] + after, len(before)
    before = text[max(0, start - _NEAR) : start]
    for k, form in enumerate((secret[-6 - pick % 4 :], secret.translate(_LETTERS)[: 8 + pick % 16], secret.translate(_LETTERS).lower()[: 6 + pick % 5])):
        lead = before + _LEADS[(pick // 16 + k) % len(_LEADS)]
        yield lead + form + after, len(lead)


class SecretField:
    """States: outside, begin, inside. Feature 0 stands for none."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves

    @staticmethod
    def _allowed(moves: np.ndarray) -> np.ndarray:
        moves = moves.copy()
        moves[0, 2] = _NEVER  # inside follows begin or inside only
        return moves

    @classmethod
    def fit(cls, rows: list[list[list[int]]], tags: list[list[int]], steps: int = 150, penalty: float = 1e-3) -> SecretField:
        """Maximum likelihood by gradient ascent with momentum over all rows at once (forward and backward sums)."""
        n, longest = len(rows), max(map(len, rows), default=1)
        active, gold, real = np.zeros((n, longest, ACTIVE), np.int64), np.zeros((n, longest), np.int64), np.zeros((n, longest), bool)
        for i, (row, tag) in enumerate(zip(rows, tags)):
            active[i, : len(row)], gold[i, : len(row)], real[i, : len(row)] = row, tag, True
        weights, moves = np.zeros((FEATURES, 3)), np.zeros((3, 3))
        squares = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
        truth = np.eye(3)[gold] * real[..., None]
        prior = np.concatenate([np.zeros((n, 1), np.int64), gold[:, :-1]], axis=1)
        true_moves = np.zeros((3, 3))
        np.add.at(true_moves, (prior[real], gold[real]), 1)
        total = lambda x, axis: np.log(np.exp(x - x.max(axis=axis, keepdims=True)).sum(axis=axis)) + x.max(axis=axis)
        for _ in range(steps):
            scores, step = weights[active].sum(axis=2) * real[..., None], cls._allowed(moves)
            ahead, behind = np.zeros((n, longest, 3)), np.zeros((n, longest, 3))
            for t in range(longest):
                ahead[:, t] = scores[:, t] + (step[0] if t == 0 else total(ahead[:, t - 1, :, None] + step, 1))
            for t in range(longest - 2, -1, -1):
                follow = total(step + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
                behind[:, t] = np.where(real[:, t + 1, None], follow, 0)
            both = ahead + behind
            chance = np.exp(both - total(both, 2)[..., None]) * real[..., None]
            expected = np.zeros((3, 3))
            expected[0] += chance[:, 0].sum(axis=0)
            for t in range(1, longest):
                pair = ahead[:, t - 1, :, None] + step + (scores[:, t] + behind[:, t])[:, None, :]
                pair = np.exp(pair - total(pair.reshape(n, 9), 1)[:, None, None])
                expected += pair[real[:, t]].sum(axis=0)
            missing = np.repeat((truth - chance).reshape(-1, 3), ACTIVE, axis=0)
            slope = np.stack([np.bincount(active.ravel(), missing[:, state], FEATURES) for state in range(3)], axis=1)
            slopes = [slope / n - penalty * weights, (true_moves - expected) / n - penalty * moves]
            slopes[0][0] = 0
            for value, grad, square in zip((weights, moves), slopes, squares):
                square += grad**2
                value += 0.3 * grad / np.sqrt(square)
        return cls(weights.astype(np.float32), cls._allowed(moves))

    def decode(self, row: list[list[int]]) -> list[int]:
        """The best tags of one row of tokens."""
        return self.best(self.weights[np.array(row)].sum(axis=1)).tolist()

    def best(self, scores: np.ndarray) -> np.ndarray:
        """The best tags of tokens with these scores for each state.

        The end of a secret can always be left outside instead. So a token from which no row of tokens gains by being
        tagged, whatever the moves, is outside on the best path, and the path is searched between such tokens only.
        """
        tags, back = np.zeros(len(scores), np.int64), self.moves[:, 0]
        gains = scores[:, 1:].max(axis=1) - scores[:, 0] + self.moves[:, 1:].max() - back.min()
        sums = np.cumsum(gains)
        most = np.maximum.accumulate(sums[::-1])[::-1] - sums + gains
        at = np.flatnonzero(most >= back[0] - back.max() - 1e-6)
        for part in np.split(at, np.flatnonzero(np.diff(at) > 1) + 1) if len(at) else []:
            tags[part] = self._path(scores[part], back if part[-1] + 1 < len(scores) else 0)
        return tags

    def _path(self, scores: np.ndarray, last: np.ndarray | int) -> list[int]:
        best, back = self.moves[0] + scores[0], []
        for score in scores[1:]:
            paths = best[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + score
        tags = [int((best + last).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


def field_spans(text: str, field: SecretField, known: list[Span], parts: Parts) -> list[Span]:
    """Spans that the field finds apart from the ``known`` ones."""
    starts, ends, features = tokens(text, parts, text_features(text))
    scores = np.zeros((len(starts), 3))
    for column in features:
        scores += field.weights[column]
    tags = field.best(scores)
    found: list[list[int]] = []
    for n in np.flatnonzero(tags).tolist():
        if tags[n] == 1:
            found.append([int(starts[n]), int(ends[n])])
        else:
            found[-1][1] = int(ends[n])
    return [("crf", a, b) for a, b in found if not any(a < end and start < b for _, start, end in known)]


def _examples(text: str, parts: Parts) -> Iterator[tuple[np.ndarray, list[int]]]:
    """(features, tags) of rows of tokens: around each match, its other forms, and some of the tokens outside."""
    about = text_features(text)
    starts, ends, features = tokens(text, parts, about)
    tags = np.zeros(len(starts), np.int64)
    for kind, start, end in pattern_spans(text):
        value = _ASSIGN.match(text, start).start(2) if kind == "assign" else start
        own = slice(np.searchsorted(ends, value, side="right"), np.searchsorted(starts, end))
        if tags[own].any():
            continue
        tags[own] = 2
        tags[own.start] = 1
        # The same neighbours without a secret come first in each row, so that they are not taken for a sign of one.
        before = text[max(0, start - _NEAR) : start]
        first, _, plain = tokens(before + text[end : end + _NEAR], parts, about)
        n = int(np.searchsorted(first, len(before)))
        plain = plain[:, max(0, n - 1) : n + 2]
        for other, at in _disguised(text, start, end, value):
            first, _, shown = tokens(other, parts, about)
            n = int(np.searchsorted(first, at))
            row = np.concatenate([plain, shown[:, max(0, n - 2) : n + 1]], axis=1)
            yield row, [0] * (row.shape[1] - 1) + [1]
    outside = np.flatnonzero(tags == 0)
    like = outside[(ends - starts >= 8)[outside] & (features[2] != _feature("digits 0"))[outside]]
    marked = outside[(features[13] == _feature("ahead True"))[outside]]
    for n in [*np.flatnonzero(tags == 1), *(n for some in (like, marked, outside) for n in some[:: len(some) // 3 + 1])]:
        first = n if tags[max(0, n - 2) : n].any() else max(0, n - 2)
        if tags[first] < 2:
            yield features[:, first : first + ROW], tags[first : first + ROW].tolist()


def train(docs: DataFrame, sample: int = 20000, rows: int = 6000) -> SecretField | None:
    """Fit on tokens of at most ``sample`` documents, taken by the hash of doc_id, and of those on at most ``rows`` rows of neighbours.

    None if the sample has no matches to learn from.
    """
    chosen = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts()
        for batch in slices(batches, "text"):
            out = []
            for text in batch.column("text").to_pylist():
                parts = parts if parts.size < PARTS_SIZE else Parts()
                out += [{"active": row.T.ravel(), "tags": tags} for row, tags in _examples(text or "", parts)]
            yield pa.RecordBatch.from_pylist(out, pa.schema([("active", pa.list_(pa.int32())), ("tags", pa.list_(pa.int32()))]))

    found = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text").mapInArrow(run, "active array<int>, tags array<int>")
    # Rows with a secret first, so that a few among many documents are all learnt from, up to half of the rows.
    bad = found.where(F.array_max("tags") > 0).orderBy(F.xxhash64("active"), "active", "tags").limit(rows // 2).toArrow().to_pylist()
    good = found.where(F.array_max("tags") == 0).orderBy(F.xxhash64("active"), "active").limit(rows // 2).toArrow().to_pylist()
    if not bad:
        return None
    return SecretField.fit([np.reshape(r["active"], (-1, ACTIVE)).tolist() for r in bad + good], [r["tags"] for r in bad + good])


def scan(docs: DataFrame, field: SecretField | None) -> DataFrame:
    """(doc_id, spans) of every row of ``docs`` (doc_id, text, any other columns).

    spans: kind (assign, access, hex or crf), start and end in code points, by start and then kind; end is exclusive. A null text
    has none. Matches of the patterns are always among them; without a ``field`` there are no others.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = Parts()
        for batch in slices(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text or "")
                if field and text:
                    parts = parts if parts.size < PARTS_SIZE else Parts()
                    spans = sorted(spans + field_spans(text, field, spans, parts), key=lambda s: (s[1], KINDS.index(s[0])))
                rows.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")
