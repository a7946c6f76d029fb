import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trendlens.llm import alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A, B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not (os.path.exists(A) and os.path.exists(B)), reason="TOKENIZER_DIR holds no vocabularies")


def plain(texts):
    """Statistics of every text by comparing the byte range of each token with every other."""
    a_model, b_model = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a_model.encode_special_tokens = True
    plain_bytes = [*range(33, 127), *range(161, 173), *range(174, 256)]
    chars = {chr(b): b for b in plain_bytes} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain_bytes)}
    b_bytes = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    spans = lambda ids, size: [(i, sum(size[:k]), sum(size[: k + 1])) for k, i in enumerate(ids)]
    rows, total = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        pieces = [bytes(chars[c] for c in a_model.id_to_token(i)) for i in a], [b_bytes(i) for i in b]
        if not text or any(b"".join(p) != b" " + text.encode() for p in pieces):
            rows.append(None)
            continue
        a, b = (spans(ids, [*map(len, p)]) for ids, p in zip((a, b), pieces))
        links = [(i, j) for i, s, e in a for j, t, u in b if max(s, t) < min(e, u)]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [",".join(str(i) for i, _, e in a if s < e <= c) + "|" + ",".join(str(i) for i, _, e in b if s < e <= c) for s, c in zip([0, *cuts], cuts)]
        rows.append((len(a), len(b), len(cuts), links, ";".join(groups)))
        total.update(links)
    most = Counter()
    for (_, j), n in total.items():
        most[j] = max(most[j], n)
    score = lambda links: (len(links), sum(total[p] == most[p[1]] for p in links), sum(total[p] for p in links))
    return [(*r[:3], *score(r[3]), r[4]) if r else (0,) * 6 + ("",) for r in rows], total, most


ODD = ["", None, " ", "  two  spaces ", "a▁b", "<|endoftext|> and <s>", "日本語 テスト", "🙂🙂 é \x00\x01", "a\n\n b\r\n\tc ", "qzxv" * 60, "it's 'll 12345,678.90", " x　y"]


def test_scores_match_a_plain_version(spark, monkeypatch):
    rng = random.Random(2)
    words = "the cat sat on unbelievable mats, and Überraschung! naïve re-aligned tokens 2024 \n\n  x".split(" ")
    texts = ODD + [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(120)] + ["the cat " * 150] * 2
    rows = [(i if i != 20 else None, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, links int").repartition(3)
    corpus = alignment.Corpus(docs, A, B, keep_groups=True)
    got = {r.doc_id: r for r in corpus.scores().collect()}
    expected, total, most = plain(texts)
    for (doc, *_), want in zip(rows, expected):
        r = got[doc]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) == want
        assert r.groups_sha256 == (sha256(want[-1].encode()).hexdigest() if want[-1] else "")
    pairs = {(r.a_id, r.b_id): r for r in corpus.pair_counts().collect()}
    assert {p: r.links for p, r in pairs.items()} == total
    assert all(r.best == (r.links == most[r.b_id]) and 0 < r.docs <= r.links for r in pairs.values())
    assert len(got) == len(rows)


def test_long_texts_are_aligned_in_parts(monkeypatch):
    monkeypatch.setattr(alignment, "AT_ONCE", 50)
    aligner = alignment.Aligner(alignment.Codec(open(A, encoding="utf-8").read(), plain=True), open(B, "rb").read())
    texts = ["some words, and  more of them.\n" * 20, "x" * 500, *filter(None, ODD)]
    found = {}
    for numbers, links in aligner.align(texts):
        for number, own, stats in zip(numbers, links.groups, links.stats):
            found.setdefault(number, []).append((own, stats))
    assert len(found[0]) > 5
    for number, want in enumerate(plain(texts)[0]):
        own = found.get(number, [])
        assert ";".join(g for g, _ in own) == want[-1]
        assert tuple(np.sum([s for _, s in own], axis=0)) == want[:4] if own else want[0] == 0


def test_bitmaps_round_trip():
    rng = np.random.default_rng(4)
    cells = np.unique(np.concatenate([rng.integers(0, 40 * 1000, 3000), np.arange(5000, 5900)]))
    packed = alignment.pack_bitmaps(cells // 1000, cells % 1000, 1000)
    assert len(packed["many"]) and len(packed["few"])
    back = np.concatenate([key * 1000 + doc for key, doc in alignment.unpack_bitmaps(packed, 1000)])
    assert np.array_equal(np.sort(back), cells)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_links, r.count_sum, r.groups_sha256) for r in alignment.Corpus(docs, A, B).scores().collect()) == [(1, 0, 0, ""), (2, 0, 0, "")]
    assert alignment.Corpus(docs.limit(0), A, B).scores().count() == 0


def test_remembered_words_are_not_encoded_again():
    with open(B, "rb") as file:
        pieces = alignment.Pieces(file.read())
    first = pieces.encode(b" two words  two")
    assert pieces.encode(" two a▁b".encode()) is None and pieces.misspelt == {" a▁b".encode()}
    pieces.model = None
    assert pieces.encode(b" two words  two").tolist() == first.tolist()
    assert pieces.encode(" a▁b two".encode()) is None
