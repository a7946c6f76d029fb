import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendlens.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR holds no vocabulary")

ODD = [
    "", " ", "  ", "a  b", "a  b", "x   y", "it's %'s !'re '''s we'LL", "a\n\n b \r\n\tc  ", "<|endoftext|>", "a<|endoftext|> b<|endo",
    "<|endoftext|><|endoftext|>", "日本語 テスト", "é́ ñ​", "🙂🙂 ok", "\x00\x01\x1c\x1d x\x85y", "qzxv" * 50, "1234567 8.5%", "a" * 3000,
]


def test_fragments_encode_like_the_whole_text():
    codec = bpe.Codec(open(FILE, encoding="utf-8").read())
    whole = Tokenizer.from_file(FILE)
    rng = random.Random(5)
    alphabet = list("abestq zx'!%.,<|>0179\n\t\r  ''  ") + ["é", " ", " ", "　", "’", "ß", "語", "🙂", "'s", "'ll", " the", "\u0085", "\x1c", "<|endoftext|>"]
    texts = ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(20000)]
    for text, ids in zip(texts, codec.encode(texts)):
        expected = whole.encode(text, add_special_tokens=False).ids
        assert list(ids) == expected, repr(text)
        assert codec.decode(ids) == whole.decode(expected, skip_special_tokens=False) == text
    assert np.flatnonzero(codec.cut(b"one two three")).tolist() == [0, 3, 7, 13]


def test_patterned_texts_are_told_apart():
    """Thue-Morse strings and their complements collide under any polynomial hash modulo a power of two."""
    first, second = "a", "e"
    for _ in range(10):
        first, second = first + second, second + first
    vocabulary, whole = open(FILE, encoding="utf-8").read(), Tokenizer.from_file(FILE)
    expected = [whole.encode(t, add_special_tokens=False).ids for t in (first, second)]
    together, apart = bpe.Codec(vocabulary), bpe.Codec(vocabulary)
    assert [i.tolist() for i in together.encode([first, second])] == expected
    assert [apart.encode([t])[0].tolist() for t in (first, second)] == expected


def test_special_tokens_as_plain_text():
    codec, whole = bpe.Codec(open(FILE, encoding="utf-8").read(), plain=True), Tokenizer.from_file(FILE)
    whole.encode_special_tokens = True
    for text in ODD:
        assert codec.encode([text])[0].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_part_of_a_character_decodes_like_the_library():
    codec, whole = bpe.Codec(open(FILE, encoding="utf-8").read()), Tokenizer.from_file(FILE)
    ids = whole.encode("a🙂語b", add_special_tokens=False).ids
    for cut in range(len(ids)):
        assert codec.decode(np.array(ids[cut:])) == whole.decode(ids[cut:], skip_special_tokens=False)


def test_round_trip_of_odd_rows(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "y"), (1, None, None), (1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = bpe.encode(docs, FILE)
    back = bpe.decode(encoded, FILE).collect()
    assert sorted((str(r.doc_id), r.text) for r in back) == sorted((str(i), t or "") for i, t, _ in rows)
    assert all(r.n_tokens * 4 == len(r.ids) for r in back)
    assert encoded.where("doc_id is null").first().n_tokens == 2
    assert bpe.encode(docs.limit(0), FILE).count() == 0
