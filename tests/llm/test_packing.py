import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendlens.llm.packing import Packer, pack, powers_of_two

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
vocabulary = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR holds no vocabulary")


def check(packer, sequences):
    """Every token lies in one piece and no limit is broken."""
    seen = defaultdict(list)
    for pieces in sequences:
        assert (np.sum([packer.needs(p) for p in pieces], axis=0) <= packer.limits).all()
        for example, start, length in pieces:
            assert length > 0
            seen[example] += range(start, start + length)
    assert {i: sorted(s) for i, s in seen.items()} == {i: list(range(n)) for i, n in enumerate(packer.lengths) if n}


@pytest.mark.parametrize("limits", [(64, 100, 64), (64, 3, 64), (64, 100, 20), (64, 5, 30), (50, 2, 1)])
@pytest.mark.parametrize("cut", [True, False])
def test_limits_hold_and_every_token_is_packed(limits, cut):
    rng = random.Random(7)
    lengths = [int(rng.paretovariate(0.7)) % 300 for _ in range(400)]
    packer = Packer(lengths, [rng.randint(0, n) for n in lengths], *limits, cut)
    sequences = list(packer.pack())
    check(packer, sequences)
    if cut:
        for pieces in sequences:
            size = sum(p[2] for p in pieces)
            assert size == limits[0] or size & (size - 1) == 0


def test_the_example_with_the_greatest_dot_product_comes_first():
    # Room 10, 4, 10. The needs (6, 1, 0) and (5, 1, 5) give 0.85 and 1.25. Then 5, 3, 5 are left, and of (5, 1, 0) and (2, 1, 2), 0.4375 and 0.3875, the first fits best.
    packer = Packer([6, 5, 5, 2], [6, 0, 5, 0], 10, 4, 10, cut=False)
    assert [[p[0] for p in s] for s in packer.pack()] == [[1, 2], [0, 3]]


def test_whole_examples_fill_sequences_well():
    rng = random.Random(1)
    packer = Packer([rng.randint(20, 900) for _ in range(2000)], [0] * 2000, 1000, 64, 1000, cut=False)
    sequences = list(packer.pack())
    check(packer, sequences)
    assert sum(packer.lengths) > 0.97 * 1000 * len(sequences)
    assert all(length == packer.lengths[i] for s in sequences for i, _, length in s)


def test_powers_of_two():
    assert list(powers_of_two([(0, 0, 5), (1, 3, 2), (2, 0, 6)])) == [[(0, 0, 5), (1, 3, 2), (2, 0, 1)], [(2, 1, 4)], [(2, 5, 1)]]


@vocabulary
def test_pieces_join_to_the_encoded_texts(spark):
    texts = ["", None, "one", "a few words " * 40, "a very long text, " * 4000] + [f"number {i} " * (i % 30) for i in range(200)]
    rows = [(i, t, "Q: why? ", i) for i, t in enumerate(texts)] + [(None, "no id", None, 0), (7, "again", "p", 0), (7, "again", "p", 0)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, question string, length int").repartition(3)
    whole = Tokenizer.from_file(FILE)
    ids = lambda text: whole.encode(text or "", add_special_tokens=False).ids
    for prompt in (None, "question"):
        found, sequences = defaultdict(list), defaultdict(list)
        for r in pack(examples, FILE, end_id=1, tokens=256, segments=8, prompt=prompt).collect():
            assert len(r.ids) == 4 * r.length
            found[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
            sequences[r.sequence_id].append((r.offset, r.length))
        for pieces in sequences.values():
            size = 0
            for offset, length in sorted(pieces):
                assert offset == size
                size += length
            assert len(pieces) <= 8 and size <= 256 and size & (size - 1) == 0
        expected = defaultdict(list)
        for doc, text, question, _ in rows:
            expected[doc].append((ids(question) if prompt else []) + ids(text) + [1])
        for doc, (first, *more) in expected.items():
            if more:  # rows that share a doc_id
                assert sum(len(piece) for _, piece, _ in found[doc]) == sum(map(len, expected[doc]))
            else:
                assert sum((piece for _, piece, _ in sorted(found[doc])), []) == first and {n for _, _, n in found[doc]} == {len(first)}
    assert pack(examples.limit(0), FILE, end_id=1).count() == 0
