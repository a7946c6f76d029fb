import numpy as np

from trendlens.llm.words import ragged, span_hashes


def test_equal_spans_hash_equally_wherever_they_stand():
    word, long = b"some word", b"x" * (3 << 20)
    text = b" ".join([word, b"other", long, word, b"a" * (1 << 20), long, word, b""])
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    hashes = span_hashes(data, starts, ends)
    pieces = [text[a:b] for a, b in zip(starts, ends)]
    for i, one in enumerate(pieces):
        for j, other in enumerate(pieces):
            assert (hashes[i] == hashes[j]) == (one == other)


def test_different_words_at_any_place_hash_differently():
    text = b"".join(b"%06d " % i for i in range(200_000))
    starts = np.arange(200_000) * 7
    assert len(np.unique(span_hashes(np.frombuffer(text, np.uint8), starts, starts + 6))) == 200_000


def test_ragged():
    assert ragged(np.array([5, 0, 9]), np.array([2, 0, 3])).tolist() == [5, 6, 9, 10, 11]
    assert ragged(np.zeros(0, int), np.zeros(0, int)).tolist() == []
