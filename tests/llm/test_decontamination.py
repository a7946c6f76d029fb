import random
import re

import numpy as np

from trendlens.llm.decontamination import cut_spans, drop_contaminated, find_passages
from trendlens.llm.phrase_index import PhraseIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(doc, items, window):
    words, hit, found = split(doc), set(), set()
    for item, text in items:
        own = split(text)
        for s in range(max(1, len(own) - window + 1) if own else 0):
            phrase = own[s : s + window]
            for at in range(len(words) - len(phrase) + 1):
                if words[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_suffixes_are_in_order():
    rng = np.random.default_rng(3)
    for n, top in ((1, 1), (40, 1), (300, 2), (2000, 900), (500, 0)):
        text = rng.integers(0, top + 1, n)
        if n == 300:
            text[50:250] = np.tile(text[50:60] | 1, 20)
        zeros = np.cumsum(text == 0)
        key = [(-n + int(z)) if s == 0 else int(s) for s, z in zip(text, zeros)]
        assert suffix_order(text).tolist() == sorted(range(n), key=lambda i: key[i:])


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(7)
    text = rng.integers(0, 5, 3000)
    text[-1] = 0
    index = PhraseIndex(text, 6)
    phrases, lengths = rng.integers(1, 7, (300, 6)), rng.integers(1, 7, 300)
    low, high = index.search(phrases, lengths)
    for phrase, size, a, b in zip(phrases, lengths, low, high):
        want = [i for i in range(len(text) - size + 1) if (text[i : i + size] == phrase[:size]).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def test_matches_plain_version_in_any_number_of_blocks(spark):
    rng = random.Random(9)
    word = lambda: rng.choice(["The", "of", "x", "É", "7", "ab", "日本"])
    items = [(i, " ".join(word() for _ in range(rng.randint(1, 12)))) for i in range(12)]
    items += [(3, "A repeated id, with words of its own"), (20, None), (21, " .,! "), (10, "of the")]
    rows = [(i, rng.choice([", ", "-", " "]).join(word() for _ in range(rng.randint(0, 80)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, items[0][1]), (102, items[0][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((d, *plain(t, items, 4)) for d, t in rows)
    for chars in (1 << 20, 60):
        found = find_passages(docs, benchmark, 4, chars)
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == want
    texts = dict(rows)
    for r in found.collect():
        assert sum(len(split(texts[r.doc_id][a:b])) for a, b in r.spans) == r.n_hit
    assert find_passages(docs, benchmark.limit(0), 4).where("n_hit > 0 or n_words is null").count() == 0
    assert find_passages(docs.limit(0), benchmark, 4).count() == 0


def test_dropping_and_cutting(spark):
    phrase = "one two three four five six seven eight nine ten"
    rows = [(1, f"Before. {phrase.upper()}! After"), (2, "clean"), (None, phrase), (3, None)]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(None, phrase)], "item_id long, text string")
    assert sorted(r[0] or 0 for r in drop_contaminated(docs, benchmark).collect()) == [0, 2, 3]
    found = find_passages(docs, benchmark).where("doc_id = 1").join(docs, "doc_id")
    assert found.select(cut_spans(found["text"], found["spans"])).first()[0] == "Before. ! After"
    assert found.first()["items"] == []
