import itertools
import random

import numpy as np

from trendlens.llm.secret_scan import ACTIVE, Parts, SecretField, pattern_spans, scan, text_features, tokens, train

# All keys and passwords here are made up for the tests.


def test_patterns():
    key = "AKIA" + "Q1" * 8
    text = f"é Token: 'abc.d/e=' ſecret=abcdefgh api_key=token: abcdefgh PASSWORD   =\"x1\" {key} AKIA1 {'0a' * 12} {'f' * 23}"
    want = [("assign", "Token: 'abc.d/e="), ("access", key), ("hex", "0a" * 12)]
    assert [(k, text[a:b]) for k, a, b in pattern_spans(text)] == want
    nested = "token=" + "a1" * 20
    assert pattern_spans(nested) == [("assign", 0, 46), ("hex", 6, 46)]


def test_every_token_is_seen():
    text = "call 555-0134-99 x9 é8f8f8f8f, pwd: hunter2 'q9w8e7r6' key=Zm9v== Bearer abcdefgh -"
    starts, ends, features = tokens(text, Parts(), text_features(text))
    assert [text[a:b] for a, b in zip(starts, ends)] == "call 555-0134-99 x9 8f8f8f8f pwd hunter2 q9w8e7r6 key Zm9v== Bearer abcdefgh".split()
    assert features.shape == (ACTIVE, 11) and (features[:9] > 0).all()
    assert tokens("", Parts(), text_features(""))[2].shape == (ACTIVE, 0)


def test_lines_of_the_whole_text_count():
    assert text_features("x" * 6000 + "\n" * 30)[1] == text_features("\n" * 30)[1] != text_features("x" * 6000)[1]


def test_viterbi_finds_the_best_of_all_paths():
    rng = np.random.default_rng(1)
    field = SecretField(rng.normal(size=(40, 3)), SecretField._allowed(rng.normal(size=(3, 3))))
    for size in (1, 2, 5):
        row = rng.integers(0, 40, (size, ACTIVE))
        score = lambda tags: sum(field.weights[f].sum(axis=0)[t] + field.moves[p, t] for f, p, t in zip(row, (0, *tags), tags))
        assert field.decode(row.tolist()) == list(max(itertools.product(range(3), repeat=size), key=score))


def test_short_and_all_letter_secrets(spark):
    rng = random.Random(3)
    code = lambda n, letters: "".join(rng.choices(letters, k=n))
    prose = lambda n: " ".join(rng.choices("the quick brown fox said: it jumps over (lazy) dogs, and 12 others in 2024; see \"more\" below.".split(), k=n))
    known = [(i, f"{prose(20)} {('password=', 'token: ')[i % 2]}{code(18, '0123456789abcdef')} {prose(20)}" if i % 3 else prose(40)) for i in range(600)]
    held_out = ["pwd: hunter2", "pwd: k3x9q", "Bearer qwhzkvbnmtrplk", "pass = xkqvzjw"]
    texts = [(i, f"{prose(15)} {held_out[i % 5]} {prose(15)}" if i % 5 < 4 else prose(30)) for i in range(100)]
    make = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [texts[r.doc_id][1][s.start : s.end] for s in r.spans] for r in scan(make(texts), train(make(known))).collect()}
    right = [found[i] == ([held_out[i % 5].split()[-1]] if i % 5 < 4 else []) for i in range(100)]
    assert sum(right) >= 95, [f for f, r in zip(found.items(), right) if not r]


def test_field_learns_and_odd_rows(spark):
    rng = random.Random(8)
    code = lambda n, letters="0123456789abcdef": "".join(rng.choices(letters, k=n))
    rows = []
    for i in range(400):
        # Half of the texts have a number that is no secret; some keys are too short for the patterns and have no name.
        middle = (f'token = "{code(40)}"', f"phone {code(10, '0123456789')}", f"mail a{code(9, '0123456789')}.example", f'key "{code(22)}1"')[i % 4]
        rows.append((i, f"some words before {middle} and after"))
    odd = [(1000, None), (1001, ""), (None, "password=abcdef"), (3, "x" * 100_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows + odd], "doc_id long, text string, spans int")
    field = train(docs.where("doc_id is null or doc_id % 4 < 3"))
    got = {(r.doc_id, len(t or "")): r.spans for r, (_, t) in zip(scan(docs.coalesce(1), field).collect(), rows + odd)}
    kinds = [{s.kind for s in got[r[0], len(r[1])]} for r in rows]
    assert all(k == {"assign", "hex"} for k in kinds[::4])
    assert sum(k == {"crf"} for k in kinds[3::4]) > 80
    assert not any(kinds[1::4]) and not any(kinds[2::4])
    assert got[1000, 0] == got[1001, 0] == got[3, 100_000] == []
    assert [tuple(s) for s in got[None, 15]] == [("assign", 0, 15)]
    assert scan(docs.limit(0), train(docs.limit(0))).count() == 0
