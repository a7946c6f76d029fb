import random

import numpy as np
import pytest

from trendlens.llm.line_dedup import drop_repeated_lines, repeated_lines
from trendlens.llm.minimal_hash import MinimalHash


def plain(rows, min_chars=10):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_matches_plain_version(spark):
    rng = random.Random(4)
    common = ["Licensed under some terms", "  LICENSED under Some Terms\t", "éééééééééé", "ééééééééé", "ÉÉÉÉÉÉÉÉÉÉ", "short", "", " ", "ten chars!", "nine char"]
    rows = [(i, "\n".join(rng.choices(common, k=rng.randint(1, 6)) + [f"line of document {rng.randint(0, 60)}"])) for i in range(2, 120)]
    rows += [(0, None), (1, ""), (500, "\n".join(common)), (500, "\n".join(common)), (501, "Licensed under some terms\n" * 300)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, keys string")
    got = drop_repeated_lines(docs.repartition(5))
    assert got.columns == ["doc_id", "text", "keys", "n_lines", "n_dropped"]
    assert sorted(map(tuple, got.drop("keys").collect())) == plain(rows)


def test_missing_ids_and_empty_table(spark):
    rows = [(None, "the same long line"), (4, "the same long line"), (None, "another long line"), (None, "another long line")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.text) for r in drop_repeated_lines(docs).collect()), key=str)
    assert got == sorted([(None, ""), (4, "the same long line"), (None, "another long line"), (None, "another long line")], key=str)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_filter_on_the_result_cuts_texts_once(spark):
    docs = spark.createDataFrame([(1, "the same long line"), (2, "the same long line\nand one more line")], "doc_id long, text string")
    got = drop_repeated_lines(docs).where("n_dropped = 0 or length(text) > 3")
    assert got._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [(1, "the same long line"), (2, "and one more line")]


def test_no_python_process_is_started_for_the_routes(spark):
    docs = spark.createDataFrame([(1, "the same long line")], "doc_id long, text string")
    plan = repeated_lines(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "LocalRelation" in plan and "LogicalRDD" not in plan


def test_a_document_with_many_lines(spark):
    text = "\n".join(f"this is line {i}" for i in range(300_000))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "this is line 7\nand one more line")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: (text, 300_000, 0), 2: ("", 300_000, 300_000), 3: ("and one more line", 2, 1)}


def test_minimal_hash_is_minimal_and_perfect():
    for n in (0, 1, 2, 63, 5000):
        keys = np.random.default_rng(n).integers(0, 2**64, n, np.uint64)
        index = MinimalHash.build(keys)
        assert sorted(index.find(keys)) == list(range(n))
        assert len(index.find(keys + np.uint64(1))) == n
    with pytest.raises(ValueError):
        MinimalHash.build(np.ones(2, np.uint64))
