import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendlens.llm.token_store import read_store, write_store

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR holds no vocabulary")


def test_store_gives_back_every_document(spark, tmp_path):
    rows = [(i * 7 % 301, f"text number {i} " * (i % 9)) for i in range(301)]
    rows += [(5, "repeated"), (5, "repeated"), (None, "no id"), (None, None), (-4, ""), (2**40, "far <|endoftext|> away")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(4)
    write_store(docs, FILE, str(tmp_path / "all"), end_id=2, shard_ids=300)
    got = read_store(spark, str(tmp_path / "all")).orderBy("start").collect()
    whole = Tokenizer.from_file(FILE)
    want = {}
    for doc, text in rows:
        want.setdefault(doc, []).append(whole.encode(text or "", add_special_tokens=False).ids + [2])
    seen, start = {}, 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.n_tokens) == (start, len(ids))
        seen.setdefault(r.doc_id, []).append(ids)
        start += len(ids)
    assert {k: sorted(v) for k, v in seen.items()} == {k: sorted(v) for k, v in want.items()}
    order = [r.doc_id for r in got]
    assert order[:2] == [None, None] and order[2:] == sorted(order[2:])

    some = read_store(spark, str(tmp_path / "all"), [5, 2**40, 77777]).collect()
    assert sorted((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in some) == sorted((d, i) for d in (5, 2**40) for i in want[d])


def test_empty_store(spark, tmp_path):
    write_store(spark.createDataFrame([], "doc_id long, text string"), FILE, str(tmp_path / "none"), end_id=2)
    assert read_store(spark, str(tmp_path / "none")).count() == 0
