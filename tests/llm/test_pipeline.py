"""The corpus pipeline as a whole and each of its stages on odd rows."""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not os.path.exists(os.path.join(FOLDER, "byte_bpe_50k.json")), reason="TOKENIZER_DIR holds no vocabularies")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "harbour lantern meadow copper whistle orchard winter bridge kettle saddle ribbon thunder marble pepper velvet canyon timber saffron".split()


def prose(rng, lines):
    return "\n".join(" ".join(rng.choices(WORDS, k=12)) + f" {rng.randrange(10**9)}." for _ in range(lines))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: 40 good ones, each with a copy that differs in one line, 30 junk texts and one with a passage of the benchmark."""
    path, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(6)
    good = [prose(rng, 20) for _ in range(40)]
    copies = [text.rsplit("\n", 1)[0] + f"\nThis line is the only new one, {k}." for k, text in enumerate(good)]
    junk = [" ".join("".join(rng.choices("#$%&@!?xzq0", k=6)) for _ in range(80)) for _ in range(30)]
    passage = " ".join(f"question{k}" for k in range(30))
    texts = good + copies + junk + [prose(rng, 20) + "\n" + passage]
    documents = [(i, text, "en", "s", len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(not 80 <= i < 110), 0) for i in range(0, 110, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_one_of_each_near_copy_is_left_and_no_scraps(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(40))
    assert min(r.n_tokens for r in rows) > 200


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, folder, name, stage):
    odd = [(500, None, None, None, None), (501, "", "en", "s", 0), (None, "no id at all", None, "s", 12), (502, "the same row twice", "en", "s", 18), (502, "the same row twice", "en", "s", 18)]
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert stage(spark, docs, folder).count() == 0
    found = stage(spark, spark.createDataFrame(odd, SCHEMA), folder)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert found.columns == docs.columns
    kept = [r.doc_id for r in found.collect()]
    assert set(kept) <= {500, 501, 502, None}
    if name != "quality classifier":
        assert 502 in kept and None in kept
