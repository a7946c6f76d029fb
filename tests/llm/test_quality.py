import random

from trendlens.llm import quality


def made_up(n, seed):
    """Rows made up for the test: calm sentences, and shouting or repetition."""
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("aeioutnshrld", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 120))]
        good = rng.random() < 0.7
        text = " ".join(words) if good else rng.choice(["!! ".join(words).upper(), " ".join(w for w in words for _ in range(9))])
        rows.append((i, text, f"s{rng.randint(0, 5)}", "en", "x"))
        labels.append((i, int(good)))
    return rows, labels


SCHEMA = "doc_id long, text string, source string, lang string, quality string"


def test_held_out_accuracy_and_odd_rows(spark):
    rows, labels = made_up(900, 1)
    odd = [(2000, None, None, None, None), (2001, "", "s1", "en", "x"), (None, "calm words here", "s1", "en", "x"), (5, *rows[5][1:])]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    known = spark.createDataFrame(labels[:500] + [(2001, None), (None, 1), (3, labels[3][1])], "doc_id long, quality int")
    scores = quality.score(docs, known, sample=400).collect()
    assert len(scores) == len(rows) + len(odd)
    assert all(0 <= r.quality <= 1 for r in scores)
    truth = dict(labels[500:])
    right = [r.keep == bool(truth[r.doc_id]) for r in scores if r.doc_id in truth]
    assert sum(right) > 0.95 * len(right) == 380
    kept = quality.keep_good(docs, known, sample=400)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in scores if r.keep} | {None}


def test_without_labels_everything_stays(spark):
    docs = spark.createDataFrame(made_up(5, 2)[0], SCHEMA)
    for labels in ([], [(1, 1), (2, 1)]):
        assert quality.keep_good(docs, spark.createDataFrame(labels, "doc_id long, quality int")).count() == 5
    assert quality.score(docs.limit(0), spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")).count() == 0


def test_documents_are_judged_where_they_are_read(spark):
    rows, labels = made_up(60, 3)
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = quality.keep_good(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    assert 0 < kept.count() < 60
