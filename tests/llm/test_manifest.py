import random
from hashlib import sha256

from pyspark.sql import functions as F

from trendlens.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """The top of a tree and, for each leaf, what stands before and after it on each level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for start in runs:
            run = nodes[start : start + 16]
            for k, below in enumerate(members[start : start + 16]):
                for i in below:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
        members = [sum(members[s : s + 16], []) for s in runs]
        nodes = [digest("".join(nodes[s : s + 16])) for s in runs]
    return nodes[0], paths


def plain(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, plain_leaf(row), row[0]))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, _, leaf, _ in sorted(sources[s])]) for s in order}
    root, above = plain_tree([trees[s][0] for s in order])
    return root, sorted(
        ((doc, leaf, trees[s][0], root, path + above[k]) for k, s in enumerate(order) for (_, _, leaf, doc), path in zip(sorted(sources[s]), trees[s][1])), key=repr
    )


def test_proofs_match_a_plain_tree(spark, tmp_path):
    rng = random.Random(3)
    sizes = {"big": 4200, "a": 257, "b": 256, "c": 17, "d": 16, "é": 1, "Z": 1, "": 2, None: 33}
    rows = [(rng.randrange(10**6), s, rng.choice(["en", None]), rng.choice([1, None]), rng.choice(["some Text", "", None, "ü\n"])) for s, n in sizes.items() for _ in range(n)]
    rows += [(5, "a", "en", 3, "twice")] * 2 + [(None, "a", None, None, None), (None, "c", None, None, "x")]
    rows += [(i, f"s{i}", "en", 1, "many sources") for i in range(300)]
    docs = spark.createDataFrame([(*r, "x", i) for i, r in enumerate(rows)], "doc_id long, source string, lang string, n_chars long, text string, tree string, mark int")
    path = str(tmp_path / "m")
    manifest.write_manifest(docs.repartition(6), path, kept=["mark"])
    proofs = manifest.read_proofs(spark, path)
    root, expected = plain(rows)
    got = proofs.withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).withColumn("other", manifest.fold(F.lit("0" * 64), F.col("proof"))).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in got), key=repr) == expected
    assert {r.folded for r in got} == {root} and root not in {r.other for r in got}
    assert sorted(r.mark for r in got) == list(range(len(rows)))
    assert all(plain_leaf(rows[r.mark]) == r.leaf for r in got)


def test_one_row_and_none(spark, tmp_path):
    docs = spark.createDataFrame([(1, "s", "en", 2, "hi")], "doc_id long, source string, lang string, n_chars long, text string")
    manifest.write_manifest(docs, str(tmp_path / "one"))
    (row,) = manifest.read_proofs(spark, str(tmp_path / "one")).collect()
    assert row.leaf == row.subroot == row.root == plain_leaf((1, "s", "en", 2, "hi")) and row.proof == []
    manifest.write_manifest(docs.limit(0), str(tmp_path / "none"))
    assert manifest.read_proofs(spark, str(tmp_path / "none")).count() == 0
