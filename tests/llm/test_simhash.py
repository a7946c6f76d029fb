import random

import numpy as np
import xxhash

from trendlens.llm import simhash


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_components(marks, distance):
    label = list(range(len(marks)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprint_matches_plain_version():
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", "Zwei Wörter", "a b c d", "A b\x0bc d E", "x y z"]
    texts += [" ".join(rng.choices(["the", "Of", "and", "é", "x"], k=n)) for n in (5, 40, 700)]
    for text in texts:
        assert simhash.fingerprint(text) == plain_fingerprint(text), text


def test_buckets_and_chains_keep_every_link(spark):
    rng = random.Random(2)
    base = rng.getrandbits(64)
    for distance in (1, 3, 4, 7):
        marks = {rng.getrandbits(64) for _ in range(30)} | {base}
        for _ in range(60):
            mark = rng.choice(sorted(marks))
            for bit in rng.sample(range(64), rng.randint(1, distance + 1)):
                mark ^= 1 << bit
            marks.add(mark)
        marks = sorted(marks)
        signed = np.array(marks, np.uint64).view(np.int64).tolist()
        rows = spark.createDataFrame([(x,) for x in signed], "value long")
        keys = rows.select(simhash.F.explode(simhash.bucket_keys(rows["value"], distance)).alias("key"), "value")
        links = keys.repartition(3, "key").sortWithinPartitions("key").mapInArrow(simhash.link_buckets(distance), "a long, b long")
        found = {(a % 2**64, b % 2**64) for a, b in links.collect()}
        assert all((a ^ b).bit_count() <= distance for a, b in found)
        group = {m: m for m in marks}
        for _ in marks:
            for a, b in found:
                group[a] = group[b] = min(group[a], group[b])
        assert [group[m] for m in marks] == [marks[i] for i in plain_components(marks, distance)]


def test_large_bucket_is_connected_without_all_pairs():
    values = np.array([1 << a | 1 << b for a in range(30, 60) for b in range(a + 1, 60)], np.uint64)
    links = [pair for a, b in simhash.connect(values, simhash._chain_masks(4)[0]) for pair in zip(a, b)]
    assert len(links) == len(values) - 1


def test_components_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    near = text + " tail"
    rows = [(5, text, "x"), (3, near, "x"), (9, text, None), (9, text, None), (7, None, "x"), (8, "", "x"), (None, "lone words here", "x"), (1, "other text", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    marks = {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert (marks[5] ^ marks[3]).bit_count() <= 4
    got = sorted(map(tuple, simhash.near_duplicates(docs).select("doc_id", "component_id").collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (9, 3), (9, 3), (7, 7), (8, 7), (None, None), (1, 1)], key=str)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r[0] for r in kept.collect()), key=str) == [1, 3, 7, None]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
