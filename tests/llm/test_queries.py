"""What each query returns for a small folder of tables, computed again the plain way."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from trendlens.llm import queries

FOLDER = os.environ.get("TOKENIZER_DIR", "")
vocabulary = pytest.mark.skipif(not os.path.exists(os.path.join(FOLDER, "byte_bpe_50k.json")), reason="TOKENIZER_DIR holds no vocabularies")
SPACE = " \t\n\x0b\x0c\r"
lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text)
digest = lambda text: sha256(text.encode()).hexdigest()


def made_up_documents():
    """Invented texts with copies, shared lines, passages of the benchmark and strings shaped like credentials."""
    rng = random.Random(8)
    words = "river Stone under the Bridge where old boats lie Still and é waters run past ruined mills toward a bright sea".split()
    passage = " ".join(f"item{i}" for i in range(14))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(90)]
    texts += [texts[3], texts[3] + " end", texts[5].upper(), passage, f"before {passage.upper()}, after", "one two three", "ONE-two three!", None, "", " \n ", "\n\n"]
    texts += [f"A line that many hold\n  a LINE that many hold\nown line number {i}\nshort" for i in range(6)]
    key = "AKIA" + "Q7" * 9
    texts += [f"password = 'hunter2-abc' and {key}x", f"api_key:{'9f' * 14} token=short", f"Secret: {'ab12' * 7} {key}", "passwd=12345 tokens=1234567"]
    texts += ["a long text that goes on. " * 9000 + passage]
    return [(i * 3, text, "en" if i % 7 else None, f"s{i % 3}" if i % 11 else None, len(text) if text is not None else None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents = made_up_documents()
    passages = [("b1", " ".join(f"item{i}" for i in range(14))), ("b2", "One two, three"), ("b3", None), (None, "river stone"), ("a", "item0 item1 item2 item3 item4 item5 item6 item7 item8 item9")]
    urls = ["http://Example.com/en/x?q", "https://www.example.com/en/", "http://a.net/es/", "http://net/fr/y", "ftp://b.com/", "http://b.com", "http://xnet/es/", "nothing", None]
    urls += [f"http://site{i}.org/{'spam' if i % 2 else 'news'}/{i}" for i in range(40)]
    pages = [(i, url, f"<nav>no</nav><article><p>Page {i} &amp; more.</article>") for i, url in enumerate(urls)]
    labels = [(d[0], i % 2, 0) for i, d in enumerate(documents) if i % 3]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(passages, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def expected(found):
    return sorted(found, key=repr)


def test_secrets(spark, tables):
    patterns = {
        "assign": re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        "access": re.compile(r"AKIA[A-Z0-9]+"),
        "hex": re.compile(r"[0-9a-f]+"),
    }
    least = {"assign": (2, 6), "access": (0, 20), "hex": (0, 24)}
    got = {r.doc_id: r for r in queries.document_secrets(spark, tables).collect()}
    assert len(got) == len(made_up_documents())
    for doc, text, *_ in made_up_documents():
        spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p) in enumerate(patterns.items()) for m in p.finditer(text or "") if len(m[least[kind][0]]) >= least[kind][1]]
        counts = Counter(k for _, k, _ in spans)
        r, base = got[doc], ",".join(s for _, _, s in sorted(spans))
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (counts[0], counts[1], counts[2], digest(base))
        assert set(base.split(",")) <= set(r.spans.split(","))


@vocabulary
def test_encoded_documents(spark, tables):
    whole = Tokenizer.from_file(queries.vocabulary_file())
    ids = {doc: whole.encode(text or "", add_special_tokens=False).ids for doc, text, *_ in made_up_documents()}
    packed = lambda own: np.array(own, "<u4").tobytes()
    texts = {doc: text or "" for doc, text, *_ in made_up_documents()}
    assert rows(queries.bpe_round_trip(spark, tables)) == expected((d, len(i), sha256(packed(i)).hexdigest(), digest(texts[d])) for d, i in ids.items())
    start, stored = 0, []
    for doc in sorted(ids):
        stored.append((doc, start, len(ids[doc]) + 1, zlib.crc32(packed([*ids[doc], 2]))))
        start += len(ids[doc]) + 1
    assert rows(queries.token_shards(spark, tables)) == expected(stored)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, tables).collect():
        own = [*ids[r.doc_id], 1]
        assert r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(packed(own[r.start : r.start + r.length]))
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    gapless = lambda spans: all(a + n == b for (a, n), (b, _) in zip([(0, 0), *spans], spans))
    assert pieces.keys() == ids.keys() and all(gapless(sorted(p)) and sum(n for _, n in p) == len(ids[d]) + 1 for d, p in pieces.items())
    assert all(gapless(sorted(s)) and (n := sum(n for _, n in s)) <= 2048 and n & (n - 1) == 0 for s in sequences.values())


def test_near_duplicates(spark, tables):
    prints = {}
    for doc, text, *_ in made_up_documents():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a], changed = group[b], True
    assert rows(queries.simhash_groups(spark, tables)) == expected((d, f"{p:016x}", group[d]) for d, p in prints.items())


def test_passages_of_the_benchmark(spark, tables):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    items = [(r.item_id, split(r.text)) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    windows = [(item, own[k : k + 10]) for item, own in items if own for k in range(max(1, len(own) - 9))]
    out = []
    for doc, text, *_ in made_up_documents():
        words, hit, found = split(text), set(), set()
        for item, window in windows:
            for k in (k for k, w in enumerate(words) if w == window[0] and words[k : k + len(window)] == window):
                hit.update(range(k, k + len(window)))
                found.add(item)
        named = sorted(found - {None})
        out.append((doc, len(words), len(hit), len(named), digest(",".join(named)), bool(hit)))
    assert rows(queries.benchmark_passages(spark, tables)) == expected(out)


def test_shared_lines(spark, tables):
    lines = {doc: (text or "").split("\n") for doc, text, *_ in made_up_documents()}
    key = lambda line: lower(line.strip(SPACE))
    holders = defaultdict(set)
    for doc, own in lines.items():
        for line in own:
            holders[key(line)].add(doc)
    kept = {doc: [x for x in own if len(key(x)) < 10 or min(holders[key(x)]) == doc] for doc, own in lines.items()}
    assert rows(queries.shared_lines(spark, tables)) == expected((d, len(lines[d]), len(lines[d]) - len(k), digest("\n".join(k))) for d, k in kept.items())


def test_proofs(spark, tables):
    documents = {d[0]: d for d in made_up_documents()}
    got = queries.document_proofs(spark, tables).collect()
    assert sorted(r.doc_id for r in got) == sorted(documents) and len({r.root for r in got}) == 1
    for r in got:
        doc, text, lang, source, n_chars = documents[r.doc_id]
        leaf = lambda t: digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, source, lang, n_chars, t)))
        altered = zlib.crc32(str(doc).encode()) % 5 == 0 and text is not None and lower(text) != text
        assert r.leaf == leaf(text) and r.verified == (r.folded_root == r.root) == (not altered)


@vocabulary
def test_token_links(spark, tables):
    got = {r.doc_id: r for r in queries.token_links(spark, tables).collect()}
    whole = Tokenizer.from_file(queries.vocabulary_file())
    for doc, text, *_ in made_up_documents():
        r = got[doc]
        assert r.n_a == (len(whole.encode(" " + text).ids) if text else 0) and max(r.n_a, r.n_b) <= r.n_links or not text
        assert r.n_groups <= min(r.n_a, r.n_b) and r.n_best <= r.n_links <= r.count_sum and (r.groups_sha256 == "") == (not text)


def test_pages(spark, tables):
    texts = rows(queries.page_texts(spark, tables).select("page_id", "text", "n_chars"))
    assert texts == expected((i, f"Page {i} & more.", len(f"Page {i} & more.")) for i in range(49))
    ruled = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.page_verdicts(spark, tables).collect()}
    assert [ruled[i] for i in range(4)] == [
        ("example.com", "/en/x", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"), ("a.net", "/es/", "net/es/", "block"), ("net", "/fr/y", "net/fr/", "block"),
    ]
    assert ruled[4][2:] == ("com/", "allow") and [ruled[i][:3] for i in range(5, 9)] == [("b.com", "", None), ("xnet", "/es/", None), ("", "", None), ("", "", None)]
    assert len(ruled) == 49 and {v[3] for v in ruled.values()} <= {"allow", "block"}


def test_nearest_vectors(spark, tmp_path):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 1200)] + 0.4 * rng.normal(size=(1200, 16))).astype(np.float32)
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5020, [float("nan")] * 16)]
    spark.createDataFrame(table, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = defaultdict(list)
    for r in queries.nearest_vectors(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    exact = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    hits = 0
    assert sorted(found) == list(range(0, 1200, 20))
    for query, near in found.items():
        scores = exact[query].copy()
        scores[query] = -np.inf
        assert len(near) == 20 and near == sorted(near, key=lambda n: (-n[1], n[0])) and all(abs(s - scores[v]) < 1e-9 for v, s in near)
        hits += len({v for v, _ in near} & set(np.argsort(-scores, kind="stable")[:20].tolist()))
    assert hits >= 0.9 * 20 * len(found)
