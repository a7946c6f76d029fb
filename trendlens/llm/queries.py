"""Each operator over the tables of one folder, ``{source_dir}/{table}.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import alignment, bpe, decontamination, html_text, line_dedup, manifest, neighbours, packing, quality, secret_scan, simhash, token_store, url_filter
from trendlens.sources.store import run_dir


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "2m") -> None:
    """Hand rows to Python in batches of at most ``size`` in this session, unless it has a limit of its own.

    Each batch is held several times on its way, in the executor and in Python, so batches of long texts decide how much memory both need.
    """
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, size)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_file() -> str:
    """The sentencepiece model in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document and whether it is kept."""
    return quality.score(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = bpe.encode(table(spark, source_dir, "documents"), vocabulary_file())
    decoded = bpe.decode(encoded, vocabulary_file())
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, and the items they come from."""
    found = decontamination.find_passages(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of every document, how many of them are dropped as repeats, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract(table(spark, source_dir, "pages"))


#: What is known of some hosts and paths.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every page is allowed by its URL."""
    return url_filter.judge(table(spark, source_dir, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: how many the patterns find, a digest of those, and all spans."""
    docs = table(spark, source_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.train(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "crf")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def token_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in a newly written token store, with a checksum of its ids as read back."""
    path = run_dir(spark, "token_store")
    token_store.write_store(table(spark, source_dir, "documents"), vocabulary_file(), path, end_id=2)
    return token_store.read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    return neighbours.nearest(table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_proofs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's proof in a newly written manifest, checked against its leaf or, for about a fifth of them, that of an altered text."""
    docs = table(spark, source_dir, "documents")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, manifest.leaf(*map(F.col, ("doc_id", "source", "lang", "n_chars")), lower))
    path = run_dir(spark, "document_manifest")
    manifest.write_manifest(docs.withColumn("altered", altered), path, kept=["altered"])
    siblings = F.array_join(F.transform("proof", lambda level: F.concat(level["left"], level["right"])), "")
    folded = manifest.fold(F.coalesce("altered", "leaf"), F.col("proof"))
    proofs = manifest.read_proofs(spark, path)
    checked = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of at most 2048 tokens."""
    pieces = packing.pack(table(spark, source_dir, "documents"), vocabulary_file(), end_id=1, tokens=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies are linked in every document, scored by how often the corpus links their ids."""
    scores = alignment.Corpus(table(spark, source_dir, "documents"), vocabulary_file(), piece_file()).scores()
    return scores.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
