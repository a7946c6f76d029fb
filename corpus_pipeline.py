"""From raw documents to token ids, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes what a stage returns and the next stage
reads it again. ``sf_dir`` holds the tables documents, labels and benchmark. All stages but the last return the
columns of documents.

Every stage takes null and empty texts as texts without words, rows that share a doc_id as they come, and empty tables, which
stay empty. A null doc_id names no document: such rows are only dropped for what their text is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import bpe, decontamination, line_dedup, quality, simhash
from trendlens.llm.queries import bound_batches, table, vocabulary_file
from trendlens.sources.store import run_dir

#: A document with less than this share of its text left, once lines of earlier documents are gone, is a copy of those.
OWN_SHARE = 0.2


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifiers accept."""
    return quality.keep_good(docs, table(spark, sf_dir, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the lines that an earlier document has.

    Documents that consist of such lines for the most part go as a whole: what is left of a near copy is a scrap, in which
    the next stage could no longer see the copy. Texts that lose nothing stay, empty ones too.
    """
    bound_batches(spark)
    sized = docs.withColumn("__chars", F.char_length("text"))
    kept = line_dedup.drop_repeated_lines(sized).withColumn("n_chars", F.char_length("text").cast("long"))
    return kept.where((F.col("n_dropped") == 0) | (F.col("n_chars") >= OWN_SHARE * F.col("__chars"))).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    bound_batches(spark)
    return simhash.keep_one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text that is left."""
    bound_batches(spark)
    return bpe.encode(docs, vocabulary_file())


STAGES = [
    ("quality classifier", drop_poor),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns what the last one returns."""
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{run_dir(spark, 'corpus_pipeline')}/stage={number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
