"""Exactly-once parts for ``foreachBatch`` sinks.

Each micro-batch writes what it contributes as plain Parquet in a folder of its own, with its number in column
``batch_id``. A part counts once Spark's job commit has written its ``_SUCCESS`` marker. A replayed batch that
already committed is skipped; one that failed half-way is written again under a new name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.sources.store import list_children, path_exists


class BatchParts:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def committed(self) -> dict[int, str]:
        """The folder of each batch that is stored."""
        names = [name for name in list_children(self.spark, self.path) if name.startswith("batch=")]
        return {int(name.split("=")[1].split("-")[0]): f"{self.path}/{name}" for name in names if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS")}

    def read(self) -> DataFrame:
        schema = f"{self.schema}, batch_id bigint"
        paths = list(self.committed().values())
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def add(self, rows: DataFrame, batch_id: int) -> bool:
        """Store what a batch contributes; False, and nothing changed, if that batch is stored already."""
        if batch_id in self.committed():
            return False
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(f"{self.path}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")
        return True
