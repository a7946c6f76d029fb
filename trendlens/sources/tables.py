"""The five source tables: declared columns, batch and stream readers.

A location is either a folder, where each table lives at ``{location}/{name}.parquet`` (a file or a
folder of files), or ``CatalogTables``, which names tables of Spark's catalog. Only declared columns
are read, so scans prune everything else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from trendlens.sources.store import is_folder

SEARCH_HISTORY = "search_history"
SEARCH_AREA_HISTORY = "search_area_history"
CLICK_OUT = "click_out"
SAVED = "saved"
EXCLUDED_USER_IDS = "excluded_user_ids"

EVENT_LOGS = (SEARCH_HISTORY, SEARCH_AREA_HISTORY, CLICK_OUT, SAVED)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, StructType] = {
    SEARCH_HISTORY: _schema(
        ("created_at", TimestampType()),
        ("user_id", StringType()),
        ("item_id", StringType()),
        ("text", StringType()),
        ("pin_image_url", StringType()),
    ),
    SEARCH_AREA_HISTORY: _schema(
        ("created_at", TimestampType()),
        ("user_id", StringType()),
        ("item_id", StringType()),
        ("text", StringType()),
        ("original_image_url", StringType()),
    ),
    CLICK_OUT: _schema(("created_at", TimestampType()), ("user_id", StringType()), ("item_id", StringType())),
    SAVED: _schema(("created_at", TimestampType()), ("user_id", StringType()), ("item_id", StringType())),
    EXCLUDED_USER_IDS: _schema(("user_id", StringType()),),
}

IMAGE_COLUMN = {SEARCH_HISTORY: "pin_image_url", SEARCH_AREA_HISTORY: "original_image_url"}


@dataclass(frozen=True)
class CatalogTables:
    """The sources as tables of Spark's catalog, in any format that it can read.

    ``namespace``: the catalog and schema that hold them, such as ``shop.logs``. ``names``: (source, table) pairs for
    tables that aren't called like the source; a table name with a dot is taken as it is.
    """

    namespace: str
    names: tuple[tuple[str, str], ...] = ()

    def table(self, source: str) -> str:
        name = dict(self.names).get(source, source)
        return name if "." in name else f"{self.namespace}.{name}"


Location = str | CatalogTables


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def open_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """One source with all its columns, as stored."""
    if isinstance(location, CatalogTables):
        return spark.table(location.table(name))
    return spark.read.parquet(table_path(location, name))


def read_table(spark: SparkSession, location: Location, name: str) -> DataFrame:
    """Read one source with only its declared columns, cast to the declared types."""
    schema = SCHEMAS[name]
    df = open_table(spark, location, name)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Sources:
    """The five logical tables of a trend run."""

    search_history: DataFrame
    search_area_history: DataFrame
    click_out: DataFrame
    saved: DataFrame
    excluded_user_ids: DataFrame

    def log(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "Sources":
        values = {n: getattr(self, n) for n in (*EVENT_LOGS, EXCLUDED_USER_IDS)}
        values.update(tables)
        return Sources(**values)


def scan_sources(spark: SparkSession, location: Location) -> Sources:
    """Bind the five tables under ``location``."""
    return Sources(**{name: read_table(spark, location, name) for name in (*EVENT_LOGS, EXCLUDED_USER_IDS)})


def sources_from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Sources:
    """Bind already-built DataFrames (for example small test tables), keeping declared columns."""
    out = {}
    for name in (*EVENT_LOGS, EXCLUDED_USER_IDS):
        schema = SCHEMAS[name]
        df = frames[name]
        out[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return Sources(**out)


def read_stream(spark: SparkSession, location: Location, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Read one event log as a file stream with its declared schema.

    A table that is a folder of Parquet files is watched itself. For a table of one file,
    the stream watches ``location`` for the file ``{name}.parquet`` and for files named
    ``{name}-*.parquet`` that arrive later. Each file is read once, at most
    ``max_files_per_trigger`` of them in a micro-batch. Of a catalog table, the rows added later arrive as its format provides.
    """
    schema = SCHEMAS[name]
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if isinstance(location, CatalogTables):
        return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).table(location.table(name)).select(*columns)
    reader = spark.readStream.schema(_stream_schema(spark, location, name)).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, table_path(location, name)):
        df = reader.parquet(table_path(location, name))
    else:
        df = reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}").parquet(location)
    return df.select(*columns)


def _stream_schema(spark: SparkSession, location: str, name: str) -> StructType:
    # The stored files may hold more columns than are declared; the stream reads the
    # declared ones, typed as stored (timestamps may be stored with or without zone).
    stored = spark.read.parquet(table_path(location, name)).schema
    wanted = {f.name for f in SCHEMAS[name].fields}
    return StructType([f for f in stored.fields if f.name in wanted])
