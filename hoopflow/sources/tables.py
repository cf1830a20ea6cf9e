"""The tables a job reads, wherever they lie.

A job gets one argument for its input: a snapshot folder, which holds one
Parquet dataset per table (``<root>/<name>.parquet``), or ``Sources``, which
names another place for some tables: a database or the broker.  Reads are lazy:
Catalyst prunes columns and pushes filters into each scan, so a job that wants
games above a cursor sends that condition to the database.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, types as T

from .jdbc import read_source

TABLE_NAMES = ("games", "shots", "extract_state", "run_ledger", "shot_messages",
               "bronze_lines", "silver_shots")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_stream(spark: SparkSession, path: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """Follow new files of a Parquet table as a stream.

    ``path`` may be a folder of files or a single file; a single file is
    followed through its folder with a name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


@dataclass(frozen=True)
class ParquetTable:
    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def stream(self, spark: SparkSession, schema: T.StructType, max_files: int | None = None) -> DataFrame:
        return table_stream(spark, self.path, schema, max_files)


@dataclass(frozen=True)
class DatabaseTable:
    """A table read over JDBC, split by ranges of ``partition_column`` when one is named.

    Column names are lower-cased, since databases differ in how they store them.
    """
    url: str
    table: str
    partition_column: str | None = None
    num_partitions: int = 8
    properties: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        rows = read_source(spark, self.url, self.table, self.partition_column, self.num_partitions,
                           properties=dict(self.properties))
        return rows.toDF(*[c.lower() for c in rows.columns])


@dataclass(frozen=True)
class BrokerTopic:
    """A Kafka topic from its earliest retained message.  ``options`` name the servers and limits for
    the connector, such as ``kafka.bootstrap.servers`` and ``maxOffsetsPerTrigger``."""
    topic: str
    options: Mapping[str, str]

    def _options(self) -> dict[str, str]:
        return {"startingOffsets": "earliest", **self.options, "subscribe": self.topic}

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format("kafka").options(**self._options()).load()

    def stream(self, spark: SparkSession, schema: T.StructType, max_files: int | None = None) -> DataFrame:
        return spark.readStream.format("kafka").options(**self._options()).load().select(*schema.names)


class Sources:
    """A snapshot folder of which some tables lie elsewhere: ``Sources(root, games=DatabaseTable(...))``."""

    def __init__(self, root: str, **elsewhere: ParquetTable | DatabaseTable | BrokerTopic):
        unknown = sorted(set(elsewhere) - set(TABLE_NAMES))
        if unknown:
            raise ValueError(f"no such tables: {', '.join(unknown)}")
        self.root, self.elsewhere = root.rstrip("/"), elsewhere

    def __getitem__(self, name: str) -> ParquetTable | DatabaseTable | BrokerTopic:
        return self.elsewhere.get(name) or ParquetTable(table_path(self.root, name))


class Tables:
    """Lazy handles on every table of a job's input."""

    def __init__(self, spark: SparkSession, source: str | Sources):
        self.spark = spark
        self.source = source if isinstance(source, Sources) else Sources(source)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.source[name].read(self.spark)
        raise AttributeError(name)

    def stream(self, name: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
        """Follow a table as it grows; ``max_files`` bounds a micro-batch of a folder."""
        return self.source[name].stream(self.spark, schema, max_files)
