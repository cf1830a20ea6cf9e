"""Reading the relational source tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                num_partitions: int = 8, lower: int | None = None, upper: int | None = None,
                properties: dict[str, str] | None = None) -> DataFrame:
    """A source table as a DataFrame.

    With ``partition_column`` (a numeric column such as an id) the read is
    split into ``num_partitions`` range queries that run in parallel; missing
    bounds come from one MIN/MAX query.  Filters and column selections on
    the result are pushed into the database's queries, so reading only the
    games above the cursor never ships the whole table.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props).first()
        lower = bounds[0] if lower is None else lower
        upper = bounds[1] if upper is None else upper
    if lower is None or upper is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(lower),
                           upperBound=int(upper) + 1, numPartitions=num_partitions, properties=props)
