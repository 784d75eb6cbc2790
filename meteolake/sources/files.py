"""File and database I/O: CSV, Parquet tables, JDBC and caller SQL over registered tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV: typed with ``schema`` (checked against the header), else all text."""
    reader = spark.read.option("header", True).option("enforceSchema", False)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", False).csv(path)


def write_csv(df: DataFrame, path: str) -> bool:
    """Add rows to a folder of headed CSV files; an empty batch writes nothing.  Returns whether anything was written."""
    if df.isEmpty():
        return False
    df.write.mode("append").option("header", True).csv(path)
    return True


def append_table(df: DataFrame, target: str, partition_by: tuple[str, ...] = (), jdbc: Mapping[str, str] | None = None,
                 batch_size: int = 10_000) -> None:
    """Append rows to a Parquet table (optionally partitioned) or, with ``jdbc`` options, to a database table.

    JDBC inserts are sent in batches of ``batch_size`` rows per statement batch.
    """
    if jdbc is not None:
        options = dict(jdbc)
        df.write.mode("append").format("jdbc").options(**options).option("dbtable", target) \
            .option("batchsize", batch_size).save()
        return
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def read_jdbc_table(spark: SparkSession, table: str, jdbc: Mapping[str, str], partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Scan a whole database table, split into parallel range reads when a numeric column is given."""
    reader = spark.read.format("jdbc").options(**dict(jdbc)).option("dbtable", table)
    if partition_column is not None:
        reader = reader.option("partitionColumn", partition_column).option("lowerBound", lower) \
            .option("upperBound", upper).option("numPartitions", partitions or 1)
    return reader.load()


def run_sql(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame], args: Mapping | None = None) -> DataFrame:
    """Run caller SQL over the given tables, registered as temporary views, with bound parameters.

    Parameters are bound (``:name`` markers), never spliced into the text; errors are raised.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(args) if args else None)
