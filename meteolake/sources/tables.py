"""Read the project's tables from a folder of Parquet files with declared schemas.

A table folder holds one Parquet dataset per table (``<folder>/<name>.parquet``,
a file or a directory of part files).  Declaring the schema instead of inferring
it keeps station ids as text and lets Spark prune columns and push filters into
the scan before any row is decoded.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from meteolake.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    declared = schema if schema is not None else TABLES.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, kind: str = "parquet") -> DataFrame:
    """Read a table with ``schema``, or an empty frame of that schema if it does not exist yet.

    Lets a job that appends to or merges into a table also make its first load.
    """
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
