"""Tables that jobs append to and that need not exist yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_stored(spark: SparkSession, path: str, schema: str | StructType, **options: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one with ``schema`` before its first append."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
