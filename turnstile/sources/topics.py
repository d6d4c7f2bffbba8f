"""Reading and decoding of the ticketing event topics.

Records have the Kafka source layout (``topic, partition, offset, timestamp, key, value``).
They come from Kafka when the connector is on the classpath, or from Parquet files with the
same columns; the payload schema of each topic is supplied by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..streaming.common import file_stream

# The five event topics of the ticketing platform.
TOPICS = ["ticket.domain.events", "waiting.operational.events", "reservation.lifecycle.events",
          "capacity.signals", "infra.audit.events"]

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])


def read_records(spark: SparkSession, source: str, topics: list[str], location: str,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Stream of raw records of ``topics``: ``source`` is ``kafka`` (``location`` = bootstrap
    servers) or ``files`` (``location`` = a folder of record files)."""
    if source == "kafka":
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", location)
                  .option("subscribe", ",".join(topics)))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if source == "files":
        return file_stream(spark, location, RECORD_SCHEMA).filter(F.col("topic").isin(topics))
    raise ValueError(f"unknown source {source!r}")


def decode(records: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """Records with their payload decoded by their topic's schema: ``topic, partition, offset,
    timestamp, key, event`` where ``event`` is the decoded payload re-encoded as canonical JSON
    (NULL when the payload does not parse)."""
    text = F.col("value").cast("string")
    event = None
    for topic, schema in schemas.items():
        corrupt = T.StructField("_corrupt", T.StringType())
        read = F.from_json(text, T.StructType([*schema.fields, corrupt]), {"columnNameOfCorruptRecord": corrupt.name})
        parsed = F.when(read[corrupt.name].isNull(), F.to_json(read.dropFields(corrupt.name)))
        event = F.when(F.col("topic") == topic, parsed) if event is None else event.when(F.col("topic") == topic, parsed)
    return records.select("topic", "partition", "offset", "timestamp",
                          F.col("key").cast("string").alias("key"), event.alias("event"))


def read_events(spark: SparkSession, source: str, schemas: dict[str, T.StructType], location: str,
                options: dict[str, str] | None = None) -> DataFrame:
    """Read and decode the topics named in ``schemas``."""
    return decode(read_records(spark, source, list(schemas), location, options), schemas)
