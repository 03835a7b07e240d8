"""Event topics: read game events as a stream and publish payloads.

A broker topic (``kafka``) and a folder of files both yield a string ``value``
column, so jobs are written once. A folder of Parquet files (``parquet``) keeps
messages with line breaks whole; one of text files (``text``) holds a message per line. The stream checkpoint takes
the place of a consumer group: a restarted query resumes from the offsets its
last committed micro-batch recorded. The Kafka connector must be on the
classpath for the ``kafka`` format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GAME_TOPIC = "game-events"


def read_event_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                      path: str | None = None) -> DataFrame:
    """Subscribe to game events from the first offset; yields at least ``value`` as text."""
    opts = dict(options or {})
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        opts.setdefault("subscribe", GAME_TOPIC)
        opts.setdefault("startingOffsets", "earliest")
        df = reader.options(**opts).load()
        return df.select(F.col("value").cast("string").alias("value"), "offset", "partition",
                         F.col("timestamp").alias("received_at"))
    if fmt == "parquet":
        reader = reader.schema("value string")
    df = reader.options(**opts).load(path) if path else reader.options(**opts).load()
    return df.select(F.col("value").cast("string").alias("value"))


def publish_events(payloads: DataFrame, fmt: str = "text", path: str | None = None,
                   options: dict | None = None) -> None:
    """Append UTF-8 text payloads (column ``value``) to a topic or folder, without a key.

    Use ``parquet`` for payloads that may hold line breaks.
    """
    out = payloads.select(F.col("value").cast("string").alias("value"))
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("topic", GAME_TOPIC)
        out.write.format("kafka").options(**opts).save()
        return
    out.write.mode("append").format(fmt).options(**opts).save(path)
