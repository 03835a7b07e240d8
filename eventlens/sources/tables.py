"""Stored tables: one Parquet dataset per table name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; Parquet keeps its schema, so nothing is inferred."""
    return spark.read.parquet(table_path(base_dir, name))


def read_table_for_parsing(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table whose rows need CPU-heavy parsing, spread over the cores."""
    return spread_small_input(read_table(spark, base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a file stream with the table's own schema.

    The path is given as a one-file glob so that a dataset stored as a single
    file streams like a folder of files; new files matching it are picked up
    by later micro-batches.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def spread_small_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a table scan that yields fewer splits than cores before CPU-heavy parsing.

    A real dataset arrives as many files and is left alone; a table stored as a
    single small file (one split) would otherwise parse on one core. Meant for a
    plain scan, such as :func:`read_table` returns: only its split count is
    inspected and no data is read. (On a frame with shuffles, asking for the
    split count would run those stages early.)
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
