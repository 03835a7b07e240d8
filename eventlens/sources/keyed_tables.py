"""Keyed tables on plain Parquet, updated once per micro-batch.

Streaming jobs keep one current row per key. A table is a series of versions
in ``<path>/snapshot/batch_id=<N>`` (a full copy) and
``<path>/delta/batch_id=<N>`` (only the rows a micro-batch changed). Most
batches write a delta, so a batch costs what it changed, not the table's size;
every ``compact_every`` batches the current state is written as a snapshot and
later readers skip the older folders. A replayed batch rewrites its own folder
from the same inputs, so a restart after a failure neither loses nor doubles an
update. A folder counts once its ``_SUCCESS`` marker exists.

Two kinds of table exist: ``upsert`` (a changed row replaces the key's row)
and ``add`` (a batch's rows are increments summed into the key's values). The
kind, keys and value columns are kept as one JSON line in
``<path>/_table.json``. Keys may be
null: a null key is one key.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
COMPACT_EVERY = 10


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    p = _jvm(spark).org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def committed_batches(spark: SparkSession, path: str, kind: str = "snapshot") -> list[int]:
    """Batch ids of complete ``snapshot`` or ``delta`` folders, ascending."""
    fs, root = _fs(spark, f"{path.rstrip('/')}/{kind}")
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH_COLUMN}="):
            marker = _jvm(spark).org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def version_path(path: str, batch_id: int, kind: str = "snapshot") -> str:
    return f"{path.rstrip('/')}/{kind}/{BATCH_COLUMN}={batch_id}"


def _meta_path(path: str) -> str:
    return f"{path.rstrip('/')}/_table.json"


def _describe(spark: SparkSession, path: str, mode: str, keys: list[str], values: list[str] | None) -> None:
    fs, p = _fs(spark, _meta_path(path))
    if not fs.exists(p):
        text = json.dumps({"mode": mode, "keys": keys, "values": values})
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(_meta_path(path))


def _resolve(spark: SparkSession, path: str, schema, upto: int | None, meta: dict) -> DataFrame | None:
    """State as of batch ``upto`` (inclusive; None = newest), from a snapshot plus later deltas."""
    snaps = [i for i in committed_batches(spark, path, "snapshot") if upto is None or i <= upto]
    base_id = snaps[-1] if snaps else -1
    deltas = [i for i in committed_batches(spark, path, "delta")
              if i > base_id and (upto is None or i <= upto)]
    parts = []
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if snaps:
        parts.append(reader.parquet(version_path(path, base_id, "snapshot")).withColumn(
            BATCH_COLUMN, F.lit(base_id)))
    for i in deltas:
        parts.append(reader.parquet(version_path(path, i, "delta")).withColumn(BATCH_COLUMN, F.lit(i)))
    if not parts:
        return None
    rows = reduce(DataFrame.unionByName, parts)
    keys = meta["keys"]
    if not deltas:
        return rows.drop(BATCH_COLUMN)
    if meta["mode"] == "add":
        values = meta["values"]
        return rows.groupBy(*keys).agg(*[F.sum(v).cast(rows.schema[v].dataType).alias(v) for v in values])
    others = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*others), F.col(BATCH_COLUMN)).alias("_row")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_row.*")


def _meta(spark: SparkSession, path: str) -> dict | None:
    fs, p = _fs(spark, _meta_path(path))
    if not fs.exists(p):
        return None
    return json.loads(spark.read.text(_meta_path(path)).first()["value"])


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The current state of a keyed table, or None if nothing was written yet."""
    meta = _meta(spark, path)
    if meta is None:
        return None
    return _resolve(spark, path, schema, None, meta)


def _write(changed: DataFrame, path: str, batch_id: int, mode: str, keys: list[str],
           values: list[str] | None, compact_every: int) -> None:
    spark = changed.sparkSession
    _describe(spark, path, mode, keys, values)
    meta = _meta(spark, path)
    has_snapshot = any(i < batch_id for i in committed_batches(spark, path, "snapshot"))
    if has_snapshot and batch_id % compact_every != 0:
        changed.write.mode("overwrite").parquet(version_path(path, batch_id, "delta"))
        return
    prev = _resolve(spark, path, changed.schema, batch_id - 1, meta)
    if prev is None:
        merged = changed
    elif mode == "add":
        merged = prev.unionByName(changed).groupBy(*keys).agg(
            *[F.sum(v).cast(changed.schema[v].dataType).alias(v) for v in values])
    else:
        match = reduce(lambda a, b: a & b, [prev[k].eqNullSafe(changed[k]) for k in keys])
        merged = prev.join(changed, match, "left_anti").unionByName(changed)
    merged.write.mode("overwrite").parquet(version_path(path, batch_id, "snapshot"))


def upsert_version(changed: DataFrame, path: str, keys: list[str], batch_id: int,
                   compact_every: int = COMPACT_EVERY) -> None:
    """Record micro-batch ``batch_id``: ``changed`` rows replace their keys' rows."""
    _write(changed, path, batch_id, "upsert", keys, None, compact_every)


def add_version(deltas: DataFrame, path: str, keys: list[str], values: list[str], batch_id: int,
                compact_every: int = COMPACT_EVERY) -> None:
    """Record micro-batch ``batch_id``: ``deltas`` values are added to their keys' values."""
    summed = deltas.groupBy(*keys).agg(*[F.sum(v).cast(deltas.schema[v].dataType).alias(v) for v in values])
    _write(summed, path, batch_id, "add", keys, values, compact_every)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to their own folder, replacing a partial earlier try."""
    df.write.mode("overwrite").parquet(version_path(path, batch_id, "batches"))


def latest_batch(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest complete :func:`write_batch` folder (with id below ``before``)."""
    ids = [i for i in committed_batches(spark, path, "batches") if before is None or i < before]
    return spark.read.parquet(version_path(path, ids[-1], "batches")) if ids else None


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of every complete :func:`write_batch` folder, or None if there are none."""
    ids = committed_batches(spark, path, "batches")
    if not ids:
        return None
    return spark.read.parquet(*[version_path(path, i, "batches") for i in ids])
