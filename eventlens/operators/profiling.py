"""Dataset profile: schema as rows, row count, sample rows and repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def describe_schema(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, nullable`` for each column, in order.

    The schema is metadata already held by the session, so the rows are built
    from it directly; no data is read.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean")


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows, repeats and nulls included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def preview(df: DataFrame, n: int = 5, columns: list[str] | None = None,
            order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of some or all columns; without ``order_by`` any rows."""
    out = df.select(*(columns or df.columns))
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def schema_profile(df: DataFrame) -> DataFrame:
    """``position, column_name, data_type, nullable, row_count`` with the count on every row.

    The count is a scalar subquery: one aggregate job, broadcast as a value.
    """
    return describe_schema(df).withColumn("row_count", row_count(df).scalar())


def repeated_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Rows occurring more than once, identical in every column, with their copy count.

    Grouping treats null as equal to null and NaN as equal to NaN. Row hashes are
    counted first, so that whole rows are only held in memory where a hash repeats:
    a hash join lets the others pass, where a merge join would sort them all.
    """
    cols, key = df.columns, F.xxhash64(*df.columns)
    repeated = df.select(key.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows >= 2")
    return (df.join(repeated.hint("shuffle_hash"), key == F.col("_hash"), "left_semi")
            .groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) >= 2).select(*cols, name))
