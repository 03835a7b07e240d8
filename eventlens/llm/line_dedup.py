"""Repeated runs of lines, found by hashes of whole runs and deleted after their first place.

For every line, the shortest run of ``min_chars`` characters that starts with it
and the shortest one that ends with it are hashed as a sequence. Each line of a
longer repeated run lies in one of these that repeats too, so nothing has to be
extended, and familiar lines in a new order do not count. Each hash is matched
with the first place it occurs at, never with all of its places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import checkpointed

MIN_CHARS = 20
BLANKS = " \t\r"

NO_ID = -2 ** 63  # stands for a null id, so that such documents come first
DOC = ["doc", "version"]


def _key(id_col: str, text_col: str) -> list[Column]:
    return [F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc"),
            F.xxhash64(F.col(text_col)).alias("version")]


def _runs(documents: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """The shortest runs of ``min_chars`` characters: ``doc, version, start, stop, hash``."""
    # only hashes and lengths leave the scan, not the text
    lines = F.filter(F.transform(F.split(F.col(text_col), "\n"), lambda line, i: F.struct(
        i.alias("line"), F.xxhash64(F.btrim(line, F.lit(BLANKS))).alias("hash"),
        F.length(F.btrim(line, F.lit(BLANKS))).alias("chars"))), lambda line: line["chars"] > 0)
    once = (documents.where(F.col(text_col).isNotNull())
            .select(*_key(id_col, text_col), lines.alias("lines")).dropDuplicates(DOC))
    by_doc = Window.partitionBy(*DOC)
    before = by_doc.orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    placed = (once.select(*DOC, F.inline("lines"))
              .withColumn("end", F.sum("chars").over(before)).withColumn("begin", F.col("end") - F.col("chars")))

    def run(window: Window) -> Column:
        return F.struct(F.min("line").over(window).alias("start"), F.max("line").over(window).alias("stop"),
                        F.xxhash64(F.collect_list("hash").over(window)).alias("hash"))

    following = run(by_doc.orderBy("begin").rangeBetween(0, min_chars - 1))
    preceding = run(by_doc.orderBy("end").rangeBetween(1 - min_chars, 0))
    runs = F.array_distinct(F.array_compact(F.array(
        F.when(F.sum("chars").over(by_doc) - F.col("begin") >= min_chars, following),
        F.when(F.col("end") >= min_chars, preceding))))
    return placed.select(*DOC, runs.alias("runs")).select(*DOC, F.inline("runs"))


def repeated_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_chars: int = MIN_CHARS) -> DataFrame:
    """Runs of lines that stand earlier too: ``doc, version, start, stop``, the last line included.

    Earlier means in a document with a smaller id, or further up in the same one
    without overlap. Longer repeated runs come as several that overlap or adjoin.
    The first place of a line is in none of them.
    """
    runs = checkpointed(_runs(documents, id_col, text_col, min_chars))
    first = (runs.groupBy("hash").agg(F.min(F.struct(*DOC, "start", "stop")).alias("first"),
                                      F.max(F.struct(*DOC, "start", "stop")).alias("last"))
             .where("first <> last").select("hash", "first"))
    return (runs.join(first, "hash")
            .where("doc <> first.doc or version <> first.version or start > first.stop")
            .select(*DOC, "start", "stop"))


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS, removed_col: str | None = None) -> DataFrame:
    """``documents`` with later repeats of line runs deleted from the text.

    All rows and other columns stay as they are; ``removed_col`` names a column
    to add with the number of deleted lines. Lines are compared without blanks
    at their ends; blank lines are not compared, and go if all lines around them
    go. A null text stays null, and a text that only repeats earlier
    ones becomes empty. Rows that agree in id and text are one document and get
    the same result; documents with a null id come first in the order.
    """
    runs = (repeated_runs(documents, id_col, text_col, min_chars)
            .groupBy(*DOC).agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("runs")))
    rows = documents.select(*_key(id_col, text_col), F.struct("*").alias("row"))
    text = F.col("row").getField(text_col)
    lines = F.split(text, "\n")
    # what stands between two repeated runs stays, unless it is blank; sorted runs have sorted ends
    between = F.zip_with(
        F.concat(F.array(F.lit(-1)), F.col("runs.stop")), F.concat(F.col("runs.start"), F.array(F.size(lines))),
        lambda stop, start: F.slice(lines, stop + 2, F.greatest(start - stop - 1, F.lit(0))))
    kept = F.flatten(F.filter(between, lambda part: F.exists(
        part, lambda line: F.btrim(line, F.lit(BLANKS)) != "")))
    out = (rows.join(runs, DOC, "left").withColumn("kept", F.when(F.col("runs").isNotNull(), kept))
           .withColumn("removed", F.when(F.col("kept").isNotNull(), F.size(lines) - F.size("kept")).otherwise(0))
           .withColumn("row", F.col("row").withField(f"`{text_col}`", F.coalesce(F.array_join("kept", "\n"), text))))
    extra = [F.col("removed").cast("bigint").alias(removed_col)] if removed_col else []
    return out.select("row.*", *extra)
