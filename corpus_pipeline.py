"""Training corpus from raw documents: filter, deduplicate, mix and encode.

Every stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
it kept, and the folder of stored tables. All but the last return the columns of
``documents``. A stage's result is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import jaccard_join, line_dedup, piece_codec, quality, source_mix
from eventlens.llm.queries import KEEP_SCORE
from eventlens.session import new_run_dir
from eventlens.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text the quality classifier rejects; null texts are scored as empty."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= KEEP_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later repeats of lines, and documents of which nothing else was there."""
    edited = line_dedup.drop_repeated_lines(
        docs.select(F.struct("*").alias("row"), "doc_id", "text"), removed_col="removed")
    text = F.col("text")
    row = F.col("row").withField("text", text).withField(
        "n_chars", F.when(F.col("removed") > 0, F.length(text)).otherwise(F.col("row.n_chars"))
        .cast(docs.schema["n_chars"].dataType))
    return edited.where("removed = 0 or trim(text) <> ''").select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return jaccard_join.keep_one_per_class(docs)


def _with_position(docs: DataFrame) -> DataFrame:
    """``row, position``: the documents and their places in the mix, the same for the same documents."""
    return source_mix.mix_sources(docs.select(F.struct("*").alias("row"), "doc_id", "source")).select("row", "position")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, sorted so that the sources are interleaved by weight."""
    return _with_position(docs).orderBy("position").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids in place of the texts, and the ``position`` in the mix to sort by.

    Files are not read in the order they were written, so the position is told again.
    """
    mixed = _with_position(docs.select("doc_id", "source", "text")).select("row.*", "position")
    return piece_codec.encode_rows(mixed, piece_codec.read_pieces()).select(
        "row.doc_id", "row.source", "ids", F.size("ids").alias("n_ids"), "row.position")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each keeps is stored in the shared work folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
