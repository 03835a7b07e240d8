"""Jobs over a folder of stored tables, one function per job."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    jaccard_join,
    language_id,
    line_dedup,
    nearest,
    piece_codec,
    quality,
    secrets,
    source_mix,
    surrogates,
    whitening,
)
from eventlens.sources.tables import read_table

KEEP_SCORE = 0.3


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ids."""
    documents = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = quality.train_quality_model(documents, read_table(spark, tables_dir, "labels").where(fold != 0))
    return (documents.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
                             quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text after later repeats of line runs are deleted."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(documents, removed_col="removed_lines")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of every document under links of at least 90 % common three-word shingles."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return jaccard_join.near_duplicates(documents, width=3, percent=90)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading order of all documents that interleaves the sources by weight."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return source_mix.mix_sources(documents)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every text, and the text that the ids give back."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_codec.encode_rows(documents, piece_codec.read_pieces(), decode=True).select(
        "row.doc_id", F.size("ids").alias("n_ids"), "ids", "decoded")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every text, learnt from two thirds of the ids that have one."""
    documents = read_table(spark, tables_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    samples = language_id.language_samples(documents.where(fold != 1))
    return (documents.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"),
                             language_id.identify_language(F.col("text"), samples).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest_neighbours(rows, rows.where(F.col("vec_id") % 20 == 0), k=20)


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every text with personal data and secrets replaced.

    The same secret ``key`` gives the same surrogates in every run. Without one, a
    new key is drawn, which nobody can use to find out the originals.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(documents, key or uuid.uuid4().hex, count_col="replaced")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the four strongest components, scaled to variance one.

    ``deviation`` is null where the exact number does not fit 64 bits.
    """
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return whitening.whiten(rows, "embedding", components=4).select(
        "row.vec_id", "component", "n", F.col("deviation").try_cast("bigint").alias("deviation"),
        "whitened", "explained", "identity_error")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text: hits per fixed pattern with a digest of their places, and all spans."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = secrets.train_tagger(documents)
    found = documents.select("doc_id", secrets.find_secrets(F.col("text"), model).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def hits(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != secrets.TAGGED)
    return found.select("doc_id", *map(hits, secrets.PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
