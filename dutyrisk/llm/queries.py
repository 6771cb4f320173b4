"""Runs of the operators over the tables of a folder, with their results as digests.

Every function takes a session and a folder with one Parquet table per input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyrisk.llm.language_id import identify_languages, train_languages
from dutyrisk.llm.line_dedup import drop_shared_lines
from dutyrisk.llm.packing import pack_documents
from dutyrisk.llm.quality import score_quality, train_quality
from dutyrisk.llm.secrets import find_secrets
from dutyrisk.llm.simhash import simhash_groups
from dutyrisk.llm.source_mixing import mix_sources
from dutyrisk.llm.token_alignment import align_tokens, weigh_links
from dutyrisk.llm.toxicity import score_toxicity, train_toxicity
from dutyrisk.llm.vector_dedup import vector_groups
from dutyrisk.llm.vector_search import top_products
from dutyrisk.llm.web_archive import capture_history, read_archives, write_archives
from dutyrisk.sources.sinks import Staging, checkpoint_root
from dutyrisk.sources.tables import table_path

#: Ends each document of the byte-level vocabulary used here.
END_ID = 2


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int) -> Column:
    """Documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def labels(spark: SparkSession, base_dir: str, name: str, unseen: Column) -> DataFrame:
    """Ids and labels of the documents that a model may learn from."""
    return table(spark, base_dir, "labels").where(~unseen).select(F.col("doc_id").alias("id"), F.col(name).alias("label"))


def verdicts(scored: DataFrame, unseen: Column) -> DataFrame:
    return scored.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents a training run reads, how often and in which order."""
    return mix_sources(table(spark, base_dir, "documents")).select(
        "doc_id", "source", "mix_weight", "mix_copy", "mix_block", "mix_order")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(table(spark, base_dir, "documents"), shingle_words=4, max_bits=4)


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the labelled ones."""
    docs, unseen = table(spark, base_dir, "documents"), held_out(5, 0)
    found = identify_languages(docs, train_languages(docs.where(~unseen)))
    return found.select("doc_id", unseen.alias("held_out"), "lang_pred", "score")


def quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones."""
    docs, unseen = table(spark, base_dir, "documents"), held_out(3, 1)
    labelled = labels(spark, base_dir, "quality", unseen)
    return verdicts(score_quality(docs, train_quality(docs, labelled)), unseen)


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ones."""
    docs, unseen = table(spark, base_dir, "documents"), held_out(5, 0)
    labelled = labels(spark, base_dir, "toxic", unseen)
    return verdicts(score_toxicity(docs, train_toxicity(docs, labelled)), unseen)


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines dropped from every document, and the hash of what stays."""
    cleaned = drop_shared_lines(table(spark, base_dir, "documents"), min_documents=3, min_chars=20)
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document piece in sequences of 1024 tokens."""
    pieces = pack_documents(table(spark, base_dir, "documents"), tokenizer_file(), end_id=END_ID, sequence_length=1024)
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_groups(table(spark, base_dir, "embeddings"), threshold=0.93)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 embeddings with the greatest integer product with every twentieth one."""
    vectors = table(spark, base_dir, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20, scale=64.0)


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, as counts and character spans."""
    found = find_secrets(table(spark, base_dir, "documents"))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, ("assign", "access", "hex"))
    return found.select("doc_id", *counts, F.sha2(joined("known").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of two vocabularies linked over the same bytes, and how common each document's links are."""
    aligned = align_tokens(table(spark, base_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    numbers = {c: F.col(c).cast("long") for c in ("n_a", "n_b", "n_groups")}
    return weigh_links(aligned, numbers | {"groups_sha256": groups}).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as its archive record tells of it, in the order of the capture history.

    The pages come without capture times; their archives carry one date.
    """
    archives = f"{Staging(spark, checkpoint_root(spark)).root}/archives"
    write_archives(table(spark, base_dir, "pages"), archives, captured_at=F.lit("2024-01-01").cast("timestamp"))
    return capture_history(read_archives(spark, archives)).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "url_key", "captured_at", "place")
