"""From raw documents to packed training sequences.

Toxic documents go, lines that many documents share go, one document of each
near-duplicate group stays, small sources are repeated up to their weight, and
what remains is packed into sequences of tokens. Each stage works on all that
the one before it kept; its result is stored as Parquet, so a lost executor or
a stopped run costs one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyrisk.llm import queries
from dutyrisk.llm.line_dedup import drop_shared_lines
from dutyrisk.llm.packing import pack_documents
from dutyrisk.llm.simhash import drop_near_duplicates
from dutyrisk.llm.source_mixing import mix_sources
from dutyrisk.llm.toxicity import drop_toxic, train_toxicity
from dutyrisk.sources.sinks import Staging, checkpoint_root, passing_stages


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model learnt from the folder's labels finds clean."""
    labelled = queries.labels(spark, sf_dir, "toxic", F.lit(False))
    return drop_toxic(docs, train_toxicity(docs, labelled))


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines of 20 or more characters that three or more of them hold."""
    cleaned = drop_shared_lines(docs, min_documents=3, min_chars=20)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in four bits or fewer."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, those of small sources up to twice, in mixed order.

    Packing fills sequences in the order of the rows, so sources alternate
    within them and the copies of a document stand far apart.
    """
    return mix_sources(docs, max_repeats=2.0).orderBy("mix_block", "mix_order").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, placed in sequences of 1024."""
    return pack_documents(docs, queries.tokenizer_file(), end_id=queries.END_ID, sequence_length=1024)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", without_toxic),
    ("line dedup", without_shared_lines),
    ("near-duplicates", without_near_duplicates),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces.

    What a stage stored goes as soon as the next one is complete.
    """
    docs, before = queries.table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        staging = Staging(spark, checkpoint_root(spark))
        with passing_stages():
            docs = staging.stage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if before:
            before.cleanup()
        before = staging
    return docs
