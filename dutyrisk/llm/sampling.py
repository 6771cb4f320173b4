"""Bounded, balanced samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(labelled: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows of ``id`` and ``label``, about as many of each label.

    Rows are ordered by a hash of their id, stretched by how frequent their
    label is, so that taking the first ones evens the labels out; the same
    rows always give the same sample. Rows without id or label are left out.
    """
    known = labelled.select("id", "label").dropna()
    counts = known.groupBy("label").agg(F.count("*").alias("n")).withColumnRenamed("label", "of")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(29), "id"), 24)
    return (
        known.join(counts, F.col("label") == F.col("of"))
        .orderBy(place * F.col("n"), "id").limit(size).select("id", "label")
    )


def sampled_texts(docs: DataFrame, labelled: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``label`` and ``text`` of a balanced sample of labelled documents."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(balanced_sample(labelled, size), "id")


def label_share(labelled: DataFrame) -> float:
    """The share of label 1 among rows labelled 0 or 1, kept off 0 and 1."""
    row = labelled.agg(F.count_if(F.col("label") == 1).alias("ones"), F.count("label").alias("n")).first()
    return (row.ones + 1) / (row.n + 2)
