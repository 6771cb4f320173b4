"""Dropping lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyrisk.sources.sinks import Staging, checkpoint_root

#: Space, tab, newline, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; texts without other letters take the fast built-in."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def drop_shared_lines(
    docs: DataFrame,
    *,
    min_documents: int = 3,
    min_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The documents without lines that ``min_documents`` or more of them hold.

    Lines are compared without outer white space and with A to Z lower-cased;
    those shorter than ``min_chars`` characters are left alone. A shared line
    stays in the document with the greatest id that holds it, wherever it
    occurs there. Returns all input columns, the text rejoined from the lines
    that stay, and ``n_lines`` (before dropping) and ``n_dropped``.

    A null text has one line and stays null; an empty text has one empty line.
    Rows that repeat a document id count as one document, and each loses its own
    lines; rows without an id
    count for no line and lose none. Columns already named ``n_lines`` or
    ``n_dropped`` are replaced.

    Lines travel as 128-bit hashes, distinct per document before they are
    counted, so a line that occurs everywhere costs one row a task. The stored
    hashes stay in the checkpoint folder for as long as the result is used.
    """
    staging = Staging(docs.sparkSession, checkpoint_root(docs.sparkSession))
    lines_of = F.split(F.col(text_col), "\n", -1)
    key = F.btrim(lower_ascii(F.col("line")), F.lit(WHITESPACE))
    lines = staging.stage(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("row"), F.posexplode(lines_of).alias("position", "line"))
        .select("id", "row", "position", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "row", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")),
        "lines",
    )
    shared = staging.stage(
        lines.groupBy("h1", "h2")
        .agg(F.countDistinct("id").alias("documents"), F.max("id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("h1", "h2", "keeper"),
        "shared",
    )
    dropped = (
        lines.join(shared, ["h1", "h2"])
        .where(F.col("id") != F.col("keeper"))
        .groupBy(F.col("id").alias("_dropped_id"), F.col("row").alias("_dropped_row"))
        .agg(F.collect_set("position").alias("_dropped"))
    )
    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.transform(F.array_except(every, "_dropped"), lambda i: F.get("_lines", i))
    text = F.when(F.col("_dropped").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return (
        docs.select(*names)
        .join(dropped, (F.col(id_col) == F.col("_dropped_id")) & (F.xxhash64(text_col) == F.col("_dropped_row")), "left")
        .withColumn("_lines", lines_of)
        .select(
            *(text.alias(c) if c == text_col else F.col(c) for c in names),
            F.coalesce(F.when(F.col(text_col).isNotNull(), F.size("_lines")), F.lit(1)).cast("long").alias("n_lines"),
            F.coalesce(F.when(F.col("_dropped").isNotNull(), F.size("_dropped")), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )
