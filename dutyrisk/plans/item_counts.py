"""How many different items were dispatched over any range of quarters, from stored summaries.

Each quarter is summarised once, by its line count and a sketch of its serials.
Sketches of several quarters merge into one that counts an item once, so a
range is answered without reading dispatch lines again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyrisk.functions.text import serial_key
from dutyrisk.plans.drawback import in_range, quarter_start_of
from dutyrisk.plans.drawback_run import quarters
from dutyrisk.sources.schemas import D, L, struct
from dutyrisk.sources.sinks import SlicedTable

#: Sketches have two to this power registers: a relative standard error of about 0.8 %, in at most 16 kB.
SKETCH_BITS = 14

QUARTER_ITEMS = struct(("quarter_start", D), ("lines", L), ("items", T.BinaryType()))


def store_quarters(spark: SparkSession, root: str, lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Summarise the quarters from the one holding ``first`` to the one holding ``last``; returns all summaries.

    Summaries of other quarters are neither read nor written, so a new
    quarter costs its own lines, and a quarter summarised again is replaced.
    """
    spans = quarters(first, last)
    summaries = (
        lines.where(in_range("rdate", spans[0][0], spans[-1][1]))
        .select(quarter_start_of("rdate").alias("quarter_start"), serial_key(F.col("serialnumber")).alias("_key"))
        .where("_key IS NOT NULL").groupBy("quarter_start")
        .agg(F.count("*").alias("lines"), F.hll_sketch_agg("_key", SKETCH_BITS).alias("items"))
    )
    table = SlicedTable(spark, root, QUARTER_ITEMS)
    table.replace_each([str(start) for start, _ in spans], summaries, F.col("quarter_start").cast("string"))
    return table.read()


def items_over_quarter_ranges(stored: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Lines, and about how many different items, of every range of quarters between two days.

    Ranges without dispatch lines have zeros.
    """
    starts = [start for start, _ in quarters(first, last)]
    ranges = stored.sparkSession.createDataFrame(
        [(a, b) for a in starts for b in starts if a <= b], "from_quarter date, to_quarter date")
    parts = ranges.withColumn("quarter_start", F.explode(F.expr("sequence(from_quarter, to_quarter, interval 3 months)")))
    totals = parts.join(stored, "quarter_start", "left").groupBy("from_quarter", "to_quarter").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), F.hll_union_agg("items").alias("_items"))
    items = F.when(F.col("lines") > 0, F.hll_sketch_estimate("_items")).otherwise(0)
    return totals.select("from_quarter", "to_quarter", "lines", F.least(items, "lines").alias("items"))
