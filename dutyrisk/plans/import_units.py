"""Which imported unit each export uses up, oldest import first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Units of a style are looked up in blocks of this many, so that none is searched by one task alone.
BLOCK_UNITS = 1000


def import_lots(filed: DataFrame, provenance: DataFrame) -> DataFrame:
    """One lot per style and purchase order: its first import and the units received of it."""
    lots = filed.where("stylecode IS NOT NULL AND po_numbers IS NOT NULL").groupBy("stylecode", "po_numbers").agg(
        F.min(F.struct("import_date", "entry_no")).alias("_first"))
    units = provenance.groupBy("stylecode", F.col("masterfponum").alias("po_numbers")).agg(
        F.count_distinct("serialnumber").alias("units"))
    return lots.join(units, ["stylecode", "po_numbers"]).select(
        "stylecode", "po_numbers", "_first.import_date", "_first.entry_no", "units")


def styled_exports(eligible: DataFrame) -> DataFrame:
    """Each eligible serial once, with its export date and least style code."""
    return eligible.where(F.col("stylecode") != "").groupBy("serialnumber").agg(
        F.min("exportdate").alias("exportdate"), F.min("stylecode").alias("stylecode"))


def import_quantity_allocation(exports: DataFrame, lots: DataFrame) -> DataFrame:
    """Every export with the lot whose unit it takes, or NULLs where none is left.

    In order of date and serial, each export of a style takes a unit of the
    first lot, by import date and purchase order, that has one left and was
    imported by then. So after any day as many units are taken as there were
    exports, or as few as had been imported by some earlier day plus the
    exports since. That needs one row per style and day; exports are numbered
    within a day, and the number of a unit tells its lot.
    """
    daily = exports.groupBy("stylecode", F.col("exportdate").alias("_day")).agg(
        F.count("*").alias("_exports"), F.lit(0).cast("long").alias("_units"))
    arrived = lots.groupBy("stylecode", F.col("import_date").alias("_day")).agg(
        F.lit(0).cast("long").alias("_exports"), F.sum("units").alias("_units"))
    style = Window.partitionBy("stylecode").orderBy("_day")
    to_date = style.rowsBetween(Window.unboundedPreceding, 0)
    days = (
        daily.unionByName(arrived).groupBy("stylecode", "_day").agg(F.sum("_exports").alias("_exports"), F.sum("_units").alias("_units"))
        .withColumn("_wanted", F.sum("_exports").over(to_date))
        .withColumn("_spare", F.sum("_units").over(to_date) - F.col("_wanted"))
        .withColumn("_taken", F.col("_wanted") + F.least(F.lit(0), F.min("_spare").over(to_date)))
        .withColumn("_before", F.coalesce(F.lag("_taken").over(style), F.lit(0)))
        .select("stylecode", F.col("_day").alias("exportdate"), "_before", "_taken")
    )
    place = F.row_number().over(Window.partitionBy("stylecode", "exportdate").orderBy("serialnumber"))
    unit = F.col("_before") + F.col("_place")
    numbered = exports.join(days, ["stylecode", "exportdate"]).withColumn("_place", place).select(
        "serialnumber", "exportdate", "stylecode", F.when(unit <= F.col("_taken"), unit).alias("_unit"))

    in_order = Window.partitionBy("stylecode").orderBy("import_date", "po_numbers").rowsBetween(Window.unboundedPreceding, 0)
    ranges = lots.where("units > 0").withColumn("_last", F.sum("units").over(in_order)).select(
        F.col("stylecode").alias("_style"), "po_numbers", "entry_no", "import_date", "_last",
        (F.col("_last") - F.col("units") + 1).alias("_first"))
    blocks = ranges.withColumn("_block", F.explode(F.sequence(F.floor(F.col("_first") / BLOCK_UNITS), F.floor(F.col("_last") / BLOCK_UNITS))))
    found = (
        (F.col("stylecode") == F.col("_style")) & (F.floor(F.col("_unit") / BLOCK_UNITS) == F.col("_block"))
        & F.col("_unit").between(F.col("_first"), F.col("_last"))
    )
    return numbered.join(blocks, found, "left").select(
        "serialnumber", "exportdate", "stylecode", "po_numbers", "entry_no", "import_date")
