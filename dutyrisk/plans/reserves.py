"""Chargebacks still to come on shipped orders, from how earlier order months developed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dutyrisk.config import CalibrationConfig


def development_factors(cohorts: DataFrame) -> DataFrame:
    """Per age, the growth of received chargebacks to the next age (``factor``) and to the last one (``to_last``).

    Only order months that have reached both ages count. There is one row per
    month of age, so the window over all of them stays small.
    """
    aging = Window.partitionBy("order_month").orderBy("months_after")
    grown = cohorts.withColumn("_next", F.lead("cumulative_received").over(aging)).where("_next IS NOT NULL")
    factor = F.coalesce(F.try_divide(F.sum("_next"), F.sum("cumulative_received")), F.lit(1.0))
    onwards = Window.orderBy(F.col("months_after").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return grown.groupBy("months_after").agg(factor.alias("factor")).withColumn("to_last", F.product("factor").over(onwards))


def chargeback_reserve(cohorts: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Expected and outstanding chargebacks of each order month (chain ladder).

    ``cohorts`` holds running totals per order month and age. The run date's
    own month is not over yet, so it does not count.
    """
    whole = cohorts.where(F.expr("add_months(order_month, months_after)") < F.trunc(F.lit(cfg.run_date), "month"))
    newest = whole.groupBy("order_month").agg(
        F.max(F.struct("months_after", "cumulative_received", "shipped_amount")).alias("_now"))
    expected = F.col("received") * F.coalesce("to_last", F.lit(1.0))
    return (
        newest.select("order_month", "_now.months_after", F.col("_now.cumulative_received").alias("received"), "_now.shipped_amount")
        .join(development_factors(whole), "months_after", "left").withColumn("expected_total", expected)
        .select(
            "order_month", F.col("months_after").alias("months_observed"), "received", "expected_total",
            F.round(F.col("expected_total") - F.col("received"), 2).cast("decimal(28,2)").alias("outstanding"), "shipped_amount",
            F.try_divide(F.col("expected_total"), F.col("shipped_amount").cast("double")).alias("expected_rate"))
    )
