"""What fraud scores are worth: real dispute rates per score, and score limits that meet the targets."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyrisk.config import CalibrationConfig
from dutyrisk.functions.labels import is_fraud_reason
from dutyrisk.plans import calibration as c


def highest_score(scores: str = "scores") -> Column:
    """The greatest score of a list that may hold NULLs; NULL when there is none."""
    return F.array_max(F.col(scores))


def score_outcomes(order_reviews: DataFrame, latest: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Per score, shipped orders and those that ended in a fraud chargeback.

    Each order counts once, however many chargebacks or orders share its invoice.
    """
    shipped = order_reviews.where(
        (F.col("cancelcategory") == c.SHIPPED) & F.col("orderdate").between(F.lit(cfg.order_start), F.lit(cfg.run_date))
    ).select(c.norm_key("invoice").alias("_invoice"), highest_score().alias("score")).where("score IS NOT NULL")
    disputes = latest.where(is_fraud_reason(F.col("reasoncode"))).select(c.norm_key("invoice").alias("_invoice")).distinct()
    return shipped.join(disputes.withColumn("_disputed", F.lit(1)), "_invoice", "left").groupBy("score").agg(
        F.count("*").alias("orders"), F.count("_disputed").alias("disputed"))


def calibrated_fraud_probabilities(outcomes: DataFrame) -> DataFrame:
    """The dispute rate of each score, smoothed so that it never falls as the score rises.

    Isotonic regression over one weighted row per score. Scores have six
    decimals, so there are at most a million of them, however many orders.
    """
    rates = outcomes.withColumns({
        "_score": F.col("score").cast("double"), "_rate": F.col("disputed") / F.col("orders"), "_weight": F.col("orders").cast("double")})
    if rates.isEmpty():
        return outcomes.withColumn("probability", F.lit(None).cast("double"))
    points = VectorAssembler(inputCols=["_score"], outputCol="_features").transform(rates)
    fitted = IsotonicRegression(featuresCol="_features", labelCol="_rate", weightCol="_weight", predictionCol="probability").fit(points)
    return fitted.transform(points).select("score", "orders", "disputed", "probability")


def acceptance_score_limits(order_reviews: DataFrame, targets: DataFrame, cfg: CalibrationConfig) -> DataFrame:
    """Per band, site class and region, the score up to which orders must be accepted to meet the target.

    Orders are totalled by score first, so a segment is at most a million rows
    in order. NULLs stand where accepting every order misses the target.
    """
    segment = ["pfraudrange", "site_class", "region"]
    scored = c.reported_orders(order_reviews, targets, cfg).withColumn("score", highest_score()).where("score IS NOT NULL")
    by_score = scored.groupBy("pfraudrange", *c.order_segment(), "score").agg(F.sum("amount").alias("_amount"), F.count("*").alias("_orders"))
    whole = Window.partitionBy(*segment)
    rising = whole.orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    running = by_score.select(
        *segment, "score", F.sum("_amount").over(whole).cast("decimal(28,2)").alias("order_amount"), F.sum("_orders").over(whole).alias("_all"),
        F.sum("_amount").over(rising).cast("decimal(28,2)").alias("accepted_amount"), F.sum("_orders").over(rising).alias("_accepted"),
    ).join(c.band_targets(targets, cfg), "pfraudrange").withColumn("target_rate", c.segment_target())
    # Both factors are narrow enough for an exact product.
    met = F.col("accepted_amount") >= F.col("target_rate").cast("decimal(9,6)") * F.col("order_amount").cast("decimal(28,2)")
    limit = F.min(F.when(met, F.struct("score", "accepted_amount", (F.col("_all") - F.col("_accepted")).alias("above"))))
    return running.groupBy(*segment, "target_rate", "order_amount").agg(limit.alias("_limit")).select(
        *segment, "target_rate", "order_amount", F.col("_limit.score").alias("score_limit"), "_limit.accepted_amount",
        F.col("_limit.above").alias("orders_above"))
