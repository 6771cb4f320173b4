"""Calibration reports over stored inputs: ``job(spark, base_dir) -> DataFrame``.

The review table carries each order's fraud scores, edited fields and invoice
log as lists; they are unfolded here into the tables the reports join.
``calibration_run`` rebuilds and writes all three reports for one run date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyrisk.config import CalibrationConfig
from dutyrisk.jobs.chargebacks import default_config
from dutyrisk.jobs.drawback import state_folder
from dutyrisk.plans import calibration as c
from dutyrisk.plans import fraud_scores, reserves
from dutyrisk.sources.sinks import replace_table
from dutyrisk.sources.tables import read_table

INPUTS = ("order_reviews", "shipments", "acceptance_targets", "monthly_costs", "chargebacks", "fx_rates",
          "sales_orders", "sites")


class Inputs:
    """The tables of a folder, and those unfolded from its reviews."""

    def __init__(self, spark: SparkSession, base_dir: str, cfg: CalibrationConfig):
        tables = {name: read_table(spark, base_dir, name) for name in INPUTS}
        self.reviews, self.shipments, self.targets, self.costs = (tables[n] for n in INPUTS[:4])
        self.chargebacks, self.fx_rates, self.orders, self.sites = (tables[n] for n in INPUTS[4:])
        self.edits = self._unfolded("transactionid", "changed_fields").toDF("objectid", "fieldname")
        self.actions = self._unfolded("invoice", "actions").toDF("invoice", "action")
        self.scores = c.merged_fraud_scores(self._unfolded("transactionid", "scores").toDF("transactionid", "pfraud"))
        self.latest = c.latest_chargebacks(self.chargebacks, cfg)

    def _unfolded(self, key: str, values: str) -> DataFrame:
        return self.reviews.select(key, F.explode(values).alias("value")).where("value is not null")

    def converted(self) -> DataFrame:
        return c.converted_chargebacks(self.latest, self.fx_rates)

    def details_inputs(self, cfg: CalibrationConfig) -> dict[str, DataFrame]:
        return {
            "chargebacks": self.chargebacks, "fx_rates": self.fx_rates, "sales_orders": self.orders, "sites": self.sites,
            "scores": self.scores, "reviews": self.reviews,
            "verifiers": c.transaction_verifiers(self.shipments, cfg), "order_actions": self.actions,
        }


def _inputs(spark: SparkSession, base_dir: str) -> tuple[Inputs, CalibrationConfig]:
    cfg = default_config()
    return Inputs(spark, base_dir, cfg), cfg


def address_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cfg = _inputs(spark, base_dir)
    return c.address_changes(t.edits, t.shipments, cfg)


def decided_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cfg = _inputs(spark, base_dir)
    return c.decided_orders(t.reviews, cfg)


def order_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cfg = _inputs(spark, base_dir)
    return c.order_outcomes(c.decided_orders(t.reviews, cfg), t.shipments, c.address_changes(t.edits, t.shipments, cfg), cfg)


def targeted_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cfg = _inputs(spark, base_dir)
    return c.targeted_orders(c.decided_orders(t.reviews, cfg), t.targets, cfg)


def monthly_order_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cfg = _inputs(spark, base_dir)
    return c.monthly_order_measures(t.reviews, t.targets, cfg)


def monthly_cost_window(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cfg = _inputs(spark, base_dir)
    return c.monthly_cost_window(t.costs, cfg)


def acceptance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cfg = _inputs(spark, base_dir)
    return c.acceptance_report(t.reviews, t.shipments, t.edits, t.targets, cfg)


def monthly_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cfg = _inputs(spark, base_dir)
    return c.monthly_calibration(t.costs, t.reviews, t.targets, cfg)


def acceptance_against_target(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cfg = _inputs(spark, base_dir)
    return c.acceptance_against_target(t.reviews, t.targets, cfg)


def net_chargeback_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cfg = _inputs(spark, base_dir)
    return c.net_chargeback_rates(t.costs, t.reviews, cfg)


def chargeback_cohort_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cfg = _inputs(spark, base_dir)
    return c.chargeback_cohort_rates(t.reviews, t.latest, t.fx_rates, cfg)


def chargeback_reserve(spark: SparkSession, base_dir: str) -> DataFrame:
    return reserves.chargeback_reserve(chargeback_cohort_rates(spark, base_dir), default_config())


def merged_fraud_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inputs(spark, base_dir)[0].scores


def fraud_score_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.fraud_score_buckets(merged_fraud_scores(spark, base_dir))


def daily_fx_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.daily_fx_rates(read_table(spark, base_dir, "fx_rates"))


def converted_chargebacks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _inputs(spark, base_dir)[0].converted()


def default_rate_conversions(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.default_rate_conversions(converted_chargebacks(spark, base_dir))


def guarantor_approvals(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cfg = _inputs(spark, base_dir)
    return c.guarantor_approvals(t.orders, t.actions, cfg)


def enriched_chargebacks(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cfg = _inputs(spark, base_dir)
    return c.enriched_chargebacks(
        t.converted(), t.orders, t.sites, t.scores, t.reviews, c.transaction_verifiers(t.shipments, cfg), t.actions, cfg)


def chargeback_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.chargeback_details(enriched_chargebacks(spark, base_dir), default_config())


def chargeback_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.chargeback_exposure(chargeback_details(spark, base_dir))


def chargeback_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.chargeback_coverage_report(chargeback_details(spark, base_dir))


def monthly_chargeback_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.monthly_chargeback_exposure(chargeback_details(spark, base_dir))


def verifier_chargeback_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.verifier_chargeback_summary(chargeback_details(spark, base_dir))


def reason_code_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.reason_code_summary(chargeback_details(spark, base_dir))


def exposure_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.exposure_quantiles(chargeback_details(spark, base_dir))


def chargeback_rate_by_score_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    t, _ = _inputs(spark, base_dir)
    return c.chargeback_rate_by_score_bucket(t.orders, t.scores, t.converted())


def calibration_run(
    spark: SparkSession, base_dir: str, output_dir: str | None = None, cfg: CalibrationConfig | None = None
) -> DataFrame:
    """Rebuild the three reports under ``output_dir`` and return their monthly control totals.

    Without a folder they go to a new one below the shared checkpoint folder.
    """
    cfg = (cfg or default_config()).resolved()
    t, out = Inputs(spark, base_dir, cfg), output_dir or state_folder(spark, "calibration_run")
    enriched = c.enriched_chargebacks(
        t.converted(), t.orders, t.sites, t.scores, t.reviews, c.transaction_verifiers(t.shipments, cfg), t.actions, cfg)
    replace_table(c.acceptance_report(t.reviews, t.shipments, t.edits, t.targets, cfg), f"{out}/acceptance_report")
    replace_table(c.monthly_calibration(t.costs, t.reviews, t.targets, cfg), f"{out}/monthly_calibration")
    replace_table(c.chargeback_details(enriched, cfg), f"{out}/chargeback_details")
    return c.control_totals(t.reviews, t.targets, t.costs, t.latest, t.fx_rates, t.orders, t.actions, cfg)


def calibrated_fraud_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores' dispute rates; outcomes are stored first, as fitting and applying both read them."""
    t, cfg = _inputs(spark, base_dir)
    path = f"{state_folder(spark, 'calibrated_fraud_probabilities')}/score_outcomes"
    replace_table(fraud_scores.score_outcomes(t.reviews, t.latest, cfg), path)
    return fraud_scores.calibrated_fraud_probabilities(spark.read.parquet(path))


def acceptance_score_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    t, cfg = _inputs(spark, base_dir)
    return fraud_scores.acceptance_score_limits(t.reviews, t.targets, cfg)
