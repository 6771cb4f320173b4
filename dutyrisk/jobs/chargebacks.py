"""Order and chargeback jobs over the input tables: ``job(spark, base_dir) -> DataFrame``.

These need only the order, shipment and chargeback tables. Reports that
also need reviews, scores, exchange rates or approval actions take those
as DataFrames through ``dutyrisk.plans.calibration``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dutyrisk.config import CalibrationConfig
from dutyrisk.plans import calibration as c
from dutyrisk.plans import invoice_matching
from dutyrisk.sources.tables import read_table

# Default run date of the reports.
RUN_DATE = dt.date(2024, 5, 1)


def default_config() -> CalibrationConfig:
    return CalibrationConfig(run_date=RUN_DATE)


def shipment_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.shipment_rollup(read_table(spark, base_dir, "shipments"))


def staff_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.staff_names(read_table(spark, base_dir, "shipments"),
                         read_table(spark, base_dir, "chargebacks"), default_config())


def transaction_verifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.transaction_verifiers(read_table(spark, base_dir, "shipments"), default_config())


def latest_chargebacks(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.latest_chargebacks(read_table(spark, base_dir, "chargebacks"), default_config())


def hidden_future_chargebacks(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.hidden_future_chargebacks(read_table(spark, base_dir, "chargebacks"), default_config())


def cleaned_chargeback_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.cleaned_chargeback_dates(read_table(spark, base_dir, "chargebacks"))


def reason_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.reason_labels(read_table(spark, base_dir, "chargebacks"))


def billing_shipping_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.billing_shipping_match(read_table(spark, base_dir, "sales_orders"))


def order_payment_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.order_payment_classes(read_table(spark, base_dir, "sales_orders"))


def order_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.order_regions(read_table(spark, base_dir, "sales_orders"), default_config())


def invoice_spelling_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return c.invoice_spelling_collisions(read_table(spark, base_dir, "sales_orders"),
                                         read_table(spark, base_dir, "chargebacks"))


def misspelt_chargeback_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_matching.misspelt_chargeback_invoices(
        read_table(spark, base_dir, "chargebacks"), read_table(spark, base_dir, "sales_orders"))
