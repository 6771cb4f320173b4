"""Streams over input tables: ``job(spark, base_dir) -> DataFrame``.

Each job streams one or two tables from ``base_dir`` to the end of what is there
(an available-now trigger), with its checkpoint and output in a new folder
below ``spark.checkpoint.dir``, and returns the table the stream maintains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dutyrisk.jobs.chargebacks import default_config as calibration_config
from dutyrisk.jobs.drawback import default_config as drawback_config
from dutyrisk.sources.tables import DRAWBACK_INPUTS, read_tables, table_path
from dutyrisk.streaming import jobs as s
from dutyrisk.streaming import order_dispatch


def streaming_serial_state(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = read_tables(spark, base_dir, DRAWBACK_INPUTS)
    return s.serial_state_stream(spark, table_path(base_dir, "shipment_lines"), tables,
                                 s.StreamPaths.fresh(spark, "streaming_serial_state"),
                                 drawback_config())


def streaming_latest_chargebacks(spark: SparkSession, base_dir: str) -> DataFrame:
    return s.latest_chargeback_stream(spark, table_path(base_dir, "chargebacks"),
                                      s.StreamPaths.fresh(spark, "streaming_latest_chargebacks"),
                                      calibration_config())


def streaming_daily_dispatches(spark: SparkSession, base_dir: str) -> DataFrame:
    return s.daily_dispatch_stream(spark, table_path(base_dir, "shipment_lines"),
                                   s.StreamPaths.fresh(spark, "streaming_daily_dispatches"))


def overdue_chargeback_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return s.overdue_chargeback_stream(spark, table_path(base_dir, "chargebacks"),
                                       s.StreamPaths.fresh(spark, "overdue_chargeback_alerts"), calibration_config())


def streaming_order_to_dispatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_dispatch.order_to_dispatch_stream(
        spark, table_path(base_dir, "shipment_lines"), table_path(base_dir, "shipments"),
        s.StreamPaths.fresh(spark, "streaming_order_to_dispatch"))
