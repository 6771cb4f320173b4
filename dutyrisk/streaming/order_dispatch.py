"""Dispatch lines joined to their shipments while both arrive as streams, in either order.

Neither side may be dropped for lateness, so a join with watermarks would hold
every line and shipment in memory or local state for good. Here the stream
keeps tables instead, one folder per micro-batch:

* ``shipments``: every shipment that has arrived;
* ``waiting``: the lines without a shipment after that batch;
* ``batches``: the lines matched in that batch.

A batch reads what earlier batches left and writes its own folders only, so one
that is repeated after a stop writes the same rows again.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyrisk.sources.schemas import INPUTS
from dutyrisk.sources.sinks import folders
from dutyrisk.streaming.jobs import StreamPaths, read_stream
from dutyrisk.streaming.sinks import BATCH_COL, all_rows

LINE = ["shipmentid", "serialnumber", "rdate"]
SHIPMENT = ["shipmentid", "transactionid", "orderdate", "trackingnumber"]


def _schema(table: str, columns: list[str]) -> T.StructType:
    return T.StructType([INPUTS[table][c] for c in columns])


def _batches(spark: SparkSession, root: str, before: float = math.inf) -> list[str]:
    """Complete folders of the batches before one, oldest first."""
    done = [path.removesuffix("/_SUCCESS") for path in folders(spark, f"{root}/{BATCH_COL}=*/_SUCCESS")]
    numbered = sorted((int(path.rsplit("=", 1)[1]), path) for path in done)
    return [path for number, path in numbered if number < before]


def _stored(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def match_batch(lines: DataFrame, shipments: DataFrame, paths: StreamPaths, batch_id: int) -> None:
    """Match a batch's lines to all shipments so far, and waiting lines to the batch's shipments."""
    spark = lines.sparkSession

    def store(rows: DataFrame, root: str) -> DataFrame:
        path = f"{root}/{BATCH_COL}={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    known, waiting = f"{paths.root}/shipments", f"{paths.root}/waiting"
    arrived = store(shipments, known)
    before = _stored(spark, _batches(spark, known, batch_id), _schema("shipments", SHIPMENT))
    held = _stored(spark, _batches(spark, waiting, batch_id)[-1:], _schema("shipment_lines", LINE))

    # Waiting lines match none of the earlier shipments, so only new lines are looked up among these.
    new = lines.join(before.unionByName(arrived), "shipmentid", "left")
    looked_up = new.unionByName(held.join(arrived, "shipmentid", "left")).persist()
    found = F.col("transactionid").isNotNull()
    store(looked_up.where(found), paths.output)
    store(looked_up.where(~found).select(*LINE), waiting)
    looked_up.unpersist()


def order_to_dispatch_stream(
    spark: SparkSession, lines_path: str, shipments_path: str, paths: StreamPaths, max_files: int | None = None,
) -> DataFrame:
    """Stream both tables to the end of what is there; returns every matched line and how long its order waited."""
    lines = read_stream(spark, lines_path, "shipment_lines", max_files).select(F.struct(*LINE).alias("line"))
    shipments = read_stream(spark, shipments_path, "shipments", max_files).select(F.struct(*SHIPMENT).alias("shipment"))

    def write(batch: DataFrame, batch_id: int) -> None:
        match_batch(batch.where("line IS NOT NULL").select("line.*"), batch.where("shipment IS NOT NULL").select("shipment.*"),
                    paths, batch_id)

    both = lines.unionByName(shipments, allowMissingColumns=True)
    (both.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(write)
     .trigger(availableNow=True).start().awaitTermination())
    return all_rows(spark, paths.output).select(
        "shipmentid", "transactionid", "serialnumber", "rdate", "orderdate", "trackingnumber",
        F.datediff(F.to_date("rdate"), "orderdate").alias("days_to_dispatch"))


def waiting_lines(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Lines whose shipment has not arrived yet."""
    return _stored(spark, _batches(spark, f"{paths.root}/waiting")[-1:], _schema("shipment_lines", LINE))
