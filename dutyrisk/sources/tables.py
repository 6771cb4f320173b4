"""Reading input and stored tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dutyrisk.sources.schemas import INPUTS

DRAWBACK_INPUTS = (
    "shipment_lines", "shipments", "sales_orders", "sites", "countries", "products",
    "inventory_items", "po_items", "factory_pos", "import_lines", "filed_imports",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one input table, one Parquet file or folder per table.

    The declared schema fixes column order and types; Catalyst prunes the
    columns a job does not use and pushes filters into the scan.
    """
    return spark.read.schema(INPUTS[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table this package maintains; a table never written is empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
