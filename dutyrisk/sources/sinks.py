"""Writing tables: rebuilds, and tables whose slices are replaced one by one.

A Spark job must not overwrite what it reads, and overwriting deletes the old
files before the new ones exist. So replaced slices always go to a new folder. A
stop at any point leaves the old ones readable, and a rerun reaches the same
final state.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def replace_table(df: DataFrame, path: str) -> None:
    """Rebuild a derived table from a query (drop and create)."""
    df.write.mode("overwrite").parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


#: Staging folders made since the innermost ``passing_stages`` began.
_PASSING: list[list[Staging]] = []


@contextmanager
def passing_stages() -> Iterator[None]:
    """Removes in the end what was staged within, for results that are stored by then."""
    _PASSING.append([])
    try:
        yield
    finally:
        for staging in _PASSING.pop():
            staging.cleanup()


class Staging:
    """A fresh staging folder for one run, removed by that run once it has stored its result.

    A result that is not stored yet reads the folder; callers that store it
    can wrap both in ``passing_stages``.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        if _PASSING:
            _PASSING[-1].append(self)
        self.spark = spark
        self.root = f"{state_dir.rstrip('/')}/_staging/{uuid.uuid4().hex}"
        self._made = False

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise ``df`` in staging and return a scan of it."""
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").parquet(path)
        self._made = True
        return self.spark.read.schema(df.schema).parquet(path)

    def cleanup(self) -> None:
        """Remove the folder this run created, and nothing else."""
        if not self._made:
            return
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.delete(path, True)
        self._made = False


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, on any storage that Spark reaches."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


class SlicedTable:
    """A stored table whose slices are replaced as a whole.

    Every load writes its slices to a new folder, numbered and named after the
    load, which Spark marks as complete in the end. The rows of a slice are
    those of the newest complete folder that has it, so a load that stopped
    halfway leaves the old rows, and one that comes again can be told by its
    name. One writer at a time. Older folders are no longer read; they stay
    until whoever keeps the storage removes them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.stored = T.StructType([*schema.fields, T.StructField("_empty", T.BooleanType())])

    def _complete(self) -> list[str]:
        return [path.removesuffix("/_SUCCESS") for path in folders(self.spark, f"{self.root}/*/_SUCCESS")]

    def loaded(self, load: str) -> bool:
        """Whether a load of this name is complete."""
        return any(path.endswith(f"-{load}") for path in self._complete())

    def read(self, *names: str) -> DataFrame:
        """The current rows of the named slices, or of all; a table never written is empty."""
        complete, current = set(self._complete()), {}
        for path in folders(self.spark, f"{self.root}/*/_slice=*"):
            load, name = path.rsplit("/_slice=", 1)
            if load in complete:
                current[name] = path
        paths = [path for name, path in current.items() if not names or name in names]
        rows = self.spark.read.schema(self.stored).parquet(*paths) if paths else self.spark.createDataFrame([], self.stored)
        return rows.where(F.col("_empty").isNull()).drop("_empty")

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the whole slice; no rows leave it empty. Returns them as stored."""
        self.replace_each([name], rows, F.lit(name))
        return self.read(name)

    def replace_each(self, names: list[str], rows: DataFrame, slice_of: Column, load: str = "load") -> None:
        """Make ``rows`` the whole content of several slices at once.

        ``slice_of`` tells a row's slice, one of ``names``; each gets one more
        row that marks it as written, so slices without rows become empty.
        """
        loads = [path.rsplit("/", 1)[1] for path in folders(self.spark, f"{self.root}/*-*")]
        number = max((int(load.split("-")[0]) for load in loads), default=-1) + 1
        written = self.spark.createDataFrame([(name, True) for name in names], "_slice string, _empty boolean")
        (rows.select(*self.schema.fieldNames(), slice_of.alias("_slice"))
         .unionByName(written, allowMissingColumns=True).hint("rebalance", "_slice")
         .write.partitionBy("_slice").parquet(f"{self.root}/{number:09d}-{load}"))
