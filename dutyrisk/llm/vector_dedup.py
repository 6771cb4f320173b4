"""Near-duplicate vectors by quantised tile products.

Vectors of one label are dealt into tiles. For every pair of tiles the 8-bit
quantised vectors are multiplied first; each vector carries a bound on its
quantisation error, so that only pairs that may reach the threshold are
computed again in double precision. A tile pair returns counts and a spanning
forest of its links, never the links themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutyrisk.llm.components import connected_components
from dutyrisk.sources.sinks import Staging, checkpoint_root


def finite(vector: str) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    numbers = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & numbers, F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists as a matrix of doubles."""
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(column), -1)


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole numbers of at most 127, each vector's scale, and the norm of what rounding took."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - whole * scale[:, None], axis=1)
    return whole, scale, error


def similar_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two sets of unit vectors whose product reaches ``threshold``.

    A unit vector is x = q + e with q its quantised form, so x.y and q.r differ
    by at most |e| + |f| + |e||f|. The 8-bit products are summed in single
    precision, which is exact up to a thousand dimensions; a small margin
    covers what rounding remains.
    """
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    rough = (qa.astype(np.float32) @ qb.astype(np.float32).T) * sa[:, None] * sb[None, :]
    bound = ea[:, None] + eb[None, :] + ea[:, None] * eb[None, :]
    i, j = np.nonzero(rough + bound >= threshold - 1e-5)
    keep = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
    return i[keep], j[keep]


def spanning_forest(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Places of the links that join parts not joined before."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = parent[x]
        return x

    chosen = []
    for place, (a, b) in enumerate(zip(left.tolist(), right.tolist())):
        a, b = find(a), find(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
            chosen.append(place)
    return chosen


def compare_tiles(rows: pa.Table, threshold: float) -> pa.Table:
    """Links between two tiles, or within one: sums per vector, then joining links."""
    ids, copies = rows["class_id"].to_numpy(), rows["copies"].to_numpy()
    vectors = matrix(rows["vector"])
    unit = vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1)[:, None], axis=1)[:, None]
    unit /= np.abs(vectors).max(axis=1)[:, None]
    tile = rows["tile"].to_numpy()
    one, other = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max())
    i, j = similar_pairs(unit[one], unit[other], threshold)
    i, j = one[i], other[j]
    if tile.min() == tile.max():
        i, j = i[i < j], j[i < j]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    some = np.flatnonzero(links)
    joined = spanning_forest(i, j)
    return pa.table({
        "class_id": np.concatenate([ids[some], ids[i[joined]]]),
        "links": np.concatenate([links[some].astype(np.int64), np.zeros(len(joined), dtype=np.int64)]),
        "linked": pa.chunked_array([pa.nulls(len(some), pa.int64()), pa.array(ids[j[joined]], pa.int64())]),
    })


def vector_groups(
    vectors: DataFrame,
    *,
    threshold: float = 0.93,
    tile_rows: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Links and near-duplicate group of every vector.

    Two rows are linked when their labels are equal and not null and their
    cosine is at least ``threshold``. Returns, for each input row, the id
    column (a long), ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable, itself included) and ``kept`` (whether that is
    its own). Other columns are ignored.

    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing; so do rows without an id. Vectors of different length are
    not compared. Equal vectors of a label are compared once and counted as
    often as they occur, so rows that repeat an id link to each other.

    A label's vectors are dealt into tiles of about ``tile_rows``; a task
    holds two tiles at a time, however many vectors a label has.
    """
    spark = vectors.sparkSession
    staging = Staging(spark, checkpoint_root(spark))
    usable = finite(vector_col) & F.exists(vector_col, lambda x: x != 0)
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.when(usable, F.col(vector_col)).alias("vector"))
    comparable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    # Two hashes: one alone would meet another vector's by chance in a table of billions.
    content = F.struct(F.xxhash64("label", "vector"), F.xxhash64(F.lit(1), "label", "vector"))
    keyed = rows.withColumn("key", F.when(comparable, content)).drop("vector", "label")
    classes = staging.stage(
        rows.where(comparable).groupBy("label", "vector")
        .agg(F.min("id").alias("class_id"), F.count("*").alias("copies"))
        .withColumn("width", F.size("vector")), "classes")
    sizes = staging.stage(
        classes.groupBy("label", "width").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")), "sizes")
    # Every tile goes to all pairs that it is part of; both tiles name a pair with the smaller one first.
    partner = F.pmod(F.col("tile") + F.col("step"), F.col("tiles"))
    placed = (
        classes.join(sizes, ["label", "width"])
        .withColumn("tile", F.pmod(F.xxhash64("class_id"), "tiles").cast("int"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("label", "width", F.least("tile", partner).alias("a"), F.greatest("tile", partner).alias("b"),
                "tile", "class_id", "copies", "vector")
    )
    found = staging.stage(
        placed.groupBy("label", "width", "a", "b").applyInArrow(
            lambda tiles: compare_tiles(tiles, threshold), "class_id long, links long, linked long"), "found")
    roots = connected_components(found.where("linked is not null").select("class_id", "linked"), staging)
    linked = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    groups = staging.stage(
        classes.select("class_id", "copies", content.alias("key"))
        .join(linked, "class_id", "left")
        .join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "class_id").alias("component_id")), "groups")
    component = F.coalesce("component_id", "id")
    return keyed.join(groups, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
