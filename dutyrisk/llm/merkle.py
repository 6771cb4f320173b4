"""A manifest of a dataset from which one row can be proved without the others.

Rows are the leaves of one hash tree per group (language, source, day), and the
groups' roots are the leaves of one tree above them. Whoever holds the root can
check any row with the digests beside its path.

The trees are swept in the order of their nodes' labels, children before
parents: a priority queue delivers each digest to its parent when the sweep
arrives there, and a sweep back delivers to each node the part of the proof that
it shares with its siblings. A task holds one block of a level in its queue;
between blocks, the shuffle is the queue. So memory does not grow with a tree,
and a group may hold any share of all rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyrisk.operators.relational import bounded_broadcast
from dutyrisk.sources.sinks import Staging, checkpoint_root

#: Groups' roots, and places of groups in partitions, go to every executor up to this many.
BROADCAST_ROWS = 100_000

#: Digests beside a path, leaf first: those before and those behind the own node in its run.
PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))

Proof = list[tuple[str, str]]
Runs = dict[tuple[int, int], list[str]]


def record_digest(*values: str | Column) -> Column:
    """SHA-256 of a row: every value as its UTF-8 length, ``:`` and text, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    fields = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def proof_digests(proof: str | Column) -> Column:
    """All digests of a proof as one text, from the leaf up and left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), "")


def fold_proof(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    own = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, own, lambda node, step: F.sha2(F.concat(step.before, node, step.after).cast("binary"), 256))


def sweep_up(digests: Sequence[str], levels: int, fanout: int) -> tuple[str, Runs]:
    """The node ``levels`` above the given ones, and the run of digests under every node on the way."""
    if not levels:
        return digests[0], {}
    queue = [((1, n // fanout), n, digest) for n, digest in enumerate(digests)]  # in order, so already a heap
    runs: Runs = {}
    while queue:
        parent, n, digest = heappop(queue)
        run = runs.setdefault(parent, [])
        run.append(digest)
        if not queue or queue[0][0] != parent:
            level, n = parent
            digest = hashlib.sha256("".join(run).encode()).hexdigest()
            if level < levels:
                heappush(queue, ((level + 1, n // fanout), n, digest))
    return digest, runs


def sweep_down(runs: Runs, above: Proof, fanout: int) -> list[Proof]:
    """The proofs of all lowest nodes, given the one of the highest."""
    if not runs:
        return [above]
    proofs = {next(reversed(runs)): above}
    for (level, n), run in reversed(runs.items()):
        shared = proofs.pop((level, n))
        for place in range(len(run)):
            step = "".join(run[:place]), "".join(run[place + 1:])
            proofs[level - 1, n * fanout + place] = [step, *shared]
    return [proof for _, proof in sorted(proofs.items())]


class Shape(NamedTuple):
    """How a tree branches, and how many of its levels one task sweeps at once."""

    fanout: int
    block_levels: int

    @property
    def block_size(self) -> int:
        return self.fanout ** self.block_levels

    def levels_above(self, size: int) -> int:
        """Levels that a block has above it, of a level with ``size`` nodes."""
        levels = 0
        while size > 1 and levels < self.block_levels:
            size, levels = -(-size // self.fanout), levels + 1
        return levels

    def block(self) -> Column:
        return F.floor(F.col("place") / self.block_size).alias("block")


def place_nodes(rows: DataFrame, group: str | None, order: list[str], staging: Staging, name: str) -> DataFrame:
    """Store ``rows`` with ``tree`` (a number per group, in their order), ``place`` in it and ``size``.

    Rows are sorted over all partitions; each partition counts its rows of a
    group, so a large group is spread over many and never sorted by one task.
    """
    keys = [group, *order] if group else order
    stored = staging.stage(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id()), name)
    of_group, part = F.col(group) if group else F.lit(0), F.shiftright("_id", 33)
    tree = Window.partitionBy("_group")
    earlier = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        stored.groupBy(of_group.alias("_group"), part.alias("_part"))
        .agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
        .select(
            "_group", "_part", F.min("_first").over(tree).alias("tree"), F.sum("_n").over(tree).alias("size"),
            (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        )
    )
    return (
        stored.join(bounded_broadcast(starts, BROADCAST_ROWS), of_group.eqNullSafe(F.col("_group")) & (part == F.col("_part")))
        .withColumn("place", F.col("_id") + F.col("_shift"))
        .drop("_id", "_group", "_part", "_shift")
    )


def climb(nodes: DataFrame, shape: Shape, staging: Staging, name: str) -> list[DataFrame]:
    """``nodes``, then the roots of their blocks, and so on up to one root per tree."""
    schema = "tree long, place long, size long, digest string"

    def root(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        size = block["size"][0].as_py()
        digest, _ = sweep_up(block.sort_by("place")["digest"].to_pylist(), shape.levels_above(size), shape.fanout)
        return pa.table({
            "tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-size // shape.block_size)], "digest": [digest]})

    levels = [nodes]
    while (levels[-1].agg(F.max("size")).first()[0] or 0) > 1:
        blocks = levels[-1].select("tree", "place", "size", "digest").groupBy("tree", shape.block())
        levels.append(staging.stage(blocks.applyInArrow(root, schema), f"{name}-{len(levels)}"))
    return levels


def descend(levels: list[DataFrame], proofs: DataFrame, shape: Shape) -> DataFrame:
    """The lowest of ``levels`` with a ``proof`` per row, given those of the trees' roots."""
    step = pa.struct([("before", pa.string()), ("after", pa.string())])

    def prove(key: tuple[pa.Scalar, ...], block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size = block["size"][0].as_py()
        _, runs = sweep_up(block["digest"].to_pylist(), shape.levels_above(size), shape.fanout)
        shared = [(s["before"], s["after"]) for s in above["proof"][0].as_py()]
        proofs = sweep_down(runs, shared, shape.fanout)
        ends = [0]
        for proof in proofs:
            ends.append(ends[-1] + len(proof))
        sides = [pa.array([s[side] for proof in proofs for s in proof], pa.string()) for side in (0, 1)]
        steps = pa.StructArray.from_arrays(sides, fields=list(step))
        return block.drop_columns("block").append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))

    for level in reversed(levels[:-1]):
        schema = T.StructType([*level.schema.fields, T.StructField("proof", PROOF)])
        above = proofs.select("tree", F.col("place").alias("block"), "proof").groupBy("tree", "block")
        proofs = level.select("*", shape.block()).groupBy("tree", "block").cogroup(above).applyInArrow(prove, schema)
    return proofs


def merkle_manifest(
    rows: DataFrame, digest: Column, *, group_col: str, order_col: str, keep: Sequence[str] = (),
    fanout: int = 2, block_levels: int = 12,
) -> DataFrame:
    """Every row's place in the hash trees, with its proof.

    ``digest`` is a row's leaf. Within a group, leaves follow ``order_col``,
    rows that tie there follow their digests. While a level has more than one
    node, every ``fanout`` consecutive digests, and the fewer that remain, are
    joined and hashed to one of the next. Groups, a null one first, are joined
    likewise. Returns ``group_col``, ``order_col``, the ``keep`` columns,
    ``leaf``, ``subroot`` (of the group), ``root`` (of all) and ``proof``, see
    ``fold_proof``.

    Null, empty and long values are for ``digest`` to handle, as
    ``record_digest`` does. Repeated rows are leaves of their own, columns not
    named are ignored whatever their names, and an empty table gives no rows.
    ``fanout ** block_levels`` digests are one task's share; they do not change the trees.
    """
    shape = Shape(fanout, block_levels)
    staging = Staging(rows.sparkSession, checkpoint_root(rows.sparkSession))
    names = list(dict.fromkeys([group_col, order_col, *keep]))
    carried = [F.col(c).alias(f"_c{n}") for n, c in enumerate(names)]
    leaves = place_nodes(rows.select(digest.alias("digest"), *carried), "_c0", ["_c1", "digest"], staging, "leaves")
    trees = climb(leaves, shape, staging, "tree")
    subroots = trees[-1].select(F.col("tree").alias("subtree"), F.col("digest").alias("digest"))
    groups = climb(place_nodes(subroots, None, ["subtree"], staging, "groups"), shape, staging, "group")
    root = groups[-1].select("digest").first()
    no_steps = F.array().cast(PROOF)
    tops = descend(groups, groups[-1].withColumn("proof", no_steps), shape)
    tops = staging.stage(tops.select(
        F.col("subtree").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof"), "tops")
    if len(trees) == 1:
        proved = leaves.join(tops.select("tree", "proof"), "tree")
    else:
        proved = descend(trees, tops, shape)
    subroot = bounded_broadcast(tops.select("tree", "subroot"), BROADCAST_ROWS)
    return proved.join(subroot, "tree").select(
        *(F.col(f"_c{n}").alias(c) for n, c in enumerate(names)),
        F.col("digest").alias("leaf"), "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), "proof")
