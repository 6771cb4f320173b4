"""Mixing sources to target weights by temperature.

Each source's share of tokens is raised to an exponent between 0 (all sources
alike) and 1 (as they are). The smallest exponent is found by bisection that
keeps the entropy of the weights and the repetition of small sources within
their limits. The weights are then met by repeating documents: the largest
source appears once, others as often as their weight asks for, the last pass
being cut off where its budget of tokens is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutyrisk.sources.sinks import Staging, checkpoint_root

#: Parts of a source's permutation whose tokens are summed before the last one is looked into.
PASS_BLOCKS = 4096
BISECTIONS = 24


def place_in_pass(id_col: str, seed: int) -> Column:
    """A document's place, from 0 to 1, in the random order of its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 11) / F.lit(float(1 << 53))


def temperature(totals: DataFrame, max_repeats: float, target_entropy: float | None) -> float:
    """The smallest exponent within both limits; 1 if none is.

    ``totals`` has a row of positive ``tokens`` per source. Entropy is given
    as a part of that of equal weights.
    """
    def within(exponent: float) -> bool:
        power = F.exp(exponent * F.log("tokens"))
        row = totals.agg(
            F.sum(power).alias("z"), F.sum(power * exponent * F.log("tokens")).alias("e"),
            F.count("*").alias("n"), (F.max("tokens") / F.min("tokens")).alias("spread"),
        ).select(
            (F.log("z") - F.col("e") / F.col("z")).alias("entropy"),
            F.log("n").alias("equal"), F.pow("spread", 1 - exponent).alias("repeats"),
        ).first()
        if row.entropy is None:
            return True
        even = target_entropy is None or row.entropy <= target_entropy * row.equal + 1e-9
        return even and row.repeats <= max_repeats * (1 + 1e-9)

    low, high = 0.0, 1.0
    if within(low):
        return low
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if within(middle) else (middle, high)
    return high


def mixture_plan(
    docs: DataFrame,
    *,
    max_repeats: float,
    target_entropy: float | None,
    seed: int,
    id_col: str,
    source_col: str,
    text_col: str,
) -> DataFrame:
    """Per source: ``tokens``, ``weight``, ``repeats`` and ``cut``, the end of its last pass."""
    staging = Staging(docs.sparkSession, checkpoint_root(docs.sparkSession))
    counted = staging.stage(
        docs.select(
            F.col(source_col).alias("mix_source"),
            place_in_pass(id_col, seed).alias("place"),
            F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long").alias("words"),
        ).withColumn("block", F.floor(F.col("place") * PASS_BLOCKS)), "counted")
    blocks = staging.stage(counted.groupBy("mix_source", "block").agg(F.sum("words").alias("words")), "blocks")
    totals = staging.stage(
        blocks.groupBy("mix_source").agg(F.greatest(F.sum("words"), F.lit(1)).alias("tokens")).coalesce(1), "totals")
    exponent = temperature(totals, max_repeats, target_entropy)
    top = totals.agg(F.max("tokens").alias("most"), F.sum(F.pow("tokens", F.lit(exponent))).alias("z"))
    weighted = staging.stage(
        totals.crossJoin(F.broadcast(top))  # one row: an aggregate without groups
        .select(
            "mix_source", "tokens", (F.pow("tokens", F.lit(exponent)) / F.col("z")).alias("weight"),
            F.pow(F.col("most") / F.col("tokens"), F.lit(1 - exponent)).alias("repeats"),
        ).withColumn("budget", (F.col("repeats") - F.floor("repeats")) * F.col("tokens")), "weighted")

    in_order = Window.partitionBy("mix_source").orderBy("block")
    last_block = staging.stage(
        blocks.withColumn("before", F.sum("words").over(in_order) - F.col("words"))
        .join(weighted.select(F.col("mix_source").alias("s"), "budget"), F.col("mix_source").eqNullSafe(F.col("s")))
        .where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("words")))
        .select("s", F.col("block").alias("b"), (F.col("budget") - F.col("before")).alias("left")), "last-block")
    so_far = F.sum("words").over(Window.partitionBy("s").orderBy("place"))
    cuts = (
        counted.join(last_block, F.col("mix_source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
        .withColumn("so_far", so_far)
        .where(F.col("so_far") > F.col("left"))
        .groupBy("s").agg(F.min("place").alias("cut"))
    )
    return staging.stage(
        weighted.join(cuts, F.col("mix_source").eqNullSafe(F.col("s")), "left")
        .select("mix_source", "tokens", "weight", "repeats", F.coalesce("cut", F.lit(0.0)).alias("cut"))
        .coalesce(1), "plan")


def mix_sources(
    docs: DataFrame,
    *,
    max_repeats: float = 2.0,
    target_entropy: float | None = None,
    blocks: int = 1024,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """The documents, repeated so that sources reach their weights.

    ``max_repeats`` limits how often a document appears; ``target_entropy``
    (0 to 1, a part of the entropy of equal weights) limits how far weights
    are evened out. Every document appears at least once. Tokens are counted
    as words between white space.

    Returns all input columns and, per appearance, ``mix_weight`` (the weight
    of its source), ``mix_copy`` (from 0), ``mix_block`` and ``mix_order``.
    Read by block and order, each of the ``blocks`` parts holds every source
    in its weight, in a random permutation. Columns of these names in the
    input are replaced.

    Rows without a source form a source of their own; a source without words
    counts as having one. Repeated rows appear as often as each other; an
    empty table stays empty. Sources are weighed over all documents, and a
    source that holds most of them is summed in parts.
    """
    plan = mixture_plan(
        docs, max_repeats=max_repeats, target_entropy=target_entropy, seed=seed,
        id_col=id_col, source_col=source_col, text_col=text_col)
    plan = plan.select(F.struct("mix_source", "weight", "repeats", "cut").alias("_plan"))
    names = [c for c in docs.columns if c not in ("mix_weight", "mix_copy", "mix_block", "mix_order")]
    full, repeats = F.floor("_plan.repeats").cast("int"), F.col("_plan.repeats")
    copies = full + (F.col("_place") < F.col("_plan.cut")).cast("int")
    return (
        docs.select(*names, place_in_pass(id_col, seed).alias("_place"))
        .join(plan, F.col(source_col).eqNullSafe(F.col("_plan.mix_source")))
        .select("*", F.explode(F.sequence(F.lit(0), copies - 1)).alias("mix_copy"))
        .select(
            *names, F.col("_plan.weight").alias("mix_weight"), "mix_copy",
            F.least(F.floor((F.col("mix_copy") + F.col("_place")) / repeats * blocks), F.lit(blocks - 1)).alias("mix_block"),
            F.xxhash64(F.lit(seed + 1), id_col, "mix_copy").alias("mix_order"),
        )
    )
