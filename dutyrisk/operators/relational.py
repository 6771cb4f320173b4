"""Relational operators that need more than one Spark call.

Per-key selections are written as aggregations over ordering structs rather
than windows: an aggregation combines map-side, so a key that holds a third
of all rows is reduced in every task before the shuffle instead of landing
whole in one task. Where every row needs its position (``row_number``), the
position is computed in time buckets and offset by the counts of the later
buckets, so no single task sorts a whole hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Order:
    """One sort key: a column, a direction and where NULL goes."""

    def __init__(self, col: str | Column, desc: bool = False, nulls_first: bool | None = None):
        self.col = F.col(col) if isinstance(col, str) else col
        self.desc = desc
        # SQL default used throughout: NULL sorts as the highest value.
        self.nulls_first = desc if nulls_first is None else nulls_first

    def sort(self) -> Column:
        if self.desc:
            return self.col.desc_nulls_first() if self.nulls_first else self.col.desc_nulls_last()
        return self.col.asc_nulls_first() if self.nulls_first else self.col.asc_nulls_last()


def asc(col, nulls_first=False) -> Order:
    return Order(col, desc=False, nulls_first=nulls_first)


def desc(col, nulls_first=True) -> Order:
    return Order(col, desc=True, nulls_first=nulls_first)


def _rank_struct(order: Sequence[Order]) -> tuple[list[Column], bool]:
    """Struct fields whose max (or min) is the first row under ``order``."""
    directions = {o.desc for o in order}
    if len(directions) != 1:
        raise ValueError("all sort keys of a per-key selection must share one direction")
    use_max = order[0].desc
    fields: list[Column] = []
    for i, o in enumerate(order):
        # Put NULL where the ordering wants it under max (desc) or min (asc).
        null_high = o.nulls_first if use_max else not o.nulls_first
        flag = o.col.isNull() if null_high else o.col.isNotNull()
        fields += [flag.alias(f"_n{i}"), o.col.alias(f"_v{i}")]
    return fields, use_max


def packed_row(order: Sequence[Order], payload: Sequence[str | Column]) -> tuple[Column, bool]:
    """A struct that sorts like ``order`` and carries the payload in field ``_row``.

    Returns the struct and whether its maximum (True) or minimum (False) is
    the first row. Such structs can be reduced again later, which makes
    per-key selections mergeable across batches.
    """
    fields, use_max = _rank_struct(order)
    cols = [F.col(c) if isinstance(c, str) else c for c in payload]
    return F.struct(*fields, F.struct(*cols).alias("_row")), use_max


def first_row_expr(order: Sequence[Order], payload: Sequence[str | Column], name: str) -> Column:
    """Aggregate expression giving the payload of the first row under ``order``.

    Ties are broken by the payload itself, so the choice is deterministic.
    """
    packed, use_max = packed_row(order, payload)
    agg = F.max(packed) if use_max else F.min(packed)
    return agg["_row"].alias(name)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Order], columns: Sequence[str] | None = None
) -> DataFrame:
    """The first row of each key under ``order`` (top-1 per key), as an aggregation."""
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(first_row_expr(order, columns, "_first"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])
    )


def _same(df_keys: Sequence[str], other_keys: Sequence[str], null_keys: bool) -> list[Column]:
    pairs = [(F.col(a), F.col(b)) for a, b in zip(df_keys, other_keys)]
    return [a.eqNullSafe(b) if null_keys else a == b for a, b in pairs]


def row_number_bucketed(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order],
    bucket: Column,
    name: str = "rn",
    buckets_per_span: int = 32,
    totals: dict[str, tuple[Column, Callable[[str], Column]]] | None = None,
    null_keys: bool = True,
) -> DataFrame:
    """Exact ``row_number()`` over ``keys`` that splits hot keys by bucket.

    ``bucket`` must be a whole-number function of the leading sort key that
    keeps its order (for instance the minute of a timestamp). Rows are
    numbered inside each (key, bucket), then shifted by the row counts of the
    buckets that come earlier in the ordering. Buckets are counted within
    spans of ``buckets_per_span`` and spans within the key, so no window holds
    more of a key than its spans, or the buckets of one span.

    ``totals`` adds columns that are constant per key: the aggregate of a
    bucket's rows, and the function that merges such aggregates. Counts of
    buckets grow with the rows, so they are joined by a shuffle.
    """
    lead, totals = order[0], totals or {}
    data = df.withColumn("_bucket", bucket)

    def earlier(within: Sequence[str], col: str) -> Column:
        placed = Order(col, lead.desc, lead.nulls_first).sort()
        window = Window.partitionBy(*within).orderBy(placed).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(window), F.lit(0))

    def merged(how: Callable[[Column], Column]) -> list[Column]:
        return [how(merge(c)).alias(c) for c, (_, merge) in totals.items()]

    counts = data.groupBy(*keys, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), *[first.alias(c) for c, (first, _) in totals.items()]
    ).withColumn("_span", F.floor(F.col("_bucket") / buckets_per_span))
    span_keys = [f"_s_{k}" for k in [*keys, "_span"]]
    spans = counts.groupBy(*keys, "_span").agg(F.sum("_n").alias("_n"), *merged(lambda c: c))
    spans = spans.select(
        *[F.col(k).alias(s) for k, s in zip([*keys, "_span"], span_keys)],
        earlier(keys, "_span").alias("_before_span"),
        *merged(lambda c: c.over(Window.partitionBy(*keys))),
    )
    bucket_keys = [f"_b_{k}" for k in [*keys, "_bucket"]]
    offsets = (
        counts.drop(*totals)
        .withColumn("_before", earlier([*keys, "_span"], "_bucket"))
        .join(spans.hint("merge"), _same([*keys, "_span"], span_keys, null_keys))
        .select(*[F.col(k).alias(b) for k, b in zip([*keys, "_bucket"], bucket_keys)],
                (F.col("_before") + F.col("_before_span")).alias("_offset"), *totals)
    )
    local = Window.partitionBy(*keys, "_bucket").orderBy(*[o.sort() for o in order])
    return (
        data.withColumn("_local", F.row_number().over(local))
        .join(offsets.hint("merge"), _same([*keys, "_bucket"], bucket_keys, null_keys))
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_local", "_offset", "_bucket", *bucket_keys)
    )


def keep_unrepeated(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs exactly once; every row of a repeated key goes.

    NULL is one key value. Written as an aggregation that keeps a count and
    any one row, so a hot key is counted map-side and never gathered.
    """
    columns = df.columns
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*columns)).alias("_row"))
        .where(F.col("_n") == 1)
        .select(*[F.col(f"_row.{c}").alias(c) for c in columns])
    )


def exists_flag(df: DataFrame, key: Column, keys: DataFrame, key_col: str, name: str) -> DataFrame:
    """Add boolean ``name``: whether ``key`` is among the distinct ``keys``."""
    k = keys.select(F.col(key_col).alias("_ek")).where(F.col("_ek").isNotNull()).distinct()
    return (
        df.join(k.withColumn("_hit", F.lit(True)), key == F.col("_ek"), "left")
        .withColumn(name, F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_ek", "_hit")
    )


def ordered_distinct_list(
    df: DataFrame, group: str, value: str, order_by: str, sep: str = ","
) -> DataFrame:
    """Distinct non-NULL values per group, placed by their smallest ``order_by``.

    Equivalent to ``LISTAGG(DISTINCT value, sep) WITHIN GROUP (ORDER BY
    order_by)``; NULL when the group has no non-NULL value. Values are first
    reduced to one row per (group, value), so the list holds each distinct
    value once.
    """
    firsts = df.groupBy(group, value).agg(F.min(order_by).alias("_pos"))
    items = F.collect_list(
        F.when(F.col(value).isNotNull(), F.struct(F.col("_pos"), F.col(value)))
    )
    listed = firsts.groupBy(group).agg(F.array_sort(items).alias("_items"))
    return listed.select(
        group,
        F.when(
            F.size("_items") > 0,
            F.array_join(F.transform("_items", lambda s: s[value]), sep),
        ).alias(f"{value}_list"),
    )


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the
    DataFrame is returned unhinted and Spark picks a shuffle join, or a
    broadcast at run time if adaptive execution measures it small.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


