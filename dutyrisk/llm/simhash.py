"""Near-duplicate documents by SimHash fingerprints.

A byte-position inverted index finds the candidates. Fingerprints that differ
in few bits agree in most of their eight bytes, so each fingerprint is listed
under combinations of positional bytes chosen so that any pair with enough
equal bytes meets in a list. Pairs are counted for equal bytes, kept from the
guaranteed minimum on, and then verified by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyrisk.llm.components import connected_components
from dutyrisk.sources.sinks import Staging, checkpoint_root

#: Beyond this many distinct fingerprints, lists take one more byte so that they stay short.
LONG_LISTS_FROM = 50_000_000
#: Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of a text's word shingles.

    Only A to Z are lower-cased and only ASCII white space separates words,
    which is what ``bytes.lower`` and ``bytes.split`` do. Repeated shingles
    count each time; fewer words than a shingle are one shingle; no words give 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = min(shingle_words, len(words)) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - last].tolist()
    ends = ends[last:].tolist()
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        block = slice(at, at + HASHES_AT_ONCE)
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[block], ends[block])], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``row`` (a hash of the text) and ``fingerprint`` (64 bits as a signed long) of every row."""
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("row", T.LongType()), T.StructField("fingerprint", T.LongType())])

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int64())], names=schema.names)

    return docs.select(id_col, F.xxhash64(text_col), text_col).mapInArrow(compute, schema)


def index_positions(min_equal: int, width: int) -> list[tuple[int, ...]]:
    """Sets of ``width`` byte positions, one of which lies in any ``min_equal`` positions.

    For four equal bytes twenty triples do: in a ring of three groups, those
    inside a group and those with two in a group and one in the next.
    """
    width = min(width, min_equal)
    sets = list(combinations(range(8), width))
    if width == 3 and min_equal >= 4:
        def covers(positions: tuple[int, ...]) -> bool:
            groups = sorted(p % 3 for p in positions)
            return len(set(groups)) == 1 or groups in ([0, 0, 1], [1, 1, 2], [0, 2, 2])
        sets = [s for s in sets if covers(s)]
    return sets


def _byte(column: str, position: int) -> Column:
    return F.shiftrightunsigned(column, 8 * position).bitwiseAND(F.lit(255))


def _near(a: str, b: str, max_bits: int) -> Column:
    """Enough equal positional bytes, then few enough differing bits."""
    equal = sum(((_byte(a, p) == _byte(b, p)).cast("int") for p in range(8)), F.lit(0))
    return (equal >= 8 - max_bits) & (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits)


def link_fingerprints(distinct: DataFrame, max_bits: int, staging: Staging) -> DataFrame:
    """Links between distinct fingerprints that connect all pairs within ``max_bits``.

    A dense group of n near copies would make n * n pairs. So each list is
    first compared with its smallest member alone, which joins most of such a
    group under one centre. Any pair not yet joined has a member outside the
    list's most frequent centre, so only those members meet the whole list.
    """
    width = 3 if distinct.count() < LONG_LISTS_FROM else 4
    keys = [
        sum((F.shiftleft(_byte("fingerprint", p), 8 * i) for i, p in enumerate(positions)),
            F.lit(number << 32).cast("long"))
        for number, positions in enumerate(index_positions(8 - max_bits, width))
    ]
    listed = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    heads = staging.stage(
        listed.groupBy("key").agg(F.min("fingerprint").alias("head"), F.count("*").alias("n"))
        .where("n > 1").select("key", "head"), "heads")
    entries = staging.stage(listed.join(heads, "key"), "entries")
    centres = staging.stage(
        entries.where(_near("fingerprint", "head", max_bits))
        .groupBy("fingerprint").agg(F.min("head").alias("centre")), "centres")
    entries = staging.stage(
        entries.join(centres, "fingerprint", "left")
        .select("key", "fingerprint", F.coalesce("centre", "fingerprint").alias("centre")), "centred")
    mixed = staging.stage(
        entries.groupBy("key", "centre").count()
        .groupBy("key").agg(F.max_by("centre", "count").alias("main"), F.count("*").alias("n"))
        .where("n > 1").select("key", "main"), "mixed")
    outside = staging.stage(
        entries.join(mixed, "key").where(F.col("centre") != F.col("main"))
        .select("key", F.col("fingerprint").alias("other"), F.col("centre").alias("other_centre")), "outside")
    across = (
        entries.join(outside, "key")
        .where((F.col("centre") != F.col("other_centre")) & _near("fingerprint", "other", max_bits))
        .select("fingerprint", "other")
    )
    return across.union(centres.where("fingerprint != centre"))


def grouped_prints(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``row``, ``fingerprint`` and ``component_id`` of every row, see ``simhash_groups``."""
    staging = Staging(docs.sparkSession, checkpoint_root(docs.sparkSession))
    prints = staging.stage(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = staging.stage(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct")
    roots = connected_components(link_fingerprints(distinct, max_bits, staging), staging)
    members = staging.stage(
        distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint")), "members")
    smallest = staging.stage(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "smallest")
    groups = staging.stage(members.join(smallest, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(groups, "fingerprint")


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` (under 8) bits; ``component_id`` is the smallest document id
    reachable over links, itself included. Returns the id column,
    ``fingerprint`` (16 hex digits) and ``component_id``, a row for each input
    row. Texts that are null or hold no words share fingerprint zero and are
    linked like any other. Repeated rows are repeated; a row without an id
    still links others, and a group without any id has a null component.

    Only distinct fingerprints are compared, so exact copies cost nothing.
    """
    return grouped_prints(docs, shingle_words, max_bits, id_col, text_col).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, unchanged.

    Rows without an id stay. Rows that repeat an id are judged by their own texts.
    """
    groups = grouped_prints(docs, shingle_words, max_bits, id_col, text_col)
    copies = groups.where("id != component_id").select("id", "row").toDF("_copy", "_copy_row")
    same = (F.col(id_col) == F.col("_copy")) & (F.xxhash64(text_col) == F.col("_copy_row"))
    return docs.join(copies, same, "left_anti").select(docs.columns)
