"""Which tokens of two vocabularies stand for the same text.

Both tokenizers read a document whole. Where a token of each ends at the same
byte, their sequences are cut into groups; tokens of one group are linked. The
links of all documents together tell which token of one vocabulary best stands
for a token of the other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyrisk.llm.byte_level import ByteLevelTokens
from dutyrisk.operators.relational import bounded_broadcast
from dutyrisk.sources.sinks import Staging, checkpoint_root

#: Links within a group are listed one by one up to this many, and counted by token beyond.
LARGE_GROUP = 1024
#: Documents answered per output batch; bounds a worker's memory.
BATCH_DOCUMENTS = 256


class PieceTokens:
    """Ids of a sentence-piece model for whole texts; the model puts a space before a text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)

    def token_bytes(self) -> list[bytes]:
        """The bytes that every id stands for."""
        return [self._bytes_of(n) for n in range(self.model.get_piece_size())]

    def _bytes_of(self, n: int) -> bytes:
        piece = self.model.id_to_piece(n)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(n) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


class Windows:
    """The shortest windows of a text that tokens of both vocabularies fill exactly.

    Works on whole texts as arrays, given how many bytes every id stands for.
    """

    def __init__(self, lengths_a: Sequence[int], lengths_b: Sequence[int]):
        self.lengths = np.asarray(lengths_a), np.asarray(lengths_b)
        # Ids in decimal, each with room for the sign behind it.
        ids = np.arange(max(len(lengths_a), len(lengths_b))).astype("S")
        self.written = ids.astype(f"S{ids.itemsize + 1}")

    def align(self, a: Sequence[int], b: Sequence[int]) -> tuple[str, bytes, dict[int, int]]:
        """The groups of two tokenisations of the same bytes.

        Returns them as text, the linked pairs as 64-bit numbers with repeats, and
        how often the pairs of very large groups are linked.
        """
        ids = np.asarray(a, np.int64), np.asarray(b, np.int64)
        ends = [np.cumsum(length[i]) for length, i in zip(self.lengths, ids)]
        shared = np.zeros(ends[0][-1] + 1, np.int8)
        for end in ends:
            shared[end] += 1
        last_a, last_b = (shared[end] == 2 for end in ends)  # whether a token is its side's last of a group
        after_a, after_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        size_a, size_b = np.diff(after_a, prepend=0), np.diff(after_b, prepend=0)
        before_b = np.repeat(after_b - size_b, size_a)  # tokens of the second side before a token's group

        large = size_a * size_b > LARGE_GROUP
        partners = np.repeat(np.where(large, 0, size_b), size_a)
        partner = np.arange(partners.sum()) + np.repeat(before_b - np.cumsum(partners) + partners, partners)
        pairs = np.repeat(ids[0] << 32, partners) | ids[1][partner]
        return self._text(ids, (last_a, last_b), before_b, np.repeat(after_a, size_b)), pairs.tobytes(), self._counted(
            (ids[0][i - n:i], ids[1][j - m:j]) for i, n, j, m in zip(*(side[large] for side in (after_a, size_a, after_b, size_b))))

    def _text(self, ids: tuple[np.ndarray, ...], last: tuple[np.ndarray, ...], before_b: np.ndarray, before_a: np.ndarray) -> str:
        """Ids in the order of their groups, each side of a group after the other."""
        out = np.empty(len(ids[0]) + len(ids[1]), self.written.dtype)
        signs = out.view(np.uint8).reshape(len(out), -1)[:, -1]
        for own, ends_group, before, sign in zip(ids, last, (before_b, before_a), b"|;"):
            place = np.arange(len(own)) + before
            out[place] = self.written[own]
            signs[place] = np.where(ends_group, sign, ord(","))
        return out.tobytes().translate(None, b"\0")[:-1].decode()

    @staticmethod
    def _counted(groups: Iterable[tuple[np.ndarray, np.ndarray]]) -> dict[int, int]:
        times: dict[int, int] = Counter()
        for group_a, group_b in groups:
            times_b = Counter(group_b.tolist()).items()
            for i, n in Counter(group_a.tolist()).items():
                for j, m in times_b:
                    times[i << 32 | j] += n * m
        return times


class Spelling:
    """The bytes behind the ids of a vocabulary, joined for whole texts."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def is_of(self, ids: np.ndarray, whole: bytes) -> bool:
        """Whether the bytes of the tokens, one after the other, are those of the text."""
        lengths = self.lengths[ids]
        if lengths.sum() != len(whole):
            return False
        place = np.arange(len(whole)) + np.repeat(self.starts[ids] - np.cumsum(lengths) + lengths, lengths)
        return self.bytes[place].tobytes() == whole


class Aligner:
    """Aligns the tokens of whole texts; lives as long as one task."""

    def __init__(self, a: ByteLevelTokens, b: PieceTokens):
        self.sides, self.spellings = (a, b), (Spelling(a.token_bytes()), Spelling(b.token_bytes()))
        self.windows = Windows(*(spelling.lengths for spelling in self.spellings))

    def align(self, text: str | None) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """Tokens of each side, groups, the groups as text, linked pairs, and how often each is linked."""
        nothing = np.zeros(0, np.int64)
        if not text:
            return 0, 0, 0, "", nothing, nothing
        a, b = self.sides
        spaced = " " + text
        ids, whole = [np.array(i, np.int64) for i in (a.encode(spaced), b.encode(text))], spaced.encode()
        if not all(spelling.is_of(i, whole) for spelling, i in zip(self.spellings, ids)):
            return 0, 0, 0, "", nothing, nothing
        groups, pairs, large = self.windows.align(*ids)
        links, times = np.unique(np.frombuffer(pairs, np.int64), return_counts=True)
        if large:
            large.update(dict(zip(links.tolist(), times.tolist())))
            links, times = (np.fromiter(side, np.int64) for side in (large.keys(), large.values()))
        return len(ids[0]), len(ids[1]), groups.count("|"), groups, links, times


def align_tokens(
    docs: DataFrame, byte_level_file: str, piece_file: str, *, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every document's tokens in both vocabularies, cut into groups over the same bytes.

    ``byte_level_file`` is a byte-level tokenizer's JSON, ``piece_file`` a
    sentence-piece model that puts a space before a text; the other tokenizer
    gets that space too. Returns per row the id column, ``n_a`` and ``n_b``
    (tokens), ``n_groups``, ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``) and
    ``links``, an array of ``pair`` (id of the first vocabulary times 2**32
    plus id of the second) and ``times``.

    Texts that are null, empty or that a tokenizer does not keep byte by byte
    have no tokens: zeros, '' and no links. Repeated rows and null ids are
    carried through, other columns are ignored, and an empty table gives no
    rows. A text is held whole by one task; nothing else grows with the table.
    """
    with open(byte_level_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(piece_file, "rb") as file:
        piece_model = file.read()
    link = pa.struct([("pair", pa.int64()), ("times", pa.int64())])
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        *(T.StructField(c, T.IntegerType()) for c in ("n_a", "n_b", "n_groups")),
        T.StructField("groups", T.StringType()),
        T.StructField("links", T.ArrayType(T.StructType([
            T.StructField("pair", T.LongType()), T.StructField("times", T.LongType())]))),
    ])

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteLevelTokens(tokenizer_json, special_as_text=True), PieceTokens(piece_model))
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_DOCUMENTS):
                batch = whole.slice(at, BATCH_DOCUMENTS)
                n_a, n_b, n_groups, groups, pairs, times = zip(*(aligner.align(t.as_py()) for t in batch.column(1)))
                ends = pa.array([0, *accumulate(map(len, pairs))], pa.int32())
                links = pa.StructArray.from_arrays([np.concatenate(pairs), np.concatenate(times)], fields=list(link))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), *(pa.array(c, pa.int32()) for c in (n_a, n_b, n_groups)), pa.array(groups, pa.string()),
                    pa.ListArray.from_arrays(ends, links),
                ], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(aligned, schema)


def pair_counts(links: DataFrame) -> DataFrame:
    """How many rows link each pair, and whether that is the most for its first token.

    ``links`` has one ``pair`` per row and document. Counting combines within
    each task, so a pair that every document holds is one row a task.
    """
    counts = links.groupBy("pair").agg(F.count("*").alias("documents"))
    token = F.shiftright("pair", 32)
    most = counts.groupBy(token.alias("_token")).agg(F.max("documents").alias("_most"))
    return (
        counts.join(most, token == F.col("_token"))
        .select("pair", "documents", (F.col("documents") == F.col("_most")).alias("best"))
    )


def weigh_links(
    aligned: DataFrame, columns: dict[str, Column], id_col: str = "doc_id", frequent_pairs: int = 200_000,
) -> DataFrame:
    """How well each document's links agree with those of the whole corpus.

    ``aligned`` comes from ``align_tokens``; ``columns`` are what to keep of it.
    Adds ``n_links`` (pairs of tokens that share a group, each occurrence
    counted), ``n_best`` (those whose pair is in the most documents among all
    pairs of its first token, ties included) and ``count_sum`` (documents
    holding the pair, summed over the links). Rows without links get zeros.

    Few pairs make up most links. Those above an even share of
    ``frequent_pairs`` are at most that many and go to every executor; only
    the rarer ones, of which none is hot, are joined by a shuffle.
    """
    staging = Staging(aligned.sparkSession, checkpoint_root(aligned.sparkSession))
    stored = staging.stage(
        aligned.select(F.monotonically_increasing_id().alias("_row"), id_col, *(c.alias(n) for n, c in columns.items()), "links"),
        "aligned",
    )
    links = stored.select("_row", F.inline("links"))
    counts = staging.stage(pair_counts(links), "pairs")
    share = (counts.agg(F.sum("documents")).first()[0] or 0) / frequent_pairs
    frequent = bounded_broadcast(counts.where(F.col("documents") > share), frequent_pairs)
    looked_up = links.join(frequent, "pair", "left")
    rare = looked_up.where(F.col("documents").isNull()).drop("documents", "best").join(
        counts.where(F.col("documents") <= share), "pair")

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("_row").agg(
            F.sum("times").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
        )

    figures = ("n_links", "n_best", "count_sum")
    weighed = summed(looked_up.where(F.col("documents").isNotNull())).unionByName(summed(rare))
    weighed = weighed.groupBy("_row").agg(*(F.sum(c).alias(c) for c in figures))
    return stored.drop("links").join(weighed, "_row", "left").select(
        id_col, *columns, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in figures))
