"""Best-fit packing of tokenised documents into fixed-length sequences.

Documents are tokenised and placed in one streaming pass over each partition,
so nothing is shuffled and memory stays bounded: a piece gets its sequence and
offset when it arrives. A fixed number of sequences stays open per partition;
when one too many is open, the fullest is closed.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dutyrisk.llm.byte_level import ByteLevelTokens

#: Documents answered per output batch; bounds a worker's memory.
BATCH_DOCUMENTS = 512


class OpenSequences:
    """A bounded set of open sequences, found by free space through a bitset."""

    def __init__(self, length: int, limit: int, first_id: int = 0):
        self.length, self.limit, self.next_id = length, limit, first_id
        self.by_free: list[list[int]] = [[] for _ in range(length + 1)]
        self.free = 0  # bit n is set while a sequence with n free places is open
        self.open = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` tokens where they leave least room; sequence and offset."""
        fitting = self.free >> size << size
        if fitting:
            free = (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.length, self.next_id
            self.next_id += 1
        left = free - size
        if left:
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.length - free


def piece_lengths(tokens: int, sequence_length: int) -> list[int]:
    """Full pieces behind a first piece that may be shorter."""
    full, first = divmod(tokens, sequence_length)
    return [first] * bool(first) + [sequence_length] * full


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    sequence_length: int = 1024,
    open_sequences: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of every document with their ids, sequence and offset.

    Each document is its token ids followed by ``end_id``; only documents
    longer than a sequence are cut. Returns one row per piece: the id column,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``.
    A sequence holds its pieces without gaps.

    A null text counts as empty and still yields its end id. Repeated rows are
    packed each time, null ids are carried through, other columns are ignored,
    and an empty table gives no pieces. The tokenizer file is read once by the
    caller's process and sent along, so executors need no copy of it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField(id_col, id_type),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()),
        T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()),
    ])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelTokens(tokenizer_json)
        open_ones = OpenSequences(sequence_length, open_sequences, TaskContext.get().partitionId() << 40)
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH_DOCUMENTS):
                batch = whole.slice(at, BATCH_DOCUMENTS)
                rows, out = [], []
                for row, text in enumerate(batch.column(1)):
                    ids = array("I", [*encoder.encode(text.as_py() or ""), end_id]).tobytes()
                    start = 0
                    for piece, size in enumerate(piece_lengths(len(ids) // 4, sequence_length)):
                        rows.append(row)
                        out.append((piece, start, size, ids[4 * start:4 * (start + size)], *open_ones.place(size)))
                        start += size
                columns = [pa.array(c, t) for c, t in zip(
                    zip(*out), (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *columns], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, schema)
