"""Web pages as WARC archives, and one capture history over all archives.

Pages are written as gzip-compressed WARC records by Spark's own text writer:
a record ends with an empty line, which serves as line separator. So archives
can lie on any storage that Spark reaches. Compressed files are read by one
task each, from start to end, which puts records back together by their length.

Each archive yields captures sorted by URL key and time. Those runs are dealt to
ranges of keys, and each range merges its runs with a loser tree, so that the
captures of all archives end up in one order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutyrisk.operators.relational import bounded_broadcast
from dutyrisk.sources.sinks import Staging, checkpoint_root

LINE = "\r\n"
#: Ends a record, and its headers.
BLANK = LINE * 2
#: Shares into which the pages of one payload are split while they look up its first page.
SALTS = 16
#: First pages of repeated payloads go to every executor up to this many.
BROADCAST_ROWS = 200_000
#: Captures that one task merges; bounds its memory.
MERGED_CAPTURES = 250_000
#: Merged captures per output batch.
BATCH_CAPTURES = 10_000

CAPTURE = (
    "url string, captured_at string, record_id string, record_type string, refers_to string,"
    " payload_bytes long, payload_digest string, archive string"
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text in base 32, upper case, as archives write it."""
    digest = F.sha1(payload.cast("binary"))
    quarters = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*quarters), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: Column) -> Column:
    """A URL sorted by site: ``https://www.Example.com/a?b`` gives ``com,example,www)/a?b``."""
    pattern = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
    host, rest = (F.regexp_extract(url, pattern, n) for n in (1, 2))
    site = F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ",")
    return F.coalesce(F.when(host != "", F.concat(site, F.lit(")"), rest)).otherwise(F.lower(url)), F.lit(""))


def one_line(url: Column) -> Column:
    """Blanks and line ends of a URL, which would break a header, in percent form."""
    return reduce(lambda text, c: F.replace(text, F.lit(c), F.lit(f"%{ord(c):02X}")), " \t\r\n", url)


def write_archives(
    pages: DataFrame, path: str, *, captured_at: Column, id_col: str = "page_id", url_col: str = "url",
    payload_col: str = "html", revisit_bytes: int = 0,
) -> None:
    """Write every page as a WARC record to new archives under ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one
    with the smallest id is written whole; the others are revisits that refer to
    it. ``captured_at`` is a page's capture time.

    A null payload is empty, a null URL leaves out its header, and pages without
    an id are always written whole. Rows that repeat the smallest id are written
    whole each time. Other columns are ignored, and an empty table writes no record.
    """
    staging = Staging(pages.sparkSession, checkpoint_root(pages.sparkSession))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(payload_col, F.lit("")).alias("payload"),
        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    ).withColumn("digest", base32_sha1(F.col("payload")))
    repeated = staging.stage(
        rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("pages")).where("pages > 1").select("digest", "first"), "repeated")
    spread = repeated.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    placed = rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS))).join(
        bounded_broadcast(spread, BROADCAST_ROWS), ["digest", "salt"], "left")

    revisit = F.coalesce(F.col("id") != F.col("first"), F.lit(False))
    http = F.concat_ws(
        LINE, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length("payload")))
    block = F.concat(http, F.lit(BLANK), F.when(revisit, "").otherwise(F.col("payload")))
    headers = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Target-URI": one_line(F.col("url")),
        "WARC-Date": F.col("date"),
        "WARC-Record-ID": F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">"))),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    # concat_ws leaves out headers that are null.
    lines = F.concat_ws(LINE, F.lit("WARC/1.1"), *(F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()))
    records = placed.withColumn("block", block).select(F.concat(lines, F.lit(BLANK), F.col("block")).alias("value"))
    records.write.option("lineSep", BLANK).option("compression", "gzip").text(path)
    staging.cleanup()


def header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split(LINE)[1:]
    return dict(line.split(": ", 1) for line in lines if ": " in line)


def records_of(parts: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record, from an archive cut at its blank lines.

    Blocks hold blank lines of their own, and one that ends with a line end runs
    into the blank line behind it, so only its length tells where a record ends.
    """
    blank = BLANK.encode()
    head = next(parts, None)
    while head:
        fields = header_fields(head)
        size = int(fields["Content-Length"])
        found = [next(parts)]
        held = len(found[0])
        while held < size:
            found.append(next(parts))
            held += len(blank) + len(found[-1])
        block = blank.join(found)
        yield fields, block[:size]
        head = block[size + len(blank):] or next(parts, None)


def captures_of(archive: str, parts: Iterator[bytes]) -> Iterator[tuple]:
    """What the records of one archive say of their captures, in the order of ``CAPTURE``."""
    def page(reference: str | None) -> str | None:
        return reference.removeprefix("<urn:page:").removesuffix(">") or None if reference else None

    for fields, block in records_of(parts):
        http, payload = block.split(BLANK.encode(), 1)
        whole = fields["WARC-Type"] == "response"
        digest = base32(payload) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:")
        size = len(payload) if whole else int(header_fields(http)["Content-Length"])
        yield (fields.get("WARC-Target-URI"), fields["WARC-Date"], page(fields["WARC-Record-ID"]), fields["WARC-Type"],
               page(fields.get("WARC-Refers-To")), size, digest, archive)


def base32(payload: bytes) -> str:
    from base64 import b32encode

    return b32encode(hashlib.sha1(payload).digest()).decode()


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under ``path``, as ``CAPTURE`` names them.

    Sizes and digests of whole pages are taken from the payload as read, those
    of revisits from their headers. A task holds one record at a time.
    """
    parts = spark.read.option("lineSep", BLANK).text(path).select(
        F.col("_metadata.file_name").alias("archive"), F.col("value").cast("binary").alias("value"))
    schema = spark.createDataFrame([], CAPTURE).schema
    types = [pa.int64() if f.name == "payload_bytes" else pa.string() for f in schema]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((archive, value.as_py()) for b in batches for archive, value in zip(b.column(0).to_pylist(), b.column(1)))
        captures = (c for archive, own in groupby(rows, lambda r: r[0]) for c in captures_of(archive, (v for _, v in own)))
        for batch in batched(captures, BATCH_CAPTURES):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*batch), types)], names=schema.names)

    return parts.mapInArrow(read, schema)


def batched(rows: Iterator, size: int) -> Iterator[list]:
    from itertools import islice

    while batch := list(islice(rows, size)):
        yield batch


def merge_runs(runs: Sequence[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Every inner node keeps the loser of its match, so the next row costs one
    match per level, along the path of the run that gave the last one.
    """
    end = (1,)  # behind every row

    def head(run: Iterator[tuple]) -> tuple:
        row = next(run, None)
        return end if row is None else (0, row)

    count, heads = len(runs), [head(r) for r in runs]
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        one, other = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (one, other) if heads[one] <= heads[other] else (other, one)
    winner = winners[1] if count else None
    while count and heads[winner] != end:
        yield heads[winner][1]
        heads[winner] = head(runs[winner])
        node = (count + winner) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def sorted_runs(rows: Sequence[tuple]) -> list[Iterator[tuple]]:
    """Cut rows wherever they stop rising."""
    cuts = [n for n in range(1, len(rows)) if rows[n] < rows[n - 1]]
    return [iter(rows[a:b]) for a, b in zip([0, *cuts], [*cuts, len(rows)])] if rows else []


def capture_history(captures: DataFrame) -> DataFrame:
    """All captures in one order, by URL key and time, with their ``url_key`` and ``place``.

    ``place`` rises with the order; sorting by it gives every page's history.
    Captures of one URL at one time follow their record ids. A URL with very many
    captures is split over several ranges by time and record. Captures without a URL come
    first; repeated ones stay; an empty table gives no rows.
    """
    spark, order = captures.sparkSession, ["url_key", "captured_at", "record_id"]
    staging = Staging(spark, checkpoint_root(spark))
    keyed = captures.withColumn("url_key", url_key(F.col("url"))).withColumn("record_id", F.coalesce("record_id", F.lit("")))
    runs = staging.stage(keyed.sortWithinPartitions(*order), "runs")
    ranges = max(runs.count() // MERGED_CAPTURES + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        rows = list(zip(*(table[c].to_pylist() for c in order), range(table.num_rows)))
        first = TaskContext.get().partitionId() << 40
        for merged in batched(merge_runs(sorted_runs(rows)), BATCH_CAPTURES):
            places = pa.array(range(first, first + len(merged)), pa.int64())
            first += len(merged)
            chosen = table.take(pa.array([row[-1] for row in merged])).append_column("place", places)
            yield from chosen.combine_chunks().to_batches()

    schema = spark.createDataFrame([], runs.schema).withColumn("place", F.lit(0).cast("long")).schema
    return runs.repartitionByRange(ranges, *order).mapInArrow(merge, schema).withColumn(
        "record_id", F.nullif("record_id", F.lit("")))
