"""Web archives: writing, normalising to one gzip member for each record, and reading by offset.

A monolithic archive is one gzip stream over a whole file, which can only be read from its start.
The normaliser inflates that stream once, writes every record again as a gzip member of its own
and keeps an index of the members' offsets beside the archives, so any record can be read alone.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm.common import BROADCAST_ROWS, small_side, spread_aggregate, stored, work_dir

#: Inflated and parsed in pieces of so many compressed bytes.
PIECE = 1 << 15
#: Records are handed on once they take so many bytes together.
HELD = 1 << 23
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def revisits(pages: DataFrame, page_id: str, html: str, min_bytes: int) -> DataFrame:
    """``page, digest, refers_to`` of every page whose payload another page with a larger id has too."""
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    large = pages.select(F.col(page_id).alias("page"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n"))
    large = large.where((F.col("n") >= min_bytes) & F.col("page").isNotNull()).select("page", "digest")
    return (spread_aggregate(large, ["digest"], F.col("page"), {"refers_to": ("max", "page")})
            .where("page < refers_to").distinct())


def field(name: str, value: Column) -> Column:
    """A header line, or nothing if the value is null; line breaks in the value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_monolithic(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                     min_revisit_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes one WARC record for each page, and one gzip stream for each input partition.

    The payload is the page in UTF-8; a null page has an empty one. Of the pages with equal payloads of at least
    ``min_revisit_bytes``, the one with the largest id is written whole (repeated rows of it too), and
    the others are ``revisit`` records that refer to it. A page without an id is always written whole.
    Different pages may share an id: each is compared by its own payload.
    """
    again = stored(revisits(pages, page_id, html, min_revisit_bytes), "revisits")
    rows = pages.select(F.col(page_id).alias("page"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    is_revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(HTTP_HEAD), F.when(is_revisit, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.format_string("<urn:page:%s>", F.coalesce(F.col("page").cast("string"), F.lit("none")))),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Refers-To", F.when(is_revisit, F.format_string("<urn:page:%s>", F.col("refers_to")))),
        field("WARC-Profile", F.when(is_revisit, REVISIT_PROFILE)),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("Payload-Length", F.octet_length("payload")),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length("block")),
        F.lit("\r\n"), F.col("block"), F.lit("\r\n"))  # the writer's line end closes the record
    (rows.join(small_side(again), ["page", "digest"], "left").withColumn("block", block).select(record.alias("value"))
     .write.option("compression", "gzip").option("lineSep", "\r\n").text(path))


def members(content: memoryview) -> Iterator[tuple[int, bytes]]:
    """``(end, data)`` for the inflated pieces of a gzip file; ``end`` is where a member ends, or 0 inside one."""
    stream = zlib.decompressobj(31)
    for at in range(0, len(content), PIECE):
        data, stop = content[at:at + PIECE], min(at + PIECE, len(content))
        while len(data):
            piece, data = stream.decompress(data), stream.unused_data
            yield stop - len(data) if stream.eof else 0, piece
            if stream.eof:
                stream = zlib.decompressobj(31)


def split_head(record: bytes) -> tuple[dict[str, str], int]:
    """A record's fields by lower-case name, and where its block begins."""
    end = record.index(b"\r\n\r\n")
    lines = record[:end].decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, end + 4


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, with their closing line ends, from the pieces of an inflated archive."""
    held, need = bytearray(), 0
    for piece in pieces:
        held += piece
        while len(held) >= max(need, 1):
            if not need:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                fields, start = split_head(bytes(held[:end + 4]))
                need = start + int(fields["content-length"]) + 4
                continue
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held:
        raise ValueError(f"the archive ends inside a record, after {len(held)} bytes of it")


def as_member(record: bytes) -> bytes:
    """A record as gzip data that ends with a zero byte.

    The last byte is the top one of the record's length. From 16 MiB on that isn't zero, and an empty
    member follows, which readers take as part of the same data.
    """
    def member(data: bytes) -> bytes:
        coder = zlib.compressobj(6, zlib.DEFLATED, 31)
        return coder.compress(data) + coder.flush()
    found = member(record)
    return found if found[-1] == 0 else found + member(b"")


def normalise(spark: SparkSession, monolithic: str, path: str) -> None:
    """Writes ``path/archives`` with one gzip member for each record, and its index ``path/index``.

    Each archive is read as one value, so its compressed size must fit a task's memory (and stay below
    2 GB); it is inflated once and rewritten piece by piece. The index, made from the written archives, has a row
    for each record: ``archive, position, length, record_type, record_id, url``.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, held = [], 0
                pieces = (piece for _, piece in members(memoryview(content.as_py())))
                for number, record in enumerate(split_records(pieces)):
                    rows.append({"archive": archive, "number": number, "member": as_member(record)[:-1]})
                    held += len(record)
                    if held > HELD:
                        yield pa.RecordBatch.from_pylist(rows, rewritten)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, rewritten)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows, start, head = [], 0, b""
                for end, piece in members(memoryview(content.as_py())):
                    if b"\r\n\r\n" not in head:
                        head += piece
                    if end and head:
                        fields, _ = split_head(head)
                        rows.append({"archive": archive, "position": start, "length": end - start, "record_type": fields.get("warc-type"),
                                     "record_id": fields.get("warc-record-id"), "url": fields.get("warc-target-uri")})
                    elif end:  # an empty member belongs to the record before it
                        rows[-1]["length"] = end - rows[-1]["position"]
                    if end:
                        start, head = end, b""
                yield pa.RecordBatch.from_pylist(rows, described)

    rewritten = pa.schema([("archive", pa.int32()), ("number", pa.int64()), ("member", pa.binary())])
    described = pa.schema([("archive", pa.int32()), ("position", pa.int64()), ("length", pa.int64()),
                           ("record_type", pa.string()), ("record_id", pa.string()), ("url", pa.string())])
    # Spark's text writer puts a line end after each value: here, the zero byte that closes every record's data.
    (files(spark, monolithic, r"part-(\d+)").mapInArrow(rewrite, "archive int, number long, member binary")
     .sortWithinPartitions("archive", "number").select("archive", F.col("member").cast("string").alias("value"))
     .write.partitionBy("archive").option("lineSep", "\0").text(f"{path}/archives"))
    (files(spark, f"{path}/archives", r"archive=(\d+)")
     .mapInArrow(describe, "archive int, position long, length long, record_type string, record_id string, url string")
     .write.parquet(f"{path}/index"))


def files(spark: SparkSession, path: str, number: str) -> DataFrame:
    """``archive`` (the number in its path) and ``content`` of each archive file below ``path``."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(path)
            .select(F.regexp_extract("path", number, 1).cast("int").alias("archive"), "content"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every indexed record of normalised archives, each inflated alone from its own offset.

    Columns: ``record_id, record_type, url, refers_to, payload`` (null for revisits), ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1) of the full payload: measured where the record has it, else as recorded. A
    payload that doesn't match its recorded digest is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, entries in zip(batch.column(0), batch.column(1)):
                view, rows, held = memoryview(content.as_py()), [], 0
                for entry in entries.as_py():
                    record = b"".join(p for _, p in members(view[entry["position"]:entry["position"] + entry["length"]]))
                    fields, start = split_head(record)
                    digest, size, payload = fields["warc-payload-digest"].removeprefix("sha1:"), int(fields["payload-length"]), None
                    if fields["warc-type"] != "revisit":
                        payload = record[record.index(b"\r\n\r\n", start) + 4:-4]
                        size = len(payload)
                        if hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its digest")
                    rows.append({"record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
                                 "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
                                 "payload": payload, "payload_bytes": size, "payload_digest": digest})
                    held += len(record)
                    if held > HELD:
                        yield pa.RecordBatch.from_pylist(rows, columns)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, columns)

    columns = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()),
                         ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    index = spark.read.parquet(f"{path}/index")
    entries = index.groupBy("archive").agg(F.sort_array(F.collect_list(F.struct("position", "length"))).alias("entries"))
    if index.count() <= BROADCAST_ROWS:
        entries = F.broadcast(entries)
    return files(spark, f"{path}/archives", r"archive=(\d+)").join(entries, "archive").select("content", "entries").mapInArrow(
        run, "record_id string, record_type string, url string, refers_to string, payload binary, payload_bytes long, "
             "payload_digest string")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Writes pages as monolithic archives, normalises them and returns the records read back.

    All files go to a new folder in the session's shared storage. An empty table gives no records.
    """
    spark, path = pages.sparkSession, work_dir(pages.sparkSession, "archives")
    write_monolithic(pages, f"{path}/monolithic")
    normalise(spark, f"{path}/monolithic", path)
    return read_records(spark, path)
