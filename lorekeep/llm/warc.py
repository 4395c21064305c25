"""Web archives (WARC): writing fetched pages, and reading archives even when damaged."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.llm.words import computed
from lorekeep.session import run_folder
from lorekeep.sources.store import write_table

ARCHIVE_BYTES = 16 << 20
HELD_BYTES = 128 << 20  # larger archives are read piece by piece
HEAD_BYTES = 1 << 20  # a longer record head counts as damage
STEP = 1 << 15
LEAST_REVISIT_BYTES = 0  # equal payloads from this size on are stored once
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(digest: str) -> Column:
    """A column of SHA-1 digests in hex as bare upper-case base32."""
    # Five hex digits are twenty bits: four base32 letters.
    groups = [F.conv(F.substring(digest, 5 * k + 1, 5), 16, 10).cast("int") for k in range(8)]
    letter = lambda bits: F.substring(F.lit(BASE32), bits.bitwiseAND(31) + 1, F.lit(1))
    return F.concat(*[letter(F.shiftright(g, shift)) for g in groups for shift in (15, 10, 5, 0)])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in folder ``path``.

    Of equal payloads the row with the least page_id is a response; others
    are revisits that refer to it and store no payload.  Rows that repeat the
    least page_id are responses too.  A null html is an empty payload, a null
    page_id comes after all others.  Archives are plain text files of up to
    about ``ARCHIVE_BYTES``, more where long pages lie together.  Payloads are
    shuffled only if the list of copies is too large to broadcast.
    """
    one_line = lambda c: F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit("")), r"\s+", "%20")
    payload = F.coalesce("html", F.lit(""))
    rows = computed(pages.select("page_id", one_line("url").alias("url"), payload.alias("payload")), sha1=F.sha1("payload"))
    rows = rows.select("page_id", "url", "payload", F.octet_length("payload").alias("size"), base32("sha1").alias("digest"))
    # Copies meet by digest without their payloads, so a very common page stays spread out.
    keys = rows.where(F.col("size") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    first = keys.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = keys.join(first, "digest").where("NOT page_id <=> first").distinct().toDF("copy_digest", "copy", "first")
    # Stored, so that Spark knows its size when it plans the join with the payloads.
    copies = write_table(copies, run_folder(pages.sparkSession, "page-copies"))
    revisit = F.col("first").isNotNull()
    urn = lambda c: F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n")
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn("page_id"),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "digest",
        F.lit("\r\nWARC-Block-Digest: sha1:"), base32("block_sha1"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), urn("first"), F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"),
        F.lit("\r\n\r\n"),
    )
    mean = pages.agg(F.avg(F.octet_length(payload))).first()[0] or 0
    rows = rows.join(copies, F.expr("page_id <=> copy AND digest = copy_digest"), "left")
    records = computed(computed(rows, block=block), block_sha1=F.sha1("block"))
    # The writer's line separator is the record's last byte.
    text = records.select(F.concat(head, "block", F.lit("\r\n\r")).alias("value"))
    text.write.option("maxRecordsPerFile", int(ARCHIVE_BYTES / (mean + 1)) + 1).text(path, lineSep="\n")


class Record(NamedTuple):
    """A record, or with type ``gap`` bytes that belong to none."""

    start: int
    length: int
    type: str
    record_id: str | None = None
    target_uri: str | None = None
    refers_to: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


_STARTS = (b"WARC/1.", b"\x1f\x8b\x08")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def _head(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """The fields of the record that ``data`` starts with, and where its block begins and ends."""
    stop = data.find(b"\r\n\r\n", 0, HEAD_BYTES)
    if stop < 0 or not data.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n")):
        return None
    fields = _fields(data[:stop])
    size = _length(fields)
    return None if size is None else (fields, stop + 4, stop + 4 + size)


def _length(fields: dict[str, str]) -> int | None:
    stated = fields.get("content-length", "")
    return int(stated) if stated.isascii() and stated.isdigit() and len(stated) < 16 else None


def _read(archive: BinaryIO, at: int, n: int) -> bytes:
    archive.seek(at)
    return archive.read(n)


def _plain_record(archive: BinaryIO, at: int, size: int) -> Record | None:
    """The record at ``at`` of an archive of ``size`` bytes, or None if any of its checks fails."""
    head = _head(_read(archive, at, STEP)) or _head(_read(archive, at, HEAD_BYTES))
    if head is None:
        return None
    fields, begin, end = head
    # The block is read only if a record ends where the head says.
    if at + end + 4 > size or _read(archive, at + end, 4) != b"\r\n\r\n":
        return None
    block = _read(archive, at + begin, end - begin)
    expected = fields.get("warc-block-digest", "")
    if expected.startswith("sha1:") and expected[5:] != _digest(block):
        return None
    payload, n = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = _length(_fields(http))
        n = len(payload) if stated is None else stated
    kind = fields.get("warc-type", "")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit":
        n, digest = len(payload), _digest(payload)
    return Record(
        at, end + 4, kind, fields.get("warc-record-id"), fields.get("warc-target-uri"), fields.get("warc-refers-to"), n, digest, payload
    )


def _member_record(archive: BinaryIO, at: int, size: int) -> Record | None:
    """The record that is a gzip member of its own at ``at``."""
    member, plain, end, head = zlib.decompressobj(wbits=31), bytearray(), at, None
    try:
        while end < size and not member.eof:
            plain += member.decompress(_read(archive, end, STEP))
            end = min(end + STEP, size)
            head = head or _head(bytes(plain[:HEAD_BYTES]))
            if len(plain) > (head[2] + 4 if head else HEAD_BYTES):
                return None
    except zlib.error:
        return None
    record = _plain_record(io.BytesIO(plain), 0, len(plain)) if member.eof else None
    if record is None or record.length != len(plain):
        return None
    return record._replace(start=at, length=end - at - len(member.unused_data))


def _next_start(archive: BinaryIO, at: int, size: int) -> int:
    """Where the next record may begin, from ``at`` on."""
    while at < size:
        piece = _read(archive, at, STEP)
        found = [k for k in map(piece.find, _STARTS) if k >= 0]
        if found:
            return at + min(found)
        if at + len(piece) >= size:
            break
        at += len(piece) - 6  # a start may lie across two pieces
    return size


def salvage(archive: BinaryIO) -> Iterator[Record]:
    """All valid records of an archive, and a gap for each run of bytes between them.

    After a failed check the search goes on from the next gzip member or
    version line, so damage costs only the records it touches.  One record at
    a time is held in memory, however long the archive is.
    """
    size = archive.seek(0, io.SEEK_END)
    at = lost = 0
    while at < size:
        zipped = _read(archive, at, 3) == b"\x1f\x8b\x08"
        record = (_member_record if zipped else _plain_record)(archive, at, size)
        if record is None:
            at = _next_start(archive, at + 1, size)
            continue
        if lost < at:
            yield Record(lost, at - lost, "gap")
        yield record
        at = lost = at + record.length
    if lost < at:
        yield Record(lost, at - lost, "gap")


_SCHEMA = (
    "path string, start long, length long, type string, record_id string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string"
)


def _open(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    files, name = pyarrow.fs.FileSystem.from_uri(path)
    return files.open_input_file(name)


def read_archives(spark: SparkSession, path: str, payloads: bool = True, held_bytes: int = HELD_BYTES) -> DataFrame:
    """One row per record of the archives under ``path``, plain or gzip by record.

    Damaged stretches are rows of type ``gap`` with their place and length.
    Each archive is read by one task.  One of more than ``held_bytes`` is
    opened there by its path, which must then be of a kind that pyarrow can
    open (local or mounted folders, HDFS, S3, GCS or Azure).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for record in salvage(_open(name.as_py(), content.as_py())):
                    rows.append((name.as_py(), *(record if payloads else record[:-1])))
                    held += len(record.payload or b"")
                    if held > ARCHIVE_BYTES or len(rows) == 10_000:
                        yield as_batch(rows)
                        rows, held = [], 0
                yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))

    text, number = pa.string(), pa.int64()
    types = dict(zip([c.split()[0] for c in _SCHEMA.split(", ")], [text, number, number, text, text, text, text, number, text]))
    types |= {"payload": pa.binary()} if payloads else {}
    files = spark.read.format("binaryFile").load(path)
    short = files.where(F.col("length") <= held_bytes).select("path", "content")
    long = files.where(F.col("length") > held_bytes).select("path", F.lit(None).cast("binary").alias("content"))
    return short.union(long).mapInArrow(read, _SCHEMA + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives under ``path`` and list the records read back from them."""
    write_archives(pages, path)
    page = lambda c: F.expr(f"try_cast(regexp_extract({c}, '{PAGE_URN}([^>]*)', 1) AS bigint)")
    return read_archives(spark, path, payloads=False).where("type != 'gap'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to")
    )
