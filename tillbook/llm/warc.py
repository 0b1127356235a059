"""Writing and reading WARC 1.1 archives through a table of record chunks.

A record is the rows that share a record_id: chunk_no counts from 0, is_last marks the end,
warc_head and http_head hold its header lines, and data holds a bounded part of its payload. Writer
and reader stream these rows and keep a running SHA-1, so neither ever holds a whole record. Each
record is one gzip member. Files are opened through PyArrow, so they may lie in HDFS, S3, GCS or a
shared mount.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    expr,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    nullif,
    octet_length,
    rank,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    struct,
    substring,
    translate,
    when,
)

from tillbook.llm.files import resolve_filesystem
from tillbook.llm.tables import settle, to_utf8_bytes
from tillbook.operators.frames import union_all, with_group_aggregates

CHUNK_BYTES = 2**16

_BATCH_BYTES = 2**22
_BATCH_ROWS = 4096
_MAX_HEAD_BYTES = 2**24
_LINE_END = "\r\n"
_GZIP_FORMAT, _GZIP_LEVEL = 31, 1
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_DIGITS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)
_CHUNK_COLUMNS = ("record_id", "chunk_no", "is_last", "warc_head", "http_head", "data")
_READ_COLUMNS = {
    "record_id": ("string", pa.string()),
    "chunk_no": ("int", pa.int32()),
    "is_last": ("boolean", pa.bool_()),
    "warc_head": ("string", pa.string()),
    "http_head": ("binary", pa.binary()),
    "data": ("binary", pa.binary()),
    "bytes_so_far": ("bigint", pa.int64()),
    "digest_so_far": ("string", pa.string()),
}


def build_page_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """The chunks of one record for each row of `pages` (page_id, url, html), the html in UTF-8.

    Among equal payloads of at least `min_revisit_bytes`, the row with the largest page_id is the
    response and the others revisit it. Smaller payloads are all responses. Null ids rank lowest,
    and exactly one of several repeated rows is the response. A null html is empty, a null url is
    `about:blank`, and line ends in a url are escaped. Other columns are ignored, and an empty
    table gives no rows.

    Responses are chosen on digests alone. Payloads are cut into rows of at most `chunk_bytes` as
    they are scanned, so however long they are, no whole one is shuffled, sorted or joined.
    """
    payload = to_utf8_bytes("html")
    url = coalesce(col("url").cast("string"), lit("about:blank"))
    escaped = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    captures = pages.select(
        col("page_id").cast("bigint"),
        escaped.alias("url"),
        F.sha1(payload).alias("digest"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    # The serial numbers tell repeated rows apart, and hold because they are written down.
    name = md5(
        concat_ws(" ", "digest", "page_id", "url", monotonically_increasing_id())
    )
    named = settle(captures.drop("payload").withColumn("record_id", _to_uuid_urn(name)))
    original = F.max(struct("page_id", "url", "record_id")).alias("original")
    ranked = settle(with_group_aggregates(named, ["digest"], original))
    is_revisit = expr(
        f"size >= {min_revisit_bytes} AND record_id != original.record_id"
    )

    stored_bytes = when(is_revisit, 0).otherwise(col("size"))
    http_head = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32(col("digest"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_head).cast("bigint") + stored_bytes,
    }
    heads = ranked.select(
        "digest",
        "record_id",
        _format_header("WARC/1.1", fields).alias("warc_head"),
        http_head.cast("binary").alias("http_head"),
        is_revisit.alias("is_revisit"),
    )
    responses = heads.filter("NOT is_revisit").join(
        _build_payload_chunks(captures, chunk_bytes), "digest"
    )
    no_data = {"chunk_no": lit(0), "is_last": lit(True), "data": lit(b"")}
    revisits = heads.filter("is_revisit").withColumns(no_data)
    ordered = responses.sortWithinPartitions("record_id", "chunk_no")
    return union_all([ordered, revisits]).select(*_CHUNK_COLUMNS)


def _build_payload_chunks(captures: DataFrame, chunk_bytes: int) -> DataFrame:
    """The chunks of one copy of each payload, by its digest. An empty payload gives one row."""
    last = expr(f"int(greatest(size - 1, 0) DIV {chunk_bytes})")
    start = col("chunk_no") * chunk_bytes + 1
    chunks = (
        captures.withColumns({"last": last, "copy": monotonically_increasing_id()})
        .withColumn("chunk_no", explode(sequence(lit(0), "last")))
        .withColumn("data", substring("payload", start, chunk_bytes))
        .selectExpr("digest", "copy", "chunk_no", "chunk_no = last AS is_last", "data")
    )
    # All chunks of the first copy tie for first place. Each task drops its own later copies.
    place = rank().over(Window.partitionBy("digest").orderBy("copy"))
    return chunks.withColumn("copy", place).filter("copy = 1").drop("copy")


def write_archives(
    chunks: DataFrame, folder: str, file_bytes: int = 2**30
) -> DataFrame:
    """Write a chunk table into `folder`, and return the list of archives: path, records and bytes.

    A record's chunks must follow each other in one partition, as `page_chunks` and `read_chunks`
    leave them. Their order, length and digest are checked on the way. A new file begins after
    `file_bytes`. Only the listed files count, since a task that is lost may leave others behind.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for at in range(0, len(batch), 256)
            for row in zip(*batch.slice(at, 256).to_pydict().values())
        )
        for first in rows:
            path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.gz"
            records, size = _write_file(path, chain([first], rows), file_bytes)
            yield pa.record_batch(
                {"path": [path], "records": [records], "bytes": [size]}
            )

    schema = "path string, records bigint, bytes bigint"
    return settle(chunks.select(*_CHUNK_COLUMNS).mapInArrow(write_files, schema))


def read_chunks(
    archives: DataFrame, chunk_bytes: int = CHUNK_BYTES, keep_data: bool = True
) -> DataFrame:
    """Stream the plain or gzipped `archives` (path) into a chunk table, about one to a task.

    Each row also has bytes_so_far and digest_so_far, the length and base32 SHA-1 of the payload up
    to its end. Without `keep_data`, payloads are read and digested, but `data` is null. An archive
    that is cut off or malformed raises an error.
    """
    arrow_schema = pa.schema(
        [(name, kind) for name, (_, kind) in _READ_COLUMNS.items()]
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for *heading, data, size, digest in _read_file(path, chunk_bytes):
                rows.append((*heading, data if keep_data else None, size, digest))
                if (held := held + len(data)) >= _BATCH_BYTES or len(
                    rows
                ) >= _BATCH_ROWS:
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                    rows, held = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    paths = archives.select("path").dropna()
    schema = ", ".join(f"{name} {kind}" for name, (kind, _) in _READ_COLUMNS.items())
    return paths.repartitionByRange(paths.count() or 1, "path").mapInArrow(
        read_files, schema
    )


def warc_field(name: str) -> Column:
    """The value of a field in `warc_head`, or null."""
    value = regexp_extract("warc_head", rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def build_record_index(chunks: DataFrame) -> DataFrame:
    """One row per record read: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Length and digest are measured on the bytes that were read. A revisit takes them from the
    record that it refers to, and `refers_to` is that record's page_id.
    """
    records = settle(
        chunks.filter("is_last").select(
            "record_id",
            warc_field("WARC-Page-ID").try_cast("bigint").alias("page_id"),
            col("bytes_so_far").alias("payload_bytes"),
            col("digest_so_far").alias("payload_digest"),
            warc_field("WARC-Type").alias("record_type"),
            warc_field("WARC-Refers-To").alias("original"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit)
    payloads = originals.selectExpr(
        "record_id AS original",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    return union_all([originals, revisits.join(payloads, "original", "left")]).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Header lines and the empty line after them; null fields are left out."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END))


def _to_uuid_urn(hex_digits: Column) -> Column:
    groups = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digits, groups, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(sha1: Column) -> Column:
    """Ten hexadecimal digits are exactly eight of base 32."""
    groups = (
        lpad(conv(sha1.substr(at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)
    )
    return translate(concat(*groups), *_BASE32_DIGITS)


def _get_header_field(head: str, name: str) -> str:
    found = re.search(rf"\n{name}:([^\r\n]*)", head, re.IGNORECASE)
    return found[1].strip() if found else ""


def _write_file(path: str, chunks: Iterator[tuple], file_bytes: int) -> tuple[int, int]:
    """Write records until the file is full. It gets its name only once it is complete."""
    file_system, location = resolve_filesystem(path)
    file_system.create_dir(location.rpartition("/")[0])
    records = size = 0
    with file_system.open_output_stream(f"{location}.open", None, _BATCH_BYTES) as file:
        while size < file_bytes and (first := next(chunks, None)):
            member = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
            for part in _serialize_record(first, chunks):
                size += file.write(member.compress(part))
            size, records = size + file.write(member.flush()), records + 1
    file_system.move(f"{location}.open", location)
    return records, size


def _serialize_record(first: tuple, following: Iterator[tuple]) -> Iterator[bytes]:
    """The parts of the record that begins with the chunk `first`."""
    record_id, _, _, warc_head, http_head, _ = first
    yield warc_head.encode() + http_head
    digest = hashlib.sha1()
    length = len(http_head)
    complete = False
    for number, (own_id, chunk_no, complete, _, _, data) in enumerate(
        chain([first], following)
    ):
        if (own_id, chunk_no) != (record_id, number):
            raise ValueError(
                f"Chunk {number} of record {record_id} is missing or out of order"
            )
        digest.update(data)
        length += len(data)
        yield data
        if complete:
            break
    stated = _get_header_field(warc_head, "WARC-Payload-Digest")
    is_checkable = re.fullmatch("sha1:[A-Z2-7]{32}", stated) and length > len(http_head)
    if is_checkable and stated != f"sha1:{base64.b32encode(digest.digest()).decode()}":
        raise ValueError(
            f"The payload of record {record_id} does not have its stated digest"
        )
    if not complete or str(length) != _get_header_field(warc_head, "Content-Length"):
        raise ValueError(f"Record {record_id} does not have its stated length")
    yield 2 * _LINE_END.encode()


def _read_header(stream: io.BufferedReader, room: int) -> bytes:
    """Lines up to and including an empty one, or as far as `room` or the stream go."""
    lines, room = [], min(room, _MAX_HEAD_BYTES)
    while room and (line := stream.readline(room)):
        lines.append(line)
        room -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _read_file(path: str, chunk_bytes: int) -> Iterator[tuple]:
    file_system, location = resolve_filesystem(path)
    with io.BufferedReader(file_system.open_input_stream(location), 2**20) as stream:
        while ahead := stream.read(1):
            if ahead in b"\r\n":
                continue
            head = (ahead + _read_header(stream, _MAX_HEAD_BYTES)).decode(
                errors="replace"
            )
            record_id, length = _get_header_field(
                head, "WARC-Record-ID"
            ), _get_header_field(head, "Content-Length")
            if not head.startswith("WARC/") or not length.isdecimal():
                raise ValueError(f"{path} holds something other than a WARC record")
            is_http = (
                _get_header_field(head, "Content-Type")
                .lower()
                .startswith("application/http")
            )
            http_head = _read_header(stream, int(length) if is_http else 0)
            size, digest = int(length) - len(http_head), hashlib.sha1()
            for number, at in enumerate(range(0, size or 1, chunk_bytes)):
                end = min(at + chunk_bytes, size)
                if len(data := stream.read(end - at)) < end - at:
                    raise ValueError(f"{path} ends inside record {record_id}")
                digest.update(data)
                so_far = base64.b32encode(digest.digest()).decode()
                yield record_id, number, end == size, head, http_head, data, end, so_far
