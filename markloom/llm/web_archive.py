"""Web pages written as WARC archives with a Zstandard dictionary, and read back.

Every record is a Zstandard frame of its own, so a reader can start at any of them.
Pages of one site repeat the same markup, which separate frames would each pay
for; a dictionary built from the archive's first records holds it once.  It
stands in a skippable frame at the start of the file, as usual for ``.warc.zst``.

Tasks write whole archives and return their names; the list of names is stored as
a table, whose commit makes an archive count.  What a lost task has begun is
never listed, hence never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markloom.llm.common import look_up, prepare
from markloom.session import read_table, shared_dir

# Of equal payloads of at least this many bytes, one is stored.
REVISIT_BYTES = 1000
# Payload bytes after which a task begins the next archive.
ARCHIVE_BYTES = 1 << 30
# The dictionary, and the records at the start of an archive that it is built from.
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
# A payload that more pages share than this is looked up by broadcast.
CROWD = 1000
DICTIONARY_FRAME = 0x184D2A5D
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(
    page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, crawl: uuid.UUID, date: str
) -> bytes:
    """A WARC record: a response, or a revisit of page ``original`` without the payload."""
    # A response's id follows from page and payload, so that revisits can name it.
    own = uuid.uuid4() if page_id is None or original is not None else uuid.uuid5(crawl, f"{page_id} {digest}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if original is None else b"")
    # Whatever may not stand in a header is escaped, so no URL can add a header of its own.
    target = re.sub(rb"[^!-~]", lambda m: b"%%%02X" % m[0][0], (url or "").encode("utf-8", "replace")).decode()
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{own}>",
        "WARC-Date": date,
        "WARC-Target-URI": target or "urn:page:unknown",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    # Page numbers are fields of our own, which other readers skip.
    if page_id is not None:
        fields["Page-ID"] = page_id
    if original is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:uuid:{uuid.uuid5(crawl, f'{original} {digest}')}>",
            "Refers-To-Page-ID": original,
        }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what ``records`` have in common; None if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _write_archive(out, records: Iterator[bytes], archive_bytes: int) -> int:
    """Write records up to ``archive_bytes`` and return how many."""
    first, held = [], 0
    for r in records:
        first.append(r)
        held += len(r)
        if held >= min(SAMPLE_BYTES, archive_bytes):
            break
    dictionary = build_dictionary(first)
    if dictionary:
        raw = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    n = 0
    for r in first:
        out.write(packer.compress(r))
        n += 1
    del first
    while held < archive_bytes and (r := next(records, None)) is not None:
        out.write(packer.compress(r))
        n += 1
        held += len(r)
    return n


def _open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    if "://" in folder:
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(), folder.removeprefix("file:")


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a WARC record below ``folder``; return (name, records).

    Of equal payloads of 1,000 bytes or more the page with the largest page_id is
    a response and the others revisit it; rows that share that page_id are all
    responses, as are all rows of a payload that only pages without an id have.
    A null html is an empty payload.  Other columns are ignored.
    """
    prepare(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("payload"))
    repeated = (
        rows.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy(F.sha2("payload", 256).alias("content"))
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages")).filter("pages > 1").checkpoint(eager=True)
    )
    rows = look_up(rows.withColumn("content", F.sha2("payload", 256)), repeated, ["content"], F.col("pages") > CROWD, "page_id")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("found.original")), F.col("found.original"))
    rows = rows.select("page_id", "url", "payload", F.sha1("payload").alias("digest"), refers.alias("original"))
    crawl = uuid.uuid4()
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                for i in range(batch.num_rows):
                    page_id, url, payload, digest, original = (column[i].as_py() for column in batch.columns)
                    yield record(page_id, url, payload, digest, original, crawl, date)

        files, base = _open_folder(folder)
        files.create_dir(base, recursive=True)
        rest = records()
        while (head := next(rest, None)) is not None:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with files.open_output_stream(f"{base}/{name}", compression=None) as out:
                n = _write_archive(out, chain([head], rest), archive_bytes)
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n], pa.int64())], ["name", "records"])

    rows.mapInArrow(run, "name string, records long").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The (header fields, block) of each record of an open archive, one record in memory at a time."""
    held = stream.read(READ_BYTES)
    dictionary = None
    if len(held) >= 8 and struct.unpack_from("<I", held)[0] == DICTIONARY_FRAME:
        size = struct.unpack_from("<I", held, 4)[0]
        while len(held) < 8 + size:
            held += stream.read(READ_BYTES)
        dictionary = zstandard.ZstdCompressionDict(held[8:8 + size])
        held = held[8 + size:]
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    while held or (held := stream.read(READ_BYTES)):
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if not held and not (held := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(held))
            held = frame.unused_data if frame.eof else b""
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, body[:int(fields["Content-Length"])]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of the archives below ``folder``: page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload.

    ``payload_digest`` is the SHA-1 in lower-case hex.  Size and digest of a
    response are those of what was read, and must agree with the record's own; a
    revisit has those of the full payload, and no payload.
    """
    prepare(spark)
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])

    def page(fields: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        kind = fields["WARC-Type"]
        if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        number, original = (int(fields[f]) if f in fields else None for f in ("Page-ID", "Refers-To-Page-ID"))
        return number, fields["WARC-Target-URI"], kind, size, digest, original, payload if kind == "response" else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = _open_folder(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with files.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    held, size = [], 0
                    for fields, block in read_records(stream):
                        held.append(page(fields, block))
                        size += len(block)
                        if size >= 4 * READ_BYTES or len(held) >= 1000:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], schema)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in held], schema)

    archives = spark.read.parquet(f"{folder}/archives").select("name")
    return archives.repartition(max(1, archives.count())).mapInArrow(
        run, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    )


def archived_pages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as archives and list what the archives hold."""
    folder = f"{shared_dir(spark)}/web-archive-{uuid.uuid4().hex}"
    write_archives(read_table(spark, sf_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
