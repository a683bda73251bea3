"""Web captures as WARC archives: written, read back, and assembled from their records.

A capture is three records: the response (or a revisit, if a response with the same
payload is kept elsewhere), and the request and metadata that name it as concurrent.
"""

import base64
import hashlib
import re
import uuid
import zlib
from itertools import islice

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.storage import stored
from workforce.operators.joins import join_lookup
from workforce.workspace import new_work_dir

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_FILE_BYTES = 64 << 20
_RECORD = "kind string, record_id string, concurrent_to string, uri string, refers_to string, digest string, fields map<string,string>, payload_bytes long, payload binary"
# Bytes that the decompressor gets at once. What lies beyond a record's end is copied, so slices are short.
_SLICE = 8 << 10


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, record_id: str, block: bytes, headers: dict[str, str | None]) -> bytes:
    """One record as a gzip member of its own, so that readers can start at any record."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": "1970-01-01T00:00:00Z"} | headers | {"Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def _capture(page: int, url: str | None, payload: bytes, first: int | None) -> bytes:
    """The records of one page; ``first`` is the page that keeps the same payload, if it is another one."""
    own, uri = f"<urn:capture:{page}:response>", re.sub(r"\s", "%20", url) if url else None
    http = {"WARC-Target-URI": uri, "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": _digest(payload)}
    if first is None:
        main = _record("response", own, _HTTP % len(payload) + payload, http)
    else:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        main = _record("revisit", own, _HTTP % len(payload), http | {"WARC-Profile": profile, "WARC-Refers-To": f"<urn:capture:{first}:response>"})
    about = {"WARC-Target-URI": uri, "WARC-Concurrent-To": own}
    request = f"GET {uri or '/'} HTTP/1.1\r\n\r\n".encode()
    fields = f"pageId: {page}\r\npayloadBytes: {len(payload)}\r\n".encode()
    return (
        _record("request", f"<urn:capture:{page}:request>", request, about | {"Content-Type": "application/http; msgtype=request"})
        + main
        + _record("metadata", f"<urn:capture:{page}:metadata>", fields, about | {"Content-Type": "application/warc-fields"})
    )


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write the pages (``page_id``, ``url``, ``html``) as archives under ``folder``; returns the ``file`` names.

    Of equal payloads of at least ``least_bytes`` bytes the one with the largest page id is
    kept as a response; the others become revisits. A null page is an empty payload. Rows
    without page id are left out. Only files of finished tasks are named, so those of a lost
    executor do no harm.
    """
    pages = pages.filter("page_id is not null").select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    hashed = stored(pages.filter(F.octet_length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("sha")), "payloads")
    kept = hashed.groupBy("sha").agg(F.max("page_id").alias("first"), F.min("page_id").alias("last")).filter("last < first")
    revisits = stored(hashed.join(kept, "sha").filter("page_id < first").select("page_id", "first").distinct(), "revisits")

    def write(batches):
        filesystem, inner = pa.fs.FileSystem.from_uri(folder)
        filesystem.create_dir(inner, recursive=True)
        names, out = [], None
        for batch in batches:
            for page, url, payload, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or out.tell() > _FILE_BYTES:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = filesystem.open_output_stream(f"{inner}/{names[-1]}", compression=None)
                out.write(_capture(page, url, payload, first))
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], names=["file"])

    return stored(join_lookup(pages, revisits, "page_id", "left").mapInArrow(write, "file string"), "archives")


def read_records(spark, folder: str, files: DataFrame | None = None, payloads: bool = True) -> DataFrame:
    """Every record of the archives in a folder, or of those that ``files(file)`` names.

    Each stored payload is measured and must have the digest that its record names. A damaged
    or shortened archive is an error. Without ``payloads`` they are checked but not returned.
    """

    def records(data: memoryview):
        at = 0
        while at < len(data):
            reader, parts = zlib.decompressobj(31), []
            while not reader.eof:
                piece = data[at : at + _SLICE]
                if not piece:
                    raise ValueError("an archive ends within a record")
                parts.append(reader.decompress(piece))
                at += len(piece)
            at -= len(reader.unused_data)
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, block[: int(headers["Content-Length"])]

    def described(headers, block):
        kind, fields, size, payload = headers["WARC-Type"], None, None, None
        digest = headers.get("WARC-Payload-Digest")
        if kind == "metadata":
            fields = [tuple(x.split(": ", 1)) for x in block.decode().split("\r\n") if x]
        elif kind == "response":
            payload = block.partition(b"\r\n\r\n")[2]
            found, size = _digest(payload), len(payload)
            if digest != found:
                raise ValueError(f"{headers['WARC-Record-ID']} holds a payload of digest {found} instead of {digest}")
        named = (headers.get(f"WARC-{x}") for x in ("Record-ID", "Concurrent-To", "Target-URI", "Refers-To"))
        return kind, *named, digest, fields, size, payload if payloads else None

    def read(batches):
        schema = pa.schema(
            [(n, pa.string()) for n in ("kind", "record_id", "concurrent_to", "uri", "refers_to", "digest")]
            + [("fields", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
        )
        for batch in batches:
            for data in batch.column(0):
                rows = (described(*record) for record in records(memoryview(data.as_buffer())))
                while part := list(islice(rows, 1000)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part, strict=True), schema.types, strict=True)], schema=schema)

    found = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").load(folder)
    if files is not None:
        found = join_lookup(found.withColumn("file", F.substring_index("path", "/", -1)), files, "file", "left_semi")
    return found.select("content").mapInArrow(read, _RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One row for each capture, with its ``response``, ``request`` and ``metadata`` records nested.

    Request and metadata are found by the record they are concurrent to; a capture
    without one of them has null there.
    """
    main = records.filter("kind in ('response', 'revisit')").select("record_id", F.struct("kind", "uri", "refers_to", "digest", "payload_bytes", "payload").alias("response"))
    request = records.filter("kind = 'request'").select(F.col("concurrent_to").alias("record_id"), F.struct("uri").alias("request"))
    metadata = records.filter("kind = 'metadata'").select(F.col("concurrent_to").alias("record_id"), F.struct("fields").alias("metadata"))
    return main.join(request, "record_id", "left").join(metadata, "record_id", "left")


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and describe each capture's payload."""
    folder = new_work_dir(spark, "warc")
    folder = folder if ":" in folder else f"file://{folder}"
    files = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    records = stored(read_records(spark, folder, files, payloads=False), "records") if files.count() else spark.createDataFrame([], _RECORD)
    # A revisit has the payload of the response that it refers to.
    kept = records.filter("refers_to is not null").select(F.col("refers_to").alias("record_id")).distinct()
    kept = records.filter("kind = 'response'").join(kept, "record_id").select(F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("kept_bytes"), F.col("digest").alias("kept_digest"))
    found = join_lookup(captures(records).withColumn("refers_to", F.col("response.refers_to")), kept, "refers_to", "left")
    return found.select(
        F.col("metadata.fields")["pageId"].cast("long").alias("page_id"),
        F.coalesce("response.payload_bytes", "kept_bytes").alias("payload_bytes"),
        F.substring_index(F.coalesce("kept_digest", "response.digest"), ":", -1).alias("payload_digest"),
        F.col("response.kind").alias("record_type"),
        F.element_at(F.split("refers_to", ":"), 3).cast("long").alias("refers_to"),
    )
